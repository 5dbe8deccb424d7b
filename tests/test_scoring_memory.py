"""Scoring scales out to more tasks as index entries and queries grow, keeping the size of each task bounded."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.operators import blocks
from haulsight.operators.blocks import BlockPartitioning
from haulsight.search import lexical
from haulsight.search.index import build_index
from tests.builders import make_chunk, make_table_df
from tests.comparison import assert_rows_equal


def _make_number_blocks(spark, row_count, block_count):
    return BlockPartitioning(spark.range(row_count), ["id"], ["id"], block_count)


def _collect_block_pair_sizes(match_fn, row_blocks, probe_blocks, **options):
    """Return the row counts of each matched block pair and the ID of the partition that processed it."""

    def make_matcher(probe_block):
        return lambda block: pa.table(
            {"rows": [block.num_rows], "probes": [probe_block.num_rows]}
        )

    pair_sizes_df = match_fn(
        row_blocks,
        probe_blocks,
        make_matcher,
        StructType.fromDDL("rows bigint, probes bigint"),
        **options
    )
    return pair_sizes_df.withColumn("task", F.spark_partition_id())


def test_each_block_is_sorted_and_scored_in_a_separate_task(spark):
    block_pairs = _collect_block_pair_sizes(
        blocks.match_whole_blocks,
        _make_number_blocks(spark, 1200, 12),
        _make_number_blocks(spark, 5, 1),
    ).collect()
    assert sum(pair.rows * pair.probes for pair in block_pairs) == 1200 * 5
    assert sorted(pair.task for pair in block_pairs) == list(range(12))


def test_matched_postings_have_bounded_partition_sizes(spark, store, monkeypatch):
    original_best_in_blocks = lexical.best_in_blocks
    partition_sizes = []

    def record_partition_sizes(postings_df, *args):
        partition_sizes.extend(
            count
            for _, count in postings_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return original_best_in_blocks(postings_df, *args)

    monkeypatch.setattr(lexical, "best_in_blocks", record_partition_sizes)
    monkeypatch.setattr(lexical, "POSTINGS_PER_TASK", 320, raising=False)
    index = build_index(
        store,
        make_table_df(
            spark,
            "library_chunks",
            [make_chunk("a.pdf", n, "pump seal") for n in range(800)],
        ),
    )
    queries_df = make_table_df(
        spark, "search_queries", [{"query_id": 1, "query_text": "pump seal"}]
    )
    hits_df = lexical.search(index, queries_df, max_repeated_matches=-1)
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 320
    assert_rows_equal(hits_df.drop("score"), [(1, n + 1, "a.pdf", n) for n in range(3)])
