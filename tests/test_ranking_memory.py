"""Tests that top-k ranking handles more candidates by adding tasks rather than growing partitions."""

import random

import pytest
from pyspark.sql import functions as F

from haulsight.search import lexical, ranking, semantic
from haulsight.search.index import build_index
from tests.builders import make_chunk, make_table_df
from tests.comparison import assert_rows_equal, collect_rows


def _spy_on_partition_sizes(monkeypatch, module, name):
    """Patch the named function and return a list that records the row count of each input partition."""
    original_func = getattr(module, name)
    partition_sizes = []

    def record_partition_sizes(df, *args, **kwargs):
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(module, name, record_partition_sizes)
    return partition_sizes


def _spy_on_queries_per_ranking_task(monkeypatch):
    """Patch `ranking.top_per_group` and return a list that records the query count of each non-empty task."""
    original_top_per_group = ranking.top_per_group
    query_counts = []

    def record_query_counts(df, **kwargs):
        ranked_df = original_top_per_group(df, **kwargs)
        hits = ranked_df.select(
            "hit_rank", F.spark_partition_id().alias("task")
        ).collect()
        partition_ids = [row.task for row in hits if row.hit_rank == 1]
        query_counts.extend(map(partition_ids.count, set(partition_ids)))
        return ranked_df

    monkeypatch.setattr(ranking, "top_per_group", record_query_counts)
    return query_counts


@pytest.mark.parametrize(
    "deepest, one_per_document", [(5, False), (5, True), (2**31 - 1, False)]
)
def test_lexical_candidates_are_ranked_in_bounded_partitions(
    spark, store, monkeypatch, deepest, one_per_document
):
    chunks = [make_chunk(f"{n // 2}.pdf", n % 2, f"pump w{n % 60}") for n in range(120)]
    index = build_index(store, make_table_df(spark, "library_chunks", chunks))
    query_rows = [
        {"query_id": n, "query_text": f"pump w{n}", "max_hits": 5 if n else deepest}
        for n in range(60)
    ]
    queries_df = make_table_df(spark, "search_queries", query_rows)
    expected = collect_rows(
        lexical.search(index, queries_df, one_per_document=one_per_document)
    )

    monkeypatch.setattr("haulsight.search.block_scoring.POSTINGS_PER_BLOCK", 60)
    monkeypatch.setattr(ranking, "CANDIDATES_PER_TASK", 60, raising=False)
    query_counts = _spy_on_queries_per_ranking_task(monkeypatch)
    assert_rows_equal(
        lexical.search(
            index, queries_df, one_per_document=one_per_document, max_repeated_matches=0
        ),
        expected,
    )
    assert sum(query_counts) == 60 and max(query_counts) <= 10


def test_semantic_candidates_are_retrieved_and_ranked_in_bounded_partitions(
    spark, configure, monkeypatch
):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(100)]
    entries_df = spark.createDataFrame(
        list(enumerate(vectors * 2)), "id int, embedding array<float>"
    ).coalesce(1)
    queries_df = spark.createDataFrame(
        list(enumerate(vectors[:60])), "query_id int, embedding array<float>"
    )
    queries_df = queries_df.withColumn("max_hits", F.lit(5))
    expected = collect_rows(semantic.nearest(entries_df, queries_df, ["id"], 4))

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    for name, value in {
        "VECTORS_PER_BLOCK": 50,
        "MAX_HITS_IN_PLACE": 100,
        "CANDIDATES_PER_TASK": 60,
    }.items():
        monkeypatch.setattr(semantic, name, value, raising=False)
    monkeypatch.setattr(ranking, "CANDIDATES_PER_TASK", 60, raising=False)
    candidate_counts = _spy_on_partition_sizes(monkeypatch, semantic, "keep_best")
    query_counts = _spy_on_queries_per_ranking_task(monkeypatch)
    assert_rows_equal(semantic.nearest(entries_df, queries_df, ["id"], 4), expected)
    assert sum(candidate_counts) == 4 * 60 * 5 and max(candidate_counts) <= 120
    assert sum(query_counts) == 60 and max(query_counts) <= 10
