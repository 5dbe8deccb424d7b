"""Tests that block replication and matching scale by adding tasks while task size stays bounded."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.operators.blocks import (
    BlockPartitioning,
    match_in_blocks,
    match_whole_blocks,
)


def _collect_block_pair_sizes(match_fn, rows, probes, **options):
    """Return the row counts of each matched block pair and the ID of the partition that processed it."""

    def make_matcher(probe_block):
        return lambda block: pa.table(
            {"rows": [block.num_rows], "probes": [probe_block.num_rows]}
        )

    pair_sizes_df = match_fn(
        rows,
        probes,
        make_matcher,
        StructType.fromDDL("rows bigint, probes bigint"),
        **options
    )
    return pair_sizes_df.withColumn("task", F.spark_partition_id()).collect()


def _make_numbers(spark, block_count):
    """Return a block partitioning over a single-partition range with 100 IDs per block."""
    return BlockPartitioning(
        spark.range(100 * block_count, numPartitions=1), ["id"], ["id"], block_count
    )


@pytest.mark.parametrize("row_blocks, probe_blocks", [(1, 1), (9, 1), (4, 3)])
def test_each_block_pair_runs_in_its_own_task(
    spark, large_plans, row_blocks, probe_blocks
):
    block_pairs = _collect_block_pair_sizes(
        match_whole_blocks,
        _make_numbers(spark, row_blocks),
        _make_numbers(spark, probe_blocks),
    )
    assert (
        sum(pair.rows * pair.probes for pair in block_pairs)
        == 100 * row_blocks * 100 * probe_blocks
    )
    assert sorted(pair.task for pair in block_pairs) == list(
        range(row_blocks * probe_blocks)
    )


def test_block_replication_is_distributed_across_tasks(spark, large_plans, monkeypatch):
    dataframe_cls = type(spark.range(0))
    partition_sizes = []
    original_repartition = dataframe_cls.repartitionById

    def capture_partition_sizes(df, num_partitions, partition_col):
        if num_partitions == 8 * 6:
            partition_sizes.extend(
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return original_repartition(df, num_partitions, partition_col)

    monkeypatch.setattr(dataframe_cls, "repartitionById", capture_partition_sizes)
    _collect_block_pair_sizes(
        match_whole_blocks, _make_numbers(spark, 8), _make_numbers(spark, 6)
    )
    assert sum(partition_sizes) == 800 * 6 + 600 * 8 and max(partition_sizes) < 1000


def test_rows_per_task_stay_bounded_with_skewed_cells(spark, large_plans):
    # Skew the data: half the rows are in one cell, and the rest are in 20 cells of 10 rows each.
    skewed_df = spark.range(400).withColumn(
        "cell", F.greatest(F.floor(F.col("id") / 10), F.lit(19))
    )
    block_pairs = _collect_block_pair_sizes(
        match_in_blocks, skewed_df, skewed_df, cell="cell", block_bytes=1000
    )
    rows_per_task = Counter()
    for pair in block_pairs:
        rows_per_task[pair.task] += pair.rows + pair.probes
    assert (
        sum(pair.rows * pair.probes for pair in block_pairs) == 200 * 200 + 20 * 10 * 10
    )
    assert max(rows_per_task.values()) < 250
