"""Size estimates that operators use to choose join and partitioning strategies."""

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.session import materialize

_FULL_SHARE_BYTES = 8 << 20
_SMALLEST_SHARE_BYTES = 32 << 10
_USUAL_COMPRESSION = 10
_UNKNOWN_BYTES = (1 << 63) - 1

# Logical plan nodes that can increase the row count by a data-dependent factor.
_GROWING_STEP = re.compile(
    r"^[ :+-]*(?:Generate|LateralJoin|Join (?!LeftSemi|LeftAnti)|MapIn|FlatMap)",
    re.MULTILINE,
)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the distinct sources in the logical plan of `rows`."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        {
            source.semanticHash(): int(str(source.stats().sizeInBytes()))
            for source in sources
        }.values()
    )


def materialize_if_size_unknown(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if any source, such as a message queue, has no size statistics."""
    return rows if input_bytes(rows) < _UNKNOWN_BYTES else materialize(rows)


def broadcast_limit(rows: DataFrame) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def split_bytes(rows: DataFrame) -> int:
    """The session's `spark.sql.files.maxPartitionBytes`: how much input one task is meant to read."""
    return (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The session's `spark.sql.shuffle.partitions`: among how many tasks a shuffle is divided, whatever its size."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold, so skew cannot overload a task."""
    return input_bytes(rows) <= broadcast_limit(rows)


def measured(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return `rows`, materialized if necessary, and whether it is small enough to broadcast.

    A small input guarantees a small result only if no plan node increases the row count. Otherwise the result is
    materialized and measured. Its row count is also checked, since Parquet compresses repeated values heavily.
    """
    threshold = broadcast_limit(rows)
    plan = rows._jdf.queryExecution().analyzed()
    if threshold < 0 or plan.children().isEmpty():
        return rows, is_broadcastable(rows)
    if is_broadcastable(rows) and not _GROWING_STEP.search(plan.treeString()):
        return rows, True
    materialized = materialize(rows)
    row_bytes = materialized._jdf.schema().defaultSize()
    return (
        materialized,
        is_broadcastable(materialized)
        and materialized.count() * row_bytes <= _USUAL_COMPRESSION * threshold,
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across the cores before expensive per-row work. Larger scans are left unchanged."""
    size = input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, math.ceil(size / _SMALLEST_SHARE_BYTES))
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size < cores * _FULL_SHARE_BYTES
        else rows
    )


def in_shares(
    rows: DataFrame, group: str, row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition by `group` if needed, so each task processes about `rows_per_task` rows or fewer.

    Adaptive query execution coalesces small partitions, but never splits a large one for a window or an aggregate.
    """
    num_partitions = math.ceil(row_count / rows_per_task)
    return (
        rows.repartition(num_partitions, group)
        if num_partitions > get_shuffle_partitions(rows)
        else rows
    )


def estimate_text_partitions(
    rows: DataFrame, text: str, bytes_per_task: int, size: int | None = None
) -> int:
    """Estimate a partition count that keeps the cores busy with at most `bytes_per_task` of text per task.

    If `size` is not given, it is computed from the `text` column, since compressed file size is a poor estimate.
    """
    if size is None:
        size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(cores, size // (_USUAL_COMPRESSION * _SMALLEST_SHARE_BYTES))
    return max(1, min_partitions, math.ceil(size / bytes_per_task))
