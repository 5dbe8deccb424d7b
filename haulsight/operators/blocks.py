"""Block nested-loop matching of a large table against a set of probes, using bounded blocks of each.

A matcher is built from a block of probes and then reduces each block of rows to a small set of
results. The cross join is never materialised.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulsight.operators.joins import skew_join
from haulsight.operators.sizing import broadcast_limit, get_shuffle_partitions
from haulsight.session import materialize

BLOCK_BYTES = 8 << 20

Matcher = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]

# A task may buffer its entire shuffle output, so cap the number of downstream tasks it replicates rows for.
_TASKS_PER_REPLICATOR = 8

_TILE_COLUMNS = ["_task", "_cell", "_row_block", "_probe_block"]


@dataclass(frozen=True)
class BlockPartitioning:
    """Hash partitioning of `rows` by `key` into `count` blocks, projected to `columns`.

    `count` may be a column only in grid matching, where it sets the number of blocks per cell.
    """

    rows: DataFrame
    columns: Sequence[str]
    key: Sequence[str]
    count: int | Column


def match_in_blocks(
    rows: DataFrame,
    probes: DataFrame,
    matcher: Matcher,
    schema: StructType,
    cell: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match every row against every probe exactly once. Neither input may contain duplicate rows.

    If the probes' measured size is within the broadcast limit, they are broadcast and the rows are not shuffled.
    Otherwise, both sides are partitioned into a grid of blocks of about `block_bytes`. If the matcher only matches
    within equal values of a shared column, pass that column as `cell` to give each cell its own grid, sized to fit.
    """
    probe_bytes = _estimate_total_bytes(probes)
    if probe_bytes <= broadcast_limit(probes):
        return _match_per_partition(rows, probes.toArrow(), matcher, schema)
    if cell is None:
        sizes = (_estimate_total_bytes(rows), probe_bytes)
        num_row_blocks, num_probe_blocks = (size // block_bytes + 1 for size in sizes)
        grid_rows_df = rows
        grid_probes_df = probes
        num_tasks = num_row_blocks * num_probe_blocks
    else:
        row_sizes_df, probe_sizes_df = (
            df.groupBy(cell).agg(F.sum(_estimate_row_bytes(df)))
            for df in (rows, probes)
        )
        sizes = materialize(
            row_sizes_df.join(probe_sizes_df, cell).toDF(
                cell, "_row_bytes", "_probe_bytes"
            )
        )
        num_row_blocks, num_probe_blocks = (
            F.ceil(F.col(name) / block_bytes) for name in sizes.columns[1:]
        )
        grid_rows_df, grid_probes_df = (
            skew_join(df, sizes, [cell]) for df in (rows, probes)
        )
        shuffle_bytes = F.sum(
            F.col("_row_bytes") * num_probe_blocks
            + F.col("_probe_bytes") * num_row_blocks
        )
        num_tasks = max(
            get_shuffle_partitions(rows),
            math.ceil((sizes.agg(shuffle_bytes).first()[0] or 0) / (2 * block_bytes)),
        )
    return match_on_grid(
        BlockPartitioning(grid_rows_df, rows.columns, rows.columns, num_row_blocks),
        BlockPartitioning(
            grid_probes_df, probes.columns, probes.columns, num_probe_blocks
        ),
        matcher,
        schema,
        cell,
        num_tasks,
    )


def match_whole_blocks(
    rows: BlockPartitioning,
    probes: BlockPartitioning,
    matcher: Matcher,
    schema: StructType,
) -> DataFrame:
    """Like `match_on_grid`, but probes within the broadcast limit are broadcast instead of replicated per block."""
    probes_df = probes.rows.select(*probes.columns)
    if _estimate_total_bytes(probes_df) > broadcast_limit(probes_df):
        return match_on_grid(rows, probes, matcher, schema)
    broadcast_probes = probes_df.sparkSession.sparkContext.broadcast(
        probes_df.toArrow()
    )

    def match_block(block: pa.Table) -> pa.Table:
        return matcher(broadcast_probes.value)(block.drop_columns("_block"))

    return _group_by_block(rows).applyInArrow(match_block, schema)


def match_on_grid(
    rows: BlockPartitioning,
    probes: BlockPartitioning,
    matcher: Matcher,
    schema: StructType,
    cell: str | None = None,
    num_tasks: int = 0,
) -> DataFrame:
    """Run the matcher once for each pair of row block and probe block in the same cell.

    Each pair runs in its own task, so a larger grid increases the task count rather than the task size. Per-cell
    grids, which may be tiny, share `num_tasks` tasks instead.
    """
    empty_result = to_arrow_schema(schema).empty_table()
    num_tasks = num_tasks or rows.count * probes.count
    tile_id = (
        F.hash("_cell") + F.col("_row_block") * probes.count + F.col("_probe_block")
    )
    task_id = F.pmod(tile_id, num_tasks).cast("int").alias("_task")

    def group_by_tile(
        side: BlockPartitioning,
        block_col: str,
        other_block_col: str,
        num_replicas: int | Column,
    ) -> GroupedData:
        blocks_df = side.rows.withColumns(
            {
                "_cell": F.col(cell) if cell else F.lit("all"),
                block_col: F.pmod(F.xxhash64(*side.key), side.count),
            }
        )
        if num_tasks > _TASKS_PER_REPLICATOR and (
            isinstance(num_replicas, Column) or num_replicas > 1
        ):
            blocks_df = (
                blocks_df.withColumn(
                    other_block_col,
                    F.pmod(F.hash(*side.key), num_replicas).cast("bigint"),
                )
                .withColumn("_copier", (task_id / _TASKS_PER_REPLICATOR).cast("int"))
                .repartitionById(
                    math.ceil(num_tasks / _TASKS_PER_REPLICATOR), "_copier"
                )
            )
        replicated_df = blocks_df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas).cast("bigint") - 1)),
        )
        # Alias the columns to avoid ambiguous references when both sides come from the same table.
        columns = (F.col(name).alias(name) for name in side.columns)
        return (
            replicated_df.select(*columns, task_id, *_TILE_COLUMNS[1:])
            .repartitionById(num_tasks, "_task")
            .groupBy(*_TILE_COLUMNS)
        )

    def match_tile(row_block: pa.Table, probe_block: pa.Table) -> pa.Table:
        if not (row_block.num_rows and probe_block.num_rows):
            return empty_result
        return matcher(probe_block.drop_columns(_TILE_COLUMNS))(
            row_block.drop_columns(_TILE_COLUMNS)
        )

    row_tiles = group_by_tile(rows, "_row_block", "_probe_block", probes.count)
    probe_tiles = group_by_tile(probes, "_probe_block", "_row_block", rows.count)
    return row_tiles.cogroup(probe_tiles).applyInArrow(match_tile, schema)


def _group_by_block(side: BlockPartitioning) -> GroupedData:
    """Group rows with one block per partition. By default, Spark would shuffle and sort many blocks in one task."""
    block_id = F.pmod(F.xxhash64(*side.key), side.count).cast("int").alias("_block")
    return (
        side.rows.select(*side.columns, block_id)
        .repartitionById(side.count, "_block")
        .groupBy("_block")
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    return F.octet_length(F.to_json(F.struct(*rows.columns)))


def _estimate_total_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0


def _match_per_partition(
    rows: DataFrame, probes: pa.Table, matcher: Matcher, schema: StructType
) -> DataFrame:
    broadcast_probes = rows.sparkSession.sparkContext.broadcast(probes)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if broadcast_probes.value.num_rows:
            match = matcher(broadcast_probes.value)
            for batch in batches:
                yield from match(pa.Table.from_batches([batch])).to_batches()

    return rows.mapInArrow(match_partition, schema)
