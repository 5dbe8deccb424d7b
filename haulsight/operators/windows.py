"""Skew-tolerant window operations.

A Spark window processes each group in a single task. These operators produce the same results while distributing
large groups across multiple tasks. Null is treated as a regular grouping key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulsight.operators.joins import skew_join
from haulsight.operators.sizing import is_broadcastable
from haulsight.session import materialize

SortOrder = Sequence[Column | str]


def get_group_limit_threshold(rows: DataFrame) -> int:
    """Return the largest per-group limit that Spark applies to each input partition before the shuffle."""
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_per_group(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, limit: int, name: str
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in the new column `name`."""
    if limit <= get_group_limit_threshold(rows):
        ranked = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        )
    else:
        ranked = with_preceding_sum(rows, groups, order, F.lit(1), name).withColumn(
            name, F.col(name) + 1
        )
    return ranked.where(F.col(name) <= limit).withColumn(name, F.col(name).cast("int"))


def first_per_group(
    rows: DataFrame, groups: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, groups, order, 1, "_position").drop("_position")


def with_group_total(
    rows: DataFrame, groups: Sequence[str], **totals: str
) -> DataFrame:
    """Add per-group column sums to each row, specified as `new_name="column"`."""
    if is_broadcastable(rows):
        return rows.withColumns(
            {
                name: F.sum(column).over(Window.partitionBy(*groups))
                for name, column in totals.items()
            }
        )
    keyed = materialize(rows).withColumn("_group", F.struct(*groups))
    group_totals = keyed.groupBy("_group").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    return skew_join(keyed, group_totals, ["_group"]).drop("_group")


def with_preceding_sum(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the sum of `value` over the group's preceding rows, 0 for the first row. `order` must have no ties."""
    return _with_preceding_aggregate(
        rows, groups, order, value, F.sum, _null_safe_add, name
    )


def with_preceding_min(
    rows: DataFrame, groups: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the minimum `value` over the group's preceding rows, null for the first row. `order` must have no ties."""
    return _with_preceding_aggregate(rows, groups, order, value, F.min, F.least, name)


def with_previous_row(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a struct with the `order` columns of the group's previous row, null for the first row."""
    return _with_preceding_aggregate(
        rows, groups, order, F.struct(*order), F.max, F.greatest, name
    )


def _preceding_rows_window(groups: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _with_preceding_aggregate(
    rows: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    name: str,
) -> DataFrame:
    """Range-partition the rows, aggregate within each partition, and combine with the preceding partitions' result.

    The partitioned rows are materialized because range boundaries are sampled and must match on both sides of the join.
    """
    if is_broadcastable(rows):
        return rows.withColumn(
            name,
            combine(
                F.lit(None),
                aggregate(value).over(_preceding_rows_window(groups, order)),
            ),
        )
    slice_id = F.struct(
        F.struct(*groups).alias("group"), F.spark_partition_id().alias("number")
    )
    partitioned = materialize(
        rows.repartitionByRange(*groups, *order).withColumn("_slice", slice_id)
    )
    preceding_slices_window = _preceding_rows_window(
        ["_slice.group"], ["_slice.number"]
    )
    prefix_aggs = (
        partitioned.groupBy("_slice")
        .agg(aggregate(value).alias("_whole"))
        .select(
            "_slice",
            aggregate(F.col("_whole")).over(preceding_slices_window).alias("_carry"),
        )
    )
    local_agg = aggregate(value).over(_preceding_rows_window(["_slice"], order))
    return (
        partitioned.join(prefix_aggs, "_slice")
        .withColumn(name, combine(F.col("_carry"), local_agg))
        .drop("_slice", "_carry")
    )
