"""Exact per-group quantiles, computed from value counts to avoid collecting each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import skew_join
from haulsight.operators.windows import with_preceding_sum, with_group_total
from haulsight.session import materialize


def with_group_median(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    name: str,
    count_name: str = "_total",
) -> DataFrame:
    """Add the median of each group's non-null values, and their count if `count_name` is provided.

    For an even count, the two middle values are averaged. Decimals stay exact, and null is a valid grouping key.
    """
    keyed_df = materialize(df).withColumn("_peers", F.struct(*groups))
    total = F.col("_total")
    median = (_value_at_quantile(total, 2) + _value_at_quantile(total + 1, 2)) / 2
    medians_df = (
        _cumulative_counts(keyed_df, ["_peers"], value_col)
        .groupBy("_peers", total.alias(count_name))
        .agg(median.alias(name))
    )
    return skew_join(keyed_df, medians_df, ["_peers"], "left").drop("_peers", "_total")


def group_percentile(
    df: DataFrame, groups: Sequence[str], value_col: str, percent: int, name: str
) -> DataFrame:
    """Return each group's nearest-rank percentile: the smallest value with at least `percent`% at or below it."""
    percentile = _value_at_quantile(F.col("_total") * percent, 100)
    return (
        _cumulative_counts(df, groups, value_col)
        .groupBy(*groups)
        .agg(percentile.alias(name))
    )


def _cumulative_counts(
    df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with counts of equal, smaller and all values in the group."""
    counts_df = (
        df.dropna(subset=[value_col])
        .groupBy(*groups, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias("_equal"))
    )
    return with_preceding_sum(
        with_group_total(counts_df, groups, _total="_equal"),
        groups,
        ["_value"],
        F.col("_equal"),
        "_below",
    )


def _value_at_quantile(numerator: Column, denominator: int) -> Column:
    """Return the smallest value whose rank is at least `numerator / denominator`, using integer arithmetic."""
    return F.min(
        F.when(
            (F.col("_below") + F.col("_equal")) * denominator >= numerator,
            F.col("_value"),
        )
    )
