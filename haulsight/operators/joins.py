"""Skew-aware joins that keep partitions balanced when a few hot keys account for most rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DatetimeType,
    DecimalType,
    IntegralType,
    StringType,
)

from haulsight.operators.sizing import input_bytes, is_broadcastable, measured
from haulsight.session import materialize

MAX_HOT_KEYS = 1000
MAX_PUSHED_VALUES = 1000
_MAX_IN_LISTS = 4
_SAMPLE_BYTES = 16 << 20
_SALT_COLUMNS = 4
_ROWS_PER_REPLICA = 2
_EXACT_KEY_TYPES = (IntegralType, DecimalType, StringType, BinaryType, DatetimeType)

Lookup = tuple[DataFrame, Sequence[str]]


def skew_join(
    facts_df: DataFrame, other_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join where `facts_df` may be heavily skewed. See `enrich`."""
    return enrich(facts_df, [(other_df, on)], how)


def salted_join(
    facts_df: DataFrame, other_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `skew_join`, but skip the broadcast size check. Use when `other_df` grows with the fact table."""
    (hot_hashes,) = _find_hot_key_hashes(facts_df, [on])
    return _salted_join(
        facts_df.withColumn("_origin", _deterministic_salt(facts_df, [on])),
        other_df,
        on,
        how,
        hot_hashes,
    ).drop("_origin")


def enrich(
    facts_df: DataFrame, lookups: Sequence[Lookup], how: str = "left"
) -> DataFrame:
    """Join each `(table, join keys)` lookup in order to `facts_df`, which must contain all the join keys.

    Tables known to be within the broadcast limit are broadcast. For the rest, one pass over a sample of the facts
    detects hot keys; their rows are salted across all tasks and only the matching lookup rows are replicated.
    Sampling affects partition balance, never the result. Adaptive query execution alone would not fix the skew when
    one side is an aggregate on the join key, or when splitting a partition would require another shuffle.
    """
    sized_lookups = [(*measured(lookup_df), on) for lookup_df, on in lookups]
    shuffle_join_keys = {
        index: on
        for index, (_, can_broadcast, on) in enumerate(sized_lookups)
        if not can_broadcast
    }
    hot_hashes = dict(
        zip(
            shuffle_join_keys,
            _find_hot_key_hashes(facts_df, list(shuffle_join_keys.values())),
        )
    )
    if hot_hashes:
        facts_df = facts_df.withColumn(
            "_origin", _deterministic_salt(facts_df, list(shuffle_join_keys.values()))
        )
    for index, (lookup_df, _, on) in enumerate(sized_lookups):
        if index in hot_hashes:
            facts_df = _salted_join(facts_df, lookup_df, on, how, hot_hashes[index])
        else:
            facts_df = facts_df.join(F.broadcast(lookup_df), list(on), how)
    return facts_df.drop("_origin")


def get_latest_as_of(
    events_df: DataFrame, history_df: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Return the latest `history_df` row on or before each distinct key and date in `events_df`.

    Both inputs must contain `key_col` and `date_col`, and `history_df` must be unique on them. The result has the
    event's key and date plus the remaining history columns; join it back to complete an as-of join. Window partition
    size is bounded by the number of distinct dates, and each event matches at most one history row.
    """
    value_cols = [
        name for name in history_df.columns if name not in (key_col, date_col)
    ]
    timeline_df = (
        history_df.select(key_col, date_col, F.struct(*value_cols).alias("_state"))
        .unionByName(
            events_df.select(key_col, date_col, F.lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .dropna(subset=[key_col, date_col])
        .distinct()
    )
    as_of_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumn(
            "_state", F.last("_state", ignorenulls=True).over(as_of_window)
        )
        .where(F.col("_asked") & F.col("_state").isNotNull())
        .select(key_col, date_col, "_state.*")
    )


def filter_by_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `stored_df` that match `keys_df`, using predicate pushdown to minimise large table scans.

    Pushes down the first key column's values if there are few, or else the min/max range of every key column, so
    Parquet can skip files and pages that cannot match. A small set of single-column keys needs no join.
    """
    keys_df = keys_df.distinct()
    if not is_broadcastable(stored_df):
        keys_df = materialize(keys_df)
        key_filter, is_exact = _build_key_filter(keys_df)
        stored_df = stored_df.where(key_filter)
        if is_exact:
            return stored_df.select(
                *dict.fromkeys([*keys_df.columns, *stored_df.columns])
            )
    return skew_join(stored_df, keys_df, keys_df.columns, "left_semi")


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch_df` (one per key) whose key is not yet in the large table `stored_df`."""
    return batch_df.join(
        filter_by_keys(stored_df.select(*on), batch_df.select(*on)),
        list(on),
        "left_anti",
    )


def is_in_values(df: DataFrame, name: str, values: Sequence) -> Column:
    """Build a `name IN values` predicate whose per-row cost stays bounded as the number of values grows.

    Small inputs are split into short IN lists, since Parquet only skips pages by individual value for short lists.
    Those lists are scanned linearly for each row, so larger inputs use a single IN, evaluated as one set lookup.
    """
    max_list_size = max(
        1, int(df.sparkSession.conf.get("spark.sql.parquet.pushdown.inFilterThreshold"))
    )
    if len(values) > _MAX_IN_LISTS * max_list_size:
        return F.col(name).isin(list(values))

    def build_in_filter(chunk: Sequence) -> Column:
        mid = len(chunk) // 2
        return (
            F.col(name).isin(list(chunk))
            if len(chunk) <= max_list_size
            else build_in_filter(chunk[:mid]) | build_in_filter(chunk[mid:])
        )

    return build_in_filter(values)


def _build_key_filter(keys_df: DataFrame) -> tuple[Column, bool]:
    """Return a predicate matching all the given distinct keys, and whether it is exact (no false positives)."""
    atomic_cols = [
        field.name for field in keys_df.schema if isinstance(field.dataType, AtomicType)
    ]
    is_single_column = len(keys_df.columns) == 1
    leading_key_df = (
        keys_df if is_single_column else keys_df.select(atomic_cols[0]).distinct()
    )
    leading_values = [row[0] for row in leading_key_df.take(MAX_PUSHED_VALUES + 1)]
    if len(leading_values) <= MAX_PUSHED_VALUES:
        return is_in_values(keys_df, atomic_cols[0], leading_values), is_single_column
    bounds = keys_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in atomic_cols)
    ).first()
    return (
        reduce(
            and_,
            (
                F.col(name).between(low, high)
                for name, (low, high) in zip(atomic_cols, bounds)
            ),
        ),
        False,
    )


def _get_num_tasks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _find_hot_key_hashes(
    facts_df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """For each join key, return the hashes of the top values that are frequent enough to justify replication."""
    if not join_keys:
        return []
    sample_fraction = min(1.0, _SAMPLE_BYTES / max(input_bytes(facts_df), 1))
    hashes_df = facts_df.select(
        F.array(*(F.xxhash64(*on) for on in join_keys)).alias("hashes")
    ).sample(sample_fraction, seed=0)
    counts_df = (
        hashes_df.select(F.posexplode("hashes").alias("key", "value"))
        .groupBy("key", "value")
        .count()
    )
    frequent_df = counts_df.where(
        F.col("count")
        > max(1, _ROWS_PER_REPLICA * _get_num_tasks(facts_df) * sample_fraction)
    )
    top_rows = frequent_df.orderBy(F.desc("count"), "value").take(
        MAX_HOT_KEYS * len(join_keys)
    )
    return [
        [row.value for row in top_rows if row.key == index]
        for index in range(len(join_keys))
    ]


def _deterministic_salt(
    facts_df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> Column:
    """Build a salt that varies across rows with the same key and, unlike a random salt, is stable across task retries.

    The partition ID separates duplicate rows, and other columns separate rows within a partition. Only the first few
    are hashed so column pruning still works on wide tables. Floats are excluded as they may vary between attempts.
    """
    candidate_cols = [
        F.col(f"`{field.name}`")
        for field in facts_df.schema
        if isinstance(field.dataType, _EXACT_KEY_TYPES)
        and not all(field.name in on for on in join_keys)
    ]
    return F.hash(F.spark_partition_id(), *candidate_cols[:_SALT_COLUMNS])


def _salted_join(
    facts_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    num_salts = _get_num_tasks(facts_df)
    key_types = dict(facts_df.dtypes)
    is_hot = F.xxhash64(*(F.col(name).try_cast(key_types[name]) for name in on)).isin(
        hot_hashes
    )
    salted_df = facts_df.withColumn(
        "_salt", F.when(is_hot, F.pmod("_origin", F.lit(num_salts))).otherwise(0)
    )
    replicated_df = other_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
