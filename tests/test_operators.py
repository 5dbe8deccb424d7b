import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.operators.blocks import match_in_blocks
from haulsight.operators.graph import connected_components, propagate_scores
from haulsight.operators.itemsets import find_frequent_itemsets
from haulsight.operators.joins import (
    enrich,
    get_latest_as_of,
    skew_join,
    filter_new_rows,
)
from haulsight.operators.quantiles import group_percentile, with_group_median
from haulsight.operators.sizing import measured
from haulsight.operators.substrings import find_phrases
from haulsight.operators.windows import (
    with_preceding_min,
    with_preceding_sum,
    top_per_group,
    with_group_total,
    with_previous_row,
)
from haulsight.session import materialize
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture
def stored(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(rows, schema))


@pytest.fixture
def skewed_rows():
    rng = random.Random(2)
    return [
        (rng.choice(["hot", "hot", "a", "b", None]), position, rng.randint(-5, 30))
        for position in range(300)
    ]


def _get_max_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(stored, skewed_rows, large_plans, how):
    fact_df = stored(
        skewed_rows + skewed_rows[:50], "key string, position int, value int"
    )
    dim_df = stored(
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
        "key string, detail int",
    )
    assert_rows_equal(
        skew_join(fact_df, dim_df, ["key"], how),
        collect_rows(fact_df.join(dim_df, "key", how)),
    )


def test_hot_key_is_distributed_across_partitions(spark, configure, large_plans):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    fact_df = spark.range(30_000, numPartitions=32).select(skewed_key, "id")
    dim_df = (
        spark.range(30_000)
        .groupBy(F.col("id").cast("int").alias("key"))
        .agg(F.max("id").alias("detail"))
    )
    assert _get_max_task_share(fact_df.join(dim_df, "key")) > 0.33
    assert _get_max_task_share(skew_join(fact_df.select("key"), dim_df, ["key"])) < 0.12
    assert (
        _get_max_task_share(enrich(fact_df, [(dim_df.select("key"), ["key"])] * 6))
        < 0.12
    )
    assert (
        _get_max_task_share(
            with_preceding_sum(fact_df, ["key"], ["id"], F.lit(1), "n").where("n >= 0")
        )
        < 0.12
    )


def test_hot_key_from_single_input_partition_is_split(spark, configure, large_plans):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    fact_df = spark.range(30_000, numPartitions=3).select(
        F.greatest("id", F.lit(10_000)).alias("key"), "id"
    )
    dim_df = spark.range(30_000).groupBy(F.col("id").alias("key")).count()
    assert _get_max_task_share(skew_join(fact_df, dim_df, ["key"])) < 0.12


def test_small_table_exploded_past_threshold_is_not_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 50_000)
    small_df = materialize(spark.range(3))
    assert (
        measured(small_df.distinct())[1]
        and measured(small_df.withColumn("copy", F.explode(F.lit([1, 2]))))[1]
    )
    assert not measured(
        small_df.withColumn("copy", F.explode(F.array_repeat(F.lit(0), 100_000)))
    )[1]


def test_as_of_join_returns_latest_row_on_or_before_event(stored):
    history_df = stored(
        [("a", 2, "x"), ("a", 5, None), ("b", 1, "y"), ("a", None, "z")],
        "key string, day int, seller string",
    )
    events_df = stored(
        [("a", day) for day in (1, 2, 2, 4, 9, None)] + [("c", 3), (None, 3)],
        "key string, day int",
    )
    assert_rows_equal(
        get_latest_as_of(events_df, history_df, "key", "day"),
        [("a", 2, "x"), ("a", 4, "x"), ("a", 9, None)],
    )


@pytest.mark.parametrize("pushed_values", [1, 10], ids=["by range", "by value"])
def test_filter_new_rows_drops_existing_keys(
    stored, any_plans, monkeypatch, pushed_values
):
    monkeypatch.setattr("haulsight.operators.joins.MAX_PUSHED_VALUES", pushed_values)
    existing_df = stored([(1,), (2,), (2,), (9,)], "key int")
    assert_rows_equal(
        filter_new_rows(
            stored([(2, "old"), (3, "new")], "key int, note string"),
            existing_df,
            ["key"],
        ),
        [(3, "new")],
    )
    assert_rows_equal(filter_new_rows(stored([], "key int"), existing_df, ["key"]), [])


def test_window_operators_match_reference_implementation(
    stored, skewed_rows, any_plans
):
    df = stored(skewed_rows, "key string, position int, value int")
    df = with_preceding_sum(df, ["key"], ["position"], F.col("value"), "sum")
    df = with_preceding_min(
        df, ["key"], [F.desc("position")], F.col("value"), "later_min"
    )
    df = with_previous_row(df, ["key"], ["position"], "previous").withColumn(
        "previous", F.col("previous.position")
    )
    expected = []
    for key, position, value in skewed_rows:
        group = {pos: amount for row_key, pos, amount in skewed_rows if row_key == key}
        preceding = [pos for pos in group if pos < position]
        later_min = min((group[pos] for pos in group if pos > position), default=None)
        window_values = (
            sum(map(group.get, preceding)),
            later_min,
            max(preceding, default=None),
            sum(group.values()),
        )
        expected.append((key, position, value, *window_values))
    assert_rows_equal(with_group_total(df, ["key"], total="value"), expected)


@pytest.mark.parametrize("limit", [3, 70])
def test_top_per_group_below_and_above_window_group_limit_threshold(
    stored, skewed_rows, configure, large_plans, limit
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    sorted_rows = sorted(skewed_rows, key=lambda row: (-row[2], row[1]))
    groups = (
        [row for row in sorted_rows if row[0] == key] for key in ("hot", "a", "b", None)
    )
    df = stored(skewed_rows, "key string, position int, value int")
    assert_rows_equal(
        top_per_group(df, ["key"], [F.desc("value"), "position"], limit, "place"),
        [(*row, rank) for group in groups for rank, row in enumerate(group[:limit], 1)],
    )


def test_medians_and_percentiles_are_exact(stored, skewed_rows, any_plans):
    amounts = [(key, Decimal(value) / 100) for key, _, value in skewed_rows] + [
        ("two", Decimal("0.01")),
        ("two", Decimal(0)),
    ]
    groups = {
        key: sorted(amount for row_key, amount in amounts if row_key == key)
        for key, _ in amounts
    }
    df = stored([*amounts, ("two", None)], "key string, amount decimal(10,2)")
    assert_rows_equal(
        with_group_median(df, ["key"], "amount", "median", "size")
        .drop("amount")
        .distinct(),
        [(key, len(group), statistics.median(group)) for key, group in groups.items()],
    )
    assert_rows_equal(
        group_percentile(df, ["key"], "amount", 95, "p95"),
        [(key, group[-(-95 * len(group) // 100) - 1]) for key, group in groups.items()],
    )


def test_connected_components_on_chain_star_and_cycle_graphs(stored):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((599, leaf) for leaf in range(500, 599)),
        (900, 901),
        (901, 902),
        (902, 900),
        (950, 950),
    ]
    expected = [
        (node, min_id)
        for min_id, max_id in ((0, 199), (500, 599), (900, 902))
        for node in range(min_id, max_id + 1)
    ]
    assert_rows_equal(
        connected_components(stored(edges, "source int, target int")), expected
    )


def test_propagate_scores_uses_weighted_mean(stored):
    edges_df = stored(
        [("a", "b", 3), ("b", "c", 1)], "source string, target string, weight int"
    )
    seeds_df = stored([("a", 1.0), ("unlinked", 1.0)], "node string, seed double")
    assert_rows_equal(
        propagate_scores(edges_df, seeds_df, 0.5, 2),
        [("a", 1.0, 0.6875), ("b", 0.0, 0.1875), ("c", 0.0, 0.1875)],
    )


def test_frequent_itemsets_match_brute_force_counts(stored):
    rng = random.Random(4)
    baskets = [
        (sorted(rng.sample("abcdefgh", rng.randint(0, 7))), rng.randint(1, 3))
        for _ in range(40)
    ]
    counts = Counter()
    for items, copies in baskets:
        counts.update(
            {
                subset: copies
                for size in (1, 2, 3)
                for subset in combinations(items, size)
            }
        )
    itemsets_df = find_frequent_itemsets(
        stored(baskets, "items array<string>, copies int"), 12, 3
    )
    assert_rows_equal(
        itemsets_df,
        [(list(subset), count) for subset, count in counts.items() if count >= 12],
    )


def test_match_in_blocks_compares_each_row_probe_pair_once(spark, any_plans):
    def make_matcher(probes):
        def match(rows):
            pairs = [
                (row, probe)
                for row in rows["id"].to_pylist()
                for probe in probes["id"].to_pylist()
            ]
            return pa.table(dict(zip(["row", "probe"], zip(*pairs))))

        return match

    pairs_df = match_in_blocks(
        spark.range(30),
        spark.range(7),
        make_matcher,
        StructType.fromDDL("row long, probe long"),
        block_bytes=20,
    )
    assert_rows_equal(
        pairs_df, [(row, probe) for row in range(30) for probe in range(7)]
    )


@pytest.mark.parametrize(
    "phrases", [["a.c", "bc", "bc", "abc abc", "🚚", "B", "", None], [""], []]
)
def test_find_phrases_matches_literal_substrings(stored, any_plans, phrases):
    texts = ["abc abc", "a.c 🚚", "", None]
    matches_df = find_phrases(
        stored(enumerate(texts), "id int, text string"),
        "text",
        stored(zip(phrases), "phrase string"),
        "phrase",
    )
    candidates = {
        (text_id, text, phrase)
        for text_id, text in enumerate(texts)
        for phrase in phrases
        if None not in (text, phrase)
    }
    assert_rows_equal(
        matches_df,
        [(text_id, phrase) for text_id, text, phrase in candidates if phrase in text],
    )
