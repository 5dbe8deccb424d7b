"""Frequent itemset mining with a maximum itemset size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import skew_join
from haulsight.operators.sizing import repartition_small_scan
from haulsight.session import materialize


def find_frequent_itemsets(
    baskets_df: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return every `itemset` with at most `max_size` items and a `basket_count` of at least `min_count`.

    `baskets_df` has `items`, a sorted and deduplicated array, and `copies`, the number of identical baskets. As in
    Apriori (Agrawal and Srikant, 1994), only frequent itemsets are extended, one item at a time. MLlib's FP-growth
    has no size limit, so a single recurring long basket would make it enumerate all of that basket's subsets.
    """
    candidates_df = repartition_small_scan(baskets_df).select(
        F.slice("items", 1, 0).alias("itemset"), F.col("items").alias("later"), "copies"
    )
    frequent_dfs = []
    for _ in range(max_size):
        if frequent_dfs:
            candidates_df = skew_join(
                candidates_df,
                frequent_dfs[-1].select("itemset"),
                ["itemset"],
                "left_semi",
            )
        candidates_df = candidates_df.select(
            "*", F.posexplode("later").alias("position", "item")
        ).select(
            F.array_append("itemset", F.col("item")).alias("itemset"),
            F.slice("later", F.col("position") + 2, F.size("later")).alias("later"),
            "copies",
        )
        counts_df = candidates_df.groupBy("itemset").agg(
            F.sum("copies").alias("basket_count")
        )
        frequent_dfs.append(
            materialize(counts_df.where(F.col("basket_count") >= min_count))
        )
    return reduce(DataFrame.unionByName, frequent_dfs)
