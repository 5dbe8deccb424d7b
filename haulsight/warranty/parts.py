"""Part replacement frequency and co-occurrence analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.text import parse_part_names
from haulsight.operators.itemsets import find_frequent_itemsets
from haulsight.session import materialize
from haulsight.warranty.records import (
    filter_claims,
    filter_not_null,
    is_claim,
    join_vehicle_model,
)


def compute_usage_by_model(service: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count replacements per model and part, with the share claimed under warranty."""
    return (
        join_vehicle_model(filter_not_null(service, "parts_replaced"), vehicles, "left")
        .withColumn("part_name", F.explode(parse_part_names("parts_replaced")))
        .groupBy("model", "part_name")
        .agg(
            F.count("*").alias("job_count"),
            F.count_if(is_claim()).alias("claim_count"),
            F.count_distinct("chassis_number").alias("vehicle_count"),
        )
        .withColumn("warranty_share", F.col("claim_count") / F.col("job_count"))
    )


def find_frequent_part_sets(
    service: DataFrame,
    min_claims: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more parts across claims, with their support and lift."""
    baskets = materialize(
        filter_claims(service, "parts_replaced")
        .groupBy(parse_part_names("parts_replaced").alias("items"))
        .agg(F.count("*").alias("copies"))
    ).where(F.size("items") > 0)
    total_claims = baskets.agg(F.sum("copies")).first()[0] or 1
    itemsets = find_frequent_itemsets(
        baskets, max(min_claims, math.ceil(total_claims * min_support)), max_size
    )
    itemsets = itemsets.withColumn("support", F.col("basket_count") / total_claims)
    single_part_support = itemsets.where(F.size("itemset") == 1).select(
        F.col("itemset")[0].alias("part"), F.col("support").alias("part_support")
    )
    return (
        itemsets.where(F.size("itemset") > 1)
        .withColumn("part", F.explode("itemset"))
        .join(single_part_support, "part")
        .groupBy(
            F.col("itemset").alias("part_names"),
            F.col("basket_count").alias("claim_count"),
            "support",
        )
        .agg((F.col("support") / F.product("part_support")).alias("lift"))
    )
