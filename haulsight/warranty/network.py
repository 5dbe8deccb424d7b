"""Graph analysis of dealers linked by consecutive warranty claims on the same vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.operators.graph import (
    symmetrise_edges,
    connected_components,
    propagate_scores,
)
from haulsight.operators.windows import with_group_total, with_previous_row
from haulsight.session import materialize
from haulsight.warranty.records import filter_claims
from haulsight.warranty.revenue import SUSPICIOUS


def build_handover_edges(service: DataFrame) -> DataFrame:
    """Build undirected `(source, target, weight)` edges, counting the vehicles that moved directly between two dealers.

    Each vehicle's claims are ordered by date, then dealer. Only consecutive claims are paired.
    """
    order_columns = ["service_date", "service_dealer_id"]
    visits = (
        filter_claims(service, "chassis_number", *order_columns)
        .select("chassis_number", *order_columns)
        .distinct()
    )
    visits = with_previous_row(visits, ["chassis_number"], order_columns, "previous")
    current_dealer = F.col("service_dealer_id")
    previous_dealer = F.col("previous.service_dealer_id")
    return (
        visits.where(current_dealer != previous_dealer)
        .groupBy(
            F.least(current_dealer, previous_dealer).alias("source"),
            F.greatest(current_dealer, previous_dealer).alias("target"),
        )
        .agg(F.count_distinct("chassis_number").alias("weight"))
    )


def find_claim_rings(service: DataFrame, min_vehicles: int = 3) -> DataFrame:
    """Find connected components of dealers, using only handover edges with at least `min_vehicles` vehicles."""
    edges = materialize(
        build_handover_edges(service).where(F.col("weight") >= min_vehicles)
    )
    degrees = (
        symmetrise_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(F.count("*").alias("link_count"))
    )
    members = (
        connected_components(edges).join(degrees, "node").withColumn("one", F.lit(1))
    )
    return with_group_total(members, ["component"], ring_size="one").select(
        F.col("node").alias("dealer_id"),
        F.col("component").alias("ring_id"),
        "ring_size",
        "link_count",
    )


def propagate_risk(
    dealer_shares: DataFrame,
    service: DataFrame,
    damping: float = 0.85,
    iterations: int = 10,
) -> DataFrame:
    """Propagate a 0-1 risk score along handover edges from the dealers flagged by `compute_dealer_warranty_shares`."""
    flagged_dealers = dealer_shares.where(F.col("risk_flag") == SUSPICIOUS)
    seeds = flagged_dealers.select(
        F.col("dealer_id").alias("node"), F.lit(1.0).alias("seed")
    )
    return propagate_scores(
        build_handover_edges(service), seeds, damping, iterations
    ).select(
        F.col("node").alias("dealer_id"),
        (F.col("seed") > 0).alias("is_flagged"),
        F.col("score").alias("risk_score"),
    )
