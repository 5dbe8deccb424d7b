"""Streaming warranty metrics over sales and service records that may arrive out of order.

Records can arrive months late and must still be counted, so no watermark is used. Jobs that need more than one
row of state per dealer keep it in stored tables rather than in Spark's state store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.money import sum_money
from haulsight.operators.joins import filter_new_rows
from haulsight.session import materialize
from haulsight.sources.store import Store, Transaction
from haulsight.streaming.sink import start_stream
from haulsight.warranty.records import (
    REPAIR,
    WARRANTY,
    filter_claims,
    filter_not_null,
    deduplicate_dimension,
)
from haulsight.warranty.revenue import aggregate_revenue_by_dealer, add_risk_columns

DEALER_RISK_TABLE = "dealer_risk"
WEEKLY_FAULTS = "weekly_faults"
COUNTED_CLAIMS = "counted_claims"
REPAIR_EPISODES = "repair_episodes"
REPAIR_DAYS = "repair_days"


def track_dealer_risk(
    dealers_df: DataFrame,
    sales_stream: DataFrame,
    service_stream: DataFrame,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain `dealer_risk` from the sales and service streams, deleting dealers whose revenue falls to 0 or less."""
    unique_dealers_df = deduplicate_dimension(dealers_df, "dealer_id")

    def upsert_dealer_risk(txn: Transaction, batch_df: DataFrame) -> None:
        updated_totals_df = materialize(batch_df)
        if txn.has_rows(DEALER_RISK_TABLE):
            txn.delete(DEALER_RISK_TABLE, updated_totals_df.select("dealer_id"))
        txn.append(
            DEALER_RISK_TABLE,
            add_risk_columns(updated_totals_df).join(
                unique_dealers_df, "dealer_id", "left_semi"
            ),
        )

    return start_stream(
        aggregate_revenue_by_dealer(sales_stream, service_stream),
        store,
        DEALER_RISK_TABLE,
        upsert_dealer_risk,
        every,
        output_mode="update",
    )


def track_weekly_faults(
    service_stream: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain `weekly_faults`, the claim totals per fault code and week, deduplicating redelivered records."""
    group_keys = ["fault_code", "week_start"]
    dedup_keys = ["service_date", "service_id", "fault_code", "billed"]
    # Wrap the amount in a struct so that null amounts compare as equal.
    claims_stream = (
        filter_claims(service_stream, *dedup_keys[:3])
        .withColumn("billed", F.struct("service_amount"))
        .select(*dedup_keys)
    )

    def upsert_weekly_totals(txn: Transaction, batch_df: DataFrame) -> None:
        new_claims_df = batch_df.distinct()
        txn.ensure_keyed(COUNTED_CLAIMS, new_claims_df, dedup_keys[:2])
        if txn.has_rows(COUNTED_CLAIMS):
            new_claims_df = materialize(new_claims_df)
            new_claims_df = materialize(
                filter_new_rows(
                    new_claims_df,
                    txn.read(COUNTED_CLAIMS, near=new_claims_df),
                    dedup_keys,
                )
            )
        totals_df = txn.append(COUNTED_CLAIMS, new_claims_df).select(
            "fault_code",
            F.trunc("service_date", "week").alias("week_start"),
            F.lit(1).alias("claim_count"),
            F.col("billed.service_amount").alias("claim_amount"),
        )
        if txn.has_rows(WEEKLY_FAULTS):
            totals_df = totals_df.unionByName(
                txn.lookup(WEEKLY_FAULTS, totals_df.select(*group_keys))
            )
        agg_exprs = [
            F.sum("claim_count").alias("claim_count"),
            sum_money("claim_amount").alias("claim_amount"),
        ]
        txn.upsert(
            WEEKLY_FAULTS, totals_df.groupBy(*group_keys).agg(*agg_exprs), group_keys
        )

    return start_stream(
        claims_stream, store, WEEKLY_FAULTS, upsert_weekly_totals, every
    )


def track_repair_episodes(
    service_stream: DataFrame,
    store: Store,
    max_gap_days: int = 30,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain `repair_episodes`: per-vehicle sessions of two or more repair days with gaps of at most `max_gap_days`.

    A late record can extend or merge episodes, so the episodes of every vehicle in a batch are recomputed from its
    stored daily totals. Other vehicles are unaffected.
    """
    repairs_stream = filter_not_null(
        service_stream, "chassis_number", "service_date"
    ).where(F.col("service_type").isin(WARRANTY, REPAIR))

    def recompute_episodes(txn: Transaction, batch_df: DataFrame) -> None:
        agg_exprs = [
            F.count("*").alias("records"),
            sum_money("service_amount").alias("amount"),
        ]
        daily_totals_df = batch_df.groupBy("chassis_number", "service_date").agg(
            *agg_exprs
        )
        txn.ensure_keyed(REPAIR_DAYS, daily_totals_df, ["chassis_number"])
        daily_totals_df = txn.append(REPAIR_DAYS, daily_totals_df)
        if txn.has_rows(REPAIR_EPISODES):
            affected_vehicles_df = daily_totals_df.select("chassis_number").distinct()
            txn.delete(REPAIR_EPISODES, affected_vehicles_df)
            daily_totals_df = txn.lookup(REPAIR_DAYS, affected_vehicles_df)
        txn.append(REPAIR_EPISODES, _sessionize_repairs(daily_totals_df, max_gap_days))

    input_stream = repairs_stream.select(
        "chassis_number", "service_date", "service_amount"
    )
    return start_stream(input_stream, store, REPAIR_EPISODES, recompute_episodes, every)


def _sessionize_repairs(daily_totals_df: DataFrame, max_gap_days: int) -> DataFrame:
    vehicle_window = Window.partitionBy("chassis_number").orderBy("service_date")
    gap_days = F.datediff("service_date", F.lag("service_date").over(vehicle_window))
    return (
        daily_totals_df.groupBy("chassis_number", "service_date")
        .agg(F.sum("records").alias("records"), sum_money("amount").alias("amount"))
        .withColumn("episode", F.count_if(gap_days > max_gap_days).over(vehicle_window))
        .groupBy("chassis_number", "episode")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            F.count("*").alias("visit_days"),
            F.sum("records").alias("record_count"),
            sum_money("amount").alias("total_amount"),
        )
        .where(F.col("visit_days") > 1)
        .drop("episode")
    )
