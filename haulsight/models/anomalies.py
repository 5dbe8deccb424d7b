"""Unsupervised anomaly scoring of warranty claims, relative to the other claims."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.text import normalise_note, parse_part_names
from haulsight.operators.joins import Lookup, enrich, skew_join
from haulsight.operators.sizing import repartition_small_scan
from haulsight.session import materialize
from haulsight.warranty.claim_checks import (
    INCONSISTENCY_FLAGS,
    find_repeated_repairs,
    with_inconsistency_flags,
)
from haulsight.warranty.records import (
    filter_claims,
    filter_not_null,
    is_claim,
    join_vehicle_model,
)

# Cap each signal's points so that no single signal is enough to mark a claim as anomalous.
MAX_SIGNAL_POINTS = 4.0
# Only the part of a z-score above this threshold contributes points.
Z_SCORE_THRESHOLD = 1.5
# A part is rare for a fault code if it appears in less than this fraction of that fault's claims.
RARE_PART_THRESHOLD = 0.02

_PRIOR_CLAIM_COUNT = 10
_PRIOR_LOG_VARIANCE = 0.1
_CLAIM_COLUMNS = (
    "service_id",
    "chassis_number",
    "service_dealer_id",
    "technician_id",
    "service_date",
    "fault_code",
    "service_amount",
)


def compute_anomaly_scores(
    service: DataFrame, vehicles: DataFrame, sales: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Return one row per claim with the points for each signal, the `reasons` (signals worth at least one point,
    highest first) and an `anomaly_score` that increases from 0 towards 1 with the total points.
    """
    log_amount = F.log(F.col("service_amount").cast("double"))
    claim_features = materialize(
        join_vehicle_model(
            with_inconsistency_flags(filter_claims(service), sales, technicians),
            vehicles,
            "left",
        ).select(
            *_CLAIM_COLUMNS,
            *INCONSISTENCY_FLAGS,
            F.upper("fault_code").alias("fault"),
            F.struct(
                F.upper("fault_code").alias("fault"), F.upper("model").alias("model")
            ).alias("peers"),
            log_amount.alias("log_amount"),
            parse_part_names("parts_replaced").alias("parts"),
            F.unhex(F.md5(normalise_note("technician_notes"))).alias("note"),
        )
    )
    repair_keys = ["chassis_number", "fault_code", "service_date"]
    lookups = [
        _compute_peer_amount_stats(claim_features),
        _count_rare_parts(claim_features),
        _find_shared_values(
            claim_features,
            ["service_dealer_id", "note"],
            "chassis_number",
            "note_vehicles",
        ),
        _find_shared_values(
            claim_features, [*repair_keys, "service_amount"], "service_id", "billings"
        ),
        (
            find_repeated_repairs(service).select(*repair_keys, "days_between"),
            repair_keys,
        ),
        _compute_claim_rate_z_scores(service, "technician_id", "technician_z"),
        _compute_claim_rate_z_scores(service, "service_dealer_id", "dealer_z"),
    ]
    points = {
        name: F.least(F.greatest(value, F.lit(0.0)), F.lit(MAX_SIGNAL_POINTS))
        for name, value in _build_signal_columns().items()
    }
    enriched = enrich(repartition_small_scan(claim_features), lookups)
    scored = enriched.select(
        *_CLAIM_COLUMNS,
        *(value.alias(f"{name}_points") for name, value in points.items()),
    )
    signals = [
        F.struct(F.col(f"{name}_points").alias("points"), F.lit(name).alias("name"))
        for name in points
    ]
    strong_signals = F.filter(
        F.sort_array(F.array(*signals), asc=False), lambda signal: signal["points"] >= 1
    )
    total_points = reduce(add, (F.col(f"{name}_points") for name in points))
    return scored.withColumns(
        {
            "reasons": strong_signals["name"],
            "anomaly_score": 1 - F.exp(-total_points / MAX_SIGNAL_POINTS),
        }
    )


def _build_signal_columns() -> dict[str, Column]:
    def points_if(points: float, condition: Column) -> Column:
        return F.when(condition, points).otherwise(0.0)

    def excess_z_score(z_score: Column) -> Column:
        return F.greatest(z_score - Z_SCORE_THRESHOLD, F.lit(0.0))

    return {
        "amount": excess_z_score(
            (F.col("log_amount") - F.col("peer_mean")) / F.col("peer_spread")
        ),
        "parts": F.log2(1 + F.col("odd_parts")),
        "notes": F.coalesce(
            F.log2(F.col("note_vehicles") - 1), points_if(0.5, F.col("note").isNull())
        ),
        "timing": points_if(1.5, F.col("days_between").isNotNull())
        + points_if(2, F.col("before_sale")),
        "billing": points_if(3, F.col("billings") > 1)
        + points_if(2, F.col("paid_twice")),
        "technician": excess_z_score(F.col("technician_z"))
        + points_if(1.5, F.col("before_hire"))
        + points_if(0.5, F.col("foreign_technician")),
        "dealer": excess_z_score(F.col("dealer_z")),
    }


def _compute_peer_amount_stats(claim_features: DataFrame) -> Lookup:
    """Compute the mean and standard deviation of the log amount per fault and model.

    The variance is shrunk towards a prior to stabilise small groups.
    """
    count = F.count("log_amount")
    variance = (
        F.var_pop("log_amount") * count + _PRIOR_LOG_VARIANCE * _PRIOR_CLAIM_COUNT
    ) / (count + _PRIOR_CLAIM_COUNT)
    peer_stats = claim_features.groupBy("peers").agg(
        F.avg("log_amount").alias("peer_mean"), F.sqrt(variance).alias("peer_spread")
    )
    return peer_stats, ["peers"]


def _count_rare_parts(claim_features: DataFrame) -> Lookup:
    """For each fault and parts list, count the parts that are rarely replaced for that fault."""
    part_lists = materialize(
        filter_not_null(claim_features, "fault")
        .groupBy("fault", "parts")
        .agg(F.count("*").alias("claims"))
    )
    exploded_parts = part_lists.withColumn("part", F.explode("parts"))
    fault_counts = part_lists.groupBy("fault").agg(
        F.sum("claims").alias("fault_claims")
    )
    part_counts = exploded_parts.groupBy("fault", "part").agg(
        F.sum("claims").alias("part_claims")
    )
    rare_parts = part_counts.join(fault_counts, "fault").where(
        F.col("part_claims") < RARE_PART_THRESHOLD * F.col("fault_claims")
    )
    rare_part_counts = (
        skew_join(exploded_parts, rare_parts, ["fault", "part"], "left_semi")
        .groupBy("fault", "parts")
        .count()
    )
    return rare_part_counts.withColumnRenamed("count", "odd_parts"), ["fault", "parts"]


def _find_shared_values(
    claim_features: DataFrame, group_keys: list[str], distinct_column: str, name: str
) -> Lookup:
    """Find the `group_keys` groups with more than one distinct `distinct_column` value, with that count as `name`."""
    counts = (
        filter_not_null(claim_features, *group_keys)
        .groupBy(*group_keys)
        .agg(F.count_distinct(distinct_column).alias(name))
    )
    return counts.where(F.col(name) > 1), group_keys


def _compute_claim_rate_z_scores(
    service: DataFrame, entity_key: str, name: str
) -> Lookup:
    """Compute the z-score of each technician's or dealer's warranty claim rate relative to its peers.

    The variance includes a binomial sampling term, so entities with few jobs get a wider margin.
    """
    claim_rates = materialize(
        filter_not_null(service, entity_key)
        .groupBy(entity_key)
        .agg(F.count("*").alias("jobs"), F.count_if(is_claim()).alias("claims"))
    ).withColumn("share", F.col("claims") / F.col("jobs"))
    job_count = F.col("jobs")
    claim_rate = F.col("share")
    mean, mean_square = (
        claim_rates.agg(
            *(
                F.sum(job_count * value) / F.sum(job_count)
                for value in (claim_rate, claim_rate * claim_rate)
            )
        )
        .fillna(0)
        .first()
    )
    variance = max(mean_square - mean**2, 0.0) + mean * (1 - mean) / job_count
    return claim_rates.select(
        entity_key, F.try_divide(claim_rate - mean, F.sqrt(variance)).alias(name)
    ), [entity_key]
