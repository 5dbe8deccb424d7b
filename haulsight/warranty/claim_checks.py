"""Rules that flag suspicious warranty claims for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.money import MONEY_TYPE, sum_money
from haulsight.functions.text import normalise_note
from haulsight.operators.joins import enrich, get_latest_as_of, skew_join
from haulsight.operators.quantiles import with_group_median
from haulsight.warranty.records import (
    APPROVED,
    MAINTENANCE,
    filter_claims,
    filter_not_null,
    deduplicate_dimension,
    has_status,
    coalesce_to_false,
    is_claim,
    lookup,
    join_vehicle_model,
)

INCONSISTENCY_FLAGS = ("before_sale", "before_hire", "foreign_technician", "paid_twice")
BILLING_KEY_COLUMNS = ("chassis_number", "service_date", "fault_code", "service_amount")
INFLATION_FACTOR = 2


def find_repeated_repairs(service: DataFrame, within_days: int = 30) -> DataFrame:
    """Find repairs claimed within `within_days` of the previous one for the same vehicle and fault.

    Claims on the same day count as one repair, which also limits each window partition to one row per day.
    """
    repairs = (
        filter_claims(service, "chassis_number", "fault_code", "service_date")
        .groupBy("chassis_number", "fault_code", "service_date")
        .agg(F.min("service_dealer_id").alias("service_dealer_id"))
    )
    date_window = Window.partitionBy("chassis_number", "fault_code").orderBy(
        "service_date"
    )
    return (
        repairs.withColumn("previous_date", F.lag("service_date").over(date_window))
        .withColumn("previous_dealer_id", F.lag("service_dealer_id").over(date_window))
        .withColumn("days_between", F.datediff("service_date", "previous_date"))
        .where(F.col("days_between") <= within_days)
        .withColumn(
            "same_dealer",
            coalesce_to_false(
                F.col("service_dealer_id") == F.col("previous_dealer_id")
            ),
        )
    )


def find_duplicate_billing_keys(service: DataFrame) -> DataFrame:
    """Return `(work, first_id)` for each billing key (vehicle, date, fault, amount) with multiple service ids."""
    id_ranges = (
        _with_billing_key(service)
        .groupBy("work")
        .agg(F.min("service_id").alias("first_id"), F.max("service_id").alias("last"))
    )
    return id_ranges.where(F.col("first_id") < F.col("last")).drop("last")


def find_double_billing(service: DataFrame) -> DataFrame:
    """Return each duplicate billing key with its service ids and the excess amount billed.

    Ids are collected only for the keys from `find_duplicate_billing_keys`.
    """
    claim_count = F.size("service_ids").cast("bigint")
    return (
        skew_join(
            _with_billing_key(service),
            find_duplicate_billing_keys(service),
            ["work"],
            "left_semi",
        )
        .groupBy(*BILLING_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("service_id")).alias("service_ids"),
            F.size(F.collect_set("service_dealer_id"))
            .cast("bigint")
            .alias("dealer_count"),
        )
        .select(
            *BILLING_KEY_COLUMNS,
            claim_count.alias("claim_count"),
            "service_ids",
            "dealer_count",
            (F.col("service_amount") * (claim_count - 1))
            .cast(MONEY_TYPE)
            .alias("excess_amount"),
        )
    )


def find_inflated_amounts(
    service: DataFrame, vehicles: DataFrame | None, factor: int = INFLATION_FACTOR
) -> DataFrame:
    """Find claims above `factor` times the exact median of positive claim amounts for the same model and fault.

    Pass `vehicles=None` if `service` already has a `model` column.
    """
    positive_claims = filter_claims(service, "fault_code").where(
        F.col("service_amount") > 0
    )
    claims_with_model = (
        filter_not_null(positive_claims, "model")
        if vehicles is None
        else join_vehicle_model(positive_claims, vehicles)
    )
    claim_amounts = claims_with_model.select(
        "service_id", "service_dealer_id", "model", "fault_code", "service_amount"
    )
    return (
        with_group_median(
            claim_amounts,
            ["model", "fault_code"],
            "service_amount",
            "peer_median",
            "peer_count",
        )
        .where(F.col("service_amount") > F.col("peer_median") * factor)
        .withColumn("peer_median", F.col("peer_median").cast("decimal(11,3)"))
    )


def find_copied_notes(
    service: DataFrame, min_vehicles: int = 3, normalised: bool = False
) -> DataFrame:
    """Find notes that a dealer reuses on claims for at least `min_vehicles` vehicles, ignoring case and whitespace.

    Set `normalised` if `normalise_note` has already been applied to `technician_notes`.
    """
    hashed_notes = (
        filter_claims(
            service, "service_dealer_id", "chassis_number", "technician_notes"
        )
        .withColumn(
            "note_text",
            (
                F.col("technician_notes")
                if normalised
                else normalise_note("technician_notes")
            ),
        )
        .withColumn("digest", F.xxhash64("service_dealer_id", "note_text"))
    )
    # Nearly all notes are unique, so pre-filter on hash counts to keep their text out of the shuffle.
    repeated_hashes = (
        hashed_notes.groupBy("digest")
        .count()
        .where(F.col("count") >= min_vehicles)
        .select("digest")
    )
    return (
        skew_join(hashed_notes, repeated_hashes, ["digest"], "left_semi")
        .groupBy("service_dealer_id", "note_text")
        .agg(
            F.count_distinct("chassis_number").alias("vehicle_count"),
            F.count_distinct("technician_id").alias("technician_count"),
            F.count("*").alias("claim_count"),
            sum_money("service_amount").alias("claim_amount"),
        )
        .where(
            F.col("note_text").isNotNull() & (F.col("vehicle_count") >= min_vehicles)
        )
    )


def find_odometer_rollbacks(service: DataFrame) -> DataFrame:
    """Find dates on which a vehicle's maximum odometer reading is lower than on its previous service date."""
    readings = (
        filter_not_null(service, "chassis_number", "service_date", "mileage")
        .groupBy("chassis_number", "service_date")
        .agg(
            F.max("mileage").alias("mileage"),
            F.bool_or(coalesce_to_false(is_claim())).alias("has_claim"),
        )
    )
    date_window = Window.partitionBy("chassis_number").orderBy("service_date")
    previous_mileage = F.lag("mileage").over(date_window)
    return readings.select(
        "chassis_number",
        "service_date",
        "mileage",
        F.lag("service_date").over(date_window).alias("previous_date"),
        previous_mileage.alias("previous_mileage"),
        (previous_mileage.cast("bigint") - F.col("mileage")).alias("miles_lost"),
        "has_claim",
    ).where(F.col("miles_lost") > 0)


def with_inconsistency_flags(
    claims: DataFrame, sales: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Add the `INCONSISTENCY_FLAGS` columns to each claim. A flag is false when the data it needs is missing."""
    dealer_assignments = filter_not_null(
        technicians, "technician_id", "current_dealer_id"
    ).select(
        "technician_id",
        F.col("current_dealer_id").alias("service_dealer_id"),
        F.lit(True).alias("works_there"),
    )
    enriched = enrich(
        claims,
        [
            lookup(sales, "chassis_number", "sale_date"),
            lookup(technicians, "technician_id", "hire_date", "current_dealer_id"),
            (dealer_assignments.distinct(), ["technician_id", "service_dealer_id"]),
        ],
    )
    has_dealer_ids = (
        F.col("service_dealer_id").isNotNull() & F.col("current_dealer_id").isNotNull()
    )
    return enriched.select(
        *claims.columns,
        coalesce_to_false(F.col("service_date") < F.col("sale_date")).alias(
            "before_sale"
        ),
        coalesce_to_false(F.col("service_date") < F.col("hire_date")).alias(
            "before_hire"
        ),
        (has_dealer_ids & F.col("works_there").isNull()).alias("foreign_technician"),
        coalesce_to_false(has_status(APPROVED) & (F.col("customer_pay") == "Y")).alias(
            "paid_twice"
        ),
    )


def find_inconsistent_claims(
    service: DataFrame, sales: DataFrame, technicians: DataFrame
) -> DataFrame:
    """Find claims that predate the sale or hire date, list another dealer's technician, or were paid twice.

    A claim is paid twice if it is both approved under warranty and paid by the customer.
    """
    return (
        with_inconsistency_flags(filter_claims(service), sales, technicians)
        .where(F.greatest(*INCONSISTENCY_FLAGS))
        .select(
            "service_id",
            "chassis_number",
            "service_dealer_id",
            "technician_id",
            *INCONSISTENCY_FLAGS,
        )
    )


def find_claims_without_maintenance(
    service: DataFrame, sales: DataFrame, max_days: int = 365
) -> DataFrame:
    """Find claims made more than `max_days` after the vehicle's last maintenance or first sale, whichever is later."""
    join_keys = ["chassis_number", "service_date"]
    maintenance_dates = service.where(F.col("service_type") == MAINTENANCE).select(
        *join_keys
    )
    baseline_dates = maintenance_dates.union(
        deduplicate_dimension(sales, "chassis_number", "sale_date")
    ).distinct()
    claims = filter_claims(service, *join_keys)
    latest_baselines = get_latest_as_of(
        claims,
        baseline_dates.withColumn("last_care_date", F.col("service_date")),
        *join_keys,
    )
    return (
        skew_join(
            claims,
            latest_baselines.where(
                F.datediff("service_date", "last_care_date") > max_days
            ),
            join_keys,
        )
        .select(
            "service_id",
            *join_keys,
            "service_dealer_id",
            "service_amount",
            "last_care_date",
        )
        .withColumn(
            "days_without_maintenance", F.datediff("service_date", "last_care_date")
        )
    )


def find_multi_dealer_technician_days(service: DataFrame) -> DataFrame:
    """Find dates on which a technician appears on warranty claims from more than one dealer."""
    return (
        filter_claims(service, "technician_id", "service_date", "service_dealer_id")
        .groupBy("technician_id", "service_date")
        .agg(
            F.count_distinct("service_dealer_id").alias("dealer_count"),
            F.count("*").alias("claim_count"),
            sum_money("service_amount").alias("claim_amount"),
        )
        .where(F.col("dealer_count") > 1)
    )


def compute_amount_quantiles(
    service: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute approximate p50, p90 and p99 claim amounts per fault code, plus an overall row with a null code."""
    quantiles = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    estimates = F.percentile_approx(
        "service_amount", list(quantiles.values()), int(1 / relative_error)
    )
    return (
        filter_claims(service, "fault_code", "service_amount")
        .rollup("fault_code")
        .agg(
            F.count("*").alias("claim_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _with_billing_key(service: DataFrame) -> DataFrame:
    # A struct key makes the comparison null-safe, so null fault codes match each other.
    positive_claims = filter_claims(
        service, "service_id", "chassis_number", "service_date"
    ).where(F.col("service_amount") > 0)
    return positive_claims.withColumn("work", F.struct(*BILLING_KEY_COLUMNS))
