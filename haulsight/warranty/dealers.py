"""Dealer benchmarks: peer outliers, staffing, pricing, claims and service retention."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.money import sum_money, percent, ratio
from haulsight.operators.joins import skew_join
from haulsight.operators.quantiles import with_group_median
from haulsight.operators.windows import with_preceding_sum, with_group_total
from haulsight.session import materialize
from haulsight.warranty.records import (
    APPROVED,
    DENIED,
    PENDING,
    filter_claims,
    filter_not_null,
    deduplicate_dimension,
    has_status,
    coalesce_to_false,
    is_claim,
    build_latest_sale_lookup,
    lookup,
)

# Scale factor and standard outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_TO_Z = 0.6745
OUTLIER_Z_THRESHOLD = 3.5


def score_peer_outliers(
    dealer_shares: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Compute a modified z-score for each row of `compute_dealer_warranty_shares` and flag high outliers.

    The score uses the median and median absolute deviation (MAD) of the dealer's region.
    """
    shares_with_median = with_group_median(
        dealer_shares.select("dealer_id", "region", "warranty_pct"),
        ["region"],
        "warranty_pct",
        "median",
    )
    deviation = F.col("warranty_pct") - F.col("median")
    shares_with_mad = with_group_median(
        shares_with_median.withColumn("distance", F.abs(deviation)),
        ["region"],
        "distance",
        "mad",
    )
    robust_z = MAD_TO_Z * ratio(deviation, F.col("mad"))
    return shares_with_mad.select(
        "dealer_id",
        "region",
        "warranty_pct",
        F.col("median").cast("double").alias("region_median"),
        F.col("mad").cast("double").alias("region_mad"),
        robust_z.alias("robust_z"),
        coalesce_to_false(robust_z > z_threshold).alias("is_outlier"),
    )


def compute_staffing_risk(
    dealer_shares: DataFrame,
    technicians: DataFrame,
    hired_since: date = date(2023, 1, 1),
    low_rating: int = 2,
) -> DataFrame:
    """Join `compute_dealer_warranty_shares` output to each dealer's current staffing and recent low-rated hires."""
    is_recent_hire = F.col("hire_date") >= hired_since
    staffing_stats = (
        deduplicate_dimension(
            technicians,
            "technician_id",
            "current_dealer_id",
            "hire_date",
            "performance_rating",
        )
        .groupBy(F.col("current_dealer_id").alias("dealer_id"))
        .agg(
            F.count("*").alias("technician_count"),
            F.avg("performance_rating").alias("mean_rating"),
            F.count_if(is_recent_hire).alias("recent_hires"),
            F.count_if(
                is_recent_hire & (F.col("performance_rating") <= low_rating)
            ).alias("recent_low_rated"),
        )
    )
    shares_with_staffing = dealer_shares.select(
        "dealer_id", "warranty_pct", "risk_flag"
    ).join(staffing_stats, "dealer_id", "left")
    return shares_with_staffing.fillna(
        0, ["technician_count", "recent_hires", "recent_low_rated"]
    )


def build_technician_profiles(service: DataFrame, technicians: DataFrame) -> DataFrame:
    """Aggregate warranty billing per dealer and technician, with each technician's share and rank within the dealer."""
    dealer_key = "service_dealer_id"
    billing = materialize(
        filter_not_null(service, dealer_key, "technician_id")
        .groupBy(dealer_key, "technician_id")
        .agg(
            F.count("*").alias("job_count"),
            F.count_if(is_claim()).alias("claim_count"),
            sum_money("service_amount", is_claim()).alias("claim_amount"),
        )
    )
    amount_groups = billing.groupBy(dealer_key, "claim_amount").agg(
        F.count("*").alias("tied"), F.sum("claim_amount").alias("billed")
    )
    amount_groups = with_group_total(
        amount_groups, [dealer_key], dealer_amount="billed"
    )
    amount_ranks = with_preceding_sum(
        amount_groups, [dealer_key], [F.desc("claim_amount")], F.col("tied"), "ahead"
    ).select(
        dealer_key,
        "claim_amount",
        ratio(F.col("claim_amount"), F.col("dealer_amount")).alias("dealer_share"),
        (F.col("ahead") + 1).cast("int").alias("dealer_rank"),
    )
    ranked = skew_join(billing, amount_ranks, [dealer_key, "claim_amount"])
    technician_columns = ("certification_level", "performance_rating")
    profiles = skew_join(
        ranked, *lookup(technicians, "technician_id", *technician_columns), "left"
    )
    return profiles.select(
        *billing.columns, "dealer_share", "dealer_rank", *technician_columns
    )


def compute_service_retention(sales: DataFrame, service: DataFrame) -> DataFrame:
    """Compute retained and lost service business per selling dealer, along with its top competitor.

    Each visit is attributed to the dealer that most recently sold the vehicle.
    """
    visits = filter_not_null(
        service, "chassis_number", "service_dealer_id", "service_date"
    )
    dealer_pair_totals = (
        skew_join(
            visits,
            *build_latest_sale_lookup(
                visits, filter_not_null(sales, "sales_dealer_id")
            ),
        )
        .groupBy("sales_dealer_id", "service_dealer_id")
        .agg(F.count("*").alias("visits"), F.sum("service_amount").alias("amount"))
    )
    is_retained = F.col("sales_dealer_id") == F.col("service_dealer_id")
    top_competitor = F.min(
        F.when(~is_retained, F.struct(-F.col("visits"), "service_dealer_id"))
    )
    return dealer_pair_totals.groupBy("sales_dealer_id").agg(
        F.sum("visits").alias("visit_count"),
        F.sum(F.when(is_retained, F.col("visits")).otherwise(0)).alias(
            "retained_visits"
        ),
        sum_money("amount", is_retained).alias("retained_amount"),
        sum_money("amount", ~is_retained).alias("lost_amount"),
        top_competitor["service_dealer_id"].alias("top_rival_id"),
    )


def compute_sale_discounts(sales: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the discount off list price per dealer and model, and per model overall. Refunds are excluded."""
    paid_sales = filter_not_null(sales, "sales_dealer_id").where(
        F.col("sale_price") > 0
    )
    list_prices = deduplicate_dimension(
        vehicles, "chassis_number", "model", "msrp"
    ).where(F.col("msrp") > 0)
    totals = (
        skew_join(paid_sales, list_prices, ["chassis_number"])
        .groupBy("sales_dealer_id", "model")
        .agg(
            F.count("*").alias("sale_count"),
            sum_money("sale_price").alias("sales_revenue"),
            sum_money("msrp").alias("list_value"),
        )
    )
    return with_group_total(
        totals, ["model"], model_revenue="sales_revenue", model_value="list_value"
    ).select(
        *totals.columns,
        percent(
            F.col("list_value") - F.col("sales_revenue"), F.col("list_value")
        ).alias("discount_pct"),
        percent(
            F.col("model_value") - F.col("model_revenue"), F.col("model_value")
        ).alias("model_discount_pct"),
    )


def compute_status_mix(service: DataFrame) -> DataFrame:
    """Summarise claim statuses per dealer and warranty type. The denial rate counts only approved and denied claims."""
    approved_count, denied_count, pending_count = (
        F.count_if(has_status(status)) for status in (APPROVED, DENIED, PENDING)
    )
    return (
        filter_claims(service)
        .groupBy("service_dealer_id", "warranty_type")
        .agg(
            approved_count.alias("approved_count"),
            denied_count.alias("denied_count"),
            pending_count.alias("pending_count"),
            (F.count("*") - approved_count - denied_count - pending_count).alias(
                "other_count"
            ),
            sum_money("service_amount", has_status(APPROVED)).alias("approved_amount"),
            sum_money("service_amount", has_status(DENIED)).alias("denied_amount"),
            ratio(denied_count, approved_count + denied_count).alias("denial_rate"),
        )
    )


def find_overclaimed_faults(
    service: DataFrame, min_claims: int = 10, min_ratio: int = 2
) -> DataFrame:
    """Find fault codes that a dealer claims at least `min_ratio` times as often as expected from the network's mix."""
    dealer_faults = materialize(
        filter_claims(service, "service_dealer_id", "fault_code")
        .groupBy("service_dealer_id", "fault_code")
        .agg(
            F.count("*").alias("claim_count"),
            sum_money("service_amount").alias("claim_amount"),
            F.count_distinct("technician_id").alias("technician_count"),
        )
    )
    marginals = with_group_total(
        dealer_faults, ["service_dealer_id"], dealer_claims="claim_count"
    )
    marginals = with_group_total(marginals, ["fault_code"], code_claims="claim_count")
    marginals = marginals.withColumn(
        "all_claims", dealer_faults.agg(F.sum("claim_count")).scalar()
    )
    # Cast to decimal because products of counts overflow 64-bit integers on large tables.
    scaled_observed = F.col("claim_count").cast("decimal(18,0)") * F.col("all_claims")
    scaled_expected = F.col("dealer_claims").cast("decimal(18,0)") * F.col(
        "code_claims"
    )
    return marginals.where(
        (F.col("claim_count") >= min_claims)
        & (scaled_observed >= scaled_expected * min_ratio)
    ).select(
        "service_dealer_id",
        "fault_code",
        "claim_count",
        ratio(scaled_expected, F.col("all_claims")).alias("expected_count"),
        ratio(scaled_observed, scaled_expected).alias("excess_ratio"),
        "claim_amount",
        "technician_count",
    )


def estimate_vehicles_served(
    service: DataFrame, log2_sketch_size: int = 13
) -> DataFrame:
    """Estimate distinct vehicle counts per dealer and year, per dealer, per year and overall.

    Theta sketches are built once per dealer and year, then merged for the coarser levels. A sketch is exact up to its
    size, has about 1% error beyond that at the default size, and is unaffected by row order or duplicates.
    """
    sketches = (
        filter_not_null(service, "chassis_number", "service_dealer_id", "service_date")
        .groupBy("service_dealer_id", F.year("service_date").alias("service_year"))
        .agg(
            F.count("*").alias("records"),
            F.theta_sketch_agg(F.xxhash64("chassis_number"), log2_sketch_size).alias(
                "sketch"
            ),
        )
    )
    return sketches.cube("service_dealer_id", "service_year").agg(
        F.sum("records").alias("record_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", log2_sketch_size)).alias(
            "vehicle_estimate"
        ),
    )
