"""Warranty cost, reliability and service history by truck model and by vehicle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.money import sum_money, ratio
from haulsight.operators.joins import enrich, skew_join
from haulsight.operators.windows import (
    with_preceding_sum,
    top_per_group,
    with_group_total,
)
from haulsight.session import materialize
from haulsight.warranty.records import (
    filter_claims,
    filter_not_null,
    deduplicate_dimension,
    build_latest_sale_lookup,
    lookup,
    join_vehicle_model,
)

VISIT_FIELDS = (
    "service_date",
    "service_id",
    "service_dealer_id",
    "service_type",
    "fault_code",
    "service_amount",
)


def compute_cost_by_model(vehicles: DataFrame, service: DataFrame) -> DataFrame:
    """Compute warranty cost per vehicle for each model and model year, including vehicles without claims."""
    claim_totals = (
        filter_claims(service, "chassis_number")
        .groupBy("chassis_number")
        .agg(F.count("*").alias("claims"), F.sum("service_amount").alias("amount"))
    )
    return (
        deduplicate_dimension(
            vehicles, "chassis_number", "model", "year", "reliability_rating"
        )
        .join(claim_totals, "chassis_number", "left")
        .groupBy("model", F.col("year").alias("model_year"))
        .agg(
            F.count("*").alias("vehicle_count"),
            F.count("claims").alias("claimed_vehicles"),
            F.coalesce(F.sum("claims"), F.lit(0)).alias("claim_count"),
            sum_money("amount").alias("claim_amount"),
            ratio(sum_money("amount"), F.count("*")).alias("cost_per_vehicle"),
            F.avg("reliability_rating").alias("mean_reliability"),
        )
    )


def find_costliest_faults(
    service: DataFrame, vehicles: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each model's top fault codes by cost, with their cumulative share of the model's total warranty cost."""
    faults = (
        join_vehicle_model(filter_claims(service, "fault_code"), vehicles)
        .groupBy("model", "fault_code")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("chassis_number").alias("vehicle_count"),
            sum_money("service_amount").alias("claim_amount"),
        )
    )
    faults = with_group_total(faults, ["model"], model_amount="claim_amount")
    ranked = top_per_group(
        faults, ["model"], [F.desc("claim_amount"), "fault_code"], limit, "fault_rank"
    )
    running_total = F.sum("claim_amount").over(
        Window.partitionBy("model").orderBy("fault_rank")
    )
    return ranked.select(
        "model",
        "fault_rank",
        "fault_code",
        "claim_count",
        "vehicle_count",
        "claim_amount",
        ratio(running_total, F.col("model_amount")).alias("cumulative_share"),
    )


def detect_fault_spikes(
    service: DataFrame,
    baseline_weeks: int = 26,
    min_weeks: int = 8,
    min_claims: int = 5,
    min_z: int = 3,
) -> DataFrame:
    """Find weeks in which a fault code's claim count is at least `min_z` standard deviations above its trailing mean.

    Weeks without claims count as zero, but weeks before the first claim of any code are excluded from the baseline.
    A week needs at least `min_weeks` of history to be scored. Counts are assumed to be Poisson-distributed, with the
    standard deviation floored at one claim.
    """
    weekly_claims = materialize(
        filter_claims(service, "fault_code", "service_date")
        .groupBy("fault_code", F.trunc("service_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("claim_count"),
            sum_money("service_amount").alias("claim_amount"),
        )
    )
    epoch_day = F.unix_date("week_start")
    observed_weeks = F.least(
        (epoch_day - F.lit(weekly_claims.agg(F.min(epoch_day)).first()[0])) / 7,
        F.lit(baseline_weeks),
    )
    baseline_window = (
        Window.partitionBy("fault_code")
        .orderBy(epoch_day)
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline_total = F.coalesce(F.sum("claim_count").over(baseline_window), F.lit(0))
    baseline_mean = F.col("usual_count")
    return (
        weekly_claims.withColumn(
            "usual_count",
            F.when(
                observed_weeks >= max(min_weeks, 1), baseline_total / observed_weeks
            ),
        )
        .withColumn(
            "z_score",
            (F.col("claim_count") - baseline_mean)
            / F.sqrt(F.greatest(baseline_mean, F.lit(1.0))),
        )
        .where((F.col("claim_count") >= min_claims) & (F.col("z_score") >= min_z))
    )


def compute_claim_free_survival(
    vehicles: DataFrame, sales: DataFrame, service: DataFrame, period_days: int = 30
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of each model's claim-free share of vehicles, by period since first sale.

    Observation ends on the latest service date; vehicles without a claim by then are censored.
    """
    first_sales = deduplicate_dimension(sales, "chassis_number", "sale_date")
    first_claims = (
        skew_join(
            filter_claims(service, "service_date"), first_sales, ["chassis_number"]
        )
        .where(F.col("service_date") >= F.col("sale_date"))
        .groupBy("chassis_number")
        .agg(F.min("service_date").alias("claim_date"))
    )
    age_period = F.floor(
        F.datediff(F.coalesce("claim_date", "end_date"), "sale_date") / period_days
    ).cast("int")
    event_counts = (
        deduplicate_dimension(
            filter_not_null(vehicles, "model"), "chassis_number", "model"
        )
        .join(first_sales, "chassis_number")
        .withColumn("end_date", service.agg(F.max("service_date")).scalar())
        .where(F.col("sale_date") <= F.col("end_date"))
        .join(first_claims, "chassis_number", "left")
        .groupBy("model", age_period.alias("age_period"))
        .agg(
            F.count("claim_date").alias("first_claims"),
            F.count_if(F.col("claim_date").isNull()).alias("censored"),
        )
    )
    age_window = Window.partitionBy("model").orderBy("age_period")
    at_risk = F.sum(F.col("first_claims") + F.col("censored")).over(
        age_window.orderBy(F.desc("age_period"))
    )
    return event_counts.select(
        "model", "age_period", at_risk.alias("at_risk"), "first_claims", "censored"
    ).withColumn(
        "survival",
        F.product(1 - F.col("first_claims") / F.col("at_risk")).over(age_window),
    )


def build_service_histories(service: DataFrame) -> DataFrame:
    """Return one row per vehicle, with its distinct visits in chronological order.

    Each row must fit in memory. If a placeholder chassis number can accumulate many millions of visits, use
    `paginate_service_histories` instead.
    """
    return (
        _distinct_visits(service)
        .groupBy("chassis_number")
        .agg(
            F.count("*").alias("visit_count"),
            F.size(F.collect_set("service_dealer_id"))
            .cast("bigint")
            .alias("dealer_count"),
            sum_money("service_amount").alias("total_amount"),
            F.max("service_date").alias("last_service_date"),
            _collect_history(),
        )
    )


def paginate_service_histories(service: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each vehicle's full history into numbered pages of at most `page_size` visits to bound row size."""
    numbered_visits = with_preceding_sum(
        _distinct_visits(service),
        ["chassis_number"],
        VISIT_FIELDS,
        F.lit(1),
        "earlier_visits",
    )
    page_number = (F.floor(F.col("earlier_visits") / page_size) + 1).alias(
        "page_number"
    )
    return numbered_visits.groupBy("chassis_number", page_number).agg(
        F.count("*").alias("visit_count"),
        sum_money("service_amount").alias("total_amount"),
        _collect_history(),
    )


def build_service_mart(
    service: DataFrame,
    dealers: DataFrame,
    vehicles: DataFrame,
    technicians: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """Return exactly one row per service record, enriched with its dealer, vehicle, technician and latest prior sale."""
    lookups = [
        lookup(
            dealers.withColumnRenamed("dealer_id", "service_dealer_id"),
            "service_dealer_id",
            "dealer_name",
            "region",
        ),
        lookup(
            technicians, "technician_id", "certification_level", "performance_rating"
        ),
        lookup(vehicles, "chassis_number", "model", "year"),
        build_latest_sale_lookup(service, sales),
    ]
    return enrich(service, lookups).select(
        "service_id",
        "chassis_number",
        "service_date",
        "service_type",
        "service_amount",
        "dealer_name",
        "region",
        "model",
        F.col("year").alias("model_year"),
        "certification_level",
        "performance_rating",
        "sales_dealer_id",
        F.datediff("service_date", "sale_date").alias("days_since_sale"),
    )


def _distinct_visits(service: DataFrame) -> DataFrame:
    return (
        filter_not_null(service, "chassis_number")
        .select("chassis_number", *VISIT_FIELDS)
        .distinct()
    )


def _collect_history() -> Column:
    return F.sort_array(F.collect_list(F.struct(*VISIT_FIELDS))).alias("history")
