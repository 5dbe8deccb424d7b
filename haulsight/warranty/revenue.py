"""Dealer revenue, and the share of it that comes from warranty work.

Sales are attributed to the selling dealer and service to the servicing dealer. Negative amounts and duplicate rows
are included; claim status and payer are ignored. Facts are aggregated per dealer before any join.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.money import MONEY_TYPE, sum_money, percent
from haulsight.operators.joins import skew_join
from haulsight.warranty.records import (
    MAINTENANCE,
    REPAIR,
    WARRANTY,
    filter_not_null,
    deduplicate_dimension,
)

# The warranty percentage at or above which a dealer is flagged, and the two risk flag values.
RISK_THRESHOLD = Decimal("6.0")
SUSPICIOUS, NORMAL = "🚨 SUSPICIOUS", "Normal"

SALE = "SALE"
REVENUE_TYPE_BY_COLUMN = {
    "sales_revenue": SALE,
    "warranty_revenue": WARRANTY,
    "maintenance_revenue": MAINTENANCE,
    "repair_revenue": REPAIR,
}
REVENUE_COLUMNS = (*REVENUE_TYPE_BY_COLUMN, "total_revenue")


def build_revenue_facts(sales: DataFrame, service: DataFrame) -> DataFrame:
    """Union sales with warranty, maintenance and repair work as `(dealer_id, day, kind, amount)`; batch or streaming."""
    sales_facts = sales.select(
        "sales_dealer_id", "sale_date", F.lit(SALE), "sale_price"
    )
    service_facts = service.where(
        F.col("service_type").isin(WARRANTY, MAINTENANCE, REPAIR)
    ).select("service_dealer_id", "service_date", "service_type", "service_amount")
    return filter_not_null(
        sales_facts.union(service_facts).toDF("dealer_id", "day", "kind", "amount"),
        "dealer_id",
    )


def build_revenue_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute `REVENUE_COLUMNS` from the output of `build_revenue_facts`."""
    subtotals = [
        sum_money("amount", F.col("kind") == kind).alias(name)
        for name, kind in REVENUE_TYPE_BY_COLUMN.items()
    ]
    return [*subtotals, sum_money("amount").alias("total_revenue")]


def warranty_pct() -> Column:
    return percent(F.col("warranty_revenue"), F.col("total_revenue"))


def risk_flag(pct_column: str, threshold: Decimal = RISK_THRESHOLD) -> Column:
    """Return the risk flag for an already rounded percentage, so 5.995 is compared as 6.00."""
    return F.when(F.col(pct_column) >= F.lit(threshold), SUSPICIOUS).otherwise(NORMAL)


def add_risk_columns(
    revenue: DataFrame, threshold: Decimal = RISK_THRESHOLD
) -> DataFrame:
    """Keep the rows with positive total revenue, and add their `warranty_pct` and `risk_flag`."""
    positive_revenue = revenue.where(F.col("total_revenue") > 0).withColumn(
        "warranty_pct", warranty_pct()
    )
    return positive_revenue.withColumn(
        "risk_flag", risk_flag("warranty_pct", threshold)
    )


def aggregate_revenue_by_dealer(sales: DataFrame, service: DataFrame) -> DataFrame:
    """Sum revenue for every dealer id in the facts, including unknown dealers; batch or streaming."""
    return (
        build_revenue_facts(sales, service)
        .groupBy("dealer_id")
        .agg(*build_revenue_aggregates())
    )


def compute_revenue_mix(
    dealers: DataFrame, sales: DataFrame, service: DataFrame
) -> DataFrame:
    """Return every row of `dealers` with its sales, warranty, maintenance, repair and total revenue."""
    amounts = (
        F.coalesce(name, F.lit(0)).cast(MONEY_TYPE).alias(name)
        for name in REVENUE_COLUMNS
    )
    joined = skew_join(
        dealers, aggregate_revenue_by_dealer(sales, service), ["dealer_id"], "left"
    )
    return joined.select("dealer_id", "dealer_name", "region", *amounts)


def rank_dealers_by_warranty_risk(
    dealers: DataFrame,
    sales: DataFrame,
    service: DataFrame,
    threshold: Decimal = RISK_THRESHOLD,
    limit: int = 10,
) -> DataFrame:
    """Return the top `limit` dealers by warranty share of revenue, in descending order."""
    tie_breakers = (
        F.asc_nulls_last(name) for name in ("dealer_id", "dealer_name", "region")
    )
    dealer_risk = add_risk_columns(
        compute_revenue_mix(dealers, sales, service), threshold
    )
    return (
        dealer_risk.orderBy(F.desc("warranty_pct"), *tie_breakers)
        .limit(limit)
        .drop("dealer_id")
    )


def compute_dealer_warranty_shares(
    dealers: DataFrame, sales: DataFrame, service: DataFrame
) -> DataFrame:
    """Return the region, revenue, warranty share and risk flag for each known dealer id with positive revenue."""
    return add_risk_columns(aggregate_revenue_by_dealer(sales, service)).join(
        deduplicate_dimension(dealers, "dealer_id", "region"), "dealer_id"
    )


def compute_warranty_trend(
    dealers: DataFrame, sales: DataFrame, service: DataFrame, months: int = 12
) -> DataFrame:
    """Return each known dealer's revenue per month with activity, and its warranty share over the trailing `months`."""
    monthly_revenue = (
        filter_not_null(build_revenue_facts(sales, service), "day")
        .groupBy("dealer_id", F.trunc("day", "month").alias("month_start"))
        .agg(*build_revenue_aggregates())
        .join(deduplicate_dimension(dealers, "dealer_id"), "dealer_id", "left_semi")
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    trailing_window = (
        Window.partitionBy("dealer_id").orderBy(month_index).rangeBetween(1 - months, 0)
    )
    trailing_pct = percent(
        F.sum("warranty_revenue").over(trailing_window),
        F.sum("total_revenue").over(trailing_window),
    )
    return monthly_revenue.select(
        "dealer_id",
        "month_start",
        "warranty_revenue",
        "total_revenue",
        trailing_pct.alias("trailing_pct"),
    ).withColumn("risk_flag", risk_flag("trailing_pct"))


def find_flagged_periods(trend: DataFrame) -> DataFrame:
    """Group each dealer's consecutive flagged rows from `compute_warranty_trend` into periods (gaps and islands).

    Each period has its first, last and cleared month, peak warranty share and warranty revenue.
    """
    dealer_window = Window.partitionBy("dealer_id").orderBy("month_start")
    is_flagged = F.col("risk_flag") == SUSPICIOUS
    return (
        trend.withColumn("spell", F.count_if(~is_flagged).over(dealer_window))
        .withColumn("next_month", F.lead("month_start").over(dealer_window))
        .where(is_flagged)
        .groupBy("dealer_id", "spell")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.max_by("next_month", "month_start").alias("cleared_month"),
            F.max("trailing_pct").alias("peak_pct"),
            sum_money("warranty_revenue").alias("warranty_revenue"),
        )
        .drop("spell")
    )


def rollup_revenue_by_region(
    dealers: DataFrame, sales: DataFrame, service: DataFrame
) -> DataFrame:
    """Roll up known dealers' revenue by region and year, with regional subtotals and a grand total."""
    yearly_revenue = (
        build_revenue_facts(sales, service)
        .groupBy("dealer_id", F.year("day").alias("revenue_year"))
        .agg(*build_revenue_aggregates())
        .join(deduplicate_dimension(dealers, "dealer_id", "region"), "dealer_id")
    )
    rollup_level = F.when(F.grouping("region") == 1, "ALL").when(
        F.grouping("revenue_year") == 1, "REGION"
    )
    amount_columns = ("sales_revenue", "warranty_revenue", "total_revenue")
    return (
        yearly_revenue.rollup("region", "revenue_year")
        .agg(
            rollup_level.otherwise("REGION_YEAR").alias("rollup_level"),
            F.count_distinct("dealer_id").alias("dealer_count"),
            *(sum_money(name).alias(name) for name in amount_columns),
        )
        .select(
            "rollup_level",
            "region",
            "revenue_year",
            "dealer_count",
            *amount_columns,
            warranty_pct().alias("warranty_pct"),
        )
    )
