"""Shared filters, dimensions and lookups over the dealer network tables.

Keys are declared but not enforced, so any key may be duplicated or null. Values are always compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import Lookup, get_latest_as_of, skew_join

# Service types.
WARRANTY = "WARRANTY"
MAINTENANCE = "MAINTENANCE"
REPAIR = "REPAIR"

# Claim statuses.
APPROVED = "APPROVED"
DENIED = "DENIED"
PENDING = "PENDING"

# By default, an odometer reading above this is treated as a placeholder or a data entry error.
MAX_PLAUSIBLE_MILEAGE = 3_000_000


def is_claim() -> Column:
    return F.col("service_type") == WARRANTY


def has_status(status: str) -> Column:
    return F.col("claim_status") == status


def plausible_mileage(max_mileage: int = MAX_PLAUSIBLE_MILEAGE) -> Column:
    """Return the odometer reading, or null if it is out of range, such as the placeholder 9999999."""
    return F.when(F.col("mileage").between(0, max_mileage), F.col("mileage"))


def filter_claims(service: DataFrame, *required_columns: str) -> DataFrame:
    """Return the warranty service records that have no nulls in `required_columns`."""
    return filter_not_null(service.where(is_claim()), *required_columns)


def filter_not_null(df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in any of `required_columns`. Unlike `dropna`, this supports predicate pushdown."""
    for name in required_columns:
        df = df.where(F.col(name).isNotNull())
    return df


def deduplicate_dimension(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return one row per non-null key so that joins do not fan out fact rows. Each attribute takes its minimum."""
    non_null_df = filter_not_null(df, key)
    if not attributes:
        return non_null_df.select(key).distinct()
    return non_null_df.groupBy(key).agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def lookup(df: DataFrame, key: str, *attributes: str) -> Lookup:
    """Return a deduplicated dimension and its join key as a `Lookup`."""
    return deduplicate_dimension(df, key, *attributes), [key]


def join_vehicle_model(
    df: DataFrame, vehicles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the truck `model` by chassis number. An inner join drops rows with no known model."""
    return skew_join(
        df, *lookup(filter_not_null(vehicles, "model"), "chassis_number", "model"), how
    )


def build_latest_sale_lookup(service: DataFrame, sales: DataFrame) -> Lookup:
    """Build a lookup of `sales_dealer_id` and `sale_date` for each chassis's latest sale as of each service date.

    Sales on the service date are included. Ties between same-day sales are broken by the smallest dealer id.
    """
    daily_sales = sales.groupBy("chassis_number", "sale_date").agg(
        F.min("sales_dealer_id").alias("sales_dealer_id")
    )
    history = daily_sales.withColumn("service_date", F.col("sale_date"))
    return get_latest_as_of(service, history, "chassis_number", "service_date"), [
        "chassis_number",
        "service_date",
    ]


def coalesce_to_false(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))
