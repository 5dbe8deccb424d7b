"""Schemas and primary and foreign keys for the five dealer network tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BOUNDED_STRING_PATTERN = re.compile(r"(?:var)?char\((\d+)\)")


def get_length_limit(sql_type: str) -> int | None:
    """Return the maximum length of a `varchar(n)` or `char(n)` type, or None for other types."""
    match = _BOUNDED_STRING_PATTERN.fullmatch(sql_type)
    return int(match[1]) if match else None


def to_storage_type(sql_type: str) -> str:
    """Return the Spark type used to store a declared SQL type."""
    return "string" if get_length_limit(sql_type) else sql_type


def to_storage_schema(columns: Mapping[str, str]) -> str:
    """Return the Spark DDL schema used to store the declared columns."""
    return ", ".join(
        f"`{name}` {to_storage_type(sql_type)}" for name, sql_type in columns.items()
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the declared columns that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(to_storage_type(sql_type)).alias(name)
        for name, sql_type in columns.items()
    )
    return spark.range(0).select(*null_columns).limit(0)


@dataclass(frozen=True)
class TableDefinition:
    """A table's columns and keys. Types and lengths are enforced on every write; keys are audited, not enforced."""

    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    foreign_keys: Mapping[str, "TableDefinition"] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        """The name of the staged files that contain this table's records."""
        return f"{self.name.lower()}.csv"


DEALERS = TableDefinition(
    "DEALERS",
    {
        "dealer_id": "varchar(20)",
        "dealer_name": "varchar(200)",
        "region": "varchar(50)",
    },
    primary_key="dealer_id",
)

VEHICLES = TableDefinition(
    "VEHICLES",
    {
        "chassis_number": "varchar(20)",
        "model": "varchar(20)",
        "year": "int",
        "engine_type": "varchar(50)",
        "msrp": "decimal(10,2)",
        "reliability_rating": "int",
    },
    primary_key="chassis_number",
)

TECHNICIANS = TableDefinition(
    "TECHNICIANS",
    {
        "technician_id": "varchar(20)",
        "technician_name": "varchar(100)",
        "current_dealer_id": "varchar(20)",
        "hire_date": "date",
        "specialization": "varchar(100)",
        "certification_level": "varchar(50)",
        "years_experience": "int",
        "performance_rating": "int",
    },
    primary_key="technician_id",
    foreign_keys={"current_dealer_id": DEALERS},
)

SALES = TableDefinition(
    "SALES",
    {
        "chassis_number": "varchar(20)",
        "sales_dealer_id": "varchar(20)",
        "sale_date": "date",
        "sale_price": "decimal(10,2)",
    },
    foreign_keys={"chassis_number": VEHICLES, "sales_dealer_id": DEALERS},
)

SERVICE = TableDefinition(
    "SERVICE",
    {
        "service_id": "bigint",
        "chassis_number": "varchar(20)",
        "service_dealer_id": "varchar(20)",
        "technician_id": "varchar(20)",
        "service_date": "date",
        "service_type": "varchar(20)",
        "service_amount": "decimal(10,2)",
        "parts_replaced": "varchar(500)",
        "technician_notes": "string",
        "fault_code": "varchar(20)",
        "claim_status": "varchar(20)",
        "warranty_type": "varchar(50)",
        "customer_pay": "char(1)",
        "mileage": "int",
    },
    primary_key="service_id",
    foreign_keys={
        "chassis_number": VEHICLES,
        "service_dealer_id": DEALERS,
        "technician_id": TECHNICIANS,
    },
)

DIMENSIONS = (DEALERS, VEHICLES, TECHNICIANS)
FACTS = (SALES, SERVICE)
TABLES = DIMENSIONS + FACTS
