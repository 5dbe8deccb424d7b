"""Data quality checks to run on the five loaded tables before analysis."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.loading import quality
from haulsight.plans.workspace import create_store
from haulsight.schemas import SERVICE, TABLES, to_storage_type
from haulsight.sources.dataset import TYPED_TABLES, Dataset

_VIEWS = {table.name: view for view, table in TYPED_TABLES.items()}


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the five tables."""
    return quality.count_table_rows(Dataset(spark, data_dir).typed_tables())


LOAD_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {view}"
    for name, view in _VIEWS.items()
)


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null values in the four primary keys."""
    return quality.find_primary_key_violations(Dataset(spark, data_dir).typed_tables())


PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table.primary_key}::VARCHAR AS key_value,
        if({table.primary_key} IS NULL, 'NULL_KEY', 'DUPLICATE') AS violation,
        count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
    FROM {_VIEWS[table.name]} whole_row GROUP BY {table.primary_key} HAVING row_count > 1 OR key_value IS NULL
    """ for table in TABLES if table.primary_key)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows and keys for each of the six foreign keys."""
    return quality.count_foreign_key_orphans(Dataset(spark, data_dir).typed_tables())


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{child.name}' AS child_table, '{column}' AS child_column, '{parent.name}' AS parent_table,
        count({column}) AS checked_rows, count({column}) FILTER (parent_key IS NULL) AS orphan_rows,
        count(DISTINCT {column}) FILTER (parent_key IS NULL) AS orphan_keys
    FROM {_VIEWS[child.name]}
    LEFT JOIN (SELECT DISTINCT {parent.primary_key} AS parent_key FROM {_VIEWS[parent.name]}) ON {column} = parent_key
    """ for child in TABLES for column, parent in child.foreign_keys.items())


def service_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each service table column: null count, distinct count, min, max and maximum string length."""
    return quality.profile_columns(Dataset(spark, data_dir)["service_records"])


SERVICE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
        {f"max(length({name}))" if to_storage_type(sql_type) == "string" else "NULL"}::INT AS max_length
    FROM service_records
    """ for name, sql_type in SERVICE.columns.items())


def service_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the service records that satisfy the key constraints and quarantine the rest with a reason."""
    validation_results = quality.quarantine_service(
        create_store(spark), Dataset(spark, data_dir).typed_tables()
    )
    return validation_results.select(
        SERVICE.primary_key, *SERVICE.foreign_keys, "copies", "outcome"
    )


SERVICE_QUARANTINE_SQL = """
SELECT service_id, chassis_number, service_dealer_id, technician_id, copies,
    CASE
        WHEN service_id IS NULL THEN 'NULL_KEY'
        WHEN count(*) OVER (PARTITION BY service_id) > 1 THEN 'CONFLICTING_KEY'
        WHEN chassis_number IS NOT NULL AND NOT EXISTS (FROM vehicles v WHERE v.chassis_number = s.chassis_number)
            THEN 'UNKNOWN_VEHICLE'
        WHEN service_dealer_id IS NOT NULL AND NOT EXISTS (FROM dealers WHERE dealer_id = service_dealer_id)
            THEN 'UNKNOWN_DEALER'
        WHEN technician_id IS NOT NULL AND NOT EXISTS (FROM technicians t WHERE t.technician_id = s.technician_id)
            THEN 'UNKNOWN_TECHNICIAN'
        ELSE 'CLEAN'
    END AS outcome
FROM (SELECT *, count(*) AS copies FROM service_records GROUP BY ALL) s
"""
