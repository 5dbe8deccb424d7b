"""Data quality checks on loaded tables: row counts, primary and foreign key constraints, and column profiles."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import enrich, skew_join
from haulsight.operators.sizing import repartition_small_scan
from haulsight.operators.windows import with_group_total
from haulsight.schemas import SERVICE, TABLES, TableDefinition
from haulsight.session import materialize, short_lived_tables
from haulsight.sources.store import Store

CLEAN = "CLEAN"
ORPHAN_REASONS = {
    "chassis_number": "UNKNOWN_VEHICLE",
    "service_dealer_id": "UNKNOWN_DEALER",
    "technician_id": "UNKNOWN_TECHNICIAN",
}

TablesByName = Mapping[str, DataFrame]


def count_table_rows(tables: TablesByName) -> DataFrame:
    """Return `(table_name, row_count)` for each table, with a count of 0 for empty tables."""
    return _union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def find_primary_key_violations(
    tables: TablesByName, definitions: Sequence[TableDefinition] = TABLES
) -> DataFrame:
    """Return one row per duplicate or null primary key. `distinct_rows` is 1 when the rows are exact duplicates."""
    return _union_by_name(
        _find_table_key_violations(tables[table.name], table)
        for table in definitions
        if table.primary_key
    )


def count_foreign_key_orphans(
    tables: TablesByName, definitions: Sequence[TableDefinition] = TABLES
) -> DataFrame:
    """Return one row per foreign key, counting the non-null values checked and those with no matching parent.

    Each child table is scanned once and pre-aggregated by value, so hot keys do not skew the join.
    """
    child_tables = [table for table in definitions if table.foreign_keys]
    parent_keys = {
        parent.name: parent.primary_key
        for child in child_tables
        for parent in child.foreign_keys.values()
    }
    constraint_columns = ["child_table", "child_column", "parent_table"]
    child_value_counts = (
        _union_by_name(
            tables[child.name].select(F.inline(_foreign_key_values(child)))
            for child in child_tables
        )
        .dropna(subset=["value"])
        .groupBy(*constraint_columns, "value")
        .agg(F.count("*").alias("uses"))
    )
    parent_values = _union_by_name(
        tables[name].select(
            F.lit(name).alias("parent_table"), F.col(key).cast("string").alias("value")
        )
        for name, key in parent_keys.items()
    )
    is_orphan = F.col("is_known").isNull()
    orphan_counts = (
        child_value_counts.join(
            parent_values.distinct().withColumn("is_known", F.lit(True)),
            ["parent_table", "value"],
            "left",
        )
        .groupBy(*constraint_columns)
        .agg(
            F.sum("uses").alias("checked_rows"),
            F.sum(F.when(is_orphan, F.col("uses"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )
    constraints = [
        F.struct(*_foreign_key_metadata(child, column))
        for child in child_tables
        for column in child.foreign_keys
    ]
    return (
        child_value_counts.sparkSession.tvf.inline(F.array(*constraints))
        .join(orphan_counts, constraint_columns, "left")
        .fillna(0)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, min and max as text, and max string length."""
    column_stats = (
        F.struct(
            F.lit(name.lower()).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
            (
                F.max(F.length(name))
                if sql_type == "string"
                else F.lit(None).cast("int")
            ).alias("max_length"),
        )
        for name, sql_type in df.dtypes
    )
    string_df = repartition_small_scan(df).select(
        *(F.col(name).cast("string").alias(name.lower()) for name in df.columns)
    )
    distinct_counts = (
        string_df.unpivot([], string_df.columns, "column_name", "value")
        .distinct()
        .groupBy("column_name")
        .agg(F.count("value").alias("distinct_count"))
    )
    return (
        df.select(F.inline(F.array(*column_stats)))
        .join(distinct_counts, "column_name", "left")
        .fillna({"distinct_count": 0})
        .select(
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "min_value",
            "max_value",
            "max_length",
        )
    )


def quarantine_service(store: Store, tables: TablesByName) -> DataFrame:
    """Enforce the service table's key constraints, atomically overwriting `service_clean` and `service_quarantine`.

    Identical rows are deduplicated, with their count in `copies`. Returns the rows of both tables, where `outcome` is
    the first violated rule, or CLEAN.
    """
    with short_lived_tables(), store.transaction() as txn:
        validated = materialize(_validate_service_records(tables))
        clean = txn.replace("service_clean", validated.where(F.col("outcome") == CLEAN))
        quarantined = txn.replace(
            "service_quarantine", validated.where(F.col("outcome") != CLEAN)
        )
    return clean.unionByName(quarantined)


def _validate_service_records(tables: TablesByName) -> DataFrame:
    """Deduplicate the service records and label each with its `outcome`.

    Violations are detected from the key columns alone; full rows are compared only for duplicate or null ids.
    """
    service = tables[SERVICE.name].select(*SERVICE.columns)
    key = SERVICE.primary_key
    parent_lookups, orphan_checks = [], []
    for column, parent in SERVICE.foreign_keys.items():
        parent_keys = tables[parent.name].select(
            F.col(parent.primary_key).alias(column), F.lit(True).alias(f"has_{column}")
        )
        parent_lookups.append((parent_keys.distinct(), [column]))
        orphan_checks.append(
            F.when(
                F.col(column).isNotNull() & F.col(f"has_{column}").isNull(),
                len(orphan_checks),
            )
        )
    violating_keys = materialize(
        enrich(service, parent_lookups)
        .groupBy(key)
        .agg(
            (F.count("*") > 1).alias("is_repeated"),
            F.min(F.coalesce(*orphan_checks)).alias("orphaned_by"),
        )
        .where(F.col("is_repeated") | F.col("orphaned_by").isNotNull())
    )
    flagged = skew_join(service, violating_keys, [key], "left")
    may_have_duplicates = F.col(key).isNull() | F.col("is_repeated").eqNullSafe(True)
    deduplicated = (
        flagged.where(may_have_duplicates)
        .groupBy(*flagged.columns)
        .agg(F.count("*").alias("copies"))
    )
    with_version_counts = with_group_total(
        deduplicated.withColumn("one", F.lit(1)), [key], versions="one"
    )
    orphan_reason = F.get(
        F.lit([ORPHAN_REASONS[column] for column in SERVICE.foreign_keys]),
        "orphaned_by",
    )
    key_reason = F.when(F.col(key).isNull(), "NULL_KEY").when(
        F.col("versions") > 1, "CONFLICTING_KEY"
    )
    return with_version_counts.unionByName(
        flagged.where(~may_have_duplicates), allowMissingColumns=True
    ).select(
        *SERVICE.columns,
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce(key_reason, orphan_reason, F.lit(CLEAN)).alias("outcome"),
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _find_table_key_violations(df: DataFrame, table: TableDefinition) -> DataFrame:
    """Find duplicate or null primary keys from the key column alone, then compare full rows only for those keys."""
    key = F.col(table.primary_key)
    keyed_df = df.withColumn("_key", F.struct(key))
    violating_keys = (
        keyed_df.groupBy("_key")
        .count()
        .where((F.col("count") > 1) | F.col("_key")[table.primary_key].isNull())
    )
    return (
        skew_join(keyed_df, violating_keys.select("_key"), ["_key"], "left_semi")
        .groupBy(*table.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .select(
            F.lit(table.name).alias("table_name"),
            key.cast("string").alias("key_value"),
            F.when(key.isNull(), "NULL_KEY").otherwise("DUPLICATE").alias("violation"),
            "row_count",
            "distinct_rows",
        )
    )


def _foreign_key_metadata(child: TableDefinition, column: str) -> list[Column]:
    return [
        F.lit(child.name).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(child.foreign_keys[column].name).alias("parent_table"),
    ]


def _foreign_key_values(child: TableDefinition) -> Column:
    return F.array(
        *(
            F.struct(
                *_foreign_key_metadata(child, column),
                F.col(column).cast("string").alias("value"),
            )
            for column in child.foreign_keys
        )
    )
