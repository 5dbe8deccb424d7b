"""Upsert records into a stored table by primary key, or track their version history (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.operators.joins import skew_join
from haulsight.operators.windows import first_per_group
from haulsight.schemas import TableDefinition
from haulsight.sources.store import Store


def merge_records(
    store: Store, table: TableDefinition, incoming: DataFrame
) -> DataFrame:
    """Upsert `incoming` into the stored table, and return all of the table's rows with their `merge_action`.

    `incoming` has the table's columns plus `modified_at`, `relative_path` and `record_number`. It is deduplicated to
    the latest record per key in that sort order, which replaces all stored rows with that key. Records with a null
    key are written to `<name>_unkeyed`. Only the deduplicated records are written, regardless of table size, and an
    interrupted merge leaves the table unchanged.
    """
    key = table.primary_key
    newest_first = [
        F.desc("modified_at"),
        F.desc("relative_path"),
        F.desc("record_number"),
    ]
    latest_records = first_per_group(
        incoming.where(F.col(key).isNotNull()), [key], newest_first
    )
    with store.transaction() as txn:
        existing_keys = txn.read(table.name).select(key)
        merged_keys = txn.upsert(
            table.name, latest_records.select(*table.columns), [key]
        ).select(key)
        txn.replace(f"{table.name}_unkeyed", incoming.where(F.col(key).isNull()))
    updated_keys = (
        skew_join(existing_keys, merged_keys, [key], "left_semi")
        .distinct()
        .withColumn("merge_action", F.lit("UPDATED"))
    )
    actions = merged_keys.join(updated_keys, key, "left").fillna(
        {"merge_action": "INSERTED"}
    )
    return skew_join(txn.read(table.name), actions, [key], "left").fillna(
        {"merge_action": "KEPT"}
    )


def build_version_history(
    current: DataFrame, incoming: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_columns` for each non-null key.

    Each version has a `version_number`, `valid_from`, `valid_to` and source file. A key in `current` starts with a
    version whose `valid_from` is null, using each column's minimum if the key is duplicated. `incoming` has the same
    schema as in `merge_records` and is deduplicated by key and modification time; a record starts a new version only
    if it differs from the previous one. A key therefore has at most one row per delivery, however often it repeats.
    """
    initial_versions = current.groupBy(key).agg(
        *(F.min(name).alias(name) for name in tracked_columns)
    )
    updates = incoming.select(
        key,
        *tracked_columns,
        F.col("modified_at").alias("valid_from"),
        "relative_path",
        "record_number",
    )
    deduplicated_updates = first_per_group(
        updates, [key, "valid_from"], [F.desc("relative_path"), F.desc("record_number")]
    )
    version_window = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    tracked_values = F.struct(*tracked_columns)
    return (
        initial_versions.unionByName(
            deduplicated_updates.drop("record_number"), allowMissingColumns=True
        )
        .where(F.col(key).isNotNull())
        .withColumn(
            "is_new",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(version_window)),
        )
        .where("is_new")
        .select(
            key,
            F.row_number().over(version_window).alias("version_number"),
            *tracked_columns,
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            "relative_path",
        )
    )


def store_service_history(
    store: Store, service: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Overwrite `service_history` with the versions of each record's status and amount, including `amount_change`."""
    versions = build_version_history(
        service, incoming, "service_id", ["claim_status", "service_amount"]
    )
    previous_amount = F.lag("service_amount").over(
        Window.partitionBy("service_id").orderBy("version_number")
    )
    amount_change = (F.col("service_amount") - previous_amount).alias("amount_change")
    return store.replace(
        "service_history",
        versions.select(*versions.columns[:4], amount_change, *versions.columns[4:]),
    )
