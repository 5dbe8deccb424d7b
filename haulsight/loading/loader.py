"""Bulk load staged CSV files into typed tables. Each file is loaded atomically and only once.

The target table is inferred from the file name, except in `load_matching_files`. Rows and the load history are
committed in the same transaction, so an interrupted load resumes without losing or duplicating rows.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.schemas import FACTS, TABLES, TableDefinition, create_empty_df
from haulsight.session import materialize, run_concurrently
from haulsight.sources.csv_records import (
    first_validation_error,
    read_records,
    cast_fields,
)
from haulsight.sources.stage import FILE_IDENTITY_COLUMNS, Stage
from haulsight.sources.store import Store, Transaction

log = logging.getLogger(__name__)

ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
SKIPPED = "SKIPPED"
FILES_PER_BATCH = 100_000
BATCH_BYTES_PER_CORE = 1 << 30

HISTORY = "load_history"
HISTORY_COLUMNS = {
    "relative_path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
    "table_name": "string",
    "status": "string",
    "record_count": "bigint",
    "bad_records": "bigint",
    "first_bad_record": "bigint",
    "error": "string",
}

# Lineage columns added to every loaded row.
ORIGIN_COLUMNS = {"relative_path": "string", "record_number": "bigint"}


def reset_tables(txn: Transaction, tables: Sequence[TableDefinition] = TABLES) -> None:
    """Create or truncate the tables and clear their load history."""
    for table in tables:
        txn.create(table.name, {**table.columns, **ORIGIN_COLUMNS})
    if txn.has_rows(HISTORY):
        txn.replace(
            HISTORY,
            txn.read(HISTORY).where(
                ~F.col("table_name").isin([table.name for table in tables])
            ),
        )
    else:
        txn.create(HISTORY, HISTORY_COLUMNS)


def ensure_tables(store: Store, tables: Sequence[TableDefinition] = TABLES) -> None:
    """Create any of the tables that do not yet exist in the store."""
    existing = store.snapshot().table_names
    if missing := [table for table in tables if table.name not in existing]:
        with store.transaction() as txn:
            reset_tables(txn, missing)


def reload_tables(
    stage: Stage, store: Store, tables: Sequence[TableDefinition] = TABLES
) -> DataFrame:
    """Fully reload the tables from the stage in a single transaction. Returns one history row per file."""
    with store.transaction() as txn:
        reset_tables(txn, tables)
        load_files(
            txn, stage, match_files_to_tables(stage.list_files(), tables), tables
        )
        return txn.read(HISTORY).where(
            F.col("table_name").isin([table.name for table in tables])
        )


def load_new_files(
    stage: Stage,
    store: Store,
    tables: Sequence[TableDefinition] = TABLES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally append staged files that have not been loaded yet, committing after each batch.

    A file is skipped without being read if one with the same path, size and modification time was already accepted;
    rejected files are retried. Returns one row per file with its `status` for this run.
    """
    return _load_idempotently(
        stage,
        store,
        match_files_to_tables(stage.list_files(), tables),
        tables,
        files_per_batch,
    )


def load_matching_files(
    stage: Stage,
    store: Store,
    table: TableDefinition,
    pattern: str,
    header_records: int = 1,
) -> DataFrame:
    """Like `load_new_files`, but load the files matching a path or pattern into `table`, regardless of file name.

    The pattern is case-insensitive and must match the whole relative path; `*` matches any characters, including `/`.
    """
    if header_records < 0:
        raise ValueError(
            f"the number of header records must not be negative, got {header_records}"
        )
    like_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
    files = (
        stage.list_files()
        .where(F.col("relative_path").ilike(like_pattern))
        .withColumn("table_name", F.lit(table.name))
    )
    return _load_idempotently(
        stage, store, files, [table], header_records=header_records
    )


def count_rows_by_file(
    store: Store, table: TableDefinition, load_results: DataFrame
) -> DataFrame:
    """Return `(table_name, relative_path, status, rows_loaded)` for the latest load, counted from the stored table."""
    stored_counts = store.read(table.name).groupBy("relative_path").count()
    is_loaded = F.col("status") == ACCEPTED
    return load_results.join(stored_counts, "relative_path", "left").select(
        "table_name",
        "relative_path",
        F.when(is_loaded, "LOADED").otherwise(F.col("status")).alias("status"),
        F.coalesce(F.when(is_loaded, F.col("count")), F.lit(0)).alias("rows_loaded"),
    )


def validate_stage(
    stage: Stage, tables: Sequence[TableDefinition] = TABLES
) -> DataFrame:
    """Dry-run a load of every staged file, returning the history rows it would produce without modifying any table."""
    files = match_files_to_tables(stage.list_files(), tables)
    return _compute_file_statuses(
        files, _read_and_validate_records(stage, files, tables)
    )


def staged_records(stage: Stage, table: TableDefinition) -> DataFrame:
    """Query a table's staged files in place, returning each record's lineage, its castable values and its `fault`."""
    records = _read_and_validate_records(
        stage, match_files_to_tables(stage.list_files(), [table]), [table]
    )
    return records.select(*ORIGIN_COLUMNS, *cast_fields(table.columns), "fault")


def load_files(
    txn: Transaction, stage: Stage, files: DataFrame, tables: Sequence[TableDefinition]
) -> None:
    """Validate files from `match_files_to_tables`, record each status in the load history, and append the valid ones."""
    for batch in _iter_file_batches(files):
        _load_batch(txn, stage, batch, tables)


def match_files_to_tables(
    files: DataFrame, tables: Sequence[TableDefinition]
) -> DataFrame:
    """Add the target `table_name` to each file, dropping files that match none of the tables."""
    return files.withColumn("table_name", _infer_table_name(tables)).dropna(
        subset=["table_name"]
    )


def summarise_run(load_results: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Summarise a `load_new_files` run per table, alongside the table's resulting `row_count`."""
    status = F.col("status")
    totals = load_results.groupBy("table_name").agg(
        F.count_if(status == ACCEPTED).alias("files_loaded"),
        F.count_if(status == SKIPPED).alias("files_skipped"),
        F.count_if(status == REJECTED).alias("files_rejected"),
        F.sum(F.when(status == ACCEPTED, F.col("record_count"))).alias("rows_added"),
    )
    return (
        stored_counts.join(totals, "table_name", "left")
        .select(*totals.columns, "row_count")
        .fillna(0)
    )


def _load_idempotently(
    stage: Stage,
    store: Store,
    files: DataFrame,
    tables: Sequence[TableDefinition],
    files_per_batch: int = FILES_PER_BATCH,
    header_records: int = 1,
) -> DataFrame:
    ensure_tables(store, tables)
    join_keys = ["table_name", *FILE_IDENTITY_COLUMNS]
    loaded_files = (
        store.read(HISTORY)
        .where(F.col("status") == ACCEPTED)
        .select(*join_keys, F.lit(SKIPPED).alias("status"))
    )
    files = materialize(files.join(loaded_files, join_keys, "left"))
    skipped_files = files.where(F.col("status") == SKIPPED)
    load_results = create_empty_df(stage.spark, HISTORY_COLUMNS).unionByName(
        skipped_files, allowMissingColumns=True
    )
    for batch in _iter_file_batches(
        files.where(F.col("status").isNull()).drop("status"), files_per_batch
    ):
        with store.transaction() as txn:
            load_results = load_results.unionByName(
                _load_batch(txn, stage, batch, tables, header_records)
            )
    return load_results


def _load_batch(
    txn: Transaction,
    stage: Stage,
    files: DataFrame,
    tables: Sequence[TableDefinition],
    header_records: int = 1,
) -> DataFrame:
    """Parse the files once, load the dimension tables and then the fact tables, and return the files' history rows."""
    records = _read_and_validate_records(stage, files, tables, header_records).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        file_statuses = txn.append(HISTORY, _compute_file_statuses(files, records))
        rejected_files = file_statuses.where(F.col("status") == REJECTED).select(
            "relative_path"
        )
        # Safe to broadcast: a batch has at most FILES_PER_BATCH files.
        accepted_records = records.join(
            F.broadcast(rejected_files), "relative_path", "left_anti"
        )

        def append_to_table(table: TableDefinition) -> None:
            table_records = accepted_records.where(F.col("table_name") == table.name)
            txn.append(
                table.name,
                table_records.select(*cast_fields(table.columns), *ORIGIN_COLUMNS),
            )

        tables_to_load = _report(file_statuses)
        for _, table_group in groupby(tables, key=lambda table: table in FACTS):
            run_concurrently(
                txn.spark,
                [
                    partial(append_to_table, table)
                    for table in table_group
                    if table.name in tables_to_load
                ],
            )
    finally:
        records.unpersist()
    return file_statuses


def _infer_table_name(tables: Sequence[TableDefinition]) -> Column:
    """Return the name of the table whose file name equals the last segment of `relative_path`, or null if none does."""
    file_name = F.substring_index("relative_path", "/", -1)
    return F.coalesce(
        *(F.when(file_name == table.file_name, table.name) for table in tables)
    )


def _read_and_validate_records(
    stage: Stage,
    files: DataFrame,
    tables: Sequence[TableDefinition],
    header_records: int = 1,
) -> DataFrame:
    """Read the files' records, adding `table_name` and, for records that fail schema validation, the error as `fault`."""
    validation_error = F.coalesce(
        *(
            F.when(
                F.col("table_name") == table.name, first_validation_error(table.columns)
            )
            for table in tables
        )
    )
    table_name = (
        F.lit(tables[0].name) if len(tables) == 1 else _infer_table_name(tables)
    )
    return (
        read_records(stage, files, header_records)
        .withColumn("table_name", table_name)
        .withColumn("fault", validation_error)
    )


def _compute_file_statuses(files: DataFrame, records: DataFrame) -> DataFrame:
    # Pre-aggregate by fault to keep strings out of the large aggregation's buffer, which would force a sort aggregate.
    counts_by_error = records.groupBy("relative_path", "fault").agg(
        F.count("*").alias("records"), F.min("record_number").alias("first")
    )
    is_invalid = F.col("fault").isNotNull()
    file_stats = counts_by_error.groupBy("relative_path").agg(
        F.sum("records").alias("record_count"),
        F.sum(F.when(is_invalid, F.col("records"))).alias("bad_records"),
        F.min(F.when(is_invalid, F.col("first"))).alias("first_bad_record"),
        F.min_by("fault", F.when(is_invalid, F.col("first"))).alias("error"),
    )
    return (
        files.join(file_stats, "relative_path", "left")
        .fillna(0, ["record_count", "bad_records"])
        .withColumn(
            "status", F.when(F.col("bad_records") > 0, REJECTED).otherwise(ACCEPTED)
        )
        .select(*HISTORY_COLUMNS)
    )


def _iter_file_batches(
    files: DataFrame, files_per_batch: int = FILES_PER_BATCH
) -> Iterator[DataFrame]:
    """Yield `files` in path order, in batches capped by file count (for listing) and total size (to fit local disks)."""
    path = F.col("relative_path")
    max_bytes = (
        BATCH_BYTES_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )
    limit = max_files = min(files_per_batch, FILES_PER_BATCH)
    cursor = ""
    while True:
        batch = files.where(path > cursor).orderBy(path).limit(limit)
        file_count, total_bytes, last_path = batch.agg(
            F.count("*"), F.sum("size_bytes"), F.max(path)
        ).first()
        if file_count > 1 and total_bytes > max_bytes:
            limit = file_count // 2
            continue
        if file_count:
            yield files.where((path > cursor) & (path <= last_path))
        if file_count < limit:
            return
        cursor = last_path
        limit = min(max_files, 2 * limit)


def _report(file_statuses: DataFrame) -> list[str]:
    """Log a warning if any files were rejected, and return the names of the tables that have rows to load."""
    is_rejected = F.col("status") == REJECTED
    rejected_count, sample_rejection, tables_to_load = file_statuses.agg(
        F.count_if(is_rejected),
        F.min(
            F.when(is_rejected, F.struct("relative_path", "first_bad_record", "error"))
        ),
        F.collect_set(
            F.when(~is_rejected & (F.col("record_count") > 0), F.col("table_name"))
        ),
    ).first()
    if rejected_count:
        log.warning(
            "%d files were rejected (see %s); for example %s, record %d: %s",
            rejected_count,
            HISTORY,
            *sample_rejection,
        )
    return tables_to_load
