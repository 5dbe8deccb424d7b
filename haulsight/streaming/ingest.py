"""Streaming ingestion of CSV files and PDFs from a stage. Files must arrive atomically, for example by a rename."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulsight.documents.extraction import PdfReader
from haulsight.documents.labels import PDF_SUFFIX, filter_pdfs
from haulsight.documents.library import RAW_TEXT, add_documents, ensure_library
from haulsight.functions.pdf import read_pdf
from haulsight.loading.loader import (
    FILES_PER_BATCH,
    HISTORY,
    ensure_tables,
    load_files,
    match_files_to_tables,
)
from haulsight.operators.joins import filter_new_rows
from haulsight.schemas import SERVICE, TableDefinition
from haulsight.session import materialize, short_lived_tables
from haulsight.sources.stage import FILE_IDENTITY_COLUMNS, Stage
from haulsight.sources.store import Snapshot, Store, Transaction
from haulsight.streaming.sink import start_stream


def load_arriving_files(
    stage: Stage,
    store: Store,
    table: TableDefinition = SERVICE,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Read each new file with the table's declared schema and append it atomically.

    Each file's load status is recorded in the load history. A rejected file does not stop the stream.
    """
    ensure_tables(store, [table])

    def load_batch(txn: Transaction, files_df: DataFrame) -> None:
        load_files(txn, stage, files_df, [table])

    def filter_pending(snapshot: Snapshot, files_df: DataFrame) -> DataFrame:
        history_df = snapshot.read(HISTORY).where(F.col("table_name") == table.name)
        return filter_new_rows(
            match_files_to_tables(files_df, [table]), history_df, FILE_IDENTITY_COLUMNS
        )

    file_stream = stage.watch(table.file_name, files_per_batch)
    return _start_file_stream(
        stage,
        file_stream,
        store,
        f"load_{table.name.lower()}",
        filter_pending,
        load_batch,
        every,
    )


def index_arriving_documents(
    stage: Stage,
    store: Store,
    reader: PdfReader = read_pdf,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each new PDF, updating the raw text, chunks and search index in a single transaction."""
    ensure_library(store)

    def ingest_batch(txn: Transaction, files_df: DataFrame) -> None:
        add_documents(txn, stage.read(files_df), reader)

    def filter_pending(snapshot: Snapshot, files_df: DataFrame) -> DataFrame:
        return filter_new_rows(
            filter_pdfs(files_df), snapshot.read(RAW_TEXT), ["relative_path"]
        )

    file_stream = stage.watch(f"*{PDF_SUFFIX}", files_per_batch)
    return _start_file_stream(
        stage,
        file_stream,
        store,
        "ingest_documents",
        filter_pending,
        ingest_batch,
        every,
    )


def _start_file_stream(
    stage: Stage,
    file_stream: DataFrame,
    store: Store,
    name: str,
    filter_pending: Callable[[Snapshot, DataFrame], DataFrame],
    process_files: Callable[[Transaction, DataFrame], None],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a stream that processes pending files, with a batch sweep for any that Spark's file source skips."""

    def apply_batch(txn: Transaction, files_df: DataFrame) -> None:
        process_files(txn, materialize(filter_pending(txn, files_df)))

    def process_unwatched_files() -> None:
        with short_lived_tables():
            unwatched_df = stage.unwatched_files()
            if not filter_pending(store.snapshot(), unwatched_df).isEmpty():
                with store.transaction() as txn:
                    apply_batch(txn, unwatched_df)

    return start_stream(
        file_stream, store, name, apply_batch, every, sweep=process_unwatched_files
    )
