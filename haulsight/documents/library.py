"""End-to-end document pipeline: extract labelled text from staged PDFs, then chunk, index and search it."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.documents.chunking import chunk_documents
from haulsight.documents.extraction import (
    PdfReader,
    extract_text,
    build_length_report,
    extract_staged_markdown,
    read_staged_pdfs,
)
from haulsight.documents.labels import LABEL_COLUMNS
from haulsight.functions.pdf import read_pdf, read_pdf_with_scans
from haulsight.search.hybrid import hybrid_search
from haulsight.search.index import (
    CHUNK_LAYOUT,
    LEARNED,
    SearchIndex,
    extend_index,
    replace_index,
    reset_index,
)
from haulsight.search.lexical import search, search_single_query
from haulsight.search.ranking import DEFAULT_HITS
from haulsight.sources.stage import Stage
from haulsight.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

RAW_TEXT = "raw_text"
CHUNKED_TEXT = "chunked_text"
EXTRACTION_REPORT = "extraction_report"

# The smoke-test query for a newly built library, and the default columns in search results.
SAMPLE_QUESTION = "P0420 diagnostic procedure oxygen sensor test"
RESULT_COLUMNS = ("chunk_text", "document_title", "model_number")


def search_staged_documents(
    spark: SparkSession,
    stage_root: str,
    output_root: str,
    query_text: str = SAMPLE_QUESTION,
) -> DataFrame:
    """Build the library from the stage, overwriting any under `output_root`, and search it for `query_text`."""
    return search_passages(
        build_library(Stage(spark, stage_root), Store(spark, output_root)), query_text
    )


def build_library(
    stage: Stage, store: Store, reader: PdfReader = read_pdf
) -> SearchIndex:
    """Overwrite the extracted text, length report, chunks and search index in a single transaction."""
    with store.transaction() as txn:
        _reset_library(txn)
        txn.replace(
            EXTRACTION_REPORT,
            build_length_report(add_documents(txn, read_staged_pdfs(stage), reader)),
        )
    return SearchIndex(txn)


def build_layout_library(
    stages: Mapping[str, Stage],
    store: Store,
    reader: PdfReader = read_pdf_with_scans,
    vectors: str | None = None,
) -> SearchIndex:
    """Build the library from named stages in layout mode, which extracts Markdown so that chunks split at headings.

    Each row records its stage in `source_table`. With `LEARNED` vectors, the index also supports semantic ranking.
    """
    with store.transaction() as txn:
        raw_text_df = txn.replace(RAW_TEXT, extract_staged_markdown(stages, reader))
        _warn_unreadable_files(raw_text_df)
        if pages_without_text := raw_text_df.agg(F.sum("pages_without_text")).first()[
            0
        ]:
            log.warning(
                "%d pages are blank, or scans that could not be read (see the %s table)",
                pages_without_text,
                RAW_TEXT,
            )
        documents_df = raw_text_df.withColumnRenamed("markdown_text", "extracted_text")
        txn.replace(EXTRACTION_REPORT, build_length_report(documents_df))
        chunks_df = txn.replace(
            CHUNKED_TEXT, chunk_documents(documents_df, carried=["source_table"])
        )
        replace_index(
            txn,
            chunks_df,
            replace(
                CHUNK_LAYOUT, key=(*CHUNK_LAYOUT.key, "source_table"), vectors=vectors
            ),
        )
    return SearchIndex(txn)


def search_layout_documents(
    spark: SparkSession,
    stage_roots: Mapping[str, str],
    output_root: str,
    queries_df: DataFrame,
) -> DataFrame:
    """Build the library in layout mode, overwriting any under `output_root`, and run every query in `queries_df`."""
    stages = {name: Stage(spark, root) for name, root in stage_roots.items()}
    index = build_layout_library(stages, Store(spark, output_root))
    hits_df = index.describe(search(index, queries_df), RESULT_COLUMNS)
    return hits_df.select(
        "query_id",
        "hit_rank",
        "source_table",
        *CHUNK_LAYOUT.key,
        *RESULT_COLUMNS,
        "score",
    )


def ensure_library(store: Store) -> None:
    """Create an empty library if the store does not already have one."""
    if RAW_TEXT not in store.snapshot().table_names:
        with store.transaction() as txn:
            _reset_library(txn)


def add_documents(
    txn: Transaction, files_df: DataFrame, reader: PdfReader = read_pdf
) -> DataFrame:
    """Extract, chunk and index new `(relative_path, content)` files, and return the appended raw text rows."""
    raw_text_df = txn.append(RAW_TEXT, extract_text(files_df, reader))
    _warn_unreadable_files(raw_text_df)
    extend_index(txn, txn.append(CHUNKED_TEXT, chunk_documents(raw_text_df)))
    return raw_text_df


def search_passages(
    index: SearchIndex,
    query_text: str,
    columns: Sequence[str] = RESULT_COLUMNS,
    limit: int = DEFAULT_HITS,
    where: Mapping[str, object] | None = None,
    query_vector: Sequence[float] | None = None,
) -> DataFrame:
    """Return the top-ranked passages for one query, with `hit_rank` and the requested columns.

    `where` filters passages by attribute value. Hybrid (lexical and semantic) search is used if the index has learned
    vectors, or if it has precomputed vectors and `query_vector` is provided.
    """
    where = {name: value for name, value in (where or {}).items() if value is not None}
    if index.layout.vectors == LEARNED or (
        index.layout.vectors and query_vector is not None
    ):
        query_fields = {"query_id": 0, "query_text": query_text, "max_hits": limit}
        dtypes = dict(index.entries.dtypes)
        query_df = index.spark.range(1).select(
            *(F.lit(value).alias(name) for name, value in query_fields.items()),
            *(
                F.lit(value).cast(dtypes.get(name, "string")).alias(name)
                for name, value in where.items()
            ),
            F.lit(None if query_vector is None else list(query_vector))
            .cast("array<double>")
            .alias("embedding"),
        )
        hits_df = hybrid_search(index, query_df, list(where))
    else:
        hits_df = search_single_query(index, query_text, limit, where)
    return (
        index.describe(hits_df, columns)
        .select("hit_rank", *columns)
        .orderBy("hit_rank")
        .limit(max(limit, 0))
    )


def build_document_inventory(snapshot: Snapshot) -> DataFrame:
    """Return the text length, chunk count and indexed term count for each document in a stored library."""
    chunk_counts_df = (
        snapshot.read(CHUNKED_TEXT)
        .groupBy("relative_path")
        .agg(F.count("*").alias("chunk_count"))
    )
    term_counts_df = (
        SearchIndex(snapshot)
        .postings.groupBy("relative_path")
        .agg(F.sum("frequency").alias("term_count"))
    )
    return (
        snapshot.read(RAW_TEXT)
        .select(
            "relative_path",
            "document_type",
            "model_number",
            F.length("extracted_text").alias("text_length"),
        )
        .join(chunk_counts_df, "relative_path", "left")
        .join(term_counts_df, "relative_path", "left")
        .fillna(0, ["chunk_count", "term_count"])
    )


def _reset_library(txn: Transaction) -> None:
    document_schema = dict.fromkeys(["relative_path", *LABEL_COLUMNS], "string")
    chunk_schema = {**document_schema, "chunk_index": "int", "chunk_text": "string"}
    txn.create(
        RAW_TEXT, {**document_schema, "extracted_text": "string", "error": "string"}
    )
    txn.create(CHUNKED_TEXT, chunk_schema)
    reset_index(txn, CHUNK_LAYOUT, chunk_schema)


def _warn_unreadable_files(raw_text_df: DataFrame) -> None:
    failed_df = raw_text_df.where(F.col("error").isNotNull())
    count, example = failed_df.agg(
        F.count("*"), F.min(F.struct("relative_path", "error"))
    ).first()
    if count:
        log.warning(
            "%d files were unreadable (see the %s table); for example %s: %s",
            count,
            RAW_TEXT,
            *example,
        )
