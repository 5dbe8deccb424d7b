"""Queries that extract, label and chunk document text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulsight.documents import chunking, extraction
from haulsight.documents.labels import add_labels, filter_pdfs
from haulsight.documents.library import (
    CHUNKED_TEXT,
    RAW_TEXT,
    search_layout_documents,
    search_staged_documents,
)
from haulsight.documents.tables import extract_table_cells
from haulsight.functions.splitting import MARKDOWN_BOUNDARIES, PLAIN_BOUNDARIES
from haulsight.operators.sizing import repartition_small_scan
from haulsight.plans import sql_parts as sql
from haulsight.plans.workspace import (
    DOCUMENT_TABLES,
    create_document_stage,
    create_store,
)
from haulsight.session import new_folder_path
from haulsight.sources.dataset import Dataset


def document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each staged PDF's document type, title and truck model from its path."""
    return add_labels(filter_pdfs(Dataset(spark, data_dir)["staged_documents"]))


DOCUMENT_METADATA_SQL = f"SELECT {sql.PATH_LABELS_SQL} FROM staged_documents WHERE suffix(relative_path, '.pdf')"


def document_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted text or extraction error for every staged file, regardless of extension."""
    stage = create_document_stage(Dataset(spark, data_dir))
    return extraction.extract_text(stage.read(stage.list_files())).select(
        "relative_path", "extracted_text", "error"
    )


def raw_text_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled text from the staged PDFs and write it to the raw text table."""
    pdf_files = extraction.read_staged_pdfs(
        create_document_stage(Dataset(spark, data_dir))
    )
    return create_store(spark).replace(RAW_TEXT, extraction.extract_text(pdf_files))


def document_layout_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the PDFs in both document stages to Markdown, preserving headings, lists, tables and reading order."""
    data = Dataset(spark, data_dir)
    return extraction.extract_staged_markdown(
        {name: create_document_stage(data, name) for name in DOCUMENT_TABLES}
    )


def _read_parsed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.extract_text_from_parser_responses(
        repartition_small_scan(Dataset(spark, data_dir)["parsed_documents"])
    )


def raw_text_from_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled text from layout parser responses and write it to the raw text table."""
    return create_store(spark).replace(RAW_TEXT, _read_parsed_text(spark, data_dir))


RAW_TEXT_FROM_PARSER_SQL = f"""
SELECT {sql.PATH_LABELS_SQL}, {sql.json_string_sql("parser_output", "content")} AS extracted_text
FROM parsed_documents WHERE suffix(relative_path, '.pdf')
"""


def extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each parsed document's text length, ordered by document type and truck model."""
    return extraction.build_length_report(_read_parsed_text(spark, data_dir))


EXTRACTION_REPORT_SQL = f"""
SELECT document_type, document_title, model_number, length(extracted_text)::INT AS text_length
FROM ({RAW_TEXT_FROM_PARSER_SQL}) ORDER BY document_type, model_number NULLS LAST
"""


def _chunks_cte(source: str, key: str, text: str, boundaries: Sequence[str]) -> str:
    """Build the recursive CTE `chunks(key, chunk_index, start_offset, chunk_text)`. Anchor rows have index -1."""
    boundary_cases = " ".join(
        f"WHEN length(regexp_extract(head, '{pattern}', 1)) > 750 THEN regexp_extract(head, '{pattern}', 1)"
        for pattern in (
            f"(?s)^(.*{boundary.rstrip('#')}){boundary.lstrip()}"
            for boundary in boundaries
        )
    )
    return rf"""chunks({key}, chunk_index, start_offset, chunk_text, advance, rest) AS (
        SELECT {key}, -1, 0, '', 0, {text} FROM {source}
        UNION ALL
        SELECT {key}, chunk_index + 1, start_offset + advance, piece, step,
            if(length(rest) > 1500, substr(rest, step + 1), '')
        FROM (
            SELECT *, left(rest, 1500) AS head, CASE WHEN length(rest) <= 1500 THEN rest {boundary_cases} ELSE head END AS piece,
                (length(piece) - 200 + length(regexp_extract(right(piece, 200), '^[^ \n]*[ \n]')))::INT AS step
            FROM chunks WHERE rest <> ''
        )
    )"""


def chunked_text_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the parsed Markdown into labelled, overlapping chunks and write them to the chunked text table."""
    return create_store(spark).replace(
        CHUNKED_TEXT, chunking.chunk_documents(_read_parsed_text(spark, data_dir))
    )


CHUNKED_TEXT_BUILD_SQL = f"""
WITH RECURSIVE raw_text AS ({RAW_TEXT_FROM_PARSER_SQL}),
{_chunks_cte("raw_text", "relative_path", "extracted_text", MARKDOWN_BOUNDARIES)}
SELECT raw_text.* EXCLUDE extracted_text, chunk_index, chunk_text
FROM raw_text JOIN chunks USING (relative_path) WHERE chunk_index >= 0
"""


def text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plain-text documents into overlapping chunks with their source offsets."""
    return chunking.explode_chunks(
        repartition_small_scan(Dataset(spark, data_dir)["documents"]), "text"
    )


TEXT_SPLIT_SQL = f"""
WITH RECURSIVE {_chunks_cte("documents", "doc_id", "text", PLAIN_BOUNDARIES)}
SELECT doc_id, chunk_index, start_offset, chunk_text FROM chunks WHERE chunk_index >= 0
"""


def document_search_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, label, chunk and index the staged PDFs, then return the top three passages for a fault code query."""
    return search_staged_documents(
        spark,
        create_document_stage(Dataset(spark, data_dir)).root,
        new_folder_path(spark, "store"),
    )


def layout_search_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the PDFs in both stages to Markdown, chunk at headings, index, and retrieve passages for each query."""
    data = Dataset(spark, data_dir)
    stage_roots = {
        name: create_document_stage(data, name).root for name in DOCUMENT_TABLES
    }
    return search_layout_documents(
        spark, stage_roots, new_folder_path(spark, "store"), data["search_queries"]
    )


def document_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell for the tables in the parsed documents, such as test limits and repair kits."""
    return extract_table_cells(_read_parsed_text(spark, data_dir))


DOCUMENT_TABLE_CELLS_SQL = rf"""
WITH texts AS (SELECT *, regexp_split_to_array(extracted_text, '\r?\n') AS parts FROM ({RAW_TEXT_FROM_PARSER_SQL})),
lines AS (
    SELECT *, if(line LIKE '|%|', [trim(cell, ' ') FOR cell IN string_split(line[2:-2], '|')], NULL) AS cells,
        regexp_full_match(line, '(\| *:?-+:? *)+\|') AS is_rule
    FROM (SELECT relative_path, model_number, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM texts)
),
headers AS (
    SELECT h.*, (row_number() OVER (PARTITION BY h.relative_path ORDER BY h.n) - 1)::INT AS table_index,
        (SELECT arg_max(trim(ltrim(line, '#'), ' '), n) FROM lines
         WHERE relative_path = h.relative_path AND n < h.n AND line LIKE '#%') AS section_heading
    FROM lines h JOIN lines r ON r.relative_path = h.relative_path AND r.n = h.n + 1
    WHERE r.is_rule AND h.cells IS NOT NULL AND NOT h.is_rule
),
bodies AS (
    SELECT b.relative_path, b.model_number, table_index, (b.n - h.n - 2)::INT AS row_index, section_heading,
        h.cells AS names, unnest(b.cells) AS cell_text, generate_subscripts(b.cells, 1) AS place
    FROM lines b ASOF JOIN headers h ON b.relative_path = h.relative_path AND b.n >= h.n
    WHERE b.n >= h.n + 2 AND NOT EXISTS (
        FROM lines WHERE relative_path = b.relative_path AND n BETWEEN h.n + 2 AND b.n AND (cells IS NULL OR is_rule))
)
SELECT relative_path, model_number, table_index, row_index, (place - 1)::INT AS column_index, section_heading,
    names[place] AS column_name, cell_text
FROM bodies
"""
