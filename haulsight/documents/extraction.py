"""Extract labelled text from documents. Unreadable files keep their row and never fail the job."""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from haulsight.documents.labels import LABEL_COLUMNS, add_labels, filter_pdfs
from haulsight.functions.arrays import OBJECT_OVERHEAD_BYTES, iter_bounded_arrays
from haulsight.functions.json_values import json_string, with_json_fields
from haulsight.functions.pdf import Page, read_pdf, read_pdf_with_scans
from haulsight.sources.stage import Stage

PdfReader = Callable[[bytes], list[Page]]

_TEXT_FRAGMENT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("size", pa.float64()),
        ("x", pa.float64()),
        ("y", pa.float64()),
    ]
)
_DOCUMENT_TYPE = pa.struct(
    [("pages", pa.list_(pa.list_(_TEXT_FRAGMENT_TYPE))), ("error", pa.string())]
)


def read_staged_pdfs(stage: Stage) -> DataFrame:
    """Return `(relative_path, content)` for every PDF in the stage. Other files are not opened."""
    return stage.read(filter_pdfs(stage.list_files()))


def read_pages(files_df: DataFrame, reader: PdfReader = read_pdf) -> DataFrame:
    """Parse each file into `(relative_path, pages, error)`; a page is an array of `(text, size, x, y)` fragments.

    A reader may omit the coordinates if it returns whole lines in reading order. Parsed pages use many times more
    memory than the source file, so they are emitted in small batches.
    """

    def parse_document(content: bytes) -> dict:
        try:
            pages = [
                [(*fragment, None, None)[:4] for fragment in page]
                for page in reader(content)
            ]
        except Exception as exc:
            return {"error": str(exc) or type(exc).__name__}
        return {
            "pages": pages,
            "error": None if any(pages) else "the file shows no text",
        }

    def estimate_size(document: dict) -> int:
        return sum(
            OBJECT_OVERHEAD_BYTES + len(fragment[0] or "")
            for page in document.get("pages", ())
            for fragment in page
        )

    @F.arrow_udf(from_arrow_type(_DOCUMENT_TYPE))
    def parse_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        documents = (
            parse_document(content.as_py()) for batch in batches for content in batch
        )
        return iter_bounded_arrays(documents, _DOCUMENT_TYPE, estimate_size)

    return files_df.withColumn("document", parse_udf("content")).select(
        "relative_path", "document.*"
    )


def extract_text(files_df: DataFrame, reader: PdfReader = read_pdf) -> DataFrame:
    """Return each file's labels and either its `extracted_text` (one line per text fragment) or an `error`."""
    text = _null_on_error(F.array_join(F.flatten("pages")["text"], "\n"))
    return add_labels(
        read_pages(files_df, reader).withColumn("extracted_text", text),
        "extracted_text",
        "error",
    )


def extract_markdown(
    files_df: DataFrame, reader: PdfReader = read_pdf_with_scans
) -> DataFrame:
    """Return each file's labels and its text as Markdown, in reading order.

    Text fragments are sorted top to bottom, then left to right within a baseline, regardless of draw order. Lines in a
    larger font than the body text become headings, with the largest at the top level. Consecutive lines with columns
    separated by position or whitespace become tables, and lists are preserved. Scanned dot-matrix printouts are read as
    body text. `pages_without_text` counts blank pages and all other scans, which require a custom `reader`.
    """
    lines = F.col("lines")
    font_sizes = F.array_distinct(
        F.filter(lines, lambda line: line["text"] != "")["size"]
    )
    size_sort_keys = F.transform(
        font_sizes,
        lambda size: F.struct(
            -_count_chars_with_font_size(lines, size), size.alias("size")
        ),
    )
    documents_df = (
        read_pages(files_df, reader)
        .withColumn(
            "lines",
            F.flatten(
                F.transform(
                    F.transform("pages", _sort_by_reading_order), _group_into_lines
                )
            ),
        )
        .withColumn("body_size", F.array_min(size_sort_keys)["size"])
        .withColumn(
            "heading_sizes",
            F.sort_array(
                F.filter(font_sizes, lambda size: size > F.col("body_size")), asc=False
            ),
        )
        .withColumn(
            "cells",
            F.transform(lines, lambda line: F.split(F.trim(line["text"]), " {2,}")),
        )
        .withColumn(
            "markdown_text",
            _null_on_error(
                F.array_join(F.transform(lines, _format_markdown_line), "\n")
            ),
        )
        .withColumn("page_count", F.array_size("pages"))
        .withColumn(
            "pages_without_text",
            F.array_size(F.filter("pages", lambda page: F.size(page) == 0)),
        )
    )
    return add_labels(
        documents_df, "markdown_text", "page_count", "pages_without_text", "error"
    )


def extract_staged_markdown(
    stages: Mapping[str, Stage], reader: PdfReader = read_pdf_with_scans
) -> DataFrame:
    """Run `extract_markdown` on each stage's PDFs and union the results, with the stage name as `source_table`."""
    stage_dfs = (
        extract_markdown(read_staged_pdfs(stage), reader).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, stage in stages.items()
    )
    return reduce(DataFrame.union, stage_dfs)


def extract_text_from_parser_responses(responses_df: DataFrame) -> DataFrame:
    """Extract labelled text from a layout parser's JSON responses for PDFs; null unless `content` is a string."""
    parsed_df = with_json_fields(
        filter_pdfs(responses_df), "parser_output", ["content"], "answer"
    )
    return add_labels(
        parsed_df.withColumn("extracted_text", json_string(F.col("answer.content"))),
        "extracted_text",
    )


def build_length_report(raw_text_df: DataFrame) -> DataFrame:
    """Report each document's labels and `text_length`, sorted by type and model, to help spot failed extractions."""
    lengths_df = raw_text_df.select(
        *LABEL_COLUMNS, F.length("extracted_text").alias("text_length")
    )
    # A global sort samples its input first; shuffling beforehand avoids computing every text twice.
    return lengths_df.hint("rebalance").orderBy(
        "document_type", F.asc_nulls_last("model_number")
    )


def _null_on_error(text: Column) -> Column:
    return F.when(F.col("error").isNull(), text)


def _sort_by_reading_order(page: Column) -> Column:
    """Sort fragments by baseline (to the nearest point), then by x. Those without coordinates keep their order."""

    def with_sort_key(fragment: Column, draw_order: Column) -> Column:
        row = F.coalesce(-F.round(fragment["y"]), draw_order).alias("row")
        return F.struct(
            row,
            fragment["x"].alias("x"),
            draw_order.alias("drawn"),
            fragment.alias("string"),
        )

    return F.sort_array(F.transform(page, with_sort_key))


def _group_into_lines(strings: Column) -> Column:
    """Return `(text, size)` per baseline. Fragments at different x are joined by two spaces, the cell delimiter."""

    def prepend_separator(fragment: Column, i: Column) -> Column:
        previous = F.get(strings, i - 1)
        separator = (
            F.when(~previous["row"].eqNullSafe(fragment["row"]), "\0")
            .when(previous["x"] < fragment["x"], "  ")
            .otherwise("")
        )
        return F.concat(separator, F.replace(fragment["string"]["text"], F.lit("\0")))

    def build_line(text: Column, first_fragment: Column) -> Column:
        return F.struct(
            F.rtrim(text).alias("text"), first_fragment["string"]["size"].alias("size")
        )

    first_fragments = F.filter(
        strings,
        lambda fragment, i: ~F.get(strings, i - 1)["row"].eqNullSafe(fragment["row"]),
    )
    line_texts = F.split(
        F.array_join(F.transform(strings, prepend_separator), ""), "\0"
    )
    return F.zip_with(
        F.slice(line_texts, 2, F.size(strings)), first_fragments, build_line
    )


def _count_chars_with_font_size(lines: Column, font_size: Column) -> Column:
    matching_lines = F.filter(lines, lambda line: line["size"] == font_size)
    return F.aggregate(
        matching_lines, F.lit(0), lambda acc, line: acc + F.length(line["text"])
    )


def _format_markdown_line(line: Column, position: Column) -> Column:
    heading_level = F.least(
        F.coalesce(F.array_position("heading_sizes", line["size"]), F.lit(0)), F.lit(6)
    ).cast("int")
    cells = F.get("cells", position)
    matches_previous, matches_next = (
        F.array_size(F.get("cells", position + offset)).eqNullSafe(F.size(cells))
        for offset in (-1, 1)
    )
    table_row = _format_table_row(
        F.transform(cells, lambda cell: F.replace(cell, F.lit("|"), F.lit("\\|")))
    )
    delimiter_row = _format_table_row(F.array_repeat(F.lit("---"), F.size(cells)))
    return (
        F.when(
            (heading_level > 0) & (line["text"] != ""),
            F.concat_ws(" ", F.repeat(F.lit("#"), heading_level), line["text"]),
        )
        .when((F.size(cells) > 1) & matches_previous, table_row)
        .when(
            (F.size(cells) > 1) & matches_next,
            F.concat_ws("\n", table_row, delimiter_row),
        )
        .otherwise(F.regexp_replace(line["text"], r"^(\s*)•\s*", "$1- "))
    )


def _format_table_row(cells: Column) -> Column:
    return F.concat(F.lit("| "), F.array_join(cells, " | "), F.lit(" |"))
