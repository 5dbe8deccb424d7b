"""Tests that a worker keeps few documents in memory regardless of task size. All files and texts are synthetic."""

import weakref

from pyspark.sql import functions as F

from haulsight.documents import extraction
from haulsight.documents.chunking import explode_chunks


def _make_blank_files_df(spark):
    return spark.range(200, numPartitions=1).selectExpr(
        "concat(id, '.pdf') AS relative_path", "X'00' AS content"
    )


def _make_counting_reader():
    """Return a reader that emits one long line, prefixed with the count of its earlier lines still in memory."""
    line_refs = []

    class Line(str):
        pass

    def reader(content):
        line = Line(f"{sum(ref() is not None for ref in line_refs)} " + "x" * 100_000)
        line_refs.append(weakref.ref(line))
        return [[(line, 10.0)]]

    return reader


def _assert_bounded_memory(documents_df, text_col):
    count, peak_in_memory = documents_df.agg(
        F.count(text_col), F.max(F.substring_index(text_col, " ", 1).cast("int"))
    ).first()
    assert count == 200 and peak_in_memory < 20


def test_text_extraction_flushes_output_before_batch_ends(spark):
    _assert_bounded_memory(
        extraction.extract_text(_make_blank_files_df(spark), _make_counting_reader()),
        "extracted_text",
    )


def test_chunks_stay_aligned_with_source_rows_across_output_batches(spark):
    texts_df = spark.range(26, numPartitions=1).selectExpr(
        "id", "if(id = 9, NULL, repeat(chr(97 + id), 200000)) AS text"
    )
    chunk_counts_df = (
        explode_chunks(texts_df, "text", size=1000, overlap=0)
        .groupBy("id", "chunk_text")
        .count()
    )
    assert sorted(chunk_counts_df.collect()) == [
        (row_id, chr(97 + row_id) * 1000, 200) for row_id in range(26) if row_id != 9
    ]


def test_markdown_extraction_flushes_output_before_batch_ends(spark):
    _assert_bounded_memory(
        extraction.extract_markdown(
            _make_blank_files_df(spark), _make_counting_reader()
        ),
        "markdown_text",
    )
