"""Split documents into overlapping chunks for indexing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.documents.labels import LABEL_COLUMNS
from haulsight.functions.splitting import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    MARKDOWN_BOUNDARIES,
    PLAIN_BOUNDARIES,
    split_text,
)


def explode_chunks(
    df: DataFrame,
    text_col: str,
    boundaries: Sequence[str] = PLAIN_BOUNDARIES,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Explode `text_col` into one row per chunk, replacing it with `chunk_index`, `start_offset` and `chunk_text`."""
    chunked_df = df.withColumn(
        text_col, split_text(text_col, boundaries, size, overlap)
    )
    # With a non-outer `inline`, Spark would split every text a second time just to check for an empty array.
    return (
        chunked_df.select("*", F.inline_outer(text_col))
        .drop(text_col)
        .where(F.col("chunk_index").isNotNull())
    )


def chunk_documents(
    raw_text_df: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Split each document's Markdown into numbered chunks, keeping its path, labels and any `carried` columns."""
    documents_df = raw_text_df.select(
        *carried, "relative_path", *LABEL_COLUMNS, "extracted_text"
    )
    return explode_chunks(
        documents_df, "extracted_text", MARKDOWN_BOUNDARIES, size, overlap
    ).drop("start_offset")
