"""Helpers for joining results computed on narrow tables back to input rows with an arbitrary schema.

Each input row is packed into a single struct so that its column names cannot collide with intermediate columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.sieve import BitmapFilter
from haulsight.operators.joins import enrich
from haulsight.operators.sizing import is_broadcastable
from haulsight.session import materialize


def clean_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key() -> Column:
    """Build a composite key of `doc_id` and a 128-bit text digest, since `doc_id` may be null or duplicated."""
    return F.struct("doc_id", F.unhex(F.md5(clean_text())).alias("digest"))


def pack_rows(rows: DataFrame, **keys: Column) -> DataFrame:
    """Select the given key columns and pack all original columns into the `row` struct."""
    first_col = F.col(f"`{rows.columns[0]}`").cast("string")
    # Skew joins salt hot keys using the other scalar columns, so expose one as `tag`.
    return rows.select(
        *(key.alias(name) for name, key in keys.items()),
        first_col.alias("tag"),
        F.struct("*").alias("row"),
    )


def unpack_rows(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, replacing any existing columns of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def left_join_lookup(
    rows: DataFrame, lookup_df: DataFrame, **keys: Column
) -> DataFrame:
    """Pack `rows` with `pack_rows` and left join `lookup_df` on `keys`. Unmatched rows get null lookup columns."""
    return enrich(pack_rows(rows, **keys), [(lookup_df, list(keys))])


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `document_key` is not in the `document` column of `excluded_keys`.

    If the keys are too large to broadcast, a bitmap prefilter limits the shuffle to rows that might match.
    """
    packed = pack_rows(docs, document=document_key())
    excluded_keys = materialize(excluded_keys.select("document"))
    if is_broadcastable(excluded_keys):
        return packed.join(F.broadcast(excluded_keys), "document", "left_anti").select(
            "row.*"
        )
    bitmap_filter = BitmapFilter(excluded_keys, "document")
    false_positives = bitmap_filter.passed(packed).join(
        excluded_keys, "document", "left_anti"
    )
    return bitmap_filter.stopped(packed).unionByName(false_positives).select("row.*")
