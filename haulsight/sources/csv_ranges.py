"""Split CSV files with quoted line breaks into byte ranges that can be read independently."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulsight.session import materialize
from haulsight.sources.stage import Stage

RANGE_BYTES = 4 << 20

QUOTED_TEXT_REGEX = r'(?:[^"]++|"")*+'
# Only a quote at the start of a field opens a quoted field. If unterminated, it extends to the end of the input.
_QUOTED_FIELD_REGEX = rf'"(?<![^,\n]"){QUOTED_TEXT_REGEX}"?'
RECORD_REGEX = rf'(?:[^"\n]++|{_QUOTED_FIELD_REGEX}|")*+'

_LOOKAHEAD_BYTES = 64 << 10
_SCAN_RESULT_TYPE = pa.struct(
    [("ends", pa.int64()), ("ends_open", pa.bool_()), ("first_length", pa.int64())]
)
_BLOCK_SUMMARY_TYPE = pa.struct(
    [
        ("begin", pa.int64()),
        ("outside", _SCAN_RESULT_TYPE),
        ("inside", _SCAN_RESULT_TYPE),
    ]
)


def compute_record_ranges(stage: Stage, files_df: DataFrame) -> DataFrame:
    """Return `(relative_path, start, size_bytes, records_before)` for record-aligned ranges covering the files."""
    is_large = F.col("size_bytes") > RANGE_BYTES
    ranges_df = files_df.where(~is_large).selectExpr(
        "relative_path", "0L AS start", "size_bytes", "0L AS records_before"
    )
    if not files_df.where(is_large).isEmpty():
        ranges_df = ranges_df.unionByName(
            materialize(_split_files(stage, files_df.where(is_large)))
        )
    return ranges_df


def _split_files(stage: Stage, files_df: DataFrame) -> DataFrame:
    """Split files into record-aligned byte ranges.

    A block's initial quote state is unknown when it is read, so it is summarised for both cases. A window over each
    file's summaries then resolves the actual state, and with it the offset of each block's first record.
    """
    blocks_df = files_df.select(
        "relative_path",
        F.col("size_bytes").alias("file_end"),
        F.explode(
            F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(RANGE_BYTES))
        ).alias("start"),
    ).withColumn("size_bytes", F.lit(RANGE_BYTES))
    summaries_df = stage.read_ranges(
        blocks_df, _summarise_block, _BLOCK_SUMMARY_TYPE
    ).select(*blocks_df.columns, "content.*")
    file_window = Window.partitionBy("relative_path").orderBy("start")
    starts_in_quotes = F.col("starts_open")
    terminator_count = F.when(starts_in_quotes, F.col("inside.ends")).otherwise(
        F.col("outside.ends")
    )
    # An unterminated quote invalidates the rest of the file, so end the range early to avoid reading it all in one task.
    has_unterminated_quote = F.last("ends_open").over(
        file_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    range_end = F.coalesce(F.lead("start").over(file_window), "early_end", "file_end")
    return (
        _with_quote_state(summaries_df, file_window)
        .withColumn(
            "records_before",
            F.sum(terminator_count).over(file_window)
            - terminator_count
            + starts_in_quotes.cast("int"),
        )
        .withColumn(
            "early_end",
            F.when(has_unterminated_quote, F.lead("begin").over(file_window)),
        )
        .where(~starts_in_quotes | (terminator_count > 0))
        .withColumn(
            "start",
            F.col("begin")
            + F.when(starts_in_quotes, F.col("inside.first_length")).otherwise(0),
        )
        .select(
            "relative_path",
            "start",
            (range_end - F.col("start")).alias("size_bytes"),
            "records_before",
        )
    )


def _with_quote_state(summaries_df: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Add `starts_open`, which is true if the block starts inside a quoted field.

    Each block preserves, toggles or resets the quote state, so the state after a block is the value of the last reset
    XORed with the toggles since then.
    """
    open_from_outside = F.col("outside.ends_open")
    open_from_inside = F.col("inside.ends_open")
    toggle_parity = F.col("flipped")
    last_reset = F.last(
        F.when(
            open_from_outside == open_from_inside, open_from_outside != toggle_parity
        ),
        ignorenulls=True,
    ).over(file_window)
    return (
        summaries_df.withColumn(
            "flipped",
            F.bit_xor((open_from_outside & ~open_from_inside).cast("int")).over(
                file_window
            )
            == 1,
        )
        .withColumn("ends_open", F.coalesce(last_reset, F.lit(False)) != toggle_parity)
        .withColumn("starts_open", F.lag("ends_open", default=False).over(file_window))
    )


def _summarise_block(file: pa.NativeFile, start: int, size: int) -> dict:
    """Scan the lines that begin within a block twice: once starting outside quotes and once starting inside."""
    line_start = _find_next_line_start(file, start)
    lines = file.read_at(
        _find_next_line_start(file, start + size) - line_start, line_start
    )
    return {
        "begin": line_start,
        "outside": _scan_lines(lines),
        "inside": _scan_lines(b'"' + lines),
    }


def _scan_lines(lines: bytes) -> dict:
    # The appended dot is a sentinel: it is removed only if it falls inside an unterminated quoted field.
    unquoted = re.sub(_QUOTED_FIELD_REGEX.encode(), b'"', lines + b".")
    return {
        "ends": unquoted.count(b"\n"),
        "ends_open": not unquoted.endswith(b"."),
        "first_length": re.match(RECORD_REGEX.encode(), lines).end(),
    }


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), _LOOKAHEAD_BYTES):
        if (newline_index := file.read_at(_LOOKAHEAD_BYTES, position).find(b"\n")) >= 0:
            return position + newline_index + 1
    return file.size()
