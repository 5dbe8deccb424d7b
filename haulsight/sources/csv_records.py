"""Strict, lossless parsing of CSV files of any size.

Format: one header record by default; comma-delimited; CRLF or LF line endings; optional double quotes, escaped by
doubling. An unquoted empty field or `\\N` is null, `""` is the empty string, and whitespace is not trimmed.

Spark's CSV reader needs `multiLine` for quoted line breaks. In that mode it reads each file in a single task,
rewrites CRLF inside quotes and accepts unterminated quotes. Large files are therefore split into record-aligned
byte ranges, and the task that reads a range parses it with Arrow's CSV reader. Arrow is also lenient, so a range
that is not strictly well formed falls back to record-by-record parsing. Records are never shuffled.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.schemas import get_length_limit, to_storage_type
from haulsight.sources.csv_ranges import (
    QUOTED_TEXT_REGEX,
    RECORD_REGEX,
    compute_record_ranges,
)
from haulsight.sources.stage import Stage

NULL_MARKERS = ("", "\\N")

_FIELDS_TYPE = pa.list_(pa.string())
_RECORD_PATTERN = re.compile(rf"(?!\Z)({RECORD_REGEX})\n?".encode())
_FIELD_PATTERN = re.compile(rf'("{QUOTED_TEXT_REGEX}"|[^,"][^,]*+|),')
_WELL_FORMED_FIELD_REGEX = r'(?:"(?:[^"]|"")*"|[^,"\r\n][^,\r\n]*|)'

# Required value format for each type. Casts alone would accept padding, exponents and partial dates.
_TYPE_REGEXES = {
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "decimal": r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z",
    "date": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def read_records(
    stage: Stage, files_df: DataFrame, header_records: int = 1
) -> DataFrame:
    """Read the files given as `Stage.list_files` rows into `(relative_path, record_number, fields)`.

    Records are numbered from 1 after the header. `fields` holds the decoded values, or null if the record is malformed.
    """

    def parse_range(range_row: dict, content: bytes) -> pa.RecordBatch:
        offset = 0
        record_number = range_row["records_before"] - header_records + 1
        while record_number < 1 and (header := _RECORD_PATTERN.match(content, offset)):
            offset = header.end()
            record_number = record_number + 1
        fields = _parse_records(content[offset:])
        columns = [
            pa.repeat(range_row["relative_path"], len(fields)),
            np.arange(len(fields)) + record_number,
            fields,
        ]
        return pa.record_batch(columns, ["relative_path", "record_number", "fields"])

    schema = "relative_path string, record_number bigint, fields array<string>"
    return stage.parse_ranges(
        compute_record_ranges(stage, files_df), parse_range, schema
    )


def cast_fields(column_types: Mapping[str, str]) -> list[Column]:
    """Cast a record's `fields` to the declared columns by position. Excess decimal places are rounded half up."""
    return [
        F.expr(
            f"try_cast(get(fields, {position}) AS {to_storage_type(sql_type)}) AS `{name}`"
        )
        for position, (name, sql_type) in enumerate(column_types.items())
    ]


def first_validation_error(column_types: Mapping[str, str]) -> Column:
    """Validate a record's `fields` against the declared columns and return the first error, or null if valid."""
    type_checks_sql = " ".join(
        f"WHEN {_type_violation_sql(f'fields[{position}]', sql_type)} THEN '{name} does not fit {sql_type}'"
        for position, (name, sql_type) in enumerate(column_types.items())
        if sql_type != "string"
    )
    return F.expr(f"""CASE
            WHEN fields IS NULL THEN 'a quote is left open or misplaced, or the text is not UTF-8'
            WHEN size(fields) != {len(column_types)}
                THEN format_string('expected {len(column_types)} fields, found %d', size(fields))
            {type_checks_sql}
        END""")


def _parse_records(content: bytes) -> pa.ListArray:
    first_record = _RECORD_PATTERN.match(content)
    num_fields = len(first_record and _parse_fields(first_record[1]) or ())
    if num_fields and _is_well_formed(content, num_fields):
        return _parse_well_formed(content, num_fields)
    return pa.array(map(_parse_fields, _RECORD_PATTERN.findall(content)), _FIELDS_TYPE)


def _is_well_formed(content: bytes, num_fields: int) -> bool:
    """Check that the content is UTF-8 without a BOM and that every record has `num_fields` correctly quoted fields."""
    record_regex = ",".join([_WELL_FORMED_FIELD_REGEX] * num_fields)
    try:
        text = pa.array([content]).cast(pa.string())
        is_well_formed = pc.match_substring_regex(
            text, rf"\A(?:{record_regex}\r?\n)*(?:{record_regex})?\z"
        )[0].as_py()
    except pa.ArrowInvalid:
        return False
    return is_well_formed and not content.startswith(BOM_UTF8)


def _parse_well_formed(content: bytes, num_fields: int) -> pa.ListArray:
    terminated_content = content if content.endswith(b"\n") else content + b"\n"
    column_names = [str(position) for position in range(num_fields)]
    table = csv.read_csv(
        pa.py_buffer(terminated_content),
        csv.ReadOptions(
            column_names=column_names,
            block_size=len(terminated_content),
            use_threads=False,
        ),
        csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
        csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()),
            null_values=NULL_MARKERS,
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in table.columns]
    )
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(num_fields, -1).T.ravel()
    )
    return pa.FixedSizeListArray.from_arrays(row_major, num_fields).cast(_FIELDS_TYPE)


def _parse_fields(record: bytes) -> list[str | None] | None:
    try:
        terminated_record = record.removesuffix(b"\r").decode() + ","
    except UnicodeDecodeError:
        return None
    raw_fields = _FIELD_PATTERN.findall(terminated_record)
    if sum(map(len, raw_fields)) + len(raw_fields) < len(terminated_record):
        return None
    return [
        (
            field[1:-1].replace('""', '"')
            if field.startswith('"')
            else None if field in NULL_MARKERS else field
        )
        for field in raw_fields
    ]


def _type_violation_sql(value_sql: str, sql_type: str) -> str:
    if max_length := get_length_limit(sql_type):
        return f"length({value_sql}) > {max_length}"
    pattern = _TYPE_REGEXES.get(sql_type.partition("(")[0], "")
    return f"{value_sql} IS NOT NULL AND ({value_sql} NOT RLIKE r'{pattern}' OR try_cast({value_sql} AS {sql_type}) IS NULL)"
