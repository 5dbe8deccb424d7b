"""Strict parsing of JSON objects of any size, with fields of any type.

Input is valid if it is exactly one standard JSON object. For duplicate keys, the last value is used.
"""

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Spark's parser rejects valid JSON with very long strings, keys or numbers. Shorter input cannot hit those limits.
_MIN_OVERSIZE_TEXT_LENGTH = 1000


def with_json_fields(
    df: DataFrame, json_col: str, fields: Sequence[str], name: str
) -> DataFrame:
    """Add a struct column `name` with the given top-level fields, for the accessors below; null for invalid JSON."""

    def serialize_fields(body: dict) -> dict:
        non_null_fields = (
            (field, body[field]) for field in fields if body.get(field) is not None
        )
        return {
            field: (
                isinstance(value, str),
                value if isinstance(value, str) else _to_compact_json(value),
            )
            for field, value in non_null_fields
        }

    def from_variant(value: Column) -> Column:
        return _build_field_struct(
            value, F.schema_of_variant(value) == "STRING", value.cast("string")
        )

    def from_fallback(field: Column) -> Column:
        return _build_field_struct(
            F.when(~field["is_string"], F.try_parse_json(field["text"])),
            field["is_string"],
            field["text"],
        )

    def convert_fields(source_col: str, convert: Callable[[Column], Column]) -> Column:
        converted = (convert(F.col(source_col)[field]).alias(field) for field in fields)
        return F.when(F.col(source_col).isNotNull(), F.struct(*converted))

    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    fallback_type = pa.struct(
        [
            (field, pa.struct([("is_string", pa.bool_()), ("text", pa.string())]))
            for field in fields
        ]
    )
    parsed_df = _with_parsed_json(
        df, json_col, f"struct<{fields_ddl}>", serialize_fields, fallback_type
    )
    fields_struct = F.coalesce(
        convert_fields("_parsed", from_variant),
        convert_fields("_reread", from_fallback),
    )
    return parsed_df.withColumn(name, fields_struct).drop("_parsed", "_reread")


def with_json_keys(df: DataFrame, json_col: str, name: str) -> DataFrame:
    """Add a column `name` with the sorted, distinct top-level keys; null for invalid JSON."""
    parsed_df = _with_parsed_json(
        df, json_col, "map<string, string>", list, pa.list_(pa.string())
    )
    keys = F.sort_array(F.array_distinct(F.coalesce(F.map_keys("_parsed"), "_reread")))
    return parsed_df.withColumn(name, keys).drop("_parsed", "_reread")


def is_json_null(field: Column) -> Column:
    """Return whether a field is missing or null."""
    return field["text"].isNull()


def json_as_text(field: Column) -> Column:
    """Return a field as text: strings are unquoted, and objects and arrays remain JSON."""
    return field["text"]


def cast_json(field: Column, sql_type: str, path: str = "$") -> Column:
    """Cast a field, or the value at `path` within it, to `sql_type`; null if the cast fails."""
    return F.try_variant_get(field["value"], path, sql_type)


def json_string(field: Column) -> Column:
    """Return the decoded text of a JSON string; null for any other value."""
    return F.when(field["is_string"], field["text"])


def json_int(field: Column) -> Column:
    """Return the value of a JSON integer that fits in 32 bits; null for any other value, including `3.0` and `"3"`."""
    return F.when(
        F.schema_of_variant(field["value"]) == "BIGINT", cast_json(field, "int")
    )


def json_string_array(field: Column) -> Column:
    """Return the elements of a non-empty JSON array of strings; null for any other value."""
    elements = cast_json(field, "array<string>")
    return F.when(
        (F.schema_of_variant(field["value"]) == "ARRAY<STRING>")
        & F.forall(elements, F.isnotnull),
        elements,
    )


def _build_field_struct(value: Column, is_string: Column, text: Column) -> Column:
    return F.struct(
        value.alias("value"), is_string.alias("is_string"), text.alias("text")
    )


def _with_parsed_json(
    df: DataFrame,
    json_col: str,
    sql_type: str,
    convert: Callable[[dict], object],
    arrow_type: pa.DataType,
) -> DataFrame:
    """Add `_parsed` from Spark's JSON parser, and `_reread` from a Python fallback for long input that Spark rejects.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an envelope
    whose last field, a checksum of the text, is only parsed if there is no trailing content.
    """

    def parse_with_python(text: str) -> object:
        try:
            body = json.loads(text, parse_constant=_reject_json_constant)
            # Arrow rejects the unpaired surrogates that JSON escapes can encode.
            return (
                pa.scalar(convert(body), arrow_type).as_py()
                if isinstance(body, dict)
                else None
            )
        except (ValueError, RecursionError):
            return None

    @F.arrow_udf(from_arrow_type(arrow_type))
    def fallback_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and parse_with_python(text) for text in texts.to_pylist()], arrow_type
        )

    text = F.col(json_col)
    checksum = F.xxhash64(json_col)
    envelope = F.concat(
        F.lit('{"body":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"body array<{sql_type}>, seal bigint, fault string",
        _STRICT_JSON_OPTIONS,
    )
    is_object = (
        F.col("_json.fault").isNull()
        & (F.col("_json.seal") == checksum)
        & (F.size("_json.body") == 1)
    )
    fallback_text = F.when(
        F.col("_parsed").isNull() & (F.octet_length(text) >= _MIN_OVERSIZE_TEXT_LENGTH),
        text,
    )
    return (
        df.withColumn("_json", parsed)
        .withColumn("_parsed", F.when(is_object, F.get("_json.body", 0)))
        .drop("_json")
        .withColumn("_reread", fallback_udf(fallback_text))
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON number")


def _to_compact_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
