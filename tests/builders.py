"""Builders for small test inputs."""

import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulsight.sources.dataset import SCHEMAS


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted columns are null; dates and decimals may be strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))

    def cast_value(column: str, value):
        data_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(value)
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_date(data_type)
            else value
        )

    return pa.Table.from_pylist(
        [
            {column: cast_value(column, value) for column, value in row.items()}
            for row in rows
        ],
        schema,
    )


def make_table_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_claim(**overrides) -> dict:
    return {"service_type": "WARRANTY", **overrides}


def make_chunk(path: str, index: int, text: str | None, **overrides) -> dict:
    labels = {
        "document_type": "SERVICE_GUIDE",
        "document_title": path,
        "model_number": None,
    }
    return {
        "relative_path": path,
        "chunk_index": index,
        "chunk_text": text,
        **labels,
        **overrides,
    }


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_page_stream(*lines: str | tuple[str, int]) -> bytes:
    """Build a PDF page content stream from lines, each a string or a `(text, font_size)` tuple."""

    def encode_line(text: str, font_size: int = 10) -> bytes:
        literal = "".join(
            chr(b) if 32 <= b < 127 and b not in b"()\\" else f"\\{b:03o}"
            for b in text.encode("cp1252")
        )
        return f"/F1 {font_size} Tf ({literal}) Tj T*\n".encode()

    return (
        b"BT\n"
        + b"".join(
            encode_line(line) if isinstance(line, str) else encode_line(*line)
            for line in lines
        )
        + b"ET"
    )


def make_positioned_page_stream(*strings: tuple[int, int, str]) -> bytes:
    """Build a PDF page content stream that draws each `(x, y, text)` in the given order."""
    return (
        b"BT /F1 10 Tf "
        + "".join(
            f"1 0 0 1 {x} {y} Tm ({text}) Tj\n" for x, y, text in strings
        ).encode()
        + b"ET"
    )


def pdf(pages: Sequence[bytes], compress: bool = False, trailer: bytes = b"") -> bytes:
    """Build a PDF file whose page objects are stored in reverse reading order."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * i) for i in reversed(range(len(pages))))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Count %d /Kids [%s] >>" % (len(pages), page_refs),
    ]
    for content in reversed(pages):
        stream, encoding = (
            (zlib.compress(content), b"/Filter /FlateDecode")
            if compress
            else (content, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d %s >>\nstream\n%s\nendstream"
            % (len(stream), encoding, stream)
        )
    body = b"%PDF-1.4\n"
    xref_entries = b"0000000000 65535 f \n"
    for object_id, definition in enumerate(objects, 1):
        xref_entries += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_id, definition)
    footer = b"trailer\n<< /Size %d /Root 1 0 R %s >>\nstartxref\n%d\n" % (
        len(objects) + 1,
        trailer,
        len(body),
    )
    return (
        body + b"xref\n0 %d\n" % (len(objects) + 1) + xref_entries + footer + b"%%EOF\n"
    )
