"""Naive reference implementations of the file processing jobs, written independently to validate the library."""

import math
import re
import zlib
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import regex

from haulsight.schemas import TABLES, TableDefinition


def parse_csv_records(text: str, headers: int = 1) -> list[list[str | None] | None]:
    """Parse CSV one character at a time and return the records after the header; badly quoted records become None."""
    records = []
    fields = []
    value = ""
    state = "start"
    is_valid = True
    position = 0
    text = text if not text or text.endswith("\n") else text + "\n"
    while position < len(text):
        character = text[position]
        position += 1
        if state == "quoted":
            if character != '"':
                value += character
            elif text[position] == '"':
                value, position = value + '"', position + 1
            else:
                state = "closed"
        elif character == "\r" and text[position] == "\n":
            continue
        elif character in ",\n":
            fields.append(None if state != "closed" and value in ("", "\\N") else value)
            value, state = "", "start"
            if character == "\n":
                records.append(fields if is_valid else None)
                fields, is_valid = [], True
        elif character == '"' and state == "start":
            state = "quoted"
        else:
            is_valid = is_valid and state != "closed"
            value = value + character
            state = "plain"
    return (records + [None] * (state == "quoted"))[headers:]


def cast_record(fields: list[str | None] | None, table: TableDefinition) -> dict | None:
    """Return the record's typed values by column name, or None if it does not match the table schema."""
    try:
        return {
            name: _cast_value(text, data_type)
            for (name, data_type), text in zip(
                table.columns.items(), fields or [], strict=True
            )
        }
    except ValueError:
        return None


def parse_staged_files(
    files: list[dict],
) -> list[tuple[dict, TableDefinition, list[dict | None]]]:
    """Return `(file, table, typed records)` for each staged file whose name matches a table."""
    return [
        (
            file,
            table,
            [
                cast_record(fields, table)
                for fields in parse_csv_records(file["file_text"])
            ],
        )
        for file in files
        for table in TABLES
        if file["relative_path"].split("/")[-1] == table.file_name
    ]


def get_expected_loaded_rows(
    files: list[dict], table: TableDefinition
) -> list[tuple[dict, dict]]:
    """Return `(file, record)` pairs from the table's fully valid files, preserving record order within each file."""
    return [
        (file, row)
        for file, target, rows in parse_staged_files(files)
        if target is table and all(rows)
        for row in rows
    ]


def extract_pdf_text(data: bytes) -> str | None:
    """Extract text from a PDF using its xref table, assuming one text string per line of each content stream."""
    if (
        not data.startswith(b"%PDF")
        or not data.endswith(b"%%EOF\n")
        or b"/Encrypt" in data
    ):
        return None
    objects = [b""] + [
        data[int(offset) :] for offset in re.findall(rb"(\d{10}) 00000 n", data)
    ]
    lines = []
    for object_id in re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", data)[1]):
        header, _, rest = objects[
            int(re.search(rb"/Contents (\d+)", objects[int(object_id)])[1])
        ].partition(b"stream\n")
        stream = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
        for literal in re.findall(
            rb"Tf \((.*)\) Tj",
            zlib.decompress(stream) if b"Flate" in header else stream,
        ):
            escaped = re.sub(
                rb"\\(.)",
                lambda match: match[1] if match[1] in b"()" else match[0],
                literal,
            )
            lines.append(
                escaped.decode("unicode_escape").encode("latin-1").decode("cp1252")
            )
    return "\n".join(lines) if lines else None


def chunk_markdown(text: str | None) -> list[str]:
    chunks = []
    while text and len(text) > 1500:
        patterns = ("(?<=\n)#", "(?<=\n\n)", "(?<=\n)", "(?<= )")
        split_candidates = [
            max(
                (match.start() for match in re.finditer(pattern, text[:1500])),
                default=0,
            )
            for pattern in patterns
        ]
        chunk_end = next((offset for offset in split_candidates if offset > 750), 1500)
        chunks.append(text[:chunk_end])
        text = text[
            next(
                (i + 1 for i in range(chunk_end - 200, chunk_end) if text[i] in " \n"),
                chunk_end - 200,
            ) :
        ]
    return chunks + [text] if text else chunks


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def rank_by_bm25(texts: dict, query: str) -> list[tuple]:
    """Return `(key, score)` for every text that contains a query term, by descending BM25 score."""
    term_counts = {key: Counter(words(text)) for key, text in texts.items()}
    mean_length = sum(counts.total() for counts in term_counts.values()) / len(
        term_counts
    )
    scores = Counter()
    for term in set(words(query)):
        matching_docs = {
            key: counts for key, counts in term_counts.items() if term in counts
        }
        idf = math.log(
            1
            + (len(term_counts) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
        )
        for key, counts in matching_docs.items():
            scores[key] += (
                idf
                * counts[term]
                * 2.2
                / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / mean_length))
            )
    return sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))


def _cast_value(text: str | None, data_type: str):
    if text is None or data_type == "string":
        return text
    if "char" in data_type and len(text) <= int(re.search(r"\d+", data_type)[0]):
        return text
    if data_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    bound = 2 ** (31 if data_type == "int" else 63)
    if (
        data_type.endswith("int")
        and re.fullmatch(r"[+-]?\d+", text, re.ASCII)
        and -bound <= int(text) < bound
    ):
        return int(text)
    if data_type.startswith("decimal") and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)", text, re.ASCII
    ):
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(amount) < 10**8:
            return amount
    raise ValueError(f"{text!r} is no {data_type}")
