"""Split text into overlapping chunks at natural boundaries."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulsight.functions.arrays import OBJECT_OVERHEAD_BYTES, iter_bounded_arrays

# Chunk length and overlap, in characters.
CHUNK_SIZE = 1500
CHUNK_OVERLAP = 200

# Separators in priority order. Text is split just after the separator's whitespace.
PLAIN_BOUNDARIES = ("\n\n", "\n", " ")
MARKDOWN_BOUNDARIES = ("\n#", *PLAIN_BOUNDARIES)

_WORD_SEPARATOR_PATTERN = re.compile("[ \n]")


def iter_chunk_spans(
    text: str, boundaries: Sequence[str], size: int, overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each chunk.

    A chunk ends at the last occurrence of the highest-priority boundary that leaves it more than half full, falling
    back to `size`. The next chunk starts `overlap` characters earlier, advanced to the start of a word if possible.
    """
    start = 0
    while len(text) - start > size:
        end = start + size
        for boundary in boundaries:
            boundary_offset = text.rfind(boundary, start, start + size)
            split_offset = boundary_offset + len(boundary) - len(boundary.lstrip())
            if boundary_offset >= 0 and split_offset - start > max(overlap, size // 2):
                end = split_offset
                break
        yield start, end
        separator_match = _WORD_SEPARATOR_PATTERN.search(text, end - overlap, end)
        start = separator_match.end() if separator_match else end - overlap
    if text:
        yield start, len(text)


def split_text(
    text: Column | str, boundaries: Sequence[str], size: int, overlap: int
) -> Column:
    """Split text into an array of `(chunk_index, start_offset, chunk_text)`. Null or empty text gives an empty array.

    Each split point depends on the previous one, and Spark resolves a character offset by scanning from the start of
    the string, so built-in expressions would take quadratic time on long texts. This UDF runs in linear time.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"need 0 <= overlap < size, got overlap {overlap} and size {size}"
        )
    chunk_type = pa.struct(
        [
            ("chunk_index", pa.int32()),
            ("start_offset", pa.int32()),
            ("chunk_text", pa.string()),
        ]
    )

    def build_chunks(value: str) -> list[tuple[int, int, str]]:
        spans = iter_chunk_spans(value, boundaries, size, overlap)
        return [
            (index, start, value[start:end]) for index, (start, end) in enumerate(spans)
        ]

    def estimate_bytes(chunks: list[tuple[int, int, str]]) -> int:
        return sum(
            OBJECT_OVERHEAD_BYTES + len(chunk_text) for _, _, chunk_text in chunks
        )

    @F.arrow_udf(
        "array<struct<chunk_index: int, start_offset: int, chunk_text: string>>"
    )
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_lists = (
            build_chunks(value.as_py() or "") for texts in batches for value in texts
        )
        return iter_bounded_arrays(chunk_lists, pa.list_(chunk_type), estimate_bytes)

    return split(text)
