"""Vectorized text hashing and counting on flat NumPy arrays, avoiding Python loops over characters or words."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# A batch holds at most 2^OWNER_BITS texts, so that a text index and a hash fit into one sortable 64-bit key.
OWNER_BITS = 10
_TEXT_BATCH_BYTES = 128 << 10

# The Unicode general category of every UTF-16 code unit. Surrogates (Cs) encode the rarer scripts and emoji.
UNICODE_CATEGORIES = np.array(
    [unicodedata.category(chr(unit)) for unit in range(1 << 16)]
)
_IS_WORD_CHAR = np.isin(UNICODE_CATEGORIES.astype("U1"), ["L", "M", "N"]) | (
    UNICODE_CATEGORIES == "Cs"
)
_CASE_FOLD_TABLE = np.where(
    _IS_WORD_CHAR, [ord(chr(unit).lower()[0]) for unit in range(1 << 16)], SPACE
).astype(np.uint16)

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ranges of the given lengths and return each element's range index and offset within its range."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) - (np.cumsum(lengths) - lengths)[range_idx],
    )


def count_distinct_pairs(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, value) pairs and their counts. Values keep only their low 54 bits."""
    shift = np.uint64(64 - OWNER_BITS)
    value_mask = (np.uint64(1) << shift) - np.uint64(1)
    keys, counts = np.unique(
        text_idx.astype(np.uint64) << shift | values & value_mask, return_counts=True
    )
    return (keys >> shift).astype(np.intp), keys & value_mask, counts


@dataclass(frozen=True)
class TextRun:
    """A batch of concatenated texts, each padded with spaces. `owner` maps each UTF-16 code unit to its text index."""

    count: int
    units: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> "TextRun":
        encoded = [f" {text or ''} ".encode("utf-16-le") for text in texts]
        text_idx = np.repeat(
            np.arange(len(texts), dtype=np.uint16), [len(text) // 2 for text in encoded]
        )
        return cls(len(texts), np.frombuffer(b"".join(encoded), np.uint16), text_idx)

    def folded(self) -> np.ndarray:
        """Return the lowercased code units, with non-word characters replaced by spaces."""
        return _CASE_FOLD_TABLE.take(self.units)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every case-folded word, in order."""
        folded = self.folded()
        in_word = folded != SPACE
        starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
        if not len(starts):
            return starts, starts.astype(np.uint64)
        # Polynomial hash. Dividing each word's sum by its first power makes the hash independent of position.
        powers = np.cumprod(np.full(len(folded), GOLDEN_RATIO, np.uint64))
        sums = np.add.reduceat(powers * (folded * in_word), starts)
        inverses = powers[len(folded) - starts] * np.uint64(
            pow(GOLDEN_RATIO, -len(folded) - 2, 1 << 64)
        )
        return self.owner[starts].astype(np.intp), splitmix64(sums * inverses)


def iter_text_batches(texts: pa.Array) -> Iterator[TextRun]:
    """Yield the texts in batches small enough for the CPU cache. A long text is never split."""
    start, batch_bytes = 0, 0
    for end, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist(), 1):
        batch_bytes += length
        if (
            batch_bytes >= _TEXT_BATCH_BYTES
            or end - start == 1 << OWNER_BITS
            or end == len(texts)
        ):
            yield TextRun.of(texts[start:end].to_pylist())
            start, batch_bytes = end, 0
