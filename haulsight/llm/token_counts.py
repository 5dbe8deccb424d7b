"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of symbols. A heap holds the adjacent pairs that are in the vocabulary, and the
lowest-ranked pair (leftmost on ties) is merged until none remain. The token count is the initial number of symbols
minus the number of merges.
"""

import base64
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.llm.rows import clean_text

# The pattern that published byte-level BPE vocabularies use to split text into words before merging.
BYTE_LEVEL_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Most words repeat, so each task caches their token counts. These cap the cache size and the cached word length.
_REMEMBERED_WORDS = 400_000
_REMEMBERED_LENGTH = 64


def count_merges(word: str | bytes, ranks: Mapping[str | bytes, float]) -> int:
    """Count the BPE merges applied to a word, in O(n log n) time."""
    length, get_rank = len(word), ranks.get
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    # Symbols are identified by their start offset. A symbol merged into its left neighbour has a next offset of -1.
    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        n_merges += 1
        if left and (rank := get_rank(word[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], left, end))
        if (
            end < length
            and (rank := get_rank(word[left : next_start[end]])) is not None
        ):
            heappush(heap, (rank, left, end, next_start[end]))
    return n_merges


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece BPE model that merges characters, with byte fallback for out-of-vocabulary characters."""

    ranks: dict[str, float]
    word_pattern: re.Pattern

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        ranks = {
            model.id_to_piece(piece_id).replace(
                _SENTENCEPIECE_SPACE, " "
            ): -model.get_score(piece_id)
            for piece_id in piece_ids
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        # If no piece spans a word boundary, no merge can cross one, so a text can be counted word by word.
        is_splittable = not any(
            " " in piece.lstrip(" ") or "\n" in piece
            for piece in ranks
            if len(piece) > 1
        )
        vocabulary = cls(
            ranks, re.compile(r" *[^ \n]+| +|\n" if is_splittable else "(?s).+")
        )
        sample = "  Unbelievably \N{LATIN SMALL LIGATURE FI}ne,\tinternationalised  1234 \N{OGHAM LETTER BEITH}\n"
        if sum(map(vocabulary.count, vocabulary.words(sample))) != len(
            model.encode(sample)
        ) or (
            model.normalize(sample) != f" {sample}".replace(" ", _SENTENCEPIECE_SPACE)
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that leaves its input as it is"
            )
        return vocabulary

    def words(self, text: str) -> list[str]:
        return (
            self.word_pattern.findall(" " + text.replace(_SENTENCEPIECE_SPACE, " "))
            if text
            else []
        )

    def count(self, word: str) -> int:
        n_symbols = sum(
            [
                1 if character in self.ranks else len(character.encode())
                for character in word
            ]
        )
        return n_symbols - count_merges(word, self.ranks)


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary, loaded from a file with one base64 token and its rank per line."""

    ranks: dict[bytes, int]
    word_pattern: str

    @classmethod
    def load(
        cls, path: str, word_pattern: str = BYTE_LEVEL_PRETOKENIZER_PATTERN
    ) -> "ByteVocabulary":
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, word_pattern
        )

    def words(self, text: str) -> list[str]:
        return regex.findall(self.word_pattern, text)

    def count(self, word: str) -> int:
        symbols = word.encode()
        return len(symbols) - count_merges(symbols, self.ranks)


Vocabulary = PieceVocabulary | ByteVocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, column: str = "text"
) -> DataFrame:
    """Add or replace `n_tokens`, the token count of each row's full text. Requires no shuffle.

    Null and empty texts have 0 tokens. No BOS or EOS token is added, and special token strings within a text are
    treated as ordinary text.
    """

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_count = lru_cache(_REMEMBERED_WORDS)(vocabulary.count)

        def count_text_tokens(text: str) -> int:
            words = vocabulary.words(text)
            if max(map(len, words), default=0) <= _REMEMBERED_LENGTH:
                return sum(map(cached_count, words))
            return sum(
                (cached_count if len(word) <= _REMEMBERED_LENGTH else vocabulary.count)(
                    word
                )
                for word in words
            )

        for texts in batches:
            yield pa.array(
                [count_text_tokens(text.as_py()) for text in texts], pa.int64()
            )

    return docs.withColumn("n_tokens", count_tokens_udf(clean_text(column)))
