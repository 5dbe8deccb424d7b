import os
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.queries import TOKENIZER_FILE, document_token_counts
from haulsight.llm.token_counts import (
    BYTE_LEVEL_PRETOKENIZER_PATTERN,
    ByteVocabulary,
    PieceVocabulary,
    count_merges,
    count_tokens,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_df, read_sample_rows, add_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "the",
    "aa",
    "é",
    "\0",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def pieces() -> tuple:
    path = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return (
        PieceVocabulary.load(path),
        sentencepiece.SentencePieceProcessor(model_file=path).encode,
    )


@pytest.fixture(scope="module")
def byte_pairs() -> tuple:
    vocabulary = ByteVocabulary.load(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    )
    encoding = tiktoken.Encoding(
        "test",
        pat_str=BYTE_LEVEL_PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return vocabulary, encoding.encode_ordinary


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 3, "ab": 1, "cd": 2, "abcd": 4}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


@settings(max_examples=500, deadline=None)
@given(TEXT_STRATEGY)
def test_token_counts_match_reference_tokenizers(pieces, byte_pairs, text):
    for vocabulary, encode in (pieces, byte_pairs):
        assert sum(map(vocabulary.count, vocabulary.words(text))) == len(encode(text))


@pytest.mark.parametrize("kind", ["pieces", "byte_pairs"])
def test_handles_edge_case_rows(spark, request, kind):
    vocabulary, encode = request.getfixturevalue(kind)
    docs = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "ab" * 20_000),
        (4, "word " * 100_000),
        (5, "x"),
        (5, "x"),
    ]
    counts_df = count_tokens(add_conflicting_columns(make_df(spark, docs)), vocabulary)
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(encode(text or ""))) for doc_id, text in docs],
    )
    assert count_tokens(make_df(spark, []), vocabulary).collect() == []


def test_sample_token_counts_match_sentencepiece(spark, data_dir, pieces):
    counts = (
        (row["doc_id"], row["text"], len(pieces[1](row["text"])))
        for row in read_sample_rows(data_dir, "documents")
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in counts
    ]
    assert_rows_equal(document_token_counts(spark, data_dir), expected)
