import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from haulsight.llm import toxicity
from haulsight.llm.queries import toxicity_scores
from haulsight.llm.text_arrays import TextRun
from haulsight.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    collect_by_key,
    make_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic toxic term used as test data.
TOXIC_WORD = "zwyxqog"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            n,
            f"{generate_text(n, 20)} {TOXIC_WORD if n % 4 == 0 else ''} {generate_text(-n, 20)}",
        )
        for n in range(120)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)]
    edge_case_docs = [(None, TOXIC_WORD), (200, None), (201, ""), docs[0]]
    edge_case_labels = [(None, 1), (200, 0), (201, None), (3, 1)]
    return fit_toxicity(
        add_conflicting_columns(make_df(spark, docs + edge_case_docs)),
        make_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_sample_documents_accurately(spark, data_dir):
    scores = collect_by_key(toxicity_scores(spark, data_dir))
    assert len(scores) == len(read_sample_rows(data_dir, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labelled_rows = [
        (scores[label["doc_id"]], label["toxic"])
        for label in read_sample_rows(data_dir, "labels")
    ]
    confusion_matrix = Counter(
        (toxic, row.predicted) for row, toxic in labelled_rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
    )


def test_scores_edge_case_rows_without_truncating_long_text(spark, model):
    long_text = generate_text("long", 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {TOXIC_WORD.upper()}!"),
        (5, f"you {TOXIC_WORD}s"),
        (None, "🙂"),
    ]
    predictions = collect_by_key(
        model.classify(add_conflicting_columns(make_df(spark, docs)))
    )
    assert {doc_id: row.predicted for doc_id, row in predictions.items()} == {
        1: 0,
        2: 0,
        3: 0,
        4: 1,
        5: 1,
        None: 0,
    }
    assert 0 < predictions[1].score == predictions[2].score < 0.5


def test_drop_toxic_leaves_non_toxic_rows_unchanged(spark, model):
    docs_df = add_conflicting_columns(
        make_df(spark, [(1, "fine"), (1, "fine"), (2, TOXIC_WORD), (3, None)])
    )
    assert model.drop_toxic(docs_df).collect() == docs_df.where("doc_id != 2").collect()
    assert model.drop_toxic(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("docs, labels", [([], []), ([(1, "a text")], [(1, 1)])])
def test_score_defaults_to_one_half_when_training_data_lacks_a_class(
    spark, docs, labels
):
    untrained_model = fit_toxicity(
        make_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert untrained_model.classify(make_df(spark, [(1, TOXIC_WORD)])).select(
        "score", "predicted"
    ).collect() == [(0.5, 0)]


def test_extracts_distinct_within_word_ngrams_and_nearby_repeats():
    texts = [
        "Ab, ab cdefghijk",
        "",
        "a",
        "ÉTÉ été",
        "ab",
        "ab",
        f"ab{' ' * 398}ab",
        f"ab{' ' * 399}ab",
    ]
    expected = Counter()
    for text_index, text in enumerate(texts):
        padded, offsets_by_ngram = f" {text.lower().replace(',', ' ')} ", defaultdict(
            list
        )
        for length in range(4, 9):
            for offset in range(len(padded) - length + 1):
                if " " not in padded[offset + 1 : offset + length - 1]:
                    offsets_by_ngram[padded[offset : offset + length]].append(offset)
        expected[text_index, 0] = len(offsets_by_ngram)
        expected[text_index, 1] = sum(
            any(np.diff(offsets) <= 400) for offsets in offsets_by_ngram.values()
        )
    text_indices, features = toxicity._extract_features(TextRun.of(texts))
    assert Counter(zip(text_indices, features % 2)) == expected and (
        expected[6, 1],
        expected[7, 1],
    ) == (1, 0)


def test_vocabulary_lookup_returns_only_in_vocabulary_features():
    batch = TextRun.of([generate_text(n, 200) for n in range(5)])
    text_indices, features = toxicity._extract_features(batch)
    vocab_features = np.unique(features)[::3]
    matched_text_indices, vocab_indices = toxicity._Vocabulary(vocab_features).find(
        batch
    )
    in_vocab = np.isin(features, vocab_features)
    assert list(zip(matched_text_indices, vocab_features[vocab_indices])) == list(
        zip(text_indices[in_vocab], features[in_vocab])
    )


def test_distinguishes_nearby_from_distant_word_repeats(spark):
    def make_text(doc_id: int) -> str:
        prefix_words, gap_words = (100, 3) if doc_id % 4 == 0 else (3, 100)
        return f"{generate_text(doc_id, prefix_words)} {TOXIC_WORD} {generate_text(-doc_id, gap_words)} {TOXIC_WORD}"

    docs_df = make_df(spark, [(n, make_text(n)) for n in range(1, 161)])
    model = fit_toxicity(
        docs_df,
        make_df(spark, [(n, int(n % 4 == 0)) for n in range(1, 121)], LABELS_SCHEMA),
    )
    flagged_df = model.classify(docs_df).where("doc_id > 120 AND predicted = 1")
    assert sorted(collect_by_key(flagged_df)) == list(range(124, 161, 4))


def test_computes_smoothed_log_count_ratios(spark):
    examples_df = make_df(
        spark,
        [("ab", 1.0)] * 3 + [("ab cd", 0.0), ("cd", 0.0)],
        "text string, label double",
    )
    ratios = sorted(
        row.ratio
        for row in toxicity._compute_log_count_ratios(
            examples_df, 0, smoothing=2
        ).collect()
    )
    assert ratios == pytest.approx(
        [math.log((0 + 1) / (2 + 1)), math.log((3 + 1) / (1 + 1))]
    )
