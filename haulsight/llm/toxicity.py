"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature is the presence of a hashed within-word
n-gram, so the model matches stems across inflections and needs no language-specific word list. An n-gram that recurs
within a few sentences adds a second feature, because toxic text tends to repeat stems that benign text uses only
occasionally.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from haulsight.llm.logistic import fit_logistic, get_valid_labels, sigmoid
from haulsight.llm.rows import clean_text
from haulsight.llm.text_arrays import (
    SPACE,
    TextRun,
    count_distinct_pairs,
    iter_text_batches,
)
from haulsight.session import materialize, short_lived_tables

NGRAM_LENGTHS = range(4, 9)
RECURRENCE_CHARACTERS = 400
TOXICITY_THRESHOLD = 0.7

# A feature ID is an n-gram hash plus a low bit for recurrence, which bounds the model size for any training data.
_HASH_BITS = 22
_NUM_FEATURES = 2 << _HASH_BITS


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model with one weight per ID in the sorted `features`. All other features have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: str = "text") -> Column:
        """Score the toxicity of a full text from 0 to 1. Null and empty texts get the bias-only score."""

        @F.arrow_udf("double")
        def weighted_sum_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _Vocabulary(self.features)

            def sum_weights(text_batch: TextRun) -> np.ndarray:
                text_idx, feature_idx = vocabulary.find(text_batch)
                return np.bincount(
                    text_idx, self.weights[feature_idx], text_batch.count
                )

            for texts in batches:
                yield pa.array(
                    np.concatenate(
                        [
                            sum_weights(text_batch)
                            for text_batch in iter_text_batches(texts)
                        ]
                    ),
                    pa.float64(),
                )

        return sigmoid(weighted_sum_udf(clean_text(column)) + self.bias)

    def classify(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add or replace the columns `score` and `predicted`, which is 1 if the score is at least `threshold`."""
        return docs.withColumn("score", self.score()).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged. Rows are scored independently, with no shuffle."""
        return docs.where(self.score() < threshold)


@short_lived_tables()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 200_000,
    min_significance: float = 10.8,
    smoothing: float = 10.0,
    penalty: float = 5.0,
) -> ToxicityModel:
    """Fit the model on the full texts of `docs(doc_id, text)` labelled 0 or 1 in `labels`.

    At most `max_examples` labels are sampled by a hash of the ID. This cap lets them be broadcast, so their texts are
    selected in a single scan of the corpus. Null and conflicting labels are ignored, and duplicate documents each
    count. Unless both classes are present, every text scores 0.5.

    An n-gram's ratio is 0 unless the G statistic of its counts reaches `min_significance` (10.8 corresponds to
    p = 0.001). Otherwise, noise from thousands of benign n-grams would outweigh a few insults in a long text.
    `smoothing` is the pseudocount that shrinks each ratio towards 0.
    """
    sampled_labels = materialize(
        get_valid_labels(labels, label_column)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize(
        labelled.select(clean_text().alias("text"), "label").hint("rebalance")
    )
    ratio_table = (
        _compute_log_count_ratios(examples, min_significance, smoothing)
        .toArrow()
        .sort_by("feature")
    )
    features = ratio_table["feature"].to_numpy()
    ratios = ratio_table["ratio"].to_numpy()
    model = fit_logistic(
        _build_scaled_vectors(examples, features, ratios),
        len(features),
        penalty,
        standardize=False,
    )
    return ToxicityModel(features, model.weights * ratios, model.bias)


def _iter_ngram_hashes(text_batch: TextRun) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and hashes of the n-grams of each length. Words include their surrounding spaces."""
    units = text_batch.folded()
    hashes = units.astype(np.uint32)
    within_word = np.ones(len(units), bool)
    for length in range(2, min(NGRAM_LENGTHS[-1], len(units)) + 1):
        hashes = hashes[:-1] * np.uint32(0x9E3779B1) + units[length - 1 :]
        within_word = within_word[:-1] & (
            (length == 2) | (units[length - 2 : -1] != SPACE)
        )
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(within_word)
            yield starts, hashes.take(starts) * np.uint32(0x85EBCA6B) >> np.uint32(
                32 - _HASH_BITS
            )


def _extract_features(
    text_batch: TextRun, hash_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, feature ID) pairs. `hash_mask` filters n-grams by their hash."""
    occurrences = [np.empty(0, np.int64)]
    for starts, hashes in _iter_ngram_hashes(text_batch):
        selected = (
            slice(None) if hash_mask is None else np.flatnonzero(hash_mask.take(hashes))
        )
        occurrences.append(hashes[selected].astype(np.int64) << 32 | starts[selected])
    # Sorting by hash and start offset makes consecutive occurrences of an n-gram adjacent.
    occurrences = np.sort(np.concatenate(occurrences))
    text_idx = text_batch.owner.take(occurrences & 0xFFFFFFFF)
    feature_ids = occurrences >> 32 << 1
    feature_ids[1:] += (np.diff(occurrences) <= RECURRENCE_CHARACTERS) & (
        text_idx[1:] == text_idx[:-1]
    )
    text_idx, feature_ids, _ = count_distinct_pairs(
        text_idx, feature_ids.view(np.uint64)
    )
    return text_idx, feature_ids.view(np.int64)


class _Vocabulary:
    """Per-task lookup tables for finding a model's features in texts."""

    def __init__(self, features: np.ndarray):
        self._places = np.full(_NUM_FEATURES, -1, np.int32)
        self._is_wanted = np.zeros(1 << _HASH_BITS, bool)
        self._places[features], self._is_wanted[features >> 1] = (
            np.arange(len(features)),
            True,
        )

    def find(self, text_batch: TextRun) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct (text index, feature index) pairs for the model's features in a batch."""
        text_idx, feature_ids = _extract_features(text_batch, self._is_wanted)
        feature_idx = self._places.take(feature_ids)
        return text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _compute_log_count_ratios(
    examples: DataFrame, min_significance: float, smoothing: float
) -> DataFrame:
    """Return `(feature, ratio)` for significant features. Each task pre-aggregates its counts before the shuffle."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_FEATURES), np.int32)
        for batch in batches:
            for label in (0, 1):
                for text_batch in iter_text_batches(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    np.add.at(
                        counts[label], _extract_features(text_batch)[1], np.int32(1)
                    )
        feature_ids = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            [feature_ids, *counts[:, feature_ids]], ["feature", "clean", "toxic"]
        )

    partial_counts = examples.mapInArrow(
        count_documents, "feature int, clean int, toxic int"
    )
    counts = materialize(
        partial_counts.groupBy("feature").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = (
        total or 1 for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    class_shares = {
        "clean": total_clean / (total_clean + total_toxic),
        "toxic": total_toxic / (total_clean + total_toxic),
    }
    doc_freq = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (doc_freq * share))
        for name, share in class_shares.items()
    )
    clean_rate, toxic_rate = (
        F.col(name) / share + smoothing for name, share in class_shares.items()
    )
    ratio = F.log(toxic_rate / clean_rate)
    return counts.where(g_statistic >= min_significance).select(
        "feature", ratio.alias("ratio")
    )


def _build_scaled_vectors(
    examples: DataFrame, features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return `(label, features)`, where `features` is a sparse vector of the ratios of the n-grams in the text."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def build_vectors(text_batch: TextRun, vocabulary: _Vocabulary) -> pa.StructArray:
        text_idx, feature_idx = vocabulary.find(text_batch)
        offsets = np.searchsorted(text_idx, np.arange(text_batch.count + 1)).astype(
            np.int32
        )
        type_codes = np.zeros(text_batch.count, np.int8)
        sizes = np.full(text_batch.count, len(features), np.int32)
        indices = pa.ListArray.from_arrays(
            offsets, feature_idx, vector_type["indices"].type
        )
        values = pa.ListArray.from_arrays(
            offsets, ratios[feature_idx], vector_type["values"].type
        )
        return pa.StructArray.from_arrays(
            [type_codes, sizes, indices, values], fields=list(vector_type)
        )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(features)
        for batch in batches:
            vectors = pa.concat_arrays(
                [
                    build_vectors(text_batch, vocabulary)
                    for text_batch in iter_text_batches(batch["text"])
                ]
            )
            yield pa.record_batch([batch["label"], vectors], ["label", "features"])

    return examples.mapInArrow(
        vectorize, StructType().add("label", "double").add("features", VectorUDT())
    )
