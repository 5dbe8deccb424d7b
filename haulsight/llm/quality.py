"""A document quality classifier that combines text signals with a site-level prior.

A logistic model maps text statistics to a likelihood ratio. That ratio updates a prior from a three-level beta model
fitted by empirical Bayes: a path's rate of good documents is shrunk towards its host's rate, and a host's towards
the corpus rate. The prior therefore dominates for ambiguous texts, the text signals dominate for clear ones, and a
site with few documents has little influence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.vectors import from_matrix
from haulsight.llm.logistic import (
    LinearModel,
    fit_logistic,
    get_valid_labels,
    logit,
    sigmoid,
)
from haulsight.llm.rows import clean_text, unpack_rows, left_join_lookup
from haulsight.llm.text_arrays import (
    UNICODE_CATEGORIES,
    TextRun,
    splitmix64,
    count_distinct_pairs,
    iter_text_batches,
)
from haulsight.operators.joins import skew_join
from haulsight.session import materialize, short_lived_tables

# Character classes by Unicode category: uppercase, digits, punctuation, symbols, whitespace. The rest count as letters.
_CHAR_CLASSES = ("Lu", "N", "P", "S", "Z Cc")
_CHAR_CLASS_LOOKUP = np.select(
    [
        np.isin(UNICODE_CATEGORIES, cats.split())
        | (UNICODE_CATEGORIES.astype("U1") == cats.split()[0])
        for cats in _CHAR_CLASSES
    ],
    range(len(_CHAR_CLASSES)),
    len(_CHAR_CLASSES),
).astype(np.uint16)

SIGNAL_NAMES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "white_space",
    "echoed_words",
    "repeated_words",
    "repeated_word_pairs",
    "words_per_character",
)

# Pseudocounts added to the denominator of each ratio, so that very short texts do not become outliers.
_PRIOR_CHARACTERS, _PRIOR_WORDS = 20, 4

# Bounds on prior strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e6


@dataclass(frozen=True)
class QualityModel:
    """A fitted hierarchical model. `sites` holds the expected count of good documents for each path and its host."""

    classifier: LinearModel
    site: Column
    sites: DataFrame
    corpus_rate: float
    host_strength: float
    path_strength: float

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the following columns to every row, replacing any existing columns of the same name.

        `text_score` is the probability that the document is good given only its text and the corpus rate. `host_prior`
        and `path_prior` are the posterior rates of good documents for its host and path. `quality` combines the text
        with the path prior, and `keep` is true if it is at least `threshold`. Null text is treated as empty. Sites not
        seen during fitting fall back to the corpus prior.
        """
        scored = self._judge(docs)
        score_cols = ("text_score", "host_prior", "path_prior", "quality")
        return unpack_rows(
            scored,
            {
                **{name: F.col(name) for name in score_cols},
                "keep": F.col("quality") >= threshold,
            },
        )

    def drop_poor(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that `classify` marks as `keep`, with their original columns."""
        return self._judge(docs).where(F.col("quality") >= threshold).select("row.*")

    def _judge(self, docs: DataFrame) -> DataFrame:
        df = left_join_lookup(docs, self.sites, site=self.site)
        df = df.withColumn(
            "evidence",
            _compute_log_likelihood_ratio(
                self.classifier, compute_text_signals("row.text")
            ),
        )
        soft_label = _compute_soft_label(self.classifier, F.col("evidence"))

        def compute_smoothed_prior(
            level: str, parent_rate: Column, strength: float
        ) -> Column:
            # Leave-one-out: exclude the document from its own prior so its evidence is not counted twice.
            n_others = F.col(f"{level}_documents") - 1
            n_good = F.least(
                F.greatest(F.col(f"{level}_good") - soft_label, F.lit(0)), n_others
            )
            return F.coalesce(
                (n_good + strength * parent_rate) / (n_others + strength), parent_rate
            )

        return (
            df.withColumn(
                "text_score",
                sigmoid(F.col("evidence") + logit(F.lit(self.corpus_rate))),
            )
            .withColumn(
                "host_prior",
                compute_smoothed_prior(
                    "host", F.lit(self.corpus_rate), self.host_strength
                ),
            )
            .withColumn(
                "path_prior",
                compute_smoothed_prior("path", F.col("host_prior"), self.path_strength),
            )
            .withColumn(
                "quality", sigmoid(F.col("evidence") + logit(F.col("path_prior")))
            )
        )


@short_lived_tables()
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    label_column: str = "quality",
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the classifier on the rows of `docs(doc_id, text)` labelled 0 or 1, and the priors on all of `docs`.

    `host` and `path` identify a document's site; null is treated as a regular value. Null and conflicting labels are
    ignored, and duplicate rows each count. Unless both classes are present, the text signals have no effect and every
    document gets the smoothed rate of positive labels, or 0.5 if there are no labels.
    """
    site = F.struct(host.alias("host"), path.alias("path"))
    doc_signals = materialize(
        docs.select(
            "doc_id", site.alias("site"), compute_text_signals().alias("signals")
        )
    )
    examples = skew_join(
        doc_signals, get_valid_labels(labels, label_column), ["doc_id"]
    )
    examples = examples.select("label", array_to_vector("signals").alias("features"))
    classifier = fit_logistic(examples, len(SIGNAL_NAMES), penalty, standardize=True)

    soft_label = _compute_soft_label(
        classifier, _compute_log_likelihood_ratio(classifier, F.col("signals"))
    )
    path_stats = materialize(
        doc_signals.groupBy("site").agg(
            F.count("*").alias("path_documents"), F.sum(soft_label).alias("path_good")
        )
    ).withColumn("host", F.struct("site.host"))
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_documents").alias("host_documents"),
        F.sum("path_good").alias("host_good"),
    )
    sites = materialize(
        skew_join(path_stats, host_stats, ["host"]).drop("host"), outlive_block=True
    )
    return QualityModel(
        classifier, site, sites, *_estimate_hyperparameters(sites, classifier.base_rate)
    )


def compute_text_signals(column: str = "text") -> Column:
    """Compute the `SIGNAL_NAMES` features of a full text: ratios in [0, 1], square-rooted to stabilize variance."""

    @F.arrow_udf("array<double>")
    def signals_udf(texts: pa.Array) -> pa.Array:
        return from_matrix(
            np.concatenate(
                [_compute_batch_signals(batch) for batch in iter_text_batches(texts)]
            )
        )

    return signals_udf(clean_text(column))


def _compute_batch_signals(batch: TextRun) -> np.ndarray:
    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=batch.count)

    n_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        batch.owner * n_classes + _CHAR_CLASS_LOOKUP.take(batch.units),
        minlength=batch.count * n_classes,
    )
    class_counts = class_counts.reshape(batch.count, n_classes)
    n_chars = class_counts.sum(axis=1) + _PRIOR_CHARACTERS
    text_idx, hashes = batch.words()
    bigram_ends = np.flatnonzero(text_idx[1:] == text_idx[:-1]) + 1
    n_words = count_per_text(text_idx)
    repeat_counts = [
        count_per_text(
            text_idx[bigram_ends][hashes[bigram_ends] == hashes[bigram_ends - 1]]
        ),
        n_words - count_per_text(count_distinct_pairs(text_idx, hashes)[0]),
        count_per_text(text_idx[bigram_ends])
        - count_per_text(
            count_distinct_pairs(
                text_idx[bigram_ends],
                splitmix64(hashes[bigram_ends - 1]) + hashes[bigram_ends],
            )[0]
        ),
    ]
    ratios = [
        *(class_counts[:, :-1].T / n_chars),
        *(repeat_counts / (n_words + _PRIOR_WORDS)),
        n_words / n_chars,
    ]
    return np.sqrt(np.column_stack(ratios))


def _compute_log_likelihood_ratio(classifier: LinearModel, signals: Column) -> Column:
    terms = F.zip_with(
        signals,
        F.lit(classifier.weights.tolist()),
        lambda signal, weight: signal * weight,
    )
    return F.aggregate(terms, F.lit(classifier.bias), lambda acc, term: acc + term)


def _compute_soft_label(
    classifier: LinearModel, log_likelihood_ratio: Column
) -> Column:
    """Return the probability that a document is good, before applying its site prior."""
    return sigmoid(log_likelihood_ratio + logit(F.lit(classifier.base_rate)))


def _estimate_hyperparameters(sites: DataFrame, base_rate: float) -> Sequence[float]:
    """Estimate the corpus rate of good documents, and the host and path prior strengths by the method of moments."""
    n_docs, n_good = (
        total or 0
        for total in sites.agg(F.sum("path_documents"), F.sum("path_good")).first()
    )
    corpus_rate = (n_good + base_rate) / (n_docs + 1)
    path_size = F.col("path_documents")
    host_size = F.col("host_documents")
    host_rate = F.col("host_good") / host_size
    path_rate = F.col("path_good") / path_size

    def estimate_icc(
        weight: Column,
        count: Column,
        rate: Column,
        parent_count: Column,
        parent_rate: Column,
    ) -> Column:
        """Estimate intraclass correlation from binomial overdispersion. `weight` is a row's fraction of its group."""
        variance = weight * parent_rate * (1 - parent_rate) * (1 - count / parent_count)
        return F.try_divide(
            F.sum(weight * count * (rate - parent_rate) ** 2 - variance),
            F.sum(variance * (count - 1)),
        )

    correlations = sites.agg(
        estimate_icc(
            path_size / host_size,
            host_size,
            host_rate,
            F.lit(max(n_docs, 1)),
            F.lit(corpus_rate),
        ),
        estimate_icc(F.lit(1), path_size, path_rate, host_size, host_rate),
    ).first()
    strengths = (
        1 / icc - 1 if icc and icc > 0 else _STRONGEST_PRIOR for icc in correlations
    )
    return corpus_rate, *(
        min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR) for strength in strengths
    )
