"""Logistic regression for the text classifiers, trained with Spark ML and applied as plain coefficients."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.session import materialize

_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class LinearModel:
    """A linear model where `weights . features + bias` is the log-likelihood ratio of label 1 to label 0."""

    weights: np.ndarray
    bias: float
    base_rate: float


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `(doc_id, label)` row per document labelled 0 or 1, dropping documents with conflicting labels."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col(label_col).cast("double")).alias("label")
    )
    return mean_labels.where(F.col("label").isin(0.0, 1.0))


def fit_logistic(
    examples: DataFrame, num_features: int, l2_penalty: float, standardize: bool
) -> LinearModel:
    """Fit a model on `(label, features)` with balanced class weights and `l2_penalty` applied to the summed loss.

    Returns zero weights and bias if there are no features or either class has no examples.
    """
    examples = materialize(examples)
    total, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (positives + 0.5) / (total + 1)
    if not num_features or positives in (0, total):
        return LinearModel(np.zeros(num_features), 0.0, base_rate)
    class_weight = (
        F.when(F.col("label") == 1, total / positives).otherwise(
            total / (total - positives)
        )
        / 2
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total,
        standardization=standardize,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(examples.withColumn("weight", class_weight))
    return LinearModel(model.coefficients.toArray(), model.intercept, base_rate)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
