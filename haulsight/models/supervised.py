"""Base classes for supervised models: time-based train/test split, persistence, scoring and evaluation."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

TRAIN_TEST_CUTOFF = date(2025, 1, 1)

Metrics = dict[str, float | None]


class ServiceModel(ABC):
    """Base class for models over service records. Subclasses define the input rows, features and training logic."""

    name: str
    prediction: str
    reported_columns: Sequence[str]

    @abstractmethod
    def examples(self, service_df: DataFrame) -> DataFrame:
        """Return the records that the model applies to, with their features."""

    @abstractmethod
    def train(self, txn: Transaction, examples_df: DataFrame) -> None:
        """Train and persist the model. Implementations must handle an empty training set."""

    @abstractmethod
    def predict(self, snapshot: Snapshot, examples_df: DataFrame) -> DataFrame:
        """Add the `prediction` column using the stored model."""

    @abstractmethod
    def quality(self, scores_df: DataFrame) -> Metrics:
        """Compute evaluation metrics by comparing predictions with known labels."""

    def train_and_score(
        self, store: Store, service_df: DataFrame, cutoff: date = TRAIN_TEST_CUTOFF
    ) -> DataFrame:
        """Train on records before `cutoff` and score the rest; persist the model, scores and evaluation metrics."""
        examples_df = self.examples(service_df)
        with store.transaction() as txn:
            self.train(txn, examples_df.where(F.col("service_date") < cutoff))
            test_df = examples_df.where(F.col("service_date") >= cutoff)
            scores_df = txn.replace(f"{self.name}_scores", self._report(txn, test_df))
            report_metrics(txn, self.name, self.quality(scores_df))
        return scores_df

    def score(self, store: Store, service_df: DataFrame) -> DataFrame:
        """Score records with the stored model, which may have been trained in an earlier session."""
        return self._report(store.snapshot(), self.examples(service_df))

    def _report(self, snapshot: Snapshot, examples_df: DataFrame) -> DataFrame:
        return self.predict(snapshot, examples_df).select(
            *self.reported_columns, self.prediction
        )


class PipelineServiceModel(ServiceModel):
    """A service model backed by a Spark ML pipeline."""

    @abstractmethod
    def fit(self, examples_df: DataFrame) -> PipelineModel:
        """Fit a pipeline that adds the `prediction` column. Implementations must handle an empty training set."""

    def train(self, txn: Transaction, examples_df: DataFrame) -> None:
        model_dir = f"models/{self.name}-{uuid.uuid4().hex[:12]}"
        self.fit(examples_df).save(f"{txn.root}/{model_dir}")
        txn.properties[f"{self.name}_model"] = model_dir

    def predict(self, snapshot: Snapshot, examples_df: DataFrame) -> DataFrame:
        model_dir = snapshot.properties[f"{self.name}_model"]
        return PipelineModel.load(f"{snapshot.root}/{model_dir}").transform(examples_df)

    def constant(self, sql_value: str) -> PipelineModel:
        """Return a model that always predicts `sql_value`."""
        return PipelineModel([self.predicting(sql_value)])

    def predicting(self, expression: str) -> SQLTransformer:
        return SQLTransformer(
            statement=f"SELECT *, {expression} AS {self.prediction} FROM __THIS__"
        )


def report_metrics(txn: Transaction, name: str, metrics: Metrics) -> None:
    """Log a model's test set metrics and save them in the store property `<name>_quality`."""
    log.info("quality of %s on later rows: %s", name, metrics)
    txn.properties[f"{name}_quality"] = metrics


def tag(name: str, value: Column) -> Column:
    """Encode a categorical feature as a `name=value` string. Null is treated as its own category."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))
