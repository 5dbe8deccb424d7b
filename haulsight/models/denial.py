"""Warranty claim denial prediction."""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.text import parse_part_names
from haulsight.models.supervised import PipelineServiceModel, Metrics
from haulsight.session import materialize
from haulsight.warranty.records import (
    APPROVED,
    DENIED,
    MAX_PLAUSIBLE_MILEAGE,
    filter_claims,
    has_status,
    plausible_mileage,
)

_FEATURE_COLUMNS = [
    "miles",
    "miles_unknown",
    "log_amount",
    "amount_unknown",
    "no_notes",
    "no_code",
    "part_count",
    "warranty_type",
]


class DenialModel(PipelineServiceModel):
    """Logistic regression on features available at filing time: mileage, amount, warranty type and documentation.

    Mileage above `max_mileage` is treated as a placeholder value and sets the `miles_unknown` indicator.
    """

    name = "claim_denial"
    prediction = "denial_probability"
    reported_columns = ("service_id", "service_date", "claim_status")

    def __init__(self, max_mileage: int = MAX_PLAUSIBLE_MILEAGE):
        self.max_mileage = max_mileage

    def examples(self, service_df: DataFrame) -> DataFrame:
        miles = plausible_mileage(self.max_mileage) / 100_000
        log_amount = F.log(F.col("service_amount").cast("double") / 1000)
        return filter_claims(service_df, "service_date").select(
            *self.reported_columns,
            "warranty_type",
            F.coalesce(miles, F.lit(0.0)).alias("miles"),
            miles.isNull().cast("double").alias("miles_unknown"),
            F.coalesce(log_amount, F.lit(0.0)).alias("log_amount"),
            log_amount.isNull().cast("double").alias("amount_unknown"),
            (F.trim(F.coalesce("technician_notes", F.lit(""))) == "")
            .cast("double")
            .alias("no_notes"),
            F.isnull("fault_code").cast("double").alias("no_code"),
            F.log1p(F.size(parse_part_names("parts_replaced"))).alias("part_count"),
        )

    def fit(self, examples_df: DataFrame) -> PipelineModel:
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=256
        )
        train_df = materialize(
            hasher.transform(_label_decided_claims(examples_df)).select(
                "label", "features"
            )
        )
        denial_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
        if denial_rate in (0.0, 1.0):
            return self.constant(f"{denial_rate}D")
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, predictionCol=self.prediction
        )
        return PipelineModel([hasher, regression.fit(train_df)])

    def quality(self, scores_df: DataFrame) -> Metrics:
        labelled_df = _label_decided_claims(scores_df)
        count, denial_rate = labelled_df.agg(F.count("*"), F.avg("label")).first()
        has_both_classes = bool(count) and 0 < denial_rate < 1
        auc = (
            BinaryClassificationEvaluator(rawPredictionCol=self.prediction).evaluate(
                labelled_df
            )
            if has_both_classes
            else None
        )
        return {
            "decided_claims": count,
            "denial_rate": denial_rate,
            "area_under_roc": auc,
        }


def _label_decided_claims(df: DataFrame) -> DataFrame:
    decided_df = df.where(F.col("claim_status").isin(APPROVED, DENIED))
    return decided_df.withColumn("label", has_status(DENIED).cast("double"))
