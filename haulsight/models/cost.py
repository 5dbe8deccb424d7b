"""Predict the expected cost of a warranty repair."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.text import parse_part_names
from haulsight.models.supervised import (
    TRAIN_TEST_CUTOFF,
    PipelineServiceModel,
    Metrics,
    tag,
)
from haulsight.session import materialize
from haulsight.warranty.records import filter_claims, join_vehicle_model


class CostModel(PipelineServiceModel):
    """A ridge regression of the log amount on the fault code, replaced parts, truck model and service date.

    The dealer is deliberately excluded, so that consistent overcharging shows up in the residuals instead of being
    learned. Faults, parts and models are hashed into `feature_count` features, so rare values are not dropped.
    """

    name = "claim_cost"
    prediction = "expected_amount"
    reported_columns = ("service_id", "fault_code", "service_amount")

    def __init__(self, vehicles: DataFrame, feature_count: int = 1 << 16):
        self.vehicles = vehicles
        self.feature_count = feature_count

    def examples(self, service: DataFrame) -> DataFrame:
        parts = F.col("parts")
        tags = F.array(
            tag("fault", F.upper("fault_code")),
            tag("model", F.upper("model")),
            tag("parts", F.size(parts)),
        )
        priced_claims = filter_claims(service, "service_date").where(
            F.col("service_amount") > 0
        )
        return join_vehicle_model(
            priced_claims.withColumn("parts", parse_part_names("parts_replaced")),
            self.vehicles,
            "left",
        ).select(
            *self.reported_columns,
            "service_date",
            F.concat(tags, F.transform(parts, lambda part: tag("part", part))).alias(
                "tags"
            ),
            (F.datediff("service_date", F.lit(TRAIN_TEST_CUTOFF)) / 365).alias("years"),
        )

    def fit(self, examples: DataFrame) -> PipelineModel:
        train_df = materialize(
            examples.select("tags", "years", F.log("service_amount").alias("label"))
        )
        min_label, max_label, trend_slope = train_df.agg(
            F.min("label"), F.max("label"), F.regr_slope("label", "years")
        ).first()
        if min_label == max_label:
            return self.constant(f"exp({min_label or 0.0}D)")
        trend_expr = f"{trend_slope or 0.0}D * years"
        stages = [
            HashingTF(
                inputCol="tags", outputCol="features", numFeatures=self.feature_count
            ),
            LinearRegression(regParam=0.01, solver="l-bfgs", maxIter=40, tol=1e-5),
            self.predicting(
                f"exp(least(greatest(prediction + {trend_expr}, {min_label}D), {max_label}D))"
            ),
        ]
        return Pipeline(stages=stages).fit(
            train_df.withColumn("label", F.expr(f"label - {trend_expr}"))
        )

    def quality(self, predictions: DataFrame) -> Metrics:
        amount = F.col("service_amount").cast("double")
        return (
            predictions.agg(
                F.count("*").alias("claims"),
                F.avg(amount).alias("mean_amount"),
                F.avg(F.abs(amount - F.col(self.prediction))).alias(
                    "mean_absolute_error"
                ),
            )
            .first()
            .asDict()
        )
