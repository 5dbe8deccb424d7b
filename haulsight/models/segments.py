"""Dealer segmentation by warranty behaviour, for peer group comparisons."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.money import sum_money, ratio
from haulsight.session import materialize
from haulsight.warranty.records import DENIED, filter_not_null, has_status, is_claim

FEATURE_COLUMNS = ("claim_share", "mean_claim_amount", "denied_share")


def compute_dealer_features(service_df: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for every dealer with at least one claim."""
    claim_count = F.count_if(is_claim())
    priced_count = F.count_if(is_claim() & F.col("service_amount").isNotNull())
    mean_amount = ratio(sum_money("service_amount", is_claim()), priced_count)
    return (
        filter_not_null(service_df, "service_dealer_id")
        .groupBy("service_dealer_id")
        .agg(
            ratio(claim_count, F.count("*")).alias("claim_share"),
            F.coalesce(mean_amount, F.lit(0.0)).alias("mean_claim_amount"),
            ratio(F.count_if(is_claim() & has_status(DENIED)), claim_count).alias(
                "denied_share"
            ),
        )
        .where(F.col("claim_share") > 0)
    )


def segment_dealers(
    service_df: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return each dealer's features and `segment` from the lowest-cost k-means run on the standardised features."""
    dealers_df = materialize(compute_dealer_features(service_df))
    scaled_features = _standardise_features(dealers_df)
    if not scaled_features:
        return dealers_df.withColumn("segment", F.lit(0))
    features_df = dealers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, solver="row", maxIter=50, tol=1e-3, predictionCol="segment"
    )
    models = (kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardise_features(dealers_df: DataFrame) -> list[Column]:
    """Scale features to mean 0 and standard deviation 1, dropping those with zero variance."""
    stats = dealers_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if stddev
    ]
