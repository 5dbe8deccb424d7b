"""Machine learning queries. Supervised models train on data before 2025 and score the rest as a holdout set."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from haulsight.models.anomalies import compute_anomaly_scores
from haulsight.models.cost import CostModel
from haulsight.models.denial import DenialModel
from haulsight.models.fault_codes import FaultCodeModel
from haulsight.models.forecast import forecast_cost
from haulsight.models.segments import segment_dealers
from haulsight.models.text_vectors import train_text_vectors
from haulsight.plans.workspace import build_library_index, create_store
from haulsight.search.hybrid import hybrid_search
from haulsight.search.index import CHUNK_LAYOUT, LEARNED, build_index
from haulsight.search.refresh import compare_vectors, refresh_from_changes
from haulsight.sources.dataset import Dataset


def claim_denial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the denial probability of each holdout claim."""
    return DenialModel().train_and_score(
        create_store(spark), Dataset(spark, data_dir)["service_records"]
    )


def claim_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected cost of each holdout claim."""
    data = Dataset(spark, data_dir)
    return CostModel(data["vehicles"]).train_and_score(
        create_store(spark), data["service_records"]
    )


def fault_code_from_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fault code of each holdout repair from its notes."""
    return FaultCodeModel().train_and_score(
        create_store(spark), Dataset(spark, data_dir)["service_records"]
    )


def warranty_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months of warranty cost per truck model and return it alongside the actuals."""
    data = Dataset(spark, data_dir)
    return forecast_cost(create_store(spark), data["service_records"], data["vehicles"])


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into four segments by warranty behaviour."""
    return segment_dealers(Dataset(spark, data_dir)["service_records"])


def chunk_vectors_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train text embeddings on the document library and return one for each chunk."""
    chunks = Dataset(spark, data_dir)["library_chunks"]
    return train_text_vectors(
        create_store(spark), chunks, CHUNK_LAYOUT.key, CHUNK_LAYOUT.text
    )


def search_learned_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top passages for each saved query by hybrid keyword and vector search, with no external embeddings."""
    data = Dataset(spark, data_dir)
    return hybrid_search(build_library_index(data, LEARNED), data["search_queries"])


def search_vector_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hybrid index, apply the change feed, and return each chunk's learned embedding before and after."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    initial_index = build_index(
        store, data["library_chunks"], replace(CHUNK_LAYOUT, vectors=LEARNED)
    )
    return compare_vectors(
        initial_index, refresh_from_changes(store, data["chunk_changes"])
    )


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each claim for anomalies in amount, parts, notes, timing, billing, technician and dealer."""
    data = Dataset(spark, data_dir)
    return compute_anomaly_scores(
        data["service_records"],
        data["vehicles"],
        data["vehicle_sales"],
        data["technicians"],
    )
