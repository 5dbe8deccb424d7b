"""Queries that run a streaming job until all available data is processed, then return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.documents.library import build_document_inventory
from haulsight.functions.money import sum_money
from haulsight.plans import sql_parts as sql
from haulsight.plans.search import ANSWERED_REQUESTS, CHANGED_LIBRARY
from haulsight.plans.workspace import (
    create_csv_stage,
    create_document_stage,
    build_library_index,
    create_store,
)
from haulsight.schemas import SERVICE
from haulsight.search.index import SearchIndex, build_index
from haulsight.sources.dataset import Dataset
from haulsight.streaming import ingest, search, warranty


def load_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest service files as they arrive and return summary statistics of the loaded rows per file."""
    store = create_store(spark)
    ingest.load_arriving_files(
        create_csv_stage(Dataset(spark, data_dir)), store
    ).awaitTermination()
    return (
        store.read(SERVICE.name)
        .groupBy("relative_path")
        .agg(
            F.count("*").alias("row_count"),
            sum_money("service_amount").alias("amount_total"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            F.coalesce(F.sum(F.length("technician_notes")), F.lit(0)).alias(
                "note_characters"
            ),
        )
    )


def document_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index PDFs as they arrive and return the document inventory."""
    store = create_store(spark)
    ingest.index_arriving_documents(
        create_document_stage(Dataset(spark, data_dir)), store
    ).awaitTermination()
    return build_document_inventory(store.snapshot())


def search_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the library index from the change stream and return its vocabulary."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    build_index(store, data["library_chunks"])
    search.maintain_index(
        data.stream("chunk_changes"), store, keep_running=False
    ).awaitTermination()
    return SearchIndex(store.snapshot()).vocabulary()


SEARCH_INDEX_STREAM_SQL = (
    f"WITH {CHANGED_LIBRARY} {sql.vocabulary_sql('changed_library')}"
)


def search_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each streamed search request exactly once and return the stored hits."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    search.answer_requests(
        data.stream("search_requests"), build_library_index(data), store
    ).awaitTermination()
    return store.read(search.REQUEST_HITS)


SEARCH_REQUEST_STREAM_SQL = (
    f"WITH {ANSWERED_REQUESTS} SELECT request_id, hit_rank, key.*, score FROM hits"
)


def dealer_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each dealer's warranty revenue share and risk flag from the sales and service streams."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    sales = data.stream("vehicle_sales")
    service = data.stream("service_records")
    warranty.track_dealer_risk(
        data["dealers"], sales, service, store
    ).awaitTermination()
    return store.read(warranty.DEALER_RISK_TABLE)


DEALER_RISK_STREAM_SQL = (
    f"WITH {sql.DEALER_SHARES_CTE} SELECT * EXCLUDE region FROM shares"
)


def fault_weekly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly claim counts per fault code from the service stream, for early defect detection."""
    store = create_store(spark)
    warranty.track_weekly_faults(
        Dataset(spark, data_dir).stream("service_records"), store
    ).awaitTermination()
    return store.read(warranty.WEEKLY_FAULTS)


FAULT_WEEKLY_STREAM_SQL = f"""
WITH {sql.CLAIMS_CTE}
SELECT fault_code, date_trunc('week', service_date)::DATE AS week_start, count(*) AS claim_count,
    {sql.total("service_amount")} AS claim_amount
FROM (SELECT DISTINCT service_id, service_date, fault_code, service_amount FROM claims)
WHERE service_id IS NOT NULL AND service_date IS NOT NULL AND fault_code IS NOT NULL GROUP BY 1, 2
"""


def repair_episode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's streaming repair visits into episodes, to identify trucks with repeat repairs."""
    store = create_store(spark)
    warranty.track_repair_episodes(
        Dataset(spark, data_dir).stream("service_records"), store
    ).awaitTermination()
    return store.read(warranty.REPAIR_EPISODES)


REPAIR_EPISODE_STREAM_SQL = f"""
WITH visits AS (FROM service_records WHERE service_type IN ('WARRANTY', 'REPAIR') AND service_date IS NOT NULL),
starts AS (
    SELECT DISTINCT chassis_number, service_date AS first_date FROM visits own
    WHERE NOT EXISTS (
        FROM visits past
        WHERE past.chassis_number = own.chassis_number AND own.service_date - past.service_date BETWEEN 1 AND 30
    )
)
SELECT visits.chassis_number, first_date, max(service_date) AS last_date, count(DISTINCT service_date) AS visit_days,
    count(*) AS record_count, {sql.total("service_amount")} AS total_amount
FROM visits ASOF JOIN starts ON visits.chassis_number = starts.chassis_number AND service_date >= first_date
GROUP BY 1, 2 HAVING visit_days > 1
"""
