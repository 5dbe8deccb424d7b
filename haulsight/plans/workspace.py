"""Helpers that create stages and stores for the built-in queries, each in a new subfolder of the shared folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.search.index import CHUNK_LAYOUT, SearchIndex, build_index
from haulsight.session import new_folder_path
from haulsight.sources.dataset import Dataset
from haulsight.sources.stage import Stage
from haulsight.sources.store import Store

DOCUMENT_TABLES = ("staged_documents", "layout_documents")


def create_store(spark: SparkSession) -> Store:
    return Store(spark, new_folder_path(spark, "store"))


def create_stage(spark: SparkSession) -> Stage:
    return Stage(spark, new_folder_path(spark, "stage"))


def read_csv_files(data: Dataset) -> DataFrame:
    """Return the dataset's CSV files with the schema that `Stage.upload` expects."""
    return data["staged_csv_files"].withColumn("content", F.col("file_text"))


def create_csv_stage(data: Dataset) -> Stage:
    """Create a stage containing exact copies of the dataset's CSV files."""
    return create_stage(data.spark).upload(read_csv_files(data))


def create_document_stage(data: Dataset, table: str = "staged_documents") -> Stage:
    """Create a stage containing exact copies of the documents in `table`, one of `DOCUMENT_TABLES`."""
    return create_stage(data.spark).upload(
        data[table].withColumn("content", F.col("file_bytes"))
    )


def build_library_index(data: Dataset, vectors: str | None = None) -> SearchIndex:
    """Build and persist an index of the dataset's library, optionally with precomputed or learned `vectors`."""
    return build_index(
        create_store(data.spark),
        data["library_chunks"],
        replace(CHUNK_LAYOUT, vectors=vectors),
    )
