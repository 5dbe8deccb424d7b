"""Read datasets: folders that store each input table as `<name>.parquet`, either a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.schemas import (
    DEALERS,
    SALES,
    SERVICE,
    TECHNICIANS,
    VEHICLES,
    to_storage_schema,
)

TYPED_TABLES = {
    "dealers": DEALERS,
    "vehicles": VEHICLES,
    "technicians": TECHNICIANS,
    "vehicle_sales": SALES,
    "service_records": SERVICE,
}

_CHUNK_SCHEMA = (
    "relative_path string, document_type string, document_title string, model_number string, "
    "chunk_index int, chunk_text string"
)

SCHEMAS = {
    **{name: to_storage_schema(table.columns) for name, table in TYPED_TABLES.items()},
    "staged_csv_files": "relative_path string, modified_at timestamp_ntz, file_text string",
    "staged_documents": "relative_path string, modified_at timestamp_ntz, file_bytes binary",
    "layout_documents": "relative_path string, modified_at timestamp_ntz, file_bytes binary",
    "policy_editions": "relative_path string, effective_date date",
    "parsed_documents": "relative_path string, parser_output string",
    "library_chunks": f"{_CHUNK_SCHEMA}, embedding array<float>",
    "chunk_changes": (
        f"change_seq bigint, changed_at timestamp_ntz, received_at timestamp_ntz, is_deleted boolean, {_CHUNK_SCHEMA}"
    ),
    "search_queries": (
        "query_id bigint, query_text string, max_hits int, document_type string, model_number string, "
        "embedding array<float>"
    ),
    "search_requests": "request_id bigint, requested_at timestamp_ntz, request_json string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

MAX_BYTES_PER_BATCH = 256 << 30


class Dataset:
    """Reads a dataset's tables with their declared schemas: `Dataset(spark, folder)["dealers"]`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def typed_tables(self) -> dict[str, DataFrame]:
        """Return the five dealer network tables, keyed by declared table name."""
        return {table.name: self[name] for name, table in TYPED_TABLES.items()}

    def stream(
        self, name: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # The file stream source accepts a single file only if the path is a glob.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
