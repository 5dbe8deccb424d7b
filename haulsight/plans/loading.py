"""Queries that list, validate and load staged files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.loading import loader
from haulsight.loading.merge import merge_records, store_service_history
from haulsight.loading.quality import count_table_rows
from haulsight.operators.joins import skew_join
from haulsight.plans.workspace import (
    read_csv_files,
    create_csv_stage,
    create_document_stage,
    create_stage,
    create_store,
)
from haulsight.schemas import (
    DEALERS,
    SALES,
    SERVICE,
    TECHNICIANS,
    VEHICLES,
    TableDefinition,
)
from haulsight.session import new_folder_path
from haulsight.sources.dataset import Dataset
from haulsight.warranty.audit import audit_warranty, run_gated_audit, read_stored_tables

# Commands run in order by `load_named_files`: (target table, file pattern, number of header records).
LOAD_COMMANDS = (
    (DEALERS, "*dealers*", 1),
    (VEHICLES, "*vehicles*", 1),
    (TECHNICIANS, "*technicians*", 1),
    (SALES, "*sales*", 0),
    (SALES, "*sales*", 1),
    (SERVICE, "*service.csv", 1),
    (SERVICE, "*service*", 1),
)


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the CSV and document stages with their sizes."""
    data = Dataset(spark, data_dir)
    stages = {
        "DATA_FILES": create_csv_stage(data),
        "DOCUMENTS": create_document_stage(data),
    }
    listings = (
        stage.list_files().select(
            F.lit(name).alias("stage_name"), "relative_path", "size_bytes"
        )
        for name, stage in stages.items()
    )
    return reduce(DataFrame.union, listings)


STAGE_LIST_SQL = """
SELECT 'DATA_FILES' AS stage_name, relative_path, strlen(file_text) AS size_bytes FROM staged_csv_files
UNION ALL SELECT 'DOCUMENTS', relative_path, octet_length(file_bytes) FROM staged_documents
"""


def stage_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, size and MD5 checksum of each file in the document stage."""
    stage = create_document_stage(Dataset(spark, data_dir))
    return stage.read(stage.list_files()).select(
        "relative_path",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("md5"),
    )


STAGE_DIRECTORY_SCAN_SQL = """
SELECT relative_path, octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS md5 FROM staged_documents
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged technician files into typed records with any validation errors, without loading them."""
    return loader.staged_records(
        create_csv_stage(Dataset(spark, data_dir)), TECHNICIANS
    )


def typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the vehicle table, insert all vehicles with types and length limits enforced, and read it back."""
    store = create_store(spark)
    with store.transaction() as txn:
        txn.create(VEHICLES.name, VEHICLES.columns)
        txn.append(VEHICLES.name, Dataset(spark, data_dir)["vehicles"])
    return store.read(VEHICLES.name)


TYPED_TABLE_SQL = "FROM vehicles"


def copy_into(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged sales files to their typed table and return the stored rows."""
    store = create_store(spark)
    loader.load_new_files(create_csv_stage(Dataset(spark, data_dir)), store, [SALES])
    return store.read(SALES.name)


def load_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload the five typed tables from the staged files and return their row counts."""
    store = create_store(spark)
    loader.reload_tables(create_csv_stage(Dataset(spark, data_dir)), store)
    return count_table_rows(read_stored_tables(store))


def load_service_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged service files losslessly and return the stored rows with their source file path."""
    store = create_store(spark)
    loader.reload_tables(create_csv_stage(Dataset(spark, data_dir)), store, [SERVICE])
    return store.read(SERVICE.name).select("relative_path", *SERVICE.columns)


def load_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged files would fail to load and where the errors occur."""
    return loader.validate_stage(create_csv_stage(Dataset(spark, data_dir))).drop(
        "size_bytes", "modified_at"
    )


def load_resume(
    spark: SparkSession, data_dir: str, second_delivery: str = "2026-02-01"
) -> DataFrame:
    """Run and summarise three incremental loads: one after each of two file deliveries, then one with no new files."""
    files = read_csv_files(Dataset(spark, data_dir))
    is_first_delivery = F.col("modified_at") < F.lit(second_delivery).cast(
        "timestamp_ntz"
    )
    stage = create_stage(spark)
    store = create_store(spark)

    def run_load(run_number: int) -> DataFrame:
        load_results = loader.load_new_files(stage, store)
        summary = loader.summarise_run(
            load_results, count_table_rows(read_stored_tables(store))
        )
        return summary.select(F.lit(run_number).alias("run_number"), "*")

    stage.upload(files.where(is_first_delivery))
    first_summary = run_load(1)
    stage.upload(files.where(~is_first_delivery))
    return first_summary.union(run_load(2)).union(run_load(3))


def load_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pattern-based loads in `LOAD_COMMANDS` and report the result for each command and file."""
    stage = create_csv_stage(Dataset(spark, data_dir))
    store = create_store(spark)

    def run_command(
        command_number: int, table: TableDefinition, pattern: str, header_records: int
    ) -> DataFrame:
        load_results = loader.load_matching_files(
            stage, store, table, pattern, header_records
        )
        return loader.count_rows_by_file(store, table, load_results).select(
            F.lit(command_number).alias("command_number"), "*"
        )

    return reduce(
        DataFrame.union,
        [
            run_command(number, *command)
            for number, command in enumerate(LOAD_COMMANDS, 1)
        ],
    )


def load_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five tables and check their row counts, ranking dealers only if all match the expected counts."""
    return run_gated_audit(
        create_csv_stage(Dataset(spark, data_dir)), create_store(spark)
    )


def _read_service_updates(data: Dataset) -> DataFrame:
    """Return the accepted records from the staged service files with their source file's `modified_at`."""
    landing_store = create_store(data.spark)
    loader.reload_tables(create_csv_stage(data), landing_store, [SERVICE])
    # Take delivery timestamps from the dataset, since the stage only records when each file was copied to it.
    delivery_times = data["staged_csv_files"].select("relative_path", "modified_at")
    return skew_join(
        landing_store.read(SERVICE.name), delivery_times, ["relative_path"]
    )


def service_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged service records into a stored copy of the service table."""
    data = Dataset(spark, data_dir)
    target_store = create_store(spark)
    target_store.replace(SERVICE.name, data["service_records"])
    return merge_records(target_store, SERVICE, _read_service_updates(data))


def service_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each service record's status and amount, with validity period and source file."""
    data = Dataset(spark, data_dir)
    return store_service_history(
        create_store(spark), data["service_records"], _read_service_updates(data)
    )


def warranty_audit_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five tables from staged CSVs, verify row counts and return the top ten dealers by warranty share."""
    return audit_warranty(
        spark,
        create_csv_stage(Dataset(spark, data_dir)).root,
        new_folder_path(spark, "store"),
    )
