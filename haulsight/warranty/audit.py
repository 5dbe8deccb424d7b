"""End-to-end warranty audit pipeline: load staged CSV files into typed tables and flag high-risk dealers."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.loading.loader import REJECTED, reload_tables, summarise_run
from haulsight.loading.quality import count_table_rows
from haulsight.schemas import DEALERS, SALES, SERVICE, TABLES
from haulsight.sources.stage import Stage
from haulsight.sources.store import Store
from haulsight.warranty.revenue import rank_dealers_by_warranty_risk

log = logging.getLogger(__name__)

COUNT_CHECK = "count_check"
DEALER_RANKING = "dealer_ranking"

# Expected row count per table after a full load of the standard dataset.
EXPECTED_COUNTS = {
    "DEALERS": 50,
    "VEHICLES": 5000,
    "TECHNICIANS": 200,
    "SALES": 5000,
    "SERVICE": 24560,
}


def read_stored_tables(store: Store) -> dict[str, DataFrame]:
    """Read the five typed tables from a single snapshot of the store."""
    snapshot = store.snapshot()
    return {table.name: snapshot.read(table.name) for table in TABLES}


def audit_warranty(spark: SparkSession, stage_root: str, output_root: str) -> DataFrame:
    """Load the staged dimension tables and then the fact tables, verify the row counts, and rank the dealers.

    The tables under `output_root` are replaced atomically, so the job is safe to rerun. Rejected files are logged
    and recorded in the `load_history` table.
    """
    store = Store(spark, output_root)
    load_results_df = reload_tables(Stage(spark, stage_root), store)
    tables = read_stored_tables(store)
    verify_counts(summarise_run(load_results_df, count_table_rows(tables)))
    return rank_dealers_by_warranty_risk(
        tables[DEALERS.name], tables[SALES.name], tables[SERVICE.name]
    )


def run_gated_audit(
    stage: Stage, store: Store, expected_counts: Mapping[str, int] = EXPECTED_COUNTS
) -> DataFrame:
    """Reload the five tables and publish the dealer ranking only if all row counts match `expected_counts`.

    Stores and returns one reconciliation row per table, with rejected file and record counts to explain missing rows.
    `dealer_ranking` is replaced if the check passes and dropped if it fails, so a stale ranking is never left behind.
    """
    load_results_df = reload_tables(stage, store)
    tables = read_stored_tables(store)
    is_rejected = F.col("status") == REJECTED
    difference = F.col("difference")
    staged_counts_df = load_results_df.groupBy("table_name").agg(
        F.sum("record_count").alias("staged_records"),
        F.count_if(is_rejected).alias("rejected_files"),
        F.sum(F.when(is_rejected, F.col("record_count"))).alias("rejected_records"),
    )
    expected_count = F.coalesce(
        *(F.when(F.col("table_name") == name, expected_counts[name]) for name in tables)
    )
    count_check_df = (
        count_table_rows(tables)
        .join(staged_counts_df, "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            expected_count.cast("bigint").alias("expected_count"),
            "row_count",
            (F.col("row_count") - expected_count).alias("difference"),
            F.when(difference == 0, "MATCH")
            .when(difference < 0, "SHORT")
            .otherwise("OVER")
            .alias("status"),
            *staged_counts_df.columns[1:],
        )
    )
    with store.transaction() as txn:
        count_check_df = txn.replace(COUNT_CHECK, count_check_df)
        mismatches = count_check_df.where(difference != 0).take(len(tables))
        for row in mismatches:
            log.warning(
                "%s holds %d rows, not %d",
                row.table_name,
                row.row_count,
                row.expected_count,
            )
        if mismatches:
            txn.drop(DEALER_RANKING)
        else:
            txn.replace(
                DEALER_RANKING,
                rank_dealers_by_warranty_risk(
                    tables[DEALERS.name], tables[SALES.name], tables[SERVICE.name]
                ),
            )
    return count_check_df.withColumn("ranking_released", F.lit(not mismatches))


def verify_counts(summary_df: DataFrame) -> None:
    """Raise if any table's row count in a full-load summary differs from the rows loaded from its accepted files."""
    for row in summary_df.take(len(TABLES)):
        log.info("loaded %s", row.asDict())
        if row.row_count != row.rows_added:
            raise RuntimeError(
                f"{row.table_name} holds {row.row_count} rows, but {row.rows_added} were loaded"
            )
