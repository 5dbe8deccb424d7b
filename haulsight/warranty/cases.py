"""Audit cases: the results of all claim checks aggregated per dealer, counting each flagged claim's amount once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.money import MONEY_TYPE, sum_money, percent
from haulsight.functions.text import normalise_note
from haulsight.operators.joins import enrich
from haulsight.schemas import DEALERS, SALES, SERVICE, TECHNICIANS, VEHICLES
from haulsight.session import FILES_PER_TASK, materialize
from haulsight.sources.store import Store
from haulsight.warranty import claim_checks as checks
from haulsight.warranty.records import filter_claims, join_vehicle_model
from haulsight.warranty.revenue import compute_dealer_warranty_shares

EVIDENCE, CASES = "audit_evidence", "audit_cases"
CHECKS = ("inflated", "inconsistent", "copied", "double_billed", "repeat", "rollback")

# Intermediate tables hold more claims per byte than the service table, so cap the number of claims per read task.
CLAIMS_PER_TASK = 1_000_000

_CLAIM_COLUMNS = (
    "service_id",
    "service_dealer_id",
    "technician_id",
    *checks.BILLING_KEY_COLUMNS,
)
_BILLING_COLUMNS = ("service_type", "claim_status", "customer_pay")


def build_audit_cases(store: Store, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite `audit_evidence` and `audit_cases` in one transaction and return the cases.

    There is one case per known dealer with positive revenue. It holds the number of claims flagged by each check and
    the dealer's warranty share with all flagged claims excluded.
    """
    service_df = tables[SERVICE.name]
    questioned_amount = F.col("questioned_amount")
    dealer_id = F.col("service_dealer_id").alias("dealer_id")
    claims_df = _prepare_claims(service_df)
    with store.transaction() as txn:
        findings_df = (
            txn.replace(EVIDENCE, find_flagged_claims(tables, claims_df))
            .groupBy(dealer_id)
            .agg(
                *(
                    F.count_if(F.array_contains("reasons", name)).alias(f"{name}_count")
                    for name in CHECKS
                ),
                F.count("*").alias("questioned_count"),
                sum_money("service_amount").alias("questioned_amount"),
            )
        )
        adjusted_pct = percent(
            F.col("warranty_revenue") - questioned_amount,
            F.col("total_revenue") - questioned_amount,
        )
        cases_df = (
            compute_dealer_warranty_shares(
                tables[DEALERS.name], tables[SALES.name], service_df
            )
            .join(
                claims_df.groupBy(dealer_id).agg(F.count("*").alias("claim_count")),
                "dealer_id",
                "left",
            )
            .join(findings_df, "dealer_id", "left")
            .fillna(0, ["claim_count", *findings_df.columns[1:-1]])
            .withColumn(
                "questioned_amount",
                F.coalesce(questioned_amount, F.lit(0)).cast(MONEY_TYPE),
            )
            .withColumn("adjusted_pct", adjusted_pct)
            .select(
                "dealer_id",
                "warranty_pct",
                "risk_flag",
                "claim_count",
                *findings_df.columns[1:],
                "adjusted_pct",
            )
        )
        return txn.replace(CASES, cases_df)


def find_flagged_claims(
    tables: Mapping[str, DataFrame], claims_df: DataFrame | None = None
) -> DataFrame:
    """Return the claims flagged by at least one of the `CHECKS`, with the names of those checks in `reasons`.

    The checks share one materialized table, `claims_df`. Only the odometer check also needs non-claim service records.
    """
    service_df, vehicles_df, sales_df, technicians_df = (
        tables[table.name] for table in (SERVICE, VEHICLES, SALES, TECHNICIANS)
    )
    claims_df = _prepare_claims(service_df) if claims_df is None else claims_df

    def build_flag_lookup(
        matches_df: DataFrame, flag_name: str, *join_keys: str
    ) -> tuple[DataFrame, tuple[str, ...]]:
        return matches_df.select(*join_keys, F.lit(True).alias(flag_name)), join_keys

    # Flag copied notes first so that the note text can be dropped before the remaining joins.
    copied_notes_df = checks.find_copied_notes(claims_df, normalised=True).withColumn(
        "note", F.sha2("note_text", 256)
    )
    with_note_hash_df = claims_df.withColumn(
        "note", F.sha2("technician_notes", 256)
    ).drop("technician_notes")
    with_copied_flag_df = enrich(
        with_note_hash_df,
        [build_flag_lookup(copied_notes_df, "copied", "service_dealer_id", "note")],
    ).drop("note")
    with_model_df = _materialize_claims(
        join_vehicle_model(with_copied_flag_df, vehicles_df, "left")
    )
    with_flags_df = checks.with_inconsistency_flags(
        with_model_df, sales_df, technicians_df
    ).drop(*_BILLING_COLUMNS)
    peer_group_keys = ["model", "fault_code"]
    lookups = [
        (
            checks.find_inflated_amounts(with_model_df, vehicles=None)
            .select(*peer_group_keys, "peer_median")
            .distinct(),
            peer_group_keys,
        ),
        (checks.find_duplicate_billing_keys(claims_df), ["work"]),
        build_flag_lookup(
            checks.find_repeated_repairs(claims_df),
            "repeat",
            "chassis_number",
            "fault_code",
            "service_date",
        ),
        build_flag_lookup(
            checks.find_odometer_rollbacks(service_df),
            "rollback",
            "chassis_number",
            "service_date",
        ),
    ]
    check_conditions = {
        "inflated": F.col("service_amount")
        > F.col("peer_median") * checks.INFLATION_FACTOR,
        "inconsistent": F.greatest(*checks.INCONSISTENCY_FLAGS),
        "copied": F.col("copied") & F.col("chassis_number").isNotNull(),
        "double_billed": F.col("service_id") > F.col("first_id"),
        "repeat": F.col("repeat"),
        "rollback": F.col("rollback"),
    }
    reasons = F.array_compact(
        F.array(*(F.when(check_conditions[name], name) for name in CHECKS))
    )
    enriched_df = enrich(
        _materialize_claims(with_flags_df).withColumn(
            "work", F.struct(*checks.BILLING_KEY_COLUMNS)
        ),
        lookups,
    )
    return enriched_df.select(*_CLAIM_COLUMNS, reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def _prepare_claims(service_df: DataFrame) -> DataFrame:
    """Materialize the claim columns that the checks need, so each note is normalised only once."""
    normalised_note = normalise_note("technician_notes").alias("technician_notes")
    return _materialize_claims(
        filter_claims(service_df).select(
            *_CLAIM_COLUMNS, *_BILLING_COLUMNS, normalised_note
        )
    )


def _materialize_claims(claims_df: DataFrame) -> DataFrame:
    return materialize(claims_df, rows_per_file=CLAIMS_PER_TASK // FILES_PER_TASK)
