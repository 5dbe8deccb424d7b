from bisect import bisect_left, bisect_right
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from haulsight.functions.money import percent
from haulsight.loading.quality import quarantine_service
from haulsight.plans.claims import (
    claim_amount_quantiles_approx,
    claim_policy_compliance,
)
from haulsight.plans.dealers import vehicles_served_approx
from haulsight.sources.dataset import Dataset
from haulsight.warranty.compliance import evaluate_claim_compliance
from haulsight.warranty.dealers import estimate_vehicles_served
from haulsight.warranty.policy_terms import compute_clause_coverage
from haulsight.warranty.revenue import rank_dealers_by_warranty_risk
from tests.builders import make_chunk, make_claim, make_table_df
from tests.comparison import assert_rows_equal, collect_rows, run_sql, read_table_rows


def test_risk_flag_uses_rounded_warranty_pct(spark):
    sales = [
        ("at 6", "940.05"),
        ("below", "900"),
        ("below", "40.06"),
        ("sales only", "5"),
        ("refunded", "-1"),
        ("unknown", "1"),
    ]
    claims = [
        ("at 6", "59.95"),
        ("below", "50"),
        ("below", "9"),
        ("below", "0.94"),
        ("claims only", "1"),
        ("refunded", "1"),
    ]
    excluded_records = [
        {
            "service_dealer_id": "below",
            "service_type": service_type,
            "service_amount": "99",
        }
        for service_type in ("warranty", "RECALL", None)
    ]
    dealer_names = ["at 6", "below", "sales only", "claims only", "refunded", "idle"]
    input_dfs = (
        make_table_df(
            spark,
            "dealers",
            [{"dealer_id": name, "dealer_name": name} for name in dealer_names],
        ),
        make_table_df(
            spark,
            "vehicle_sales",
            [{"sales_dealer_id": name, "sale_price": price} for name, price in sales],
        ),
        make_table_df(
            spark,
            "service_records",
            [
                make_claim(service_dealer_id=name, service_amount=amount)
                for name, amount in claims
            ]
            + excluded_records,
        ),
    )
    assert collect_rows(
        rank_dealers_by_warranty_risk(*input_dfs).select(
            "dealer_name", "total_revenue", "warranty_pct", "risk_flag"
        )
    ) == [
        ("claims only", 1, 100, "🚨 SUSPICIOUS"),
        ("at 6", 1000, 6, "🚨 SUSPICIOUS"),
        ("below", 1000, Decimal("5.99"), "Normal"),
        ("sales only", 5, 0, "Normal"),
    ]
    assert collect_rows(
        rank_dealers_by_warranty_risk(
            *input_dfs, threshold=Decimal(50), limit=2
        ).select("risk_flag")
    ) == [("🚨 SUSPICIOUS",), ("Normal",)]


def test_percentages_are_rounded_exactly_once(spark):
    amounts = [
        ("-59.95", "1000"),
        ("1", "3"),
        ("1", "0"),
        ("1", "-1"),
        ("5994999999999999.99", "100000000000000000"),
    ]
    rows = [(Decimal(part), Decimal(whole)) for part, whole in amounts]
    result_df = spark.createDataFrame(
        rows, "part decimal(20,2), whole decimal(20,2)"
    ).select("*", percent(F.col("part"), F.col("whole")))
    assert_rows_equal(
        result_df,
        [
            (
                p,
                w,
                (
                    (100 * p / w).quantize(Decimal("0.01"), ROUND_HALF_UP)
                    if w > 0
                    else None
                ),
            )
            for p, w in rows
        ],
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_quantile_rank_error_is_within_half_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    amounts_sql = """
        SELECT fault_code, list(service_amount ORDER BY service_amount) FROM service_records
        WHERE service_type = 'WARRANTY' AND fault_code IS NOT NULL AND service_amount IS NOT NULL GROUP BY ROLLUP (1)"""
    amounts_by_code = dict(collect_rows(run_sql(amounts_sql, folder)))
    estimates = collect_rows(claim_amount_quantiles_approx(spark, folder))
    assert {code: count for code, count, *_ in estimates} == {
        code: len(amounts) for code, amounts in amounts_by_code.items()
    }
    for code, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            lower_rank = bisect_left(amounts_by_code[code], value)
            upper_rank = bisect_right(amounts_by_code[code], value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.005) * count + 1
                and upper_rank >= (quantile - 0.005) * count - 1
            )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_vehicle_estimates_are_exact_at_low_cardinality(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_counts_sql = """
        SELECT service_dealer_id, year(service_date), count(*), count(DISTINCT chassis_number) FROM service_records
        WHERE chassis_number IS NOT NULL AND service_dealer_id IS NOT NULL AND service_date IS NOT NULL
        GROUP BY CUBE (1, 2)"""
    assert_rows_equal(
        vehicles_served_approx(spark, folder),
        collect_rows(run_sql(exact_counts_sql, folder)),
    )


def test_high_cardinality_vehicle_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    service_df = spark.range(120_000).selectExpr(
        "string(id) AS chassis_number",
        "if(id < 10000, 'A', 'B') AS service_dealer_id",
        "date'2024-01-01' AS service_date",
    )
    estimates_df = estimate_vehicles_served(service_df)
    assert all(
        row.vehicle_estimate == pytest.approx(row.record_count, rel=0.04)
        for row in estimates_df.collect()
    )
    duplicated_df = (
        service_df.union(service_df.sample(0.5, seed=1)).orderBy(F.rand(2)).coalesce(1)
    )
    assert_rows_equal(
        estimate_vehicles_served(duplicated_df).drop("record_count"),
        collect_rows(estimates_df.drop("record_count")),
    )


def test_quarantine_reconciles_row_counts_and_is_idempotent(spark, store, awkward_dir):
    tables = Dataset(spark, awkward_dir).typed_tables()
    for _ in range(2):
        quarantine_service(store, tables)
    clean_pdf, quarantined_pdf = (
        store.read(name).toPandas() for name in ("service_clean", "service_quarantine")
    )
    assert (
        clean_pdf.copies.sum() + quarantined_pdf.copies.sum()
        == tables["SERVICE"].count()
    )
    assert (
        clean_pdf.service_id.is_unique
        and clean_pdf.service_id.notna().all()
        and "CLEAN" not in set(quarantined_pdf.outcome)
    )


def test_claim_compliance_applies_terms_from_library_chunks(spark):
    # The policy text is synthetic test data.
    policy_fields = {"document_type": "WARRANTY_POLICY"}
    library_chunks = [
        make_chunk(
            "old.pdf",
            0,
            "The basic cover runs for 12 months or 50,000 miles, whichever ends first.",
            **policy_fields,
        ),
        make_chunk(
            "new.pdf",
            0,
            "The basic cover runs for 24 months\nor 100,000 miles, whichever ends first.",
            **policy_fields,
        ),
        make_chunk(
            "new.pdf",
            1,
            "Claims without a fault code and technician notes may be denied.",
            **policy_fields,
        ),
        make_chunk(
            "new.pdf", 2, "An altered odometer ends all coverage.", **policy_fields
        ),
        make_chunk(
            "t4.pdf",
            0,
            "The basic cover runs for 6 months or 9,000 miles.",
            model_number="T4000",
            **policy_fields,
        ),
        make_chunk(
            "guide.pdf",
            3,
            "Diagnostic procedure: P1. Replace the pump.",
            model_number="T2000",
        ),
        make_chunk(
            "guide.pdf",
            4,
            "# P2\nDo not replace the pump unless the test has failed.\n# P1",
            model_number="T2000",
        ),
        make_chunk(
            "guide.pdf",
            5,
            "P2: If the value stays above 40 kPa, replace the pump.",
            model_number="T2000",
        ),
        make_chunk(
            "new.pdf",
            3,
            "Axle coverage lasts 24 months or 100,000 miles.",
            **policy_fields,
        ),
    ]

    def make_p2_overrides(notes):
        return {"fault_code": "P2", "technician_notes": notes}

    model_by_chassis = {"A": "T2000", "B": "T4000", "C": "T2000", "D": "T2000"}
    claim_defaults = {
        "chassis_number": "A",
        "service_date": "2023-12-01",
        "mileage": 8000,
        "warranty_type": "BASIC",
    }
    claim_defaults |= {
        "fault_code": "P1",
        "parts_replaced": "Pump",
        "technician_notes": "The PUMP leaks.",
    }
    cases = [
        ({}, "COMPLIANT", []),
        (
            {"service_date": "2025-01-02", "mileage": 100_000},
            "NOT_COVERED",
            [("COVER_EXPIRED", "new.pdf#0")],
        ),
        ({"chassis_number": "B"}, "NOT_COVERED", [("COVER_EXPIRED", "t4.pdf#0")]),
        (
            {"chassis_number": "C", "mileage": 100_001},
            "NOT_COVERED",
            [("MILEAGE_EXCEEDED", "new.pdf#0")],
        ),
        (
            {"chassis_number": "C", "service_date": "2024-01-01"},
            "NOT_COVERED",
            [("ODOMETER_ALTERED", "new.pdf#2")],
        ),
        (
            {"service_date": "2022-12-31"},
            "QUESTIONABLE",
            [("BEFORE_SALE", "new.pdf#0")],
        ),
        ({"technician_notes": " "}, "QUESTIONABLE", [("UNDOCUMENTED", "new.pdf#1")]),
        (
            {"parts_replaced": "pump, radio"},
            "QUESTIONABLE",
            [("PART_NOT_IN_GUIDE", "guide.pdf#3")],
        ),
        (
            {"technician_notes": "A squeak."},
            "QUESTIONABLE",
            [("NOTES_NAME_NO_BILLED_PART", "guide.pdf#3")],
        ),
        ({"warranty_type": "RUST"}, "UNDETERMINED", []),
        ({"mileage": None}, "UNDETERMINED", []),
        ({"mileage": 9_999_999}, "QUESTIONABLE", [("MILEAGE_IMPLAUSIBLE", None)]),
        (
            {"warranty_type": "RUST", "service_date": "2020-01-01"},
            "QUESTIONABLE",
            [("BEFORE_SALE", None)],
        ),
        (
            {"chassis_number": "D", "warranty_type": "AXLE", "mileage": 900_000},
            "NOT_COVERED",
            [("MILEAGE_EXCEEDED", "new.pdf#3")],
        ),
        (
            make_p2_overrides("No test run. Replaced pump anyway."),
            "QUESTIONABLE",
            [("TEST_NOT_RECORDED", "guide.pdf#4")],
        ),
        (
            make_p2_overrides("Replaced pump. Road test fine."),
            "QUESTIONABLE",
            [("TEST_NOT_RECORDED", "guide.pdf#4")],
        ),
        (
            make_p2_overrides("Traced to the pump, reading 40."),
            "QUESTIONABLE",
            [("READING_WITHIN_LIMIT", "guide.pdf#5")],
        ),
        (make_p2_overrides("Traced to the pump, reading 40.5 kPa."), "COMPLIANT", []),
        (make_p2_overrides("Traced to the pump, reading 3 ohm."), "COMPLIANT", []),
    ]
    compliance_df = evaluate_claim_compliance(
        make_table_df(
            spark,
            "service_records",
            [
                make_claim(service_id=index, **claim_defaults | case[0])
                for index, case in enumerate(cases)
            ],
        ),
        make_table_df(
            spark,
            "vehicles",
            [
                {"chassis_number": chassis, "model": model}
                for chassis, model in model_by_chassis.items()
            ],
        ),
        make_table_df(
            spark,
            "vehicle_sales",
            [
                {"chassis_number": chassis, "sale_date": "2023-01-01"}
                for chassis in model_by_chassis
            ],
        ),
        make_table_df(spark, "library_chunks", library_chunks),
    )
    assert [
        (row.verdict, row.findings)
        for row in compliance_df.orderBy("service_id").collect()
    ] == [case[1:] for case in cases]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_compliance_returns_one_row_per_claim_with_valid_citations(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    compliance_df = claim_policy_compliance(spark, folder)
    expected_claim_ids = run_sql(
        "SELECT service_id FROM service_records WHERE service_type = 'WARRANTY'", folder
    )
    assert_rows_equal(
        compliance_df.select("service_id"), collect_rows(expected_claim_ids)
    )
    valid_citations = {
        f"{row['relative_path']}#{row['chunk_index']}"
        for row in read_table_rows(folder, "library_chunks")
    }
    citation_optional_codes = (
        "BEFORE_SALE",
        "MILEAGE_IMPLAUSIBLE",
        "NOTES_NAME_NO_BILLED_PART",
    )
    for finding_code, citation in (
        finding for row in compliance_df.collect() for finding in row.findings
    ):
        assert citation in valid_citations or (
            citation is None and finding_code in citation_optional_codes
        )


def test_coverage_uses_edition_effective_at_sale_date_and_unparsed_clauses_are_reported(
    spark,
):
    # The policy text is synthetic test data.
    text_by_path = {
        "old.pdf": "1. The basic cover runs for 36 months or 9,000 miles.\n2. Tyres last 1.5 years.",
        "new.pdf": "The basic cover runs for 12 months or 9,000 miles. Tyres last 2 years.",
    }
    policy_chunks = [
        make_chunk(path, 0, text, document_type="WARRANTY_POLICY")
        for path, text in text_by_path.items()
    ]
    library_df = make_table_df(spark, "library_chunks", policy_chunks)
    sale_dates = {"A": "2019-12-31", "B": "2022-12-31", "C": "2023-01-01"}
    editions = [
        ("old.pdf", "2020-01-01"),
        ("new.pdf", "2023-01-01"),
        ("new.pdf", "2023-01-01"),
        ("new.pdf", None),
    ]
    compliance_df = evaluate_claim_compliance(
        make_table_df(
            spark,
            "service_records",
            [
                make_claim(chassis_number=chassis, warranty_type="BASIC")
                for chassis in sale_dates
            ],
        ),
        make_table_df(spark, "vehicles", []),
        make_table_df(
            spark,
            "vehicle_sales",
            [
                {"chassis_number": chassis, "sale_date": sale_date}
                for chassis, sale_date in sale_dates.items()
            ],
        ),
        library_df,
        make_table_df(
            spark,
            "policy_editions",
            [
                {"relative_path": path, "effective_date": effective_date}
                for path, effective_date in editions
            ],
        ),
    )
    assert_rows_equal(
        compliance_df.select("chassis_number", "cover_months"),
        [("A", None), ("B", 36), ("C", 12)],
    )
    assert_rows_equal(
        compute_clause_coverage(library_df),
        [
            ("the basic cover runs for # months or # miles.", "COVER", 2, "new.pdf#0"),
            ("tyres last # years.", None, 2, "new.pdf#0"),
        ],
    )
