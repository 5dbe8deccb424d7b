"""Test the warranty analyses against hand-computed results for a small, synthetic dealer network."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from haulsight.plans.catalog import QUERIES
from haulsight.warranty.fleet import detect_fault_spikes
from haulsight.warranty.revenue import NORMAL, SUSPICIOUS
from tests.awkward_data import write_dataset
from tests.builders import make_claim, make_table_df
from tests.comparison import assert_rows_equal

parse_date = date.fromisoformat


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


DEALER_NETWORK_TABLES = {
    "dealers": rows(
        "dealer_id dealer_name region",
        ("A", "Ash", "N"),
        ("A", "Oak", None),
        ("B", "Bay", "N"),
        ("C", "Cove"),
    ),
    "vehicles": rows(
        "chassis_number model msrp",
        ("V1", "T2", "1000"),
        ("V2", "T2", "1000"),
        ("V3", "T2"),
        (None, "T2"),
    ),
    "technicians": rows(
        "technician_id current_dealer_id hire_date performance_rating",
        ("T1", "A", "2023-01-01", 2),
        ("T1", "A", "2023-01-01", 2),
        ("T2", "A", "2022-12-31", 1),
        ("T3", "B", "2024-03-03"),
    ),
    "vehicle_sales": rows(
        "chassis_number sales_dealer_id sale_date sale_price",
        ("V1", "A", "2023-12-02", "900"),
        ("V2", "B", "2024-01-10", "1100"),
        ("V3", "X", "2024-12-01", "5"),
    ),
    "service_records": rows(
        "service_id chassis_number service_dealer_id technician_id service_date service_type service_amount "
        "fault_code mileage technician_notes",
        (1, "V1", "A", "T1", "2024-01-01", "WARRANTY", "20", "P1", 500, "Pump  leaks"),
        (2, "V1", "A", "T1", "2024-01-01", "WARRANTY", "20", "P1", 400, "pump leaks"),
        (3, "V1", "A", "T2", "2024-01-31", "WARRANTY", "40", "P1", 450),
        (4, "V1", "B", "T3", "2024-03-02", "WARRANTY", "41", "P1", 450),
        (
            5,
            "V2",
            "A",
            "T2",
            "2024-01-09",
            "WARRANTY",
            "20",
            "P1",
            None,
            " PUMP\nleaks",
        ),
        (6, "V9", "A", None, None, "WARRANTY", None, None, None, "pump leaks"),
        (7, "V1", "A", "T1", "2025-01-01", "REPAIR", "1000"),
        (7, None, "C", "T1", "2024-06-01", "MAINTENANCE", "10"),
    ),
}

# Total revenue by dealer: A = 900 + 100 + 1000 (100 from warranty); B = 1100 + 41; C = 10.
EXPECTED = {
    "dealer_warranty_trend": [
        ("A", parse_date("2023-12-01"), 0, 900, 0, NORMAL),
        ("A", parse_date("2024-01-01"), 100, 100, 10, SUSPICIOUS),
        ("A", parse_date("2025-01-01"), 0, 1000, 0, NORMAL),
        ("B", parse_date("2024-01-01"), 0, 1100, 0, NORMAL),
        ("B", parse_date("2024-03-01"), 41, 41, Decimal("3.59"), NORMAL),
        ("C", parse_date("2024-06-01"), 0, 10, 0, NORMAL),
    ],
    "dealer_flag_spells": [
        (
            "A",
            parse_date("2024-01-01"),
            parse_date("2024-01-01"),
            parse_date("2025-01-01"),
            10,
            100,
        )
    ],
    "region_revenue_rollup": [
        ("ALL", None, None, 3, 2000, 141, 3151, Decimal("4.47")),
        ("REGION", "N", None, 2, 2000, 141, 3141, Decimal("4.49")),
        ("REGION", None, None, 1, 0, 0, 10, 0),
        ("REGION_YEAR", "N", 2023, 1, 900, 0, 900, 0),
        ("REGION_YEAR", "N", 2024, 2, 1100, 141, 1241, Decimal("11.36")),
        ("REGION_YEAR", "N", 2025, 1, 0, 0, 1000, 0),
        ("REGION_YEAR", "N", None, 1, 0, 0, 0, None),
        ("REGION_YEAR", None, 2024, 1, 0, 0, 10, 0),
    ],
    "dealer_peer_outliers": [
        ("A", "N", 5, 4.295, 0.705, 0.6745, False),
        ("B", "N", Decimal("3.59"), 4.295, 0.705, -0.6745, False),
        ("C", None, 0, 0.0, 0.0, None, False),
    ],
    "dealer_staffing_risk": [
        ("A", 5, NORMAL, 2, 1.5, 1, 1),
        ("B", Decimal("3.59"), NORMAL, 1, None, 1, 0),
        ("C", 0, NORMAL, 0, None, 0, 0),
    ],
    "dealer_service_retention": [("A", 5, 4, 1080, 41, "B")],
    "dealer_sale_discounts": [
        ("A", "T2", 1, 900, 1000, 10, 0),
        ("B", "T2", 1, 1100, 1000, -10, 0),
    ],
    # V1's first claim is 30 days after its sale. V3 and V2 are right-censored (no claim yet) at 31 and 357 days.
    "first_claim_survival": [("T2", 1, 3, 1, 1, 2 / 3), ("T2", 11, 1, 0, 1, 2 / 3)],
    # V1's third claim is 30 days after the previous one (a repeat repair); its fourth is 31 days later (not a repeat).
    "repeat_repairs": [
        (
            "V1",
            "P1",
            parse_date("2024-01-31"),
            "A",
            parse_date("2024-01-01"),
            "A",
            30,
            True,
        )
    ],
    "double_billed_claims": [
        ("V1", parse_date("2024-01-01"), "P1", 20, 2, [1, 2], 1, 20)
    ],
    # The median is 20. The threshold is exclusive, so a claim of exactly twice the median is not flagged.
    "inflated_claims": [(4, "B", "T2", "P1", 41, 5, 20)],
    "copied_claim_notes": [("A", "pump leaks", 3, 2, 4, 60)],
    "odometer_rollbacks": [
        ("V1", parse_date("2024-01-31"), 450, parse_date("2024-01-01"), 500, 50, True)
    ],
    "claim_consistency_checks": [
        (4, "V1", "B", "T3", False, True, False, False),
        (5, "V2", "A", "T2", True, False, False, False),
    ],
    "dealer_audit_cases": [
        ("A", 5, NORMAL, 5, 0, 1, 4, 1, 1, 1, 5, 100, 0),
        ("B", Decimal("3.59"), NORMAL, 1, 1, 1, 0, 0, 0, 0, 1, 41, 0),
        ("C", 0, NORMAL, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
    "primary_key_audit": [
        ("DEALERS", "A", "DUPLICATE", 2, 2),
        ("SERVICE", "7", "DUPLICATE", 2, 2),
        ("TECHNICIANS", "T1", "DUPLICATE", 2, 1),
        ("VEHICLES", None, "NULL_KEY", 1, 1),
    ],
    "foreign_key_audit": [
        ("SALES", "chassis_number", "VEHICLES", 3, 0, 0),
        ("SALES", "sales_dealer_id", "DEALERS", 3, 1, 1),
        ("SERVICE", "chassis_number", "VEHICLES", 7, 1, 1),
        ("SERVICE", "service_dealer_id", "DEALERS", 8, 0, 0),
        ("SERVICE", "technician_id", "TECHNICIANS", 7, 0, 0),
        ("TECHNICIANS", "current_dealer_id", "DEALERS", 4, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("network"), DEALER_NETWORK_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, network, name):
    assert_rows_equal(QUERIES[name](spark, network), EXPECTED[name])


def test_service_mart_joins_latest_prior_sale_without_fan_out(spark, network):
    mart_df = QUERIES["service_mart_build"](spark, network)
    assert_rows_equal(
        mart_df.where("service_id > 3").select(
            "service_id", "dealer_name", "model", "sales_dealer_id", "days_since_sale"
        ),
        [
            (4, "Bay", "T2", "A", 91),
            (5, "Ash", "T2", None, None),
            (6, "Ash", None, None, None),
            (7, "Ash", "T2", "A", 396),
            (7, "Cove", None, None, None),
        ],
    )


def test_spike_detection_ignores_flat_series_and_flags_spikes_and_new_faults(spark):
    def make_weekly_claims(
        week_offset: int, claim_count: int, fault_code: str = "P1"
    ) -> list[dict]:
        return [
            make_claim(
                fault_code=fault_code,
                service_date=parse_date("2024-01-01") + timedelta(weeks=week_offset),
            )
        ] * claim_count

    baseline_claims = [
        record
        for week_offset in range(40)
        for record in make_weekly_claims(week_offset, 20)
    ]
    assert_rows_equal(
        detect_fault_spikes(make_table_df(spark, "service_records", baseline_claims)),
        [],
    )
    spike_claims = (
        make_weekly_claims(7, 99, "early")
        + make_weekly_claims(10, 20)
        + make_weekly_claims(9, 5, "new")
    )
    alerts_df = detect_fault_spikes(
        make_table_df(spark, "service_records", baseline_claims + spike_claims)
    )
    assert_rows_equal(
        alerts_df.select("fault_code", "claim_count", "usual_count"),
        [("P1", 40, 20.0), ("new", 5, 0.0)],
    )
