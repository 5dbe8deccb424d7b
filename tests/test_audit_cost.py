"""Tests that audit checks share scans of the claims data."""

import pytest

from haulsight.plans.claims import DEALER_AUDIT_CASES_SQL
from haulsight.schemas import SERVICE, VEHICLES
from haulsight.sources.dataset import Dataset
from haulsight.warranty import cases
from tests.awkward_data import write_dataset
from tests.builders import make_claim
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.scans import attach_read_counter


def _make_claim(service_id, chassis, note, amount="100.00", dealer="D1"):
    return make_claim(
        service_id=service_id,
        chassis_number=chassis and f"C{chassis}",
        technician_notes=note,
        service_amount=amount,
        service_dealer_id=dealer,
        service_date="2024-05-01",
        fault_code="P0420",
    )


# These records are synthetic test data.
SERVICE_ROWS = [
    _make_claim(1, 1, "Seal replaced"),
    _make_claim(1, 1, "Seal replaced"),
    _make_claim(2, 2, " seal\tREPLACED "),
    _make_claim(None, 3, "seal  replaced"),
    _make_claim(3, None, "seal replaced", amount="900.00"),
    _make_claim(4, 4, "seal replaced", amount="900.00", dealer=None),
    _make_claim(5, 1, " "),
    _make_claim(6, 2, "", amount="500.00"),
    _make_claim(7, 3, "\n", amount=None),
    _make_claim(8, 5, None, amount="900.00"),
    make_claim(),
    {},
]


@pytest.fixture
def network_dir(spark, tmp_path):
    chassis_models = [
        ("C1", "T1"),
        ("C1", "T2"),
        ("C2", "T1"),
        ("C3", "T1"),
        ("C4", None),
        (None, "T1"),
    ]
    tables = {
        "dealers": [{"dealer_id": "D1"}, {"dealer_id": "D1"}, {}],
        "vehicles": [
            {"chassis_number": chassis, "model": model}
            for chassis, model in chassis_models
        ],
        "technicians": [],
        "vehicle_sales": [],
        "service_records": SERVICE_ROWS,
    }
    return write_dataset(tmp_path, tables)


def test_scans_service_records_three_times_and_vehicles_once(spark, store, network_dir):
    tables = Dataset(spark, network_dir).typed_tables()
    vehicle_count = tables[VEHICLES.name].count()
    tables[SERVICE.name], service_rows_read = attach_read_counter(tables[SERVICE.name])
    tables[VEHICLES.name], vehicle_rows_read = attach_read_counter(
        tables[VEHICLES.name]
    )
    cases.build_audit_cases(store, tables)
    assert (service_rows_read.value, vehicle_rows_read.value) == (
        3 * len(SERVICE_ROWS),
        vehicle_count,
    )


def test_handles_null_blank_and_duplicate_claims(spark, store, network_dir, any_plans):
    cases_df = cases.build_audit_cases(
        store, Dataset(spark, network_dir).typed_tables()
    )
    assert_matches_sql(cases_df, DEALER_AUDIT_CASES_SQL, network_dir)
    expected_copied = [(service_id, ["copied"]) for service_id in (1, 1, 2, None)]
    evidence_df = store.read(cases.EVIDENCE).select("service_id", "reasons")
    assert_rows_equal(
        evidence_df, [*expected_copied, (5, ["double_billed"]), (6, ["inflated"])]
    )
