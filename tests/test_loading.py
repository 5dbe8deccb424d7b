import os
from collections import defaultdict
from datetime import datetime
from fnmatch import fnmatchcase

import pytest

from haulsight.loading import loader
from haulsight.loading.merge import merge_records
from haulsight.plans import loading, streams
from haulsight.plans.dealers import DEALER_WARRANTY_RISK_SQL
from haulsight.schemas import DEALERS, SALES, SERVICE, TABLES, TECHNICIANS
from haulsight.sources.dataset import TYPED_TABLES
from haulsight.sources.stage import Stage
from haulsight.sources.store import Store
from haulsight.warranty.audit import (
    DEALER_RANKING,
    EXPECTED_COUNTS,
    run_gated_audit,
    verify_counts,
)
from tests.awkward_data import write_dataset
from tests.brute_force import (
    parse_csv_records,
    get_expected_loaded_rows,
    parse_staged_files,
    cast_record,
)
from tests.builders import write_files
from tests.comparison import assert_matches_sql, assert_rows_equal, read_table_rows
from tests.faults import Stopped, stop_at_publish


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(folder):
    return read_table_rows(folder, "staged_csv_files")


def test_load_service_files_preserves_all_values(spark, folder, files):
    expected = [
        (file["relative_path"], *row.values())
        for file, row in get_expected_loaded_rows(files, SERVICE)
    ]
    assert_rows_equal(loading.load_service_files(spark, folder), expected)


def test_load_staged_tables_returns_row_counts(spark, folder, files):
    assert_rows_equal(
        loading.load_staged_tables(spark, folder),
        [(table.name, len(get_expected_loaded_rows(files, table))) for table in TABLES],
    )


def test_validation_reports_invalid_records(spark, folder, files):
    expected = []
    for file, table, rows in parse_staged_files(files):
        invalid = [
            record_number for record_number, row in enumerate(rows, 1) if not row
        ]
        summary = (
            "REJECTED" if invalid else "ACCEPTED",
            len(rows),
            len(invalid),
            min(invalid, default=None),
            bool(invalid),
        )
        expected.append((file["relative_path"], table.name, *summary))
    report_df = loading.load_validation_report(spark, folder)
    assert_rows_equal(
        report_df.withColumn("error", report_df.error.isNotNull()), expected
    )


def test_csv_scan_and_copy_into_return_valid_rows(spark, data_dir):
    files = read_table_rows(data_dir, "staged_csv_files")
    valid_rows = [
        tuple(row.values())
        for _, table, rows in parse_staged_files(files)
        if table is TECHNICIANS
        for row in rows
        if row
    ]
    assert_rows_equal(
        loading.csv_scan(spark, data_dir)
        .where("fault IS NULL")
        .select(*TECHNICIANS.columns),
        valid_rows,
    )
    assert_rows_equal(
        loading.copy_into(spark, data_dir).select(*SALES.columns),
        [row.values() for _, row in get_expected_loaded_rows(files, SALES)],
    )


def test_audit_ranking_matches_sql_on_loaded_rows(spark, folder, files, tmp_path):
    loaded_tables = {
        name: [row for _, row in get_expected_loaded_rows(files, table)]
        for name, table in TYPED_TABLES.items()
    }
    assert_matches_sql(
        loading.warranty_audit_from_files(spark, folder),
        DEALER_WARRANTY_RISK_SQL,
        write_dataset(tmp_path, loaded_tables),
    )


def test_incremental_runs_load_each_file_once(spark, folder, files):
    expected = []
    for table in TABLES:
        loaded = {}
        for run in (1, 2, 3):
            visible_files = [
                file
                for file in files
                if run > 1 or file["modified_at"] < datetime(2026, 2, 1)
            ]
            parsed = {
                file["relative_path"]: rows
                for file, file_table, rows in parse_staged_files(visible_files)
                if file_table is table
            }
            added = {
                path: len(rows)
                for path, rows in parsed.items()
                if all(rows) and path not in loaded
            }
            counts = (
                len(added),
                len(loaded),
                len(parsed) - len(added) - len(loaded),
                sum(added.values()),
            )
            loaded |= added
            expected.append((run, table.name, *counts, sum(loaded.values())))
    assert_rows_equal(loading.load_resume(spark, folder), expected)


def test_upsert_keeps_latest_staged_record(spark, folder, files):
    staged_rows = sorted(
        get_expected_loaded_rows(files, SERVICE),
        key=lambda pair: (pair[0]["modified_at"], pair[0]["relative_path"]),
    )
    latest_by_id = {
        row["service_id"]: row
        for _, row in staged_rows
        if row["service_id"] is not None
    }
    target_rows = read_table_rows(folder, "service_records")
    existing_ids = {row["service_id"] for row in target_rows}
    unchanged_rows = [
        (*row.values(), "KEPT")
        for row in target_rows
        if row["service_id"] not in latest_by_id
    ]
    upserted_rows = [
        (*row.values(), "UPDATED" if key in existing_ids else "INSERTED")
        for key, row in latest_by_id.items()
    ]
    assert_rows_equal(
        loading.service_upsert(spark, folder), unchanged_rows + upserted_rows
    )


def test_file_stream_loads_valid_service_files(spark, folder, files):
    expected = []
    for file, table, rows in parse_staged_files(files):
        if table is SERVICE and rows and all(rows):
            dates = [row["service_date"] for row in rows if row["service_date"]]
            total_amount = sum(row["service_amount"] or 0 for row in rows)
            notes_length = sum(len(row["technician_notes"] or "") for row in rows)
            expected.append(
                (
                    file["relative_path"],
                    len(rows),
                    total_amount,
                    min(dates, default=None),
                    max(dates, default=None),
                    notes_length,
                )
            )
    assert_rows_equal(streams.load_file_stream(spark, folder), expected)


def _read_dealer_ids(store):
    return sorted(row.dealer_id for row in store.read(DEALERS.name).collect())


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, store, tmp_path
):
    stage = Stage(
        spark,
        write_files(
            tmp_path / "stage",
            {f"{name}/dealers.csv": f"h\n{name},," for name in "abc"},
        ),
    )
    loader.ensure_tables(store, [DEALERS])
    with stop_at_publish(2), pytest.raises(Stopped):
        loader.load_new_files(stage, store, [DEALERS], files_per_batch=1)
    assert _read_dealer_ids(store) == ["a"]
    outcomes_df = loader.load_new_files(
        stage, Store(spark, store.root), [DEALERS], files_per_batch=2
    )
    assert_rows_equal(
        outcomes_df.select("status"), [("SKIPPED",), ("ACCEPTED",), ("ACCEPTED",)]
    )
    assert _read_dealer_ids(store) == ["a", "b", "c"]


def test_batches_respect_byte_limit(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(
        loader, "BATCH_BYTES_PER_CORE", 12 / spark.sparkContext.defaultParallelism
    )
    names = ["a", "b", "c is too large", "d"]
    stage = Stage(
        spark,
        write_files(
            tmp_path / "stage",
            {f"{name}/dealers.csv": f"h\n{name},," for name in names},
        ),
    )
    loader.reload_tables(stage, store, [DEALERS])
    assert _read_dealer_ids(store) == names
    assert (
        sum(folder.startswith("dealers") for folder in store.snapshot().folders()) == 3
    )


def test_modified_and_repaired_files_are_reloaded(spark, store, tmp_path):
    stage_dir = tmp_path / "stage"
    stage = Stage(
        spark,
        write_files(
            stage_dir, {"a/dealers.csv": "h\na,,", "b/dealers.csv": "h\nb,,\ntoo few"}
        ),
    )
    loader.load_new_files(stage, store, [DEALERS])
    write_files(stage_dir, {"a/dealers.csv": "h\nA,,", "b/dealers.csv": "h\nb,,"})
    os.utime(stage_dir / "a/dealers.csv", (0, 0))
    loader.load_new_files(stage, store, [DEALERS])
    assert _read_dealer_ids(store) == ["A", "a", "b"]


def test_reset_clears_load_history_only_for_given_table(spark, store, tmp_path):
    stage = Stage(
        spark,
        write_files(
            tmp_path / "stage", {"dealers.csv": "h\na,,", "sales.csv": "h\nC,a,,1"}
        ),
    )
    for _ in range(2):
        loader.reload_tables(stage, store, [DEALERS, SALES])
        assert _read_dealer_ids(store) == ["a"]
    with store.transaction() as txn:
        loader.reset_tables(txn, [DEALERS])
    assert _read_dealer_ids(store) == []
    outcomes_df = loader.load_new_files(stage, store, [DEALERS, SALES])
    assert_rows_equal(
        outcomes_df.select("table_name", "status"),
        [("DEALERS", "ACCEPTED"), ("SALES", "SKIPPED")],
    )


def test_merge_is_atomic_and_idempotent(spark, store):
    schema = "dealer_id string, dealer_name string, region string"
    initial_rows = [("a", "old", "N"), ("a", "older", "N"), (None, "no key", None)]
    store.replace(DEALERS.name, spark.createDataFrame(initial_rows, schema))
    updates_df = spark.createDataFrame(
        [
            ("a", "first", "S", 1, "z", 1),
            ("a", "last", None, 1, "z", 2),
            (None, "aside", None, 1, "z", 3),
        ],
        f"{schema}, modified_at int, relative_path string, record_number int",
    )
    with stop_at_publish(1), pytest.raises(Stopped):
        merge_records(store, DEALERS, updates_df)
    assert_rows_equal(store.read(DEALERS.name), initial_rows)
    for _ in range(2):
        assert_rows_equal(
            merge_records(store, DEALERS, updates_df),
            [("a", "last", None, "UPDATED"), (None, "no key", None, "KEPT")],
        )
    assert_rows_equal(store.read("DEALERS_unkeyed").select("dealer_name"), [("aside",)])


def test_verify_counts_raises_on_row_count_mismatch(spark):
    with pytest.raises(RuntimeError, match="SALES holds 4 rows, but 5 were loaded"):
        verify_counts(
            spark.sql("SELECT 'SALES' AS table_name, 5 AS rows_added, 4 AS row_count")
        )


def test_load_commands_match_reference_implementation(spark, small_dir):
    expected, loaded = [], set()
    for command_number, (table, pattern, header_count) in enumerate(
        loading.LOAD_COMMANDS, 1
    ):
        for file in read_table_rows(small_dir, "staged_csv_files"):
            load_key = table.name, file["relative_path"]
            if fnmatchcase(file["relative_path"].lower(), pattern):
                rows = [
                    cast_record(fields, table)
                    for fields in parse_csv_records(file["file_text"], header_count)
                ]
                status = (
                    "SKIPPED"
                    if load_key in loaded
                    else "LOADED" if all(rows) else "REJECTED"
                )
                expected.append(
                    (
                        command_number,
                        *load_key,
                        status,
                        len(rows) if status == "LOADED" else 0,
                    )
                )
                loaded |= {load_key} if status == "LOADED" else set()
    assert_rows_equal(loading.load_named_files(spark, small_dir), expected)


def test_load_treats_only_asterisk_as_wildcard_and_skips_multiple_headers(
    spark, store, tmp_path
):
    files = {"in/Q1_50%.CSV": 'title\n"two\nlines"\nD,,', "in/Q1-50x.csv": "a\nb\nE,,"}
    outcomes_df = loader.load_matching_files(
        Stage(spark, write_files(tmp_path / "stage", files)),
        store,
        DEALERS,
        "*q1_50%.csv",
        2,
    )
    assert_rows_equal(
        loader.count_rows_by_file(store, DEALERS, outcomes_df),
        [("DEALERS", "in/Q1_50%.CSV", "LOADED", 1)],
    )


def test_ranking_is_published_only_when_all_counts_match(spark, store, tmp_path):
    files = {"dealers.csv": "h\nD,Hill,N", "service.csv": "h\n1,,D,,,WARRANTY,5,,,,,,,"}
    stage = Stage(spark, write_files(tmp_path / "stage", files))
    expected_counts = dict.fromkeys(EXPECTED_COUNTS, 0) | {"DEALERS": 1, "SERVICE": 1}
    assert_rows_equal(
        run_gated_audit(stage, store, expected_counts).select(
            "status", "ranking_released"
        ),
        [("MATCH", True)] * 5,
    )
    assert store.read(DEALER_RANKING).first().dealer_name == "Hill"
    write_files(
        tmp_path / "stage",
        {"service.csv": files["service.csv"] + "\nbad", "more/dealers.csv": "h\nD,,"},
    )
    assert_rows_equal(
        run_gated_audit(stage, store, expected_counts).where(
            "table_name IN ('DEALERS', 'SALES', 'SERVICE')"
        ),
        [
            ("DEALERS", 1, 2, 1, "OVER", 2, 0, 0, False),
            ("SALES", 0, 0, 0, "MATCH", 0, 0, 0, False),
            ("SERVICE", 1, 0, -1, "SHORT", 2, 1, 2, False),
        ],
    )
    assert DEALER_RANKING not in store.snapshot().table_names


def test_version_history_matches_replayed_updates(spark, folder, files):
    tracked_columns = ("claim_status", "service_amount")
    existing_rows = defaultdict(list)
    updates = defaultdict(dict)
    for row in read_table_rows(folder, "service_records"):
        existing_rows[row["service_id"]].append(row)
    for file, row in sorted(
        get_expected_loaded_rows(files, SERVICE),
        key=lambda record: record[0]["relative_path"],
    ):
        updates[row["service_id"]][file["modified_at"]] = (
            tuple(map(row.get, tracked_columns)),
            file["relative_path"],
        )
    expected = []
    for key in (existing_rows.keys() | updates.keys()) - {None}:
        initial_state = tuple(
            min({row[name] for row in existing_rows[key]} - {None}, default=None)
            for name in tracked_columns
        )
        versions = [(initial_state, None, None)] if existing_rows[key] else []
        for valid_from, (state, path) in sorted(updates[key].items()):
            versions += (
                [(state, valid_from, path)]
                if not versions or versions[-1][0] != state
                else []
            )
        end_times = [valid_from for _, valid_from, _ in versions[1:]] + [None]
        prev_amounts = [None] + [state[1] for state, *_ in versions]
        for version, ((state, valid_from, path), valid_to, prev_amount) in enumerate(
            zip(versions, end_times, prev_amounts), 1
        ):
            amount_change = (
                None if None in (prev_amount, state[1]) else state[1] - prev_amount
            )
            expected.append(
                (key, version, *state, amount_change, valid_from, valid_to, path)
            )
    assert_rows_equal(loading.service_version_history(spark, folder), expected)
