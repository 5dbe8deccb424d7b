"""Each stream matches its batch result despite out-of-order micro-batches and failures just before or after a commit."""

import os
import random
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulsight.documents.library import (
    CHUNKED_TEXT,
    RAW_TEXT,
    build_library,
    ensure_library,
)
from haulsight.loading.loader import HISTORY
from haulsight.plans import streams
from haulsight.schemas import DEALERS
from haulsight.search.index import SearchIndex, build_index
from haulsight.search.requests import parse_requests
from haulsight.sources.dataset import SCHEMAS, Dataset
from haulsight.sources.stage import Stage
from haulsight.sources.store import Store
from haulsight.streaming import ingest, search, warranty
from tests.builders import (
    make_arrow_table,
    make_chunk,
    make_claim,
    make_table_df,
    write_files,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    assert_index_equal,
    collect_rows,
    read_table_rows,
)
from tests.faults import Stopped, stop_at_publish


class MicroBatchSource:
    """A streaming file source that delivers a table as one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir, name):
        self.folder, self.name = base_dir / name, name
        self.folder.mkdir()
        self.stream = (
            spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )

    def send(self, *rows):
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def shuffled(spark, tmp_path, awkward_dir):
    def make_shuffled_stream(name):
        source = MicroBatchSource(spark, tmp_path, name)
        rows = read_table_rows(awkward_dir, name)
        random.Random(7).shuffle(rows)
        for batch_index in range(3):
            source.send(*rows[batch_index::3])
        return source.stream

    return make_shuffled_stream


def run_with_restarts(start_query):
    """Fail the query once just after a batch commit (forcing a replay) and once just before, then run to completion."""
    for after_commit in (True, False):
        with stop_at_publish(1, after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_dealer_risk(spark, store, shuffled, awkward_dir):
    inputs = (
        Dataset(spark, awkward_dir)["dealers"],
        shuffled("vehicle_sales"),
        shuffled("service_records"),
    )
    run_with_restarts(lambda: warranty.track_dealer_risk(*inputs, store))
    assert_matches_sql(
        store.read(warranty.DEALER_RISK_TABLE),
        streams.DEALER_RISK_STREAM_SQL,
        awkward_dir,
    )


def test_new_sales_clear_risk_flag_then_delete_dealer_row(spark, store, tmp_path):
    dealers_df = make_table_df(spark, "dealers", [{"dealer_id": "D"}])
    sales_source = MicroBatchSource(spark, tmp_path, "vehicle_sales")
    service_source = MicroBatchSource(spark, tmp_path, "service_records")
    service_source.send(make_claim(service_dealer_id="D", service_amount="10"))
    for price, expected_flags in (
        ("10", [("🚨 SUSPICIOUS",)]),
        ("980", [("Normal",)]),
        ("-1000", []),
    ):
        sales_source.send({"sales_dealer_id": "D", "sale_price": price})
        warranty.track_dealer_risk(
            dealers_df, sales_source.stream, service_source.stream, store
        ).awaitTermination()
        assert_rows_equal(
            store.read(warranty.DEALER_RISK_TABLE).select("risk_flag"), expected_flags
        )


def test_weekly_faults(store, shuffled, awkward_dir):
    service_stream = shuffled("service_records")
    run_with_restarts(lambda: warranty.track_weekly_faults(service_stream, store))
    assert_matches_sql(
        store.read(warranty.WEEKLY_FAULTS), streams.FAULT_WEEKLY_STREAM_SQL, awkward_dir
    )


def test_repair_episodes(store, shuffled, awkward_dir):
    service_stream = shuffled("service_records")
    run_with_restarts(lambda: warranty.track_repair_episodes(service_stream, store))
    assert_matches_sql(
        store.read(warranty.REPAIR_EPISODES),
        streams.REPAIR_EPISODE_STREAM_SQL,
        awkward_dir,
    )


def test_late_arriving_visit_merges_two_episodes_across_compactions(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("haulsight.streaming.sink.MAX_FOLDERS", 1)
    source = MicroBatchSource(spark, tmp_path, "service_records")
    for days, expected_episodes in (
        (["01-01", "01-31", "04-01", "04-02"], [(2,), (2,)]),
        (["03-02"], [(5,)]),
        (["03-02"], [(5,)]),
    ):
        source.send(
            *(
                make_claim(chassis_number="C", service_date=f"2025-{day}")
                for day in days
            )
        )
        warranty.track_repair_episodes(source.stream, store).awaitTermination()
        assert_rows_equal(
            store.read(warranty.REPAIR_EPISODES).select("visit_days"), expected_episodes
        )
        assert len(store.snapshot().folders()) == 2


def test_index_maintenance(spark, store, shuffled, awkward_dir):
    build_index(store, Dataset(spark, awkward_dir)["library_chunks"])
    changes_stream = shuffled("chunk_changes")
    run_with_restarts(
        lambda: search.maintain_index(changes_stream, store, keep_running=False)
    )
    assert_matches_sql(
        SearchIndex(store.snapshot()).vocabulary(),
        streams.SEARCH_INDEX_STREAM_SQL,
        awkward_dir,
    )


def test_running_stream_applies_new_changes_automatically(spark, store, tmp_path):
    build_index(store, make_table_df(spark, "library_chunks", []))
    source = MicroBatchSource(spark, tmp_path, "chunk_changes")
    query = search.maintain_index(source.stream, store, target_lag=timedelta(seconds=1))
    try:
        query.processAllAvailable()
        source.send(make_chunk("a.pdf", 0, "pump", change_seq=1, is_deleted=False))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(SearchIndex(store.snapshot()).vocabulary(), [("pump", 1, 1, 1)])


def test_requests_are_processed_exactly_once(
    spark, store, shuffled, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    index = build_index(
        Store(spark, str(tmp_path / "index")), dataset["library_chunks"]
    )
    requests_stream = shuffled("search_requests")
    run_with_restarts(lambda: search.answer_requests(requests_stream, index, store))
    assert_matches_sql(
        store.read(search.REQUEST_HITS), streams.SEARCH_REQUEST_STREAM_SQL, awkward_dir
    )
    rejected_df = (
        parse_requests(dataset["search_requests"])
        .where("status != 'OK'")
        .select("request_id", "status")
    )
    assert_rows_equal(
        store.read(search.REJECTED_REQUESTS).select("request_id", "status"),
        collect_rows(rejected_df),
    )


def test_new_files_load_exactly_once_and_rejected_files_are_recorded(
    spark, store, tmp_path
):
    root = tmp_path / "stage [1]"
    stage = Stage(
        spark,
        write_files(root, {"a/dealers.csv": "h\na,,", "a/old_dealers.csv": "h\nold,,"}),
    )

    def start_query():
        return ingest.load_arriving_files(stage, store, DEALERS, files_per_batch=1)

    start_query().awaitTermination()
    write_files(
        root,
        {
            "again/dealers.csv": "h\na,,",
            "b 50%+/dealers.csv": "h\nb,,",
            "c/dealers.csv": "h\nc,,\nbad",
        },
    )
    os.utime(root / "again/dealers.csv", (1, 1))
    run_with_restarts(start_query)
    assert_rows_equal(
        store.read(DEALERS.name).select("dealer_id"), [("a",), ("a",), ("b",)]
    )
    assert_rows_equal(
        store.read(HISTORY).where("status = 'REJECTED'").select("relative_path"),
        [("c/dealers.csv",)],
    )


def test_streaming_document_ingestion_matches_batch_library(
    spark, store, awkward_dir, tmp_path
):
    files = {
        file["relative_path"]: file["file_bytes"]
        for file in read_table_rows(awkward_dir, "staged_documents")
    }
    stage = Stage(spark, write_files(tmp_path / "stage", files))
    batch_store = Store(spark, str(tmp_path / "batch"))
    ensure_library(store)
    with stop_at_publish(1, after=True), pytest.raises(Stopped):
        ingest.index_arriving_documents(stage, store)
    run_with_restarts(
        lambda: ingest.index_arriving_documents(stage, store, files_per_batch=2)
    )
    assert_index_equal(SearchIndex(store.snapshot()), build_library(stage, batch_store))
    for table_name in (RAW_TEXT, CHUNKED_TEXT):
        assert_rows_equal(
            store.read(table_name), collect_rows(batch_store.read(table_name))
        )


def test_hidden_files_are_loaded_and_stage_is_not_listed_per_batch(
    spark, store, tmp_path, monkeypatch
):
    stage = Stage(
        spark, write_files(tmp_path / "stage", {"_late/dealers.csv": "h\nlate,,"})
    )
    list_calls = []
    ingest.load_arriving_files(stage, store, DEALERS).awaitTermination()
    assert_rows_equal(store.read(DEALERS.name).select("dealer_id"), [("late",)])
    write_files(
        tmp_path / "stage", {"a/dealers.csv": "h\na,,", "b/dealers.csv": "h\nb,,"}
    )
    monkeypatch.setattr(
        stage, "list_files", lambda: list_calls.append(1) or Stage.list_files(stage)
    )
    ingest.load_arriving_files(
        stage, store, DEALERS, files_per_batch=1
    ).awaitTermination()
    assert store.read(DEALERS.name).count() == 3 and len(list_calls) == 1


def test_running_stream_polls_for_hidden_files(spark, store, tmp_path):
    stage = Stage(spark, write_files(tmp_path / "stage", {}))
    query = ingest.load_arriving_files(
        stage, store, DEALERS, every=timedelta(seconds=0.2)
    )
    try:
        write_files(tmp_path / "stage", {".quiet/dealers.csv": "h\nquiet,,"})
        deadline = time.monotonic() + 120
        while store.snapshot().version < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    assert_rows_equal(store.read(DEALERS.name).select("dealer_id"), [("quiet",)])
