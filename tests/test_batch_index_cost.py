"""Tests that an index built for a query batch is complete and serves that batch's postings directly."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from haulsight.operators.joins import filter_by_keys
from haulsight.plans.search import TECHNICIAN_NOTES_SEARCH_SQL, technician_notes_search
from haulsight.search.index import POSTINGS, SearchIndex, build_index, extend_index
from haulsight.search.lexical import search
from haulsight.session import materialize
from haulsight.sources.store import Store
from tests.awkward_data import write_dataset
from tests.builders import make_chunk, make_table_df
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    assert_index_equal,
    get_query_plan,
    collect_rows,
)
from tests.scans import attach_read_counter

# These texts are synthetic test data.
TEXTS = [
    "Pump seal",
    "pump gasket",
    "the seal and its seal ring",
    "Pump seal",
    "",
    "?!",
    None,
]


def _make_chunks_df(spark, path="a.pdf"):
    return make_table_df(
        spark,
        "library_chunks",
        [make_chunk(path, chunk_index, text) for chunk_index, text in enumerate(TEXTS)],
    )


def _make_query_rows(*texts):
    return [
        {"query_id": query_id, "query_text": text}
        for query_id, text in enumerate(texts)
    ]


def _queries(spark, *texts):
    return make_table_df(spark, "search_queries", _make_query_rows(*texts))


@pytest.fixture
def notes_dir(spark, tmp_path):
    notes = [
        {"service_id": service_id, "technician_notes": text}
        for service_id in (1, 1, 2, None)
        for text in TEXTS
    ]
    queries = _make_query_rows("seal pump", "ring", "unheard", "", None)
    return write_dataset(
        tmp_path, {"service_records": notes, "search_queries": queries}
    )


def test_handles_null_empty_and_duplicate_notes_and_queries(
    spark, notes_dir, any_plans
):
    assert_matches_sql(
        technician_notes_search(spark, notes_dir),
        TECHNICIAN_NOTES_SEARCH_SQL,
        notes_dir,
    )


def test_note_postings_are_written_once_without_shuffling_by_term(
    spark, notes_dir, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_postings_plan(writer, path):
        if {"term", "note_number"} <= set(writer._df.columns):
            plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_postings_plan)
    monkeypatch.setattr("haulsight.sources.store.split_bytes", lambda df: 1000)
    monkeypatch.setattr("haulsight.search.lexical.POSTINGS_PER_TASK", 1)
    technician_notes_search(spark, notes_dir)
    assert len(plans) == 1 and "_writer" not in plans[0]


def test_computes_entry_and_term_counts_in_one_scan(spark, store, monkeypatch):
    chunks_df, plans = _make_chunks_df(spark), []
    original_first = type(chunks_df).first
    monkeypatch.setattr(
        type(chunks_df),
        "first",
        lambda df: plans.append(get_query_plan(df)) or original_first(df),
    )
    index = build_index(store, chunks_df)
    assert (len(plans), index.entry_count, index.term_count) == (1, 7, 12)


def test_batch_reads_only_its_own_postings_from_size_bounded_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr("haulsight.search.index.POSTINGS_PER_TASK", 64)
    index = build_index(
        store, _make_chunks_df(spark), queries=_queries(spark, "Seal", "seal ring")
    )
    input_files = index.postings_of(
        spark.sql("SELECT explode(array('seal', 'ring')) AS term")
    ).inputFiles()
    assert sorted(
        pq.read_table(path).num_rows for path in input_files if POSTINGS in path
    ) == [2, 2]


@pytest.mark.parametrize(
    "expected", [("seal",), ("unheard", None), ()], ids=["some", "unknown", "none"]
)
def test_batch_index_is_complete_and_serves_other_queries(
    spark, store, tmp_path, expected
):
    baseline_index = build_index(
        Store(spark, str(tmp_path / "plain")), _make_chunks_df(spark)
    )
    build_index(store, _make_chunks_df(spark), queries=_queries(spark, *expected))
    index = SearchIndex(store.snapshot())
    assert_index_equal(index, baseline_index)
    assert not store.unused_folders()
    for queries_df in (_queries(spark, *expected), _queries(spark, "seal gasket")):
        assert_rows_equal(
            search(index, queries_df), collect_rows(search(baseline_index, queries_df))
        )


def test_batch_index_can_be_extended_and_compacted(spark, store):
    build_index(store, _make_chunks_df(spark), queries=_queries(spark, "ring"))
    with store.transaction() as txn:
        extend_index(txn, _make_chunks_df(spark, "b.pdf"))
    extended_snapshot = store.snapshot()
    store.compact(0)
    for snapshot in (extended_snapshot, store.snapshot()):
        postings_df = SearchIndex(snapshot).postings_of(
            spark.sql("SELECT 'ring' AS term")
        )
        assert_rows_equal(
            postings_df.select("relative_path", "chunk_index"),
            [("a.pdf", 2), ("b.pdf", 2)],
        )
    assert not extended_snapshot.folders() & store.snapshot().folders()


def test_falls_back_to_hashed_postings_when_batch_exceeds_term_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr("haulsight.search.index.MAX_EXPECTED_TERMS", 1)
    queries_df = _queries(spark, "gasket", "ring")
    index = build_index(store, _make_chunks_df(spark), queries=queries_df)
    assert not index.snapshot.expects_lookup(POSTINGS)
    assert_rows_equal(
        search(index, queries_df).select("query_id", "chunk_index"), [(0, 1), (1, 2)]
    )


def test_search_scans_queries_once(spark, store):
    queries_df, rows_read = attach_read_counter(_queries(spark, "gasket", "ring"))
    hits_df = search(build_index(store, _make_chunks_df(spark)), queries_df)
    assert_rows_equal(hits_df.select("query_id", "chunk_index"), [(0, 1), (1, 2)])
    assert rows_read.value == 2


def test_small_term_lookup_avoids_join(spark, large_plans):
    terms_df = materialize(
        spark.sql(
            "SELECT posexplode(array('seal', 'seal', 'ring', NULL, '')) AS (at, term)"
        )
    )
    filtered_df = filter_by_keys(
        terms_df,
        spark.sql("SELECT explode(array('seal', 'seal', NULL, '', 'unheard')) AS term"),
    )
    assert "Join" not in get_query_plan(filtered_df)
    assert_rows_equal(filtered_df, [("seal", 0), ("seal", 1), ("", 4)])
