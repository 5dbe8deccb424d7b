"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from haulsight.operators.windows import top_per_group
from haulsight.plans.dealers import dealer_warranty_risk
from haulsight.plans.documents import (
    document_layout_extract,
    document_metadata,
    text_split,
)
from haulsight.search import lexical, refresh
from haulsight.search.index import SearchIndex, build_index
from haulsight.session import materialize
from haulsight.sources.dataset import Dataset
from haulsight.sources.store import Store
from haulsight.warranty.records import filter_claims, join_vehicle_model
from tests.comparison import assert_rows_equal, get_query_plan, collect_rows


def test_dealer_risk_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_query_plan(dealer_warranty_risk(spark, small_dir))
    assert (
        "struct<service_dealer_id:string,service_type:string,service_amount:decimal(10,2)>"
        in plan
    )
    assert re.search(r"PushedFilters: .*In\(service_type", plan)
    assert (
        "TakeOrderedAndProject" in plan
        and plan.count("hashpartitioning") == 1
        and "Python" not in plan
    )


def test_salting_preserves_column_pruning_and_predicate_pushdown(
    spark, small_dir, large_plans
):
    data = Dataset(spark, small_dir)
    plan = get_query_plan(
        join_vehicle_model(
            filter_claims(data["service_records"]), data["vehicles"]
        ).select("model", "fault_code")
    )
    assert (
        "_salt" in plan
        and "EqualTo(service_type,WARRANTY)" in plan
        and "technician_notes" not in plan
    )


def test_document_metadata_does_not_read_file_content(spark, small_dir):
    assert "file_bytes" not in get_query_plan(document_metadata(spark, small_dir))


def test_python_udfs_are_evaluated_once_per_source(spark, small_dir):
    for query, source_count in ((text_split, 1), (document_layout_extract, 2)):
        assert (
            len(
                re.findall(
                    r"\) ArrowEvalPython", get_query_plan(query(spark, small_dir))
                )
            )
            == source_count
        )


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") > 10)
    assert "row_number(), 3, Partial" in get_query_plan(
        top_per_group(df, ["key"], ["id"], 3, "place")
    )


def test_term_filter_is_pushed_down_and_postings_stay_sorted_after_compaction(
    spark, small_dir, tmp_path, large_plans
):
    data = Dataset(spark, small_dir)
    store = Store(spark, str(tmp_path))
    build_index(store, data["library_chunks"])
    refreshed_index = refresh.refresh_from_changes(store, data["chunk_changes"])
    assert "EqualTo(term,p0420)" in get_query_plan(
        refreshed_index.postings_of(spark.sql("SELECT 'p0420' AS term"))
    )
    store.compact(0)
    for path in SearchIndex(store.snapshot()).postings.inputFiles():
        terms = pq.read_table(path)["term"].to_pylist()
        assert terms == sorted(terms)


def test_index_refresh_does_not_read_stored_text(spark, small_dir, store, monkeypatch):
    plans = []
    monkeypatch.setattr(
        refresh,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    data = Dataset(spark, small_dir)
    build_index(store, data["library_chunks"])
    refresh.refresh_from_changes(store, data["chunk_changes"])
    (read_schema,) = re.findall(
        r"index_entries.*?ReadSchema: (\S+)", "".join(plans), re.DOTALL
    )
    assert "text_digest" in read_schema and "chunk_text" not in read_schema


def test_batch_search_prunes_buckets_and_scans_postings_once(
    spark, small_dir, store, configure, monkeypatch
):
    data = Dataset(spark, small_dir)
    expected = collect_rows(
        lexical.search(
            build_index(store, data["library_chunks"]), data["search_queries"]
        )
    )
    monkeypatch.setattr("haulsight.sources.store.split_bytes", lambda df: 1)
    monkeypatch.setattr("haulsight.sources.store.MAX_BUCKETS", 128)
    index = build_index(store, data["library_chunks"])
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    terms_df = materialize(index.vocabulary().orderBy("term").limit(110))
    assert len(index.postings_of(terms_df).inputFiles()) < 0.7 * len(
        index.postings.inputFiles()
    )
    plans = []
    monkeypatch.setattr(
        lexical,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    assert_rows_equal(lexical.search(index, data["search_queries"]), expected)
    assert sum("index_postings" in plan for plan in plans) == 1


def test_small_query_batch_is_not_replicated_per_postings_block(
    spark, small_dir, store, monkeypatch
):
    data, plans = Dataset(spark, small_dir), []
    monkeypatch.setattr(
        lexical,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    lexical.search(
        build_index(store, data["library_chunks"]),
        data["search_queries"],
        max_repeated_matches=0,
    )
    assert (
        "FlatMapGroupsInArrow" in plans[-1]
        and "CoGroup" not in plans[-1]
        and "Generate" not in plans[-1]
    )
