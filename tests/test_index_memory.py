"""Tests that index processing scales by adding tasks while task size stays bounded."""

import pyarrow.parquet as pq
import pytest

from haulsight.search.index import IndexLayout, build_index
from haulsight.session import materialize
from tests.comparison import assert_rows_equal, get_query_plan

LAYOUT = IndexLayout(key=("id",), text="text")


def _generate_texts_df(spark, num_rows):
    """Generate synthetic texts with 50 distinct words each."""
    words_expr = "transform(sequence(0, 49), at -> concat('w', (id + at) % 100))"
    return materialize(
        spark.range(num_rows, numPartitions=1).selectExpr(
            "id", f"array_join({words_expr}, ' ') AS text"
        )
    )


@pytest.mark.parametrize("splits", [0, 1], ids=["one bucket", "two buckets"])
def test_postings_sorted_per_task_are_bounded_by_text_bytes_limit(
    spark, store, monkeypatch, splits
):
    monkeypatch.setattr(
        "haulsight.search.index.TEXT_BYTES_PER_TASK", 10_000, raising=False
    )
    monkeypatch.setattr("haulsight.sources.store.input_bytes", lambda df: splits)
    monkeypatch.setattr("haulsight.sources.store.split_bytes", lambda df: 1)
    index = build_index(store, _generate_texts_df(spark, 1000), LAYOUT)
    rows_per_file = [
        pq.read_table(path).num_rows for path in index.postings.inputFiles()
    ]
    assert sum(rows_per_file) == 50_000 and max(rows_per_file) < 5000
    matching_ids_df = index.postings_of(spark.sql("SELECT 'w49' AS term")).select("id")
    assert_rows_equal(
        matching_ids_df, [(doc_id,) for doc_id in range(1000) if doc_id % 100 < 50]
    )


def test_vocabulary_partition_count_scales_with_term_count(spark, store, monkeypatch):
    monkeypatch.setattr("haulsight.search.index.TERMS_PER_TASK", 500, raising=False)
    vocabulary_df = build_index(
        store, _generate_texts_df(spark, 100), LAYOUT
    ).vocabulary()
    assert ", 10), REPARTITION_BY_NUM" in get_query_plan(vocabulary_df)
    assert_rows_equal(vocabulary_df, [(f"w{i}", 50, 50, 50) for i in range(100)])
