"""Tests that queries which index the library sort its postings in partitions of bounded size."""

import pyarrow.parquet as pq
import pytest

from haulsight.plans.catalog import QUERIES
from haulsight.search.index import POSTINGS
from haulsight.sources.store import Transaction
from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.builders import make_chunk
from tests.faults import Stopped

INDEXING_QUERIES = [
    "documentation_search",
    "search_hybrid",
    "search_index_refresh",
    "search_learned_hybrid",
    "search_request_stream",
    "search_response",
    "search_top_k",
    "search_vector_refresh",
]


@pytest.fixture(scope="module")
def library_dir(spark, tmp_path_factory):
    """Write a dataset whose library has 1,000 synthetic chunks with 50 distinct terms each."""
    chunks = [
        make_chunk(
            "a.pdf", n, " ".join(f"w{(n + offset) % 100}" for offset in range(50))
        )
        for n in range(1000)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("library"),
        {**generate_edge_case_tables(), "library_chunks": chunks},
    )


@pytest.mark.parametrize("name", INDEXING_QUERIES)
def test_postings_are_sorted_in_bounded_partitions(
    spark, library_dir, monkeypatch, name
):
    original_append = Transaction.append
    rows_per_file = []

    def stop_after_postings(txn, table, *args):
        written_df = original_append(txn, table, *args)
        if table == POSTINGS:
            rows_per_file.extend(
                pq.read_table(path).num_rows for path in written_df.inputFiles()
            )
            raise Stopped
        return written_df

    monkeypatch.setattr(Transaction, "append", stop_after_postings)
    monkeypatch.setattr(
        "haulsight.search.index.TEXT_BYTES_PER_TASK", 10_000, raising=False
    )
    with pytest.raises(Stopped):
        QUERIES[name](spark, library_dir)
    assert sum(rows_per_file) == 50_000 and max(rows_per_file) < 5000
