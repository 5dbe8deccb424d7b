"""Tests that match counts and adjacent chunks are retrieved without comparing every stored row to every hit."""

from haulsight.operators import sizing
from haulsight.search.context import search_documents_with_context
from haulsight.search.index import POSTINGS, build_index
from haulsight.session import materialize
from tests.builders import make_chunk, make_table_df
from tests.comparison import assert_rows_equal, get_query_plan


def test_large_term_and_document_lookups_use_inset_predicates(
    spark, store, configure, monkeypatch
):
    rows = [
        make_chunk(f"{n}.pdf", chunk_index, text)
        for n in range(50)
        for chunk_index, text in enumerate(["before", f"w{n}", "after"])
    ]
    index = build_index(store, make_table_df(spark, "library_chunks", rows))
    queries_df = make_table_df(
        spark,
        "search_queries",
        [{"query_id": n, "query_text": f"w{n}"} for n in range(50)],
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    plans = []
    monkeypatch.setattr(
        sizing,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    hits_df = search_documents_with_context(index, queries_df).drop("score")
    assert "INSET" in "".join(plans) and "Or(In(" not in "".join(plans)
    assert_rows_equal(
        hits_df, [(n, 1, f"{n}.pdf", 1, 1, "before", "after") for n in range(50)]
    )


def test_counting_matches_does_not_reread_postings(spark, store, monkeypatch):
    chunks_by_path = {
        "a.pdf": ["Pump seal", "gasket", "the SEAL and its seal ring"],
        "b.pdf": ["a pump of another kind"],
    }
    rows = [
        make_chunk(path, chunk_index, text)
        for path, chunks in chunks_by_path.items()
        for chunk_index, text in enumerate(chunks)
    ]
    index = build_index(store, make_table_df(spark, "library_chunks", rows))
    queries_df = make_table_df(
        spark, "search_queries", [{"query_id": 1, "query_text": "seal pump"}]
    )
    original_read = index.snapshot.read
    tables_read = []
    monkeypatch.setattr(
        index.snapshot,
        "read",
        lambda name, near=None: tables_read.append(name) or original_read(name, near),
    )
    hits_df = search_documents_with_context(index, queries_df).drop("score")
    assert_rows_equal(
        hits_df,
        [(1, 1, "a.pdf", 0, 2, None, "gasket"), (1, 2, "b.pdf", 0, 1, None, None)],
    )
    assert tables_read.count(POSTINGS) == 1
