import json
import random
from dataclasses import replace
from urllib.parse import unquote

import numpy as np
import pytest

from haulsight.documents.library import search_passages
from haulsight.plans.search import search_vector_approx
from haulsight.search.hybrid import hybrid_search
from haulsight.search.index import (
    CHUNK_LAYOUT,
    GIVEN,
    LEARNED,
    POSTINGS,
    SearchIndex,
    build_index,
)
from haulsight.search.lexical import search
from haulsight.search.refresh import (
    compare_vectors,
    refresh_from_changes,
    refresh_from_source,
    apply_changes_to_source,
)
from haulsight.search.requests import parse_requests, answer_requests
from haulsight.search.semantic import nearest
from haulsight.search.service import call_service
from haulsight.search.vector_index import VectorIndex, build_vector_index
from haulsight.sources.dataset import Dataset
from haulsight.sources.store import Store
from tests.brute_force import rank_by_bm25
from tests.builders import make_chunk, make_table_df
from tests.comparison import (
    assert_rows_equal,
    assert_index_equal,
    collect_rows,
    read_table_rows,
)
from tests.faults import Stopped, stop_at_publish

LIBRARY_CHUNKS = [
    make_chunk("a.pdf", 0, "Oxygen sensor, oxygen"),
    make_chunk("a.pdf", 1, "pump"),
    make_chunk("b.pdf", 0, "???"),
]


@pytest.fixture
def index(spark, store):
    return build_index(store, make_table_df(spark, "library_chunks", LIBRARY_CHUNKS))


def _make_changes_df(spark, *changes):
    return make_table_df(
        spark,
        "chunk_changes",
        [
            {"change_seq": change_seq, "is_deleted": False, **row}
            for change_seq, row in changes
        ],
    )


def test_persisted_index_is_searchable_from_a_new_session(spark, store, index):
    reopened_index = SearchIndex(Store(spark.newSession(), store.root).snapshot())
    assert_rows_equal(
        search_passages(reopened_index, "PUMP?", ["relative_path", "chunk_text"]),
        [(1, "a.pdf", "pump")],
    )
    with pytest.raises(ValueError, match="author"):
        search_passages(reopened_index, "pump", ["author"])


@pytest.mark.parametrize("mode", ["plain", "filtered", "one per document"])
@pytest.mark.parametrize(
    "max_repeated_matches", [0, 10**9], ids=["in blocks", "joined"]
)
def test_block_and_join_scoring_match_brute_force(
    spark, store, monkeypatch, mode, max_repeated_matches
):
    monkeypatch.setattr("haulsight.search.block_scoring.POSTINGS_PER_BLOCK", 300)
    monkeypatch.setattr("haulsight.search.block_scoring.WEIGHTS_PER_BLOCK", 50)
    rng = random.Random(5)

    def generate_text(word_count):
        return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(word_count))

    texts = {
        (f"{n // 4:02d}.pdf", n % 4): generate_text(rng.randint(0, 30))
        for n in range(200)
    }
    texts.update({("copies.pdf", n): "w1 w2 w9" for n in range(100)})
    model_numbers = {key: rng.choice(["T2000", "T4000", None]) for key in texts}
    queries = [
        {
            "query_id": n,
            "query_text": generate_text(6),
            "max_hits": rng.choice([1, 3, 12]),
            "model_number": "T2000",
        }
        for n in range(40)
    ]
    expected = []
    for query in queries:
        ranking = rank_by_bm25(texts, query["query_text"])
        if mode == "filtered":
            ranking = [hit for hit in ranking if model_numbers[hit[0]] == "T2000"]
        if mode == "one per document":
            ranking = [
                hit
                for i, hit in enumerate(ranking)
                if all(key[0] != hit[0][0] for key, _ in ranking[:i])
            ]
        expected += [
            (query["query_id"], rank, *key, score)
            for rank, (key, score) in enumerate(ranking[: query["max_hits"]], 1)
        ]

    chunks_df = make_table_df(
        spark,
        "library_chunks",
        [
            make_chunk(*key, text, model_number=model_numbers[key])
            for key, text in texts.items()
        ],
    )
    options = {
        "plain": {},
        "filtered": {"filters": ["model_number"]},
        "one per document": {"one_per_document": True},
    }
    queries_df = make_table_df(spark, "search_queries", queries)
    hits_df = search(
        build_index(store, chunks_df),
        queries_df,
        max_repeated_matches=max_repeated_matches,
        **options[mode],
    )
    assert_rows_equal(hits_df, expected)


def test_response_contains_exactly_the_requested_columns(spark, index):
    request = {
        "query": "oxygen pump",
        "columns": ["MODEL_NUMBER", "chunk_index", "model_number"],
        "limit": 5,
    }
    requests_df = make_table_df(
        spark,
        "search_requests",
        [{"request_id": 1, "request_json": json.dumps(request)}],
    )
    (response,) = answer_requests(index, parse_requests(requests_df)).collect()
    assert response.hit_keys == ["a.pdf#1", "a.pdf#0"]
    assert json.loads(response.response_json) == {
        "results": [{"model_number": None, "chunk_index": i} for i in (1, 0)]
    }


@pytest.mark.parametrize("by", ["changes", "source"])
def test_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, store, tmp_path, by
):
    dataset = Dataset(spark, awkward_dir)
    source_df = apply_changes_to_source(
        dataset["library_chunks"], dataset["chunk_changes"], CHUNK_LAYOUT
    )
    rebuilt_index = build_index(Store(spark, str(tmp_path / "rebuilt")), source_df)
    build_index(store, dataset["library_chunks"])
    for _ in range(2):
        refreshed_index = (
            refresh_from_changes(store, dataset["chunk_changes"])
            if by == "changes"
            else refresh_from_source(store, source_df)
        )
        assert_index_equal(refreshed_index, rebuilt_index)
    assert_rows_equal(
        search(refreshed_index, dataset["search_queries"]),
        collect_rows(search(rebuilt_index, dataset["search_queries"])),
    )


def test_unchanged_text_is_not_reindexed(spark, store, index):
    folders_before = store.snapshot().folders()
    retitled_chunk = {**LIBRARY_CHUNKS[0], "document_title": "New title"}
    refreshed_index = refresh_from_changes(
        store,
        _make_changes_df(
            spark, (1, retitled_chunk), (2, make_chunk("a.pdf", 1, "valve"))
        ),
    )
    new_postings_paths = [
        f"{store.root}/data/{name}"
        for name in store.snapshot().folders() - folders_before
        if name.startswith(f"{POSTINGS}-0")
    ]
    assert_rows_equal(
        spark.read.parquet(*new_postings_paths).select("term"), [("valve",)]
    )
    assert_rows_equal(
        search_passages(refreshed_index, "sensor pump", ["document_title"]),
        [(1, "New title")],
    )


def test_stale_changes_do_not_overwrite_updates_or_undo_deletes(spark, store, index):
    deletion = {"relative_path": "a.pdf", "chunk_index": 0, "is_deleted": True}
    refresh_from_changes(
        store,
        _make_changes_df(spark, (8, deletion), (9, make_chunk("a.pdf", 1, "new"))),
    )
    refreshed_index = refresh_from_changes(
        store,
        _make_changes_df(
            spark,
            (1, make_chunk("a.pdf", 0, "late")),
            (2, make_chunk("a.pdf", 1, "late")),
        ),
    )
    assert_rows_equal(
        refreshed_index.entries.select("chunk_text"), [("new",), ("???",)]
    )


def test_interrupted_refresh_leaves_index_unchanged(spark, store, index):
    with stop_at_publish(1), pytest.raises(Stopped):
        refresh_from_changes(
            store, _make_changes_df(spark, (1, make_chunk("a.pdf", 1, "valve")))
        )
    assert_index_equal(SearchIndex(store.snapshot()), index)


def _get_unit_vectors(rows, key_fn):
    vectors = {key_fn(row): np.array(row["embedding"] or [], float) for row in rows}
    valid_vectors = {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 32 and np.isfinite(vector).all() and vector.any()
    }
    return {
        key: vector / np.linalg.norm(vector) for key, vector in valid_vectors.items()
    }


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approximate_search_has_high_recall(spark, request, folder):
    folder = request.getfixturevalue(folder)
    chunk_vectors = _get_unit_vectors(
        read_table_rows(folder, "library_chunks"),
        lambda row: (row["relative_path"], row["chunk_index"]),
    )
    query_vectors = _get_unit_vectors(
        read_table_rows(folder, "search_queries"), lambda row: row["query_id"]
    )
    hits = search_vector_approx(spark, folder).collect()
    assert (
        len({(hit.query_id, hit.relative_path, hit.chunk_index) for hit in hits})
        == len(hits)
        == 10 * len(query_vectors)
    )
    tenth_best_cosine = {
        query_id: sorted(query @ vector for vector in chunk_vectors.values())[-10]
        for query_id, query in query_vectors.items()
    }
    for hit in hits:
        assert hit.cosine == pytest.approx(
            query_vectors[hit.query_id]
            @ chunk_vectors[hit.relative_path, hit.chunk_index]
        )
    assert (
        np.mean([hit.cosine >= tenth_best_cosine[hit.query_id] - 1e-6 for hit in hits])
        >= 0.95
    )


@pytest.mark.parametrize("size", [0, 1, 7, 120])
def test_probing_all_cells_of_reopened_index_matches_exact_search(
    spark, store, large_plans, size
):
    rng = np.random.default_rng(6)
    chunks_df = make_table_df(
        spark,
        "library_chunks",
        [
            make_chunk("a.pdf", i, "", embedding=rng.normal(size=32).tolist())
            for i in range(size)
        ],
    )
    queries_df = make_table_df(
        spark,
        "search_queries",
        [{"query_id": 1, "max_hits": 10, "embedding": rng.normal(size=32).tolist()}],
    )
    build_vector_index(store, chunks_df, CHUNK_LAYOUT.key)
    exact_hits = collect_rows(nearest(chunks_df, queries_df, CHUNK_LAYOUT.key))
    assert len(exact_hits) == min(size, 10)
    assert_rows_equal(
        VectorIndex(store.snapshot()).search(queries_df, cells_probed=1000), exact_hits
    )


def test_single_query_supports_filters_and_runs_few_jobs(spark, store, index):
    refreshed_index = refresh_from_changes(
        store,
        _make_changes_df(spark, (1, {**LIBRARY_CHUNKS[1], "model_number": "T2000"})),
    )
    for filters in (
        {"model_number": "T2000"},
        {"chunk_index": 1, "document_title": "a.pdf", "document_type": None},
    ):
        assert_rows_equal(
            search_passages(
                refreshed_index, "oxygen pump", ["chunk_text"], where=filters
            ),
            [(1, "pump")],
        )
    with pytest.raises(ValueError, match="author"):
        search_passages(refreshed_index, "pump", where={"author": "me"})
    assert_rows_equal(search_passages(refreshed_index, "?"), [])
    spark.sparkContext.setJobGroup("one question", "")
    assert len(search_passages(index, "oxygen pump").collect()) == 2
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("one question")) <= 10
    )


def test_service_runs_hybrid_search_and_rejects_invalid_requests(spark, store):
    basis_vectors = np.eye(32).tolist()
    chunks_df = make_table_df(
        spark,
        "library_chunks",
        [
            {**row, "embedding": basis_vectors[i]}
            for i, row in enumerate(LIBRARY_CHUNKS)
        ],
    )
    index = build_index(store, chunks_df, replace(CHUNK_LAYOUT, vectors=GIVEN))
    cases = [
        (
            {"query": "pump", "vector": basis_vectors[2]},
            "OK",
            ["a.pdf#1", "b.pdf#0", "a.pdf#0"],
        ),
        (
            {
                "vector": basis_vectors[2],
                "filter": {"Relative_Path": "a.pdf", "model_number": None},
            },
            "OK",
            ["a.pdf#0", "a.pdf#1"],
        ),
        (
            {
                "query": "oxygen pump",
                "filter": {"chunk_index": 0, "document_title": "a.pdf"},
            },
            "OK",
            ["a.pdf#0"],
        ),
        ({"query": "pump", "limit": 0}, "OK", []),
        ({"query": "pump", "filter": {"chunk_text": "pump"}}, "UNKNOWN_FILTER", []),
        ({"query": "pump", "filter": {"chunk_index": "first"}}, "BAD_FILTER", []),
        ({"query": "pump", "filter": {"model_number": ["T2000"]}}, "BAD_FILTER", []),
        ({"query": "pump", "vector": "near"}, "BAD_VECTOR", []),
    ]
    payloads = [
        json.dumps({**request, "columns": ["chunk_text"]}) for request, _, _ in cases
    ]
    requests_df = make_table_df(
        spark,
        "search_requests",
        [
            {"request_id": n, "request_json": payload}
            for n, payload in enumerate(payloads)
        ],
    )
    responses_df = call_service(index, requests_df).select(
        "request_id", "status", "hit_keys"
    )
    assert_rows_equal(
        responses_df, [(request_id, *case[1:]) for request_id, case in enumerate(cases)]
    )
    single_response = call_service(index, payloads[2]).first().response_json
    assert json.loads(single_response) == {
        "results": [{"chunk_text": LIBRARY_CHUNKS[0]["chunk_text"]}]
    }
    queries_df = make_table_df(
        spark,
        "search_queries",
        [{"query_id": 1, "query_text": "pump", "embedding": basis_vectors[2]}],
    )
    vector_index = build_vector_index(store, index.vectors, CHUNK_LAYOUT.key)
    assert_rows_equal(
        hybrid_search(index, queries_df, approximate=vector_index),
        collect_rows(hybrid_search(index, queries_df)),
    )


def test_refresh_encodes_only_new_text_with_the_stored_model(spark, store):
    original_index = build_index(
        store,
        make_table_df(spark, "library_chunks", LIBRARY_CHUNKS),
        replace(CHUNK_LAYOUT, vectors=LEARNED),
    )
    changes_df = _make_changes_df(
        spark,
        (1, {**LIBRARY_CHUNKS[0], "model_number": "T2000"}),
        (2, make_chunk("a.pdf", 1, None)),
        (3, {"relative_path": "b.pdf", "chunk_index": 0, "is_deleted": True}),
        (4, make_chunk("c.pdf", 0, "PUMP")),
        (5, make_chunk("d.pdf", 0, None)),
    )
    for _ in range(2):
        refreshed_index = refresh_from_changes(store, changes_df)
    unchanged, nulled, inserted, inserted_null = (
        compare_vectors(original_index, refreshed_index)
        .orderBy(*CHUNK_LAYOUT.key)
        .collect()
    )
    assert (
        not unchanged.text_changed
        and unchanged.text_vector == unchanged.previous_vector
    )
    assert nulled[2:5] == inserted_null[2:5] == (True, False, None)
    assert (
        inserted.text_vector == nulled.previous_vector
        and inserted.previous_vector is None
    )
    new_files = set(refreshed_index.vectors.inputFiles()) - set(
        original_index.vectors.inputFiles()
    )
    assert (
        spark.read.parquet(
            *(unquote(path) for path in new_files if "deleted" not in path)
        ).count()
        == 3
    )
    assert_rows_equal(
        search_passages(refreshed_index, "pump", ["relative_path"]),
        [(1, "c.pdf"), (2, "a.pdf")],
    )
