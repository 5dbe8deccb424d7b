"""Passage recall scans the documents once to index them and once to match the passages. All texts are synthetic."""

import pytest

from haulsight.search.quality import evaluate_passage_recall
from haulsight.session import materialize
from tests.builders import make_table_df
from tests.comparison import assert_rows_equal
from tests.scans import attach_read_counter


def _make_texts_df(spark, name, id_column, rows):
    return materialize(
        make_table_df(
            spark, name, [{id_column: row_id, "text": text} for row_id, text in rows]
        )
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "scans"),
    [("10m", 2), (-1, 3)],
    ids=["in place", "measured for a grid"],
)
def test_documents_are_not_rescanned_to_evaluate_hits(
    spark, store, configure, broadcast_limit, scans
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    texts = [
        "seal pump",
        "the pump seal leaks",
        "a worn pump seal leaks badly",
        "a very worn pump seal leaks badly",
    ]
    documents_df, read_counter = attach_read_counter(
        _make_texts_df(spark, "documents", "doc_id", enumerate(texts))
    )
    passages_df = _make_texts_df(spark, "benchmark", "item_id", [(1, "pump seal")])
    assert_rows_equal(
        evaluate_passage_recall(store, documents_df, passages_df), [(1, 3, 0, 2)]
    )
    assert read_counter.value == scans * len(texts)


@pytest.mark.parametrize(
    ("documents", "passages", "expected"),
    [
        (
            [
                (None, "pump seal"),
                (1, "the pump seal"),
                (2, "cam belt"),
                (2, "cam belt"),
                (3, None),
                (4, ""),
            ],
            [
                (1, "pump seal"),
                (2, "cam belt"),
                (2, "cam belt"),
                (3, "Cam Belt"),
                (4, ""),
                (5, None),
                (None, "cam"),
            ],
            [
                (1, 2, 1, 2),
                *[(2, 2, 2, 1)] * 2,
                (3, 0, 2, None),
                (4, 5, None, None),
                (5, 0, None, None),
            ]
            + [(None, 2, None, None)],
        ),
        ([], [(1, "pump seal")], [(1, 0, None, None)]),
    ],
    ids=["odd rows", "no documents"],
)
def test_handles_null_empty_and_duplicate_rows(
    spark, store, any_plans, documents, passages, expected
):
    input_dfs = _make_texts_df(spark, "documents", "doc_id", documents), _make_texts_df(
        spark, "benchmark", "item_id", passages
    )
    assert_rows_equal(evaluate_passage_recall(store, *input_dfs), expected)
