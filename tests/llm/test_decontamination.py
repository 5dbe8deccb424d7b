import random
import re

import pytest

from haulsight.llm.decontamination import (
    compute_contamination,
    drop_contaminated,
    build_index_for_benchmark,
)
from haulsight.llm.positional_index import PositionalIndex
from haulsight.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.comparison import assert_matches_sql, assert_rows_equal, get_query_plan
from tests.llm.corpus import make_df, generate_text, add_conflicting_columns

ITEMS = "item_id bigint, text string"
PHRASES = "phrase_id int, terms array<string>"


def compute_sliding_window_overlap(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    def tokenize(value: str | None) -> list[str]:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(window_size, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {
            ()
        }
        for i in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in windows
        ):
            matched_positions.update(range(i, i + size))
            matched_item_ids.add(item_id)
    starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
    ends = sorted(i + 1 for i in matched_positions if i + 1 not in matched_positions)
    return (
        len(words),
        len(matched_positions),
        [{"start": start, "end": end} for start, end in zip(starts, ends)],
        sorted(matched_item_ids - {None}),
    )


def test_sample_overlap_matches_sql_without_python_udfs_or_cross_joins(spark, data_dir):
    result = benchmark_overlap(spark, data_dir)
    assert_matches_sql(result, BENCHMARK_OVERLAP_SQL, data_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(result))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_edge_case_rows_match_sliding_window_reference(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    monkeypatch.setattr(
        "haulsight.llm.positional_index.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = random.Random(1)

    def generate_random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "É", "Aé"]) + rng.choice(" _,\n")
            for _ in range(num_words)
        )

    docs = [(n, generate_random_text(rng.randrange(60))) for n in range(40)]
    docs += [
        (50, None),
        (51, ""),
        (None, "ONLY"),
        docs[0],
        (1, "a " * 30),
        (52, f"{generate_text(1, 50_000)} the very end"),
    ]
    items = [(n, generate_random_text(rng.randint(3, 8))) for n in range(8, 14)]
    items += [
        (20, None),
        (21, "?"),
        (22, "only"),
        (None, "very end"),
        items[0],
        (23, items[0][1]),
        (24, "a a a a a"),
    ]
    benchmark_df = add_conflicting_columns(make_df(spark, items, ITEMS))
    result_df = compute_contamination(
        build_index_for_benchmark(
            add_conflicting_columns(make_df(spark, docs)), benchmark_df
        ),
        benchmark_df,
        window_words=4,
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *compute_sliding_window_overlap(text, items, 4))
            for doc_id, text in docs
        ],
    )


def test_saved_index_finds_exact_and_proximity_phrase_matches(spark, tmp_path):
    docs = [
        (1, "the quick brown fox"),
        (2, "the quick and brown fox"),
        (3, "brown quick fox"),
        (4, "quick a b brown"),
    ]
    PositionalIndex.build(make_df(spark, docs), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases_df = make_df(
        spark,
        [(1, ["quick", "brown", "fox"]), (2, ["unseen", "fox"]), (3, []), (4, None)],
        PHRASES,
    )

    def find_matches(slop: int):
        matches_df = index.find(phrases_df, slop).join(index.documents(), "row")
        return matches_df.select("document.doc_id", "start", "end", "is_exact")

    assert_rows_equal(find_matches(0), [(1, 1, 4, True)])
    assert_rows_equal(
        find_matches(1), [(1, 1, 4, True), (2, 1, 5, False), (3, 0, 3, False)]
    )


def test_drop_contaminated_distinguishes_rows_with_duplicate_ids(spark, any_plans):
    item = generate_text("item", 30)
    nine_words, ten_words = (" ".join(item.split()[5:end]) for end in (14, 15))
    docs = [
        (1, f"So: {ten_words.upper()}!"),
        (1, nine_words),
        (None, item),
        (None, None),
        (2, "x"),
        (2, "x"),
    ]
    docs_df = add_conflicting_columns(make_df(spark, docs))
    clean_df = drop_contaminated(docs_df, make_df(spark, [(1, item)], ITEMS))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), [docs[1], *docs[3:]])


def test_handles_empty_tables(spark):
    empty_benchmark_df = make_df(spark, [], ITEMS)
    assert_rows_equal(
        compute_contamination(
            build_index_for_benchmark(make_df(spark, [(1, "a b")]), empty_benchmark_df),
            empty_benchmark_df,
        ),
        [(1, 2, 0, [], [])],
    )
    assert (
        drop_contaminated(make_df(spark, []), make_df(spark, [(1, "a")], ITEMS)).count()
        == 0
    )
