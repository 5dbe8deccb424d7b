import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from haulsight.llm import near_duplicates
from haulsight.llm.darts import (
    build_shingle_sets,
    compute_minhash_signatures,
    weighted_jaccard,
)
from haulsight.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from haulsight.llm.queries import near_duplicate_classes
from haulsight.llm.text_arrays import TextRun
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    replace_words,
    make_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)


def compute_shingle_weights(text: str) -> dict:
    words = re.findall(r"[^\W_]+", text.lower())
    counts = Counter(
        tuple(words[i : i + 5]) or text for i in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def compute_weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return (
        intersection / (sum(left.values()) + sum(right.values()) - intersection)
        if intersection
        else 0.0
    )


def cluster_by_brute_force(docs: list[tuple[int, str]]) -> dict[int, int]:
    shingle_weights, cluster_ids = {
        doc_id: compute_shingle_weights(text) for doc_id, text in docs
    }, {doc_id: doc_id for doc_id, _ in docs}
    for left, right in combinations(shingle_weights, 2):
        if (
            cluster_ids[left] != cluster_ids[right]
            and compute_weighted_jaccard(shingle_weights[left], shingle_weights[right])
            >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return cluster_ids


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs compared in each pass."""
    pair_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return pair_counts


@pytest.mark.parametrize("length", [6, 40, 3000])
def test_minhash_signatures_approximate_weighted_jaccard(length):
    base_text = generate_text(length, length)
    texts = [
        base_text,
        replace_words(base_text, range(0, length, 30)),
        f"{base_text} {base_text} {base_text}",
        generate_text("other", length),
    ]
    shingle_sets = build_shingle_sets(TextRun.of(texts), 5)
    signatures = compute_minhash_signatures(shingle_sets, 4096)
    per_text_sets = shingle_sets.split()
    for left, right in combinations(range(len(texts)), 2):
        exact_similarity = compute_weighted_jaccard(
            compute_shingle_weights(texts[left]), compute_shingle_weights(texts[right])
        )
        assert weighted_jaccard(
            per_text_sets[left], per_text_sets[right]
        ) == pytest.approx(exact_similarity)
        assert np.mean(signatures[left] == signatures[right]) == pytest.approx(
            exact_similarity, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one two", generate_text(1), "?!", generate_text(2, 5000)]
    batch_signatures = compute_minhash_signatures(
        build_shingle_sets(TextRun.of(texts), 5), 144
    )
    assert (
        batch_signatures
        == np.vstack(
            [
                compute_minhash_signatures(
                    build_shingle_sets(TextRun.of([text]), 5), 144
                )
                for text in texts
            ]
        )
    ).all()


def test_sample_clusters_match_brute_force(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    cluster_ids = dict(
        near_duplicate_classes(spark, data_dir).select("doc_id", "class_id").collect()
    )
    assert cluster_ids == cluster_by_brute_force(docs) and len(
        set(cluster_ids.values())
    ) < len({text for _, text in docs})


def test_clusters_match_brute_force_for_large_buckets_of_near_threshold_texts(
    spark, large_plans, comparisons
):
    rng = random.Random(0)
    texts = [generate_text("root", 100)]
    while len(texts) < 150:
        texts.append(
            replace_words(
                rng.choice(texts[:40]),
                rng.sample(range(100), rng.randint(1, 4)),
                len(texts),
            )
        )
    docs = list(enumerate(texts))
    clusters_df = find_duplicate_clusters(
        make_df(spark, docs), SimilarityConfig(bands=16, band_size=2)
    )
    assert dict(
        clusters_df.select("doc_id", "class_id").collect()
    ) == cluster_by_brute_force(docs)
    assert len(comparisons) > 1


def test_comparison_count_is_linear_for_large_clusters_and_shared_passages(
    spark, comparisons
):
    base_text = generate_text("base", 150)
    shared_passage = generate_text("passage", 80)
    docs = [
        (n, replace_words(base_text, [n % 150, n * 7 % 150], n)) for n in range(1, 1000)
    ] + [(1000, base_text)]
    docs += [(n, f"{shared_passage} {generate_text(n, 15)}") for n in range(2000, 3000)]
    cluster_sizes = Counter(
        row.class_id for row in find_duplicate_clusters(make_df(spark, docs)).collect()
    )
    assert cluster_sizes == {1: 1000, **dict.fromkeys(range(2000, 3000), 1)}
    assert sum(comparisons) < 5 * len(docs)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    threshold_text = generate_text("edge", 13)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "!?"),
        (5, "Two words"),
        (6, "two, WORDS."),
        (7, long_text),
    ]
    docs += [
        (8, replace_words(long_text, range(0, 100_000, 100))),
        (9, generate_text(9)),
        (9, generate_text(9)),
        (9, generate_text(10)),
        (None, generate_text(9)),
    ]
    docs += [
        (None, generate_text(11)),
        (12, threshold_text),
        (13, replace_words(threshold_text, [12])),
    ]
    docs_df = add_conflicting_columns(make_df(spark, docs))
    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 2),
        (6, 5, 2),
        (7, 7, 2),
        (8, 7, 2),
        (9, 9, 2),
    ]
    expected += [(9, 9, 1), (None, 9, 2), (None, None, 1), (12, 12, 2), (13, 12, 2)]
    assert_rows_equal(
        find_duplicate_clusters(docs_df), [(*row, row[0] == row[1]) for row in expected]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [docs[i] for i in (0, 2, 3, 4, 6, 8, 10, 12, 13)],
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_df(spark, [])).count() == 0
