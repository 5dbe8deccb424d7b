import math

import numpy as np
import pytest

from haulsight.llm.neighbours import VantageForest
from haulsight.llm.queries import nearest_embeddings
from haulsight.llm.vantage_tree import VantageTree
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_df, read_sample_rows, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_neighbours_by_brute_force(
    vectors: dict, query_ids, k: int = 10
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidate_ids = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        )
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return neighbours


@pytest.mark.parametrize("dimensions, levels", [(2, 5), (3, 1000), (40, 3)])
def test_search_without_relaxation_is_exact_even_with_ties(dimensions, levels):
    points = np.random.default_rng(0).integers(0, levels, (3000, dimensions)) + 1e6
    ids = np.random.default_rng(1).permutation(3000)
    nearest = VantageTree.build(ids, points).search(points[:60], ids[:60], 10, 1.0)
    for row in range(60):
        order = np.lexsort((ids, np.square(points - points[row]).sum(axis=1)))
        assert list(nearest.ids[row]) == list(ids[order[order != row][:10]])


def test_relaxation_reduces_comparisons_within_approximation_bound():
    points = np.random.default_rng(0).random((20_000, 6))
    ids = np.arange(20_000)
    tree = VantageTree.build(ids, points)
    exact, relaxed = (
        tree.search(points[:200], ids[:200], 10, relaxation)
        for relaxation in (1.0, 2.0)
    )
    assert relaxed.comparisons < 0.7 * exact.comparisons < 0.7 * 0.3 * 200 * 20_000
    assert (relaxed.distances <= 2 * exact.distances).all()
    assert (
        np.mean(
            [
                np.isin(exact_ids, relaxed_ids).mean()
                for exact_ids, relaxed_ids in zip(exact.ids, relaxed.ids)
            ]
        )
        >= 0.9
    )


def test_search_across_multiple_shards_and_blocks_matches_brute_force(spark, any_plans):
    vectors = dict(
        enumerate(
            np.random.default_rng(2).integers(1, 9, (900, 3)).astype(float).tolist()
        )
    )
    vectors |= dict.fromkeys(range(900, 1300), [1.0, 2.0, 3.0])
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    forest = VantageForest.build(vectors_df, shard_numbers=1000)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    assert forest.trees.count() == 4
    assert_rows_equal(
        forest.search(queries_df, relaxation=1, block_numbers=60),
        find_neighbours_by_brute_force(vectors, range(0, 1300, 20)),
    )


def test_ignores_invalid_vectors(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [1.0, 1.0, 1.0]}
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    vectors_df = make_df(
        spark,
        [
            *valid_vectors.items(),
            *invalid_rows,
            (None, [1.0, 0.0]),
            (1, [1.0, 0.0]),
            (2, [5.0, 5.0]),
        ],
        VECTORS_SCHEMA,
    )
    forest = VantageForest.build(add_conflicting_columns(vectors_df))
    assert_rows_equal(
        forest.search(add_conflicting_columns(vectors_df)),
        find_neighbours_by_brute_force(valid_vectors, valid_vectors),
    )
    assert forest.recall(vectors_df) == 1
    assert (
        VantageForest.build(vectors_df.limit(0)).search(vectors_df).count()
        == forest.search(vectors_df.limit(0)).count()
        == 0
    )


def test_sample_recall_with_production_settings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_dir, "embeddings")
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in find_neighbours_by_brute_force(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
    }
    neighbours = nearest_embeddings(spark, data_dir).collect()
    assert len(neighbours) == len(ground_truth) and sum(
        (row.query_id, row.vec_id) in ground_truth for row in neighbours
    ) >= 0.9 * len(ground_truth)
    for row in neighbours:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
