"""Hit ordering and top-k selection, independent of the scoring method."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.operators.sizing import in_shares
from haulsight.operators.windows import (
    first_per_group,
    get_group_limit_threshold,
    top_per_group,
)
from haulsight.session import materialize

DEFAULT_HITS = 3
SCORE_PLACES = 6
CANDIDATES_PER_TASK = 500_000


def with_hit_limit(queries: DataFrame) -> DataFrame:
    """Fill null `max_hits` with the default and drop queries whose limit is not positive."""
    return queries.fillna({"max_hits": DEFAULT_HITS}).where(F.col("max_hits") > 0)


def ranking_order(score: str, key: Sequence[str]) -> list[Column | str]:
    """Order by rounded score descending, then by key, so that floating-point summation order never breaks a tie."""
    return [F.floor(F.col(score) * 10**SCORE_PLACES + 0.5).desc(), *key]


def encode_rank_keys(scores: np.ndarray) -> np.ndarray:
    """Encode each row of scores as distinct integers whose descending order matches `ranking_order`.

    Each row must be in key order. For a row of n scores, `-rank_key % n` recovers the position.
    """
    num_scores = scores.shape[-1]
    return np.floor(scores * 10**SCORE_PLACES + 0.5).astype(
        np.int64
    ) * num_scores - np.arange(num_scores)


def get_max_hit_limit(queries: DataFrame) -> int:
    return queries.agg(F.max("max_hits")).first()[0] or 1


def keep_best(
    scored_df: DataFrame,
    query: str,
    score: str,
    key: Sequence[str],
    max_hit_limit: int,
    one_per_document: bool = False,
    candidate_count: int = 0,
) -> DataFrame:
    """Return each query's top `max_hits` rows with their `hit_rank`. No `max_hits` may exceed `max_hit_limit`.

    Spark applies a window group limit before the shuffle only up to a threshold. Queries with a larger limit are
    ranked separately, so that one of them does not force a full sort for all the others.

    The group limit does not reduce rows that are already the top-k of their blocks. Pass their approximate number as
    `candidate_count` to scale the partition count and keep task size bounded.
    """
    threshold = max(get_group_limit_threshold(scored_df), 1)
    repartition_by_query = partial(
        in_shares,
        group=query,
        row_count=candidate_count,
        rows_per_task=CANDIDATES_PER_TASK,
    )
    if max_hit_limit <= threshold:
        scored_df = repartition_by_query(scored_df)
    if one_per_document:
        scored_df = first_per_group(
            scored_df, [query, key[0]], ranking_order(score, key)
        )
    rank = partial(
        top_per_group, groups=[query], order=ranking_order(score, key), name="hit_rank"
    )
    if max_hit_limit <= threshold:
        ranked_df = rank(scored_df, limit=max_hit_limit)
    else:
        scored_df = materialize(scored_df)
        exceeds_threshold = F.col("max_hits") > threshold
        ranked_df = rank(
            repartition_by_query(scored_df.where(~exceeds_threshold)), limit=threshold
        )
        ranked_df = ranked_df.unionByName(
            rank(scored_df.where(exceeds_threshold), limit=max_hit_limit)
        )
    return ranked_df.where(F.col("hit_rank") <= F.col("max_hits"))
