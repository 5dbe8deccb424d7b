"""Block-wise term score aggregation for query batches, without materializing a row per query-entry pair."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.functions.arrays import compute_dense_ranks, group_indices_by_value
from haulsight.operators.blocks import BlockPartitioning, match_whole_blocks
from haulsight.schemas import to_storage_schema
from haulsight.search.ranking import encode_rank_keys

POSTINGS_PER_BLOCK = 500_000
WEIGHTS_PER_BLOCK = 100_000
_MIN_POSTINGS_PER_BLOCK = 20_000


def best_in_blocks(
    postings: DataFrame,
    posting_count: int,
    weights: DataFrame,
    weight_count: int,
    key: Sequence[str],
    filters: Sequence[str],
    one_per_document: bool,
) -> DataFrame:
    """Return `(question, max_hits, key, score)` for each query's top-k per block, a superset of its global top-k.

    `postings` has `term`, the key, the `filters` and `saturation`; `weights` has `question`, `max_hits`, `term`,
    `idf` and a `wanted_` column per filter. Postings are hash-partitioned by entry, so a frequent term is spread
    evenly across blocks and is shuffled once rather than once per query.
    """

    def make_scorer(weight_block: pa.Table) -> partial:
        return partial(
            _score_block, weight_block, list(key), list(filters), one_per_document
        )

    num_query_blocks = max(1, math.ceil(weight_count / WEIGHTS_PER_BLOCK))
    columns = dict(
        [
            *weights.select("question", "max_hits").dtypes,
            *postings.select(*key).dtypes,
            ("score", "double"),
        ]
    )
    return match_whole_blocks(
        BlockPartitioning(
            postings,
            postings.columns,
            key,
            _get_num_entry_blocks(postings, posting_count),
        ),
        BlockPartitioning(weights, weights.columns, ["question"], num_query_blocks),
        make_scorer,
        StructType.fromDDL(to_storage_schema(columns)),
    )


def max_candidate_count(
    postings: DataFrame, posting_count: int, weights: DataFrame
) -> int:
    """Return an upper bound on the `best_in_blocks` row count. `weights` also needs `holders` (document frequency)."""
    max_candidates = F.max("max_hits").cast("bigint") * _get_num_entry_blocks(
        postings, posting_count
    )
    per_query = weights.groupBy("question").agg(
        F.least(max_candidates, F.sum("holders")).alias("candidates")
    )
    return per_query.agg(F.sum("candidates")).first()[0] or 0


def _get_num_entry_blocks(postings: DataFrame, posting_count: int) -> int:
    cores = postings.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(4 * cores, posting_count // _MIN_POSTINGS_PER_BLOCK)
    return max(1, blocks_for_parallelism, math.ceil(posting_count / POSTINGS_PER_BLOCK))


def _score_block(
    weights: pa.Table,
    key: list[str],
    filters: list[str],
    one_per_document: bool,
    postings: pa.Table,
) -> pa.Table:
    entry_ids, first_posting_indices = compute_dense_ranks(postings.select(key))
    entries = postings.take(first_posting_indices)
    _, group_starts = compute_dense_ranks(
        entries.select(key[:1] if one_per_document else key)
    )
    saturation = postings["saturation"].to_numpy()
    posting_lists = {
        term: (entry_ids[idx], saturation[idx])
        for term, idx in group_indices_by_value(postings["term"]).items()
    }
    terms = weights["term"].to_pylist()
    idfs = weights["idf"].to_numpy()

    query_indices = []
    hit_indices = []
    hit_scores = []
    for rows in group_indices_by_value(weights["question"]).values():
        scores = np.zeros(entries.num_rows)
        for row in rows:
            if terms[row] in posting_lists:
                matched_entry_ids, saturations = posting_lists[terms[row]]
                scores[matched_entry_ids] += idfs[row] * saturations
        for name in filters:
            if (filter_value := weights[f"wanted_{name}"][rows[0]]).is_valid:
                scores *= (
                    pc.equal(entries[name], filter_value).fill_null(False).to_numpy()
                )
        top_indices = _top_k_indices(
            scores, group_starts, weights["max_hits"][rows[0]].as_py()
        )
        query_indices.append(np.full(len(top_indices), rows[0]))
        hit_indices.append(top_indices)
        hit_scores.append(scores[top_indices])
    queries = weights.select(["question", "max_hits"]).take(
        np.concatenate(query_indices)
    )
    keys = entries.select(key).take(np.concatenate(hit_indices))
    return pa.table(
        [*queries.columns, *keys.columns, np.concatenate(hit_scores)],
        [*queries.column_names, *key, "score"],
    )


def _top_k_indices(
    scores: np.ndarray, group_starts: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the top `limit` positive scores, at most one per group delimited by `group_starts`."""
    match_indices = np.flatnonzero(scores)
    rank_keys = encode_rank_keys(scores[match_indices])
    if len(match_indices) and len(group_starts) < len(scores):
        group_ids = np.searchsorted(group_starts, match_indices, side="right")
        rank_keys = np.maximum.reduceat(
            rank_keys, np.flatnonzero(np.diff(group_ids, prepend=-1))
        )
    top_keys = (
        np.partition(rank_keys, -limit)[-limit:]
        if len(rank_keys) > limit
        else rank_keys
    )
    return match_indices[-top_keys % max(len(match_indices), 1)]
