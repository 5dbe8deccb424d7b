"""Semantic search: exact nearest-neighbour ranking by cosine similarity of `embedding` vectors."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.functions.arrays import group_indices_by_value
from haulsight.functions.vectors import (
    DIMENSIONS,
    iter_dot_products,
    is_valid_vector,
    to_matrix,
    normalise_rows,
)
from haulsight.operators.blocks import BlockPartitioning, match_in_blocks, match_on_grid
from haulsight.schemas import to_storage_schema
from haulsight.search.ranking import (
    CANDIDATES_PER_TASK,
    keep_best,
    encode_rank_keys,
    with_hit_limit,
)

VECTORS_PER_BLOCK = 20_000

# A task that scans vectors without repartitioning has to sort every query's top-k from each batch. If the queries
# request more than this many hits in total, each task gets a single block of vectors instead.
MAX_HITS_IN_PLACE = 25_000


def nearest(
    entries: DataFrame,
    queries: DataFrame,
    key: Sequence[str],
    dimensions: int = DIMENSIONS,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Return exact nearest entries for each `(query_id, embedding, max_hits)` as `(query_id, hit_rank, key, cosine)`.

    Entries and queries without a valid vector are ignored. `filters` names columns present in both: an entry must
    equal each of the query's non-null filter values. Compute cost is O(entries * queries), but tasks emit only each
    block's top-k rows. For a corpus too large for brute-force search, use a `VectorIndex`.
    """
    has_valid_vector = is_valid_vector("embedding", dimensions)
    probes = (
        with_hit_limit(queries)
        .where(has_valid_vector)
        .select("query_id", "max_hits", "embedding", *filters)
    )
    vectors = entries.where(has_valid_vector).select(
        *dict.fromkeys([*key, *filters]), "embedding"
    )
    return nearest_in_cells(vectors, probes, key, None, filters)


def nearest_in_cells(
    vectors: DataFrame,
    probes: DataFrame,
    key: Sequence[str],
    cell: str | None,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Return each query's nearest vectors. If `cell` names a column, search only the cells that the query probes."""
    probes = probes.withColumn("demand", F.to_json(F.struct("max_hits", *filters)))

    def group_by_cell(block: pa.Table) -> dict:
        return (
            group_indices_by_value(block[cell])
            if cell
            else {None: np.arange(block.num_rows)}
        )

    def build_matcher(probe_block: pa.Table) -> Callable[[pa.Table], pa.Table]:
        unit_probes = normalise_rows(to_matrix(probe_block["embedding"]))
        probes_by_cell = group_by_cell(probe_block)
        limits = probe_block["max_hits"].to_numpy()
        param_group_ids = pc.dictionary_encode(
            probe_block["demand"].combine_chunks()
        ).indices.to_numpy()

        def apply_filters(
            block: pa.Table, vector_indices: np.ndarray, probe_index: int
        ) -> np.ndarray:
            for name in filters:
                if (filter_value := probe_block[name][probe_index]).is_valid:
                    vector_indices = vector_indices[
                        pc.equal(block[name], filter_value)
                        .fill_null(False)
                        .to_numpy()[vector_indices]
                    ]
            return vector_indices

        def match_block(block: pa.Table) -> pa.Table:
            block = block.sort_by([(name, "ascending") for name in key])
            unit_vectors = normalise_rows(to_matrix(block["embedding"]))
            vectors_by_cell = group_by_cell(block)
            index_pairs = [np.empty((2, 0), np.int64)]
            for cell_id in vectors_by_cell.keys() & probes_by_cell.keys():
                cell_probes = probes_by_cell[cell_id]
                for group_id in np.unique(param_group_ids[cell_probes]):
                    group_probes = cell_probes[param_group_ids[cell_probes] == group_id]
                    if len(
                        vector_indices := apply_filters(
                            block, vectors_by_cell[cell_id], group_probes[0]
                        )
                    ):
                        top_k = _top_k_by_cosine(
                            unit_probes[group_probes],
                            unit_vectors[vector_indices],
                            limits[group_probes[0]],
                        )
                        index_pairs.append(
                            [
                                np.repeat(group_probes, top_k.shape[1]),
                                vector_indices[top_k].ravel(),
                            ]
                        )
            probe_indices, hit_indices = np.hstack(index_pairs)
            queries = probe_block.select(["query_id", "max_hits"]).take(probe_indices)
            hit_keys = block.select(list(key)).take(hit_indices)
            cosines = np.einsum(
                "ij,ij->i", unit_probes[probe_indices], unit_vectors[hit_indices]
            )
            return pa.table(
                [*queries.columns, *hit_keys.columns, cosines], list(output_types)
            )

        return match_block

    output_types = dict(
        [
            *probes.select("query_id", "max_hits").dtypes,
            *vectors.select(*key).dtypes,
            ("cosine", "double"),
        ]
    )
    schema = StructType.fromDDL(to_storage_schema(output_types))
    workload = _compute_workload_stats(probes)
    if cell or workload.hits <= MAX_HITS_IN_PLACE:
        candidates = match_in_blocks(vectors, probes, build_matcher, schema, cell)
        candidate_count = 0
    else:
        vector_blocks, probe_blocks = _plan_block_grid(vectors, probes, key, workload)
        candidates = match_on_grid(vector_blocks, probe_blocks, build_matcher, schema)
        candidate_count = vector_blocks.count * workload.hits
    hits = keep_best(
        candidates,
        "query_id",
        "cosine",
        key,
        max(workload.depth, 1),
        candidate_count=candidate_count,
    )
    return hits.select("query_id", "hit_rank", *key, "cosine")


def _compute_workload_stats(probes: DataFrame) -> Row:
    """Return the largest hit limit, the probe count and the maximum number of hits one vector block can produce."""
    hits_per_block = F.sum(F.least("max_hits", F.lit(VECTORS_PER_BLOCK))).alias("hits")
    return (
        probes.agg(
            F.max("max_hits").alias("depth"),
            F.count("*").alias("probes"),
            hits_per_block,
        )
        .fillna(0)
        .first()
    )


def _plan_block_grid(
    vectors: DataFrame, probes: DataFrame, key: Sequence[str], workload: Row
) -> tuple[BlockPartitioning, BlockPartitioning]:
    """Choose block counts that use all cores and keep each vector/probe block pair within `CANDIDATES_PER_TASK`."""
    num_vector_blocks = max(1, math.ceil(vectors.count() / VECTORS_PER_BLOCK))
    min_probe_blocks = (
        vectors.sparkSession.sparkContext.defaultParallelism / num_vector_blocks
    )
    num_probe_blocks = math.ceil(
        max(
            min_probe_blocks,
            workload.probes / VECTORS_PER_BLOCK,
            workload.hits / CANDIDATES_PER_TASK,
        )
    )
    return (
        BlockPartitioning(vectors, vectors.columns, key, num_vector_blocks),
        BlockPartitioning(probes, probes.columns, ["query_id"], num_probe_blocks),
    )


def _top_k_by_cosine(
    query_vectors: np.ndarray, candidate_vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of each query's top `limit` candidates by rounded cosine, breaking ties by index."""
    k = min(limit, len(candidate_vectors))
    top_k_keys = [
        -np.partition(encode_rank_keys(cosines), -k)[:, -k:]
        for cosines in iter_dot_products(query_vectors, candidate_vectors)
    ]
    return np.vstack(top_k_keys) % len(candidate_vectors)
