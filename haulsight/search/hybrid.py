"""Hybrid lexical and vector search using reciprocal rank fusion (RRF)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.models.text_vectors import encode
from haulsight.search.index import LEARNED, SearchIndex
from haulsight.search.lexical import search
from haulsight.search.ranking import keep_best, with_hit_limit
from haulsight.search.semantic import nearest
from haulsight.search.vector_index import VectorIndex
from haulsight.session import materialize

RRF_RANK_CONSTANT = 60


def hybrid_search(
    index: SearchIndex,
    queries: DataFrame,
    filters: Sequence[str] = (),
    depth: int = 100,
    approximate: VectorIndex | None = None,
) -> DataFrame:
    """Combine each query's top `depth` lexical and vector hits with reciprocal rank fusion (Cormack et al., 2009).

    A hit scores `1 / (60 + rank)` for each ranking it appears in, so a query with no indexed terms, or no valid
    `embedding`, uses only the other ranking. If the index has learned vectors, query embeddings are computed from the
    query text. `filters` apply to both rankings, as in `search`. Unfiltered queries can get their vector hits from an
    `approximate` index of the same entries instead of an exact cosine similarity search.
    """
    if approximate and filters:
        raise ValueError("an approximate vector index cannot apply filters")
    key = index.layout.key
    prepared_queries = with_hit_limit(queries)
    if index.layout.vectors == LEARNED:
        prepared_queries = materialize(
            prepared_queries.withColumn(
                "embedding", encode(index.snapshot, "query_text")
            )
        )
    retrieval_queries = prepared_queries.withColumn("max_hits", F.lit(depth))
    vector_hits = (
        approximate.search(retrieval_queries)
        if approximate
        else _exact_vector_search(index, retrieval_queries, filters)
    )
    lexical_ranks = search(index, retrieval_queries, filters).select(
        "query_id", *key, F.col("hit_rank").alias("lexical_rank")
    )
    vector_ranks = vector_hits.select(
        "query_id", *key, F.col("hit_rank").alias("vector_rank")
    )
    fused = (
        lexical_ranks.unionByName(vector_ranks, allowMissingColumns=True)
        .groupBy("query_id", *key)
        .agg(
            F.min("lexical_rank").alias("lexical_rank"),
            F.min("vector_rank").alias("vector_rank"),
            F.sum(
                1 / (RRF_RANK_CONSTANT + F.coalesce("lexical_rank", "vector_rank"))
            ).alias("score"),
        )
        .join(prepared_queries.select("query_id", "max_hits"), "query_id")
    )
    hits = keep_best(fused, "query_id", "score", key, 2 * depth)
    return hits.select(
        "query_id", "hit_rank", *key, "lexical_rank", "vector_rank", "score"
    )


def _exact_vector_search(
    index: SearchIndex, queries: DataFrame, filters: Sequence[str]
) -> DataFrame:
    return nearest(
        index.with_attributes(index.vectors, filters),
        queries,
        index.layout.key,
        filters=filters,
    )
