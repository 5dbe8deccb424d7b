"""Lexical search: BM25 ranking (Robertson and Zaragoza, 2009) for a batch of queries."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulsight.functions.text import extract_distinct_terms
from haulsight.operators.joins import MAX_PUSHED_VALUES, is_in_values, skew_join
from haulsight.operators.sizing import is_broadcastable
from haulsight.search.block_scoring import best_in_blocks, max_candidate_count
from haulsight.search.index import POSTINGS, POSTINGS_PER_TASK, SearchIndex
from haulsight.search.ranking import ranking_order, keep_best, with_hit_limit
from haulsight.session import FILES_PER_TASK, materialize

K1, B = 1.2, 0.75

MAX_REPEATED_MATCHES = 500_000


def search(
    index: SearchIndex,
    queries: DataFrame,
    filters: Sequence[str] = (),
    one_per_document: bool = False,
    max_repeated_matches: int = MAX_REPEATED_MATCHES,
) -> DataFrame:
    """Return the top entries for each `(query_id, query_text, max_hits)` as `(query_id, hit_rank, key, score)`.

    An entry matches if it contains any query term. `filters` names attributes that are also columns of `queries`:
    an entry must equal each non-null filter value, though BM25 statistics always cover the whole index. With
    `one_per_document`, only the top entry per document (first key column) can be a hit.

    Queries with the same terms and filters are deduplicated by a hash (`question`), scored once, and joined to the
    postings on term. When many queries share frequent terms, that join approaches a cross join, so once its fan-out
    adds more than `max_repeated_matches` rows, the same scores are computed block by block instead.
    """
    key = index.layout.key
    tokenised_queries = with_hit_limit(queries).select(
        "query_id",
        "max_hits",
        extract_distinct_terms("query_text").alias("terms"),
        *filters,
    )
    tokenised_queries = materialize(
        tokenised_queries.withColumn(
            "question", F.md5(F.to_json(F.struct("terms", *filters)))
        )
    )
    query_terms = (
        tokenised_queries.select("*", F.explode("terms").alias("term"))
        .groupBy(
            "question",
            "term",
            *(F.col(name).alias(f"wanted_{name}") for name in filters),
        )
        .agg(F.max("max_hits").alias("max_hits"))
    )
    postings = _materialize_matched_postings(
        index, _with_tf_saturation(index, index.postings_of(query_terms), filters)
    )
    weights = materialize(
        skew_join(query_terms, _compute_idf(index, postings), ["term"])
    )
    postings = index.with_attributes(postings, filters).where(
        _build_attribute_prefilter(weights, filters)
    )

    workload = _compute_workload_stats(weights)
    if workload.matches - workload.postings <= max_repeated_matches:
        scores = _score_by_join(postings, weights, key, filters)
        candidate_count = 0
    else:
        scores = best_in_blocks(
            postings,
            workload.postings,
            weights,
            workload.weights,
            key,
            filters,
            one_per_document,
        )
        candidate_count = max_candidate_count(postings, workload.postings, weights)
    max_hit_limit = max(workload.depth, 1)
    top_hits = keep_best(
        scores,
        "question",
        "score",
        key,
        max_hit_limit,
        one_per_document,
        candidate_count,
    ).drop("max_hits")
    query_mapping = tokenised_queries.select("query_id", "max_hits", "question")
    hits = skew_join(query_mapping, materialize(top_hits), ["question"]).where(
        F.col("hit_rank") <= F.col("max_hits")
    )
    return hits.select("query_id", "hit_rank", *key, "score")


def search_single_query(
    index: SearchIndex, question: str, limit: int, where: Mapping[str, object]
) -> DataFrame:
    """Return `(hit_rank, key, score)` for a single query, keeping only hits with the attribute values in `where`.

    Unlike in `search`, terms and filters are literals pushed down to the scan, and no intermediate table is needed.
    """
    key = index.layout.key
    query_df = index.spark.createDataFrame(
        pa.table({"text": pa.array([question], pa.string())})
    )
    query_df = query_df.select(extract_distinct_terms("text").alias("terms"))
    pruned_scan = index.snapshot.read(
        POSTINGS, near=query_df.select(F.explode("terms").alias("term"))
    )
    postings = _with_tf_saturation(
        index,
        pruned_scan.where(is_in_values(pruned_scan, "term", query_df.first().terms)),
        list(where),
    )
    # Safe to broadcast: at most one row per query term.
    term_idf = F.broadcast(_compute_idf(index, postings))
    matches = index.with_attributes(postings, list(where)).join(term_idf, "term")
    for name, value in where.items():
        matches = matches.where(F.col(name) == value)
    scores = matches.groupBy(*key).agg(
        F.sum(F.col("idf") * F.col("saturation")).alias("score")
    )
    top_hits = (
        scores.orderBy(*ranking_order("score", key)).limit(max(limit, 0)).toArrow()
    )
    return index.spark.createDataFrame(
        top_hits.add_column(
            0, "hit_rank", pa.array(range(1, len(top_hits) + 1), pa.int32())
        )
    )


def _with_tf_saturation(
    index: SearchIndex, postings: DataFrame, filters: Sequence[str]
) -> DataFrame:
    facets = (name for name in index.layout.facets if name in filters)
    return postings.select(
        "term", *index.layout.key, *facets, _tf_saturation(index).alias("saturation")
    )


def _materialize_matched_postings(index: SearchIndex, postings: DataFrame) -> DataFrame:
    """Materialize matched postings where needed, so that IDF and scoring share a single lookup on a large index."""
    if index.snapshot.expects_lookup(POSTINGS):
        return postings
    if index.term_count > POSTINGS_PER_TASK:
        return materialize(postings, rows_per_file=POSTINGS_PER_TASK // FILES_PER_TASK)
    return postings if is_broadcastable(postings) else materialize(postings)


def _build_attribute_prefilter(weights: DataFrame, filters: Sequence[str]) -> Column:
    """Build a predicate that filters out, before any shuffle, attribute values that no query accepts."""
    predicate = F.lit(True)
    for name in filters:
        values = [
            row[0]
            for row in weights.select(f"wanted_{name}")
            .distinct()
            .take(MAX_PUSHED_VALUES + 1)
        ]
        if None not in values and len(values) <= MAX_PUSHED_VALUES:
            predicate &= F.col(name).isin(values)
    return predicate


def _tf_saturation(index: SearchIndex) -> Column:
    mean_length = max(index.term_count, 1) / max(index.entry_count, 1)
    frequency = F.col("frequency")
    return (
        frequency
        * (K1 + 1)
        / (frequency + K1 * (1 - B + B * F.col("entry_length") / mean_length))
    )


def _compute_idf(index: SearchIndex, postings: DataFrame) -> DataFrame:
    """Compute each term's document frequency (`holders`) and `idf` at search time, so they never go stale."""
    doc_freq = F.count("*")
    idf = F.log(1 + (index.entry_count - doc_freq + 0.5) / (doc_freq + 0.5))
    return postings.groupBy("term").agg(doc_freq.alias("holders"), idf.alias("idf"))


def _compute_workload_stats(weights: DataFrame) -> Row:
    """Return the largest hit limit and the row counts of the query terms, their postings and the join of the two."""
    per_term = weights.groupBy("term", "holders").agg(
        F.max("max_hits").alias("depth"), F.count("*").alias("askers")
    )
    totals = per_term.selectExpr(
        "max(depth) AS depth",
        "sum(askers) AS weights",
        "sum(holders) AS postings",
        "sum(holders * askers) AS matches",
    )
    return totals.fillna(0).first()


def _score_by_join(
    postings: DataFrame, weights: DataFrame, key: Sequence[str], filters: Sequence[str]
) -> DataFrame:
    matches = skew_join(postings, weights, ["term"])
    for name in filters:
        matches = matches.where(
            F.col(f"wanted_{name}").isNull() | (F.col(f"wanted_{name}") == F.col(name))
        )
    return matches.groupBy("question", "max_hits", *key).agg(
        F.sum(F.col("idf") * F.col("saturation")).alias("score")
    )
