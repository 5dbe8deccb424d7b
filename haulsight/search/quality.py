"""Search service metrics: retrieval quality, corpus coverage gaps and freshness."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.documents.chunking import explode_chunks
from haulsight.functions.json_values import json_string, with_json_fields
from haulsight.functions.text import extract_distinct_terms, terms
from haulsight.operators.joins import skew_join
from haulsight.operators.quantiles import group_percentile
from haulsight.operators.sizing import repartition_small_scan
from haulsight.operators.substrings import find_phrases
from haulsight.operators.windows import with_preceding_min
from haulsight.search.index import CHUNK_LAYOUT, IndexLayout, build_index
from haulsight.search.lexical import search
from haulsight.search.ranking import DEFAULT_HITS
from haulsight.session import materialize
from haulsight.sources.store import Store

# Maximum acceptable lag between an index and its source.
TARGET_LAG = timedelta(hours=1)


def evaluate_passage_recall(
    store: Store, documents: DataFrame, passages: DataFrame, limit: int = DEFAULT_HITS
) -> DataFrame:
    """Index `documents(doc_id, text)`, search for each of `passages(item_id, text)`, and report whether a retrieved
    document contains the passage.
    """
    texts = repartition_small_scan(documents.select("doc_id", "text"))
    queries = passages.select(
        F.col("item_id").alias("query_id"), F.col("text").alias("query_text")
    )
    index = build_index(
        store,
        explode_chunks(texts, "text"),
        IndexLayout(("doc_id", "chunk_index"), "chunk_text"),
        queries,
    )
    hits = materialize(
        search(index, queries.withColumn("max_hits", F.lit(limit))).join(
            queries, "query_id"
        )
    )
    hit_documents = hits.select("doc_id").distinct().withColumn("is_hit", F.lit(True))
    # Count the documents containing each passage in one scan. Hits keep their doc_id; the rest are grouped under null.
    match_counts = materialize(
        find_phrases(texts, "text", queries, "query_text")
        .join(hit_documents, "doc_id", "left")
        .groupBy("query_text", F.when(F.col("is_hit"), F.col("doc_id")).alias("doc_id"))
        .count()
    )
    query_results = (
        skew_join(
            hits.where(F.col("doc_id").isNotNull()),
            match_counts,
            ["query_text", "doc_id"],
            "left",
        )
        .groupBy("query_id")
        .agg(
            F.min_by("doc_id", "hit_rank").alias("top_doc_id"),
            F.min(F.when(F.col("count").isNotNull(), F.col("hit_rank"))).alias(
                "first_relevant_rank"
            ),
        )
    )
    relevant_doc_counts = match_counts.groupBy("query_text").agg(
        F.sum("count").alias("count")
    )
    return (
        skew_join(queries, relevant_doc_counts, ["query_text"], "left")
        .join(query_results, "query_id", "left")
        .select(
            F.col("query_id").alias("item_id"),
            F.coalesce("count", F.lit(0)).alias("containing_documents"),
            "top_doc_id",
            "first_relevant_rank",
        )
    )


def find_unknown_terms(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the query terms that appear in no chunk, with their request counts and first and last request dates.

    `unanswered_count` counts the requests in which every term was out of vocabulary.
    """
    distinct_requests = requests.select(
        "request_id", "requested_at", "request_json"
    ).distinct()
    request_date = F.col("requested_at").cast("date")
    query_stats = materialize(
        with_json_fields(distinct_requests, "request_json", ["query"], "request")
        .groupBy(
            extract_distinct_terms(json_string(F.col("request.query"))).alias("terms")
        )
        .agg(
            F.min("request_id").alias("question"),
            F.count("*").alias("requests"),
            F.min(request_date).alias("first_day"),
            F.max(request_date).alias("last_day"),
        )
    )
    query_terms = query_stats.select(
        "*", F.size("terms").alias("term_count"), F.explode("terms").alias("term")
    ).drop("terms")
    vocabulary = (
        repartition_small_scan(chunks.select("chunk_text"))
        .select(F.explode(terms("chunk_text")).alias("term"))
        .distinct()
    )
    all_terms_unknown = F.count("*").over(Window.partitionBy("question")) == F.col(
        "term_count"
    )
    return (
        skew_join(query_terms, vocabulary, ["term"], "left_anti")
        .withColumn(
            "unanswered", F.when(all_terms_unknown, F.col("requests")).otherwise(0)
        )
        .groupBy("term")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("unanswered").alias("unanswered_count"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def compute_feed_lag(
    changes: DataFrame, target_lag: timedelta = TARGET_LAG
) -> DataFrame:
    """Compute daily change feed lag, and count the changes that arrived after a newer change to the same chunk."""
    key = CHUNK_LAYOUT.key
    distinct_changes = changes.select(
        "change_seq", "changed_at", "received_at", *key
    ).distinct()
    lags = materialize(
        with_preceding_min(
            distinct_changes,
            key,
            [F.desc("change_seq")],
            F.col("received_at"),
            "newer_received_at",
        ).select(
            F.col("changed_at").cast("date").alias("change_day"),
            F.floor((F.col("received_at") - F.col("changed_at")).cast("decimal(24,6)"))
            .cast("bigint")
            .alias("lag"),
            (F.col("newer_received_at") < F.col("received_at")).alias("was_overtaken"),
        )
    )
    daily_stats = lags.groupBy("change_day").agg(
        F.count("*").alias("change_count"),
        F.count_if(F.col("lag") > target_lag.total_seconds()).alias("over_target"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if("was_overtaken").alias("overtaken"),
    )
    return daily_stats.join(
        group_percentile(lags, ["change_day"], "lag", 95, "p95_lag_seconds"),
        "change_day",
    ).select(
        "change_day",
        "change_count",
        "over_target",
        "max_lag_seconds",
        "p95_lag_seconds",
        "overtaken",
    )
