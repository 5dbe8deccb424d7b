"""Document-level search results, enriched with the chunks adjacent to each hit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.text import extract_distinct_terms
from haulsight.operators.joins import Lookup, enrich, skew_join
from haulsight.search.index import ENTRIES, SearchIndex
from haulsight.search.lexical import search
from haulsight.session import materialize


def search_documents_with_context(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return each query's top documents, each with its best chunk, the adjacent chunks and a matching chunk count.

    The index key must be a (document, chunk position) pair. Context is computed only for the top documents, and
    only once for duplicate queries.
    """
    query_terms = queries.select(
        "query_id", extract_distinct_terms("query_text").alias("terms")
    )
    top_hits = search(index, queries, one_per_document=True)
    hits = materialize(top_hits.join(query_terms, "query_id"))
    enriched = enrich(
        hits,
        [_build_match_count_lookup(index, hits), _build_neighbour_lookup(index, hits)],
    )
    return enriched.select(
        *top_hits.columns, "matching_chunks", "previous_text", "next_text"
    )


def _build_match_count_lookup(index: SearchIndex, hits: DataFrame) -> Lookup:
    """Count matching chunks from the text of the top documents, since postings cannot be looked up by document."""
    doc_col, position_col = index.layout.key
    query_terms = (
        hits.select(doc_col, "terms").distinct().withColumn("term", F.explode("terms"))
    )
    chunks = index.snapshot.lookup(ENTRIES, hits.select(doc_col))
    chunk_terms = chunks.select(
        doc_col,
        position_col,
        F.explode(extract_distinct_terms(index.layout.text)).alias("term"),
    )
    matches = skew_join(chunk_terms, query_terms, [doc_col, "term"])
    counts = matches.groupBy(doc_col, "terms").agg(
        F.count_distinct(position_col).alias("matching_chunks")
    )
    return counts, [doc_col, "terms"]


def _build_neighbour_lookup(index: SearchIndex, hits: DataFrame) -> Lookup:
    doc_col, position_col = index.layout.key
    text = F.col(index.layout.text)
    step = F.col("step")
    neighbour_keys = (
        hits.select(
            doc_col,
            F.col(position_col).alias("centre"),
            F.explode(F.lit([-1, 1])).alias("step"),
        )
        .distinct()
        .withColumn(position_col, F.try_add("centre", step))
    )
    neighbours = (
        index.describe(neighbour_keys, [index.layout.text])
        .groupBy(doc_col, F.col("centre").alias(position_col))
        .agg(
            F.max(F.when(step < 0, text)).alias("previous_text"),
            F.max(F.when(step > 0, text)).alias("next_text"),
        )
    )
    return neighbours, [doc_col, position_col]
