"""Cross-check warranty claims against the service guides for their truck model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.documents.labels import SERVICE_GUIDE
from haulsight.functions.money import sum_money
from haulsight.functions.text import parse_part_names, terms
from haulsight.operators.joins import skew_join
from haulsight.operators.sizing import repartition_small_scan
from haulsight.operators.substrings import find_phrases
from haulsight.search.index import CHUNK_LAYOUT, SearchIndex
from haulsight.search.lexical import search
from haulsight.search.ranking import DEFAULT_HITS
from haulsight.session import materialize
from haulsight.warranty.records import (
    filter_claims,
    filter_not_null,
    join_vehicle_model,
)

_CHUNK_KEY_COLUMNS = list(CHUNK_LAYOUT.key)


def aggregate_claimed_faults(service: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate claim count and amount by truck model and fault code."""
    return materialize(
        join_vehicle_model(filter_claims(service, "fault_code"), vehicles)
        .groupBy("model", "fault_code")
        .agg(
            F.count("*").alias("claim_count"),
            sum_money("service_amount").alias("claim_amount"),
        )
    )


def search_guide_passages(
    index: SearchIndex, faults: DataFrame, limit: int = DEFAULT_HITS
) -> DataFrame:
    """Search the model's guides for the top diagnostic passages for each row of `aggregate_claimed_faults`."""
    queries = faults.select(
        F.struct("model", "fault_code", "claim_count").alias("query_id"),
        F.concat("fault_code", F.lit(" diagnostic procedure")).alias("query_text"),
        F.lit(limit).alias("max_hits"),
        F.lit(SERVICE_GUIDE).alias("document_type"),
        F.col("model").alias("model_number"),
    )
    hits = search(index, queries, filters=("document_type", "model_number"))
    return hits.select(
        "query_id.model",
        "query_id.fault_code",
        "hit_rank",
        "query_id.claim_count",
        *_CHUNK_KEY_COLUMNS,
        "score",
    )


def compute_guide_coverage(chunks: DataFrame, faults: DataFrame) -> DataFrame:
    """Count the model's chunks and guides that mention the fault code for each row of `aggregate_claimed_faults`."""
    mention_counts = (
        find_fault_code_mentions(chunks, faults)
        .groupBy("model", "fault_code")
        .agg(
            F.count("*").alias("chunk_count"),
            F.count_distinct("relative_path").alias("guide_count"),
        )
    )
    return faults.join(mention_counts, ["model", "fault_code"], "left").fillna(
        0, ["chunk_count", "guide_count"]
    )


def find_unsupported_parts(
    service: DataFrame, vehicles: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Find billed parts where the model's guides cover the fault but no passage on that fault mentions the part."""
    billed_parts = materialize(
        join_vehicle_model(
            filter_claims(service, "fault_code", "parts_replaced"), vehicles
        )
        .withColumn("part_name", F.explode(parse_part_names("parts_replaced")))
        .groupBy("service_dealer_id", "model", "fault_code", "part_name")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("chassis_number").alias("vehicle_count"),
        )
    )
    unsupported_parts = (
        check_part_support(chunks, billed_parts)
        .where(~F.col("is_supported"))
        .drop("passage")
    )
    return skew_join(
        billed_parts,
        unsupported_parts,
        ["model", "fault_code", "part_name"],
        "left_semi",
    ).select(*billed_parts.columns)


def find_fault_code_mentions(chunks: DataFrame, faults: DataFrame) -> DataFrame:
    """Match each `(model, fault_code)` in `faults` to the model's guide chunks containing the code as a whole term."""
    code_terms = faults.select(
        "model", "fault_code", F.lower("fault_code").alias("term")
    ).distinct()
    chunk_terms = select_guide_chunks(chunks).select(
        "model",
        *_CHUNK_KEY_COLUMNS,
        F.explode(F.array_distinct(terms("chunk_text"))).alias("term"),
    )
    return skew_join(chunk_terms, code_terms, ["model", "term"]).drop("term")


def check_part_support(chunks: DataFrame, billed_parts: DataFrame) -> DataFrame:
    """Check each distinct `(model, fault_code, part_name)` in `billed_parts` against the model's guides.

    Faults that the guides do not cover are dropped. `is_supported` is true if a passage on the fault mentions the
    part. `passage` is the first such passage, falling back to the first passage on the fault.
    """
    fault_keys = ["model", "fault_code"]
    distinct_parts = materialize(
        billed_parts.select(*fault_keys, "part_name").distinct()
    )
    fault_mentions = materialize(find_fault_code_mentions(chunks, distinct_parts))
    first_passage = F.min(F.struct(*_CHUNK_KEY_COLUMNS))
    covered_faults = fault_mentions.groupBy(*fault_keys).agg(
        first_passage.alias("on_fault")
    )
    chunk_texts = select_guide_chunks(chunks).select(
        *_CHUNK_KEY_COLUMNS, F.lower("chunk_text").alias("text")
    )
    part_mentions = find_phrases(chunk_texts, "text", distinct_parts, "part_name")
    supported_parts = (
        fault_mentions.join(part_mentions, _CHUNK_KEY_COLUMNS)
        .groupBy(*fault_keys, "part_name")
        .agg(first_passage.alias("on_part"))
    )
    return (
        distinct_parts.join(covered_faults, fault_keys)
        .join(supported_parts, [*fault_keys, "part_name"], "left")
        .select(
            *distinct_parts.columns,
            F.col("on_part").isNotNull().alias("is_supported"),
            F.coalesce("on_part", "on_fault").alias("passage"),
        )
    )


def select_guide_chunks(chunks: DataFrame) -> DataFrame:
    """Return `(model, relative_path, chunk_index, chunk_text)` for service guides that have a truck model."""
    guides = filter_not_null(chunks, "model_number").where(
        F.col("document_type") == SERVICE_GUIDE
    )
    return repartition_small_scan(
        guides.select(
            F.col("model_number").alias("model"), *_CHUNK_KEY_COLUMNS, "chunk_text"
        )
    )
