"""Predefined queries. Each applies one corpus operator, with production settings, to a full table of a dataset."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.chat import build_chat_examples
from haulsight.llm.decontamination import (
    compute_contamination,
    build_index_for_benchmark,
)
from haulsight.llm.html_extraction import extract_main_text
from haulsight.llm.mixing import mix_sources
from haulsight.llm.near_duplicates import find_duplicate_clusters
from haulsight.llm.neighbours import VantageForest
from haulsight.llm.quality import QualityModel, fit_quality
from haulsight.llm.rows import clean_text
from haulsight.llm.token_counts import PieceVocabulary, count_tokens
from haulsight.llm.toxicity import ToxicityModel, fit_toxicity
from haulsight.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from haulsight.operators.sizing import repartition_small_scan

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the third of documents whose toxicity labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the dataset's labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(
        repartition_small_scan(read_table(spark, data_dir, "documents")), labels
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model. The documents have no URL, so `source` is used as the host and `lang` as the path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality(
        repartition_small_scan(docs), labels, host=F.col("source"), path=F.col("lang")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = train_toxicity_model(spark, data_dir).classify(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a hash of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_list = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return compute_contamination(
        build_index_for_benchmark(repartition_small_scan(docs), benchmark), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0),
runs AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + width)) AS place FROM runs JOIN windows USING (phrase, width))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and the path of the element it was extracted from."""
    return extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    ).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "content_path",
        "by_consensus",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix with a flatter source distribution, returning one row per draw."""
    return mix_sources(repartition_small_scan(read_table(spark, data_dir, "documents")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth vector, excluding itself, scored by Euclidean distance."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = VantageForest.build(vectors).search(
        vectors.where(F.col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to the host reputation propagated from those rules."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return build_chat_examples(read_table(spark, data_dir, "conversations"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the copy to keep."""
    return find_duplicate_clusters(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    vocabulary = PieceVocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(
        repartition_small_scan(read_table(spark, data_dir, "documents")), vocabulary
    ).select(
        "doc_id",
        F.octet_length(clean_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, with the underlying text score and priors."""
    scored = train_quality_model(spark, data_dir).classify(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )
    return scored.select(
        "doc_id", "quality", "keep", "text_score", "host_prior", "path_prior"
    )
