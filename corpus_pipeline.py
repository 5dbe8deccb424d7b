"""Build a training mix from raw documents: filter by quality and toxicity, deduplicate, decontaminate, then resample.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory containing the labelled documents and
the benchmark. The four filters return a subset of their input rows with all columns unchanged. Null text is treated as
empty, and empty input gives empty output. See each stage's operator for its handling of null ids, ties and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from haulsight.llm.decontamination import drop_contaminated
from haulsight.llm.mixing import mix_sources
from haulsight.llm.near_duplicates import drop_near_duplicates
from haulsight.llm.queries import train_quality_model, read_table, train_toxicity_model
from haulsight.operators.sizing import repartition_small_scan
from haulsight.session import materialize, short_lived_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as more likely good than poor quality, based on their text and source."""
    return train_quality_model(spark, sf_dir).drop_poor(repartition_small_scan(docs))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(repartition_small_scan(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(repartition_small_scan(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to flatter source shares at the same token count, returning each sample with its position in the mix."""
    return mix_sources(repartition_small_scan(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents.

    Each stage's output is materialized as Parquet in the shared directory and read back for the next stage, after which
    the stage's temporary tables are released. The outputs persist until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_tables():
            docs = materialize(stage(spark, docs, sf_dir), outlive_block=True)
    return docs
