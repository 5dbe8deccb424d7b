"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row tag document digest node class bucket site host path paths weight epoch position lot n_tokens score keep "
    "evidence found term count _salt _origin"
).split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int = 60) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the word at each of the given positions with a generated token."""
    tokens = text.split()
    for position in positions:
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
