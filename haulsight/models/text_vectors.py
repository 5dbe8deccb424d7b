"""Text embeddings trained on the document corpus with latent semantic analysis (LSA).

Feature hashing maps terms to a fixed number of buckets, so the model stays small regardless of corpus size and can
encode unseen words. The top singular vectors of the IDF-weighted document-by-bucket matrix are computed by subspace
iteration (Halko, Martinsson and Tropp, 2011), with one distributed pass over the documents per iteration.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions.text import terms
from haulsight.functions.vectors import (
    DIMENSIONS,
    from_matrix,
    to_matrix,
    normalise_rows,
)
from haulsight.operators.sizing import repartition_small_scan
from haulsight.session import materialize
from haulsight.sources.store import Snapshot, Store, Transaction

MODEL = "text_vector_model"
TEXT_VECTORS = "text_vectors"
NUM_HASH_BUCKETS = 1 << 15

# Retain a small fraction of the random initialisation so that texts with only unseen words get a non-zero vector.
_RANDOM_COMPONENT_SCALE = 1e-6


def train_text_vectors(
    store: Store,
    df: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    num_iterations: int = 2,
) -> DataFrame:
    """Train a model on `text_col` only, and store it with each row's `(*key_cols, has_terms, text_vector)`."""
    hashed_df = materialize(
        repartition_small_scan(df.select(*key_cols, text_col)).select(
            *key_cols, _hash_terms(text_col).alias("buckets")
        )
    )
    with store.transaction() as txn:
        vector = _encode_buckets(
            store.spark, _fit_weights(txn, hashed_df, num_iterations), F.col("buckets")
        )
        return txn.replace(
            TEXT_VECTORS,
            hashed_df.select(
                *key_cols, (F.size("buckets") > 0).alias("has_terms"), vector
            ),
        )


def train_text_model(
    txn: Transaction, df: DataFrame, text_col: str, num_iterations: int = 2
) -> None:
    """Train a model on `text_col` only, and store it for use by `encode`."""
    _fit_weights(
        txn,
        materialize(
            repartition_small_scan(df.select(text_col)).select(
                _hash_terms(text_col).alias("buckets")
            )
        ),
        num_iterations,
    )


def encode(snapshot: Snapshot, text_col: Column | str) -> Column:
    """Embed a query or new passage as a unit vector using the stored model. Return null if it has no terms."""
    weights = to_matrix(
        snapshot.read(MODEL)
        .orderBy("bucket")
        .limit(NUM_HASH_BUCKETS)
        .toArrow()["weights"]
    )
    return _encode_buckets(snapshot.spark, weights, _hash_terms(text_col))


def _fit_weights(
    txn: Transaction, hashed_df: DataFrame, num_iterations: int
) -> np.ndarray:
    idf = _compute_idf(hashed_df)
    initial_basis = np.random.default_rng(0).standard_normal(
        (NUM_HASH_BUCKETS, DIMENSIONS)
    )
    basis = initial_basis
    for _ in range(num_iterations):
        basis = np.linalg.qr(_gram_matmul(hashed_df, idf, basis)).Q
    weights = (idf[:, None] * basis + _RANDOM_COMPONENT_SCALE * initial_basis).astype(
        np.float32
    )
    model_table = pa.table(
        {
            "bucket": np.arange(NUM_HASH_BUCKETS, dtype=np.int32),
            "weights": from_matrix(weights),
        }
    )
    txn.replace(MODEL, txn.spark.createDataFrame(model_table))
    return weights


def _hash_terms(text_col: Column | str) -> Column:
    buckets = F.transform(
        F.array_distinct(terms(text_col)),
        lambda term: F.pmod(F.hash(term), F.lit(NUM_HASH_BUCKETS)),
    )
    return F.sort_array(F.array_distinct(buckets))


def _compute_idf(hashed_df: DataFrame) -> np.ndarray:
    counts = (
        hashed_df.select(F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    doc_freq = np.bincount(
        counts["bucket"].to_numpy(), counts["count"].to_numpy(), NUM_HASH_BUCKETS
    )
    return np.log((hashed_df.count() + 1) / (doc_freq + 0.5))


def _sparse_matmul(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in coordinate (COO) format with `num_rows` rows by a dense matrix."""
    return np.column_stack(
        [
            np.bincount(row_indices, values * column[col_indices], num_rows)
            for column in dense.T.copy()
        ]
    )


def _gram_matmul(
    hashed_df: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `X.T @ X @ basis`, where each row of X holds a document's L2-normalised IDF weights."""
    broadcast_params = hashed_df.sparkSession.sparkContext.broadcast((idf, basis))

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        idf_weights, basis_vectors = broadcast_params.value
        total = np.zeros_like(basis_vectors)
        for batch in batches:
            doc_indices, bucket_indices = _to_coo_indices(batch["buckets"])
            values = (
                idf_weights[bucket_indices]
                / np.sqrt(np.bincount(doc_indices, idf_weights[bucket_indices] ** 2))[
                    doc_indices
                ]
            )
            projected = _sparse_matmul(
                doc_indices, bucket_indices, values, basis_vectors, batch.num_rows
            )
            total += _sparse_matmul(
                bucket_indices, doc_indices, values, projected, NUM_HASH_BUCKETS
            )
        nonzero_buckets = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "row": from_matrix(total[nonzero_buckets])}
        )

    sums = (
        hashed_df.select("buckets")
        .mapInArrow(compute_partial_product, "bucket bigint, row array<double>")
        .groupBy("bucket")
        .agg(
            F.array(*(F.sum(F.col("row")[dim]) for dim in range(DIMENSIONS))).alias(
                "row"
            )
        )
        .toArrow()
    )
    broadcast_params.destroy()
    product = np.zeros_like(basis)
    if sums.num_rows:
        product[sums["bucket"].to_numpy()] = to_matrix(sums["row"])
    return product


def _to_coo_indices(bucket_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        bucket_lists.value_parent_indices().to_numpy(),
        bucket_lists.flatten().to_numpy(),
    )


def _encode_buckets(
    spark: SparkSession, weights: np.ndarray, buckets: Column
) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("array<float>")
    def text_vector(bucket_lists: pa.Array) -> pa.Array:
        doc_indices, bucket_indices = _to_coo_indices(bucket_lists)
        sums = _sparse_matmul(
            doc_indices,
            bucket_indices,
            np.ones(len(bucket_indices)),
            broadcast_weights.value,
            len(bucket_lists),
        ).astype(np.float64)
        sums[~sums.any(axis=1), 0] = 1.0
        return from_matrix(normalise_rows(sums).astype(np.float32))

    return F.when(F.size(buckets) > 0, text_vector(buckets)).alias("text_vector")
