"""Approximate nearest neighbour (ANN) search for collections too large for brute-force search."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.vectors import (
    DIMENSIONS,
    iter_dot_products,
    from_matrix,
    is_valid_vector,
    to_matrix,
    normalise_rows,
)
from haulsight.operators.joins import filter_by_keys
from haulsight.search.ranking import get_max_hit_limit, with_hit_limit
from haulsight.search.semantic import nearest, nearest_in_cells
from haulsight.session import materialize
from haulsight.sources.store import Snapshot, Store

CENTROIDS = "vector_centroids"
VECTORS = "vector_entries"


@dataclass(frozen=True)
class ApproximationConfig:
    """Training and tuning settings for a vector index. They affect recall and speed; every vector is still indexed.

    Each centroid is trained on about `training_per_cell` vectors. The number of cells to probe is then tuned to reach
    the target `recall` on the top `tuning_hits` exact neighbours of `tuning_queries` vectors sampled from the index.
    """

    training_per_cell: int = 64
    tuning_queries: int = 200
    tuning_hits: int = 20
    recall: float = 0.99


class VectorIndex:
    """Inverted file (IVF) index: vectors are clustered into cells, and a query probes only the nearest cells.

    An index of n vectors has about sqrt(n) cells, so the centroids for 10^12 vectors take 256 MB.
    """

    def __init__(self, snapshot: Snapshot):
        self.vectors = snapshot.read(VECTORS)
        self.key = snapshot.properties["vector_key"]
        self.cells_probed = snapshot.properties["vector_cells_probed"]
        centroid_table = snapshot.read(CENTROIDS).orderBy("cell").toArrow()
        self.centroids = to_matrix(centroid_table["centroid"])
        self.cell_sizes = centroid_table["size"].to_numpy()

    def search(self, queries: DataFrame, cells_probed: int | None = None) -> DataFrame:
        """Approximate `nearest`: cosine similarities are exact, but neighbours in unprobed cells are missed."""
        valid_df = with_hit_limit(queries).where(
            is_valid_vector("embedding", self.centroids.shape[1])
        )
        num_probes = max(
            cells_probed or self.cells_probed,
            self._cells_holding(get_max_hit_limit(valid_df)),
        )
        probes_df = materialize(
            valid_df.withColumn(
                "cells", _nearest_cells(self.centroids, num_probes)
            ).select(
                "query_id",
                "max_hits",
                "embedding",
                F.explode_outer("cells").alias("cell"),
            )
        )
        return nearest_in_cells(
            filter_by_keys(self.vectors, probes_df.select("cell")),
            probes_df,
            self.key,
            "cell",
        )

    def cells_for_recall(self, sample_queries: DataFrame, recall: float) -> int:
        """Return the number of cells to probe to reach the target recall on the sample queries."""
        ground_truth_df = materialize(
            nearest(self.vectors, sample_queries, self.key, self.centroids.shape[1])
        )
        hit_cells_df = ground_truth_df.join(
            self.vectors.drop("embedding"), self.key
        ).join(sample_queries, "query_id")
        cell_rank = F.array_position(
            _nearest_cells(self.centroids, len(self.centroids)), F.col("cell")
        )
        return (
            hit_cells_df.select(cell_rank.alias("position"))
            .agg(F.percentile_approx("position", recall))
            .first()[0]
            or 1
        )

    def _cells_holding(self, num_hits: int) -> int:
        """Return the number of cells needed to cover `num_hits` vectors, even if the smallest cells are probed."""
        return int(np.searchsorted(np.cumsum(np.sort(self.cell_sizes)), num_hits)) + 1


def build_vector_index(
    store: Store,
    entries_df: DataFrame,
    key_columns: Sequence[str],
    dimensions: int = DIMENSIONS,
    config: ApproximationConfig = ApproximationConfig(),
) -> VectorIndex:
    """Index all valid vectors, replacing any vector index in the store, and tune the probe count for later searches."""
    valid_df = entries_df.where(is_valid_vector("embedding", dimensions)).select(
        *key_columns, "embedding"
    )
    centroids = _fit_centroids(valid_df, dimensions, config.training_per_cell)
    with store.transaction() as txn:
        assigned_df = valid_df.withColumn("cell", _nearest_cells(centroids, 1)[0])
        txn.create(VECTORS, dict(assigned_df.dtypes), sorted_by=["cell"])
        cell_sizes_df = (
            txn.append(VECTORS, assigned_df)
            .groupBy("cell")
            .agg(F.count("*").alias("size"))
        )
        centroid_table = pa.table(
            {
                "cell": pa.array(range(len(centroids)), pa.int32()),
                "centroid": from_matrix(centroids),
            }
        )
        txn.replace(
            CENTROIDS,
            store.spark.createDataFrame(centroid_table)
            .join(cell_sizes_df, "cell", "left")
            .fillna(0),
        )
        txn.properties.update(
            vector_key=list(key_columns),
            vector_cells_probed=math.ceil(math.sqrt(len(centroids))),
        )
        index = VectorIndex(txn)
        max_hits = F.lit(config.tuning_hits).alias("max_hits")
        tuning_df = index.vectors.select(
            F.xxhash64(*key_columns).alias("query_id"), "embedding", max_hits
        ).orderBy("query_id")
        required_probes = index.cells_for_recall(
            materialize(tuning_df.limit(config.tuning_queries)), config.recall
        )
        index.cells_probed = txn.properties["vector_cells_probed"] = max(
            index.cells_probed, required_probes
        )
    return index


def _fit_centroids(
    vectors_df: DataFrame, dimensions: int, training_per_cell: int
) -> np.ndarray:
    num_vectors = vectors_df.count()
    num_cells = math.isqrt(num_vectors)
    if num_cells < 2:
        return np.eye(1, dimensions)
    sample_df = vectors_df.sample(
        min(1.0, num_cells * training_per_cell / num_vectors), seed=0
    )
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    normalised_df = sample_df.withColumn("length", norm).select(
        F.transform("embedding", lambda x: x / F.col("length"))
    )
    training_df = materialize(normalised_df.toDF("unit").hint("rebalance")).select(
        array_to_vector("unit").alias("features")
    )
    # The default solver fails when duplicate vectors leave fewer than k distinct initial centroids.
    kmeans = KMeans(k=num_cells, initMode="random", solver="row", maxIter=6, seed=0)
    return np.array(kmeans.fit(training_df).clusterCenters())


def _nearest_cells(centroids: np.ndarray, num_cells: int) -> Column:
    """Return the `num_cells` cells whose centroids are nearest to the normalised `embedding`, nearest first."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2

    def select_nearest(distances: np.ndarray) -> np.ndarray:
        indices = (
            distances.argmin(axis=1, keepdims=True)
            if num_cells == 1
            else distances.argsort(kind="stable")
        )
        return indices[:, :num_cells].astype(np.int32)

    @F.arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        batches = iter_dot_products(normalise_rows(to_matrix(vectors)), centroids)
        return from_matrix(
            np.vstack(
                [
                    select_nearest(half_squared_norms - dot_products)
                    for dot_products in batches
                ]
            )
        )

    return find_nearest_cells("embedding")
