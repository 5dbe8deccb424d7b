"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Queries are batched into
blocks, each block is searched against each tree, and only the top-k results from each tree are merged. A task holds
one tree and one block in memory at a time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.vectors import to_matrix
from haulsight.llm.vantage_tree import NO_ID, VantageTree
from haulsight.operators.joins import skew_join
from haulsight.operators.windows import top_per_group
from haulsight.session import materialize

_TILE_COLUMNS = ["dimensions", "shard", "block"]


@dataclass(frozen=True)
class VantageForest:
    """A sharded vector index. `trees` is a plain DataFrame with one row per shard; write it out to persist the index."""

    trees: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, shard_numbers: int = 1 << 19) -> "VantageForest":
        """Index `vectors(vec_id, embedding)` after `get_valid_vectors`, with about `shard_numbers` scalars per tree."""

        def build_tree(shard: pa.Table) -> pa.Table:
            tree = VantageTree.build(
                shard["vec_id"].to_numpy(), to_matrix(shard["embedding"])
            )
            # Cast back to the input element type, which is lossless.
            points = pa.array(tree.points.ravel()).cast(
                shard["embedding"].type.value_type
            )
            arrays = {
                "ids": pa.array(tree.ids),
                "points": points,
                "radii": pa.array(tree.radii),
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            return pa.table(
                {
                    "dimensions": shard["dimensions"][:1],
                    "shard": shard["shard"][:1],
                    **list_columns,
                }
            )

        sharded_vectors = _assign_partitions(
            get_valid_vectors(vectors), "shard", shard_numbers
        )
        points_type = sharded_vectors.schema["embedding"].dataType.simpleString()
        schema = f"dimensions int, shard bigint, ids array<bigint>, points {points_type}, radii array<double>"
        return cls(
            materialize(
                sharded_vectors.groupBy("dimensions", "shard").applyInArrow(
                    build_tree, schema
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        relaxation: float = 2.0,
        block_numbers: int = 1 << 19,
    ) -> DataFrame:
        """Return `(query_id, rank, vec_id, distance)` for the top `count` neighbours of `queries(vec_id, embedding)`.

        Ranks start at 1, ties go to the smaller id, and distances are exact in double precision. A query never matches
        its own id or vectors of a different dimension. Queries rejected by `get_valid_vectors` produce no rows.

        A `relaxation` of 1 gives an exact search. Larger values prune more, and the distance at each rank is then at
        most `relaxation` times the true distance; use `recall` to measure the accuracy loss on your data.
        """
        if relaxation < 1 or count < 1:
            raise ValueError(
                f"relaxation and count must be at least 1, got {relaxation} and {count}"
            )

        def search_tile(trees: pa.Table, block: pa.Table) -> pa.Table:
            ids, points, radii = (
                trees[name][0].values.to_numpy() for name in ("ids", "points", "radii")
            )
            tree = VantageTree(
                ids, points.astype(np.float64).reshape(len(ids), -1), radii
            )
            query_ids = block["vec_id"].to_numpy()
            nearest = tree.search(
                to_matrix(block["embedding"]), query_ids, count, relaxation
            )
            query_idx, rank_idx = np.nonzero(
                (nearest.ids != NO_ID) | np.isfinite(nearest.distances)
            )
            columns = [
                query_ids[query_idx],
                nearest.ids[query_idx, rank_idx],
                nearest.distances[query_idx, rank_idx],
            ]
            return pa.table(columns, ["query_id", "vec_id", "distance"])

        query_blocks = materialize(
            _assign_partitions(get_valid_vectors(queries), "block", block_numbers)
        )
        tree_tiles = _replicate_across_partitions(
            self.trees, query_blocks, "block"
        ).groupBy(*_TILE_COLUMNS)
        query_tiles = _replicate_across_partitions(
            query_blocks, self.trees, "shard"
        ).groupBy(*_TILE_COLUMNS)
        tiles = tree_tiles.cogroup(query_tiles)
        candidates = tiles.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, distance double"
        )
        ranked = top_per_group(
            candidates, ["query_id"], ["distance", "vec_id"], count, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "distance")

    def recall(
        self, queries: DataFrame, count: int = 10, relaxation: float = 2.0
    ) -> float:
        """Return the fraction of true neighbours found by an approximate search, or 1 if there are none."""
        exact, approximate = (
            self.search(queries, count, factor) for factor in (1.0, relaxation)
        )
        hits = approximate.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
        hit_rate = (
            exact.join(hits, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
            .first()[0]
        )
        return 1.0 if hit_rate is None else hit_rate


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `(vec_id, embedding)`, dropping null ids and vectors that are null, zero or have null or non-finite values.

    Rows are deduplicated by id, keeping the first vector in sort order.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _assign_partitions(
    vectors: DataFrame, partition_col: str, target_size: int
) -> DataFrame:
    """Add `partition_col`, hashing the vectors of each dimension into partitions of about `target_size` scalars."""
    with_dimensions = materialize(vectors.withColumn("dimensions", F.size("embedding")))
    partition_counts = with_dimensions.groupBy("dimensions").agg(
        F.ceil(F.sum("dimensions") / target_size).alias("parts")
    )
    return (
        skew_join(with_dimensions, partition_counts, ["dimensions"])
        .withColumn(partition_col, F.pmod(F.xxhash64("vec_id"), "parts"))
        .drop("parts")
    )


def _replicate_across_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per `partition_col` value that `other_df` has for the same vector dimension."""
    return skew_join(
        df,
        materialize(other_df.select("dimensions", partition_col).distinct()),
        ["dimensions"],
    )
