"""Graph algorithms on undirected edge lists with the columns `source` and `target`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import skew_join
from haulsight.operators.sizing import is_broadcastable
from haulsight.session import materialize


def symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    both_directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    return edges_df.select(
        F.inline(both_directions),
        *(name for name in edges_df.columns if name not in ("source", "target"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by the component's smallest node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Long chains need only a logarithmic number of iterations, and the edge list never grows.
    """
    source, target = F.col("source"), F.col("target")
    oriented_df = edges_df.select(
        F.greatest(source, target).alias("source"),
        F.least(source, target).alias("target"),
    )
    current_df = materialize(oriented_df.where(source != target).distinct())
    while not _is_star_forest(current_df):
        current_df = materialize(_small_star(materialize(_large_star(current_df))))
    return current_df.select(
        F.explode(F.array(source, target)).alias("node"), target.alias("component")
    ).distinct()


def propagate_scores(
    edges_df: DataFrame, seeds_df: DataFrame, damping: float, num_iterations: int
) -> DataFrame:
    """Propagate `seeds_df(node, seed)` over edges with a `weight`; return `(node, seed, score)` for nodes with edges.

    Scores are initialised to the seed, or 0 if there is none. Each iteration sets a score to `1 - damping` times
    the seed plus `damping` times the weighted mean of the neighbours' previous scores.
    """
    adjacency_df = symmetrise_edges(edges_df).select(
        F.col("source").alias("node"), F.col("target").alias("neighbour"), "weight"
    )
    adjacency_df = materialize(
        skew_join(adjacency_df, seeds_df, ["node"], "left").fillna({"seed": 0.0})
    )
    scores_df = adjacency_df.select(
        "node", "seed", F.col("seed").alias("score")
    ).distinct()
    neighbour_mean = F.sum(F.col("weight") * F.col("score")) / F.sum("weight")
    next_score = ((1 - damping) * F.col("seed") + damping * neighbour_mean).alias(
        "score"
    )
    for _ in range(num_iterations):
        previous_scores_df = scores_df.select(F.col("node").alias("neighbour"), "score")
        if not is_broadcastable(adjacency_df):
            previous_scores_df = materialize(previous_scores_df)
        scores_df = (
            skew_join(adjacency_df, previous_scores_df, ["neighbour"])
            .groupBy("node", "seed")
            .agg(next_score)
        )
    return scores_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node is either a star's centre or a leaf whose only edge points to a centre."""
    degrees_df = (
        symmetrise_edges(edges_df)
        .groupBy("source")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("target") < F.col("source")).alias("is_leaf"),
        )
    )
    return degrees_df.where(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbour_df = (
        edges_df.groupBy("source")
        .agg(F.min("target").alias("smallest"))
        .withColumnRenamed("source", "target")
    )
    joined_df = skew_join(edges_df, min_neighbour_df, ["target"], "left")
    return joined_df.select(
        "source", F.coalesce("smallest", "target").alias("target")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("source").agg(F.min("target").alias("smallest"))
    new_source = F.when(
        F.col("target") == F.col("smallest"), F.col("source")
    ).otherwise(F.col("target"))
    joined_df = skew_join(edges_df, min_neighbour_df, ["source"])
    return joined_df.select(
        new_source.alias("source"), F.col("smallest").alias("target")
    ).distinct()
