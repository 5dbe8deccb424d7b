"""Near-duplicate detection using LSH banding of DartMinHash signatures, with exact verification of every match.

Exact duplicates are collapsed first. Texts with the same band key share a bucket, but a bucket's pairs are never
enumerated up front:

1. Each member is compared with the bucket's pivot, which links a group of near-duplicates of any size in linear work.
2. Two other members can only match through their overlap with the pivot, whose weight is now known, or through a
   shared shingle that the pivot lacks. Buckets are therefore split by those shingles, and members with too little
   possible overlap are pruned. This also removes the large buckets caused by a common passage in otherwise different
   texts.
3. The remaining members are borderline. Those outside a bucket's dominant cluster are compared with the others, block
   by block. Weight bounds and a per-text bitmap prune most of these pairs before any text is fetched.

Every pair in every bucket ends up compared, in the same cluster, or proven to be below the threshold. Bucket sizes are
not capped, and no match that the banding surfaces is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from haulsight.functions.vectors import from_matrix
from haulsight.llm import darts
from haulsight.llm.darts import WeightedSets
from haulsight.llm.rows import document_key, pack_rows, clean_text, exclude_documents
from haulsight.llm.sieve import BitmapFilter
from haulsight.llm.text_arrays import iter_text_batches
from haulsight.operators.graph import connected_components
from haulsight.operators.joins import salted_join
from haulsight.operators.windows import first_per_group
from haulsight.session import materialize, short_lived_tables

_BLOCK_MEMBERS = 256
_PARITY_WORDS = 16
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the weighted Jaccard similarity of their word shingles is at least `threshold`.

    Case and punctuation are ignored. A pair with similarity s shares no band with probability
    `(1 - s ** band_size) ** bands`: by default 1 in 1,500 at 0.8 and 1 in 85,000 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_size: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                f"need a threshold in (0, 1] and positive sizes, got {self}"
            )

    def sets(self, texts: pa.Array) -> Iterator[WeightedSets]:
        return (
            darts.build_shingle_sets(batch, self.shingle_words)
            for batch in iter_text_batches(texts)
        )

    @property
    def least(self) -> float:
        """The threshold, lowered slightly to allow for floating-point error in sums."""
        return self.threshold * (1 - _ROUNDING)

    def reach(self, max_overlap: Column) -> Column:
        """Return the maximum weight of a text that can match one of this `weight`, sharing at most `max_overlap`."""
        return max_overlap / self.least + max_overlap - F.col("weight")


def find_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, class_id, class_size, is_kept)` for each document in `docs(doc_id, text)`.

    A cluster is a connected component of matching documents. Its smallest `doc_id` is the cluster id and the document
    kept; null ids sort last, and ties are broken by a digest of the text. Rows with the same id and text count as one
    document. Null text is treated as empty, and texts without words match only their exact duplicates.
    """
    return _cluster_documents(docs, likeness).select(
        F.col("document.doc_id").alias("doc_id"),
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("document") == F.col("keeper")).alias("is_kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per cluster as defined by `find_duplicate_clusters`."""
    needs_dedup = (F.col("document") != F.col("keeper")) | (F.col("rows") > 1)
    with short_lived_tables():
        duplicates = materialize(
            _cluster_documents(docs, likeness).where(needs_dedup), outlive_block=True
        )
    retained_docs = exclude_documents(
        docs, duplicates.where(F.col("document") != F.col("keeper"))
    )
    if duplicates.where(F.col("document") == F.col("keeper")).isEmpty():
        return retained_docs
    tiebreaker = F.col("row").cast("string")
    return first_per_group(
        pack_rows(retained_docs, document=document_key()), ["document"], [tiebreaker]
    ).select("row.*")


def _cluster_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return `(document, rows, keeper, class_size)` for each distinct `document_key`."""
    sketches = materialize(
        docs.select(
            document_key().alias("document"), _compute_sketch(likeness).alias("sketch")
        )
    )
    sketches = sketches.select(
        "document.doc_id", "document.digest", "document", "sketch.*"
    )
    canonical = F.min(F.struct(F.col("doc_id").isNull().alias("lacks_id"), "document"))
    texts = materialize(
        sketches.groupBy("digest")
        .agg(
            canonical.alias("first"),
            F.first("weight").alias("weight"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    text_clusters = _relabel_components(
        texts, _cluster_distinct_texts(docs, texts, likeness)
    ).select("digest", "class")
    documents = sketches.groupBy("doc_id", "digest", "document").agg(
        F.count("*").alias("rows")
    )
    documents = materialize(salted_join(documents, text_clusters, ["digest"]))
    clusters = documents.groupBy("class").agg(
        canonical["document"].alias("keeper"), F.count("*").alias("class_size")
    )
    return salted_join(
        documents, clusters.where(F.col("class_size") > 1), ["class"], "left"
    ).select(
        "document",
        "rows",
        F.coalesce("keeper", "document").alias("keeper"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


@short_lived_tables()
def _cluster_distinct_texts(
    docs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return `(node, component)` for every distinct text that matches another."""
    members = _find_candidate_buckets(texts)
    candidates = _fetch_full_texts(docs, texts, members)
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("pull", "node")).alias("centre")
    )
    members = salted_join(members, pivots, ["bucket"]).withColumn(
        "pivot", F.col("centre.node")
    )
    members = materialize(members.where(F.col("node") != F.col("pivot")))
    comparisons = _compare(
        members.select("node", "pivot", "weight", "centre").distinct(),
        candidates,
        likeness,
    )
    edges = comparisons.where(F.col("similarity") >= likeness.least)
    star_clusters = _build_star_clusters(edges)

    unresolved = _find_unresolved_members(
        materialize(
            _relabel_components(
                _split_buckets(members, comparisons, likeness), star_clusters
            )
        )
    )
    unresolved = materialize(
        unresolved.join(comparisons.select("node", "parity").distinct(), "node")
    )
    pairs = materialize(_find_candidate_pairs(unresolved, likeness))
    edges = edges.select("node", "pivot")
    if not pairs.isEmpty():
        pair_texts = BitmapFilter(
            pairs.select(F.explode(F.array("node", "pivot")).alias("node")), "node"
        ).passed(candidates)
        extra_edges = _compare(pairs, materialize(pair_texts), likeness).where(
            F.col("similarity") >= likeness.least
        )
        edges = edges.union(extra_edges.select("node", "pivot"))
    return materialize(_find_components(edges, star_clusters), outlive_block=True)


def _compute_sketch(likeness: SimilarityConfig) -> Column:
    def sketch_sets(sets: WeightedSets) -> pa.StructArray:
        band_keys = darts.compute_band_keys(
            darts.compute_minhash_signatures(sets, likeness.bands * likeness.band_size),
            likeness.bands,
        )
        return pa.StructArray.from_arrays(
            [sets.totals(), from_matrix(band_keys)], ["weight", "bands"]
        )

    @F.arrow_udf("weight double, bands array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_sets(sets) for sets in likeness.sets(texts)])

    return sketch(clean_text())


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return `(bucket, node, weight, pull)` for the LSH buckets that contain more than one text.

    `pull` is a centrality score: the total size of a text's buckets. It peaks at the centre of a group of
    near-duplicates, so it selects the best pivot, and the same one in every band.
    """
    bucket_entries = texts.select("node", "weight", F.explode("bands").alias("bucket"))
    bucket_sizes = materialize(
        bucket_entries.groupBy("bucket").count().where(F.col("count") > 1)
    )
    return materialize(
        salted_join(
            BitmapFilter(bucket_sizes, "bucket").passed(bucket_entries),
            bucket_sizes,
            ["bucket"],
        )
        .groupBy("node", "weight")
        .agg(F.sum("count").alias("pull"), F.collect_list("bucket").alias("buckets"))
        .select(F.explode("buckets").alias("bucket"), "node", "weight", "pull")
    )


def _fetch_full_texts(
    docs: DataFrame, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Return `(node, text)` for the bucket members. The rest of the corpus is scanned again but not shuffled."""
    member_keys = materialize(
        texts.join(members.select("node"), "node", "left_semi").select(
            "node", "first.document"
        )
    )
    prefiltered_docs = BitmapFilter(
        member_keys.select("document.doc_id"), "doc_id"
    ).passed(docs.select("doc_id", "text"))
    member_texts = prefiltered_docs.select(
        document_key().alias("document"), clean_text().alias("text")
    ).join(member_keys, "document")
    return materialize(
        first_per_group(member_texts, ["document"], ["node"]).select("node", "text")
    )


def _compare(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute the exact `similarity` of each `(node, pivot)` pair from the full texts.

    The result also has `foreign`, the weight of the node's shingles missing from the pivot, and `first_foreign`, a
    prefix of those shingles in hash order, each with the cumulative weight `before` it. The prefix extends until that
    weight alone would rule out a match, so a matching text that shares any of these shingles must share one in the
    prefix (prefix filtering). `parity` is the node's parity bitmap.
    """
    prefix_type = pa.list_(
        pa.struct([("shingle", pa.int64()), ("before", pa.float64())])
    )
    result_type = pa.struct(
        {
            "similarity": pa.float64(),
            "foreign": pa.float64(),
            "first_foreign": prefix_type,
            "parity": pa.list_(pa.int64()),
        }
    )

    def compare_pair(node_set: tuple, pivot_set: tuple) -> tuple:
        shingles, weights = darts.weighted_set_difference(node_set, pivot_set)
        preceding_weight = np.cumsum(weights) - weights
        in_prefix = preceding_weight <= (1 - likeness.least) * node_set[1].sum()
        prefix = list(
            zip(shingles[in_prefix].tolist(), preceding_weight[in_prefix].tolist())
        )
        parity = darts.compute_parity_sketch(node_set[0], _PARITY_WORDS)
        return (
            darts.weighted_jaccard(node_set, pivot_set),
            weights.sum(),
            prefix,
            parity,
        )

    @F.arrow_udf(from_arrow_type(result_type))
    def compare_texts(node_texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        shingle_sets = (
            chain.from_iterable(sets.split() for sets in likeness.sets(texts))
            for texts in (node_texts, pivot_texts)
        )
        return pa.array(map(compare_pair, *shingle_sets), result_type)

    with_node_text = pairs.join(candidates.toDF("node", "node_text"), "node")
    text_pairs = salted_join(
        with_node_text, candidates.toDF("pivot", "pivot_text"), ["pivot"]
    )
    return materialize(
        text_pairs.withColumn("found", compare_texts("node_text", "pivot_text")).select(
            *pairs.columns, "found.*"
        )
    )


def _build_star_clusters(edges: DataFrame) -> DataFrame:
    """Return an initial `(node, component)` clustering by following each text's most central pivot for two hops."""
    first_hop = edges.groupBy("node").agg(F.max("centre")["node"].alias("pivot"))
    second_hop = first_hop.select(
        F.col("node").alias("pivot"), F.col("pivot").alias("beyond")
    )
    paths = salted_join(first_hop, second_hop, ["pivot"], "left")
    return materialize(
        paths.select("node", F.coalesce("beyond", "pivot").alias("component"))
    )


def _find_components(edges: DataFrame, star_clusters: DataFrame) -> DataFrame:
    """Return `(node, component)`. Most edges lie within a star, so only those between stars need the iterative search."""
    star_edges = (
        _relabel_components(edges, star_clusters)
        .select(F.col("class").alias("source"), F.col("pivot").alias("node"))
        .distinct()
    )
    components = connected_components(
        _relabel_components(star_edges, star_clusters).select(
            "source", F.col("class").alias("target")
        )
    )
    all_nodes = _relabel_components(
        star_clusters.select("node").union(components.select("node")).distinct(),
        star_clusters,
    )
    labelled_nodes = salted_join(
        all_nodes, components.withColumnRenamed("node", "class"), ["class"], "left"
    )
    return labelled_nodes.select(
        "node", F.coalesce("component", "class").alias("component")
    )


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    label_columns = {
        "class": F.coalesce("component", "node"),
        "is_linked": F.isnotnull("component"),
    }
    return (
        rows.join(components, "node", "left")
        .withColumns(label_columns)
        .drop("component")
    )


def _split_buckets(
    members: DataFrame, comparisons: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return `(bucket, node, weight, reach)` so that matching members share a bucket, each within the other's `reach`.

    `reach` is the maximum weight of a match. A pair shares a new bucket keyed by the first common shingle that their
    pivot lacks, or the original bucket if there is no such shingle.
    """
    compared_members = members.join(
        comparisons.select("node", "pivot", "foreign"), ["node", "pivot"]
    )
    original_buckets = compared_members.select(
        "bucket", "node", "weight", F.col("foreign").alias("unshared")
    )
    prefix_shingles = comparisons.select(
        "node", "pivot", "weight", F.inline("first_foreign")
    )
    prefix_buckets = prefix_shingles.select(
        F.xxhash64("pivot", "shingle"), "node", "weight", "before"
    )
    return (
        original_buckets.union(prefix_buckets)
        .withColumn("reach", likeness.reach(F.col("weight") - F.col("unshared")))
        .drop("unshared")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members that may still match another cluster in their bucket.

    Each row includes the bucket's block count (`blocks`) and dominant cluster (`gathered`).
    """
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("class") < F.max("class")).alias("is_mixed"),
        F.min("weight").alias("least_weight"),
        F.max("reach").alias("most_reach"),
        F.mode(F.when(F.col("is_linked"), F.col("class")), deterministic=True).alias(
            "gathered"
        ),
        F.ceil(F.count("*") / _BLOCK_MEMBERS).alias("blocks"),
    )
    within_weight_bounds = (F.col("least_weight") <= F.col("reach")) & (
        F.col("weight") <= F.col("most_reach")
    )
    return salted_join(members, bucket_stats.where("is_mixed"), ["bucket"]).where(
        within_weight_bounds
    )


def _find_candidate_pairs(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the distinct cross-cluster `(node, pivot)` pairs in a bucket that pass the weight and bitmap filters."""
    non_dominant_members = members.where(
        ~F.col("class").eqNullSafe(F.col("gathered"))
    ).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.struct("node", "class", "weight", "reach", "parity").alias("other"),
    )
    hamming_distance = sum(
        F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("other.parity")[word]))
        for word in range(_PARITY_WORDS)
    )
    # Each differing shingle has a weight of at least 1, so the Hamming distance is a lower bound on the differing weight.
    within_hamming_bound = hamming_distance <= (1 - likeness.least) / (
        1 + likeness.least
    ) * (F.col("weight") + F.col("other.weight"))
    is_canonical_order = F.col("class").eqNullSafe(F.col("gathered")) | (
        F.col("class") < F.col("other.class")
    )
    within_weight_bounds = (F.col("other.weight") <= F.col("reach")) & (
        F.col("weight") <= F.col("other.reach")
    )
    return (
        members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .join(non_dominant_members, ["bucket", "block"])
        .where(is_canonical_order & within_weight_bounds & within_hamming_bound)
        .select(
            F.greatest("node", "other.node").alias("node"),
            F.least("node", "other.node").alias("pivot"),
        )
        .distinct()
    )
