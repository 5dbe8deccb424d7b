"""Sample sources by temperature-scaled weights within a token budget, using only built-in Spark functions.

A source's weight is its share of all tokens raised to an exponent, then normalised: exponent 1 keeps the natural
proportions and 0 weights all sources equally. Its documents are hashed into blocks, and every epoch reads the blocks
in a new permutation until the source's budget is exhausted. The permutations are computed arithmetically, so the
sampling plan has one row per source and each document's positions are derived independently; no source is ever sorted
or collected in a single task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.llm.rows import pack_rows, clean_text, unpack_rows
from haulsight.operators.joins import skew_join
from haulsight.operators.windows import with_preceding_sum
from haulsight.session import materialize

# Each Spark job evaluates every midpoint reachable in `_HALVINGS_PER_JOB` bisection steps.
_HALVINGS_PER_JOB, _BISECTION_JOBS = 8, 3
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `target_entropy` interpolates the entropy of the weights between that of the natural proportions (0) and that of
    uniform weights (1). `max_epochs` caps how often any source is read, and takes precedence over the entropy target.
    `budget_tokens` is the size of the mix and defaults to the corpus size. A block holds at most `block_documents`
    documents on average, and `seed` determines the permutations.
    """

    target_entropy: float = 0.75
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.target_entropy <= 1
            or min(self.max_epochs, self.block_documents) <= 0
        ):
            raise ValueError(
                f"need a target entropy from 0 to 1 and positive limits, got {self}"
            )
        if self.budget_tokens is not None and self.budget_tokens <= 0:
            raise ValueError(f"the budget must be positive, got {self.budget_tokens}")


def count_words(column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(clean_text(column), F.lit(r"\S+"))


def compute_source_weights(
    source_totals: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add `exponent`, `weight` and `budget` to a materialized table with one row per source and positive `tokens`.

    Raises `ValueError` if even the natural proportions would exceed `max_epochs`.
    """
    tokens = F.col("tokens").cast("double")
    num_sources, total, weighted_log_sum = source_totals.agg(
        F.count("*"), F.sum("tokens"), F.sum(tokens * F.log(tokens))
    ).first()
    budget = config.budget_tokens or total or 0
    exponent = 1.0
    if num_sources:
        if budget > config.max_epochs * total:
            raise ValueError(
                f"{budget} tokens cannot be drawn from {total} within {config.max_epochs} epochs"
            )
        natural_entropy = math.log(total) - weighted_log_sum / total
        max_entropy = natural_entropy + config.target_entropy * (
            math.log(num_sources) - natural_entropy
        )

        def is_feasible(candidate_exponent: Column) -> Column:
            raw_weight = tokens**candidate_exponent
            entropy = F.log(F.sum(raw_weight)) - F.sum(
                raw_weight * F.log(raw_weight)
            ) / F.sum(raw_weight)
            epochs = budget * F.max(raw_weight / tokens) / F.sum(raw_weight)
            return (entropy <= max_entropy + _ROUNDING_TOLERANCE) & (
                epochs <= config.max_epochs
            )

        exponent = _find_min_exponent(source_totals, is_feasible)
    weight = tokens**exponent / (
        source_totals.agg(F.sum(tokens**exponent)).first()[0] or 1.0
    )
    return source_totals.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("bigint"),
        }
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    source_col: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Sample `docs(doc_id, text)`, returning one row per draw with `n_tokens`, `weight`, `epoch` and `position` added.

    `epoch` numbers a document's draws from 0. Sorting by `position`, from 0 to 1, gives the training order, in which
    blocks stay contiguous within their source and sources are interleaved evenly. A source stops at the document whose
    midpoint would exceed its budget, so it is off by at most half a document. The result is independent of partitioning.

    `tokens` defaults to `count_words`; null or negative counts are treated as 0. A null source is treated as its own
    source, and sources without tokens are excluded. Rows with the same id and text all count towards the budget and
    are sampled together. Existing columns with the same names as the added ones are overwritten.
    """
    packed_rows = pack_rows(
        docs,
        lot=F.xxhash64(F.lit(config.seed), "doc_id", clean_text()),
        source=F.struct(F.col(source_col).alias("name")),
        n_tokens=F.greatest(
            (count_words() if tokens is None else tokens).cast("bigint"), F.lit(0)
        ),
    )
    doc_sizes = materialize(packed_rows.select("lot", "source", "n_tokens"))
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
    )
    plan = _build_sampling_plan(
        compute_source_weights(
            materialize(source_totals.where(F.col("tokens") > 0)), config
        ),
        doc_sizes,
        config,
    )

    last_epoch = F.col("full_epochs") - (~_is_within_cutoff(config)).cast("bigint")
    samples = skew_join(packed_rows, plan, ["source"]).withColumn(
        "epoch",
        F.explode(
            F.when(last_epoch >= 0, F.sequence(F.lit(0).cast("bigint"), last_epoch))
        ),
    )
    blocks_read = (
        F.col("epoch") * F.col("blocks")
        + _compute_block_slot(F.col("epoch"), config)
        + _hash_to_unit_interval(F.col("lot"))
    )
    cutoff = F.coalesce(
        F.col("cut.slot") + _hash_to_unit_interval(F.col("cut.lot")), F.lit(0)
    )
    added_columns = {
        "n_tokens": F.col("n_tokens"),
        "weight": F.col("weight"),
        "epoch": F.col("epoch").cast("int"),
        "position": blocks_read
        / F.greatest(
            F.col("full_epochs") * F.col("blocks") + cutoff, F.lit(_ROUNDING_TOLERANCE)
        ),
    }
    return unpack_rows(samples, added_columns)


def _find_min_exponent(
    source_totals: DataFrame, is_feasible: Callable[[Column], Column]
) -> float:
    """Bisect [0, 1] for the smallest exponent satisfying an aggregate predicate, which must hold for all larger ones."""
    low = 0.0
    high = 1.0
    num_intervals = 2**_HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        step = (high - low) / num_intervals
        grid = source_totals.select(
            "tokens",
            F.explode(F.sequence(F.lit(0), F.lit(num_intervals))).alias("point"),
        )
        results = grid.groupBy("point").agg(
            is_feasible(low + step * F.col("point")).alias("passes")
        )
        first_feasible = (
            results.where("passes")
            .agg(F.coalesce(F.min("point"), F.lit(num_intervals)))
            .first()[0]
        )
        if first_feasible == 0:
            return low
        low, high = low + step * (first_feasible - 1), low + step * first_feasible
    return high


def _build_sampling_plan(
    weights: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's `blocks`, `full_epochs` and `cut`, the last `(slot, lot)` sampled in its partial epoch."""
    num_blocks = F.pow(
        F.lit(2), F.ceil(F.log2(F.ceil(F.col("documents") / config.block_documents)))
    )
    sources = materialize(
        weights.select(
            "source",
            "weight",
            num_blocks.cast("bigint").alias("blocks"),
            F.expr("budget div tokens").alias("full_epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
        )
    )
    doc_slots = skew_join(doc_sizes, sources, ["source"]).withColumn(
        "slot", _compute_block_slot(F.col("full_epochs"), config)
    )
    block_sizes = materialize(
        doc_slots.groupBy("source", "slot", "rest").agg(F.sum("n_tokens").alias("size"))
    )
    remaining_tokens = F.col("rest") - F.col("before")
    last_blocks = (
        with_preceding_sum(block_sizes, ["source"], ["slot"], F.col("size"), "before")
        .where((remaining_tokens > 0) & (remaining_tokens <= F.col("size")))
        .select("source", "slot", remaining_tokens.alias("left"))
    )
    grouped_docs = skew_join(doc_slots, last_blocks, ["source", "slot"]).groupBy(
        "source", "slot", "left", "lot"
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("lot"))
        - F.col("size") / 2
    )
    cutoffs = (
        grouped_docs.agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "lot", F.when(midpoint <= F.col("left"), F.col("lot")).otherwise(-(2**63))
        )
        .groupBy("source")
        .agg(
            F.struct(F.max("slot").alias("slot"), F.max("lot").alias("lot")).alias(
                "cut"
            )
        )
    )
    return materialize(sources.join(cutoffs, "source", "left"))


def _compute_block_slot(epoch: Column, config: MixConfig) -> Column:
    """Return the block's index in an epoch's read order. `blocks` is a power of two, so an odd stride visits each once."""
    num_blocks = F.col("blocks")
    stride, offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source", epoch, F.lit(salt)), num_blocks)
        for salt in (0, 1)
    )
    return (stride.bitwiseOR(1) * F.pmod("lot", num_blocks) + offset) % num_blocks


def _is_within_cutoff(config: MixConfig) -> Column:
    sort_key = F.struct(
        _compute_block_slot(F.col("full_epochs"), config).alias("slot"), "lot"
    )
    return F.coalesce(sort_key <= F.col("cut"), F.lit(False))


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return hash_value / 2.0**64 + 0.5
