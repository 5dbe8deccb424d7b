"""A positional inverted index of a corpus, with phrase and proximity search. Built-in Spark functions only.

Postings stay in document order, so building the index needs no shuffle and high-frequency terms are spread across
all files. A search intersects the posting lists of each phrase's two rarest terms, each shifted by its offset in the
phrase, and looks up the other terms only at the few remaining candidate positions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.llm.rows import document_key, clean_text
from haulsight.llm.sieve import BitmapFilter
from haulsight.llm.urls import lower_ascii
from haulsight.operators.joins import skew_join
from haulsight.session import materialize

# A word is a sequence of ASCII alphanumeric or non-ASCII characters. Explicit ranges would match three times slower.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# Sentinel term appended to every document. It never equals a word, and its position is the document's word count.
_END_MARKER = ""

# Tables derived from the phrases are broadcast up to this measured size. Larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = 128 << 20


def tokenize(text: Column) -> Column:
    """Split a text into words, lowercasing ASCII letters only. Null yields an empty array."""
    return F.transform(_extract_words(F.coalesce(text, F.lit(""))), _normalise_term)


def join_phrase_table(
    fact_df: DataFrame, phrase_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table that scales with the phrases, not the corpus, broadcasting if possible to avoid a shuffle."""
    phrase_df = materialize(phrase_df)
    size_bytes = (
        phrase_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return fact_df.join(F.broadcast(phrase_df), list(on), how)
    return skew_join(fact_df, phrase_df, on, how)


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized `postings(row, term, position, document)`. `row` is a unique row ID, and positions are 0-based."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, only: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index every word of `docs(doc_id, text)`, writing to a new directory at `path` or else a temporary table.

        If the phrases are known in advance, pass `only(term)` to skip the posting lists that no search will read.
        """
        tokenized = docs.select(
            F.monotonically_increasing_id().alias("row"),
            document_key().alias("document"),
            F.array_append(_extract_words(clean_text()), _END_MARKER).alias("words"),
        )
        words = tokenized.select(
            "row", "document", F.posexplode_outer("words").alias("position", "word")
        )
        document = F.when(F.col("word") == _END_MARKER, F.col("document"))
        postings = words.select(
            "row",
            _normalise_term(F.col("word")).alias("term"),
            "position",
            document.alias("document"),
        )
        if only is not None:
            index_terms = (
                only.select("term")
                .union(docs.sparkSession.range(1).select(F.lit(_END_MARKER)))
                .distinct()
            )
            postings = join_phrase_table(postings, index_terms, ["term"], "left_semi")
        if path is None:
            return cls(materialize(postings))
        postings.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return `(row, document, n_words)` for every indexed row, where `document` is its `document_key`."""
        end_markers = self.postings.where(F.col("term") == _END_MARKER)
        return end_markers.select(
            "row", "document", F.col("position").cast("bigint").alias("n_words")
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return every occurrence of `phrases(phrase_id, terms)` as `(phrase_id, row, start, end, is_exact)`.

        `phrase_id` must be unique, and `end` is exclusive. Each term may be up to `slop` words from its expected
        position relative to the phrase's rarest term, and the nearest match is used. `is_exact` is true if every term
        is at its expected position. An empty phrase has no matches.
        """
        if slop < 0:
            raise ValueError(f"slop must not be negative, got {slop}")
        plans = self._plan(phrases.select("phrase_id", "terms"))
        anchors = self._intersect(
            plans.select("probe", "first", "second", "gap").distinct(), slop
        )
        candidates = join_phrase_table(
            anchors, plans.select("probe", "phrase_id", "terms", "anchor"), ["probe"]
        )
        expected = candidates.select(
            "phrase_id",
            "row",
            (F.col("position") - F.col("anchor")).alias("origin"),
            F.size("terms").alias("length"),
            "anchor",
            F.posexplode("terms").alias("offset", "term"),
        ).withColumn(
            "shift",
            _explode_offsets(
                F.when(F.col("offset") == F.col("anchor"), 0).otherwise(slop)
            ),
        )
        expected = expected.withColumn(
            "position", F.col("origin") + F.col("offset") + F.col("shift")
        )
        candidate_postings = BitmapFilter(anchors, "row").passed(
            self.postings.drop("document")
        )
        matches = expected.join(candidate_postings, ["row", "position", "term"])
        match_keys = ["phrase_id", "row", "origin", "length"]
        if slop:
            nearest = F.min(F.struct(F.abs("shift"), "shift", "position")).alias(
                "nearest"
            )
            matches = (
                matches.groupBy(*match_keys, "offset")
                .agg(nearest)
                .select(*match_keys, "nearest.*")
            )
        return (
            matches.groupBy(*match_keys)
            .agg(
                F.count("*").alias("terms_found"),
                F.min("position").alias("start"),
                (F.max("position") + 1).alias("end"),
                F.bool_and(F.col("shift") == 0).alias("is_exact"),
            )
            .where(F.col("terms_found") == F.col("length"))
            .select("phrase_id", "row", "start", "end", "is_exact")
        )

    def _plan(self, phrases: DataFrame) -> DataFrame:
        """Assign a probe (two rarest terms and the gap between them) to each phrase whose terms are all indexed.

        Overlapping phrases usually share a probe, which then runs once. `anchor` is the offset of its first term.
        """
        terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        term_postings = join_phrase_table(
            self.postings, terms.select("term").distinct(), ["term"], "left_semi"
        )
        counts = join_phrase_table(
            terms, term_postings.groupBy("term").count(), ["term"], "left"
        ).fillna({"count": 0})
        by_rarity = F.array_sort(F.collect_list(F.struct("count", "term", "offset")))
        ranked = phrases.join(
            counts.groupBy("phrase_id").agg(F.slice(by_rarity, 1, 2).alias("rarest")),
            "phrase_id",
        )
        first = F.element_at("rarest", 1)
        second = F.element_at("rarest", -1)
        plans = ranked.where(first["count"] > 0).select(
            "phrase_id",
            "terms",
            first["offset"].alias("anchor"),
            first["term"].alias("first"),
            second["term"].alias("second"),
            (second["offset"] - first["offset"]).alias("gap"),
        )
        return materialize(
            plans.withColumn("probe", F.xxhash64("first", "second", "gap"))
        )

    def _intersect(self, probes: DataFrame, slop: int) -> DataFrame:
        """Return `(probe, row, position)` of each first term whose second term is `gap` words away, within `slop`."""
        first_terms = probes.select(
            F.col("first").alias("term"),
            "probe",
            F.lit(0).alias("gap"),
            F.lit(1).alias("side"),
        )
        second_terms = probes.withColumn("shift", _explode_offsets(F.lit(slop)))
        probe_terms = first_terms.union(
            second_terms.select(
                "second", "probe", F.col("gap") + F.col("shift"), F.lit(2)
            )
        )
        aligned = join_phrase_table(self.postings, probe_terms, ["term"]).groupBy(
            "probe", "row", (F.col("position") - F.col("gap")).alias("position")
        )
        return materialize(
            aligned.agg(F.bit_or("side").alias("sides"))
            .where(F.col("sides") == 3)
            .drop("sides")
        )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _normalise_term(word: Column) -> Column:
    # `lower` is much faster but also changes non-ASCII letters, so use it only for pure ASCII words.
    is_ascii = F.length(word) == F.octet_length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(lower_ascii(word))


def _explode_offsets(max_offset: Column) -> Column:
    return F.explode(F.sequence(-max_offset, max_offset))
