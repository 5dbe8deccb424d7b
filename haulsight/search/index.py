"""A persisted inverted index over one text column.

An index consists of up to three tables in a store. `entries` holds each row's key, attributes and text, plus the text's
digest and length so that a refresh never has to read stored text. `postings` holds one row per entry and distinct term.
`vectors` holds one row per entry if the index supports semantic search.

Entries are hash-bucketed by document and postings by term, so a search reads only the buckets for its terms and hits.
A frequent term's bucket spans several files. Each file is sorted, so Parquet page statistics can skip irrelevant pages.

A batch of queries touches many buckets. An index built for a known batch holds the same postings, but stores those for
the batch's terms separately instead of hash-bucketing them, so the search reads only the postings it needs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulsight.documents.labels import LABEL_COLUMNS
from haulsight.functions.text import terms
from haulsight.models.text_vectors import encode, train_text_model
from haulsight.operators.joins import skew_join
from haulsight.operators.sizing import (
    measured,
    repartition_small_scan,
    estimate_text_partitions,
)
from haulsight.session import FILES_PER_TASK, run_concurrently
from haulsight.sources.store import ExpectedLookup, Snapshot, Store, Transaction

ENTRIES = "index_entries"
POSTINGS = "index_postings"
VECTORS = "index_vectors"

# Vector sources: the input's `embedding` column, or a model trained on the indexed text.
GIVEN, LEARNED = "given", "learned"

# During sorting, postings take about 15 times as much space as their source text.
TEXT_BYTES_PER_TASK = 8 << 20

# Term occurrences aggregated per task when computing the vocabulary.
TERMS_PER_TASK = 1_000_000

# Postings are much larger in a shuffle than in Parquet, so cap the number handled by each shuffle map task.
POSTINGS_PER_TASK = 4_000_000

# A batch's terms are inlined in the query plan and the store's marker. Above this limit, fall back to hash bucketing.
MAX_EXPECTED_TERMS = 20_000


@dataclass(frozen=True)
class IndexLayout:
    """Column layout of an index. The key is unique, non-null and used as the tiebreaker; only the text is searched.

    `facets` are the attributes most often used as search filters. They are denormalised onto the postings to avoid
    a join. Set `vectors` to `GIVEN` or `LEARNED` to enable semantic search.
    """

    key: Sequence[str]
    text: str
    attributes: Sequence[str] = ()
    facets: Sequence[str] = ()
    vectors: str | None = None

    @property
    def filterable(self) -> list[str]:
        return [*self.key, *self.attributes]

    @property
    def columns(self) -> list[str]:
        return [*self.filterable, self.text]

    @property
    def text_digest(self) -> Column:
        return F.unhex(F.sha2(self.text, 256)).alias("text_digest")


CHUNK_LAYOUT = IndexLayout(
    key=("relative_path", "chunk_index"),
    text="chunk_text",
    attributes=LABEL_COLUMNS,
    facets=("document_type", "model_number"),
)


class SearchIndex:
    """A consistent snapshot of a stored index. Open one with `SearchIndex(Store(spark, root).snapshot())`."""

    def __init__(self, snapshot: Snapshot):
        self.spark = snapshot.spark
        self.snapshot = snapshot.frozen()
        self.layout = _read_layout(snapshot)
        self.entry_count = snapshot.properties["index_entry_count"]
        self.term_count = snapshot.properties["index_term_count"]

    @cached_property
    def entries(self) -> DataFrame:
        return self.snapshot.read(ENTRIES)

    @cached_property
    def postings(self) -> DataFrame:
        return self.snapshot.read(POSTINGS)

    @cached_property
    def vectors(self) -> DataFrame:
        """The key and `embedding` of every entry; `embedding` is null for entries without a vector."""
        return self.snapshot.read(VECTORS)

    def vocabulary(self) -> DataFrame:
        """Return each term's entry count, distinct document count (by first key column) and total occurrences."""
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(self.term_count / TERMS_PER_TASK),
        )
        # Shuffle first: most (term, document) pairs are distinct, so map-side aggregation would buffer them all.
        partitioned_postings = self.postings.repartition(
            num_partitions, "term", self.layout.key[0]
        )
        return partitioned_postings.groupBy("term").agg(
            F.count("*").alias("chunk_count"),
            F.count_distinct(self.layout.key[0]).alias("document_count"),
            F.sum("frequency").alias("occurrences"),
        )

    def postings_of(self, terms_df: DataFrame) -> DataFrame:
        """Look up the postings for the values in `terms_df.term`."""
        return self.snapshot.lookup(POSTINGS, terms_df.select("term"))

    def with_attributes(self, df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Join any missing `attributes` onto postings or vectors so that they can be used in filters."""
        if unknown := set(attributes) - set(self.layout.filterable):
            raise ValueError(
                f"cannot filter by {sorted(unknown)}; the attributes are {self.layout.filterable}"
            )
        key = list(self.layout.key)
        missing = [name for name in attributes if name not in df.columns]
        return df.join(self.entries.select(*key, *missing), key) if missing else df

    def describe(self, hits: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Enrich `hits` with the requested text or attribute columns, joining on the index key."""
        if unknown := set(columns) - set(self.layout.columns):
            raise ValueError(
                f"the index has no column {sorted(unknown)}; it has {self.layout.columns}"
            )
        key = list(self.layout.key)
        hits, _ = measured(hits)
        details = self.snapshot.lookup(ENTRIES, hits.select(*key)).select(
            *dict.fromkeys([*key, *columns])
        )
        return skew_join(hits, details, key)


def build_index(
    store: Store,
    df: DataFrame,
    layout: IndexLayout = CHUNK_LAYOUT,
    queries: DataFrame | None = None,
) -> SearchIndex:
    """Build an index over `df`, replacing any existing index in the store.

    Pass `queries(query_text)` to optimise the index for a known batch. Other queries still work, but scan all
    postings files until `Store.compact(0)` hash-buckets them.
    """
    with store.transaction() as txn:
        replace_index(txn, df, layout, queries)
    return SearchIndex(txn)


def replace_index(
    txn: Transaction,
    df: DataFrame,
    layout: IndexLayout,
    queries: DataFrame | None = None,
) -> None:
    """Build an index like `build_index`, but within an existing transaction."""
    if layout.vectors == LEARNED:
        train_text_model(txn, df, layout.text)
    reset_index(txn, layout, dict(df.dtypes))
    extend_index(txn, df, queries)


def reset_index(
    txn: Transaction, layout: IndexLayout, column_types: Mapping[str, str]
) -> None:
    """Create empty index tables and reset the index statistics."""
    key_types, facet_types, entry_types = (
        {name: column_types[name] for name in names}
        for names in (layout.key, layout.facets, layout.columns)
    )
    postings_schema = {
        "term": "string",
        **key_types,
        **facet_types,
        "frequency": "int",
        "entry_length": "int",
    }
    txn.create(
        ENTRIES,
        {**entry_types, "text_digest": "binary", "entry_length": "int"},
        layout.key,
        hashed=True,
    )
    txn.create(POSTINGS, postings_schema, ["term"], hashed=True)
    txn.create(
        VECTORS,
        {**key_types, "embedding": column_types.get("embedding", "array<float>")},
    )
    txn.properties.update(
        index_layout=asdict(layout), index_entry_count=0, index_term_count=0
    )


def extend_index(
    txn: Transaction, df: DataFrame, queries: DataFrame | None = None
) -> None:
    """Append rows to the index without reading existing data. Their keys must not already be indexed."""
    entries = append_entries(txn, df)
    text_bytes = F.sum(F.octet_length(_read_layout(txn).text)).alias("text_bytes")
    totals = update_index_stats(txn, entries, +1, text_bytes)
    writes = [
        lambda: append_postings(txn, entries, totals.text_bytes or 0, queries),
        lambda: append_vectors(
            txn, df if _read_layout(txn).vectors == GIVEN else entries
        ),
    ]
    run_concurrently(txn.spark, writes)


def append_entries(txn: Transaction, df: DataFrame) -> DataFrame:
    """Append rows to the `entries` table only, and return them as stored."""
    layout = _read_layout(txn)
    entries = repartition_small_scan(df.select(*layout.columns))
    entry_length = F.size(terms(layout.text)).alias("entry_length")
    return txn.append(ENTRIES, entries.select("*", layout.text_digest, entry_length))


def append_postings(
    txn: Transaction,
    entries: DataFrame,
    text_bytes: int | None = None,
    queries: DataFrame | None = None,
) -> None:
    """Append postings for `entries`, computing term frequencies by run-length encoding each row's sorted terms.

    The partition count scales with the text size to keep task size bounded. The size is measured unless `text_bytes`
    is given. Postings for the terms in `queries` are stored separately.
    """
    layout = _read_layout(txn)
    num_partitions = estimate_text_partitions(
        entries, layout.text, TEXT_BYTES_PER_TASK, text_bytes
    )
    words = F.col("words")
    run_ends = F.col("run_ends")

    def is_run_end(position: Column) -> Column:
        return ~F.get(words, position - 1).eqNullSafe(F.get(words, position))

    postings = (
        entries.select(*layout.key, *layout.facets, layout.text)
        .repartition(num_partitions, *layout.key)
        .select(
            *layout.key, *layout.facets, F.sort_array(terms(layout.text)).alias("words")
        )
        .withColumn(
            "run_ends", F.filter(F.sequence(F.lit(1), F.size(words)), is_run_end)
        )
        .select("*", F.posexplode_outer(run_ends).alias("run", "end"))
        .where(F.col("end").isNotNull())
        .select(
            F.get(words, F.col("end") - 1).alias("term"),
            *layout.key,
            *layout.facets,
            (
                F.col("end") - F.coalesce(F.get(run_ends, F.col("run") - 1), F.lit(0))
            ).alias("frequency"),
            F.size(words).alias("entry_length"),
        )
    )
    txn.append(
        POSTINGS,
        postings,
        num_partitions,
        None if queries is None else _build_expected_lookup(queries),
    )


def append_vectors(txn: Transaction, df: DataFrame) -> None:
    """Append a vector for each row of `df`, if the index stores vectors."""
    layout = _read_layout(txn)
    if layout.vectors:
        vector = (
            encode(txn, layout.text)
            if layout.vectors == LEARNED
            else F.col("embedding")
        )
        txn.append(VECTORS, df.select(*layout.key, vector.alias("embedding")))


def update_index_stats(
    txn: Transaction, entries: DataFrame, sign: int, *extra_aggs: Column
) -> Row:
    """Add (`sign=+1`) or subtract (`sign=-1`) entries from the stored scoring totals, which save each search a scan.

    Returns the `entries` and `terms` counts of the input, plus any `extra_aggs` computed in the same scan.
    """
    totals = entries.agg(
        F.count("*").alias("entries"), F.sum("entry_length").alias("terms"), *extra_aggs
    ).first()
    txn.properties["index_entry_count"] += sign * totals.entries
    txn.properties["index_term_count"] += sign * (totals.terms or 0)
    return totals


def _build_expected_lookup(queries: DataFrame) -> ExpectedLookup | None:
    term_rows = (
        queries.select(F.explode(terms("query_text")).alias("term"))
        .distinct()
        .take(MAX_EXPECTED_TERMS + 1)
    )
    if not 0 < len(term_rows) <= MAX_EXPECTED_TERMS:
        return None
    return ExpectedLookup(
        sorted(row.term for row in term_rows), POSTINGS_PER_TASK // FILES_PER_TASK
    )


def _read_layout(snapshot: Snapshot) -> IndexLayout:
    return IndexLayout(**snapshot.properties["index_layout"])
