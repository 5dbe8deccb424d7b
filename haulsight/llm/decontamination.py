"""Detect and remove training documents that contain benchmark text, using only built-in Spark functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.llm.positional_index import PositionalIndex, join_phrase_table, tokenize
from haulsight.llm.rows import exclude_documents
from haulsight.session import materialize, short_lived_tables

WINDOW_WORDS = 10


def build_index_for_benchmark(docs: DataFrame, benchmark: DataFrame) -> PositionalIndex:
    """Build an index of `docs` with only the posting lists needed to search for this benchmark."""
    return PositionalIndex.build(
        docs, only=benchmark.select(F.explode(tokenize(F.col("text"))).alias("term"))
    )


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report each indexed row's overlap with `benchmark(item_id, text)` as `(doc_id, n_words, n_hit, spans, items)`.

    A window is an n-gram of `window_words` words from an item, or the whole item if it is shorter. `spans` are the
    merged `(start, end)` ranges of word positions covered by window matches, and `n_hit` is their total length.
    `items` are the sorted, distinct IDs of the matched items. A non-zero `slop` also allows matches with inserted or
    reordered words, as in `PositionalIndex.find`.

    Null text has no words. Items with a null ID produce hits but are not listed. Duplicate rows are each reported.
    """
    windows, matches = _search_benchmark_windows(index, benchmark, window_words, slop)
    matches = materialize(matches)
    item_matches = join_phrase_table(
        matches.select("row", "phrase_id").distinct(), windows, ["phrase_id"]
    )
    items = item_matches.groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("items")
    )
    report = index.documents().join(
        _merge_spans(matches).join(items, "row"), "row", "left"
    )
    return report.select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of `docs(doc_id, text)` for which `compute_contamination` finds no hits, unchanged."""
    with short_lived_tables():
        index = build_index_for_benchmark(docs, benchmark)
        _, matches = _search_benchmark_windows(index, benchmark, window_words, slop)
        contaminated_docs = materialize(
            index.documents().join(matches.select("row").distinct(), "row"),
            outlive_block=True,
        )
    return exclude_documents(docs, contaminated_docs)


def _search_benchmark_windows(
    index: PositionalIndex, benchmark: DataFrame, window_words: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `(phrase_id, item_id)` of all windows, and their matches. Windows are deduplicated before searching."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    items = benchmark.select("item_id", tokenize(F.col("text")).alias("words")).where(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window_words))
    windows = items.select("item_id", F.explode(ngrams).alias("terms"))
    windows = materialize(
        windows.withColumn(
            "phrase_id", F.unhex(F.md5(F.array_join("terms", " ")))
        ).distinct()
    )
    return windows.select("phrase_id", "item_id"), index.find(
        windows.select("phrase_id", "terms").distinct(), slop
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into `(row, spans, n_hit)`. Group size is bounded by document length."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("row", "start", "end")
        .withColumn("opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        )
    )
