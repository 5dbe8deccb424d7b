"""Incremental index refresh: the result matches a full rebuild, but only changed entries are written.

Postings and vectors are updated atomically. Only new or changed text is encoded, using the stored model. An index with
precomputed (`GIVEN`) vectors instead reads them from the `embedding` column of the rows with new or changed text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import filter_by_keys, skew_join
from haulsight.operators.sizing import is_broadcastable
from haulsight.operators.windows import first_per_group
from haulsight.search.index import (
    ENTRIES,
    GIVEN,
    POSTINGS,
    VECTORS,
    IndexLayout,
    SearchIndex,
    append_entries,
    append_postings,
    append_vectors,
    update_index_stats,
)
from haulsight.session import materialize, run_concurrently
from haulsight.sources.store import Store, Transaction

APPLIED_CHANGES = "index_applied_changes"
ADDED = "ADDED"
CHANGED = "CHANGED"
DELETED = "DELETED"
UNCHANGED = "UNCHANGED"


def refresh_from_changes(store: Store, changes: DataFrame) -> SearchIndex:
    """Apply a change feed (see `apply_changes`). If the refresh fails, the previous version remains searchable."""
    with store.transaction() as txn:
        apply_changes(txn, changes)
    return SearchIndex(txn)


def refresh_from_source(store: Store, source: DataFrame) -> SearchIndex:
    """Sync the index to contain exactly the rows of `source`. Use this for sources without a change feed.

    Text is compared by digest, so only the text of changed rows is shuffled.
    """
    with store.transaction() as txn:
        index = SearchIndex(txn)
        layout, key = index.layout, list(index.layout.key)
        entry_pairs = _join_old_and_new(
            index.entries,
            source.select(*key, *layout.attributes, layout.text_digest),
            layout,
        )
        delta = materialize(entry_pairs.where(_classify_change() != UNCHANGED))
        changed_content = filter_by_keys(
            source.select(*key, *_content_columns(layout)), delta.select(*key)
        )
        _apply_entry_changes(txn, layout, delta.join(changed_content, key, "left"))
    return SearchIndex(txn)


def apply_changes(draft: Transaction, changes: DataFrame) -> None:
    """Apply the latest change for each key. `changes` has `change_seq`, `is_deleted` and the index's columns.

    The last applied sequence number is stored per key, including for deletes, so a late or duplicate change cannot
    overwrite an entry or restore a deleted one.
    """
    index = SearchIndex(draft)
    layout, key = index.layout, list(index.layout.key)
    latest_changes = materialize(get_latest_changes(changes, layout))
    draft.ensure_keyed(APPLIED_CHANGES, latest_changes.select(*key, "change_seq"), key)
    if draft.has_rows(APPLIED_CHANGES):
        applied_changes = draft.lookup(
            APPLIED_CHANGES, latest_changes.select(*key)
        ).withColumnRenamed("change_seq", "applied")
        is_newer = F.col("applied").isNull() | (F.col("change_seq") > F.col("applied"))
        latest_changes = materialize(
            latest_changes.join(applied_changes, key, "left").where(is_newer)
        )
    draft.upsert(APPLIED_CHANGES, latest_changes.select(*key, "change_seq"), key)
    old_entries = _select_old_entries(
        draft.lookup(ENTRIES, latest_changes.select(*key)), layout
    )
    new_state = F.when(
        ~F.col("is_deleted"), F.struct(*layout.attributes, layout.text_digest)
    )
    _apply_entry_changes(
        draft,
        layout,
        latest_changes.select(
            *key, *_content_columns(layout), new_state.alias("new")
        ).join(old_entries, key, "left"),
    )


def get_latest_changes(changes: DataFrame, layout: IndexLayout) -> DataFrame:
    """Return the change with the highest `change_seq` for each key."""
    projected_changes = changes.select(
        "change_seq", "is_deleted", *layout.filterable, *_content_columns(layout)
    )
    return first_per_group(projected_changes, layout.key, [F.desc("change_seq")])


def apply_changes_to_source(
    source: DataFrame, changes: DataFrame, layout: IndexLayout
) -> DataFrame:
    """Return `source` with the change feed's upserts and deletes applied."""
    latest_changes = get_latest_changes(changes, layout)
    unchanged_rows = source.join(latest_changes, list(layout.key), "left_anti")
    columns = [*layout.filterable, *_content_columns(layout)]
    return unchanged_rows.select(*columns).union(
        latest_changes.where(~F.col("is_deleted")).select(*columns)
    )


def compare_versions(before: SearchIndex, after: SearchIndex) -> DataFrame:
    """Return the `change_kind` of each key in either version, with its attributes and term counts from `after`."""
    layout, key = after.layout, list(after.layout.key)
    term_counts = after.postings.groupBy(*key).agg(
        F.sum("frequency").alias("term_count"), F.count("*").alias("distinct_terms")
    )
    return (
        _join_old_and_new(before.entries, after.entries, layout)
        .select(
            *key,
            _classify_change().alias("change_kind"),
            *(f"new.{name}" for name in layout.attributes),
        )
        .join(term_counts, key, "left")
        .fillna(0, ["term_count", "distinct_terms"])
    )


def compare_vectors(before: SearchIndex, after: SearchIndex) -> DataFrame:
    """Return `text_changed`, `has_terms`, `text_vector` and `previous_vector` for each entry in `after`."""
    key = list(after.layout.key)
    old_vectors = before.entries.join(before.vectors, key).select(
        *key,
        F.col("text_digest").alias("old_digest"),
        F.col("embedding").alias("previous_vector"),
    )
    entry_pairs = after.entries.join(after.vectors, key).join(
        old_vectors.withColumn("existed", F.lit(True)), key, "left"
    )
    return entry_pairs.select(
        *key,
        (
            F.col("existed").isNull()
            | ~F.col("text_digest").eqNullSafe(F.col("old_digest"))
        ).alias("text_changed"),
        (F.col("entry_length") > 0).alias("has_terms"),
        F.col("embedding").alias("text_vector"),
        "previous_vector",
    )


def _content_columns(layout: IndexLayout) -> list[str]:
    """Return the source columns used to build postings and vectors."""
    return [layout.text, "embedding"] if layout.vectors == GIVEN else [layout.text]


def _select_old_entries(entries: DataFrame, layout: IndexLayout) -> DataFrame:
    return entries.select(
        *layout.key,
        F.struct(*layout.attributes, "text_digest").alias("old"),
        "entry_length",
    )


def _join_old_and_new(
    old_entries: DataFrame, new_entries: DataFrame, layout: IndexLayout
) -> DataFrame:
    new_side = new_entries.select(
        *layout.key, F.struct(*layout.attributes, "text_digest").alias("new")
    )
    return _select_old_entries(old_entries, layout).join(
        new_side, list(layout.key), "full"
    )


def _classify_change() -> Column:
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), ADDED).when(new.isNull(), DELETED).otherwise(CHANGED)
    )
    return F.when(old.eqNullSafe(new), UNCHANGED).otherwise(change_kind)


def _apply_entry_changes(
    draft: Transaction, layout: IndexLayout, entry_pairs: DataFrame
) -> None:
    """Replace each key's `old` entry with its `new` one, reusing the postings of unchanged text.

    `entry_pairs` has the key, the old and new attributes and digest, the old `entry_length` and the new text.
    """
    delta = materialize(entry_pairs.where(_classify_change() != UNCHANGED))
    if delta.isEmpty():
        return
    is_text_unchanged = (_classify_change() == CHANGED) & F.col(
        "old.text_digest"
    ).eqNullSafe(F.col("new.text_digest"))
    delta = delta.withColumn("is_reworded", ~is_text_unchanged)
    to_delete = delta.where(F.col("old").isNotNull())
    to_insert = delta.where(F.col("new").isNotNull()).select(
        *layout.key, "new.*", *_content_columns(layout), "is_reworded"
    )
    facets_changed = F.lit(False)
    for name in layout.facets:
        facets_changed |= ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    facet_updates = delta.where(
        facets_changed & ~F.col("is_reworded") & F.col("new").isNotNull()
    )
    previous_snapshot = draft.frozen()

    def update_posting_facets() -> None:
        if not facet_updates.isEmpty():
            new_facets = facet_updates.select(
                *layout.key, *(f"new.{name}" for name in layout.facets)
            )
            updated_postings = skew_join(
                previous_snapshot.read(POSTINGS).drop(*layout.facets),
                new_facets,
                layout.key,
            )
            # The store sizes its buckets from the input, which without materializing would be the whole index.
            draft.append(
                POSTINGS,
                (
                    updated_postings
                    if is_broadcastable(updated_postings)
                    else materialize(updated_postings)
                ),
            )

    def append_entries_and_update_stats() -> None:
        update_index_stats(draft, to_delete, -1)
        update_index_stats(draft, append_entries(draft, to_insert), +1)

    writes = [
        append_entries_and_update_stats,
        lambda: draft.delete(ENTRIES, to_delete.select(*layout.key)),
        lambda: draft.delete(
            POSTINGS,
            to_delete.where(F.col("is_reworded") | facets_changed).select(*layout.key),
        ),
        lambda: append_postings(draft, to_insert.where("is_reworded")),
        update_posting_facets,
        lambda: append_vectors(draft, to_insert.where("is_reworded")),
    ]
    if layout.vectors:
        writes.append(
            lambda: draft.delete(
                VECTORS, to_delete.where("is_reworded").select(*layout.key)
            )
        )
    run_concurrently(draft.spark, writes)
