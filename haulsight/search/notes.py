"""A search index over technician notes, used to find similar past jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.search.index import IndexLayout, SearchIndex, build_index
from haulsight.sources.store import Store

NOTE_LAYOUT = IndexLayout(
    key=("note_number",), text="technician_notes", attributes=("service_id",)
)


def build_notes_index(
    store: Store, service_records: DataFrame, queries: DataFrame | None = None
) -> SearchIndex:
    """Index each distinct (service ID, note) pair. See `build_index` for `queries`.

    Service IDs are not unique, so a note's natural key is its ID and text together. Numbering the notes in that order
    gives a compact surrogate key that breaks ties the same way.
    """
    natural_key = ["service_id", "technician_notes"]
    notes = (
        service_records.select(*natural_key)
        .dropna()
        .distinct()
        .repartitionByRange(*natural_key)
        .sortWithinPartitions(*natural_key)
    )
    return build_index(
        store,
        notes.withColumn("note_number", F.monotonically_increasing_id()),
        NOTE_LAYOUT,
        queries,
    )
