"""Streaming jobs that update a search index from a change feed and serve search requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulsight.operators.joins import filter_new_rows
from haulsight.search.index import SearchIndex
from haulsight.search.quality import TARGET_LAG
from haulsight.search.refresh import apply_changes
from haulsight.search.requests import (
    REQUEST_LOG,
    is_valid_request,
    parse_requests,
    request_hits,
)
from haulsight.session import materialize
from haulsight.sources.store import Store, Transaction
from haulsight.streaming.sink import start_stream

REJECTED_REQUESTS = "rejected_requests"
REQUEST_HITS = "request_hits"


def maintain_index(
    change_stream: DataFrame,
    store: Store,
    target_lag: timedelta = TARGET_LAG,
    keep_running: bool = True,
) -> StreamingQuery:
    """Apply a possibly out-of-order change stream to the store's index. Searches see only committed versions.

    The trigger interval is half of `target_lag`, leaving the other half for processing. If `keep_running` is False,
    the stream processes the available input and stops, which suits an external scheduler.
    """
    return start_stream(
        change_stream,
        store,
        "maintain_index",
        apply_changes,
        target_lag / 2 if keep_running else None,
    )


def answer_requests(
    request_stream: DataFrame,
    index: SearchIndex,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Answer each `request_id` once, however late a duplicate arrives, and quarantine rejected requests."""

    def answer_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_requests_df = batch_df.select("request_id", "request_json").distinct()
        if txn.has_rows(REQUEST_LOG):
            new_requests_df = materialize(new_requests_df)
            new_requests_df = materialize(
                filter_new_rows(
                    new_requests_df,
                    txn.read(REQUEST_LOG, near=new_requests_df),
                    ["request_id"],
                )
            )
        parsed_df = parse_requests(new_requests_df, index.layout)
        txn.ensure_keyed(REQUEST_LOG, parsed_df, ["request_id"])
        parsed_df = txn.append(REQUEST_LOG, parsed_df)
        txn.append(
            REJECTED_REQUESTS,
            parsed_df.where(~is_valid_request())
            .select("request_id", "status")
            .join(new_requests_df, "request_id"),
        )
        txn.append(REQUEST_HITS, request_hits(index, parsed_df))

    return start_stream(request_stream, store, "answer_requests", answer_batch, every)
