"""JSON search API for an index. Example request: `{"query": "...", "columns": ["chunk_text"], "limit": 3}`."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.json_values import (
    is_json_null,
    json_int,
    json_string,
    json_string_array,
    with_json_fields,
)
from haulsight.operators.sizing import in_shares
from haulsight.search.index import CHUNK_LAYOUT, IndexLayout, SearchIndex
from haulsight.search.lexical import search
from haulsight.search.ranking import DEFAULT_HITS
from haulsight.session import materialize
from haulsight.sources.store import Store

log = logging.getLogger(__name__)

OK = "OK"
REQUEST_LOG = "request_log"

# Hits (including their text) sorted per task when building responses.
HITS_PER_TASK = 50_000


def parse_requests(
    requests: DataFrame, layout: IndexLayout = CHUNK_LAYOUT
) -> DataFrame:
    """Return one row per distinct `request_id`, with `status` set to the first validation error or OK.

    Valid requests also have `query_text`, `result_columns` (lowercased and deduplicated) and `max_hits`.
    JSON field names are case-sensitive, and unknown fields are ignored.
    """
    query = F.col("query_text")
    columns = F.col("result_columns")
    limit = F.col("max_hits")
    raw_limit = F.col("request.limit")
    status = (
        F.when(F.col("request").isNull(), "BAD_JSON")
        .when(query.isNull(), "BAD_QUERY")
        .when(columns.isNull(), "BAD_COLUMNS")
        .when(
            ~F.forall(columns, lambda name: name.isin(layout.columns)), "UNKNOWN_COLUMN"
        )
        .when(limit.isNull() | (limit <= 0), "BAD_LIMIT")
        .otherwise(OK)
    )
    parsed_fields = {
        "query_text": json_string(F.col("request.query")),
        "result_columns": F.array_distinct(
            F.transform(json_string_array(F.col("request.columns")), F.lower)
        ),
        "max_hits": F.when(is_json_null(raw_limit), DEFAULT_HITS).otherwise(
            json_int(raw_limit)
        ),
    }
    distinct_requests = requests.select("request_id", "request_json").distinct()
    return (
        with_json_fields(
            distinct_requests, "request_json", ["query", "columns", "limit"], "request"
        )
        .withColumns(parsed_fields)
        .withColumn("status", status)
        .select(
            "request_id",
            "status",
            *(
                F.when(is_valid_request(), F.col(name)).alias(name)
                for name in parsed_fields
            ),
        )
    )


def is_valid_request() -> Column:
    return F.col("status") == OK


def request_hits(index: SearchIndex, parsed_requests: DataFrame) -> DataFrame:
    """Return `(request_id, hit_rank, key, score)` for the valid requests from `parse_requests`."""
    queries = parsed_requests.where(is_valid_request()).withColumnRenamed(
        "request_id", "query_id"
    )
    return search(index, queries).withColumnRenamed("query_id", "request_id")


def process_request_batch(
    index: SearchIndex, requests: DataFrame, store: Store
) -> DataFrame:
    """Write each request's status to `request_log`, log a warning if any are rejected, and answer the valid ones."""
    parsed_requests = store.replace(REQUEST_LOG, parse_requests(requests, index.layout))
    if rejected_count := parsed_requests.where(~is_valid_request()).count():
        log.warning(
            "%d requests were rejected (see the %s table in %s)",
            rejected_count,
            REQUEST_LOG,
            store.root,
        )
    return answer_requests(index, parsed_requests)


def answer_requests(index: SearchIndex, parsed_requests: DataFrame) -> DataFrame:
    """Return a response for each valid request from `parse_requests`, including requests with no hits.

    `response_json` is `{"results": [...]}` with one object per hit in rank order, containing exactly the requested
    columns. `hit_keys` lists each hit's key columns joined with `#`.
    """
    return build_responses(
        index,
        parsed_requests.where(is_valid_request()),
        request_hits(index, parsed_requests),
    )


def build_responses(
    index: SearchIndex, valid_requests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Build the `answer_requests` output from `valid_requests(request_id, result_columns)` and hits from any ranker."""
    layout = index.layout
    values_by_column = F.map_from_arrays(
        F.lit(layout.columns),
        F.array(*(F.col(name).cast("variant") for name in layout.columns)),
    )
    result_map = F.map_from_arrays(
        "result_columns",
        F.transform("result_columns", lambda name: values_by_column[name]),
    )
    hit_struct = F.struct(
        "hit_rank",
        F.concat_ws("#", *layout.key).alias("key"),
        F.to_json(result_map).alias("json"),
    )
    hits = materialize(hits.select("request_id", "hit_rank", *layout.key))
    enriched_hits = in_shares(
        index.describe(hits, layout.columns), "request_id", hits.count(), HITS_PER_TASK
    )
    hits_by_request = (
        valid_requests.select("request_id", "result_columns")
        .join(enriched_hits, "request_id", "left")
        .groupBy("request_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("hit_rank").isNotNull(), hit_struct))
            ).alias("hits")
        )
    )
    return hits_by_request.select(
        "request_id",
        F.size("hits").alias("hit_count"),
        F.col("hits.key").alias("hit_keys"),
        F.concat(
            F.lit('{"results":['), F.array_join("hits.json", ","), F.lit("]}")
        ).alias("response_json"),
    )
