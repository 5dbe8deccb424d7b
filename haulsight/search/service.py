"""JSON search API: hybrid keyword and vector search with attribute filters.

    {"query": "oxygen sensor", "vector": [0.1, ...], "filter": {"model_number": "T2000"},
     "columns": ["chunk_text"], "limit": 3}

Only `columns` is required. A null filter value matches all rows, and a limit of 0 or less returns no hits.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.json_values import (
    is_json_null,
    cast_json,
    json_int,
    json_string,
    json_string_array,
    with_json_fields,
)
from haulsight.search.hybrid import hybrid_search
from haulsight.search.index import SearchIndex
from haulsight.search.ranking import DEFAULT_HITS
from haulsight.search.requests import OK, is_valid_request, build_responses
from haulsight.session import materialize

_REQUEST_FIELDS = ("query", "vector", "filter", "columns", "limit")


def call_service(index: SearchIndex, requests: DataFrame | str) -> DataFrame:
    """Process a single JSON request, or each distinct row of a `(request_id, request_json)` DataFrame.

    Returns `(request_id, status, hit_count, hit_keys, response_json)`. An invalid request has no hits, and its
    response is `{"error": status}`.
    """
    if isinstance(requests, str):
        requests = index.spark.createDataFrame(
            pa.table({"request_id": [0], "request_json": [requests]})
        )
    parsed_df = materialize(_parse_service_requests(index, requests))
    valid_df = parsed_df.where(is_valid_request())
    filter_counts = valid_df.agg(
        *(F.count(name).alias(name) for name in index.layout.filterable)
    ).first()
    active_filters = [name for name in index.layout.filterable if filter_counts[name]]
    hits_df = hybrid_search(
        index, valid_df.withColumnRenamed("request_id", "query_id"), active_filters
    )
    responses_df = build_responses(
        index, valid_df, hits_df.withColumnRenamed("query_id", "request_id")
    )
    error_json = F.to_json(F.struct(F.col("status").alias("error")))
    errors_df = parsed_df.where(~is_valid_request()).select(
        "request_id", "status", F.lit(0), F.array(), error_json
    )
    return responses_df.select(
        "request_id", F.lit(OK).alias("status"), *responses_df.columns[1:]
    ).union(errors_df)


def _parse_service_requests(index: SearchIndex, requests_df: DataFrame) -> DataFrame:
    """Parse each request into query columns and a `status` holding its first validation error, or OK."""
    layout = index.layout
    column_types = dict(index.entries.dtypes)
    query, vector, filters, columns, limit = (
        F.col(f"request.{name}") for name in _REQUEST_FIELDS
    )
    filter_entries = F.map_entries(cast_json(filters, "map<string, variant>"))

    def filter_value(name: str) -> Column:
        return F.get(
            F.filter(filter_entries, lambda entry: F.lower(entry["key"]) == name), 0
        )["value"]

    def is_invalid_filter(name: str) -> Column:
        is_scalar = ~F.schema_of_variant(filter_value(name)).rlike("^(ARRAY|OBJECT)")
        return (
            ~F.is_variant_null(filter_value(name))
            & filter_value(name).isNotNull()
            & ~(is_scalar & F.isnotnull(name))
        )

    query_columns = {
        "query_text": json_string(query),
        "embedding": cast_json(vector, "array<double>"),
        "result_columns": F.array_distinct(
            F.transform(json_string_array(columns), F.lower)
        ),
        "max_hits": F.when(is_json_null(limit), DEFAULT_HITS).otherwise(
            json_int(limit)
        ),
        **{
            name: filter_value(name).try_cast(column_types[name])
            for name in layout.filterable
        },
    }
    status = (
        F.when(F.col("request").isNull(), "BAD_JSON")
        .when(F.col("query_text").isNull() & ~is_json_null(query), "BAD_QUERY")
        .when(F.col("embedding").isNull() & ~is_json_null(vector), "BAD_VECTOR")
        .when(F.col("result_columns").isNull(), "BAD_COLUMNS")
        .when(
            ~F.forall("result_columns", lambda name: name.isin(layout.columns)),
            "UNKNOWN_COLUMN",
        )
        .when(
            F.exists(
                filter_entries,
                lambda entry: ~F.lower(entry["key"]).isin(layout.filterable),
            ),
            "UNKNOWN_FILTER",
        )
        .when(
            F.greatest(
                filter_entries.isNull() & ~is_json_null(filters),
                *map(is_invalid_filter, layout.filterable),
            ),
            "BAD_FILTER",
        )
        .when(F.col("max_hits").isNull(), "BAD_LIMIT")
        .otherwise(OK)
    )
    distinct_df = requests_df.select("request_id", "request_json").distinct()
    parsed_df = with_json_fields(
        distinct_df, "request_json", _REQUEST_FIELDS, "request"
    ).withColumns(query_columns)
    return parsed_df.select("request_id", status.alias("status"), *query_columns)
