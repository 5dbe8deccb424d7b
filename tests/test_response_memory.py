"""Response assembly scales out to more tasks as the hit count grows, keeping the size of each task bounded."""

import json
from collections import Counter

from pyspark.sql import functions as F

from haulsight.search import requests
from haulsight.search.index import build_index
from tests.builders import make_chunk, make_table_df


def test_response_assembly_bounds_hits_per_task(spark, store, large_plans, monkeypatch):
    monkeypatch.setattr(requests, "HITS_PER_TASK", 30, raising=False)
    index = build_index(
        store,
        make_table_df(
            spark, "library_chunks", [make_chunk("a.pdf", n, "pump") for n in range(5)]
        ),
    )
    request_rows = [
        (n, json.dumps({"query": "pump" if n else "seal", "columns": ["chunk_text"]}))
        for n in range(201)
    ]
    parsed_df = requests.parse_requests(
        spark.createDataFrame(request_rows, "request_id bigint, request_json string")
    )
    responses = sorted(
        requests.answer_requests(index, parsed_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert [response.hit_keys for response in responses] == [[]] + [
        ["a.pdf#0", "a.pdf#1", "a.pdf#2"]
    ] * 200
    assert all(
        json.loads(response.response_json) == {"results": [{"chunk_text": "pump"}] * 3}
        for response in responses[1:]
    )
    hits_per_task = Counter(
        response.task for response in responses for _ in response.hit_keys
    )
    assert max(hits_per_task.values()) <= 60
