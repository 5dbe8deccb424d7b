"""Queries for building, searching, refreshing and evaluating search indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.documents.library import RESULT_COLUMNS, SAMPLE_QUESTION, search_passages
from haulsight.plans import sql_parts as sql
from haulsight.plans.documents import TEXT_SPLIT_SQL
from haulsight.plans.workspace import build_library_index, create_store
from haulsight.search import quality, refresh, requests, semantic, service
from haulsight.search.context import search_documents_with_context
from haulsight.search.hybrid import hybrid_search
from haulsight.search.index import CHUNK_LAYOUT, GIVEN, build_index
from haulsight.search.lexical import search
from haulsight.search.notes import build_notes_index
from haulsight.search.vector_index import build_vector_index
from haulsight.sources.dataset import Dataset

_SAVED_QUESTIONS = (
    f"{sql.LIBRARY_CTE}, queries AS (FROM search_queries), {sql.BM25_SCORES_CTE}"
)


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the library index with its five attributes, and return its vocabulary."""
    return build_library_index(Dataset(spark, data_dir)).vocabulary()


SEARCH_INDEX_BUILD_SQL = sql.vocabulary_sql("library_chunks")


def documentation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three library passages for a sample diagnostic query."""
    return search_passages(
        build_library_index(Dataset(spark, data_dir)), SAMPLE_QUESTION
    )


DOCUMENTATION_SEARCH_SQL = f"""
WITH {sql.LIBRARY_CTE}, queries AS (SELECT 0 AS query_id, '{SAMPLE_QUESTION}' AS query_text, 3 AS max_hits),
{sql.BM25_SCORES_CTE}
SELECT hit_rank, entry.chunk_text, entry.document_title, entry.model_number FROM ({sql.top_hits_sql("scored")})
"""


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k passages for each saved query, ranked by BM25."""
    data = Dataset(spark, data_dir)
    return search(build_library_index(data), data["search_queries"])


SEARCH_TOP_K_SQL = f"WITH {_SAVED_QUESTIONS} SELECT query_id, hit_rank, key.*, score FROM ({sql.top_hits_sql('scored')})"


def search_attribute_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k passages for each saved query, filtered by its document type and truck model."""
    data = Dataset(spark, data_dir)
    filters = ("document_type", "model_number")
    index = build_library_index(data)
    hits = index.describe(search(index, data["search_queries"], filters), filters)
    return hits.select("query_id", "hit_rank", *CHUNK_LAYOUT.key, *filters, "score")


SEARCH_ATTRIBUTE_FILTER_SQL = f"""
WITH {_SAVED_QUESTIONS},
eligible AS (
    SELECT scored.* FROM scored JOIN queries USING (query_id)
    WHERE (document_type IS NULL OR document_type = entry.document_type)
        AND (model_number IS NULL OR model_number = entry.model_number)
)
SELECT query_id, hit_rank, key.*, entry.document_type, entry.model_number, score FROM ({sql.top_hits_sql("eligible")})
"""


def search_hits_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k documents for each saved query, each with its best passage and the adjacent passages."""
    data = Dataset(spark, data_dir)
    return search_documents_with_context(
        build_library_index(data), data["search_queries"]
    )


SEARCH_HITS_WITH_CONTEXT_SQL = f"""
WITH {_SAVED_QUESTIONS},
best_chunks AS (
    SELECT *, count(*) OVER document AS matching_chunks FROM scored
    WINDOW document AS (PARTITION BY query_id, key.relative_path)
    QUALIFY row_number() OVER (document ORDER BY round(score, 6) DESC, key) = 1
),
hits AS (SELECT query_id, hit_rank, key.*, score, matching_chunks FROM ({sql.top_hits_sql("best_chunks")}))
SELECT hits.*, earlier.chunk_text AS previous_text, later.chunk_text AS next_text
FROM hits
LEFT JOIN library_chunks earlier
    ON earlier.relative_path = hits.relative_path AND earlier.chunk_index = hits.chunk_index - 1
LEFT JOIN library_chunks later
    ON later.relative_path = hits.relative_path AND later.chunk_index = hits.chunk_index + 1
"""


def technician_notes_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service records whose technician notes best match each saved query."""
    data = Dataset(spark, data_dir)
    columns = ("service_id", "technician_notes")
    index = build_notes_index(
        create_store(spark), data["service_records"], data["search_queries"]
    )
    return index.describe(search(index, data["search_queries"]), columns).select(
        "query_id", "hit_rank", *columns, "score"
    )


TECHNICIAN_NOTES_SEARCH_SQL = f"""
WITH entries AS (
    SELECT DISTINCT struct_pack(service_id, technician_notes) AS key, technician_notes AS text
    FROM service_records WHERE service_id IS NOT NULL AND technician_notes IS NOT NULL
),
queries AS (SELECT query_id, query_text, max_hits FROM search_queries), {sql.BM25_SCORES_CTE}
SELECT query_id, hit_rank, key.*, score FROM ({sql.top_hits_sql("sums")})
"""


def _valid_vectors_sql(vectors: str) -> str:
    return f"""(
        SELECT *, [coalesce(x, 0)::DOUBLE FOR x IN embedding] AS vector FROM {vectors}
        WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
            AND len([x FOR x IN embedding IF x <> 0]) > 0
    )"""


_COSINES = f"""cosines AS (
    SELECT query_id, key, list_cosine_similarity(question.vector, chunk.vector) AS score
    FROM {_valid_vectors_sql("queries")} question JOIN {_valid_vectors_sql("entries")} chunk ON len(question.vector) = len(chunk.vector)
)"""


def search_vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k passages for each saved query, ranked by cosine similarity."""
    data = Dataset(spark, data_dir)
    return semantic.nearest(
        data["library_chunks"], data["search_queries"], CHUNK_LAYOUT.key
    )


SEARCH_VECTOR_TOP_K_SQL = f"""
WITH {sql.LIBRARY_CTE}, queries AS (FROM search_queries), {_COSINES}
SELECT query_id, hit_rank, key.*, score AS cosine FROM ({sql.top_hits_sql("cosines")})
"""


def search_vector_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a vector index of the library and return ten approximate nearest neighbours per saved query."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    queries = data["search_queries"].select(
        "query_id", "embedding", F.lit(10).alias("max_hits")
    )
    return build_vector_index(store, data["library_chunks"], CHUNK_LAYOUT.key).search(
        queries
    )


def search_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k passages for each saved query using hybrid lexical and vector search."""
    data = Dataset(spark, data_dir)
    return hybrid_search(build_library_index(data, GIVEN), data["search_queries"])


SEARCH_HYBRID_SQL = f"""
WITH {_SAVED_QUESTIONS}, {_COSINES},
by_words AS (SELECT query_id, key, hit_rank AS lexical_rank FROM ({sql.top_hits_sql("sums", "100")})),
by_meaning AS (SELECT query_id, key, hit_rank AS vector_rank FROM ({sql.top_hits_sql("cosines", "100")})),
fused AS (
    SELECT *, coalesce(1 / (60 + lexical_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
    FROM by_words FULL JOIN by_meaning USING (query_id, key)
)
SELECT query_id, hit_rank, key.*, lexical_rank, vector_rank, score FROM ({sql.top_hits_sql("fused")})
"""


def search_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw JSON request and return its parsed fields or its rejection reason."""
    return requests.parse_requests(Dataset(spark, data_dir)["search_requests"])


SEARCH_REQUEST_VALIDATION_SQL = f"""
WITH parsed AS (
    SELECT request_id, if(json_valid(request_json), request_json, NULL)::JSON AS body,
        {sql.json_string_sql("request_json", "query")} AS words,
        [lower(c) FOR c IN json_extract_string(body, '$.columns[*]')] AS wanted,
        CASE coalesce(json_type(body, '$.limit'), 'NULL')
            WHEN 'NULL' THEN 3 WHEN 'UBIGINT' THEN try_cast(body ->> '$.limit' AS INT)
        END AS depth,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'BAD_JSON'
            WHEN words IS NULL THEN 'BAD_QUERY'
            WHEN list_distinct(json_type(body, '$.columns[*]')) <> ['VARCHAR'] THEN 'BAD_COLUMNS'
            WHEN NOT list_has_all({CHUNK_LAYOUT.columns}, wanted) THEN 'UNKNOWN_COLUMN'
            WHEN coalesce(depth, 0) <= 0 THEN 'BAD_LIMIT'
            ELSE 'OK'
        END AS status
    FROM (SELECT DISTINCT request_id, request_json FROM search_requests)
)
SELECT request_id, status, if(status = 'OK', words, NULL) AS query_text,
    if(status = 'OK', [c FOR c, i IN wanted IF list_position(wanted, c) = i], NULL) AS result_columns,
    if(status = 'OK', depth, NULL) AS max_hits
FROM parsed
"""

ANSWERED_REQUESTS = f"""{sql.LIBRARY_CTE},
queries AS (SELECT request_id AS query_id, * FROM ({SEARCH_REQUEST_VALIDATION_SQL}) WHERE status = 'OK'),
{sql.BM25_SCORES_CTE}, hits AS ({sql.top_hits_sql("scored")})"""


def search_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON response for each valid request, containing only the requested columns."""
    data = Dataset(spark, data_dir)
    return requests.process_request_batch(
        build_library_index(data), data["search_requests"], create_store(spark)
    )


SEARCH_RESPONSE_SQL = f"""
WITH {ANSWERED_REQUESTS},
answers AS (
    SELECT request_id, list(key.relative_path || '#' || key.chunk_index ORDER BY hit_rank) AS found,
        list(map(result_columns, [json_extract(to_json(entry), c) FOR c IN result_columns]) ORDER BY hit_rank)
            AS results
    FROM hits GROUP BY request_id
)
SELECT request_id, coalesce(len(found), 0)::INT AS hit_count, coalesce(found, []) AS hit_keys,
    json_object('results', coalesce(results, []))::VARCHAR AS response_json
FROM queries LEFT JOIN answers USING (request_id)
"""


def search_service_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each saved query as a JSON request with its vector and filters, and return the hybrid search responses."""
    data = Dataset(spark, data_dir)
    payload = F.struct(
        F.col("query_text").alias("query"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.struct("document_type", "model_number").alias("filter"),
        F.lit(list(RESULT_COLUMNS)).alias("columns"),
        F.col("max_hits").alias("limit"),
    )
    requests_df = data["search_queries"].select(
        F.col("query_id").alias("request_id"), F.to_json(payload).alias("request_json")
    )
    responses_df = service.call_service(build_library_index(data, GIVEN), requests_df)
    return responses_df.select(
        F.col("request_id").alias("query_id"), "hit_count", "hit_keys", "response_json"
    )


def _filtered_scores_sql(scores: str) -> str:
    return f"""(
        SELECT query_id, key, score FROM {scores} JOIN queries q USING (query_id) JOIN entries e USING (key)
        WHERE (q.document_type IS NULL OR q.document_type = e.document_type)
            AND (q.model_number IS NULL OR q.model_number = e.model_number)
    )"""


SEARCH_SERVICE_CALL_SQL = f"""
WITH {_SAVED_QUESTIONS}, {_COSINES},
fused AS (
    SELECT query_id, key, sum(1 / (60 + hit_rank)) AS score
    FROM (FROM ({sql.top_hits_sql(_filtered_scores_sql("sums"), "100")}) UNION ALL FROM ({sql.top_hits_sql(_filtered_scores_sql("cosines"), "100")}))
    GROUP BY query_id, key
),
answers AS (
    SELECT query_id, list(relative_path || '#' || chunk_index ORDER BY hit_rank) AS found,
        list(struct_pack(chunk_text, document_title, model_number) ORDER BY hit_rank) AS results
    FROM (SELECT query_id, key, hit_rank FROM ({sql.top_hits_sql("fused")})) JOIN entries USING (key) GROUP BY query_id
)
SELECT query_id, coalesce(len(found), 0)::INT AS hit_count, coalesce(found, []) AS hit_keys,
    json_object('results', coalesce(results, []))::VARCHAR AS response_json
FROM queries LEFT JOIN answers USING (query_id)
"""


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the library, apply the change feed to the stored index, and return each chunk's change type."""
    data = Dataset(spark, data_dir)
    store = create_store(spark)
    before = build_index(store, data["library_chunks"])
    after = refresh.refresh_from_changes(store, data["chunk_changes"])
    return refresh.compare_versions(before, after).drop("document_type", "model_number")


CHANGED_LIBRARY = """changed_library AS (
    FROM (
        FROM (SELECT *, false AS is_deleted FROM library_chunks UNION ALL BY NAME FROM chunk_changes)
        QUALIFY row_number() OVER (PARTITION BY relative_path, chunk_index ORDER BY change_seq DESC NULLS LAST) = 1
    ) WHERE NOT is_deleted
)"""

SEARCH_INDEX_REFRESH_SQL = f"""
WITH {CHANGED_LIBRARY}
SELECT relative_path, chunk_index,
    CASE
        WHEN was.chunk_index IS NULL THEN 'ADDED'
        WHEN now.chunk_index IS NULL THEN 'DELETED'
        WHEN [was.chunk_text, was.document_type, was.document_title, was.model_number]
            IS DISTINCT FROM [now.chunk_text, now.document_type, now.document_title, now.model_number] THEN 'CHANGED'
        ELSE 'UNCHANGED'
    END AS change_kind,
    now.document_title, len({sql.terms("now.chunk_text")}) AS term_count,
    len(list_distinct({sql.terms("now.chunk_text")})) AS distinct_terms
FROM library_chunks was FULL JOIN changed_library now USING (relative_path, chunk_index)
"""


def search_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary terms: those that appear in search requests but in no document."""
    data = Dataset(spark, data_dir)
    return quality.find_unknown_terms(data["library_chunks"], data["search_requests"])


SEARCH_UNKNOWN_TERMS_SQL = f"""
WITH asked AS (
    SELECT DISTINCT request_id, requested_at::DATE AS day,
        unnest({sql.terms(sql.json_string_sql("request_json", "query"))}) AS term
    FROM search_requests
),
marked AS (SELECT *, term IN (SELECT unnest({sql.terms("chunk_text")}) FROM library_chunks) AS known FROM asked)
SELECT term, count(*) AS request_count, count(*) FILTER (NOT answered) AS unanswered_count,
    min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, bool_or(known) OVER (PARTITION BY request_id) AS answered FROM marked) WHERE NOT known GROUP BY term
"""


def search_passage_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether searching for each benchmark passage retrieves a document that contains it."""
    data = Dataset(spark, data_dir)
    return quality.evaluate_passage_recall(
        create_store(spark), data["documents"], data["benchmark"]
    )


SEARCH_PASSAGE_RECALL_SQL = f"""
WITH entries AS (SELECT struct_pack(doc_id, chunk_index) AS key, chunk_text AS text FROM ({TEXT_SPLIT_SQL})),
queries AS (SELECT item_id AS query_id, text AS query_text, 3 AS max_hits FROM benchmark), {sql.BM25_SCORES_CTE},
hits AS (SELECT query_id AS item_id, hit_rank, key.doc_id FROM ({sql.top_hits_sql("sums")})),
containing AS (SELECT item_id, doc_id FROM benchmark JOIN documents ON contains(documents.text, benchmark.text))
SELECT item_id,
    (SELECT count(*) FROM containing WHERE item_id = item.item_id) AS containing_documents,
    (SELECT doc_id FROM hits WHERE item_id = item.item_id AND hit_rank = 1) AS top_doc_id,
    (SELECT min(hit_rank) FROM hits JOIN containing USING (item_id, doc_id) WHERE item_id = item.item_id)
        AS first_relevant_rank
FROM benchmark item
"""


def index_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily change feed lag metrics, including how many changes miss the index's one-hour freshness target."""
    return quality.compute_feed_lag(Dataset(spark, data_dir)["chunk_changes"])


INDEX_FEED_LAG_SQL = """
WITH lags AS (
    SELECT DISTINCT change_seq, changed_at::DATE AS change_day,
        floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS seconds,
        EXISTS (
            FROM chunk_changes newer
            WHERE newer.relative_path = own.relative_path AND newer.chunk_index = own.chunk_index
                AND newer.change_seq > own.change_seq AND newer.received_at < own.received_at
        ) AS was_overtaken
    FROM chunk_changes own
)
SELECT change_day, count(*) AS change_count, count(*) FILTER (seconds > 3600) AS over_target,
    max(seconds) AS max_lag_seconds, list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_lag_seconds,
    count(*) FILTER (was_overtaken) AS overtaken
FROM lags GROUP BY change_day
"""
