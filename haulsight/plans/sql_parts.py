"""Shared DuckDB SQL fragments for the reference SQL that accompanies the queries."""

CLAIMS_CTE = "claims AS (SELECT * FROM service_records WHERE service_type = 'WARRANTY')"

CHASSIS_MODELS_CTE = """chassis_models AS (
    SELECT chassis_number, min(model) AS model FROM vehicles WHERE model IS NOT NULL GROUP BY ALL
)"""

MODEL_CLAIMS_CTE = f"""{CLAIMS_CTE}, {CHASSIS_MODELS_CTE},
model_claims AS (SELECT * FROM claims JOIN chassis_models USING (chassis_number))"""

REVENUE_FACTS_CTE = """facts AS (
    SELECT sales_dealer_id AS dealer_id, sale_date AS day, 'SALE' AS kind, sale_price AS amount FROM vehicle_sales
    UNION ALL
    SELECT service_dealer_id, service_date, service_type, service_amount FROM service_records
    WHERE service_type IN ('WARRANTY', 'MAINTENANCE', 'REPAIR')
)"""

PATH_LABELS_SQL = """relative_path,
    if(regexp_matches(relative_path, '(?s)WARRANTY.POLICY'), 'WARRANTY_POLICY', 'SERVICE_GUIDE') AS document_type,
    if(document_type = 'WARRANTY_POLICY', 'Warranty Policy',
       relative_path.replace('_Service_Guide.pdf', '').replace('MODEL-', 'Model ') || ' Service Guide')
        AS document_title,
    [m FOR m IN ['T2000', 'T4000', 'T6000', 'T8000', 'T9000'] IF contains(relative_path, m)][1] AS model_number"""


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(20, 2)"


def percent_sql(part: str, whole: str) -> str:
    """Return SQL for a percentage rounded half up, using integer cents because DuckDB divides decimals as doubles."""
    part_cents, whole_cents = (
        f"(({amount}) * 100)::HUGEINT" for amount in (part, whole)
    )
    basis_points = f"sign({part_cents}) * ((20000 * abs({part_cents}) + {whole_cents}) // nullif(2 * {whole_cents}, 0))"
    return f"if({whole} > 0, ({basis_points})::DECIMAL(30, 0) * 0.01, NULL)::DECIMAL(20, 2)"


def risk_flag(pct: str) -> str:
    return f"if({pct} >= 6, '🚨 SUSPICIOUS', 'Normal')"


def terms(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def part_names_sql(parts_list: str) -> str:
    return f"list_distinct([trim(p, ' ') FOR p IN string_split(lower({parts_list}), ',') IF trim(p, ' ') <> ''])"


def json_string_sql(json_col: str, field: str) -> str:
    valid_json = f"if(json_valid({json_col}), {json_col}, NULL)"
    return f"if(json_type({valid_json}, '$.{field}') = 'VARCHAR', json_extract_string({valid_json}, '$.{field}'), NULL)"


REVENUE_SUMS_SQL = f"""{total("amount", "kind = 'SALE'")} AS sales_revenue,
    {total("amount", "kind = 'WARRANTY'")} AS warranty_revenue,
    {total("amount", "kind = 'MAINTENANCE'")} AS maintenance_revenue,
    {total("amount", "kind = 'REPAIR'")} AS repair_revenue,
    {total("amount")} AS total_revenue"""

DEALER_SHARES_CTE = f"""{REVENUE_FACTS_CTE},
shares AS (
    SELECT *, {percent_sql("warranty_revenue", "total_revenue")} AS warranty_pct, {risk_flag("warranty_pct")} AS risk_flag
    FROM (SELECT dealer_id, {REVENUE_SUMS_SQL} FROM facts GROUP BY dealer_id)
    JOIN (SELECT dealer_id, min(region) AS region FROM dealers GROUP BY ALL) USING (dealer_id)
    WHERE total_revenue > 0
)"""

LIBRARY_CTE = """entries AS (
    SELECT struct_pack(relative_path, chunk_index) AS key, chunk_text AS text, * FROM library_chunks
)"""

# Reads `entries(key, text, ...)` and `queries(query_id, query_text, ...)`; defines `scored(query_id, key, score, entry)`.
BM25_SCORES_CTE = f"""bags AS (SELECT key, {terms("text")} AS words FROM entries),
postings AS (
    SELECT key, term, dl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT key, len(words) AS dl, unnest(words) AS term FROM bags) GROUP BY key, term, dl
),
sums AS (
    SELECT query_id, key, sum(
        ln(1 + ((SELECT count(*) FROM bags) - df + 0.5) / (df + 0.5))
        * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avg(len(words)) FROM bags)))
    ) AS score
    FROM (SELECT query_id, unnest(list_distinct({terms("query_text")})) AS term FROM queries)
    JOIN postings USING (term) GROUP BY query_id, key
),
scored AS (SELECT sums.*, entries AS entry FROM sums JOIN entries USING (key))"""


def top_hits_sql(scores_table: str, limit: str = "coalesce(max_hits, 3)") -> str:
    """Return SQL that selects the top `limit` rows of `scores_table` per row of `queries` and adds `hit_rank`."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, key))::INT AS hit_rank
    FROM {scores_table} JOIN queries USING (query_id) QUALIFY hit_rank <= {limit}"""


def vocabulary_sql(chunks_table: str) -> str:
    return f"""
    SELECT term, count(DISTINCT (relative_path, chunk_index)) AS chunk_count,
        count(DISTINCT relative_path) AS document_count, count(*) AS occurrences
    FROM (SELECT relative_path, chunk_index, unnest({terms("chunk_text")}) AS term FROM {chunks_table}) GROUP BY term"""
