"""Basic queries, each demonstrating one built-in Spark relational operator or scalar function.

They show the Spark equivalents of common warehouse SQL and specify behavior that differs between engines: null
ordering, rounding, division by zero, wildcards and JSON.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.documents.labels import POLICY_PATTERN
from haulsight.functions.json_values import (
    cast_json,
    json_as_text,
    with_json_keys,
    with_json_fields,
)
from haulsight.functions.money import MONEY_TYPE, sum_money
from haulsight.operators.joins import enrich
from haulsight.plans import sql_parts as sql
from haulsight.plans.workspace import create_store
from haulsight.sources.dataset import Dataset
from haulsight.warranty.records import (
    MAINTENANCE,
    REPAIR,
    WARRANTY,
    filter_claims,
    is_claim,
)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows and columns of `library_chunks`."""
    return Dataset(spark, data_dir)["library_chunks"]


TABLE_SCAN_SQL = "FROM library_chunks"


def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warranty claims to a table, overwriting any existing one, and read it back."""
    claims = filter_claims(Dataset(spark, data_dir)["service_records"])
    claim_amounts = claims.select(
        "service_id", "service_date", "fault_code", "service_amount"
    )
    return create_store(spark).replace("claims", claim_amounts)


CREATE_TABLE_AS_SQL = f"WITH {sql.CLAIMS_CTE} SELECT service_id, service_date, fault_code, service_amount FROM claims"


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project sales to a ledger schema using column aliases, a literal and an expression."""
    return Dataset(spark, data_dir)["vehicle_sales"].select(
        F.col("sales_dealer_id").alias("dealer_id"),
        F.lit("SALE").alias("kind"),
        F.year("sale_date").alias("sale_year"),
        F.col("sale_price").alias("amount"),
    )


PROJECT_ALIAS_SQL = """
SELECT sales_dealer_id AS dealer_id, 'SALE' AS kind, year(sale_date)::INT AS sale_year, sale_price AS amount
FROM vehicle_sales
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warranty claims with a positive amount on vehicles with at least 100,000 miles."""
    service_records = Dataset(spark, data_dir)["service_records"]
    high_mileage_claims = service_records.where(
        is_claim() & (F.col("service_amount") > 0) & (F.col("mileage") >= 100_000)
    )
    return high_mileage_claims.select(
        "service_id", "chassis_number", "service_amount", "mileage"
    )


FILTER_COMPARE_SQL = f"""
WITH {sql.CLAIMS_CTE}
SELECT service_id, chassis_number, service_amount, mileage FROM claims WHERE service_amount > 0 AND mileage >= 100000
"""


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged PDF paths that match the policy pattern. `%` matches any sequence and `_` any single character."""
    path = F.col("relative_path")
    files = Dataset(spark, data_dir)["staged_documents"]
    return files.select(path).where(path.like(POLICY_PATTERN) & path.like("%.pdf"))


FILTER_LIKE_SQL = r"""
SELECT relative_path FROM staged_documents WHERE regexp_full_match(relative_path, '(?s).*WARRANTY.POLICY.*\.pdf')
"""


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each service record by payer (default `OTHER`) and bill size (null unless the amount is positive)."""
    amount = F.col("service_amount")
    payer = (
        F.when(F.col("customer_pay") == "Y", "CUSTOMER")
        .when(is_claim(), "MANUFACTURER")
        .otherwise("OTHER")
    )
    bill_size = (
        F.when(amount >= 5000, "LARGE")
        .when(amount >= 1000, "MEDIUM")
        .when(amount > 0, "SMALL")
    )
    return Dataset(spark, data_dir)["service_records"].select(
        "service_id", payer.alias("payer"), bill_size.alias("bill_size")
    )


CASE_WHEN_SQL = """
SELECT service_id,
    CASE WHEN customer_pay = 'Y' THEN 'CUSTOMER' WHEN service_type = 'WARRANTY' THEN 'MANUFACTURER'
        ELSE 'OTHER' END AS payer,
    CASE WHEN service_amount >= 5000 THEN 'LARGE' WHEN service_amount >= 1000 THEN 'MEDIUM'
        WHEN service_amount > 0 THEN 'SMALL' END AS bill_size
FROM service_records
"""


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast MSRP to integer and string, and year to string. Spark's integer cast truncates, so MSRP is rounded first."""
    return Dataset(spark, data_dir)["vehicles"].select(
        "chassis_number",
        F.round("msrp").cast("int").alias("whole_msrp"),
        F.col("msrp").cast("string").alias("msrp_text"),
        F.col("year").cast("string").alias("year_text"),
    )


CAST_TYPES_SQL = """
SELECT chassis_number, msrp::INT AS whole_msrp, msrp::VARCHAR AS msrp_text, year::VARCHAR AS year_text FROM vehicles
"""


def named_subqueries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and claims for each year with at least one sale, using Spark SQL CTEs."""
    dataset = Dataset(spark, data_dir)
    return spark.sql(
        _SALES_AND_CLAIMS_BY_YEAR,
        sales=dataset["vehicle_sales"],
        service=dataset["service_records"],
    )


_SALES_AND_CLAIMS_BY_YEAR = """
WITH sold AS (SELECT CAST(year(sale_date) AS INT) AS calendar_year, count(*) AS sale_count FROM {sales} GROUP BY 1),
claimed AS (
    SELECT CAST(year(service_date) AS INT) AS calendar_year, count(*) AS filed
    FROM {service} WHERE service_type = 'WARRANTY' GROUP BY 1
)
SELECT calendar_year, sale_count, coalesce(filed, 0) AS claim_count
FROM sold LEFT JOIN claimed USING (calendar_year) WHERE calendar_year IS NOT NULL
"""

NAMED_SUBQUERIES_SQL = _SALES_AND_CLAIMS_BY_YEAR.format(
    sales="vehicle_sales", service="service_records"
)


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join dealers to their sale and service job counts, which are null when there is no match."""
    dataset = Dataset(spark, data_dir)
    sale_counts = (
        dataset["vehicle_sales"]
        .groupBy("sales_dealer_id")
        .count()
        .toDF("dealer_id", "sales")
    )
    job_counts = (
        dataset["service_records"]
        .groupBy("service_dealer_id")
        .count()
        .toDF("dealer_id", "jobs")
    )
    return enrich(
        dataset["dealers"],
        [(sale_counts, ["dealer_id"]), (job_counts, ["dealer_id"])],
        "left",
    )


LEFT_JOIN_SQL = """
SELECT *, nullif((SELECT count(*) FROM vehicle_sales WHERE sales_dealer_id = dealer_id), 0) AS sales,
    nullif((SELECT count(*) FROM service_records WHERE service_dealer_id = dealer_id), 0) AS jobs
FROM dealers
"""


def lateral_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each service record's parts list into one row per raw entry, with its 0-based index."""
    part_entries = F.posexplode(F.split("parts_replaced", ",")).alias(
        "part_index", "part_entry"
    )
    return Dataset(spark, data_dir)["service_records"].select(
        "service_id", part_entries
    )


LATERAL_FLATTEN_SQL = """
SELECT service_id, (generate_subscripts(entries, 1) - 1)::INT AS part_index, unnest(entries) AS part_entry
FROM (SELECT service_id, string_split(parts_replaced, ',') AS entries FROM service_records)
"""


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service records."""
    return Dataset(spark, data_dir)["service_records"].agg(
        F.count("*").alias("row_count")
    )


COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM service_records"


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales revenue per selling dealer."""
    sales = Dataset(spark, data_dir)["vehicle_sales"]
    return sales.groupBy("sales_dealer_id").agg(
        sum_money("sale_price").alias("sales_revenue")
    )


GROUPED_SUM_SQL = f"SELECT sales_dealer_id, {sql.total('sale_price')} AS sales_revenue FROM vehicle_sales GROUP BY 1"


def conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum service revenue per dealer in a single pass, with one column per service type."""
    revenue_aggs = (
        sum_money("service_amount", F.col("service_type") == service_type).alias(
            f"{service_type.lower()}_revenue"
        )
        for service_type in (WARRANTY, MAINTENANCE, REPAIR)
    )
    return (
        Dataset(spark, data_dir)["service_records"]
        .groupBy("service_dealer_id")
        .agg(*revenue_aggs)
    )


CONDITIONAL_SUM_SQL = f"""
SELECT * EXCLUDE (sales_revenue, total_revenue) FROM (
    SELECT service_dealer_id, {sql.REVENUE_SUMS_SQL}
    FROM (SELECT service_dealer_id, service_type AS kind, service_amount AS amount FROM service_records) GROUP BY 1
)
"""


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort library chunks by document type, model, path and index, nulls last. Spark defaults to nulls first."""
    chunks = Dataset(spark, data_dir)["library_chunks"].select(
        "document_type", "model_number", "relative_path", "chunk_index"
    )
    return chunks.orderBy(*(F.asc_nulls_last(name) for name in chunks.columns))


SORT_MULTI_KEY_SQL = """
SELECT document_type, model_number, relative_path, chunk_index FROM library_chunks ORDER BY ALL NULLS LAST
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten warranty claims by amount without a full sort."""
    claims = filter_claims(
        Dataset(spark, data_dir)["service_records"], "service_amount"
    )
    tiebreakers = (
        F.asc_nulls_last(name) for name in ("service_id", "service_dealer_id")
    )
    return (
        claims.select("service_id", "service_dealer_id", "service_amount")
        .orderBy(F.desc("service_amount"), *tiebreakers)
        .limit(10)
    )


TOP_K_SQL = f"""
WITH {sql.CLAIMS_CTE}
SELECT service_id, service_dealer_id, service_amount FROM claims WHERE service_amount IS NOT NULL
ORDER BY service_amount DESC, service_id NULLS LAST, service_dealer_id NULLS LAST LIMIT 10
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union sales and service visits into one event table. Columns are matched by position and duplicates are kept."""
    dataset = Dataset(spark, data_dir)
    sales = dataset["vehicle_sales"].select(
        "chassis_number",
        F.col("sale_date").alias("event_date"),
        F.lit("SALE").alias("event"),
    )
    return sales.union(
        dataset["service_records"].select(
            "chassis_number", "service_date", "service_type"
        )
    )


UNION_ALL_SQL = """
SELECT chassis_number, sale_date AS event_date, 'SALE' AS event FROM vehicle_sales
UNION ALL SELECT chassis_number, service_date, service_type FROM service_records
"""


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, replacing null prices with 0."""
    price = F.coalesce("sale_price", F.lit(0)).cast(MONEY_TYPE).alias("price")
    return Dataset(spark, data_dir)["vehicle_sales"].select(
        "chassis_number", "sale_date", price
    )


COALESCE_DEFAULT_SQL = "SELECT chassis_number, sale_date, ifnull(sale_price, 0)::DECIMAL(20, 2) AS price FROM vehicle_sales"


def nullif_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service record's cost per mile. Zero mileage yields null to avoid a division-by-zero error."""
    cost_per_mile = F.col("service_amount").cast("double") / F.nullif(
        "mileage", F.lit(0)
    )
    return Dataset(spark, data_dir)["service_records"].select(
        "service_id", cost_per_mile.alias("cost_per_mile")
    )


NULLIF_GUARD_SQL = "SELECT service_id, service_amount::DOUBLE / nullif(mileage, 0) AS cost_per_mile FROM service_records"


def decimal_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's service revenue and warranty percentage using decimal arithmetic."""
    total = (
        F.col("warranty_revenue")
        + F.col("maintenance_revenue")
        + F.col("repair_revenue")
    )
    warranty_pct = F.try_divide(F.col("warranty_revenue") * 100, total)
    return conditional_sum(spark, data_dir).select(
        "service_dealer_id",
        total.cast(MONEY_TYPE).alias("service_revenue"),
        warranty_pct.cast(MONEY_TYPE).alias("warranty_pct"),
    )


DECIMAL_ARITHMETIC_SQL = f"""
SELECT service_dealer_id, (warranty_revenue + maintenance_revenue + repair_revenue)::DECIMAL(20, 2) AS service_revenue,
    {sql.percent_sql("warranty_revenue * sign(service_revenue)", "abs(service_revenue)")} AS warranty_pct
FROM ({CONDITIONAL_SUM_SQL})
"""


def round_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale prices in thousands, rounded to two decimal places with ties away from zero."""
    price_thousands = (
        F.round(F.col("sale_price") / 1000, 2).cast(MONEY_TYPE).alias("price_thousands")
    )
    return Dataset(spark, data_dir)["vehicle_sales"].select(
        "chassis_number", "sale_price", price_thousands
    )


ROUND_DECIMAL_SQL = """
SELECT chassis_number, sale_price, round(sale_price * 0.001, 2)::DECIMAL(20, 2) AS price_thousands FROM vehicle_sales
"""


def string_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each staged file's display name by removing `.pdf` and replacing underscores with spaces (no regex)."""
    display_name = F.replace(
        F.replace("relative_path", F.lit(".pdf")), F.lit("_"), F.lit(" ")
    )
    return Dataset(spark, data_dir)["staged_documents"].select(
        "relative_path", display_name.alias("display_name")
    )


STRING_REPLACE_SQL = """
SELECT relative_path, relative_path.replace('.pdf', '').replace('_', ' ') AS display_name FROM staged_documents
"""


def string_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate model and engine type into a vehicle description; null if either is null."""
    description = F.concat("model", F.lit(" with "), "engine_type")
    return Dataset(spark, data_dir)["vehicles"].select(
        "chassis_number", description.alias("description")
    )


STRING_CONCAT_SQL = "SELECT chassis_number, model || ' with ' || engine_type AS description FROM vehicles"


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each service record's technician notes, in code points."""
    service_records = Dataset(spark, data_dir)["service_records"]
    return service_records.select(
        "service_id", F.length("technician_notes").alias("note_length")
    )


STRING_LENGTH_SQL = "SELECT service_id, length(technician_notes)::INT AS note_length FROM service_records"


def object_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each saved search query as a JSON request."""
    request = F.struct(
        F.col("query_text").alias("query"),
        F.lit(["chunk_text"]).alias("columns"),
        F.col("max_hits").alias("limit"),
    )
    request_json = F.to_json(request, {"ignoreNullFields": "false"})
    return Dataset(spark, data_dir)["search_queries"].select(
        "query_id", request_json.alias("request_json")
    )


OBJECT_LITERAL_SQL = """
SELECT query_id, to_json({'query': query_text, 'columns': ['chunk_text'], 'limit': max_hits})::VARCHAR AS request_json
FROM search_queries
"""


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-level keys of each parser output without a schema; null if it is not a JSON object."""
    parsed_documents = Dataset(spark, data_dir)["parsed_documents"]
    return with_json_keys(parsed_documents, "parser_output", "members").select(
        "relative_path", "members"
    )


_PARSER_ANSWERS = "(SELECT *, if(json_valid(parser_output), parser_output, NULL)::JSON AS answer FROM parsed_documents)"

PARSE_JSON_SQL = f"""
SELECT relative_path, if(json_type(answer) = 'OBJECT', list_sort(list_distinct(json_keys(answer))), NULL) AS members
FROM {_PARSER_ANSWERS}
"""


def json_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page count and error from each parser output by JSON path."""
    parsed_documents = Dataset(spark, data_dir)["parsed_documents"]
    return with_json_fields(
        parsed_documents, "parser_output", ["metadata", "error"], "answer"
    ).select(
        "relative_path",
        cast_json(F.col("answer.metadata"), "int", "$.pageCount").alias("page_count"),
        json_as_text(F.col("answer.error")).alias("error"),
    )


JSON_MEMBER_SQL = f"""
SELECT relative_path, try_cast(answer ->> '$.metadata.pageCount' AS INT) AS page_count, answer ->> '$.error' AS error
FROM {_PARSER_ANSWERS}
"""


def variant_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract parser output fields as strings. JSON strings are unquoted and objects are returned as JSON text."""
    parsed_documents = Dataset(spark, data_dir)["parsed_documents"]
    return with_json_fields(
        parsed_documents, "parser_output", ["content", "metadata"], "answer"
    ).select(
        "relative_path",
        json_as_text(F.col("answer.content")).alias("content"),
        json_as_text(F.col("answer.metadata")).alias("metadata_json"),
    )


VARIANT_TO_STRING_SQL = f"""
SELECT relative_path, answer ->> '$.content' AS content, answer ->> '$.metadata' AS metadata_json FROM {_PARSER_ANSWERS}
"""
