"""Queries that flag warranty claims using rule-based checks and the document library."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import sql_parts as sql
from haulsight.plans.workspace import build_library_index, create_store
from haulsight.sources.dataset import Dataset
from haulsight.warranty import cases, claim_checks, compliance, guides, policy_terms


def repeat_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat claims for the same fault on the same vehicle within 30 days."""
    return claim_checks.find_repeated_repairs(
        Dataset(spark, data_dir)["service_records"]
    )


REPEAT_REPAIRS_SQL = f"""
WITH {sql.CLAIMS_CTE},
repairs AS (
    SELECT chassis_number, fault_code, service_date, min(service_dealer_id) AS service_dealer_id
    FROM claims GROUP BY ALL
)
SELECT now.*, past.service_date AS previous_date, past.service_dealer_id AS previous_dealer_id,
    (now.service_date - past.service_date)::INT AS days_between,
    coalesce(now.service_dealer_id = past.service_dealer_id, false) AS same_dealer
FROM repairs now ASOF JOIN repairs past
    ON now.chassis_number = past.chassis_number AND now.fault_code = past.fault_code
    AND now.service_date > past.service_date
WHERE days_between <= 30
"""


def double_billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claims billed under different service IDs."""
    return claim_checks.find_double_billing(Dataset(spark, data_dir)["service_records"])


DOUBLE_BILLED_CLAIMS_SQL = f"""
WITH {sql.CLAIMS_CTE}
SELECT chassis_number, service_date, fault_code, service_amount, count(DISTINCT service_id) AS claim_count,
    list_sort(list(DISTINCT service_id)) AS service_ids, count(DISTINCT service_dealer_id) AS dealer_count,
    (service_amount * (claim_count - 1))::DECIMAL(20, 2) AS excess_amount
FROM claims
WHERE service_id IS NOT NULL AND chassis_number IS NOT NULL AND service_date IS NOT NULL AND service_amount > 0
GROUP BY 1, 2, 3, 4 HAVING claim_count > 1
"""


def inflated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that exceed twice the median amount for their fault code and truck model."""
    dataset = Dataset(spark, data_dir)
    return claim_checks.find_inflated_amounts(
        dataset["service_records"], dataset["vehicles"]
    )


INFLATED_CLAIMS_SQL = f"""
WITH {sql.MODEL_CLAIMS_CTE}
SELECT service_id, service_dealer_id, model, fault_code, service_amount, count(*) OVER peers AS peer_count,
    median(service_amount::DECIMAL(11, 3)) OVER peers AS peer_median
FROM model_claims WHERE fault_code IS NOT NULL AND service_amount > 0
WINDOW peers AS (PARTITION BY model, fault_code) QUALIFY service_amount > 2 * peer_median
"""


def copied_claim_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dealers that reuse the same technician note on claims for different vehicles."""
    return claim_checks.find_copied_notes(Dataset(spark, data_dir)["service_records"])


COPIED_CLAIM_NOTES_SQL = rf"""
WITH {sql.CLAIMS_CTE}
SELECT service_dealer_id, trim(regexp_replace(lower(technician_notes), '[ \t\r\n]+', ' ', 'g'), ' ') AS note_text,
    count(DISTINCT chassis_number) AS vehicle_count, count(DISTINCT technician_id) AS technician_count,
    count(*) AS claim_count, {sql.total("service_amount")} AS claim_amount
FROM claims WHERE service_dealer_id IS NOT NULL AND chassis_number IS NOT NULL AND note_text <> ''
GROUP BY 1, 2 HAVING vehicle_count >= 3
"""


def odometer_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service visits with a lower odometer reading than the vehicle's previous visit."""
    return claim_checks.find_odometer_rollbacks(
        Dataset(spark, data_dir)["service_records"]
    )


ODOMETER_ROLLBACKS_SQL = """
WITH readings AS (
    SELECT chassis_number, service_date, max(mileage) AS mileage,
        count(*) FILTER (service_type = 'WARRANTY') > 0 AS has_claim
    FROM service_records WHERE mileage IS NOT NULL GROUP BY 1, 2
)
SELECT now.chassis_number, now.service_date, now.mileage, past.service_date AS previous_date,
    past.mileage AS previous_mileage, past.mileage::BIGINT - now.mileage AS miles_lost, now.has_claim
FROM readings now ASOF JOIN readings past
    ON now.chassis_number = past.chassis_number AND now.service_date > past.service_date
WHERE miles_lost > 0
"""


def claim_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that are inconsistent with the sales, technician or payment records."""
    dataset = Dataset(spark, data_dir)
    return claim_checks.find_inconsistent_claims(
        dataset["service_records"], dataset["vehicle_sales"], dataset["technicians"]
    )


CLAIM_CONSISTENCY_CHECKS_SQL = f"""
WITH {sql.CLAIMS_CTE},
sold AS (SELECT chassis_number, min(sale_date) AS first_sale FROM vehicle_sales GROUP BY ALL),
staff AS (
    SELECT technician_id, min(hire_date) AS hired, list_distinct(list(current_dealer_id)) AS employers
    FROM technicians GROUP BY technician_id
)
SELECT service_id, chassis_number, service_dealer_id, technician_id,
    coalesce(service_date < first_sale, false) AS before_sale,
    coalesce(service_date < hired, false) AS before_hire,
    coalesce(len(employers) > 0 AND NOT list_contains(employers, service_dealer_id), false) AS foreign_technician,
    coalesce(claim_status = 'APPROVED' AND customer_pay = 'Y', false) AS paid_twice
FROM claims LEFT JOIN sold USING (chassis_number) LEFT JOIN staff USING (technician_id)
WHERE before_sale OR before_hire OR foreign_technician OR paid_twice
"""


def claims_without_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims on vehicles that had gone more than a year without maintenance."""
    dataset = Dataset(spark, data_dir)
    return claim_checks.find_claims_without_maintenance(
        dataset["service_records"], dataset["vehicle_sales"]
    )


CLAIMS_WITHOUT_MAINTENANCE_SQL = f"""
WITH {sql.CLAIMS_CTE},
care AS (
    SELECT chassis_number AS cared_for, service_date AS day FROM service_records WHERE service_type = 'MAINTENANCE'
    UNION SELECT chassis_number, min(sale_date) FROM vehicle_sales GROUP BY 1
)
SELECT *, (service_date - last_care_date)::INT AS days_without_maintenance
FROM (
    SELECT service_id, chassis_number, service_date, service_dealer_id, service_amount,
        (SELECT max(day) FROM care WHERE cared_for = chassis_number AND day <= service_date) AS last_care_date
    FROM claims
)
WHERE days_without_maintenance > 365
"""


def technician_double_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a technician appears on claims from more than one dealer."""
    return claim_checks.find_multi_dealer_technician_days(
        Dataset(spark, data_dir)["service_records"]
    )


TECHNICIAN_DOUBLE_PRESENCE_SQL = f"""
WITH {sql.CLAIMS_CTE}
SELECT technician_id, service_date, count(DISTINCT service_dealer_id) AS dealer_count, count(*) AS claim_count,
    {sql.total("service_amount")} AS claim_amount
FROM claims WHERE technician_id IS NOT NULL AND service_date IS NOT NULL AND service_dealer_id IS NOT NULL
GROUP BY 1, 2 HAVING dealer_count > 1
"""


def claim_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate claim amount quantiles per fault code, for use as thresholds on new claims."""
    return claim_checks.compute_amount_quantiles(
        Dataset(spark, data_dir)["service_records"]
    )


_CLAIMED_FAULTS = f"""{sql.MODEL_CLAIMS_CTE},
faults AS (
    SELECT model, fault_code, count(*) AS claim_count, {sql.total("service_amount")} AS claim_amount
    FROM model_claims WHERE fault_code IS NOT NULL GROUP BY 1, 2
)"""

_COVERING_CHUNKS = f"""{_CLAIMED_FAULTS},
covering AS (
    SELECT model, fault_code, relative_path, lower(chunk_text) AS text
    FROM faults JOIN (SELECT *, unnest(list_distinct({sql.terms("chunk_text")})) AS term FROM library_chunks)
        ON model_number = model AND term = lower(fault_code) AND document_type = 'SERVICE_GUIDE'
)"""


def claim_guide_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top-ranked service guide passages for each claimed model and fault code."""
    dataset = Dataset(spark, data_dir)
    return guides.search_guide_passages(
        build_library_index(dataset),
        guides.aggregate_claimed_faults(
            dataset["service_records"], dataset["vehicles"]
        ),
    )


CLAIM_GUIDE_PASSAGES_SQL = f"""
WITH {_CLAIMED_FAULTS}, {sql.LIBRARY_CTE},
queries AS (
    SELECT *, [model, fault_code] AS query_id, fault_code || ' diagnostic procedure' AS query_text, 3 AS max_hits
    FROM faults
),
{sql.BM25_SCORES_CTE},
eligible AS (FROM scored WHERE entry.document_type = 'SERVICE_GUIDE' AND entry.model_number = query_id[1])
SELECT model, fault_code, hit_rank, claim_count, key.*, score FROM ({sql.top_hits_sql("eligible")})
"""


def fault_guide_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service guide coverage and claim totals per model and fault code, including uncovered faults."""
    dataset = Dataset(spark, data_dir)
    return guides.compute_guide_coverage(
        dataset["library_chunks"],
        guides.aggregate_claimed_faults(
            dataset["service_records"], dataset["vehicles"]
        ),
    )


FAULT_GUIDE_COVERAGE_SQL = f"""
WITH {_COVERING_CHUNKS}
SELECT faults.*, count(relative_path) AS chunk_count, count(DISTINCT relative_path) AS guide_count
FROM faults LEFT JOIN covering USING (model, fault_code) GROUP BY ALL
"""


def claim_parts_not_in_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parts billed under warranty that the service guides never mention alongside the claimed fault."""
    dataset = Dataset(spark, data_dir)
    return guides.find_unsupported_parts(
        dataset["service_records"], dataset["vehicles"], dataset["library_chunks"]
    )


CLAIM_PARTS_NOT_IN_GUIDE_SQL = f"""
WITH {_COVERING_CHUNKS},
billed AS (SELECT *, unnest({sql.part_names_sql("parts_replaced")}) AS part_name FROM model_claims),
unsupported AS (
    SELECT model, fault_code, part_name
    FROM (SELECT DISTINCT model, fault_code, part_name FROM billed) JOIN covering USING (model, fault_code)
    GROUP BY ALL HAVING NOT bool_or(contains(text, part_name))
)
SELECT service_dealer_id, model, fault_code, part_name, count(*) AS claim_count,
    count(DISTINCT chassis_number) AS vehicle_count
FROM billed JOIN unsupported USING (model, fault_code, part_name) GROUP BY ALL
"""


def claim_policy_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each claim against the policy terms and service guides, citing the relevant passages."""
    dataset = Dataset(spark, data_dir)
    return compliance.evaluate_claim_compliance(
        dataset["service_records"],
        dataset["vehicles"],
        dataset["vehicle_sales"],
        dataset["library_chunks"],
    )


def claim_edition_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate claims as in `claim_policy_compliance`, using the policy edition in effect on the vehicle's sale date."""
    dataset = Dataset(spark, data_dir)
    tables = (
        dataset[name]
        for name in ("service_records", "vehicles", "vehicle_sales", "library_chunks")
    )
    return compliance.evaluate_claim_compliance(
        *tables, editions=dataset["policy_editions"]
    )


def policy_clause_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct warranty policy sentence to the compliance rule that parses it; null if none does."""
    return policy_terms.compute_clause_coverage(
        Dataset(spark, data_dir)["library_chunks"]
    )


def dealer_audit_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dealer's audit case: flagged claim counts and amount, and the warranty percentage excluding them."""
    return cases.build_audit_cases(
        create_store(spark), Dataset(spark, data_dir).typed_tables()
    )


DEALER_AUDIT_CASES_SQL = rf"""
WITH {sql.DEALER_SHARES_CTE},
inflated AS ({INFLATED_CLAIMS_SQL}), copied AS ({COPIED_CLAIM_NOTES_SQL}), doubled AS ({DOUBLE_BILLED_CLAIMS_SQL}),
repeats AS ({REPEAT_REPAIRS_SQL}), rollbacks AS ({ODOMETER_ROLLBACKS_SQL}),
checked AS (
    SELECT service_dealer_id AS dealer_id, service_amount, [
        EXISTS (FROM inflated x WHERE x.fault_code = c.fault_code AND x.service_amount = c.service_amount
            AND x.model = (SELECT min(model) FROM vehicles WHERE chassis_number = c.chassis_number)),
        coalesce(service_date < (SELECT min(sale_date) FROM vehicle_sales WHERE chassis_number = c.chassis_number)
            OR service_date < (SELECT min(hire_date) FROM technicians WHERE technician_id = c.technician_id)
            OR (SELECT bool_and(current_dealer_id <> c.service_dealer_id) FROM technicians
                WHERE technician_id = c.technician_id)
            OR claim_status = 'APPROVED' AND customer_pay = 'Y', false),
        chassis_number IS NOT NULL AND EXISTS (FROM copied x WHERE x.service_dealer_id = c.service_dealer_id
            AND note_text = trim(regexp_replace(lower(c.technician_notes), '[ \t\r\n]+', ' ', 'g'), ' ')),
        EXISTS (FROM doubled x WHERE x.chassis_number = c.chassis_number AND x.service_date = c.service_date
            AND x.fault_code IS NOT DISTINCT FROM c.fault_code AND x.service_amount = c.service_amount
            AND c.service_id > service_ids[1]),
        EXISTS (FROM repeats x WHERE x.chassis_number = c.chassis_number AND x.service_date = c.service_date
            AND x.fault_code = c.fault_code),
        EXISTS (FROM rollbacks x WHERE x.chassis_number = c.chassis_number AND x.service_date = c.service_date)
    ] AS met
    FROM service_records c WHERE service_type = 'WARRANTY'
)
SELECT dealer_id, warranty_pct, risk_flag, count(met) AS claim_count,
    {", ".join(f"count(*) FILTER (met[{index}]) AS {name}_count" for index, name in enumerate(cases.CHECKS, 1))},
    count(*) FILTER (list_bool_or(met)) AS questioned_count,
    {sql.total("service_amount", "list_bool_or(met)")} AS questioned_amount,
    {sql.percent_sql("warranty_revenue - questioned_amount", "total_revenue - questioned_amount")} AS adjusted_pct
FROM shares LEFT JOIN checked USING (dealer_id) GROUP BY 1, 2, 3, warranty_revenue, total_revenue
"""
