"""Fleet queries: truck models, individual vehicles and parts."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import sql_parts as sql
from haulsight.plans.workspace import create_store
from haulsight.sources.dataset import Dataset
from haulsight.warranty import fleet, parts


def model_warranty_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute warranty cost per vehicle and mean reliability rating by model and model year."""
    data = Dataset(spark, data_dir)
    return fleet.compute_cost_by_model(data["vehicles"], data["service_records"])


MODEL_WARRANTY_COST_SQL = f"""
WITH {sql.CLAIMS_CTE},
fleet AS (
    SELECT chassis_number, min(model) AS model, min(year) AS model_year, min(reliability_rating) AS rating
    FROM vehicles WHERE chassis_number IS NOT NULL GROUP BY ALL
),
claimed AS (SELECT chassis_number, count(*) AS n, sum(service_amount) AS amount FROM claims GROUP BY ALL)
SELECT model, model_year, count(*) AS vehicle_count, count(n) AS claimed_vehicles,
    coalesce(sum(n), 0)::BIGINT AS claim_count, {sql.total("amount")} AS claim_amount,
    claim_amount / vehicle_count AS cost_per_vehicle, avg(rating) AS mean_reliability
FROM fleet LEFT JOIN claimed USING (chassis_number) GROUP BY 1, 2
"""


def top_faults_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten fault codes by warranty cost for each model."""
    data = Dataset(spark, data_dir)
    return fleet.find_costliest_faults(data["service_records"], data["vehicles"])


TOP_FAULTS_BY_MODEL_SQL = f"""
WITH {sql.MODEL_CLAIMS_CTE},
faults AS (
    SELECT model, fault_code, count(*) AS claim_count, count(DISTINCT chassis_number) AS vehicle_count,
        {sql.total("service_amount")} AS claim_amount
    FROM model_claims WHERE fault_code IS NOT NULL GROUP BY 1, 2
)
SELECT model, (row_number() OVER ranked)::INT AS fault_rank, fault_code, claim_count, vehicle_count, claim_amount,
    sum(claim_amount) OVER ranked / nullif(greatest(sum(claim_amount) OVER (PARTITION BY model), 0), 0)
        AS cumulative_share
FROM faults WINDOW ranked AS (PARTITION BY model ORDER BY claim_amount DESC, fault_code) QUALIFY fault_rank <= 10
"""


def fault_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a fault code's claim count spikes above its trailing 26-week baseline."""
    return fleet.detect_fault_spikes(Dataset(spark, data_dir)["service_records"])


FAULT_SPIKE_ALERTS_SQL = f"""
WITH {sql.CLAIMS_CTE},
weekly AS (
    SELECT fault_code, date_trunc('week', service_date)::DATE AS week_start, count(*) AS claim_count,
        {sql.total("service_amount")} AS claim_amount
    FROM claims WHERE fault_code IS NOT NULL AND service_date IS NOT NULL GROUP BY 1, 2
),
observed AS (SELECT *, min(week_start) OVER () AS first_week FROM weekly)
SELECT now.* EXCLUDE first_week,
    coalesce(sum(past.claim_count), 0) / least((now.week_start - first_week) / 7, 26) AS usual_count,
    (now.claim_count - usual_count) / sqrt(greatest(usual_count, 1)) AS z_score
FROM observed now LEFT JOIN weekly past
    ON past.fault_code = now.fault_code AND now.week_start - past.week_start BETWEEN 7 AND 182
WHERE now.week_start - first_week >= 56
GROUP BY 1, 2, 3, 4, first_week HAVING now.claim_count >= 5 AND z_score >= 3
"""


def first_claim_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Kaplan-Meier survival curve for the time from sale to first claim."""
    data = Dataset(spark, data_dir)
    return fleet.compute_claim_free_survival(
        data["vehicles"], data["vehicle_sales"], data["service_records"]
    )


FIRST_CLAIM_SURVIVAL_SQL = f"""
WITH {sql.CLAIMS_CTE}, {sql.CHASSIS_MODELS_CTE},
followed AS (
    SELECT chassis_number, model, min(sale_date) AS sold, (SELECT max(service_date) FROM service_records) AS last_day
    FROM chassis_models JOIN vehicle_sales USING (chassis_number) GROUP BY 1, 2
),
exits AS (
    SELECT model, min(service_date) AS claimed, ((coalesce(claimed, last_day) - sold) // 30)::INT AS age_period
    FROM followed LEFT JOIN claims ON claims.chassis_number = followed.chassis_number AND service_date >= sold
    WHERE sold <= last_day GROUP BY followed.chassis_number, model, sold, last_day
),
periods AS (
    SELECT model, age_period, (sum(count(*)) OVER (PARTITION BY model ORDER BY age_period DESC))::BIGINT AS at_risk,
        count(claimed) AS first_claims, count(*) - count(claimed) AS censored
    FROM exits GROUP BY 1, 2
)
SELECT *, product(1 - first_claims / at_risk) OVER (PARTITION BY model ORDER BY age_period) AS survival FROM periods
"""

_VISITS = """visits AS (
    SELECT *,
        struct_pack(service_date, service_id, service_dealer_id, service_type, fault_code, service_amount) AS visit,
        row_number() OVER (
            PARTITION BY chassis_number
            ORDER BY service_date NULLS FIRST, service_id NULLS FIRST, service_dealer_id NULLS FIRST,
                service_type NULLS FIRST, fault_code NULLS FIRST, service_amount NULLS FIRST
        ) AS place
    FROM (
        SELECT DISTINCT chassis_number, service_date, service_id, service_dealer_id, service_type, fault_code,
            service_amount
        FROM service_records WHERE chassis_number IS NOT NULL
    )
)"""


def vehicle_service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each vehicle's full service history into one nested record, in chronological order."""
    return fleet.build_service_histories(Dataset(spark, data_dir)["service_records"])


VEHICLE_SERVICE_HISTORY_SQL = f"""
WITH {_VISITS}
SELECT chassis_number, count(*) AS visit_count, count(DISTINCT service_dealer_id) AS dealer_count,
    {sql.total("service_amount")} AS total_amount, max(service_date) AS last_service_date,
    list(visit ORDER BY place) AS history
FROM visits GROUP BY chassis_number
"""


def vehicle_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vehicle's service history into pages of 100 visits, for histories too large for one record."""
    return fleet.paginate_service_histories(Dataset(spark, data_dir)["service_records"])


VEHICLE_HISTORY_PAGES_SQL = f"""
WITH {_VISITS}
SELECT chassis_number, (place + 99) // 100 AS page_number, count(*) AS visit_count,
    {sql.total("service_amount")} AS total_amount, list(visit ORDER BY place) AS history
FROM visits GROUP BY 1, 2
"""


def service_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalised table of service records with their dealer, vehicle, technician and latest prior sale."""
    data = Dataset(spark, data_dir)
    mart = fleet.build_service_mart(
        data["service_records"],
        data["dealers"],
        data["vehicles"],
        data["technicians"],
        data["vehicle_sales"],
    )
    return create_store(spark).replace("service_mart", mart)


SERVICE_MART_BUILD_SQL = """
WITH shops AS (
    SELECT dealer_id AS service_dealer_id, min(dealer_name) AS dealer_name, min(region) AS region
    FROM dealers GROUP BY 1
),
fleet AS (SELECT chassis_number, min(model) AS model, min(year) AS model_year FROM vehicles GROUP BY 1),
staff AS (
    SELECT technician_id, min(certification_level) AS certification_level, min(performance_rating) AS performance_rating
    FROM technicians GROUP BY 1
)
SELECT service_id, visits.chassis_number, service_date, service_type, service_amount, dealer_name, region, model,
    model_year, certification_level, performance_rating, sales_dealer_id,
    (service_date - sale_date)::INT AS days_since_sale
FROM (SELECT *, row_number() OVER () AS visit FROM service_records) visits
LEFT JOIN shops USING (service_dealer_id) LEFT JOIN fleet USING (chassis_number) LEFT JOIN staff USING (technician_id)
LEFT JOIN vehicle_sales ON vehicle_sales.chassis_number = visits.chassis_number AND sale_date <= service_date
QUALIFY row_number() OVER (PARTITION BY visit ORDER BY sale_date DESC, sales_dealer_id NULLS LAST) = 1
"""


def parts_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replacements by model and part, including the share made under warranty."""
    data = Dataset(spark, data_dir)
    return parts.compute_usage_by_model(data["service_records"], data["vehicles"])


PARTS_USAGE_SQL = f"""
WITH {sql.CHASSIS_MODELS_CTE}
SELECT model, part_name, count(*) AS job_count, count(*) FILTER (service_type = 'WARRANTY') AS claim_count,
    count(DISTINCT chassis_number) AS vehicle_count, claim_count / job_count AS warranty_share
FROM (SELECT *, unnest({sql.part_names_sql("parts_replaced")}) AS part_name FROM service_records)
LEFT JOIN chassis_models USING (chassis_number) GROUP BY 1, 2
"""


def parts_replaced_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four parts replaced together under warranty."""
    return parts.find_frequent_part_sets(Dataset(spark, data_dir)["service_records"])


PARTS_REPLACED_TOGETHER_SQL = f"""
WITH RECURSIVE {sql.CLAIMS_CTE},
baskets AS (SELECT {sql.part_names_sql("parts_replaced")} AS basket FROM claims WHERE len(basket) > 0),
subsets(basket, part_names) AS (
    SELECT basket, [unnest(basket)] FROM baskets
    UNION ALL
    SELECT basket, list_append(part_names, unnest([p FOR p IN basket IF p > part_names[-1]]))
    FROM subsets WHERE len(part_names) < 4
),
frequent AS (
    SELECT part_names, count(*) AS claim_count, claim_count / (SELECT count(*) FROM baskets) AS support
    FROM subsets GROUP BY 1 HAVING claim_count >= 5 AND 1000 * claim_count >= (SELECT count(*) FROM baskets)
)
SELECT sets.*, sets.support / product(singles.support) AS lift
FROM frequent sets JOIN frequent singles
    ON len(singles.part_names) = 1 AND list_contains(sets.part_names, singles.part_names[1])
WHERE len(sets.part_names) > 1 GROUP BY 1, 2, 3
"""
