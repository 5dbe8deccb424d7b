"""Dealer queries: revenue, warranty share and peer comparisons."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import sql_parts as sql
from haulsight.sources.dataset import Dataset
from haulsight.warranty import dealers, network, revenue


def _read_revenue_tables(data: Dataset) -> tuple[DataFrame, DataFrame, DataFrame]:
    return data["dealers"], data["vehicle_sales"], data["service_records"]


def dealer_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's sales, warranty, maintenance and repair revenue."""
    return revenue.compute_revenue_mix(*_read_revenue_tables(Dataset(spark, data_dir)))


DEALER_REVENUE_MIX_SQL = f"""
WITH {sql.REVENUE_FACTS_CTE}
SELECT dealer_id, dealer_name, region, {sql.REVENUE_SUMS_SQL}
FROM (SELECT *, row_number() OVER () AS dealer_row FROM dealers) LEFT JOIN facts USING (dealer_id)
GROUP BY dealer_row, dealer_id, dealer_name, region
"""


def dealer_warranty_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dealers by warranty share of revenue, flagging shares of 6% or more."""
    return revenue.rank_dealers_by_warranty_risk(
        *_read_revenue_tables(Dataset(spark, data_dir))
    )


DEALER_WARRANTY_RISK_SQL = f"""
SELECT * EXCLUDE dealer_id, {sql.percent_sql("warranty_revenue", "total_revenue")} AS warranty_pct,
    {sql.risk_flag("warranty_pct")} AS risk_flag
FROM ({DEALER_REVENUE_MIX_SQL}) WHERE total_revenue > 0
ORDER BY warranty_pct DESC, dealer_id, dealer_name NULLS LAST, region NULLS LAST LIMIT 10
"""


def dealer_warranty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 12-month warranty share per dealer and month."""
    return revenue.compute_warranty_trend(
        *_read_revenue_tables(Dataset(spark, data_dir))
    )


DEALER_WARRANTY_TREND_SQL = f"""
WITH {sql.REVENUE_FACTS_CTE},
monthly AS (
    SELECT dealer_id, date_trunc('month', day)::DATE AS month_start, {sql.REVENUE_SUMS_SQL}
    FROM facts SEMI JOIN dealers USING (dealer_id) WHERE day IS NOT NULL GROUP BY dealer_id, month_start
)
SELECT now.dealer_id, now.month_start, now.warranty_revenue, now.total_revenue,
    {sql.percent_sql("sum(past.warranty_revenue)", "sum(past.total_revenue)")} AS trailing_pct,
    {sql.risk_flag("trailing_pct")} AS risk_flag
FROM monthly now JOIN monthly past
    ON past.dealer_id = now.dealer_id AND date_diff('month', past.month_start, now.month_start) BETWEEN 0 AND 11
GROUP BY 1, 2, 3, 4
"""


def dealer_flag_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which each dealer's trailing warranty share stayed at 6% or more."""
    return revenue.find_flagged_periods(dealer_warranty_trend(spark, data_dir))


DEALER_FLAG_SPELLS_SQL = f"""
WITH trend AS ({DEALER_WARRANTY_TREND_SQL}),
normal AS (SELECT dealer_id AS cleared_id, month_start AS cleared_month FROM trend WHERE risk_flag = 'Normal')
SELECT dealer_id, min(month_start) AS first_month, max(month_start) AS last_month, cleared_month,
    max(trailing_pct) AS peak_pct, {sql.total("warranty_revenue")} AS warranty_revenue
FROM trend ASOF LEFT JOIN normal ON dealer_id = cleared_id AND month_start < cleared_month
WHERE risk_flag <> 'Normal' GROUP BY dealer_id, cleared_month
"""


def region_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and warranty share by region and year, with subtotals and a grand total."""
    return revenue.rollup_revenue_by_region(
        *_read_revenue_tables(Dataset(spark, data_dir))
    )


REGION_REVENUE_ROLLUP_SQL = f"""
WITH {sql.REVENUE_FACTS_CTE}
SELECT * EXCLUDE (maintenance_revenue, repair_revenue),
    {sql.percent_sql("warranty_revenue", "total_revenue")} AS warranty_pct
FROM (
    SELECT CASE grouping(region, revenue_year) WHEN 0 THEN 'REGION_YEAR' WHEN 1 THEN 'REGION' ELSE 'ALL' END
            AS rollup_level,
        region, revenue_year, count(DISTINCT dealer_id) AS dealer_count, {sql.REVENUE_SUMS_SQL}
    FROM (SELECT *, year(day)::INT AS revenue_year FROM facts)
    JOIN (SELECT dealer_id, min(region) AS region FROM dealers GROUP BY ALL) USING (dealer_id)
    GROUP BY ROLLUP (region, revenue_year) HAVING count(*) > 0
)
"""


def dealer_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dealer's warranty share against its regional median using a robust z-score."""
    return dealers.score_peer_outliers(
        revenue.compute_dealer_warranty_shares(
            *_read_revenue_tables(Dataset(spark, data_dir))
        )
    )


DEALER_PEER_OUTLIERS_SQL = f"""
WITH {sql.DEALER_SHARES_CTE},
centred AS (SELECT *, median(warranty_pct::DECIMAL(30, 4)) OVER (PARTITION BY region) AS middle FROM shares),
scaled AS (SELECT *, median(abs(warranty_pct - middle)) OVER (PARTITION BY region) AS deviation FROM centred)
SELECT dealer_id, region, warranty_pct, middle::DOUBLE AS region_median, deviation::DOUBLE AS region_mad,
    0.6745 * (warranty_pct - middle)::DOUBLE / nullif(region_mad, 0) AS robust_z,
    coalesce(robust_z > 3.5, false) AS is_outlier
FROM scaled
"""


def dealer_staffing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's warranty risk flag with its technician staffing metrics."""
    data = Dataset(spark, data_dir)
    return dealers.compute_staffing_risk(
        revenue.compute_dealer_warranty_shares(*_read_revenue_tables(data)),
        data["technicians"],
    )


DEALER_STAFFING_RISK_SQL = f"""
WITH {sql.DEALER_SHARES_CTE},
staff AS (
    SELECT technician_id, min(current_dealer_id) AS dealer_id, min(hire_date) AS hired,
        min(performance_rating) AS rating
    FROM technicians WHERE technician_id IS NOT NULL GROUP BY ALL
)
SELECT dealer_id, warranty_pct, risk_flag, count(technician_id) AS technician_count, avg(rating) AS mean_rating,
    count(*) FILTER (year(hired) >= 2023) AS recent_hires,
    count(*) FILTER (year(hired) >= 2023 AND rating <= 2) AS recent_low_rated
FROM shares LEFT JOIN staff USING (dealer_id) GROUP BY ALL
"""


def technician_warranty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each dealer's warranty billing by technician."""
    data = Dataset(spark, data_dir)
    return dealers.build_technician_profiles(
        data["service_records"], data["technicians"]
    )


TECHNICIAN_WARRANTY_PROFILE_SQL = f"""
WITH billing AS (
    SELECT service_dealer_id, technician_id, count(*) AS job_count,
        count(*) FILTER (service_type = 'WARRANTY') AS claim_count,
        {sql.total("service_amount", "service_type = 'WARRANTY'")} AS claim_amount
    FROM service_records WHERE service_dealer_id IS NOT NULL AND technician_id IS NOT NULL GROUP BY 1, 2
),
staff AS (
    SELECT technician_id, min(certification_level) AS certification_level, min(performance_rating) AS performance_rating
    FROM technicians GROUP BY ALL
)
SELECT billing.*,
    claim_amount / nullif(greatest(sum(claim_amount) OVER (PARTITION BY service_dealer_id), 0), 0) AS dealer_share,
    rank() OVER (PARTITION BY service_dealer_id ORDER BY claim_amount DESC)::INT AS dealer_rank,
    certification_level, performance_rating
FROM billing LEFT JOIN staff USING (technician_id)
"""


def dealer_service_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's service retention on the vehicles it sold, and identify its top competitor."""
    data = Dataset(spark, data_dir)
    return dealers.compute_service_retention(
        data["vehicle_sales"], data["service_records"]
    )


DEALER_SERVICE_RETENTION_SQL = f"""
WITH credited AS (
    SELECT sales_dealer_id, service_dealer_id, service_amount, sales_dealer_id = service_dealer_id AS retained
    FROM (SELECT *, row_number() OVER () AS visit FROM service_records) JOIN vehicle_sales USING (chassis_number)
    WHERE sale_date <= service_date AND sales_dealer_id IS NOT NULL AND service_dealer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visit ORDER BY sale_date DESC, sales_dealer_id) = 1
)
SELECT sales_dealer_id, count(*) AS visit_count, count(*) FILTER (retained) AS retained_visits,
    {sql.total("service_amount", "retained")} AS retained_amount,
    {sql.total("service_amount", "NOT retained")} AS lost_amount,
    first(service_dealer_id ORDER BY visits DESC, service_dealer_id) FILTER (NOT retained) AS top_rival_id
FROM (SELECT *, count(*) OVER (PARTITION BY sales_dealer_id, service_dealer_id) AS visits FROM credited)
GROUP BY sales_dealer_id
"""


def dealer_sale_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounts off list price by dealer and truck model."""
    data = Dataset(spark, data_dir)
    return dealers.compute_sale_discounts(data["vehicle_sales"], data["vehicles"])


DEALER_SALE_DISCOUNTS_SQL = f"""
WITH totals AS (
    SELECT sales_dealer_id, model, count(*) AS sale_count,
        {sql.total("sale_price")} AS sales_revenue, {sql.total("msrp")} AS list_value
    FROM vehicle_sales
    JOIN (SELECT chassis_number, min(model) AS model, min(msrp) AS msrp FROM vehicles GROUP BY ALL)
        USING (chassis_number)
    WHERE sales_dealer_id IS NOT NULL AND sale_price > 0 AND msrp > 0 GROUP BY 1, 2
)
SELECT *, {sql.percent_sql("list_value - sales_revenue", "list_value")} AS discount_pct,
    {sql.percent_sql("sum(list_value - sales_revenue) OVER same", "sum(list_value) OVER same")} AS model_discount_pct
FROM totals WINDOW same AS (PARTITION BY model)
"""


def claim_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dealer's claims by warranty type and status, including the denial rate."""
    return dealers.compute_status_mix(Dataset(spark, data_dir)["service_records"])


CLAIM_STATUS_MIX_SQL = f"""
WITH {sql.CLAIMS_CTE}
SELECT service_dealer_id, warranty_type,
    count(*) FILTER (claim_status = 'APPROVED') AS approved_count,
    count(*) FILTER (claim_status = 'DENIED') AS denied_count,
    count(*) FILTER (claim_status = 'PENDING') AS pending_count,
    count(*) FILTER (coalesce(claim_status, '') NOT IN ('APPROVED', 'DENIED', 'PENDING')) AS other_count,
    {sql.total("service_amount", "claim_status = 'APPROVED'")} AS approved_amount,
    {sql.total("service_amount", "claim_status = 'DENIED'")} AS denied_amount,
    denied_count / nullif(approved_count + denied_count, 0) AS denial_rate
FROM claims GROUP BY 1, 2
"""


def dealer_fault_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dealers that claim a fault code at least twice as often as the network-wide rate predicts."""
    return dealers.find_overclaimed_faults(Dataset(spark, data_dir)["service_records"])


DEALER_FAULT_EXCESS_SQL = f"""
WITH {sql.CLAIMS_CTE},
used AS (
    SELECT *, count(*) OVER (PARTITION BY service_dealer_id) * count(*) OVER (PARTITION BY fault_code) AS margins,
        count(*) OVER () AS everything
    FROM claims WHERE service_dealer_id IS NOT NULL AND fault_code IS NOT NULL
)
SELECT service_dealer_id, fault_code, count(*) AS claim_count, margins / everything AS expected_count,
    claim_count / expected_count AS excess_ratio, {sql.total("service_amount")} AS claim_amount,
    count(DISTINCT technician_id) AS technician_count
FROM used GROUP BY service_dealer_id, fault_code, margins, everything
HAVING claim_count >= 10 AND claim_count * everything >= 2 * margins
"""


def vehicles_served_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vehicles served per dealer and year, per dealer, per year and overall."""
    return dealers.estimate_vehicles_served(Dataset(spark, data_dir)["service_records"])


_HANDOVERS = f"""{sql.CLAIMS_CTE},
moves AS (
    SELECT chassis_number, service_dealer_id AS here,
        lag(service_dealer_id) OVER (PARTITION BY chassis_number ORDER BY service_date, service_dealer_id) AS there
    FROM (SELECT DISTINCT chassis_number, service_date, service_dealer_id FROM claims) WHERE COLUMNS(*) IS NOT NULL
),
handovers AS (
    SELECT here, there, count(DISTINCT chassis_number) AS weight
    FROM (FROM moves UNION ALL SELECT chassis_number, there, here FROM moves) WHERE here <> there GROUP BY ALL
)"""


def dealer_claim_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of dealers linked by consecutive warranty claims on the same vehicles."""
    return network.find_claim_rings(Dataset(spark, data_dir)["service_records"])


DEALER_CLAIM_RINGS_SQL = f"""
WITH RECURSIVE {_HANDOVERS},
links AS (FROM handovers WHERE weight >= 3),
reach(dealer_id, reached) AS (
    SELECT here, here FROM links UNION SELECT dealer_id, there FROM reach JOIN links ON reached = here
)
SELECT dealer_id, min(reached) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE here = dealer_id) AS link_count
FROM reach GROUP BY dealer_id
"""


def dealer_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from flagged dealers to dealers with warranty claims on the same vehicles."""
    data = Dataset(spark, data_dir)
    return network.propagate_risk(
        revenue.compute_dealer_warranty_shares(*_read_revenue_tables(data)),
        data["service_records"],
    )


DEALER_RISK_SPREAD_SQL = f"""
WITH RECURSIVE {_HANDOVERS}, {sql.DEALER_SHARES_CTE},
arcs AS (SELECT *, here IN (SELECT dealer_id FROM shares WHERE warranty_pct >= 6) AS flagged FROM handovers),
scores(step, dealer_id, is_flagged, risk_score) AS (
    SELECT DISTINCT 0, here, flagged, flagged::DOUBLE FROM arcs
    UNION ALL
    SELECT step + 1, here, flagged, 0.15 * flagged::DOUBLE + 0.85 * sum(weight * risk_score) / sum(weight)
    FROM scores JOIN arcs ON dealer_id = there WHERE step < 10 GROUP BY step, here, flagged
)
SELECT * EXCLUDE step FROM scores WHERE step = 10
"""
