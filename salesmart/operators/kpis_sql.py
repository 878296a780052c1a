"""SQL restatement (DuckDB dialect) of the KPI jobs, used to test them."""

from salesmart.operators.cleaning_sql import with_clean_star


def _holds(t: str) -> str:
    return (f"coalesce(CASE {t}.operator WHEN '>=' THEN v >= {t}.value WHEN '<=' THEN v <= {t}.value "
            f"WHEN '>' THEN v > {t}.value WHEN '<' THEN v < {t}.value WHEN '=' THEN v = {t}.value END, false)")


_KPI_VALUES_CTES = """
, base AS (
  SELECT coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0) AS r,
         coalesce(CAST(sum(gross_margin) AS DOUBLE), 0.0) AS gm,
         coalesce(CAST(sum(target_amount) AS DOUBLE), 0.0) AS tgt,
         CAST(count(DISTINCT order_id) AS DOUBLE) AS orders, CAST(count(DISTINCT employee_key) AS DOUBLE) AS reps,
         CAST(count(DISTINCT customer_key) AS DOUBLE) AS customers,
         CAST(sum(discount_pct) AS DOUBLE) AS dsum, CAST(count(discount_pct) AS DOUBLE) AS dn
  FROM c_eligible
), months AS (
  SELECT date_key // 100 AS ym, CAST(sum(sales_amount) AS DOUBLE) AS rev
  FROM c_eligible WHERE date_key IS NOT NULL GROUP BY 1
), lastm AS (
  SELECT max(rev) FILTER (WHERE pos = 1) AS c, max(rev) FILTER (WHERE pos = 2) AS p
  FROM (SELECT rev, row_number() OVER (ORDER BY ym DESC) AS pos FROM months)
), top10 AS (
  SELECT CAST(sum(rev) AS DOUBLE) AS t
  FROM (SELECT product_key, sum(sales_amount) AS rev FROM c_eligible GROUP BY 1 ORDER BY rev DESC, product_key LIMIT 10)
), vals AS (SELECT * FROM base, lastm, top10),
kv AS (
  SELECT 'KPI-001' AS kpi_id, r AS value FROM vals
  UNION ALL SELECT 'KPI-002', CASE WHEN r > 0 THEN gm / r * 100 ELSE 0.0 END FROM vals
  UNION ALL SELECT 'KPI-003', CASE WHEN coalesce(p, 0) > 0 THEN (c - p) / p * 100 ELSE 0.0 END FROM vals
  UNION ALL SELECT 'KPI-004', CASE WHEN orders > 0 THEN r / orders ELSE 0.0 END FROM vals
  UNION ALL SELECT 'KPI-005', CASE WHEN tgt > 0 THEN r / tgt * 100 ELSE 0.0 END FROM vals
  UNION ALL SELECT 'KPI-006', orders FROM vals
  UNION ALL SELECT 'KPI-007', dsum / NULLIF(dn, 0) * 100 FROM vals
  UNION ALL SELECT 'KPI-008', CASE WHEN reps > 0 THEN r / reps ELSE 0.0 END FROM vals
  UNION ALL SELECT 'KPI-009', customers FROM vals
  UNION ALL SELECT 'KPI-010', CASE WHEN r > 0 THEN coalesce(t, 0.0) / r * 100 ELSE 0.0 END FROM vals
), scorecard AS (
  SELECT kv.kpi_id, k.kpi_name, k.category, round_even(kv.value * 10000, 0) / 10000 AS value, k.unit,
         CASE WHEN k.thresholds IS NULL THEN 'INFO'
              WHEN v IS NULL THEN 'RED'
              WHEN """ + _holds("k.thresholds.excellent") + " OR " + _holds("k.thresholds.good") + """ THEN 'GREEN'
              WHEN """ + _holds("k.thresholds.warning") + """ THEN 'AMBER'
              ELSE 'RED' END AS rag_status,
         k.formula, (SELECT CAST(max(ingested_at) AS TIMESTAMP) FROM fact_sales) AS calculated_at
  FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM kv) kv
  JOIN kpi_definitions k USING (kpi_id)
)
"""

KPI_SCORECARD_SQL = with_clean_star(_KPI_VALUES_CTES + "SELECT * FROM scorecard")

KPI_DISPLAY_VALUES_SQL = with_clean_star(_KPI_VALUES_CTES + """
SELECT kpi_id, value, unit,
       CASE WHEN value IS NULL THEN NULL
            WHEN unit = 'currency' THEN '$' || format('{:,.2f}', value)
            WHEN unit = 'percentage' THEN format('{:.2f}', value) || '%'
            WHEN unit = 'count' THEN format('{:,.0f}', value)
            ELSE format('{:.4f}', value) END AS display_value
FROM scorecard
""")

KPI_CUSTOMER_ACQUISITION_RATE_SQL = with_clean_star("""
, m AS (
  SELECT CAST(year(acquisition_date) AS INTEGER) AS year, CAST(month(acquisition_date) AS INTEGER) AS month_number,
         count(*) AS new_customers
  FROM c_dim_customer WHERE acquisition_date IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT *, CAST(sum(new_customers) OVER (ORDER BY year, month_number
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_customers FROM m
)
SELECT year, month_number, new_customers, total_customers,
       round_even(CAST(new_customers AS DOUBLE) / NULLIF(total_customers, 0) * 100 * 100, 0) / 100
         AS acquisition_rate_pct
FROM t
""")

KPI_REVENUE_PER_HEADCOUNT_SQL = with_clean_star("""
SELECT r AS revenue, h AS headcount, CASE WHEN h > 0 THEN r / h ELSE 0.0 END AS revenue_per_headcount
FROM (SELECT coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0) AS r FROM c_eligible),
     (SELECT count(*) FILTER (WHERE is_active) AS h FROM c_dim_employee)
""")

REVENUE_PER_HEAD_BY_REGION_SQL = with_clean_star("""
, sold AS (SELECT employee_key, sum(sales_amount) AS rev FROM c_eligible GROUP BY employee_key)
SELECT r.region, coalesce(CAST(sum(s.rev) AS DOUBLE), 0.0) AS revenue, count(*) FILTER (WHERE e.is_active) AS headcount,
       CASE WHEN count(*) FILTER (WHERE e.is_active) > 0
            THEN coalesce(CAST(sum(s.rev) AS DOUBLE), 0.0) / count(*) FILTER (WHERE e.is_active) ELSE 0.0 END
         AS revenue_per_head
FROM c_dim_employee e LEFT JOIN c_dim_region r USING (region_key) LEFT JOIN sold s USING (employee_key)
GROUP BY r.region
""")

KPI_SCORECARD_HISTORY_SQL = with_clean_star("""
, l AS (SELECT *, date_key // 100 AS ym FROM c_eligible WHERE date_key IS NOT NULL),
m AS (
  SELECT ym, coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0) AS r,
         coalesce(CAST(sum(gross_margin) AS DOUBLE), 0.0) AS gm,
         coalesce(CAST(sum(target_amount) AS DOUBLE), 0.0) AS tgt,
         CAST(count(DISTINCT order_id) AS DOUBLE) AS orders, CAST(count(DISTINCT employee_key) AS DOUBLE) AS reps,
         CAST(count(DISTINCT customer_key) AS DOUBLE) AS customers,
         CAST(sum(discount_pct) AS DOUBLE) AS dsum, CAST(count(discount_pct) AS DOUBLE) AS dn
  FROM l GROUP BY ym
), t AS (
  SELECT ym, CAST(sum(rev) AS DOUBLE) AS t FROM (
    SELECT ym, product_key, sum(sales_amount) AS rev,
           row_number() OVER (PARTITION BY ym ORDER BY sum(sales_amount) DESC, product_key) AS pos
    FROM l GROUP BY ym, product_key) WHERE pos <= 10 GROUP BY ym
), mv AS (SELECT m.*, t.t, lag(r) OVER (ORDER BY m.ym) AS p FROM m LEFT JOIN t USING (ym)),
kv AS (
  SELECT ym, 'KPI-001' AS kpi_id, r AS value FROM mv
  UNION ALL SELECT ym, 'KPI-002', CASE WHEN r > 0 THEN gm / r * 100 ELSE 0.0 END FROM mv
  UNION ALL SELECT ym, 'KPI-003', CASE WHEN coalesce(p, 0) > 0 THEN (r - p) / p * 100 ELSE 0.0 END FROM mv
  UNION ALL SELECT ym, 'KPI-004', CASE WHEN orders > 0 THEN r / orders ELSE 0.0 END FROM mv
  UNION ALL SELECT ym, 'KPI-005', CASE WHEN tgt > 0 THEN r / tgt * 100 ELSE 0.0 END FROM mv
  UNION ALL SELECT ym, 'KPI-006', orders FROM mv
  UNION ALL SELECT ym, 'KPI-007', dsum / NULLIF(dn, 0) * 100 FROM mv
  UNION ALL SELECT ym, 'KPI-008', CASE WHEN reps > 0 THEN r / reps ELSE 0.0 END FROM mv
  UNION ALL SELECT ym, 'KPI-009', customers FROM mv
  UNION ALL SELECT ym, 'KPI-010', CASE WHEN r > 0 THEN coalesce(t, 0.0) / r * 100 ELSE 0.0 END FROM mv
)
SELECT CAST(ym // 100 AS INTEGER) AS year, CAST(ym % 100 AS INTEGER) AS month_number, kv.kpi_id, k.kpi_name,
       round_even(kv.value * 10000, 0) / 10000 AS value,
       CASE WHEN k.thresholds IS NULL THEN 'INFO'
            WHEN v IS NULL THEN 'RED'
            WHEN """ + _holds("k.thresholds.excellent") + " OR " + _holds("k.thresholds.good") + """ THEN 'GREEN'
            WHEN """ + _holds("k.thresholds.warning") + """ THEN 'AMBER'
            ELSE 'RED' END AS rag_status
FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM kv) kv
JOIN kpi_definitions k USING (kpi_id)
""")
