"""SQL restatement (DuckDB dialect) of what the writing jobs report, used to test them."""

import re

from salesmart.operators.cleaning_sql import CLEAN_STAR_CTES, with_clean_star
from salesmart.operators.quality_sql import VALIDATE_STAR_SELECT
from salesmart.operators.semantic_sql import (
    CATEGORY_TREEMAP_SQL,
    GROSS_MARGIN_TREND_SQL,
    PRODUCT_MARGIN_SCATTER_SQL,
    REGION_KPI_TABLE_SQL,
    REGION_VS_TARGET_SQL,
    REVENUE_BY_CATEGORY_SQL,
    REVENUE_BY_CHANNEL_MONTHLY_SQL,
    REVENUE_BY_COUNTRY_SQL,
    REVENUE_BY_SEGMENT_SQL,
    REVENUE_MOM_COMBO_SQL,
    REVENUE_TREND_WITH_AVERAGE_SQL,
    REVENUE_YOY_WATERFALL_SQL,
    TOP_PRODUCT_NAMES_SQL,
)

CLEAN_STAR_LOAD_SQL = with_clean_star("""
SELECT 'dim_date' AS table_name, count(*) AS rows_written FROM c_dim_date
UNION ALL SELECT 'dim_product', count(*) FROM c_dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM c_dim_customer
UNION ALL SELECT 'dim_employee', count(*) FROM c_dim_employee
UNION ALL SELECT 'dim_region', count(*) FROM c_dim_region
UNION ALL SELECT 'fact_sales', count(*) FROM c_fact_sales
""")

_GATE = f"""
, report AS ({VALIDATE_STAR_SELECT}),
gate AS (
  SELECT CAST(count(*) FILTER (WHERE NOT passed AND severity = 'ERROR') AS INTEGER) AS error_checks_failed,
         CAST(count(*) FILTER (WHERE NOT passed AND severity = 'WARNING') AS INTEGER) AS warning_checks_failed
  FROM report
)
"""

GATED_PUBLISH_SQL = with_clean_star(_GATE + """
SELECT error_checks_failed = 0 AS published, error_checks_failed, warning_checks_failed FROM gate
""")

DAILY_REFRESH_SQL = with_clean_star(_GATE + """
SELECT 'publish' AS stage, CASE WHEN error_checks_failed = 0 THEN 'ok' ELSE 'failed' END AS status FROM gate
UNION ALL
SELECT 'kpis', CASE WHEN error_checks_failed = 0 THEN 'ok' ELSE 'skipped' END FROM gate
""")

KPI_REPORTS_EXPORT_SQL = with_clean_star("""
SELECT 'kpi_results' AS dataset, (SELECT count(*) FROM kpi_definitions
                                  WHERE kpi_id IN ('KPI-001', 'KPI-002', 'KPI-003', 'KPI-004', 'KPI-005', 'KPI-006',
                                                   'KPI-007', 'KPI-008', 'KPI-009', 'KPI-010')) AS rows_written
UNION ALL SELECT 'kpi_monthly_trend', (SELECT count(*) FROM (SELECT DISTINCT d.year, d.month_number, d.month_name,
                                       d.quarter FROM c_eligible f JOIN c_dim_date d USING (date_key)))
UNION ALL SELECT 'top_products', (SELECT least(count(DISTINCT product_key), 20) FROM c_eligible)
UNION ALL SELECT 'top_customers', (SELECT least(count(DISTINCT customer_key), 20) FROM c_eligible)
UNION ALL SELECT 'regional_performance', (SELECT count(DISTINCT region_key) FROM c_eligible)
""")


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS dataset, (SELECT count(*) FROM ({sql})) AS rows_written"


def _inner(sql: str) -> str:
    """The statement without its trailing whitespace, usable as a subquery."""
    return sql.strip()


DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS dataset, CAST(1 AS BIGINT) AS rows_written"
     for t in ["tile_revenue", "tile_gross_margin", "tile_target_attainment", "tile_avg_order_value"]]
    + [_count(n, _inner(q)) for n, q in [
        ("revenue_trend_with_average", REVENUE_TREND_WITH_AVERAGE_SQL),
        ("revenue_by_category", REVENUE_BY_CATEGORY_SQL),
        ("revenue_by_country", REVENUE_BY_COUNTRY_SQL),
        ("revenue_by_segment", REVENUE_BY_SEGMENT_SQL),
        ("revenue_mom_combo", REVENUE_MOM_COMBO_SQL),
        ("revenue_yoy_waterfall", REVENUE_YOY_WATERFALL_SQL),
        ("gross_margin_trend", GROSS_MARGIN_TREND_SQL),
        ("revenue_by_channel_monthly", REVENUE_BY_CHANNEL_MONTHLY_SQL),
        ("region_kpi_table", REGION_KPI_TABLE_SQL),
        ("region_vs_target", REGION_VS_TARGET_SQL),
        ("top_product_names", TOP_PRODUCT_NAMES_SQL),
        ("product_margin_scatter", PRODUCT_MARGIN_SCATTER_SQL),
        ("category_treemap", CATEGORY_TREEMAP_SQL),
    ]]
)

FACT_PARTITIONED_WRITE_SQL = with_clean_star("""
SELECT substr(CAST(date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(date_key AS VARCHAR), 5, 2) AS year_month,
       count(*) AS line_count
FROM c_fact_sales GROUP BY 1
""")

FACT_SALES_UPSERT_SQL = """
SELECT * FROM fact_sales
QUALIFY row_number() OVER (PARTITION BY sales_key ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST) = 1
"""

DIM_CUSTOMER_UPSERT_SQL = """
SELECT * FROM dim_customer
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY extracted_at DESC NULLS LAST) = 1
"""

DIM_PRODUCT_UPSERT_SQL = """
SELECT * FROM dim_product
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY extracted_at DESC NULLS LAST) = 1
"""

STREAMING_DAILY_REVENUE_SQL = with_clean_star("""
SELECT date_key, CAST(sum(sales_amount) AS DOUBLE) AS revenue, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM c_eligible GROUP BY date_key
""")

MANAGER_TEAM_REVENUE_SQL = "WITH RECURSIVE " + CLEAN_STAR_CTES + """,
links AS (
  SELECT DISTINCT e.employee_key AS member, m.employee_key AS ancestor
  FROM c_dim_employee e JOIN c_dim_employee m ON e.manager_id = m.employee_id
),
pairs(member, ancestor) AS (
  SELECT member, ancestor FROM links
  UNION
  SELECT p.member, l.ancestor FROM pairs p JOIN links l ON l.member = p.ancestor
),
cyclic AS (SELECT DISTINCT member FROM pairs WHERE member = ancestor),
rootless AS (
  SELECT member FROM cyclic UNION SELECT p.member FROM pairs p JOIN cyclic c ON p.ancestor = c.member
),
own AS (SELECT employee_key, sum(sales_amount) AS rev FROM c_eligible GROUP BY employee_key)
SELECT e.employee_key,
       (SELECT count(*) FROM pairs p WHERE p.ancestor = e.employee_key AND p.member <> e.employee_key) AS reports,
       CASE WHEN e.employee_key IN (SELECT member FROM rootless) THEN NULL
            ELSE CAST((SELECT count(*) FROM pairs p WHERE p.member = e.employee_key AND p.ancestor <> e.employee_key)
                      AS INTEGER) END AS depth,
       coalesce(CAST(coalesce((SELECT rev FROM own o WHERE o.employee_key = e.employee_key), 0)
                     + coalesce((SELECT sum(o.rev) FROM pairs p JOIN own o ON o.employee_key = p.member
                                 WHERE p.ancestor = e.employee_key AND p.member <> e.employee_key), 0) AS DOUBLE), 0.0)
         AS team_revenue
FROM c_dim_employee e
"""


def _delta_export(since: str) -> str:
    """The clean star twice, the second time from the rows known before ``since``, compared by key."""
    old = re.sub(r"\b(c_dim_\w+|c_fact_sales|c_eligible|p_typed|f_cur|f_typed|f_flags|f_class)\b", r"old_\1", CLEAN_STAR_CTES)
    for table, known in {"fact_sales": "ingested_at", "dim_date": "extracted_at", "dim_product": "extracted_at",
                         "dim_customer": "extracted_at"}.items():
        old = re.sub(rf"FROM {table}\b", f"FROM (SELECT * FROM {table} WHERE {known} < TIMESTAMP '{since}')", old)
    parts = []
    for table, key in {"dim_date": "date_key", "dim_product": "product_key", "dim_customer": "customer_key",
                       "dim_employee": "employee_key", "dim_region": "region_key", "fact_sales": "sales_key"}.items():
        new = f"(SELECT {key} AS k, n FROM c_{table} n)"
        parts.append(f"""
SELECT '{table}' AS table_name, change, count(*) FILTER (change = found) AS row_count
FROM (SELECT CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'removed'
                  WHEN o.o::VARCHAR <> n.n::VARCHAR THEN 'changed' END AS found
      FROM {new} n FULL JOIN {new.replace('c_', 'old_c_').replace(', n FROM', ', o FROM').replace(' n)', ' o)')} o USING (k)),
     (VALUES ('added'), ('changed'), ('removed')) v(change) GROUP BY change""")
    return f"WITH {CLEAN_STAR_CTES},\n{old}\n" + "\nUNION ALL".join(parts)


STAR_DELTA_EXPORT_SQL = _delta_export("2024-01-01 00:00:00")
