"""SQL restatement (DuckDB dialect) of the semantic model and dashboard datasets, used to test them."""

from salesmart.operators.cleaning_sql import with_clean_star

_LINES = """
, lines AS (
  SELECT f.*, d.full_date, d.year, d.quarter, d.month_number, p.category, p.sub_category, p.brand, p.product_name,
         c.segment, c.industry, c.customer_name, r.region, r.country, r.sub_region, r.city,
         e.department, e.job_title, e.full_name
  FROM c_eligible f
  LEFT JOIN c_dim_date d USING (date_key) LEFT JOIN c_dim_product p USING (product_key)
  LEFT JOIN c_dim_customer c USING (customer_key) LEFT JOIN c_dim_region r USING (region_key)
  LEFT JOIN c_dim_employee e USING (employee_key)
)
"""

MEASURES_BY_DIMENSION_SQL = with_clean_star(_LINES + """
, g AS (
  SELECT region, segment, category, CAST(sum(sales_amount) AS DOUBLE) AS revenue,
         CAST(sum(gross_margin) AS DOUBLE) AS gross_margin, CAST(sum(cogs) AS DOUBLE) AS cogs,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS customers,
         count(DISTINCT employee_key) AS reps, CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(sum(target_amount) AS DOUBLE) AS target, CAST(sum(discount_pct) AS DOUBLE) AS dsum,
         count(discount_pct) AS dn
  FROM lines GROUP BY region, segment, category
)
SELECT region, segment, category, revenue, gross_margin, gross_margin / NULLIF(revenue, 0) * 100 AS gross_margin_pct,
       cogs, orders, revenue / NULLIF(CAST(orders AS DOUBLE), 0) AS avg_order_value,
       revenue / NULLIF(target, 0) * 100 AS target_attainment_pct,
       dsum / NULLIF(CAST(dn AS DOUBLE), 0) * 100 AS avg_discount_pct,
       revenue / NULLIF(CAST(reps AS DOUBLE), 0) AS revenue_per_rep, customers, quantity, target
FROM g
""")

MEASURE_MOM_GROWTH_SQL = with_clean_star(_LINES + """
, g AS (SELECT category, year, month_number, sum(sales_amount) AS rev FROM lines GROUP BY ALL)
SELECT g.category, g.year, g.month_number, CAST(g.rev AS DOUBLE) AS revenue, CAST(p.rev AS DOUBLE) AS prev_revenue,
       (CAST(g.rev AS DOUBLE) - CAST(p.rev AS DOUBLE)) / NULLIF(CAST(p.rev AS DOUBLE), 0) * 100 AS revenue_mom_growth_pct
FROM g LEFT JOIN g p ON p.category IS NOT DISTINCT FROM g.category
  AND p.year * 12 + p.month_number = g.year * 12 + g.month_number - 1
""")


def _rollup(levels: list[str]) -> str:
    cols = ", ".join(levels)
    sets = ", ".join("(" + ", ".join(levels[:k]) + ")" for k in range(1, len(levels) + 1))
    level_expr = " + ".join(f"(1 - grouping({c}))" for c in levels)
    return with_clean_star(_LINES + f"""
SELECT CAST({level_expr} AS INTEGER) AS level, {cols}, coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0) AS revenue,
       count(DISTINCT order_id) AS orders
FROM lines GROUP BY GROUPING SETS ({sets})
UNION ALL
SELECT 0, {", ".join("NULL" for _ in levels)}, coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0),
       count(DISTINCT order_id) FROM lines
""")


ROLLUP_DATE_SQL = _rollup(["year", "quarter", "month_number", "full_date"])
ROLLUP_PRODUCT_SQL = _rollup(["category", "sub_category", "brand", "product_name"])
ROLLUP_CUSTOMER_SQL = _rollup(["segment", "industry", "customer_name"])
ROLLUP_REGION_SQL = _rollup(["region", "country", "sub_region", "city"])
ROLLUP_EMPLOYEE_SQL = _rollup(["department", "job_title", "full_name"])

DRILL_DOWN_SQL = with_clean_star(_LINES + """
SELECT sub_category, CAST(sum(sales_amount) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders
FROM lines WHERE category = 'Compute' GROUP BY sub_category
""")

_RANGE = """
, as_of_day AS (SELECT CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM c_eligible),
bounds AS (
  SELECT CAST(strftime(date_trunc('month', d - INTERVAL 11 MONTH), '%Y%m%d') AS INTEGER) AS s,
         CAST(strftime(d, '%Y%m%d') AS INTEGER) AS e,
         CAST(strftime(date_trunc('month', d - INTERVAL 11 MONTH) - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER) AS ps,
         CAST(strftime(d - INTERVAL 12 MONTH, '%Y%m%d') AS INTEGER) AS pe
  FROM as_of_day
),
inr AS (SELECT l.* FROM lines l, bounds WHERE l.date_key BETWEEN s AND e)
"""


def _dash(select: str) -> str:
    return with_clean_star(_LINES + _RANGE + select)


FILTER_DATE_RANGE_SQL = _dash("SELECT sales_key, date_key FROM inr")

FILTER_MULTI_SELECT_SQL = with_clean_star(_LINES + """
SELECT sales_key, region, segment FROM lines
WHERE region IN ('Europe', 'Asia Pacific') AND segment IN ('Enterprise', 'SMB')
""")

_YM = "CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month_number"


def _change(cur: str, pri: str) -> str:
    return f"({cur} - {pri}) / NULLIF({pri}, 0) * 100"


TILE_REVENUE_SQL = _dash(f"""
, t AS (
  SELECT coalesce(CAST(sum(sales_amount) FILTER (WHERE date_key BETWEEN s AND e) AS DOUBLE), 0.0) AS current_value,
         coalesce(CAST(sum(sales_amount) FILTER (WHERE date_key BETWEEN ps AND pe) AS DOUBLE), 0.0) AS prior_value
  FROM lines, bounds
)
SELECT current_value, prior_value, {_change('current_value', 'prior_value')} AS change_pct,
       CASE WHEN current_value >= 10000000 THEN 'green' WHEN current_value >= 7000000 THEN 'yellow' ELSE 'red' END
         AS color
FROM t
""")

TILE_GROSS_MARGIN_SQL = _dash(f"""
, t AS (
  SELECT CAST(sum(gross_margin) FILTER (WHERE date_key BETWEEN s AND e) AS DOUBLE)
           / NULLIF(CAST(sum(sales_amount) FILTER (WHERE date_key BETWEEN s AND e) AS DOUBLE), 0) * 100 AS current_value,
         CAST(sum(gross_margin) FILTER (WHERE date_key BETWEEN ps AND pe) AS DOUBLE)
           / NULLIF(CAST(sum(sales_amount) FILTER (WHERE date_key BETWEEN ps AND pe) AS DOUBLE), 0) * 100 AS prior_value
  FROM lines, bounds
)
SELECT current_value, prior_value, {_change('current_value', 'prior_value')} AS change_pct,
       CASE WHEN current_value >= 40 THEN 'green' WHEN current_value >= 25 THEN 'yellow' ELSE 'red' END AS color
FROM t
""")

TILE_TARGET_ATTAINMENT_SQL = _dash("""
, t AS (SELECT coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0) AS actual,
               coalesce(CAST(sum(target_amount) AS DOUBLE), 0.0) AS target FROM inr)
SELECT actual, target, actual / NULLIF(target, 0) * 100 AS value,
       CASE WHEN actual / NULLIF(target, 0) * 100 >= 100 THEN 'green'
            WHEN actual / NULLIF(target, 0) * 100 >= 80 THEN 'yellow' ELSE 'red' END AS color
FROM t
""")

TILE_AVG_ORDER_VALUE_SQL = _dash(f"""
, t AS (
  SELECT CAST(sum(sales_amount) FILTER (WHERE date_key BETWEEN s AND e) AS DOUBLE)
           / NULLIF(CAST(count(DISTINCT order_id) FILTER (WHERE date_key BETWEEN s AND e) AS DOUBLE), 0) AS current_value,
         CAST(sum(sales_amount) FILTER (WHERE date_key BETWEEN ps AND pe) AS DOUBLE)
           / NULLIF(CAST(count(DISTINCT order_id) FILTER (WHERE date_key BETWEEN ps AND pe) AS DOUBLE), 0) AS prior_value
  FROM lines, bounds
)
SELECT current_value, prior_value, {_change('current_value', 'prior_value')} AS change_pct FROM t
""")

REVENUE_TREND_WITH_AVERAGE_SQL = _dash(f"""
, m AS (SELECT {_YM}, sum(sales_amount) AS rev, sum(target_amount) AS tgt FROM inr GROUP BY 1, 2)
SELECT year, month_number, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / NULLIF(CAST(tgt AS DOUBLE), 0) * 100 AS target_attainment_pct,
       CAST(sum(rev) OVER () AS DOUBLE) / count(*) OVER () AS average_revenue
FROM m
""")

REVENUE_BY_CATEGORY_SQL = _dash("""
, g AS (SELECT category, CAST(sum(sales_amount) AS DOUBLE) AS revenue FROM inr GROUP BY category)
SELECT category, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM g
""")

REVENUE_BY_COUNTRY_SQL = _dash("""
SELECT country, CAST(sum(sales_amount) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders
FROM inr GROUP BY country
""")

REVENUE_BY_SEGMENT_SQL = _dash("""
, g AS (SELECT segment, sum(sales_amount) AS rev FROM inr GROUP BY segment)
SELECT segment, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev AS DOUBLE) / NULLIF(CAST(sum(rev) OVER () AS DOUBLE), 0) * 100 AS share_pct
FROM g
""")

REVENUE_MOM_COMBO_SQL = _dash(f"""
, m AS (
  SELECT {_YM}, sum(sales_amount) AS rev_all,
         sum(sales_amount) FILTER (WHERE date_key BETWEEN s AND e) AS rev_in,
         count(*) FILTER (WHERE date_key BETWEEN s AND e) AS n_in
  FROM lines, bounds GROUP BY 1, 2
)
SELECT m.year, m.month_number, CAST(m.rev_in AS DOUBLE) AS revenue, CAST(p.rev_all AS DOUBLE) AS prev_revenue,
       {_change('CAST(m.rev_in AS DOUBLE)', 'CAST(p.rev_all AS DOUBLE)')} AS revenue_mom_growth_pct
FROM m LEFT JOIN m p ON p.year * 12 + p.month_number = m.year * 12 + m.month_number - 1
WHERE m.n_in > 0
""")

REVENUE_YOY_WATERFALL_SQL = with_clean_star("""
, y AS (SELECT CAST(date_key // 10000 AS INTEGER) AS year, sum(sales_amount) AS rev FROM c_eligible GROUP BY 1)
SELECT y.year, CAST(y.rev AS DOUBLE) AS revenue, CAST(y.rev - p.rev AS DOUBLE) AS change_from_prev_year
FROM y LEFT JOIN y p ON p.year = y.year - 1
""")

GROSS_MARGIN_TREND_SQL = _dash(f"""
SELECT {_YM}, CAST(sum(gross_margin) AS DOUBLE) / NULLIF(CAST(sum(sales_amount) AS DOUBLE), 0) * 100
         AS gross_margin_pct
FROM inr GROUP BY 1, 2
""")

REVENUE_BY_CHANNEL_MONTHLY_SQL = _dash(f"""
SELECT {_YM},
       coalesce(CAST(sum(sales_amount) FILTER (WHERE channel = 'Direct') AS DOUBLE), 0.0) AS direct,
       coalesce(CAST(sum(sales_amount) FILTER (WHERE channel = 'Partner') AS DOUBLE), 0.0) AS partner,
       coalesce(CAST(sum(sales_amount) FILTER (WHERE channel = 'Online') AS DOUBLE), 0.0) AS online,
       coalesce(CAST(sum(sales_amount) FILTER (WHERE channel = 'Retail') AS DOUBLE), 0.0) AS retail
FROM inr GROUP BY 1, 2
""")

REGION_KPI_TABLE_SQL = _dash("""
, g AS (
  SELECT region, false AS is_total, sum(sales_amount) AS rev, sum(gross_margin) AS gm, sum(target_amount) AS tgt,
         count(DISTINCT order_id) AS orders FROM inr GROUP BY region
  UNION ALL
  SELECT NULL, true, sum(sales_amount), sum(gross_margin), sum(target_amount), count(DISTINCT order_id) FROM inr
)
SELECT region, is_total, coalesce(CAST(rev AS DOUBLE), 0.0) AS revenue,
       CAST(gm AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) * 100 AS gross_margin_pct,
       CAST(rev AS DOUBLE) / NULLIF(CAST(tgt AS DOUBLE), 0) * 100 AS target_attainment_pct, orders,
       CASE WHEN CAST(rev AS DOUBLE) / NULLIF(CAST(tgt AS DOUBLE), 0) * 100 >= 100 THEN 'green'
            WHEN CAST(rev AS DOUBLE) / NULLIF(CAST(tgt AS DOUBLE), 0) * 100 >= 80 THEN 'yellow' ELSE 'red' END
         AS attainment_color
FROM g
""")

REGION_VS_TARGET_SQL = _dash("""
SELECT region, CAST(sum(sales_amount) AS DOUBLE) AS actual,
       coalesce(CAST(sum(target_amount) AS DOUBLE), 0.0) AS target
FROM inr GROUP BY region
""")

TOP_PRODUCT_NAMES_SQL = _dash("""
, g AS (SELECT product_name, sum(sales_amount) AS rev FROM inr GROUP BY product_name)
SELECT CAST(rank AS INTEGER) AS rank, product_name, CAST(rev AS DOUBLE) AS revenue FROM (
  SELECT *, row_number() OVER (ORDER BY rev DESC, product_name ASC NULLS LAST) AS rank FROM g
) WHERE rank <= 10
""")

PRODUCT_MARGIN_SCATTER_SQL = _dash("""
SELECT product_name, CAST(sum(sales_amount) AS DOUBLE) AS revenue,
       CAST(sum(gross_margin) AS DOUBLE) / NULLIF(CAST(sum(sales_amount) AS DOUBLE), 0) * 100 AS gross_margin_pct,
       count(DISTINCT order_id) AS orders
FROM inr GROUP BY product_name
""")

CATEGORY_TREEMAP_SQL = _dash("""
SELECT 2 AS level, category, sub_category, coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0) AS revenue
FROM inr GROUP BY category, sub_category
UNION ALL SELECT 1, category, NULL, coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0) FROM inr GROUP BY category
UNION ALL SELECT 0, NULL, NULL, coalesce(CAST(sum(sales_amount) AS DOUBLE), 0.0) FROM inr
""").replace("SELECT 2 AS level", "SELECT CAST(2 AS INTEGER) AS level", 1)
