"""SQL restatement (DuckDB dialect) of the grouped reports, used to test them."""

from salesmart.operators.cleaning_sql import with_clean_star


def _r2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


_MONTHLY_CTES = f"""
, m AS (
  SELECT d.year, d.month_number, d.month_name, d.quarter,
         CAST(sum(f.sales_amount) AS DOUBLE) AS revenue, CAST(sum(f.gross_margin) AS DOUBLE) AS gross_margin,
         CAST(sum(f.cogs) AS DOUBLE) AS cogs, count(DISTINCT f.order_id) AS orders,
         count(DISTINCT f.customer_key) AS customers,
         CAST(sum(f.discount_pct) AS DOUBLE) / NULLIF(CAST(count(f.discount_pct) AS DOUBLE), 0) AS avg_discount
  FROM c_eligible f JOIN c_dim_date d USING (date_key)
  GROUP BY ALL
), monthly AS (
  SELECT *, {_r2('gross_margin / NULLIF(revenue, 0) * 100')} AS gross_margin_pct,
         {_r2('avg_discount * 100')} AS avg_discount_pct,
         (revenue - lag(revenue) OVER w) / NULLIF(lag(revenue) OVER w, 0) * 100 AS revenue_growth_mom
  FROM m WINDOW w AS (ORDER BY year, month_number)
)
"""

MONTHLY_TREND_SQL = with_clean_star(_MONTHLY_CTES + "SELECT * FROM monthly")

RECENT_TREND_SQL = with_clean_star(_MONTHLY_CTES + """
SELECT year, month_number, revenue, revenue / NULLIF(max(revenue) OVER (), 0) AS revenue_to_peak
FROM monthly QUALIFY row_number() OVER (ORDER BY year DESC, month_number DESC) <= 12
""")

TOP_PRODUCTS_SQL = with_clean_star(f"""
, g AS (
  SELECT product_key, sum(sales_amount) AS rev, sum(gross_margin) AS gm, count(DISTINCT order_id) AS orders,
         CAST(sum(quantity) AS BIGINT) AS quantity
  FROM c_eligible GROUP BY product_key
), t AS (
  SELECT *, CAST(row_number() OVER (ORDER BY rev DESC, product_key) AS INTEGER) AS rank FROM g
)
SELECT t.rank, t.product_key, CAST(t.rev AS DOUBLE) AS revenue, CAST(t.gm AS DOUBLE) AS gross_margin, t.orders,
       t.quantity, p.product_name, p.category,
       {_r2('CAST(t.gm AS DOUBLE) / NULLIF(CAST(t.rev AS DOUBLE), 0) * 100')} AS gross_margin_pct
FROM t LEFT JOIN c_dim_product p USING (product_key) WHERE t.rank <= 10
""")

TOP_CUSTOMERS_SQL = with_clean_star(f"""
, g AS (
  SELECT customer_key, sum(sales_amount) AS rev, count(DISTINCT order_id) AS orders
  FROM c_eligible GROUP BY customer_key
), t AS (
  SELECT *, CAST(row_number() OVER (ORDER BY rev DESC, customer_key) AS INTEGER) AS rank FROM g
)
SELECT t.rank, t.customer_key, CAST(t.rev AS DOUBLE) AS revenue, t.orders, c.customer_name, c.segment,
       {_r2('CAST(t.rev AS DOUBLE) / NULLIF(CAST(t.orders AS DOUBLE), 0)')} AS avg_order_value
FROM t LEFT JOIN c_dim_customer c USING (customer_key) WHERE t.rank <= 10
""")

REGIONAL_PERFORMANCE_SQL = with_clean_star(f"""
, g AS (
  SELECT region_key, sum(sales_amount) AS rev, sum(gross_margin) AS gm, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_key) AS customers, sum(target_amount) AS tgt
  FROM c_eligible GROUP BY region_key
)
SELECT g.region_key, CAST(rev AS DOUBLE) AS revenue, CAST(gm AS DOUBLE) AS gross_margin, orders, customers,
       CAST(tgt AS DOUBLE) AS target, r.region, r.country,
       {_r2('CAST(rev AS DOUBLE) / NULLIF(CAST(sum(rev) OVER () AS DOUBLE), 0) * 100')} AS revenue_share_pct,
       {_r2('CAST(gm AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) * 100')} AS gross_margin_pct,
       {_r2('CAST(rev AS DOUBLE) / NULLIF(CAST(tgt AS DOUBLE), 0) * 100')} AS target_attainment_pct
FROM g LEFT JOIN c_dim_region r USING (region_key)
""")


REVENUE_BY_MARGIN_BAND_SQL = with_clean_star(f"""
, g AS (
  SELECT p.margin_band, sum(f.sales_amount) AS rev, sum(f.gross_margin) AS gm, count(*) AS lines
  FROM c_eligible f LEFT JOIN c_dim_product p USING (product_key) GROUP BY p.margin_band
)
SELECT margin_band, CAST(rev AS DOUBLE) AS revenue, CAST(gm AS DOUBLE) AS gross_margin, lines,
       {_r2('CAST(gm AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) * 100')} AS gross_margin_pct
FROM g
""")

DISCOUNT_IMPACT_TREND_SQL = with_clean_star(f"""
, g AS (
  SELECT d.year, d.month_number, sum(f.sales_amount) AS rev, sum(f.discount_impact) AS disc
  FROM c_eligible f JOIN c_dim_date d USING (date_key) GROUP BY ALL
)
SELECT year, month_number, CAST(rev AS DOUBLE) AS revenue, coalesce(CAST(disc AS DOUBLE), 0.0) AS discount_impact,
       {_r2('CAST(disc AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) * 100')} AS discount_impact_pct
FROM g
""")
