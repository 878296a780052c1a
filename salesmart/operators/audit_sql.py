"""SQL restatement (DuckDB dialect) of load accounting, repricing and the calendar, used to test them."""

from salesmart.operators.cleaning_sql import with_clean_star

LOAD_SUMMARY_SQL = with_clean_star("""
SELECT coalesce(CAST(sum(sales_amount) FILTER (WHERE is_revenue_eligible) AS DOUBLE), 0.0) AS revenue,
       CAST(sum(CAST(gross_margin_pct AS DECIMAL(20,2))) FILTER (WHERE is_revenue_eligible) AS DOUBLE)
         / NULLIF(count(gross_margin_pct) FILTER (WHERE is_revenue_eligible), 0) AS avg_gross_margin_pct,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_key) AS total_customers,
       count(DISTINCT product_key) AS total_products
FROM c_fact_sales
""")


def _dim_row(name: str, raw: str, key: str | None, clean: str) -> str:
    dups = f"(SELECT count(*) - count(DISTINCT {key}) FROM {raw})" if key else "CAST(0 AS BIGINT)"
    return f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {raw}) AS rows_read, {dups} AS duplicates_removed,
       CAST(0 AS BIGINT) AS orphans_dropped,
       (SELECT count(*) FROM {raw}) - {dups} - (SELECT count(*) FROM {clean}) AS incomplete_dropped,
       (SELECT count(*) FROM {clean}) AS rows_written, CAST(NULL AS BIGINT) AS eligible_rows,
       {"(SELECT min(full_date) FROM c_dim_date)" if name == "dim_date" else "CAST(NULL AS DATE)"} AS min_date,
       {"(SELECT max(full_date) FROM c_dim_date)" if name == "dim_date" else "CAST(NULL AS DATE)"} AS max_date"""


LOAD_AUDIT_SQL = with_clean_star(
    "\nUNION ALL\n".join(
        [
            _dim_row("dim_date", "dim_date", "date_key", "c_dim_date"),
            _dim_row("dim_product", "dim_product", "product_key", "c_dim_product"),
            _dim_row("dim_customer", "dim_customer", "customer_key", "c_dim_customer"),
            _dim_row("dim_employee", "dim_employee", None, "c_dim_employee"),
            _dim_row("dim_region", "dim_region", None, "c_dim_region"),
            """SELECT 'fact_sales', (SELECT count(*) FROM fact_sales),
       (SELECT count(*) - count(DISTINCT sales_key) FROM fact_sales),
       (SELECT count(*) FROM f_class WHERE reject_reason = 'orphan'),
       (SELECT count(*) FROM f_class WHERE reject_reason = 'incomplete'),
       (SELECT count(*) FROM c_fact_sales), (SELECT count(*) FROM c_eligible),
       CAST(NULL AS DATE), CAST(NULL AS DATE)""",
        ]
    )
)

PRICE_ORDER_LINES_SQL = with_clean_star("""
, priced AS (
  SELECT f.sales_key, f.sales_amount, f.cogs, f.quantity, f.discount_pct, p.unit_cost,
         CAST(round(p.list_price * (1 - f.discount_pct * 0.5), 2) AS DECIMAL(10,2)) AS expected_unit_price
  FROM c_fact_sales f JOIN c_dim_product p USING (product_key)
), amounts AS (
  SELECT *, CAST(round(quantity * expected_unit_price * (1 - discount_pct), 2) AS DECIMAL(14,2))
              AS expected_sales_amount,
         CAST(quantity * unit_cost AS DECIMAL(14,2)) AS expected_cogs
  FROM priced
)
SELECT sales_key, sales_amount, cogs, expected_unit_price, expected_sales_amount, expected_cogs,
       CAST(expected_sales_amount - expected_cogs AS DECIMAL(14,2)) AS expected_gross_margin,
       sales_amount = expected_sales_amount AS price_matches
FROM amounts
""")

CALENDAR_DIMENSION_SQL = """
WITH span AS (SELECT min(CAST(created_at AS DATE)) AS a, max(CAST(created_at AS DATE)) AS b FROM fact_sales),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span WHERE a IS NOT NULL)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, dayname(d) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(weekofyear(d) AS INTEGER) AS week_number,
       CAST(month(d) AS INTEGER) AS month_number, monthname(d) AS month_name, 'Q' || quarter(d) AS quarter,
       CAST(year(d) AS INTEGER) AS year, dayofweek(d) IN (0, 6) AS is_weekend,
       (month(d) * 100 + day(d)) IN (101, 704, 1225) AS is_holiday,
       printf('FY%d-P%02d', year(d), month(d)) AS fiscal_period
FROM days
"""
