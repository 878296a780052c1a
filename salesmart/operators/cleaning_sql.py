"""SQL restatement (DuckDB dialect) of the cleaning jobs, used to test them.

The statements read the raw tables as views named after them and restate each
cleaning rule independently of the Spark code.  ``CLEAN_STAR_CTES`` defines the
cleaned star as common table expressions that the other restatements build
on: ``c_dim_date``, ``c_dim_product``, ``c_dim_customer``, ``c_dim_employee``,
``c_dim_region``, ``f_class`` (current typed lines with reject reason) and
``c_fact_sales``; ``c_eligible`` holds the revenue-eligible clean lines.
"""

_WS = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _flag(col: str) -> str:
    return f"(CASE WHEN lower({_strip(col)}) IN ('false', 'f', 'no', 'n', '0') THEN false ELSE true END)"


def _dec(col: str, p: int, s: int) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({col} AS DECIMAL({p},{s})) END)"


def _int(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract({col}, '^(-?[0-9]+)', 1) AS BIGINT) END)")


def _iso(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END)"


def _title(col: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({col}, '(\\p{{L}}+|\\P{{L}}+)', 1), "
            f"lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')")


def _r2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


def _pct(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100)"


CLEAN_STAR_CTES = f"""
c_dim_date AS (
  SELECT date_key, CAST(full_date AS DATE) AS full_date, day_of_week, day_of_month, week_number, month_number,
         month_name, quarter, year, {_flag('is_weekend')} AS is_weekend, {_flag('is_holiday')} AS is_holiday,
         fiscal_period
  FROM dim_date
  QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY extracted_at ASC NULLS LAST) = 1
),
p_typed AS (
  SELECT product_key, product_id, product_name, category, sub_category, brand,
         {_dec('unit_cost', 10, 2)} AS unit_cost, {_dec('list_price', 10, 2)} AS list_price,
         {_flag('is_active')} AS is_active, {_iso('launch_date')} AS launch_date
  FROM dim_product
  QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY extracted_at DESC NULLS LAST) = 1
),
c_dim_product AS (
  SELECT *, CASE
      WHEN m > 0 AND m <= 20 THEN 'Low (<20%)'
      WHEN m > 20 AND m <= 40 THEN 'Medium (20-40%)'
      WHEN m > 40 AND m <= 60 THEN 'High (40-60%)'
      WHEN m > 60 AND m <= 100 THEN 'Premium (>60%)' END AS margin_band
  FROM (SELECT *, (CAST(list_price AS DOUBLE) - CAST(unit_cost AS DOUBLE)) / NULLIF(CAST(list_price AS DOUBLE), 0) * 100 AS m
        FROM p_typed WHERE unit_cost IS NOT NULL AND list_price IS NOT NULL)
),
c_dim_customer AS (
  SELECT customer_key, customer_id, {_title(_strip('customer_name'))} AS customer_name,
         CASE lower(segment) WHEN 'enterprise' THEN 'Enterprise' WHEN 'mid-market' THEN 'Mid-Market'
              WHEN 'smb' THEN 'SMB' WHEN 'startup' THEN 'Startup' ELSE segment END AS segment,
         industry, email, {_iso('acquisition_date')} AS acquisition_date, {_flag('is_active')} AS is_active
  FROM dim_customer
  QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY extracted_at DESC NULLS LAST) = 1
),
c_dim_employee AS (
  SELECT employee_key, employee_id, {_strip('full_name')} AS full_name, department, job_title, manager_id,
         {_iso('hire_date')} AS hire_date, region_key, {_flag('is_active')} AS is_active
  FROM dim_employee
),
c_dim_region AS (
  SELECT region_key, {_strip('country')} AS country, {_strip('region')} AS region,
         {_strip('sub_region')} AS sub_region, {_strip('city')} AS city, currency
  FROM dim_region
),
f_cur AS (
  SELECT * FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY sales_key ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST) = 1
),
f_typed AS (
  SELECT sales_key, order_id, line_number, date_key, product_key, customer_key, region_key, employee_key,
         {_int('quantity')} AS quantity, {_dec('unit_price', 10, 2)} AS unit_price,
         {_dec('discount_pct', 5, 2)} AS discount_pct, {_dec('sales_amount', 14, 2)} AS sales_amount,
         {_dec('cogs', 14, 2)} AS cogs, {_dec('gross_margin', 14, 2)} AS gross_margin,
         {_dec('target_amount', 14, 2)} AS target_amount, order_status, channel, created_at, updated_at,
         quantity AS raw_quantity, unit_price AS raw_unit_price, discount_pct AS raw_discount_pct,
         sales_amount AS raw_sales_amount, cogs AS raw_cogs, gross_margin AS raw_gross_margin,
         target_amount AS raw_target_amount, ingested_at
  FROM f_cur
),
f_flags AS (
  SELECT t.*,
         coalesce(date_key IN (SELECT date_key FROM c_dim_date), false) AS ok_date_key,
         coalesce(product_key IN (SELECT product_key FROM c_dim_product), false) AS ok_product_key,
         coalesce(customer_key IN (SELECT customer_key FROM c_dim_customer), false) AS ok_customer_key,
         coalesce(employee_key IN (SELECT employee_key FROM c_dim_employee), false) AS ok_employee_key,
         coalesce(region_key IN (SELECT region_key FROM c_dim_region), false) AS ok_region_key
  FROM f_typed t
),
f_class AS (
  SELECT *,
         CASE WHEN NOT ok_date_key THEN 'date_key' WHEN NOT ok_product_key THEN 'product_key'
              WHEN NOT ok_customer_key THEN 'customer_key' WHEN NOT ok_employee_key THEN 'employee_key'
              WHEN NOT ok_region_key THEN 'region_key' END AS failed_key,
         CASE WHEN NOT (ok_date_key AND ok_product_key AND ok_customer_key AND ok_employee_key AND ok_region_key)
              THEN 'orphan'
              WHEN sales_amount IS NULL OR cogs IS NULL OR quantity IS NULL THEN 'incomplete' END AS reject_reason
  FROM f_flags
),
c_fact_sales AS (
  SELECT sales_key, order_id, line_number, date_key, product_key, customer_key, region_key, employee_key, quantity,
         unit_price, discount_pct, sales_amount, cogs, gross_margin, target_amount, order_status, channel,
         created_at, updated_at,
         {_r2(_pct('gross_margin', 'sales_amount'))} AS gross_margin_pct,
         {_r2(_pct('sales_amount', 'target_amount'))} AS target_attainment_pct,
         TRY_CAST(round(quantity * unit_price * discount_pct, 2) AS DECIMAL(14,2)) AS discount_impact,
         coalesce(order_status <> 'Cancelled', true) AS is_revenue_eligible
  FROM f_class WHERE reject_reason IS NULL
),
c_eligible AS (SELECT * FROM c_fact_sales WHERE is_revenue_eligible)
"""


def with_clean_star(select: str) -> str:
    """A full statement: the cleaned-star CTEs followed by ``select``."""
    return f"WITH {CLEAN_STAR_CTES}\n{select}"


CLEAN_DIM_DATE_SQL = with_clean_star("SELECT * FROM c_dim_date")
CLEAN_DIM_PRODUCT_SQL = with_clean_star("SELECT * EXCLUDE (m) FROM c_dim_product")
CLEAN_DIM_CUSTOMER_SQL = with_clean_star("SELECT * FROM c_dim_customer")
CLEAN_DIM_EMPLOYEE_SQL = with_clean_star("SELECT * FROM c_dim_employee")
CLEAN_DIM_REGION_SQL = with_clean_star("SELECT * FROM c_dim_region")
CLEAN_FACT_SALES_SQL = with_clean_star("SELECT * FROM c_fact_sales")
QUARANTINE_LISTING_SQL = with_clean_star(
    "SELECT sales_key, order_id, reject_reason, failed_key FROM f_class WHERE reject_reason IS NOT NULL"
)
FK_ORPHANS_SQL = with_clean_star("""
SELECT sales_key, key_column, key_value FROM (
  SELECT sales_key, 'date_key' AS key_column, CAST(date_key AS BIGINT) AS key_value, ok_date_key AS ok FROM f_class
  UNION ALL SELECT sales_key, 'product_key', product_key, ok_product_key FROM f_class
  UNION ALL SELECT sales_key, 'customer_key', customer_key, ok_customer_key FROM f_class
  UNION ALL SELECT sales_key, 'employee_key', employee_key, ok_employee_key FROM f_class
  UNION ALL SELECT sales_key, 'region_key', region_key, ok_region_key FROM f_class
) WHERE NOT ok
""")
