"""SQL restatement (DuckDB dialect) of the reports on history, behaviour and forecasts, used to test them."""

from salesmart.operators.cleaning_sql import _dec, with_clean_star

_SEGMENT = """(CASE lower(segment) WHEN 'enterprise' THEN 'Enterprise' WHEN 'mid-market' THEN 'Mid-Market'
              WHEN 'smb' THEN 'SMB' WHEN 'startup' THEN 'Startup' ELSE segment END)"""
_MONTH = "(date_key // 10000 * 12 + date_key // 100 % 100 - 1)"
_DAY = "strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE"

FACT_AS_OF_ORDER_DAY_SQL = with_clean_star(f"""
SELECT sales_key, full_date AS order_date, customer_key,
       (SELECT arg_max({{'s': {_SEGMENT}}}, extracted_at) FROM dim_customer c
        WHERE c.customer_key = f.customer_key AND extracted_at::DATE <= d.full_date).s AS segment,
       product_key,
       (SELECT arg_max({{'v': {_dec('unit_cost', 10, 2)}}}, extracted_at) FROM dim_product p
        WHERE p.product_key = f.product_key AND extracted_at::DATE <= d.full_date).v AS unit_cost,
       (SELECT arg_max({{'v': {_dec('list_price', 10, 2)}}}, extracted_at) FROM dim_product p
        WHERE p.product_key = f.product_key AND extracted_at::DATE <= d.full_date).v AS list_price,
       sales_amount, is_revenue_eligible
FROM c_fact_sales f JOIN c_dim_date d USING (date_key)
""")

CUSTOMER_SEGMENT_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT customer_key, extracted_at, {_SEGMENT} AS segment FROM dim_customer),
s AS (SELECT *, coalesce(segment IS DISTINCT FROM lag(segment) OVER w OR row_number() OVER w = 1, true) AS starts
      FROM v WINDOW w AS (PARTITION BY customer_key ORDER BY extracted_at)),
p AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_key ORDER BY extracted_at) AS period FROM s)
SELECT customer_key, any_value(segment) AS segment, min(extracted_at) AS valid_from,
       lead(min(extracted_at)) OVER (PARTITION BY customer_key ORDER BY period) AS valid_to, count(*) AS versions
FROM p GROUP BY customer_key, period
"""

# The clean star as it was at the close of each month, month by month.
REVENUE_RESTATEMENT_SQL = with_clean_star(f"""
, months AS (SELECT DISTINCT {_MONTH} AS month FROM fact_sales WHERE date_key IN (SELECT date_key FROM c_dim_date)),
closes AS (SELECT month, make_date((month + 1) // 12, (month + 1) % 12 + 1, 1)::TIMESTAMP AS close FROM months),
state AS (
  SELECT month, f.* FROM closes JOIN fact_sales f ON ingested_at < close
  QUALIFY row_number() OVER (PARTITION BY month, sales_key ORDER BY updated_at DESC NULLS LAST, ingested_at DESC) = 1),
closed AS (
  SELECT month, sum({_dec('sales_amount', 14, 2)}) AS amount FROM state
  WHERE {_MONTH} = month AND date_key IN (SELECT date_key FROM c_dim_date)
    AND product_key IN (SELECT product_key FROM c_dim_product) AND customer_key IN (SELECT customer_key FROM c_dim_customer)
    AND employee_key IN (SELECT employee_key FROM c_dim_employee) AND region_key IN (SELECT region_key FROM c_dim_region)
    AND {_dec('sales_amount', 14, 2)} IS NOT NULL AND {_dec('cogs', 14, 2)} IS NOT NULL
    AND regexp_full_match(quantity, '-?[0-9]+(\\.0+)?') AND order_status IS DISTINCT FROM 'Cancelled'
  GROUP BY month),
landed AS (SELECT sales_key, min(ingested_at) AS first_landed FROM fact_sales GROUP BY sales_key),
now AS (
  SELECT month, sum(sales_amount) AS amount, sum(sales_amount) FILTER (first_landed >= close) AS late,
         count(*) FILTER (first_landed >= close) AS late_lines
  FROM c_eligible JOIN landed USING (sales_key) JOIN closes ON month = {_MONTH} GROUP BY month)
SELECT CAST(month // 12 AS INTEGER) AS year, CAST(month % 12 + 1 AS INTEGER) AS month_number,
       CAST(coalesce(c.amount, 0) AS DOUBLE) AS closed_revenue, CAST(coalesce(late, 0) AS DOUBLE) AS late_revenue,
       CAST(coalesce(n.amount, 0) - coalesce(c.amount, 0) - coalesce(late, 0) AS DOUBLE) AS correction_change,
       CAST(coalesce(n.amount, 0) AS DOUBLE) AS current_revenue, coalesce(late_lines, 0) AS late_lines
FROM closed c FULL JOIN now n USING (month)
""")

# Cumulative revenue per month and delay, growth per delay, then a running product over the delays still to come.
LATE_REVENUE_FORECAST_SQL = with_clean_star(f"""
, landed AS (SELECT sales_key, min(ingested_at) AS first_landed FROM fact_sales GROUP BY sales_key),
l AS (SELECT {_MONTH} AS month, greatest(year(first_landed) * 12 + month(first_landed) - 1 - {_MONTH}, 0) AS delay, sales_amount
      FROM c_eligible JOIN landed USING (sales_key)),
a AS (SELECT max(month) AS as_of FROM l),
m AS (SELECT DISTINCT month FROM l),
c AS (SELECT m.month, d.delay, sum(sales_amount) FILTER (l.delay <= d.delay) AS known
      FROM m, a, (SELECT unnest(range(0, 1200)) AS delay) d, l WHERE l.month = m.month AND m.month + d.delay <= as_of
      GROUP BY m.month, d.delay),
g AS (SELECT c.delay, CASE WHEN sum(c.known) = 0 THEN 1 ELSE CAST(sum(n.known) AS DOUBLE) / CAST(sum(c.known) AS DOUBLE) END AS g
      FROM c JOIN c n ON n.month = c.month AND n.delay = c.delay + 1 GROUP BY c.delay)
SELECT CAST(month // 12 AS INTEGER) AS year, CAST(month % 12 + 1 AS INTEGER) AS month_number, CAST(coalesce(known, 0) AS DOUBLE) AS known_revenue,
       coalesce(known, 0) * coalesce((SELECT product(g) FROM g WHERE g.delay >= as_of - month), 1) AS expected_revenue,
       CAST((SELECT sum(sales_amount) FROM l WHERE l.month = c.month) AS DOUBLE) AS actual_revenue
FROM c, a WHERE delay = as_of - month
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean_star("""
, b AS (SELECT DISTINCT order_id, product_key FROM c_eligible),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM b),
h AS (SELECT product_key, count(*)::DOUBLE AS held FROM b GROUP BY product_key),
p AS (SELECT x.product_key AS a, y.product_key AS b, count(*) AS k
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT a AS product_key_a, p.b AS product_key_b, k AS orders_together, k / n AS support, k / ha.held AS confidence_a_b,
       k / hb.held AS confidence_b_a, k * n / (ha.held * hb.held) AS lift
FROM p JOIN h ha ON ha.product_key = a JOIN h hb ON hb.product_key = p.b, n
""")

PRICE_SENSITIVITY_SQL = with_clean_star("""
, l AS (SELECT product_key, unit_price * (1 - discount_pct) AS paid, quantity AS q FROM c_eligible
        WHERE quantity > 0 AND unit_price * (1 - discount_pct) > 0)
SELECT product_key, count(*) AS lines,
       CASE WHEN min(paid) < max(paid) AND min(q) < max(q) THEN regr_slope(ln(q::DOUBLE), ln(paid::DOUBLE)) END AS elasticity,
       CASE WHEN min(paid) < max(paid) AND min(q) < max(q) THEN regr_r2(ln(q::DOUBLE), ln(paid::DOUBLE)) END AS r_squared
FROM l GROUP BY product_key
""")

CUSTOMER_COHORT_RETENTION_SQL = with_clean_star(f"""
, l AS (SELECT customer_key, {_MONTH} AS month, sales_amount FROM c_eligible),
c AS (SELECT customer_key, min(month) AS cohort FROM l GROUP BY customer_key),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT make_date(cohort // 12, cohort % 12 + 1, 1) AS cohort_month, CAST(month - cohort AS INTEGER) AS months_since, any_value(size) AS cohort_customers,
       count(DISTINCT customer_key) AS active_customers, CAST(sum(sales_amount) AS DOUBLE) AS revenue,
       count(DISTINCT customer_key) / any_value(size) * 100 AS retention_pct
FROM l JOIN c USING (customer_key) JOIN s USING (cohort) GROUP BY cohort, month
""")

CUSTOMER_SURVIVAL_CURVE_SQL = with_clean_star(f"""
, c AS (SELECT customer_key, min({_DAY}) AS a, max({_DAY}) AS z FROM c_eligible GROUP BY customer_key),
s AS (SELECT segment, CAST(z - a AS INTEGER) AS life, (SELECT max(z) FROM c) - z > 180 AS gone
      FROM c LEFT JOIN c_dim_customer USING (customer_key)),
r AS (SELECT x.segment, x.life, (SELECT count(*) FROM s WHERE s.segment IS NOT DISTINCT FROM x.segment AND s.life >= x.life) AS at_risk,
             count(*) AS n FROM s x WHERE gone GROUP BY x.segment, x.life)
SELECT segment, life AS lifetime_days, at_risk, n AS customers_left,
       100 * product(1 - n / at_risk) OVER (PARTITION BY segment ORDER BY life) AS survival_pct
FROM r
""")

CUSTOMER_RFM_SCORES_SQL = with_clean_star(f"""
, c AS (SELECT customer_key, max({_DAY}) AS z, count(DISTINCT order_id) AS orders, sum(sales_amount) AS amount
        FROM c_eligible GROUP BY customer_key)
SELECT customer_key, CAST((SELECT max(z) FROM c) - z AS INTEGER) AS recency_days, orders, CAST(amount AS DOUBLE) AS revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY z) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
""")

CATEGORY_REVENUE_FORECAST_SQL = with_clean_star(f"""
, l AS (SELECT category, {_MONTH} AS month, sales_amount FROM c_eligible JOIN c_dim_product USING (product_key)),
z AS (SELECT max(month) AS latest FROM l),
c AS (SELECT category, min(month) AS first FROM l GROUP BY category),
y AS (SELECT category, latest, latest - first + 1 AS n, list(CAST(coalesce((
          SELECT sum(sales_amount) FROM l WHERE l.category = c.category AND l.month = first + i), 0) AS DOUBLE) ORDER BY i) AS y
      FROM c, z, (SELECT unnest(range(0, 12000)) AS i) WHERE first + i <= latest GROUP BY category, latest, first),
f AS (
  WITH RECURSIVE r AS (
    SELECT category, 12 AS t, list_avg(y[1:12]) AS l, (list_avg(y[13:24]) - list_avg(y[1:12])) / 12 AS b,
           list_transform(y[1:12], lambda v: v - list_avg(y[1:12])) AS s FROM y WHERE n >= 24
    UNION ALL
    SELECT category, t + 1, nl, 0.1::DOUBLE * (nl - l) + 0.9::DOUBLE * b, list_append(s, 0.2::DOUBLE * (v - nl) + 0.8::DOUBLE * s[t - 11])
    FROM (SELECT r.*, y[t + 1] AS v, 0.3::DOUBLE * (y[t + 1] - s[t - 11]) + 0.7::DOUBLE * (l + b) AS nl FROM r JOIN y USING (category) WHERE t < n)
  ) SELECT * FROM r
)
SELECT y.category, CAST((latest + h) // 12 AS INTEGER) AS year, CAST((latest + h) % 12 + 1 AS INTEGER) AS month_number,
       l + h * b + s[n - 12 + h] AS forecast_revenue
FROM y LEFT JOIN f ON f.category = y.category AND t = n, (SELECT unnest(range(1, 13)) AS h)
""")

UNUSUAL_DAILY_REVENUE_SQL = with_clean_star(f"""
, l AS (SELECT region, {_DAY} AS day, sales_amount FROM c_eligible JOIN c_dim_region USING (region_key)),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM l),
s AS (SELECT r.region, d.day, coalesce(sum(sales_amount), 0)::DECIMAL(18, 4) AS v
      FROM (SELECT DISTINCT region FROM l) r CROSS JOIN d LEFT JOIN l ON l.region = r.region AND l.day = d.day GROUP BY 1, 2),
p AS (SELECT a.region, a.day, any_value(a.v) AS v, list(b.v) AS past, median(b.v) AS usual
      FROM s a LEFT JOIN s b ON b.region = a.region AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY 1, 2),
q AS (SELECT p.*, (SELECT median(abs(x - usual)) FROM (SELECT unnest(past) AS x)) AS deviation,
             day >= (SELECT min(day) FROM l) + 28 AS known FROM p)
SELECT region, day AS order_date, v::DOUBLE AS revenue, CASE WHEN known THEN usual::DOUBLE END AS usual_revenue,
       CASE WHEN known THEN deviation::DOUBLE END AS usual_deviation,
       CASE WHEN known THEN abs(v - usual) > 3 * 1.4826 * deviation END AS is_unusual
FROM q
""")
