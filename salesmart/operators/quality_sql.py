"""SQL restatement (DuckDB dialect) of the data-quality checks, used to test them."""

from salesmart.operators.cleaning_sql import _dec, _int, with_clean_star
from salesmart.operators.kpis_sql import _KPI_VALUES_CTES
from salesmart.operators.reports_sql import REGIONAL_PERFORMANCE_SQL, _MONTHLY_CTES
from salesmart.schemas import CLEAN_SCHEMAS


def _check(table: str, name: str, count_sql: str, severity: str = "ERROR") -> str:
    name_sql = name.replace("'", "''")
    return (f"SELECT '{name_sql}' AS check_name, '{table}' AS table_name, n = 0 AS passed, "
            f"CASE WHEN n = 0 THEN 'OK' ELSE n || ' failing: {name_sql}' END AS message, "
            f"'{severity}' AS severity, n AS row_count FROM (SELECT CAST(({count_sql}) AS BIGINT) AS n)")


def _nn(table: str, src: str, col: str) -> str:
    return _check(table, f"no_nulls.{col}", f"SELECT count(*) FROM {src} WHERE {col} IS NULL")


def _pk(table: str, src: str, col: str) -> str:
    return _check(table, f"no_duplicate_pk.{col}",
                  f"SELECT count(*) - count(DISTINCT {col}) - max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) FROM {src}")


def _rng(table: str, src: str, col: str, lo, hi) -> str:
    label = f"[{lo}, {hi}]"
    conds = []
    if lo is not None:
        conds.append(f"{col} < {lo}")
    if hi is not None:
        conds.append(f"{col} > {hi}")
    return _check(table, f"range.{col} in {label}", f"SELECT count(*) FROM {src} WHERE {' OR '.join(conds)}")


def _fk(col: str, dim: str) -> str:
    return _check("fact_sales", f"fk.{col} → {dim}.{col}",
                  f"SELECT count(*) FROM c_fact_sales WHERE {col} IS NULL OR {col} NOT IN (SELECT {col} FROM c_{dim})")


_QUARTER = _check("dim_date", "valid_quarter_values", "SELECT count(DISTINCT quarter) FROM c_dim_date "
                  "WHERE quarter NOT IN ('Q1', 'Q2', 'Q3', 'Q4')")

VALIDATE_STAR_SELECT = "\nUNION ALL\n".join(
    [_nn("dim_date", "c_dim_date", c) for c in ["date_key", "full_date", "year", "month_number"]]
    + [_pk("dim_date", "c_dim_date", "date_key"),
       _rng("dim_date", "c_dim_date", "month_number", 1, 12),
       _rng("dim_date", "c_dim_date", "day_of_month", 1, 31),
       _rng("dim_date", "c_dim_date", "year", 2000, 2030),
       _QUARTER]
    + [_nn("dim_product", "c_dim_product", c)
       for c in ["product_key", "product_id", "product_name", "category", "unit_cost", "list_price"]]
    + [_pk("dim_product", "c_dim_product", "product_key"),
       _rng("dim_product", "c_dim_product", "unit_cost", 0, None),
       _rng("dim_product", "c_dim_product", "list_price", 0, None),
       _check("dim_product", "list_price >= unit_cost",
              "SELECT count(*) FROM c_dim_product WHERE list_price < unit_cost", "WARNING")]
    + [_nn("dim_customer", "c_dim_customer", c) for c in ["customer_key", "customer_id", "customer_name", "segment"]]
    + [_pk("dim_customer", "c_dim_customer", "customer_key"),
       _check("dim_customer", "valid_segment_values",
              "SELECT count(*) FROM c_dim_customer WHERE segment IS NULL OR segment NOT IN "
              "('Enterprise', 'Mid-Market', 'SMB', 'Startup')", "WARNING")]
    + [_nn("dim_employee", "c_dim_employee", c) for c in ["employee_key", "employee_id", "full_name", "department"]]
    + [_pk("dim_employee", "c_dim_employee", "employee_key")]
    + [_nn("dim_region", "c_dim_region", c) for c in ["region_key", "country", "region", "city", "currency"]]
    + [_pk("dim_region", "c_dim_region", "region_key")]
    + [_nn("fact_sales", "c_fact_sales", c)
       for c in ["sales_key", "order_id", "date_key", "product_key", "customer_key", "region_key", "employee_key",
                 "quantity", "unit_price", "sales_amount", "cogs"]]
    + [_pk("fact_sales", "c_fact_sales", "sales_key")]
    + [_fk(c, d) for c, d in [("date_key", "dim_date"), ("product_key", "dim_product"),
                              ("customer_key", "dim_customer"), ("employee_key", "dim_employee"),
                              ("region_key", "dim_region")]]
    + [_rng("fact_sales", "c_fact_sales", "quantity", 1, None),
       _rng("fact_sales", "c_fact_sales", "unit_price", 0.01, None),
       _rng("fact_sales", "c_fact_sales", "discount_pct", 0, 1.0),
       _rng("fact_sales", "c_fact_sales", "sales_amount", 0, None),
       _rng("fact_sales", "c_fact_sales", "cogs", 0, None),
       _check("fact_sales", "gross_margin <= sales_amount",
              "SELECT count(*) FROM c_fact_sales WHERE gross_margin > sales_amount", "WARNING"),
       _check("fact_sales", "valid_order_status",
              "SELECT count(*) FROM c_fact_sales WHERE order_status IS NULL OR order_status NOT IN "
              "('Open', 'Confirmed', 'Shipped', 'Delivered', 'Cancelled')")]
)

VALIDATE_STAR_SQL = with_clean_star(VALIDATE_STAR_SELECT)

DQ_GATE_SQL = with_clean_star(f"""
, report AS ({VALIDATE_STAR_SELECT})
SELECT CAST(count(*) AS INTEGER) AS total_checks, CAST(count(*) FILTER (WHERE passed) AS INTEGER) AS passed_checks,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'ERROR') AS INTEGER) AS failed_errors,
       CAST(count(*) FILTER (WHERE NOT passed AND severity = 'WARNING') AS INTEGER) AS failed_warnings,
       count(*) FILTER (WHERE NOT passed AND severity = 'ERROR') = 0 AS gate_passed
FROM report
""")

DQ_FORMAT_SQL = with_clean_star("""
, f AS (
  SELECT 'date_key_length' AS check_name,
         count(*) FILTER (WHERE coalesce(length(CAST(date_key AS VARCHAR)) <> 8, true)) AS failing_rows
  FROM c_dim_date
  UNION ALL SELECT 'product_id_prefix', count(*) FILTER (WHERE coalesce(NOT starts_with(product_id, 'PRD-'), true))
  FROM c_dim_product
  UNION ALL SELECT 'customer_id_prefix', count(*) FILTER (WHERE coalesce(NOT starts_with(customer_id, 'CUST-'), true))
  FROM c_dim_customer
  UNION ALL SELECT 'employee_id_prefix', count(*) FILTER (WHERE coalesce(NOT starts_with(employee_id, 'EMP-'), true))
  FROM c_dim_employee
)
SELECT check_name, failing_rows, failing_rows = 0 AS passed FROM f
""")

_NULL_COLS = ["sales_key", "order_id", "date_key", "product_key", "customer_key", "region_key", "employee_key"]
DQ_NULL_RATE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS total_rows "
     f"FROM fact_sales" for c in _NULL_COLS]
    + [f"SELECT 'sales_amount', count(*) FILTER (WHERE {_dec('sales_amount', 14, 2)} IS NULL), count(*) FROM fact_sales",
       f"SELECT 'quantity', count(*) FILTER (WHERE {_int('quantity')} IS NULL), count(*) FROM fact_sales"]
)
DQ_NULL_RATE_SQL = (f"SELECT column_name, null_rows, total_rows, CAST(null_rows AS DOUBLE) / NULLIF(total_rows, 0) "
                    f"AS null_rate, coalesce(CAST(null_rows AS DOUBLE) / NULLIF(total_rows, 0) < 0.01, false) AS passed "
                    f"FROM ({DQ_NULL_RATE_SQL})")

DQ_DERIVED_CONSISTENCY_SQL = with_clean_star("""
SELECT total_rows, matching_rows, CAST(matching_rows AS DOUBLE) / NULLIF(total_rows, 0) AS match_share,
       coalesce(CAST(matching_rows AS DOUBLE) / NULLIF(total_rows, 0) > 0.99, false) AS passed
FROM (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE abs(sales_amount - cogs - gross_margin) < 1.00) AS matching_rows
      FROM c_fact_sales)
""")

DQ_IMPLICATION_SQL = with_clean_star("""
SELECT cancelled_rows, violations, violations = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_rows,
             count(*) FILTER (WHERE order_status = 'Cancelled' AND is_revenue_eligible) AS violations
      FROM c_fact_sales)
""")

DQ_ROW_COUNT_SQL = with_clean_star(_KPI_VALUES_CTES + _MONTHLY_CTES + """
SELECT check_name, observed,
       CASE WHEN check_name = 'rows.fact_sales' THEN observed >= 1000 WHEN check_name = 'kpi_results' THEN observed = 10
            WHEN check_name = 'trend_months' THEN observed >= 12 ELSE observed >= 1 END AS passed
FROM (
  SELECT 'rows.dim_date' AS check_name, (SELECT count(*) FROM c_dim_date) AS observed
  UNION ALL SELECT 'rows.dim_product', (SELECT count(*) FROM c_dim_product)
  UNION ALL SELECT 'rows.dim_customer', (SELECT count(*) FROM c_dim_customer)
  UNION ALL SELECT 'rows.dim_employee', (SELECT count(*) FROM c_dim_employee)
  UNION ALL SELECT 'rows.dim_region', (SELECT count(*) FROM c_dim_region)
  UNION ALL SELECT 'rows.fact_sales', (SELECT count(*) FROM c_fact_sales)
  UNION ALL SELECT 'kpi_results', (SELECT count(*) FROM scorecard)
  UNION ALL SELECT 'trend_months', (SELECT count(*) FROM monthly)
)
""")

_REGIONAL_SELECT = REGIONAL_PERFORMANCE_SQL.split("\n, g AS (", 1)[1]
DQ_AGGREGATE_BOUNDS_SQL = with_clean_star(_KPI_VALUES_CTES + """
, g AS (""" + _REGIONAL_SELECT.replace("\nSELECT g.region_key", "\n, regional AS (SELECT g.region_key", 1) + """)
SELECT check_name, observed, coalesce(passed, false) AS passed FROM (
  SELECT 'revenue_positive' AS check_name, value AS observed, value > 0 AS passed FROM kv WHERE kpi_id = 'KPI-001'
  UNION ALL SELECT 'gross_margin_pct_range', value, value BETWEEN 0 AND 100 FROM kv WHERE kpi_id = 'KPI-002'
  UNION ALL SELECT 'discount_rate_range', value, value BETWEEN 0 AND 100 FROM kv WHERE kpi_id = 'KPI-007'
  UNION ALL SELECT 'avg_order_value_positive', value, value > 0 FROM kv WHERE kpi_id = 'KPI-004'
  UNION ALL SELECT 'target_attainment_positive', value, value > 0 FROM kv WHERE kpi_id = 'KPI-005'
  UNION ALL SELECT 'regional_share_sum', s, s BETWEEN 99 AND 101
    FROM (SELECT CAST(sum(CAST(revenue_share_pct AS DECIMAL(12,2))) AS DOUBLE) AS s FROM regional)
)
""")


def _contract_report() -> str:
    """Every rule as its own count over the whole table."""
    optional = {"email", "manager_id", "launch_date", "margin_band", "discount_pct", "gross_margin", "target_amount",
                "gross_margin_pct", "target_attainment_pct", "discount_impact"}
    keys = {"dim_date": "date_key", "dim_product": "product_key", "dim_customer": "customer_key", "dim_employee": "employee_key",
            "dim_region": "region_key", "fact_sales": "sales_key"}
    rules = [
        ("dim_date", "range", "day_of_month", "day_of_month NOT BETWEEN 1 AND 31"),
        ("dim_date", "range", "week_number", "week_number NOT BETWEEN 1 AND 53"),
        ("dim_date", "range", "month_number", "month_number NOT BETWEEN 1 AND 12"),
        ("dim_customer", "values", "segment", "coalesce(segment NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Startup'), true)"),
        ("fact_sales", "values", "order_status",
         "coalesce(order_status NOT IN ('Open', 'Confirmed', 'Shipped', 'Delivered', 'Cancelled'), true)"),
        ("fact_sales", "values", "channel", "coalesce(channel NOT IN ('Direct', 'Partner', 'Online', 'Retail'), true)"),
        ("dim_employee", "foreign_key", "region_key", "coalesce(region_key NOT IN (SELECT region_key FROM c_dim_region), true)"),
    ]
    rules += [("fact_sales", "foreign_key", key, f"coalesce({key} NOT IN (SELECT {key} FROM c_{dim}), true)")
              for dim, key in keys.items() if dim != "fact_sales"]
    parts = []
    for table, schema in CLEAN_SCHEMAS.items():
        key = keys[table]
        found = [("column", c, "0") for c in schema.names] + [
            ("not_null", c, f"count(*) FILTER ({c} IS NULL)") for c in schema.names if c not in optional] + [
            (rule, c, f"count(*) FILTER ({bad})") for t, rule, c, bad in rules if t == table] + [
            ("unique", key, f"count(*) - count(DISTINCT {key}) - CAST(count(*) > count({key}) AS INTEGER)")]
        rows = ", ".join(f"{{'rule': '{rule}', 'check_name': '{c}', 'n': {n}}}" for rule, c, n in found)
        parts.append(f"SELECT '{table}' AS table_name, unnest([{rows}], recursive := true) FROM c_{table}")
    return "SELECT table_name, rule, check_name, n = 0 AS passed, n AS failing_rows FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


DQ_CONTRACT_REPORT_SQL = with_clean_star(_contract_report())
