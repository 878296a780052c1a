"""Data-quality checks over the cleaned star.

A check is an aggregate ``Column`` that counts failing rows.  All checks of a
table are evaluated in one aggregation over that table and then turned into one
result row per check, so the whole suite costs one scan per table and only the
small report reaches the caller.  Nulls pass ranges and comparisons and fail
closed value sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import as_double
from salesmart.functions.keys import ID_FORMATS, business_id
from salesmart.functions.parse import parse_decimal, parse_integer
from salesmart.operators.cleaning import key_match_flags
from salesmart.operators.star import Star
from salesmart.schemas import CHANNELS, CLEAN_SCHEMAS, FACT_FOREIGN_KEYS, ORDER_STATUSES, PRIMARY_KEYS, QUARTERS, SEGMENTS

REPORT_SCHEMA = "check_name string, table_name string, passed boolean, message string, severity string, row_count bigint"


@dataclass(frozen=True)
class Check:
    """One rule: an aggregate counting failures.

    The report names the rule and the count when it fails.
    """

    name: str
    failing: Column
    severity: str = "ERROR"


def not_null(col: str) -> Check:
    return Check(f"no_nulls.{col}", F.count_if(F.col(col).isNull()))


def unique_key(col: str) -> Check:
    # Repeated values beyond the first; repeated nulls are duplicates too.
    dups = F.count("*") - F.count_distinct(col) - F.max(F.col(col).isNull().cast("int"))
    return Check(f"no_duplicate_pk.{col}", F.coalesce(dups, F.lit(0)))


def _label(v) -> str:
    return "None" if v is None else str(v)


def value_range(col: str, lo=None, hi=None, severity: str = "ERROR") -> Check:
    label = f"[{_label(lo)}, {_label(hi)}]"
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return Check(f"range.{col} in {label}", F.count_if(bad), severity)


def foreign_key(col: str, ref_table: str) -> Check:
    return Check(f"fk.{col} → {ref_table}.{col}", F.count_if(~F.col(f"__ok_{col}")))


def allowed_rows(name: str, col: str, values: list[str], severity: str = "ERROR") -> Check:
    c = F.col(col)
    return Check(name, F.count_if(c.isNull() | ~c.isin(values)), severity)


def compare(name: str, failing: Column, severity: str = "WARNING") -> Check:
    return Check(name, F.count_if(failing), severity)


def _quarter_check() -> Check:
    bad = F.when(~F.col("quarter").isin(QUARTERS), F.col("quarter"))
    values = F.collect_set(bad)
    # Distinct invalid values; the calendar is small, so the set is bounded.
    count = F.size(values) + F.coalesce(F.max(F.col("quarter").isNull().cast("int")), F.lit(0))
    return Check("valid_quarter_values", count)


def star_checks() -> dict[str, list[Check]]:
    """The declared suite: 60 checks over six tables."""
    return {
        "dim_date": [
            *[not_null(c) for c in ["date_key", "full_date", "year", "month_number"]],
            unique_key("date_key"),
            value_range("month_number", 1, 12),
            value_range("day_of_month", 1, 31),
            value_range("year", 2000, 2030),
            _quarter_check(),
        ],
        "dim_product": [
            *[not_null(c) for c in ["product_key", "product_id", "product_name", "category", "unit_cost", "list_price"]],
            unique_key("product_key"),
            value_range("unit_cost", 0, None),
            value_range("list_price", 0, None),
            compare("list_price >= unit_cost", F.col("list_price") < F.col("unit_cost")),
        ],
        "dim_customer": [
            *[not_null(c) for c in ["customer_key", "customer_id", "customer_name", "segment"]],
            unique_key("customer_key"),
            allowed_rows("valid_segment_values", "segment", SEGMENTS, "WARNING"),
        ],
        "dim_employee": [
            *[not_null(c) for c in ["employee_key", "employee_id", "full_name", "department"]],
            unique_key("employee_key"),
        ],
        "dim_region": [
            *[not_null(c) for c in ["region_key", "country", "region", "city", "currency"]],
            unique_key("region_key"),
        ],
        "fact_sales": [
            *[not_null(c) for c in ["sales_key", "order_id", "date_key", "product_key", "customer_key", "region_key",
                                    "employee_key", "quantity", "unit_price", "sales_amount", "cogs"]],
            unique_key("sales_key"),
            *[foreign_key(col, dim) for col, dim in FACT_FOREIGN_KEYS],
            value_range("quantity", 1, None),
            value_range("unit_price", 0.01, None),
            value_range("discount_pct", 0, 1.0),
            value_range("sales_amount", 0, None),
            value_range("cogs", 0, None),
            compare("gross_margin <= sales_amount", F.col("gross_margin") > F.col("sales_amount")),
            allowed_rows("valid_order_status", "order_status", ORDER_STATUSES),
        ],
    }


def run_checks(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` in one aggregation over ``df``; one report row per check."""
    aggs = []
    for i, c in enumerate(checks):
        aggs.append(c.failing.cast("bigint").alias(f"c{i}"))
    counts = df.agg(*aggs)
    entries = []
    for i, c in enumerate(checks):
        n = F.col(f"c{i}")
        entries.append(F.struct(
            F.lit(c.name).alias("check_name"),
            F.lit(table).alias("table_name"),
            (n == 0).alias("passed"),
            F.when(n == 0, F.lit("OK")).otherwise(F.concat(n.cast("string"), F.lit(f" failing: {c.name}"))).alias("message"),
            F.lit(c.severity).alias("severity"),
            n.alias("row_count"),
        ))
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def fact_with_key_flags(star: Star) -> DataFrame:
    return key_match_flags(star.fact_sales, star.dimensions(), star.broadcastable, star.orphan_keys)


def validate_star(star: Star, checks: dict[str, list[Check]] | None = None) -> DataFrame:
    """The check report: one row per check of the suite."""
    suite = checks or star_checks()
    tables = {name: star.table(name) for name in suite}
    tables["fact_sales"] = fact_with_key_flags(star)
    parts = [run_checks(tables[name], name, suite[name]) for name in suite]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_gate(report: DataFrame) -> DataFrame:
    """Totals of a check report and the gate decision: open only when no ERROR check fails."""
    failed = ~F.col("passed")
    return report.agg(
        F.count("*").cast("int").alias("total_checks"),
        F.count_if(F.col("passed")).cast("int").alias("passed_checks"),
        F.count_if(failed & (F.col("severity") == "ERROR")).cast("int").alias("failed_errors"),
        F.count_if(failed & (F.col("severity") == "WARNING")).cast("int").alias("failed_warnings"),
    ).withColumn("gate_passed", F.col("failed_errors") == 0)


def _rows(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_format(star: Star) -> DataFrame:
    """Date keys of eight digits and PRD-, CUST-, EMP- id prefixes (case-sensitive, untrimmed)."""
    def fails(df: DataFrame, name: str, bad: Column) -> DataFrame:
        return df.agg(F.count_if(F.coalesce(bad, F.lit(True))).alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows", (F.col("failing_rows") == 0).alias("passed")
        )

    return _rows(
        fails(star.dim_date, "date_key_length", F.length(F.col("date_key").cast("string")) != 8),
        fails(star.dim_product, "product_id_prefix", ~F.col("product_id").startswith("PRD-")),
        fails(star.dim_customer, "customer_id_prefix", ~F.col("customer_id").startswith("CUST-")),
        fails(star.dim_employee, "employee_id_prefix", ~F.col("employee_id").startswith("EMP-")),
    )


NULL_RATE_COLUMNS = ["sales_key", "order_id", "date_key", "product_key", "customer_key", "region_key",
                     "employee_key", "sales_amount", "quantity"]


def dq_null_rate(raw_fact: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Null rate of critical order-line columns as landed; unparseable amounts count as null."""
    parsed = {"sales_amount": parse_decimal("sales_amount", 14, 2), "quantity": parse_integer("quantity")}
    counts = raw_fact.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(parsed.get(c, F.col(c)).isNull()).alias(c) for c in NULL_RATE_COLUMNS],
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in NULL_RATE_COLUMNS])
    return counts.select(F.explode(entries).alias("e"), "total_rows").select(
        "e.column_name", "e.null_rows", "total_rows",
        F.try_divide(as_double("e.null_rows"), as_double("total_rows")).alias("null_rate"),
    ).withColumn("passed", F.coalesce(F.col("null_rate") < threshold, F.lit(False)))


def dq_derived_consistency(star: Star, tolerance: float = 1.0, required_share: float = 0.99) -> DataFrame:
    """Share of clean lines whose gross margin is within ``tolerance`` of amount minus cost."""
    diff = F.abs(F.col("sales_amount") - F.col("cogs") - F.col("gross_margin"))
    return star.fact_sales.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.coalesce(diff < F.lit(tolerance), F.lit(False))).alias("matching_rows"),
    ).select(
        "total_rows", "matching_rows",
        F.try_divide(as_double("matching_rows"), as_double("total_rows")).alias("match_share"),
    ).withColumn("passed", F.coalesce(F.col("match_share") > required_share, F.lit(False)))


def dq_row_count(star: Star, scorecard: DataFrame, monthly: DataFrame) -> DataFrame:
    """Volumes: non-empty dimensions, at least 1,000 clean lines, ten KPIs, twelve trend months."""
    def observed(df: DataFrame, name: str, ok) -> DataFrame:
        return df.agg(F.count("*").alias("observed")).select(
            F.lit(name).alias("check_name"), "observed", ok(F.col("observed")).alias("passed")
        )

    dims = [observed(star.table(t), f"rows.{t}", lambda c: c >= 1)
            for t in ["dim_date", "dim_product", "dim_customer", "dim_employee", "dim_region"]]
    return _rows(
        *dims,
        observed(star.fact_sales, "rows.fact_sales", lambda c: c >= 1000),
        observed(scorecard, "kpi_results", lambda c: c == 10),
        observed(monthly, "trend_months", lambda c: c >= 12),
    )


def dq_implication(star: Star) -> DataFrame:
    """No line with status exactly 'Cancelled' may be revenue-eligible."""
    cancelled = F.col("order_status") == "Cancelled"
    return star.fact_sales.agg(
        F.count_if(cancelled).alias("cancelled_rows"),
        F.count_if(cancelled & F.col("is_revenue_eligible")).alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def dq_aggregate_bounds(kpi_values: DataFrame, regional: DataFrame) -> DataFrame:
    """Sanity bounds on unrounded KPI values and on the regional revenue shares."""
    def kpi(kpi_id: str) -> Column:
        return F.max(F.when(F.col("kpi_id") == kpi_id, F.col("value")))

    folded = kpi_values.agg(*[kpi(k).alias(k.replace("-", "_")) for k in
                              ["KPI-001", "KPI-002", "KPI-004", "KPI-005", "KPI-007"]])
    # Shares are rounded to cents of a percent, so they add up exactly as decimals.
    share = regional.agg(as_double(F.sum(F.col("revenue_share_pct").cast("decimal(12,2)"))).alias("observed"))
    def bound(name: str, observed: str, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), F.col(observed).alias("observed"), passed.alias("passed"))

    kpis = folded.select(F.explode(F.array(
        bound("revenue_positive", "KPI_001", F.col("KPI_001") > 0),
        bound("gross_margin_pct_range", "KPI_002", F.col("KPI_002").between(0, 100)),
        bound("discount_rate_range", "KPI_007", F.col("KPI_007").between(0, 100)),
        bound("avg_order_value_positive", "KPI_004", F.col("KPI_004") > 0),
        bound("target_attainment_positive", "KPI_005", F.col("KPI_005") > 0),
    )).alias("e")).select("e.*")
    shares = share.select(F.lit("regional_share_sum").alias("check_name"), "observed",
                          F.col("observed").between(99, 101).alias("passed"))
    return kpis.unionByName(shares).withColumn("passed", F.coalesce(F.col("passed"), F.lit(False)))


# Declared contract of the processed star beyond column types: required values,
# ranges, value sets and every foreign key, including employee to region.
CONTRACT_NOT_NULL = {
    "dim_date": ["date_key", "full_date", "day_of_week", "day_of_month", "week_number", "month_number", "month_name",
                 "quarter", "year", "is_weekend", "is_holiday", "fiscal_period"],
    "dim_product": ["product_key", "product_id", "product_name", "category", "unit_cost", "list_price", "is_active"],
    "dim_customer": ["customer_key", "customer_id", "customer_name", "segment", "acquisition_date", "is_active"],
    "dim_employee": ["employee_key", "employee_id", "full_name", "department", "hire_date", "region_key", "is_active"],
    "dim_region": ["region_key", "country", "region", "city", "currency"],
    "fact_sales": ["sales_key", "order_id", "line_number", "date_key", "product_key", "customer_key", "region_key",
                   "employee_key", "quantity", "order_status", "channel", "created_at", "updated_at",
                   "is_revenue_eligible"],
}
CONTRACT_RANGES = {
    "dim_date": [("month_number", 1, 12), ("day_of_month", 1, 31), ("week_number", 1, 53)],
    "dim_product": [("unit_cost", 0, None), ("list_price", 0, None)],
    "fact_sales": [("quantity", 1, None), ("unit_price", 0.01, None), ("discount_pct", 0, 1.0),
                   ("sales_amount", 0, None), ("cogs", 0, None), ("line_number", 1, None)],
}
CONTRACT_DOMAINS = {
    "dim_date": [("quarter", QUARTERS)],
    "dim_customer": [("segment", SEGMENTS)],
    "fact_sales": [("order_status", ORDER_STATUSES), ("channel", ["Direct", "Partner", "Online", "Retail"])],
}
CONTRACT_LINKS = [("fact_sales", col, dim, col) for col, dim in FACT_FOREIGN_KEYS] + [
    ("dim_employee", "region_key", "dim_region", "region_key")
]


def dq_contract(star: Star) -> DataFrame:
    """Cleaned tables against their declared contract: columns and types, then value rules.

    One row per rule: ``table_name, rule, check_name, passed, failing_rows``.  A
    missing column or a wrong type fails its schema rule and the value rules on
    that column are skipped.
    """
    spark = star.dim_date.sparkSession
    schema_rows = []
    usable: dict[str, set[str]] = {}
    for table, declared in CLEAN_SCHEMAS.items():
        actual = {f.name: f.dataType for f in star.table(table).schema.fields}
        usable[table] = set()
        for f in declared.fields:
            ok = f.name in actual and actual[f.name] == f.dataType
            if ok:
                usable[table].add(f.name)
            schema_rows.append((table, "schema", f"column.{f.name} {f.dataType.simpleString()}", ok, 0 if ok else 1))
    schema_df = spark.createDataFrame(schema_rows, "table_name string, rule string, check_name string, "
                                                   "passed boolean, failing_rows bigint")
    parts = [schema_df]
    for table in CLEAN_SCHEMAS:
        df = star.table(table)
        checks = []
        for col in CONTRACT_NOT_NULL.get(table, []):
            if col in usable[table]:
                checks.append(("not_null", f"not_null.{col}", F.count_if(F.col(col).isNull())))
        pk = PRIMARY_KEYS[table]
        if pk in usable[table]:
            checks.append(("unique", f"unique.{pk}",
                           F.count("*") - F.count_distinct(pk) - F.coalesce(F.max(F.col(pk).isNull().cast("int")), F.lit(0))))
        for col, lo, hi in CONTRACT_RANGES.get(table, []):
            if col in usable[table]:
                bad = F.lit(False)
                if lo is not None:
                    bad = bad | (F.col(col) < F.lit(lo))
                if hi is not None:
                    bad = bad | (F.col(col) > F.lit(hi))
                checks.append(("range", f"range.{col} in [{_label(lo)}, {_label(hi)}]", F.count_if(bad)))
        for col, values in CONTRACT_DOMAINS.get(table, []):
            if col in usable[table]:
                checks.append(("domain", f"domain.{col}",
                               F.count_if(F.col(col).isNull() | ~F.col(col).isin(values))))
        links = [link for link in CONTRACT_LINKS if link[0] == table and link[1] in usable[table]]
        for _, col, ref, ref_col in links:
            keys = star.table(ref).select(F.col(ref_col).alias(col), F.lit(True).alias(f"__ok_{col}"))
            if ref in star.broadcastable:
                keys = F.broadcast(keys)
            df = df.join(keys.dropDuplicates([col]), col, "left")
            checks.append(("foreign_key", f"fk.{col} -> {ref}.{ref_col}",
                           F.count_if(F.col(f"__ok_{col}").isNull())))
        if not checks:
            continue
        counts = df.agg(*[c[2].cast("bigint").alias(f"c{i}") for i, c in enumerate(checks)])
        entries = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("check_name"),
                                     F.col(f"c{i}").alias("failing_rows"))
                            for i, (rule, name, _) in enumerate(checks)])
        parts.append(counts.select(F.explode(entries).alias("e")).select(
            F.lit(table).alias("table_name"), "e.rule", "e.check_name",
            (F.col("e.failing_rows") == 0).alias("passed"), "e.failing_rows"))
    return _rows(*parts)


def business_key_check(star: Star) -> DataFrame:
    """Cleaned records whose business id is not the standard form of their key.

    An order line's key is its order's number times 100 plus the line number, so the line
    number is checked too.  Null ids and line numbers count as different.
    """
    key = F.col("sales_key")
    parts = [
        star.table(table).select(
            F.lit(table).alias("table_name"), F.col(key_col).alias("record_key"), F.col(id_col).alias("found_id"),
            business_id(key_col, *ID_FORMATS[id_col]).alias("expected_id"),
            F.lit(None).cast("int").alias("found_line"), F.lit(None).cast("int").alias("expected_line"))
        for table, key_col, id_col in (("dim_product", "product_key", "product_id"), ("dim_customer", "customer_key", "customer_id"),
                                       ("dim_employee", "employee_key", "employee_id"))
    ]
    parts.append(star.fact_sales.select(
        F.lit("fact_sales").alias("table_name"), key.alias("record_key"), F.col("order_id").alias("found_id"),
        business_id(F.expr("sales_key div 100"), *ID_FORMATS["order_id"]).alias("expected_id"),
        F.col("line_number").cast("int").alias("found_line"), (key % 100).cast("int").alias("expected_line")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.filter(~F.col("found_id").eqNullSafe(F.col("expected_id")) | ~F.col("found_line").eqNullSafe(F.col("expected_line")))


# What the processed star declares beyond column types, for the report of kept and broken schemas.
OPTIONAL_COLUMNS = {"email", "manager_id", "launch_date", "margin_band", "discount_pct", "gross_margin", "target_amount",
                    "gross_margin_pct", "target_attainment_pct", "discount_impact"}
DECLARED_RANGES = {"dim_date": {"day_of_month": (1, 31), "week_number": (1, 53), "month_number": (1, 12)}}
DECLARED_VALUES = {"dim_customer": {"segment": SEGMENTS},
                   "fact_sales": {"order_status": ORDER_STATUSES, "channel": CHANNELS}}
DECLARED_LINKS = {"fact_sales": FACT_FOREIGN_KEYS, "dim_employee": [("region_key", "dim_region")]}


def _row_checks(table: str, columns: list[str]) -> dict[tuple[str, str], Column]:
    """Per rule and column, the count of rows that break it, for rules that look at one row at a time."""
    checks = {("not_null", c): F.count_if(F.col(c).isNull()) for c in columns if c not in OPTIONAL_COLUMNS}
    for c, (low, high) in DECLARED_RANGES.get(table, {}).items():
        checks["range", c] = F.count_if(~F.col(c).between(low, high))
    for c, values in DECLARED_VALUES.get(table, {}).items():
        checks["values", c] = F.count_if(F.col(c).isNull() | ~F.col(c).isin(values))
    return {(rule, c): check for (rule, c), check in checks.items() if c in columns}


def dq_contract_report(star: Star) -> DataFrame:
    """One row per table, rule and column of the declared schemas, with the number of rows that break it.

    Row rules are counted per primary key first, which also finds repeated keys without another
    shuffle.  For links the rows are counted per key value, so only distinct keys meet the other
    table.  A column that is missing or has another type fails 'column' and all its other rules
    are left out.
    """
    spark = star.dim_date.sparkSession
    columns, parts = [], []
    for table, declared in CLEAN_SCHEMAS.items():
        df, key = star.table(table), PRIMARY_KEYS[table]
        actual = {f.name: f.dataType for f in df.schema.fields}
        good = [f.name for f in declared.fields if actual.get(f.name) == f.dataType]
        columns += [(table, "column", f.name, int(f.name not in good)) for f in declared.fields]
        checks = _row_checks(table, good)
        by_key = [key] if key in good else []
        per_key = df.groupBy(*by_key).agg(*[c.alias(f"n{i}") for i, c in enumerate(checks.values())], F.count("*").alias("rows"))
        totals = [F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("check_name"), F.sum(f"n{i}").alias("failing_rows"))
                  for i, (rule, c) in enumerate(checks)]
        if by_key:
            totals.append(F.struct(F.lit("unique").alias("rule"), F.lit(key).alias("check_name"), F.sum(F.col("rows") - 1).alias("failing_rows")))
        parts.append(per_key.agg(F.array(*totals).alias("found")).select(F.lit(table).alias("table_name"), F.inline("found")))
        links = [(c, to) for c, to in DECLARED_LINKS.get(table, []) if c in good]
        if links:
            parts.append(_broken_links(star, table, links))
    parts.insert(0, spark.createDataFrame(columns, "table_name string, rule string, check_name string, failing_rows bigint"))
    failing = F.coalesce(F.col("failing_rows"), F.lit(0))
    return _rows(*parts).select("table_name", "rule", "check_name", (failing == 0).alias("passed"), failing.alias("failing_rows"))


def _broken_links(star: Star, table: str, links: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``table`` per link whose key is null or missing in the other table."""
    used = star.table(table).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("key")) for c, _ in links])).alias("link"))
    used = used.select("link.*").groupBy("check_name", "key").agg(F.count("*").alias("rows"))
    known = _rows(*[star.table(to).select(F.lit(c).alias("check_name"), F.col(PRIMARY_KEYS[to]).cast("bigint").alias("key"),
                                          F.lit(True).alias("found")).distinct() for c, to in links])
    counted = used.join(known, ["check_name", "key"], "left").groupBy("check_name").agg(
        F.sum(F.when(F.col("found").isNull(), F.col("rows")).otherwise(0)).alias("failing_rows"))
    every = star.dim_date.sparkSession.createDataFrame([(c,) for c, _ in links], "check_name string")
    return every.join(counted, "check_name", "left").select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), "check_name", "failing_rows")
