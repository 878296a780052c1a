"""Small raw star tables built in tests.

All names, keys and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.star import Star
from salesmart.schemas import RAW_SCHEMAS

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)
_UNSET = object()


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def calendar_rows(days: list[str]) -> list[dict]:
    out = []
    for d in days:
        day = dt.date.fromisoformat(d)
        out.append({
            "date_key": int(day.strftime("%Y%m%d")), "full_date": d, "day_of_week": day.strftime("%A"),
            "day_of_month": day.day, "week_number": day.isocalendar()[1], "month_number": day.month,
            "month_name": day.strftime("%B"), "quarter": f"Q{(day.month - 1) // 3 + 1}", "year": day.year,
            "is_weekend": str(day.weekday() >= 5), "is_holiday": "False",
            "fiscal_period": f"FY{day.year}-P{day.month:02d}", "extracted_at": T0,
        })
    return out


def line(key: int, order: str, date_key: int, amount: str, *, product: int = 1, customer: int = 1, employee: int = 1,
         region: int = 1, quantity: str = "1", cogs: str = "0.00", margin: str | None = None,
         target: str | None = None, discount: str = "0.00", status: str | None = "Delivered",
         channel: str | None = "Direct", updated=_UNSET, ingested: dt.datetime | None = None,
         unit_price: str | None = None) -> dict:
    return {
        "sales_key": key, "order_id": order, "line_number": key % 100, "date_key": date_key,
        "product_key": product, "customer_key": customer, "region_key": region, "employee_key": employee,
        "quantity": quantity, "unit_price": unit_price or amount, "discount_pct": discount, "sales_amount": amount,
        "cogs": cogs, "gross_margin": margin if margin is not None else amount, "target_amount": target or amount,
        "order_status": status, "channel": channel, "created_at": T0, "updated_at": T0 if updated is _UNSET else updated,
        "ingested_at": ingested or T0,
    }


def small_star(spark: SparkSession, lines: list[dict], days: list[str] | None = None, extra: dict | None = None,
               catalog: DataFrame | None = None) -> Star:
    """A star with one product, customer, rep and city (key 1 each, plus any in ``extra``)."""
    days = days or sorted({f"{str(r['date_key'])[:4]}-{str(r['date_key'])[4:6]}-{str(r['date_key'])[6:]}"
                           for r in lines if r.get("date_key")})
    extra = extra or {}
    tables = {
        "dim_date": calendar_rows(days) + extra.get("dim_date", []),
        "dim_product": [{"product_key": 1, "product_id": "PRD-1", "product_name": "Widget", "category": "Compute",
                         "sub_category": "Laptops", "brand": "Acme", "unit_cost": "50.00", "list_price": "100.00",
                         "is_active": "True", "launch_date": "2020-01-01", "extracted_at": T0}]
        + extra.get("dim_product", []),
        "dim_customer": [{"customer_key": 1, "customer_id": "CUST-1", "customer_name": "acme corp",
                          "segment": "smb", "industry": "Retail", "email": None, "acquisition_date": "2024-05-01",
                          "is_active": "True", "extracted_at": T0}] + extra.get("dim_customer", []),
        "dim_employee": [{"employee_key": 1, "employee_id": "EMP-1", "full_name": "Ann Lee", "department": "Sales",
                          "job_title": "Account Executive", "manager_id": None, "hire_date": "2019-01-01",
                          "region_key": 1, "is_active": "True"}] + extra.get("dim_employee", []),
        "dim_region": [{"region_key": 1, "country": "Spain", "region": "Europe", "sub_region": "Europe South",
                        "city": "Madrid", "currency": "EUR"}] + extra.get("dim_region", []),
        "fact_sales": lines,
    }
    return Star({name: raw(spark, name, rows) for name, rows in tables.items()}, catalog)


def catalog(spark: SparkSession) -> DataFrame:
    """The KPI catalog: thresholds as in the shipped definitions, KPI-010 without thresholds."""
    def rule(op, v):
        return {"operator": op, "value": float(v)}

    def th(op, a, b, c):
        return {"excellent": rule(op, a), "good": rule(op, b), "warning": rule(op, c), "critical": None}

    rows = [
        ("KPI-001", "Total Revenue", "currency", th(">=", 10_000_000, 7_000_000, 4_000_000)),
        ("KPI-002", "Gross Margin Percentage", "percentage", th(">=", 55, 40, 25)),
        ("KPI-003", "Revenue Growth MoM", "percentage", th(">=", 10, 5, 0)),
        ("KPI-004", "Average Order Value", "currency", th(">=", 5000, 2000, 500)),
        ("KPI-005", "Sales Target Attainment", "percentage", th(">=", 110, 100, 80)),
        ("KPI-006", "Total Orders", "count", th(">=", 2000, 1000, 500)),
        ("KPI-007", "Discount Rate", "percentage", th("<=", 5, 10, 20)),
        ("KPI-008", "Revenue per Employee", "currency", th(">=", 500_000, 250_000, 100_000)),
        ("KPI-009", "Customer Count", "count", th(">=", 200, 100, 50)),
        ("KPI-010", "Top 10 Products Revenue Share", "percentage", None),
        ("KPI-011", "Inventory Turnover", "ratio", th("=>", 8, 5, 2)),
    ]
    data = [(k, n, "c", "d", "f", u, "a", t, "higher_is_better") for k, n, u, t in rows]
    return spark.createDataFrame(data, RAW_SCHEMAS["kpi_definitions"])
