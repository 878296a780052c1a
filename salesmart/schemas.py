"""Declared table contracts: raw landing schemas, processed schemas, keys and links.

Raw tables arrive as the source systems export them, so measures, dates and flags
are text there.  Processed tables carry proper types.  Jobs read raw tables by
column name against these schemas, which is also how a missing column is caught.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG, INT, STRING, DOUBLE = LongType(), IntegerType(), StringType(), DoubleType()
DATE, BOOL, TS_NTZ = DateType(), BooleanType(), TimestampNTZType()


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_RULE = _struct([("operator", STRING), ("value", DOUBLE)])
THRESHOLDS = _struct([("excellent", _RULE), ("good", _RULE), ("warning", _RULE), ("critical", _RULE)])

STAR_TABLES = ["dim_date", "dim_product", "dim_customer", "dim_employee", "dim_region", "fact_sales"]
DIMENSIONS = ["dim_date", "dim_product", "dim_customer", "dim_employee", "dim_region"]

RAW_SCHEMAS: dict[str, StructType] = {
    "fact_sales": _struct([
        ("sales_key", LONG),
        ("order_id", STRING),
        ("line_number", INT),
        ("date_key", INT),
        ("product_key", LONG),
        ("customer_key", LONG),
        ("region_key", LONG),
        ("employee_key", LONG),
        ("quantity", STRING),
        ("unit_price", STRING),
        ("discount_pct", STRING),
        ("sales_amount", STRING),
        ("cogs", STRING),
        ("gross_margin", STRING),
        ("target_amount", STRING),
        ("order_status", STRING),
        ("channel", STRING),
        ("created_at", TS_NTZ),
        ("updated_at", TS_NTZ),
        ("ingested_at", TS_NTZ),
    ]),
    "dim_product": _struct([
        ("product_key", LONG),
        ("product_id", STRING),
        ("product_name", STRING),
        ("category", STRING),
        ("sub_category", STRING),
        ("brand", STRING),
        ("unit_cost", STRING),
        ("list_price", STRING),
        ("is_active", STRING),
        ("launch_date", STRING),
        ("extracted_at", TS_NTZ),
    ]),
    "dim_customer": _struct([
        ("customer_key", LONG),
        ("customer_id", STRING),
        ("customer_name", STRING),
        ("segment", STRING),
        ("industry", STRING),
        ("email", STRING),
        ("acquisition_date", STRING),
        ("is_active", STRING),
        ("extracted_at", TS_NTZ),
    ]),
    "dim_employee": _struct([
        ("employee_key", LONG),
        ("employee_id", STRING),
        ("full_name", STRING),
        ("department", STRING),
        ("job_title", STRING),
        ("manager_id", STRING),
        ("hire_date", STRING),
        ("region_key", LONG),
        ("is_active", STRING),
    ]),
    "dim_region": _struct([
        ("region_key", LONG),
        ("country", STRING),
        ("region", STRING),
        ("sub_region", STRING),
        ("city", STRING),
        ("currency", STRING),
    ]),
    "dim_date": _struct([
        ("date_key", INT),
        ("full_date", STRING),
        ("day_of_week", STRING),
        ("day_of_month", INT),
        ("week_number", INT),
        ("month_number", INT),
        ("month_name", STRING),
        ("quarter", STRING),
        ("year", INT),
        ("is_weekend", STRING),
        ("is_holiday", STRING),
        ("fiscal_period", STRING),
        ("extracted_at", TS_NTZ),
    ]),
    "kpi_definitions": _struct([
        ("kpi_id", STRING),
        ("kpi_name", STRING),
        ("category", STRING),
        ("description", STRING),
        ("formula", STRING),
        ("unit", STRING),
        ("aggregation", STRING),
        ("thresholds", THRESHOLDS),
        ("trend_direction", STRING),
    ]),
}

CLEAN_SCHEMAS: dict[str, StructType] = {
    "dim_date": _struct([
        ("date_key", INT),
        ("full_date", DATE),
        ("day_of_week", STRING),
        ("day_of_month", INT),
        ("week_number", INT),
        ("month_number", INT),
        ("month_name", STRING),
        ("quarter", STRING),
        ("year", INT),
        ("is_weekend", BOOL),
        ("is_holiday", BOOL),
        ("fiscal_period", STRING),
    ]),
    "dim_product": _struct([
        ("product_key", LONG),
        ("product_id", STRING),
        ("product_name", STRING),
        ("category", STRING),
        ("sub_category", STRING),
        ("brand", STRING),
        ("unit_cost", DecimalType(10, 2)),
        ("list_price", DecimalType(10, 2)),
        ("is_active", BOOL),
        ("launch_date", DATE),
        ("margin_band", STRING),
    ]),
    "dim_customer": _struct([
        ("customer_key", LONG),
        ("customer_id", STRING),
        ("customer_name", STRING),
        ("segment", STRING),
        ("industry", STRING),
        ("email", STRING),
        ("acquisition_date", DATE),
        ("is_active", BOOL),
    ]),
    "dim_employee": _struct([
        ("employee_key", LONG),
        ("employee_id", STRING),
        ("full_name", STRING),
        ("department", STRING),
        ("job_title", STRING),
        ("manager_id", STRING),
        ("hire_date", DATE),
        ("region_key", LONG),
        ("is_active", BOOL),
    ]),
    "dim_region": _struct([
        ("region_key", LONG),
        ("country", STRING),
        ("region", STRING),
        ("sub_region", STRING),
        ("city", STRING),
        ("currency", STRING),
    ]),
    "fact_sales": _struct([
        ("sales_key", LONG),
        ("order_id", STRING),
        ("line_number", INT),
        ("date_key", INT),
        ("product_key", LONG),
        ("customer_key", LONG),
        ("region_key", LONG),
        ("employee_key", LONG),
        ("quantity", LONG),
        ("unit_price", DecimalType(10, 2)),
        ("discount_pct", DecimalType(5, 2)),
        ("sales_amount", DecimalType(14, 2)),
        ("cogs", DecimalType(14, 2)),
        ("gross_margin", DecimalType(14, 2)),
        ("target_amount", DecimalType(14, 2)),
        ("order_status", STRING),
        ("channel", STRING),
        ("created_at", TS_NTZ),
        ("updated_at", TS_NTZ),
        ("gross_margin_pct", DOUBLE),
        ("target_attainment_pct", DOUBLE),
        ("discount_impact", DecimalType(14, 2)),
        ("is_revenue_eligible", BOOL),
    ]),
}

PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
    "dim_employee": "employee_key",
    "dim_region": "region_key",
    "fact_sales": "sales_key",
}

# Fact foreign keys in the order orphans are reported: (fact column, dimension).
FACT_FOREIGN_KEYS = [
    ("date_key", "dim_date"),
    ("product_key", "dim_product"),
    ("customer_key", "dim_customer"),
    ("employee_key", "dim_employee"),
    ("region_key", "dim_region"),
]

# Standard labels of the closed value sets.
SEGMENTS = ["Enterprise", "Mid-Market", "SMB", "Startup"]
ORDER_STATUSES = ["Open", "Confirmed", "Shipped", "Delivered", "Cancelled"]
CHANNELS = ["Direct", "Partner", "Online", "Retail"]
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]
