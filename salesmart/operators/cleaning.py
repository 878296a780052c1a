"""Cleaning of the raw star into typed, deduplicated, referentially sound tables.

Each dimension is cleaned on its own.  Order lines keep their current version,
are typed, lose lines whose keys match no cleaned dimension (a product dropped for
missing prices takes its lines with it), lose lines without amount, cost or
quantity, and gain line ratios and the revenue-eligibility flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    as_double,
    parse_decimal,
    parse_flag,
    parse_integer,
    parse_iso_date,
    pct,
    round_half_even,
    standardize_labels,
    strict_iso_date,
    strip_ws,
    title_case,
)
from salesmart.operators.dedupe import earliest_export, latest_export, latest_line_version
from salesmart.schemas import CLEAN_SCHEMAS, FACT_FOREIGN_KEYS, SEGMENTS

# Margin bands over (list_price - unit_cost) / list_price * 100, right-closed.
MARGIN_BANDS = [
    (0.0, 20.0, "Low (<20%)"),
    (20.0, 40.0, "Medium (20-40%)"),
    (40.0, 60.0, "High (40-60%)"),
    (60.0, 100.0, "Premium (>60%)"),
]


def _conform(df: DataFrame, table: str, *more: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMAS[table].fields], *more)


def clean_dim_date(raw: DataFrame) -> DataFrame:
    """First exported copy of each day, typed date and flags; quarter is left as is."""
    first = earliest_export(raw, "date_key")
    return _conform(
        first.withColumns(
            {
                "full_date": strict_iso_date("full_date", "full_date"),
                "is_weekend": parse_flag("is_weekend"),
                "is_holiday": parse_flag("is_holiday"),
            }
        ),
        "dim_date",
    )


def margin_band(list_price: Column, unit_cost: Column) -> Column:
    m = pct(as_double(list_price) - as_double(unit_cost), list_price)
    out = None
    for lo, hi, label in MARGIN_BANDS:
        cond = (m > lo) & (m <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def clean_dim_product(raw: DataFrame) -> DataFrame:
    """Latest export per product, typed prices and flag, margin band; needs both prices."""
    cur = latest_export(raw, "product_key").withColumns(
        {
            "unit_cost": parse_decimal("unit_cost", 10, 2),
            "list_price": parse_decimal("list_price", 10, 2),
            "is_active": parse_flag("is_active"),
            "launch_date": parse_iso_date("launch_date"),
        }
    )
    cur = cur.withColumn("margin_band", margin_band(F.col("list_price"), F.col("unit_cost")))
    return _conform(cur.dropna(subset=["unit_cost", "list_price"]), "dim_product")


def clean_dim_customer(raw: DataFrame) -> DataFrame:
    """Latest export per customer, trimmed title-case name, standard segment labels."""
    cur = latest_export(raw, "customer_key").withColumns(
        {
            "customer_name": title_case(strip_ws("customer_name")),
            "segment": standardize_labels("segment", SEGMENTS),
            "acquisition_date": parse_iso_date("acquisition_date"),
            "is_active": parse_flag("is_active"),
        }
    )
    return _conform(cur, "dim_customer")


def clean_dim_employee(raw: DataFrame) -> DataFrame:
    """Trimmed rep names, typed hire date and flag; no row is dropped."""
    return _conform(
        raw.withColumns(
            {
                "full_name": strip_ws("full_name"),
                "hire_date": parse_iso_date("hire_date"),
                "is_active": parse_flag("is_active"),
            }
        ),
        "dim_employee",
    )


def clean_dim_region(raw: DataFrame) -> DataFrame:
    """Trim the four name columns of the city-level region table."""
    return _conform(
        raw.withColumns({c: strip_ws(c) for c in ["country", "region", "sub_region", "city"]}),
        "dim_region",
    )


MEASURES = ["quantity", "unit_price", "discount_pct", "sales_amount", "cogs", "gross_margin", "target_amount"]


def type_lines(current: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parse the text measures of order lines; ``keep_raw`` keeps the texts in ``__raw``."""
    if keep_raw:
        current = current.withColumn("__raw", F.struct(*[F.col(c) for c in MEASURES]))
    return current.withColumns(
        {
            "quantity": parse_integer("quantity"),
            "unit_price": parse_decimal("unit_price", 10, 2),
            "discount_pct": parse_decimal("discount_pct", 5, 2),
            "sales_amount": parse_decimal("sales_amount", 14, 2),
            "cogs": parse_decimal("cogs", 14, 2),
            "gross_margin": parse_decimal("gross_margin", 14, 2),
            "target_amount": parse_decimal("target_amount", 14, 2),
        }
    )


def key_match_flags(lines: DataFrame, dims: dict[str, DataFrame], broadcastable: set[str],
                    orphan_keys: dict[str, DataFrame] | None = None,
                    attributes: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``__ok_<key>`` per fact key: true when the key is non-null and found in its dimension.

    Dimension keys are unique after cleaning, so the left joins never multiply lines.
    Dimensions in ``broadcastable`` have a size bound independent of the data volume
    (the calendar, the fixed city list) and are broadcast.  For a key in
    ``orphan_keys`` the lines are joined to that (usually tiny) set of unmatched key
    values instead of to the dimension; the other keys are left to adaptive
    execution, which broadcasts a dimension only when its measured size is small.

    ``attributes`` names columns per dimension that the lines take along, so that a job
    which needs them does not join the dimension a second time.
    """
    orphan_keys, attributes = orphan_keys or {}, attributes or {}
    out = lines
    for key, dim in FACT_FOREIGN_KEYS:
        flag = f"__ok_{key}"
        if key in orphan_keys:
            out = out.join(orphan_keys[key].select(key, F.lit(False).alias(flag)), on=key, how="left")
            out = out.withColumn(flag, F.col(key).isNotNull() & F.coalesce(F.col(flag), F.lit(True)))
            if dim in attributes:
                out = out.join(dims[dim].select(key, *attributes[dim]), on=key, how="left")
            continue
        keys = dims[dim].select(F.col(key).alias(key), *attributes.get(dim, []), F.lit(True).alias(flag))
        if dim in broadcastable:
            keys = F.broadcast(keys)
        out = out.join(keys, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def orphan_key_sets(raw_fact: DataFrame, dims: dict[str, DataFrame], keys: list[str],
                    broadcast_rows: int = 1_000_000) -> dict[str, DataFrame]:
    """Per fact key, the distinct non-null values that match no row of the cleaned dimension.

    Whether a key value matches depends only on the value, so the set is taken
    from the distinct keys of all raw lines: a key-only shuffle with map-side
    de-duplication instead of a shuffle of whole lines.  Each set is checkpointed
    and counted; a set within ``broadcast_rows`` is marked for broadcast, a larger
    one is joined with a shuffle.
    """
    out = {}
    dim_of = dict(FACT_FOREIGN_KEYS)
    for key in keys:
        values = raw_fact.select(key).filter(F.col(key).isNotNull()).distinct()
        orphans = values.join(dims[dim_of[key]].select(key), on=key, how="left_anti").checkpoint(eager=True)
        out[key] = F.broadcast(orphans) if orphans.count() <= broadcast_rows else orphans
    return out


def reject_columns(flagged: DataFrame) -> DataFrame:
    """Add ``reject_reason`` ('orphan', 'incomplete' or null) and ``failed_key``."""
    first_failed = None
    for key, _ in FACT_FOREIGN_KEYS:
        cond = ~F.col(f"__ok_{key}")
        first_failed = F.when(cond, F.lit(key)) if first_failed is None else first_failed.when(cond, F.lit(key))
    incomplete = F.col("sales_amount").isNull() | F.col("cogs").isNull() | F.col("quantity").isNull()
    return flagged.withColumns(
        {
            "failed_key": first_failed,
            "reject_reason": F.when(first_failed.isNotNull(), F.lit("orphan")).when(incomplete, F.lit("incomplete")),
        }
    )


def derive_line_metrics(lines: DataFrame) -> DataFrame:
    """Line ratios, discount impact and the revenue-eligibility flag."""
    return lines.withColumns(
        {
            "gross_margin_pct": round_half_even(pct("gross_margin", "sales_amount"), 2),
            "target_attainment_pct": round_half_even(pct("sales_amount", "target_amount"), 2),
            "discount_impact": F.round(F.col("quantity") * F.col("unit_price") * F.col("discount_pct"), 2).try_cast(
                "decimal(14,2)"
            ),
            # Case-sensitive; a null status is eligible.
            "is_revenue_eligible": F.when(F.col("order_status") == "Cancelled", F.lit(False)).otherwise(F.lit(True)),
        }
    )


def classify_lines(raw_fact: DataFrame, dims: dict[str, DataFrame], broadcastable: set[str],
                   keep_raw: bool = False, orphan_keys: dict[str, DataFrame] | None = None,
                   attributes: dict[str, list[str]] | None = None) -> DataFrame:
    """Current, typed order lines with their reject reason (null when kept)."""
    typed = type_lines(latest_line_version(raw_fact), keep_raw)
    return reject_columns(key_match_flags(typed, dims, broadcastable, orphan_keys, attributes))


def clean_fact_sales(raw_fact: DataFrame, dims: dict[str, DataFrame], broadcastable: set[str],
                     orphan_keys: dict[str, DataFrame] | None = None,
                     attributes: dict[str, list[str]] | None = None) -> DataFrame:
    """Current order lines that match all five cleaned dimensions and carry amount, cost and quantity.

    The columns of ``attributes`` (per dimension) follow those of the lines.
    """
    kept = classify_lines(raw_fact, dims, broadcastable, orphan_keys=orphan_keys, attributes=attributes).filter(
        F.col("reject_reason").isNull())
    more = [name for names in (attributes or {}).values() for name in names]
    return _conform(derive_line_metrics(kept), "fact_sales", *more)
