"""Column helpers on hand-written values, including awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.functions import (
    parse_decimal,
    parse_flag,
    parse_integer,
    parse_iso_date,
    round_half_even,
    standardize_labels,
    strip_ws,
    title_case,
)
from salesmart.functions.formats import display_value
from salesmart.schemas import SEGMENTS


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_capitalises_letter_runs(spark):
    values = ["o'neil-smith inc", "3m co", "são paulo", "ÎLE-VERTE gmbh", "", None]
    assert one_column(spark, values, title_case) == [
        "O'Neil-Smith Inc", "3M Co", "São Paulo", "Île-Verte Gmbh", "", None]


def test_strip_removes_unicode_edges_only(spark):
    values = ["\t  Madrid \n", "New  York", " Lima ", "\x1fOslo\x0b", None]
    assert one_column(spark, values, strip_ws) == ["Madrid", "New  York", "Lima", "Oslo", None]


def test_standard_labels_keep_unknown_and_padded_values(spark):
    values = ["smb", "MID-MARKET", " SMB", "Other", None, "startup"]
    assert one_column(spark, values, lambda c: standardize_labels(c, SEGMENTS)) == [
        "SMB", "Mid-Market", " SMB", "Other", None, "Startup"]


def test_flags_are_true_unless_a_false_token(spark):
    values = ["False", " no ", "N", "0", "f", "True", "yes", "", None, "1"]
    assert one_column(spark, values, parse_flag) == [False, False, False, False, False, True, True, True, True, True]


def test_integer_text(spark):
    values = ["7", "7.0", "7.00", "2.5", "N/A", "", None, "-3", "1e3"]
    assert one_column(spark, values, parse_integer) == [7, 7, 7, None, None, None, None, -3, None]


def test_decimal_text(spark):
    from decimal import Decimal

    values = ["12.50", "abc", "", None, "-3.10", "1.50", "12.50\n", "99999999999.00"]
    got = one_column(spark, values, lambda c: parse_decimal(c, 10, 2))
    assert got == [Decimal("12.50"), None, None, None, Decimal("-3.10"), Decimal("1.50"), None, None]


def test_iso_dates(spark):
    import datetime as dt

    values = ["2023-02-28", "31/02/2023", "2023-02-31", "N/A", "", None, "soon"]
    assert one_column(spark, values, parse_iso_date) == [dt.date(2023, 2, 28), None, None, None, None, None, None]


# Rounding follows pandas/NumPy: x * 100 is rounded half-to-even as a double, so
# 2.675 (whose product is exactly 267.5) goes to 2.68 where Python's round() gives 2.67.
@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (1.005, 1.0), (2.675, 2.68), (-0.125, -0.12), (30.04, 30.04)])
def test_round_half_even_on_doubles(spark, value, expected):
    assert one_column(spark, [value], lambda c: round_half_even(c, 2), "double") == [expected]


def test_display_values(spark):
    df = spark.createDataFrame(
        [(1234.5, "currency"), (-1234.5, "currency"), (12.345, "percentage"), (1234.0, "count"),
         (0.125, "percentage"), (2.5, "ratio"), (None, "currency")], "v double, u string")
    got = [r[0] for r in df.select(display_value("v", "u")).collect()]
    assert got == ["$1,234.50", "$-1,234.50", "12.35%", "1,234", "0.12%", "2.5000", None]


def test_business_ids_keep_every_digit(spark):
    from salesmart.functions.keys import business_id, id_matches_key

    df = spark.createDataFrame([(42, "PRD-0000042"), (123456789, "PRD-123456789"), (7, "prd-0000007"), (None, None)],
                               "k bigint, i string")
    got = [tuple(r) for r in df.select(business_id("k", "PRD-", 7), id_matches_key("i", "k", "product_id")).collect()]
    assert got == [("PRD-0000042", True), ("PRD-123456789", True), ("PRD-0000007", False), (None, None)]
