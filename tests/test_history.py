"""Past versions of lines, customers and products, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.operators import history, landing
from tests.builders import line, raw, small_star


def at(day: str, hour: int = 9) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hour:02d}:00:00")


def customer(key: int, segment: str | None, day: str, hour: int = 9) -> dict:
    return {"customer_key": key, "customer_id": f"CUST-{key}", "customer_name": "n", "segment": segment, "industry": "i",
            "extracted_at": at(day, hour)}


def product(cost: str, price: str, day: str) -> dict:
    return {"product_key": 2, "product_id": "PRD-2", "product_name": "n", "category": "Compute", "sub_category": "s", "brand": "b",
            "unit_cost": cost, "list_price": price, "extracted_at": at(day)}


def test_segment_periods_ignore_spelling_and_copies_and_may_come_back(spark):
    rows = [customer(1, "smb", "2024-01-01"), customer(1, "SMB", "2024-02-01"), customer(1, "SMB", "2024-02-01"),
            customer(1, None, "2024-03-01"), customer(1, None, "2024-04-01"), customer(1, "smb", "2024-05-01"),
            customer(2, None, "2024-01-01")]
    found = history.customer_segment_history(raw(spark, "dim_customer", rows)).orderBy("customer_key", "valid_from").collect()
    assert [tuple(r) for r in found] == [
        (1, "SMB", at("2024-01-01"), at("2024-03-01"), 2), (1, None, at("2024-03-01"), at("2024-05-01"), 2),
        (1, "SMB", at("2024-05-01"), None, 1), (2, None, at("2024-01-01"), None, 1)]


@pytest.mark.parametrize("part_rows", [2, 1_000_000])
def test_lines_get_the_version_of_their_day_also_when_a_heavy_key_is_split(spark, part_rows):
    versions = [customer(7, "startup", "2024-03-05", 8), customer(7, "smb", "2024-03-05", 20), customer(7, "smb", "2024-03-05", 20),
                customer(7, "Enterprise", "2024-03-10")]
    prices = [product("5.00", "9.00", "2024-03-06"), product("abc", "10.00", "2024-03-08"), product("6.00", "11.00", "2024-04-01")]
    days = [20240304, 20240305, 20240307, 20240309, 20240310, 20240310]
    lines = [line(i, f"O{i}", day, "10.00", customer=7, product=2) for i, day in enumerate(days)]
    star = small_star(spark, lines, extra={"dim_customer": versions, "dim_product": prices})
    found = history.fact_as_of_order_day(star, part_rows).orderBy("sales_key").collect()
    assert [(r.segment, r.unit_cost and str(r.unit_cost), r.list_price and str(r.list_price)) for r in found] == [
        (None, None, None), ("SMB", None, None), ("SMB", "5.00", "9.00"), ("SMB", None, "10.00"),
        ("Enterprise", None, "10.00"), ("Enterprise", None, "10.00")]


def test_restatement_tells_late_lines_from_corrections(spark):
    def version(key, day, amount, landed, **more):
        return line(key, f"O{key}", day, amount, ingested=at(landed), updated=at(landed), **more)

    lines = [
        version(1, 20240110, "10.00", "2024-01-10"),
        version(2, 20240110, "20.00", "2024-01-10"), version(2, 20240110, "25.00", "2024-02-03"),  # corrected after the close
        version(3, 20240111, "5.00", "2024-02-01"),  # late
        version(4, 20240111, "7.00", "2024-01-11"), version(4, 20240111, "7.00", "2024-03-01", status="Cancelled"),
        version(5, 20240112, "3.00", "2024-01-12"), version(5, 20240212, "3.00", "2024-02-12"),  # moved to February
        version(5, 20240212, "3.00", "2024-02-12"),  # a copy
        version(6, 20240112, "100.00", "2024-01-12", status="Cancelled"),
    ]
    found = landing.revenue_restatement(small_star(spark, lines)).orderBy("month_number").collect()
    assert [tuple(r) for r in found] == [(2024, 1, 40.0, 5.0, -5.0, 40.0, 1), (2024, 2, 3.0, 0.0, 0.0, 3.0, 0)]


def test_young_months_grow_as_older_ones_did(spark):
    lines = []
    for month, parts in {1: ["60.00", "30.00", "10.00"], 2: ["40.00", "20.00"], 3: ["50.00"]}.items():
        for delay, amount in enumerate(parts):
            landed = at(f"2024-{month + delay:02d}-20")
            lines.append(line(month * 100 + delay, "O", 20240000 + month * 100 + 15, amount, ingested=landed))
    star = small_star(spark, lines)
    found = landing.late_revenue_forecast(star).orderBy("month_number").collect()
    first, second = 150 / 100, 100 / 90  # growth to one and to two months of delay
    assert [r.known_revenue for r in found] == [100.0, 60.0, 50.0]
    assert [r.expected_revenue for r in found] == pytest.approx([100, 60 * second, 50 * first * second])
    earlier = landing.late_revenue_forecast(star, "2024-02").orderBy("month_number").collect()
    assert [r.known_revenue for r in earlier] == [90.0, 40.0] and [r.actual_revenue for r in earlier] == [100.0, 60.0]
    assert [r.expected_revenue for r in earlier] == pytest.approx([90, 40 * 90 / 60])


def test_no_lines_give_no_rows(spark):
    star = small_star(spark, [], days=["2024-01-01"])
    for job in (history.fact_as_of_order_day, landing.revenue_restatement, landing.late_revenue_forecast):
        assert job(star).count() == 0
