"""Baskets, customers, prices and forecasts on small made-up lines, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import pytest

from salesmart.operators import customers, forecasts, products
from tests.builders import T0, line, small_star


def catalog_rows(keys) -> list[dict]:
    return [{"product_key": k, "product_id": f"PRD-{k}", "product_name": "n", "category": f"c{k % 2}", "sub_category": "s", "brand": "b",
             "unit_cost": "1.00", "list_price": "2.00", "extracted_at": T0} for k in keys]


def account_rows(keys) -> list[dict]:
    return [{"customer_key": k, "customer_id": f"CUST-{k}", "customer_name": "n", "segment": "SMB" if k % 2 else None, "industry": "i",
             "extracted_at": T0} for k in keys]


def test_pairs_are_counted_once_per_order(spark):
    rng = random.Random(4)
    bought = [(f"O{i % 40}", rng.choice([1, 2, 3, 4, 5])) for i in range(120)] + [("single", 1)]
    lines = [line(i, order, 20240105, "1.00", product=p) for i, (order, p) in enumerate(bought)]
    baskets = {}
    for order, p in bought:
        baskets.setdefault(order, set()).add(p)
    held = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = products.products_bought_together(small_star(spark, lines, extra={"dim_product": catalog_rows(range(2, 6))})).collect()
    assert {(r.product_key_a, r.product_key_b): r.orders_together for r in found} == pairs
    for r in found:
        a, b, n = held[r.product_key_a], held[r.product_key_b], len(baskets)
        assert (r.support, r.confidence_a_b, r.confidence_b_a) == (r.orders_together / n, r.orders_together / a, r.orders_together / b)
        assert r.lift == pytest.approx(r.orders_together * n / (a * b))


def test_elasticity_is_the_slope_and_needs_two_prices_and_quantities(spark):
    sold = {1: [(2.0, 8), (4.0, 4), (8.0, 2)], 2: [(5.0, 1), (5.0, 9)], 3: [(5.0, 3), (6.0, 3)], 4: [(5.0, 1)]}
    lines = [line(k * 10 + i, "O", 20240105, "1.00", product=k, quantity=str(q), unit_price=f"{p:.2f}")
             for k, rows in sold.items() for i, (p, q) in enumerate(rows)]
    lines += [line(91, "O", 20240105, "1.00", product=1, quantity="0", unit_price="1.00"),
              line(92, "O", 20240105, "1.00", product=1, quantity="5", unit_price="1.00", discount="1.00"),
              line(93, "O", 20240105, "1.00", product=1, quantity="5", unit_price="N/A")]
    found = {r.product_key: r for r in products.price_sensitivity(
        small_star(spark, lines, extra={"dim_product": catalog_rows([2, 3, 4])})).collect()}
    assert found[1].lines == 3 and found[1].elasticity == pytest.approx(-1) and found[1].r_squared == pytest.approx(1)
    assert all(found[k].elasticity is None and found[k].r_squared is None for k in (2, 3, 4))


@pytest.fixture(scope="module")
def orders():
    """(customer, day, amount) with many equal values."""
    rng = random.Random(5)
    start = dt.date(2024, 1, 1)
    return [(c, start + dt.timedelta(rng.choice([0, 30, 100, 200, 400, rng.randrange(700)])), rng.choice([10, 10, 25, rng.randrange(1, 9999)]))
            for c in range(1, 60) for _ in range(rng.choice([1, 1, 2, 5]))]


@pytest.fixture(scope="module")
def accounts_star(spark, orders):
    lines = [line(i, f"O{i}", int(f"{day:%Y%m%d}"), f"{amount}.00", customer=c) for i, (c, day, amount) in enumerate(orders)]
    return small_star(spark, lines, extra={"dim_customer": account_rows(range(2, 60))})


def test_scores_count_strictly_worse_customers(accounts_star, orders):
    last, count, amount = {}, Counter(), Counter()
    for c, day, value in orders:
        last[c] = max(day, last.get(c, day))
        count[c] += 1
        amount[c] += value

    def score(values, c):
        return 1 + 5 * sum(v < values[c] for v in values.values()) // len(values)

    found = {r.customer_key: tuple(r)[1:] for r in customers.customer_rfm_scores(accounts_star).collect()}
    assert found == {c: ((max(last.values()) - last[c]).days, count[c], float(amount[c]), score(last, c), score(count, c), score(amount, c))
                     for c in last}


def test_survival_counts_customers_who_still_buy_as_at_risk(accounts_star, orders):
    first, last = {}, {}
    for c, day, _ in orders:
        first[c], last[c] = min(day, first.get(c, day)), max(day, last.get(c, day))
    expected = {}
    for segment in ("SMB", None):
        own = [c for c in first if ("SMB" if c % 2 else None) == segment]
        life = {c: (last[c] - first[c]).days for c in own}
        share = 1.0
        for days in sorted({life[c] for c in own if (max(last.values()) - last[c]).days > 180}):
            left = sum(life[c] == days and (max(last.values()) - last[c]).days > 180 for c in own)
            risk = sum(life[c] >= days for c in own)
            share *= 1 - left / risk
            expected[segment, days] = (risk, left, pytest.approx(100 * share))
    found = {(r.segment, r.lifetime_days): (r.at_risk, r.customers_left, r.survival_pct)
             for r in customers.customer_survival_curve(accounts_star).collect()}
    assert expected and found == expected


def test_cohorts_start_with_everyone(accounts_star, orders):
    rows = customers.customer_cohort_retention(accounts_star).collect()
    start = [r for r in rows if r.months_since == 0]
    assert sum(r.cohort_customers for r in start) == len({c for c, _, _ in orders}) and {r.retention_pct for r in start} == {100.0}
    assert sum(r.revenue for r in rows) == sum(v for _, _, v in orders)


def test_forecast_continues_a_trend_with_season(spark):
    def sales(t):
        return 1000 + 10 * t + 100 * math.sin(t * math.pi / 6)

    lines = [line(t, f"O{t}", (2021 + t // 12) * 10000 + (t % 12 + 1) * 100 + 1, f"{sales(t):.2f}") for t in range(48)]
    lines.append(line(99, "O99", 20241201, "5.00", product=2))  # a category with one month of history
    found = forecasts.category_revenue_forecast(small_star(spark, lines, extra={"dim_product": catalog_rows([2])})).collect()
    known = {(r.year, r.month_number): r.forecast_revenue for r in found if r.category == "Compute"}
    assert set(known) == {(2025, m) for m in range(1, 13)}
    assert all(known[2025, t % 12 + 1] == pytest.approx(sales(t), rel=0.06) for t in range(48, 60))
    assert [r.forecast_revenue for r in found if r.category == "c0"] == [None] * 12


def test_days_without_lines_count_and_the_first_month_is_not_judged(spark):
    start = dt.date(2024, 1, 1)
    amounts = {i: 100 + i % 3 for i in range(60) if i not in (40, 41)} | {50: 5000}
    lines = [line(i, f"O{i}", int(f"{start + dt.timedelta(i):%Y%m%d}"), f"{v}.00") for i, v in amounts.items()]
    rows = forecasts.unusual_daily_revenue(small_star(spark, lines)).orderBy("order_date").collect()
    assert len(rows) == 60 and [r.usual_revenue for r in rows[:28]] == [None] * 28 == [r.is_unusual for r in rows[:28]]
    assert [i for i, r in enumerate(rows) if r.is_unusual] == [40, 41, 50]
    assert rows[28].usual_revenue == 101.0 and rows[28].usual_deviation == 1.0


def test_no_lines_give_no_rows(spark):
    star = small_star(spark, [], days=["2024-01-01"])
    for job in (products.products_bought_together, products.price_sensitivity, customers.customer_rfm_scores, customers.customer_survival_curve,
                customers.customer_cohort_retention, forecasts.category_revenue_forecast, forecasts.unusual_daily_revenue):
        assert job(star).count() == 0
