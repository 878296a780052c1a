"""Approximate monthly distinct counts against the exact counts on the shipped tables."""

from __future__ import annotations

from salesmart.operators import reports, sketches
from salesmart.operators.star import Star


def test_estimates_are_within_the_stated_error(spark, sf001):
    star = Star.from_folder(spark, sf001)
    exact = {(r["year"], r["month_number"]): (r["orders"], r["customers"])
             for r in reports.monthly_trend(star).collect()}
    approx = {(r["year"], r["month_number"]): (r["orders_estimate"], r["customers_estimate"])
              for r in sketches.approx_monthly_distinct_counts(star).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(a - e) / e for k in exact for a, e in zip(approx[k], exact[k])]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
