"""Manager hierarchy against a brute-force walk over a made-up org chart with a cycle."""

from __future__ import annotations

from decimal import Decimal

from salesmart.operators.hierarchy import manager_team_revenue
from tests.builders import line, small_star

# A made-up org chart. employee_key: manager employee_id (None: top of a tree; EMP-99 names nobody;
# 7 and 8 manage each other, a cycle).
ORG = {1: None, 2: "EMP-1", 3: "EMP-1", 4: "EMP-2", 5: "EMP-4", 6: "EMP-99", 7: "EMP-8", 8: "EMP-7", 9: "EMP-7",
       10: "EMP-9"}
SALES = {1: "10.00", 2: "20.00", 4: "40.00", 5: "50.00", 6: "60.00", 7: "70.00", 9: "90.00", 10: "100.00"}


def brute_force():
    manager = {k: (int(m[4:]) if m and int(m[4:]) in ORG else None) for k, m in ORG.items()}
    out = {}
    for rep in ORG:
        team, frontier = {rep}, {rep}
        while frontier:
            frontier = {k for k, m in manager.items() if m in frontier} - team
            team |= frontier
        chain, cur, depth = set(), rep, 0
        while manager[cur] is not None and cur not in chain:
            chain.add(cur)
            cur = manager[cur]
            depth += 1
        rootless = manager[cur] is not None
        revenue = sum(Decimal(SALES.get(k, "0")) for k in team)
        out[rep] = (len(team) - 1, None if rootless else depth, float(revenue))
    return out


def test_team_revenue_matches_a_brute_force_walk(spark):
    employees = [{"employee_key": k, "employee_id": f"EMP-{k}", "full_name": f"Rep {k}", "department": "Sales",
                  "job_title": "AE", "manager_id": m, "hire_date": None, "region_key": 1, "is_active": "True"}
                 for k, m in ORG.items() if k != 1]
    lines = [line(100 + k, f"O{k}", 20250115, amount, employee=k) for k, amount in SALES.items()]
    lines.append(line(200, "O200", 20250115, "999.00", employee=3, status="Cancelled"))
    star = small_star(spark, lines, extra={"dim_employee": employees})
    got = {r["employee_key"]: (r["reports"], r["depth"], r["team_revenue"])
           for r in manager_team_revenue(star).collect()}
    assert got == brute_force()
    assert got[1] == (4, 0, 120.0) and got[7][1] is None and got[10][1] is None
