"""Manager hierarchy: team size, depth and team revenue for every rep.

The reporting lines are expanded into (member, ancestor) pairs by repeated
joins, one level per iteration, until no new pair appears.  Each iteration's
pairs are checkpointed to cut the lineage.  The pairs are exactly the links a
team needs (one per member and manager above it), never all pairs of a group,
and a cycle ends the expansion because no new pair can appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.star import Star


def reporting_links(employees: DataFrame) -> DataFrame:
    """(employee_key, manager_key): a rep's manager is the rep whose employee_id equals its manager_id."""
    managers = employees.select(F.col("employee_id").alias("manager_id"), F.col("employee_key").alias("manager_key"))
    return employees.select("employee_key", "manager_id").join(managers, "manager_id", "inner").select(
        "employee_key", "manager_key"
    ).distinct()


def ancestor_pairs(links: DataFrame) -> DataFrame:
    """Every (member, ancestor) pair reachable by following manager links upward."""
    pairs = links.select(F.col("employee_key").alias("member"), F.col("manager_key").alias("ancestor"))
    pairs = pairs.checkpoint()
    frontier = pairs
    up = links.select(F.col("employee_key").alias("ancestor"), F.col("manager_key").alias("next"))
    while True:
        step = frontier.join(up, "ancestor").select("member", F.col("next").alias("ancestor")).distinct()
        fresh = step.join(pairs, ["member", "ancestor"], "left_anti").checkpoint()
        if fresh.isEmpty():
            break
        pairs = pairs.unionByName(fresh).checkpoint()
        frontier = fresh
    return pairs


def manager_team_revenue(star: Star) -> DataFrame:
    """Per rep: count of direct and indirect reports, depth below its root, and team revenue."""
    employees = star.dim_employee.select("employee_key", "employee_id", "manager_id")
    pairs = ancestor_pairs(reporting_links(employees))
    on_cycle = pairs.filter(F.col("member") == F.col("ancestor")).select(F.col("member").alias("cyclic")).distinct()
    # A rep whose chain reaches a cycle has no root, so its depth is undefined.
    rootless = pairs.join(on_cycle, pairs["ancestor"] == on_cycle["cyclic"], "left_semi").select(
        F.col("member").alias("employee_key")).unionByName(on_cycle.select(F.col("cyclic").alias("employee_key"))
                                                            ).distinct().withColumn("__rootless", F.lit(True))
    revenue = star.eligible.groupBy("employee_key").agg(F.sum("sales_amount").alias("own"))
    # Each rep is in its own team once: the (rep, rep) pair is added unless a cycle already made it.
    selves = employees.select(F.col("employee_key").alias("member"), F.col("employee_key").alias("ancestor"))
    teams = pairs.unionByName(selves).distinct()
    team = teams.join(revenue.withColumnRenamed("employee_key", "member"), "member", "left").groupBy("ancestor").agg(
        F.count_if(F.col("member") != F.col("ancestor")).alias("reports"), F.sum("own").alias("team")
    ).withColumnRenamed("ancestor", "employee_key")
    strict = pairs.filter(F.col("member") != F.col("ancestor"))
    depth = strict.groupBy(F.col("member").alias("employee_key")).agg(F.count("*").alias("ancestors"))
    out = (
        employees.select("employee_key")
        .join(team, "employee_key", "left")
        .join(depth, "employee_key", "left")
        .join(rootless, "employee_key", "left")
    )
    return out.select(
        "employee_key",
        F.coalesce(F.col("reports"), F.lit(0)).cast("bigint").alias("reports"),
        F.when(F.col("__rootless").isNull(), F.coalesce(F.col("ancestors"), F.lit(0))).cast("int").alias("depth"),
        F.coalesce(F.col("team").cast("double"), F.lit(0.0)).alias("team_revenue"),
    )
