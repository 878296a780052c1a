"""Who comes back, who leaves and who is worth most.

All three reports first reduce the lines to one row per customer (and month), which partial
sums make cheap even for one very large account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_double, pct
from salesmart.functions.dates import month_start, order_day, order_month
from salesmart.operators.star import Star

#: A customer without an order for longer than this many days has left.
IDLE_DAYS = 180
SCORES = 5


def customer_cohort_retention(star: Star) -> DataFrame:
    """Customers by the month of their first purchase: how many buy, and for how much, in each later month."""
    monthly = star.eligible.groupBy("customer_key", order_month().alias("month")).agg(F.sum("sales_amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    cohorts = monthly.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("amount").alias("amount"))
    # Everyone buys in the cohort month itself, so its count is the size of the cohort.
    size = F.first("active_customers").over(Window.partitionBy("cohort").orderBy("months_since"))
    return cohorts.withColumn("cohort_customers", size).select(
        month_start("cohort").alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"), "cohort_customers",
        "active_customers", as_double("amount").alias("revenue"), pct("active_customers", "cohort_customers").alias("retention_pct"))


def customer_survival_curve(star: Star, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Per segment, the share of customers who still buy after each length of time (Kaplan-Meier).

    Customers who still buy count as at risk for as long as they have been seen, and as neither
    staying nor leaving after that.
    """
    spans = star.eligible.groupBy("customer_key").agg(F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    # No last day is before its first, so this is the latest day of all; reading both columns lets Spark reuse the shuffle above.
    latest = spans.agg(F.max(F.greatest("first", "last")).alias("latest")).select(order_day("latest")).scalar()
    spans = spans.join(star.dim_customer.select("customer_key", "segment"), "customer_key", "left").select(
        "segment", F.datediff(order_day("last"), order_day("first")).alias("lifetime_days"),
        (F.datediff(F.lit(latest), order_day("last")) > idle_days).alias("left"))
    # One row per segment and number of days from here on.
    steps = spans.groupBy("segment", "lifetime_days").agg(F.count("*").alias("customers"), F.count_if("left").alias("customers_left"))
    longer = Window.partitionBy("segment").orderBy(F.desc("lifetime_days"))
    shorter = Window.partitionBy("segment").orderBy("lifetime_days")
    steps = steps.withColumn("at_risk", F.sum("customers").over(longer)).filter("customers_left > 0")
    steps = steps.withColumn("kept", F.collect_list(1 - as_double("customers_left") / F.col("at_risk")).over(shorter))
    return steps.select("segment", "lifetime_days", "at_risk", "customers_left",
                        (F.aggregate("kept", F.lit(1.0), lambda share, k: share * k) * 100).alias("survival_pct"))


def score_cuts(customers: DataFrame, measures: list[str]) -> DataFrame:
    """One row with a map from each measure to the values that a score of 2, 3, ... lies above, then the largest.

    A customer scores at least ``1 + s`` when ``s`` fifths of all customers are strictly below, so
    the cuts are exact order statistics.  Customers are counted by value, values are grouped into
    blocks of nearly equal size of number (a thousandth apart), and blocks are summed up first: no
    task ever orders all customers, and equal values share one row.
    """
    value = F.col("value")
    counts = customers.select(F.explode(F.create_map(*[x for m in measures for x in (F.lit(m), F.col(m).cast("decimal(38,2)"))]))
                              .alias("measure", "value")).groupBy("measure", "value").agg(F.count("*").alias("n"))
    counts = counts.withColumn("block", (F.signum(as_double(value)) * F.floor(F.log1p(F.abs(as_double(value))) * 1000)).cast("long"))
    blocks = counts.groupBy("measure", "block").agg(F.sum("n").alias("in_block"))
    by_block = Window.partitionBy("measure").orderBy("block")
    blocks = blocks.withColumns({"before": F.sum("in_block").over(by_block) - F.col("in_block"),
                                 "total": F.sum("in_block").over(Window.partitionBy("measure"))})
    within = F.sum("n").over(Window.partitionBy("measure", "block").orderBy("value"))
    upto = counts.join(F.broadcast(blocks), ["measure", "block"]).withColumn("upto", F.col("before") + within)
    cuts = upto.groupBy("measure").agg(F.array(*[
        F.min(F.when(F.col("upto") * SCORES >= F.col("total") * s, value)) for s in range(1, SCORES + 1)]).alias("cuts"))
    return cuts.agg(F.map_from_entries(F.collect_list(F.struct("measure", "cuts"))))


def customer_rfm_scores(star: Star) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer buys."""
    customers = star.eligible.groupBy("customer_key").agg(
        F.max("date_key").alias("last"), F.count_distinct("order_id").alias("orders"), F.sum("sales_amount").alias("amount"))
    measures = ["last", "orders", "amount"]
    scored = customers.withColumn("cuts", score_cuts(customers, measures).scalar())
    scored = scored.withColumn("latest", F.col("cuts")["last"][SCORES - 1].cast("int"))

    def score(measure: str):
        return F.aggregate(F.col("cuts")[measure], F.lit(1), lambda s, cut: s + (F.col(measure) > cut).cast("int"))

    return scored.select(
        "customer_key", F.datediff(order_day("latest"), order_day("last")).alias("recency_days"), "orders", as_double("amount").alias("revenue"),
        score("last").alias("recency_score"), score("orders").alias("frequency_score"), score("amount").alias("monetary_score"))
