"""Dashboard datasets: the table behind each tile, chart, map and table widget.

All widgets share one date range (the twelve calendar months ending at the
as-of day) unless stated otherwise.  Sums are taken per day and label first: these few
rows give both the as-of day and the range, so the lines are read once.  Only widgets that
count distinct orders or list products need the lines of the range themselves.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import as_double
from salesmart.operators.semantic import (
    date_range,
    eligible_lines,
    hierarchy_rollup,
    in_range,
    month_index,
    range_keys,
    star_join,
)
from salesmart.operators.star import Star
from salesmart.schemas import CHANNELS

# Tile colour thresholds: (green at or above, yellow at or above).
REVENUE_COLORS = (10_000_000.0, 7_000_000.0)
MARGIN_COLORS = (40.0, 25.0)
ATTAINMENT_COLORS = (100.0, 80.0)


def color(value: Column, thresholds: tuple[float, float]) -> Column:
    green, yellow = thresholds
    return F.when(value >= green, F.lit("green")).when(value >= yellow, F.lit("yellow")).otherwise(F.lit("red"))


def _change(current: Column, prior: Column) -> Column:
    return F.try_divide(current - prior, prior) * 100.0


def _year(c: str = "date_key") -> Column:
    return (F.col(c) / 10000).cast("int")


def _month(c: str = "date_key") -> Column:
    return ((F.col(c) / 100).cast("int") % 100).cast("int")


class Dashboard:
    """Widgets over one set of eligible lines and one as-of day."""

    def __init__(self, star: Star, as_of: str | None = None, months: int = 12, lines: DataFrame | None = None):
        self.star, self.as_of, self.months, self.given = star, as_of, months, lines

    @cached_property
    def lines(self) -> DataFrame:
        """Eligible lines, stored once because the as-of day and the widget both read them."""
        if self.given is not None:
            return self.given
        return self.star.reusable(self.star.eligible.select(*WIDGET_LINE_COLUMNS))

    @cached_property
    def bounds(self) -> dict[str, Column]:
        return date_range(self.star, self.as_of, self.months, self.lines)

    def in_range(self) -> DataFrame:
        return self.lines.filter(in_range(self.bounds))

    def daily(self, *labels: str, **sums: str) -> DataFrame:
        """Sums of line columns per order day and ``labels``.

        ``current`` and ``prior`` tell whether a day lies in the date range and in the one a year
        before.  The rows are days times labels, a few thousand whatever the number of lines, so
        a single task can find the latest day among them.
        """
        if self.given is None:
            lines = eligible_lines(self.star, [a for a in labels if a not in WIDGET_LINE_COLUMNS])
        else:
            lines = star_join(self.star, self.given, list(labels))
        days = lines.groupBy("date_key", *labels).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
        days = days.withColumn("latest", F.max("date_key").over(Window.partitionBy()))
        bounds = range_keys(F.col("latest"), self.as_of, self.months)
        return days.withColumns({"current": in_range(bounds), "prior": in_range(bounds, "prior_")})

    # -- tiles --------------------------------------------------------------------------

    def _two_ranges(self, measures: dict[str, Column]) -> DataFrame:
        cur, prior = in_range(self.bounds), in_range(self.bounds, "prior_")
        lines = self.lines.filter(cur | prior)
        aggs = []
        for name, fn in measures.items():
            aggs.append(fn(cur).alias(f"cur_{name}"))
            aggs.append(fn(prior).alias(f"pri_{name}"))
        return lines.agg(*aggs)

    def _two_sums(self, **sums: str) -> DataFrame:
        return self.daily(**sums).agg(*[F.sum(F.when(F.col(span), F.col(name))).alias(f"{short}_{name}")
                                        for name in sums for span, short in (("current", "cur"), ("prior", "pri"))])

    def tile_revenue(self) -> DataFrame:
        sums = self._two_sums(rev="sales_amount")
        cur = F.coalesce(as_double("cur_rev"), F.lit(0.0))
        pri = F.coalesce(as_double("pri_rev"), F.lit(0.0))
        return sums.select(cur.alias("current_value"), pri.alias("prior_value")).select(
            "current_value", "prior_value", _change(F.col("current_value"), F.col("prior_value")).alias("change_pct"),
            color(F.col("current_value"), REVENUE_COLORS).alias("color"),
        )

    def tile_gross_margin(self) -> DataFrame:
        sums = self._two_sums(gm="gross_margin", rev="sales_amount")
        cur = F.try_divide(as_double("cur_gm"), as_double("cur_rev")) * 100.0
        pri = F.try_divide(as_double("pri_gm"), as_double("pri_rev")) * 100.0
        return sums.select(cur.alias("current_value"), pri.alias("prior_value")).select(
            "current_value", "prior_value", _change(F.col("current_value"), F.col("prior_value")).alias("change_pct"),
            color(F.col("current_value"), MARGIN_COLORS).alias("color"),
        )

    def tile_target_attainment(self) -> DataFrame:
        sums = self.daily(rev="sales_amount", tgt="target_amount").filter("current").agg(
            F.coalesce(as_double(F.sum("rev")), F.lit(0.0)).alias("actual"),
            F.coalesce(as_double(F.sum("tgt")), F.lit(0.0)).alias("target"),
        )
        value = F.try_divide(F.col("actual"), F.col("target")) * 100.0
        return sums.select("actual", "target", value.alias("value")).withColumn(
            "color", color(F.col("value"), ATTAINMENT_COLORS)
        )

    def tile_avg_order_value(self) -> DataFrame:
        sums = self._two_ranges({
            "rev": lambda w: F.sum(F.when(w, F.col("sales_amount"))),
            "orders": lambda w: F.count_distinct(F.when(w, F.col("order_id"))),
        })
        cur = F.try_divide(as_double("cur_rev"), as_double("cur_orders"))
        pri = F.try_divide(as_double("pri_rev"), as_double("pri_orders"))
        return sums.select(cur.alias("current_value"), pri.alias("prior_value")).select(
            "current_value", "prior_value", _change(F.col("current_value"), F.col("prior_value")).alias("change_pct")
        )

    # -- charts -------------------------------------------------------------------------

    def _monthly(self, lines: DataFrame, **aggs: Column) -> DataFrame:
        return lines.groupBy(_year().alias("year"), _month().alias("month_number")).agg(
            *[e.alias(n) for n, e in aggs.items()]
        )

    def revenue_trend_with_average(self) -> DataFrame:
        days = self.daily(rev="sales_amount", tgt="target_amount").filter("current")
        monthly = self._monthly(days, rev=F.sum("rev"), tgt=F.sum("tgt"))
        # At most ``months`` rows: the unpartitioned window is bounded by the range.
        return monthly.select(
            "year", "month_number", as_double("rev").alias("revenue"),
            (F.try_divide(as_double("rev"), as_double("tgt")) * 100.0).alias("target_attainment_pct"),
            (as_double(F.sum("rev").over(Window.partitionBy())) / F.count("*").over(Window.partitionBy())).alias(
                "average_revenue"),
        )

    def revenue_by_category(self) -> DataFrame:
        days = self.daily("category", rev="sales_amount").filter("current")
        per = days.groupBy("category").agg(as_double(F.sum("rev")).alias("revenue"))
        # One row per category: a bounded set, ranked after aggregation.
        rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last()))
        return per.withColumn("rank", rank.cast("int"))

    def revenue_by_country(self) -> DataFrame:
        lines = star_join(self.star, self.in_range(), ["country"])
        return lines.groupBy("country").agg(
            as_double(F.sum("sales_amount")).alias("revenue"), F.count_distinct("order_id").alias("orders")
        )

    def revenue_by_segment(self) -> DataFrame:
        per = self.daily("segment", rev="sales_amount").filter("current").groupBy("segment").agg(F.sum("rev").alias("rev"))
        total = as_double(F.sum("rev").over(Window.partitionBy()))
        return per.select("segment", as_double("rev").alias("revenue"),
                          (F.try_divide(as_double("rev"), total) * 100.0).alias("share_pct"))

    def revenue_mom_combo(self) -> DataFrame:
        monthly = self._monthly(
            self.daily(rev="sales_amount"), rev_all=F.sum("rev"), rev_in=F.sum(F.when(F.col("current"), F.col("rev"))),
            n_in=F.count_if("current"),
        ).withColumn("__m", month_index(F.col("year"), F.col("month_number")))
        # One row per month of the whole history: bounded by the calendar.
        prev = as_double(F.sum("rev_all").over(Window.orderBy("__m").rangeBetween(-1, -1)))
        return monthly.withColumn("prev_revenue", prev).filter(F.col("n_in") > 0).select(
            "year", "month_number", as_double("rev_in").alias("revenue"), "prev_revenue",
            _change(as_double("rev_in"), F.col("prev_revenue")).alias("revenue_mom_growth_pct"),
        )

    def revenue_yoy_waterfall(self) -> DataFrame:
        yearly = self.daily(rev="sales_amount").groupBy(_year().alias("year")).agg(F.sum("rev").alias("rev"))
        prev = F.sum("rev").over(Window.orderBy("year").rangeBetween(-1, -1))
        return yearly.select("year", as_double("rev").alias("revenue"),
                             as_double(F.col("rev") - prev).alias("change_from_prev_year"))

    def gross_margin_trend(self) -> DataFrame:
        days = self.daily(gm="gross_margin", rev="sales_amount").filter("current")
        monthly = self._monthly(days, gm=F.sum("gm"), rev=F.sum("rev"))
        return monthly.select("year", "month_number",
                              (F.try_divide(as_double("gm"), as_double("rev")) * 100.0).alias("gross_margin_pct"))

    def revenue_by_channel_monthly(self) -> DataFrame:
        sums = {c.lower(): F.coalesce(as_double(F.sum(F.when(F.col("channel") == c, F.col("rev")))), F.lit(0.0))
                for c in CHANNELS}
        return self._monthly(self.daily("channel", rev="sales_amount").filter("current"), **sums)

    def region_kpi_table(self) -> DataFrame:
        lines = star_join(self.star, self.in_range(), ["region"])
        measures = {
            "rev": F.sum("sales_amount"),
            "gm": F.sum("gross_margin"),
            "tgt": F.sum("target_amount"),
            "orders": F.count_distinct("order_id"),
        }
        zero = {"rev": F.lit(None).cast("decimal(24,2)"), "gm": F.lit(None).cast("decimal(24,2)"),
                "tgt": F.lit(None).cast("decimal(24,2)"), "orders": F.lit(0).cast("bigint")}
        rows = hierarchy_rollup(lines.sparkSession, lines, ["region"], measures, zero)
        attainment = F.try_divide(as_double("rev"), as_double("tgt")) * 100.0
        return rows.select(
            "region", (F.col("level") == 0).alias("is_total"),
            F.coalesce(as_double("rev"), F.lit(0.0)).alias("revenue"),
            (F.try_divide(as_double("gm"), as_double("rev")) * 100.0).alias("gross_margin_pct"),
            attainment.alias("target_attainment_pct"), "orders",
            color(attainment, ATTAINMENT_COLORS).alias("attainment_color"),
        )

    def region_vs_target(self) -> DataFrame:
        days = self.daily("region", rev="sales_amount", tgt="target_amount").filter("current")
        return days.groupBy("region").agg(
            as_double(F.sum("rev")).alias("actual"), F.coalesce(as_double(F.sum("tgt")), F.lit(0.0)).alias("target"),
        )

    def top_product_names(self, n: int = 10) -> DataFrame:
        lines = star_join(self.star, self.in_range(), ["product_name"])
        per = lines.groupBy("product_name").agg(F.sum("sales_amount").alias("rev"))
        order = [F.col("rev").desc(), F.col("product_name").asc_nulls_last()]
        top = per.orderBy(*order).limit(n)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_name",
                          as_double("rev").alias("revenue"))

    def product_margin_scatter(self) -> DataFrame:
        lines = star_join(self.star, self.in_range(), ["product_name"])
        per = lines.groupBy("product_name").agg(
            F.sum("sales_amount").alias("rev"), F.sum("gross_margin").alias("gm"),
            F.count_distinct("order_id").alias("orders"),
        )
        return per.select("product_name", as_double("rev").alias("revenue"),
                          (F.try_divide(as_double("gm"), as_double("rev")) * 100.0).alias("gross_margin_pct"),
                          "orders")

    def category_treemap(self) -> DataFrame:
        days = self.daily("category", "sub_category", rev="sales_amount").filter("current")
        measures = {"revenue": F.coalesce(as_double(F.sum("rev")), F.lit(0.0))}
        rows = hierarchy_rollup(days.sparkSession, days, ["category", "sub_category"], measures,
                                {"revenue": F.lit(0.0)})
        return rows.select("level", "category", "sub_category", "revenue")

    def widgets(self) -> dict[str, DataFrame]:
        """Every widget dataset by name."""
        return {name: getattr(self, name)() for name in WIDGETS}


# Columns of eligible lines the widgets read.
WIDGET_LINE_COLUMNS = ["sales_key", "date_key", "product_key", "customer_key", "region_key", "order_id", "channel",
                       "sales_amount", "gross_margin", "target_amount"]

WIDGETS = [
    "tile_revenue", "tile_gross_margin", "tile_target_attainment", "tile_avg_order_value",
    "revenue_trend_with_average", "revenue_by_category", "revenue_by_country", "revenue_by_segment",
    "revenue_mom_combo", "revenue_yoy_waterfall", "gross_margin_trend", "revenue_by_channel_monthly",
    "region_kpi_table", "region_vs_target", "top_product_names", "product_margin_scatter", "category_treemap",
]
