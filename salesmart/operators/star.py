"""The star schema as one value: raw tables in, cleaned tables out, built lazily."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import cleaning
from salesmart.schemas import FACT_FOREIGN_KEYS
from salesmart.sources.raw import read_kpi_catalog, read_raw_star
from salesmart.sources.sinks import work_root

# The calendar has one row per day and the region table one row per city, so
# their size does not grow with the order volume and they are safe to broadcast.
BOUNDED_DIMENSIONS = {"dim_date", "dim_region"}

# Session setting naming the dimensions too large to broadcast, comma-separated,
# e.g. "dim_product,dim_customer,dim_employee"; their key checks use orphan key sets.
LARGE_DIMENSIONS_CONF = "salesmart.large_dimensions"


def named_large_dimensions(spark: SparkSession) -> set[str]:
    return {d.strip() for d in (spark.conf.get(LARGE_DIMENSIONS_CONF, "") or "").split(",") if d.strip()}


@dataclass
class Star:
    """Raw star tables plus their cleaned forms.

    Cleaned tables are lazy DataFrames, so a job that needs only two of them
    plans only those two.
    """

    raw: dict[str, DataFrame]
    catalog: DataFrame | None = None
    broadcastable: set[str] = field(default_factory=lambda: set(BOUNDED_DIMENSIONS))
    materialized: bool = False
    # Dimensions too large to broadcast: their key checks go through the set of
    # orphan key values instead of joining every line to the dimension.
    large_dimensions: set[str] = field(default_factory=set)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet", with_catalog: bool = False,
                    large_dimensions: set[str] | None = None) -> "Star":
        """The raw tables of a folder; the session names the large dimensions unless they are given."""
        catalog = read_kpi_catalog(spark, folder) if with_catalog else None
        large = named_large_dimensions(spark) if large_dimensions is None else set(large_dimensions)
        return cls(read_raw_star(spark, folder, fmt), catalog, large_dimensions=large)

    @classmethod
    def from_clean(cls, tables: dict[str, DataFrame], catalog: DataFrame | None = None) -> "Star":
        """A star whose tables are already clean, such as a published one."""
        star = cls(raw={}, catalog=catalog, large_dimensions=named_large_dimensions(next(iter(tables.values())).sparkSession))
        for name, df in tables.items():
            star.__dict__[name] = df
        return star

    def with_lines(self, lines: DataFrame, dims: dict[str, DataFrame] | None = None) -> "Star":
        """The same star over other raw order lines, and over cleaned dimensions where given."""
        star = replace(self, raw={**self.raw, "fact_sales": lines}, materialized=False)
        star.__dict__.update(dims or {})
        return star

    @cached_property
    def dim_date(self) -> DataFrame:
        return cleaning.clean_dim_date(self.raw["dim_date"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return cleaning.clean_dim_product(self.raw["dim_product"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return cleaning.clean_dim_customer(self.raw["dim_customer"])

    @cached_property
    def dim_employee(self) -> DataFrame:
        return cleaning.clean_dim_employee(self.raw["dim_employee"])

    @cached_property
    def dim_region(self) -> DataFrame:
        return cleaning.clean_dim_region(self.raw["dim_region"])

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_employee": self.dim_employee,
            "dim_region": self.dim_region,
        }

    @cached_property
    def orphan_keys(self) -> dict[str, DataFrame]:
        """Orphan key sets for the keys of the large dimensions (computed once per star)."""
        if not self.large_dimensions:
            return {}
        lines = self.raw["fact_sales"] if self.raw and not self.materialized else self.fact_sales
        work_root(lines.sparkSession)  # the sets are checkpointed
        keys = [k for k, d in FACT_FOREIGN_KEYS if d in self.large_dimensions]
        return cleaning.orphan_key_sets(lines, self.dimensions(), keys)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return cleaning.clean_fact_sales(self.raw["fact_sales"], self.dimensions(), self.broadcastable,
                                         self.orphan_keys)

    @cached_property
    def classified_lines(self) -> DataFrame:
        """Current typed lines with ``reject_reason`` and ``failed_key``."""
        return cleaning.classify_lines(self.raw["fact_sales"], self.dimensions(), self.broadcastable,
                                       orphan_keys=self.orphan_keys)

    @cached_property
    def eligible(self) -> DataFrame:
        """Clean lines that count as revenue (not cancelled)."""
        return self.fact_sales.filter(F.col("is_revenue_eligible"))

    def lines_with(self, attributes: dict[str, list[str]]) -> DataFrame:
        """Clean lines with the named columns of their dimensions, each dimension joined once.

        Lines still to be cleaned bring the columns along from their key checks.
        """
        if self.raw and not self.materialized:
            return cleaning.clean_fact_sales(self.raw["fact_sales"], self.dimensions(), self.broadcastable,
                                             self.orphan_keys, attributes)
        key_of = {dim: key for key, dim in FACT_FOREIGN_KEYS}
        out = self.fact_sales
        for dim, names in attributes.items():
            side = self.table(dim).select(key_of[dim], *names)
            out = out.join(F.broadcast(side) if dim in self.broadcastable else side, key_of[dim], "left")
        return out

    def with_materialized_fact(self) -> "Star":
        """The same star with its clean fact checkpointed once, for jobs that aggregate it several times."""
        if not self.raw or self.materialized:
            return self
        star = Star(self.raw, self.catalog, set(self.broadcastable), materialized=True,
                    large_dimensions=set(self.large_dimensions))
        for name, df in self.dimensions().items():
            star.__dict__[name] = df
        star.__dict__["fact_sales"] = self.reusable(self.fact_sales)
        return star

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def reusable(self, df: DataFrame) -> DataFrame:
        """``df`` ready to feed several aggregations.

        Lines derived from raw tables are expensive to recompute (a shuffle of the
        raw fact to pick current versions, plus the dimension lookups), so they are
        checkpointed once to the session's checkpoint folder, which also cuts the
        lineage.  A star read from published tables is returned as is, because
        scanning its Parquet files again is cheap.
        """
        if not self.raw or self.materialized:
            return df
        work_root(df.sparkSession)  # a local session without a checkpoint folder gets one
        return df.checkpoint(eager=True)

    def calendar_lookup(self, *cols: str) -> DataFrame:
        """Calendar attributes by ``date_key``, marked for broadcast (one row per day)."""
        return F.broadcast(self.dim_date.select("date_key", *cols))
