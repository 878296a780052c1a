"""Read raw tables by name with their declared schemas.

A table is ``<folder>/<name>.parquet`` (or ``<folder>/<name>`` as a directory of
part files).  CSV exports are read as text and cast by column name, because Spark
applies an explicit CSV schema by position and would silently misplace reordered
columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import RAW_SCHEMAS, STAR_TABLES

# Texts that mean "missing" in CSV exports.
CSV_NULL_TOKENS = ["", "NA", "N/A", "None", "null"]


class MissingTableError(RuntimeError):
    """A required raw table is absent."""


class MissingColumnError(RuntimeError):
    """A raw table lacks a column its declared schema requires."""


# Raw tables whose columns were already checked, by path and file version.
_VERIFIED: set[tuple] = set()


def _file_version(spark: SparkSession, path: str) -> tuple:
    """Modification time, total bytes and file count of a table's files.

    Object stores report no time for folders, so the byte and file counts carry
    the change detection there.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return (int(fs.getFileStatus(hpath).getModificationTime()), int(summary.getLength()), int(summary.getFileCount()))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_path(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> str:
    folder = folder.rstrip("/")
    for candidate in (f"{folder}/{name}.{fmt}", f"{folder}/{name}"):
        if _path_exists(spark, candidate):
            return candidate
    raise MissingTableError(f"raw table {name!r} not found under {folder}")


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table and return exactly its declared columns and types."""
    schema = RAW_SCHEMAS[name]
    path = table_path(spark, folder, name, fmt)
    if fmt == "csv":
        # Quoted fields may hold line breaks (padded names), hence multi-line parsing.
        df = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).csv(path)
    else:
        version = (path, *_file_version(spark, path))
        if version in _VERIFIED:
            # Columns already checked for this version of the files: skip reading the footers again.
            return spark.read.schema(schema).parquet(path)
        try:
            df = spark.read.parquet(path)
        except AnalysisException as exc:
            raise MissingTableError(f"raw table {name!r} cannot be read at {path}") from exc
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"raw table {name!r} lacks columns {missing}")
    if fmt != "csv" and all(df.schema[f.name].dataType == f.dataType for f in schema.fields):
        _VERIFIED.add(version)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if fmt == "csv" and f.dataType.simpleString() != "string":
            c = F.when(~F.trim(c).isin(CSV_NULL_TOKENS), c).try_cast(f.dataType)
        elif df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_raw_star(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the six raw star tables; a missing table or column raises before any work."""
    return {name: read_raw(spark, folder, name, fmt) for name in STAR_TABLES}


def read_kpi_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "kpi_definitions")


# Layout of a KPI catalog document: {"kpi_catalog": {"kpis": [{"id": ..., "name": ..., ...}]}}.
_CATALOG_DOCUMENT = (
    "kpi_catalog struct<kpis: array<struct<id: string, name: string, category: string, description: string, "
    "formula: string, unit: string, aggregation: string, thresholds: struct<"
    "excellent: struct<operator: string, value: double>, good: struct<operator: string, value: double>, "
    "warning: struct<operator: string, value: double>, critical: struct<operator: string, value: double>>, "
    "trend_direction: string>>>"
)


def read_kpi_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a KPI catalog document (one JSON object) into the catalog table layout."""
    doc = spark.read.schema(_CATALOG_DOCUMENT).option("multiLine", True).json(path)
    kpis = doc.select(F.explode("kpi_catalog.kpis").alias("k")).select("k.*")
    return kpis.select(
        F.col("id").alias("kpi_id"), F.col("name").alias("kpi_name"), "category", "description", "formula", "unit",
        "aggregation", F.col("thresholds").cast(RAW_SCHEMAS["kpi_definitions"]["thresholds"].dataType),
        "trend_direction",
    )
