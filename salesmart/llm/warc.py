"""WARC archives: writing crawled pages with revisit records, and a Spark data source to read them.

    read_archives(spark, folder).filter("warc_type = 'response'").select("target_uri", "payload")

The source makes one partition of each archive file.  Conditions on header columns are checked
on the header alone, before a payload is touched, and payloads are only decoded if the option
``payload`` is not ``false``.
"""

from __future__ import annotations

import gzip
import io
import operator
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

from salesmart.llm.storage import stored

VERSION = "WARC/1.1"
#: Column of the data source: the header field it shows.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "warc_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_length": "Content-Length",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} {'bigint' if c.endswith('_length') else 'string'}" for c in FIELDS) + ", payload binary"
#: Payloads from this many bytes on are stored once; later copies refer to the first.
REVISIT_BYTES = 1000
#: Pages in one archive file.
FILE_ROWS = 50_000


def revisits(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html, payload_bytes, payload_digest, refers_to`` for each page.

    Null html counts as empty; rows without ``page_id`` are left out.  Of pages with equal html of at least ``min_bytes`` bytes, the
    one with the largest id is stored and the others refer to it; for all else ``refers_to``
    is null.  Rows that repeat a ``page_id`` each give one row, judged by their own html.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.filter("page_id is not null").select("page_id", "url", body.alias("html"))
    digests = stored(pages.select("page_id", F.octet_length("html").cast("long").alias("payload_bytes"),
                                  F.sha1(F.col("html").cast("binary")).alias("payload_digest"),
                                  F.sha2(F.col("html").cast("binary"), 256).alias("content")), "payload-digests")
    copied = stored(digests.filter(F.col("payload_bytes") >= min_bytes).groupBy("content")
                    .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).filter("n > 1").drop("n"),
                    "payload-copies")
    refers = digests.join(copied, "content", "left").select(
        "page_id", "payload_bytes", "payload_digest",
        F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")).alias("refers_to"))
    refers = refers.dropDuplicates(["page_id", "payload_digest"])
    return (pages.withColumn("payload_digest", F.sha1(F.col("html").cast("binary"))).join(refers, ["page_id", "payload_digest"])
            .select("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the result of ``revisits`` as gzip-compressed WARC files, one record per page.

    Each record is one text value that lacks the final line feed, which Spark's text writer
    adds; so files are committed like any other output and a lost executor leaves no half file.
    """
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]+", "%20")
    record = F.concat(
        F.lit(VERSION + "\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Target-URI", uri),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, line("WARC-Refers-To", _record_id(F.col("refers_to")))).otherwise(""),
        line("X-Payload-Length", F.col("payload_bytes")),
        line("Content-Length", F.octet_length(body)),
        F.lit("\r\n"), body, F.lit("\r\n\r"))
    pages.select(record.alias("value")).write.option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_ROWS).text(folder)


def read_headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The header fields of the next record, names in lower case; None at the end of the file."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {first[:60]!r}")
    fields: dict[str, str] = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


COMPARISONS = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge,
               LessThan: operator.lt, LessThanOrEqual: operator.le, In: lambda value, among: value in among}


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.conditions = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the conditions on header columns; Spark applies the others."""
        for f in filters:
            if len(f.attribute) == 1 and f.attribute[0] in FIELDS and (type(f) in COMPARISONS or type(f) is IsNotNull):
                self.conditions.append((f.attribute[0], COMPARISONS.get(type(f)), getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and not f.base_name.startswith(("_", "."))]

    def wanted(self, row: dict) -> bool:
        return all(row[c] is not None and (test is None or test(row[c], value)) for c, test, value in self.conditions)

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(partition.value, compression=None) as raw:
            packed = partition.value.endswith(".gz")
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if packed else raw, 1 << 20)
            while (fields := read_headers(stream)) is not None:
                row = {c: fields.get(name.lower()) for c, name in FIELDS.items()}
                for c in ("content_length", "payload_length"):
                    row[c] = None if row[c] is None else int(row[c])
                length, keep = row["content_length"] or 0, self.wanted(row)
                if keep and self.payload:
                    yield (*row.values(), stream.read(length))
                    continue
                while length:  # passed over in pieces, so a huge payload takes no memory
                    length -= len(stream.read(min(length, 1 << 20))) or length
                if keep:
                    yield (*row.values(), None)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; see the module's description."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        path = self.options["path"]
        return WarcReader(path if ":/" in path else f"file://{path}", self.options.get("payload", "true") != "false")


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder`` (a local path or a URI that Arrow can open)."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives in ``folder`` and list their records.

    Every payload read back is hashed again; a record whose payload differs from its header
    fails the read.  Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    write_archives(revisits(pages), folder)
    records = read_archives(pages.sparkSession, folder)
    page_id = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    digest = F.substring_index("payload_digest", ":", -1)
    intact = (F.col("warc_type") == "revisit") | (F.sha1("payload") == digest)
    return records.select(
        page_id("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.when(intact, digest).otherwise(F.raise_error(F.concat(F.lit("damaged payload: "), "record_id"))).alias("payload_digest"),
        F.col("warc_type").alias("record_type"), page_id("refers_to").alias("refers_to"))
