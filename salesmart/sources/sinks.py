"""Writers for processed outputs, with all-or-nothing publishing.

Outputs go to the shared folder the cluster names in ``spark.checkpoint.dir``
(or an explicit root).  Each run writes a fresh run folder and never rewrites an
earlier one; a set of tables becomes visible only when a new pointer file naming
the finished run is added, after a completion marker was written.  Readers take
the newest pointer, so a failed or interrupted run is never seen and earlier
published output stays untouched.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

POINTERS = "_published"
COMPLETE = "_RUN_COMPLETE"


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder for outputs and lineage cuts.

    Uses ``root`` when given, else the configured ``spark.checkpoint.dir`` -- the
    configured folder itself, not the per-application subfolder Spark checkpoints
    into, so stored state survives into the next application and a restarted job
    resumes.  Only a local-mode session without one gets a fresh temporary folder,
    which is then also set as its checkpoint folder.
    """
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="salesmart-")
    sc.setCheckpointDir(folder)
    return folder


def source_tag(source: str) -> str:
    """A short stable name for a source folder, so state of different sources never mixes."""
    import hashlib

    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


class _FS:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def fs(self, p: str):
        return self.path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return self.fs(p).exists(self.path(p))

    def write_text(self, p: str, text: str) -> None:
        out = self.fs(p).create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        stream = self.fs(p).open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def add_pointer(self, folder: str, text: str) -> str:
        """Add a pointer file named so that the newest sorts last.

        The file is written under a hidden name and renamed, so readers never see
        a half-written pointer; nothing is overwritten or removed.
        """
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
        tmp = f"{folder}/.{name}.tmp"
        self.write_text(tmp, text)
        if not self.fs(tmp).rename(self.path(tmp), self.path(f"{folder}/{name}")):
            raise RuntimeError(f"could not publish pointer in {folder}")
        return name

    def newest_pointer(self, folder: str) -> str | None:
        if not self.exists(folder):
            return None
        names = [s.getPath().getName() for s in self.fs(folder).listStatus(self.path(folder))]
        names = sorted(n for n in names if n.endswith(".json") and not n.startswith("."))
        return self.read_text(f"{folder}/{names[-1]}") if names else None


class OutputStore:
    """A named area of run folders with one published run.

    ``begin()`` opens a new run folder; ``write()`` adds a dataset to it;
    ``publish()`` marks the run complete and adds a pointer to it.
    """

    def __init__(self, spark: SparkSession, area: str, root: str | None = None):
        self.spark = spark
        self.base = f"{work_root(spark, root)}/{area}"
        self._fs = _FS(spark)
        self.run_dir: str | None = None
        self.datasets: list[str] = []

    def begin(self, label: str = "run") -> str:
        self.run_dir = f"{self.base}/runs/{label}-{uuid.uuid4().hex[:12]}"
        self.datasets = []
        return self.run_dir

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, fmt: str = "parquet") -> str:
        if self.run_dir is None:
            self.begin()
        path = f"{self.run_dir}/{name}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            # Headed text for BI imports; quoted fields keep embedded line breaks.
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)
        self.datasets.append(name)
        return path

    def write_all(self, datasets: dict[str, DataFrame], parallelism: int = 4, fmt: str = "parquet") -> None:
        """Write independent datasets as concurrent Spark jobs, so small jobs overlap on the cluster."""
        if self.run_dir is None:
            self.begin()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = [pool.submit(self.write, name, df, None, None, fmt) for name, df in datasets.items()]
            for f in futures:
                f.result()
        # Keep the dataset list in the caller's order, not completion order.
        self.datasets = [n for n in self.datasets if n not in datasets] + list(datasets)

    def publish(self, extra: dict | None = None) -> str:
        if self.run_dir is None:
            raise RuntimeError("nothing to publish")
        manifest = {"run_dir": self.run_dir, "datasets": self.datasets, **(extra or {})}
        self._fs.write_text(f"{self.run_dir}/{COMPLETE}", json.dumps(manifest))
        self._fs.add_pointer(f"{self.base}/{POINTERS}", json.dumps(manifest))
        return self.run_dir

    def published(self) -> dict | None:
        text = self._fs.newest_pointer(f"{self.base}/{POINTERS}")
        return json.loads(text) if text else None

    def read(self, name: str) -> DataFrame:
        current = self.published()
        if current is None:
            raise RuntimeError(f"nothing published under {self.base}")
        return self.spark.read.parquet(f"{current['run_dir']}/{name}")

    def read_unpublished(self, name: str) -> DataFrame:
        if self.run_dir is None:
            raise RuntimeError("no run in progress")
        return self.spark.read.parquet(f"{self.run_dir}/{name}")
