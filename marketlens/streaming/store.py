"""Where stream jobs keep checkpoints and tables, and how their delta folders are merged."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bumped whenever a stream job's output for the same input changes, so state
# written by an older build is never resumed by a newer one.
STATE_VERSION = "2"


def state_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stream checkpoints and tables")
    return root.rstrip("/")


def job_base(spark: SparkSession, job: str, *sources: str) -> str:
    """Folder of one stream job over given sources: ``<root>/marketlens/<job>/<digest>``."""
    digest = hashlib.sha1("|".join((STATE_VERSION, *sources)).encode()).hexdigest()[:16]
    return f"{state_root(spark)}/marketlens/{job}/{digest}"


def _folders(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written ``batch=`` folders below ``path``, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = [x.getPath() for x in fs.listStatus(folder) if x.getPath().getName().startswith("batch=")]
    return sorted(int(x.getName()[len("batch="):]) for x in found if fs.exists(x.suffix("/_SUCCESS")))


@dataclass(frozen=True)
class StreamTable:
    """A table kept by a stream job: the latest row per key, by the highest ``order`` value or else the newest batch.

    Each micro-batch writes its rows as a folder of its own. After every
    ``snapshot_every`` of them the whole table is written as a snapshot, and
    readers start from the newest one, so the files they read don't grow with
    the age of the job. A batch that runs again after a failure writes the same
    folders again; nothing is deleted.
    """

    base: str
    keys: tuple[str, ...]
    schema: str
    order: str | None = None
    snapshot_every: int = 50

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows, and a snapshot when one is due."""
        spark, batch_id = rows.sparkSession, int(batch_id)
        rows.write.mode("overwrite").parquet(f"{self.base}/table/batch={batch_id}")
        start, deltas = self._parts(spark, batch_id)
        if len(deltas) >= self.snapshot_every:
            self._merged(spark, start, deltas).write.mode("overwrite").parquet(f"{self.base}/snapshot/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last batch that finished."""
        start, deltas = self._parts(spark, None)
        return self._merged(spark, start, deltas).drop("_written")

    def _parts(self, spark: SparkSession, batch_id: int | None) -> tuple[int | None, list[int]]:
        """The newest snapshot (from before ``batch_id``) and the batches after it."""
        snapshots = [n for n in _folders(spark, f"{self.base}/snapshot") if batch_id is None or n < batch_id]
        start = snapshots[-1] if snapshots else None
        deltas = [n for n in _folders(spark, f"{self.base}/table") if start is None or n > start]
        return start, [n for n in deltas if batch_id is None or n <= batch_id]

    def _merged(self, spark: SparkSession, start: int | None, deltas: list[int]) -> DataFrame:
        """The latest row per key, with the batch that wrote it as ``_written``."""
        rows = spark.createDataFrame([], f"{self.schema}, _written bigint")
        if deltas:
            reader = spark.read.schema(f"{self.schema}, batch bigint").option("basePath", f"{self.base}/table")
            rows = reader.parquet(*[f"{self.base}/table/batch={n}" for n in deltas]).withColumnRenamed("batch", "_written")
        if start is not None:
            rows = rows.unionByName(spark.read.schema(f"{self.schema}, _written bigint").parquet(f"{self.base}/snapshot/batch={start}"))
        rank = F.struct(self.order, "_written") if self.order else F.col("_written")
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.columns), rank).alias("r")).select("r.*")
