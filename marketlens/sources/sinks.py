"""Writers: message topics, versioned tables, CSV snapshot history and quality tables.

Every write is idempotent per version or batch id: a directory is written
whole for one id, and a re-run for the same id overwrites it with the same
content, so a job restarted after losing executors repeats work but never
changes results. Readers take the newest version that finished writing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def write_topic(messages: DataFrame, target: str, batch_id: int = 0, kafka_servers: str | None = None) -> None:
    """Publish ``(key, value)`` string rows to a Kafka topic or, without servers, to a folder.

    The folder form writes one JSON-lines directory per batch id; repeating a
    batch overwrites it, so a re-run may repeat messages but never changes
    them. Kafka delivery is at least once.
    """
    if kafka_servers:
        (
            messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", target)
            .save()
        )
    else:
        messages.select("key", "value").write.mode("overwrite").json(f"{target.rstrip('/')}/batch={batch_id}")


def read_topic_folder(spark: SparkSession, target: str) -> DataFrame:
    """All messages written to a topic folder by :func:`write_topic`."""
    return spark.read.schema("key string, value string").json(f"{target.rstrip('/')}/batch=*")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _claim(spark: SparkSession, base: str, version: int, job: str) -> None:
    """Notes that ``job`` writes this version; a version that another job has noted is refused."""
    fs, note = _fs(spark, f"{base.rstrip('/')}/_writers/{int(version):012d}")
    if not fs.exists(note):
        out = fs.create(note, False)
        out.writeUTF(job)
        out.close()
        return
    found = fs.open(note)
    owner = found.readUTF()
    found.close()
    if owner != job:
        raise ValueError(f"version {version} of {base} was written by {owner}; {job} needs a number of its own")


def write_version(
    df: DataFrame, base: str, version: int, partition_by: list[str] | None = None, job: str = "write"
) -> str:
    """Write ``df`` as version ``version`` of the table at ``base`` and return its path.

    A job may write its version again, which gives the same rows. Another
    ``job`` may not, since that would undo what the first one changed.
    """
    _claim(spark=df.sparkSession, base=base, version=version, job=job)
    path = f"{base.rstrip('/')}/{VERSION_PREFIX}{int(version):012d}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """Number of the newest completely written version of a versioned table (below ``before``), or None."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        if not fs.exists(st.getPath().suffix("/_SUCCESS")):
            continue
        v = int(name[len(VERSION_PREFIX):])
        if before is not None and v >= before:
            continue
        best = v if best is None or v > best else best
    return best


def read_latest(spark: SparkSession, base: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table (below ``before``), or None when there is none."""
    v = latest_version(spark, base, before)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{base.rstrip('/')}/{VERSION_PREFIX}{v:012d}")


def upsert_by_key(current: DataFrame | None, updates: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Replace whole rows of ``current`` by key with ``updates`` and insert new keys.

    With ``order``, a stored row survives when its ``order`` value is higher
    than the update's (a newer document is never replaced by an older one).
    """
    if current is None:
        return updates
    if order is None:
        return current.join(updates.select(key), key, "left_anti").unionByName(updates)
    both = current.unionByName(updates)
    return both.groupBy(key).agg(F.max_by(F.struct(*both.columns), F.col(order)).alias("r")).select("r.*")


def replace_values(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` with the other columns of ``changes`` put in place of its own in the rows that share ``key``.

    A null among the changes replaces too. ``changes`` has each key once.
    """
    new = changes.select(F.col(key).alias("_key"), F.struct(*[c for c in changes.columns if c != key]).alias("_new"))
    joined = table.join(new, F.col(key) == F.col("_key"), "left")
    changed = set(changes.columns) - {key}
    return joined.select(*[
        F.when(F.col("_key").isNotNull(), F.col(f"_new.{c}")).otherwise(table[c]).alias(c) if c in changed else table[c]
        for c in table.columns
    ])


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows to a CSV history with a header line per file.

    Rows with the same columns share a folder ``columns=<digest>`` below
    ``path``; other columns start another one, so no value is ever read under
    the header of another column.
    """
    digest = hashlib.sha1("|".join(df.columns).encode()).hexdigest()[:12]
    df.write.mode("append").option("header", True).csv(f"{path.rstrip('/')}/columns={digest}")


def write_quality(df: DataFrame, path: str) -> None:
    """Write tagged or quarantined rows as a quality table, replacing its previous content."""
    df.write.mode("overwrite").parquet(path)
