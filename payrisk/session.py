"""Spark session settings and the shared working folder.

Jobs that persist intermediate tables, fitted statistics, models or
streaming checkpoints write them under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings recommended for every session that runs these jobs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "payrisk", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs")
    folder = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "payrisk", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the working folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame with a reliable checkpoint so lost executors do not replay its plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the working folder and read it back.

    Later passes scan only the columns they need, and a lost executor repeats nothing stored.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """Let queries run inside the block with small generated methods.

    Spark puts a whole projection into one method.  With many checked and typed fields it outgrows the
    8,000 bytes that the JVM compiles to machine code, and each row is then several times slower.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8000")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def complete_attempt(spark: SparkSession, base: str) -> str | None:
    """The first finished attempt folder under ``base`` (one holding ``complete/_SUCCESS``)."""
    if not path_exists(spark, base):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(base)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if st.getPath().getName().startswith("attempt-")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "complete/_SUCCESS")))
    return f"{base}/{names[0]}" if names else None


def new_attempt(base: str) -> str:
    """A fresh attempt folder under ``base``; unfinished attempts are left alone, never removed."""
    return f"{base}/attempt-{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, attempt: str) -> None:
    spark.createDataFrame([("complete",)], "marker string").coalesce(1).write.text(f"{attempt}/complete")


def stored_path(spark: SparkSession, kind: str, source: str) -> str:
    """A path, shared between jobs, for objects fitted on the table at ``source``.

    It depends on the path, size and time of every file of the table, so a changed table gets
    a new path.  Only file listings are read, never contents.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    row = files.agg(F.coalesce(F.sum("h"), F.lit(0)).alias("h"), F.count("h").alias("n")).first()
    return work_path(spark, "stored", f"{kind}-{row['n']}-{int(row['h']) % 2**64:016x}")
