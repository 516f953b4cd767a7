"""Reading corpus tables, materialising intermediate ones, and the shared notion of a word."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import fresh_path

# White space between words; every other character belongs to a word.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


# Spark then deletes an execution's shuffle files when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str, free_shuffles: bool) -> None:
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    if free_shuffles:
        conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later passes read columns from the files instead of repeating the plan, and the loss of
    an executor costs nothing that was stored.  ``free_shuffles`` gives back the disk of the
    shuffles at once, for jobs with several large ones; ``df`` itself should not be run again.
    """
    path = fresh_path(df.sparkSession, name)
    _write(df, path, free_shuffles)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a stored table that is deleted at the end of the ``with`` block.

    Its shuffles are freed as in ``stored``.  Whatever is derived from it and needed later must be
    stored inside the block.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    _write(df, path, True)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
