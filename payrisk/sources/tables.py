"""Readers for the workload's tables, always with a declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payrisk.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def delivered_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """The schema that the table's own files have, extra columns and unexpected types included."""
    return spark.read.parquet(table_path(data_dir, name)).schema


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """Read CSV files with a header.  Without a schema the types are inferred (exploration only)."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def stream_table(spark: SparkSession, source_dir: str, name: str | None = None,
                 schema: T.StructType | None = None, files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """A file stream over Parquet files arriving in ``source_dir``.

    ``name`` picks the declared schema of a known table; ``file_glob`` restricts the
    files read.  Without it, a name reads ``<name>*.parquet``, each a file or a folder of part files.
    """
    declared = schema if schema is not None else TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(declared)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir}/{name}*.parquet" if name and not file_glob else source_dir)
