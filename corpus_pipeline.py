"""From raw documents to a training mixture: filter, clean, deduplicate, decontaminate, mix.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with their
columns.  Stages write their result to the shared working folder, and the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.benchmark_leaks import find_leaks
from payrisk.llm.line_dedup import drop_boilerplate
from payrisk.llm.mixing import mix_sources, ordered_weights
from payrisk.llm.near_duplicates import near_duplicates
from payrisk.llm.quality import judge_quality
from payrisk.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source; those left without a word, or null, go.

    A column ``n_chars`` is brought up to date.
    """
    cleaned = drop_boilerplate(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near duplicates."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixture: documents with ``taken``, the words taken from them, and ``first_slot``, where they first appear.

    Columns of these names that the documents already have are replaced.
    """
    schedule, _ = mix_sources(docs, ordered_weights(docs))
    taken = schedule.groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return docs.drop("taken", "first_slot").join(taken, "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
