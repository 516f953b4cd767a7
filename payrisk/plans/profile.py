"""Profiling jobs over the transaction table, and the combined long-format profile report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import profile as prof
from payrisk.operators.cleaning import first_distinct
from payrisk.plans.features import distinct_clean, stored_clean, transactions
from payrisk.schema import (AMOUNT_COLUMNS, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, TARGET,
                            TOP_K_CANDIDATES)
from payrisk.session import stored
from payrisk.sources.tables import delivered_schema, read_table

PROFILED_NUMERIC = NUMERIC_COLUMNS + [TARGET]


def column_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every column of the transaction table, from the schema of its files."""
    return spark.createDataFrame(prof.column_roles(delivered_schema(spark, data_dir, "transactions")),
                                 "column string, data_type string, role string")


def preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five transactions with the smallest ids, exactly as delivered."""
    return first_distinct(transactions(spark, data_dir))


def outlier_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount or value lies outside the interquartile fences of its column."""
    return prof.outliers(stored_clean(spark, data_dir, AMOUNT_COLUMNS), AMOUNT_COLUMNS)


def overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.overview(transactions(spark, data_dir))


def numeric_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_summary(stored_clean(spark, data_dir, PROFILED_NUMERIC), PROFILED_NUMERIC)


def categorical_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.categorical_summary(distinct_clean(spark, data_dir), CATEGORICAL_COLUMNS)


def missing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_report(distinct_clean(spark, data_dir))


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histogram(stored_clean(spark, data_dir, AMOUNT_COLUMNS), AMOUNT_COLUMNS)


def density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.kde(stored_clean(spark, data_dir, AMOUNT_COLUMNS), AMOUNT_COLUMNS)


def density_by_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = stored_clean(spark, data_dir, [TARGET, *AMOUNT_COLUMNS]).where(F.col(TARGET).isin(0, 1))
    return prof.kde(df, AMOUNT_COLUMNS, extend=3.0, group_col=TARGET)


def quartiles_by_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.quartiles_by_target(stored_clean(spark, data_dir, PROFILED_NUMERIC), NUMERIC_COLUMNS)


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(distinct_clean(spark, data_dir), CATEGORICAL_COLUMNS)


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(distinct_clean(spark, data_dir), PROFILED_NUMERIC)


def target_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.target_distribution(distinct_clean(spark, data_dir))


def target_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.target_crosstab(distinct_clean(spark, data_dir), CATEGORICAL_COLUMNS)


def top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_categories(distinct_clean(spark, data_dir), TOP_K_CANDIDATES)


def top_target_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_target_rates(distinct_clean(spark, data_dir), TOP_K_CANDIDATES)


def _long(df: DataFrame, section: str, column, item, metrics: list[str]) -> DataFrame:
    col = F.col(column) if isinstance(column, str) else column
    it = F.lit(None).cast("string") if item is None else (
        F.col(item).cast("string") if isinstance(item, str) else item)
    return df.select(F.lit(section).alias("section"), col.cast("string").alias("column"),
                     it.alias("item"), F.explode(F.array(*[
                         F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                         for m in metrics])).alias("e")).select(
        "section", "column", "item", "e.metric", "e.value")


def profile_report(raw: DataFrame) -> DataFrame:
    """Every profiling section as (section, column, item, metric, value) rows.

    Distinct clean rows are materialised once, so the sections share one
    deduplication instead of repeating it.
    """
    from payrisk.operators.cleaning import clean_amounts, distinct_transactions
    df = stored(clean_amounts(distinct_transactions(raw)), "distinct_transactions")
    cats = [c for c in CATEGORICAL_COLUMNS if c in df.columns]
    sections = [
        _long(prof.overview(raw), "overview", "column", None, ["non_null", "rows", "raw_rows"]),
        _long(prof.numeric_summary(df, PROFILED_NUMERIC), "numeric_summary", "column", None,
              ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _long(prof.categorical_summary(df, cats), "categorical_summary", "column", None,
              ["count", "unique", "freq"]),
        _long(prof.missing_report(df), "missing_report", "column", None, ["missing", "missing_pct"]),
        _long(prof.histogram(df, AMOUNT_COLUMNS), "histogram", "column", "bin", ["lo", "hi", "count"]),
        _long(prof.kde(df, AMOUNT_COLUMNS), "density", "column", "point", ["x", "density"]),
        _long(prof.quartiles_by_target(df, NUMERIC_COLUMNS), "quartiles_by_target", "column",
              "target_group", ["q25", "q50", "q75"]),
        _long(prof.value_counts(df, cats), "value_counts", "column", "value", ["count"]),
        _long(prof.correlation_matrix(df, PROFILED_NUMERIC), "correlation_matrix",
              F.concat_ws("|", "column_a", "column_b"), None, ["corr"]),
        _long(prof.target_distribution(df), "target_distribution", F.lit(TARGET), "class",
              ["count", "pct"]),
        _long(prof.kde(df.where(F.col(TARGET).isin(0, 1)), AMOUNT_COLUMNS, extend=3.0,
                       group_col=TARGET), "density_by_target", "column",
              F.concat_ws("|", F.col("class").cast("string"), F.col("point").cast("string")),
              ["x", "density"]),
        _long(prof.target_crosstab(df, cats), "target_crosstab", "column", "value",
              ["pct_0", "pct_1"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_report(read_table(spark, data_dir, "transactions"))
