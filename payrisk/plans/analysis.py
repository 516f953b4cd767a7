"""Risk-analyst summaries, encoder coverage checks, approximate statistics and the
incremental account table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import round_half_even
from payrisk.operators import approx as ap
from payrisk.operators.accounts_store import AccountStore
from payrisk.operators.cleaning import distinct_transactions
from payrisk.operators.encoders import WOE_EPSILON, category_counts
from payrisk.plans.features import distinct_clean, transactions
from payrisk.schema import AMOUNT_COLUMNS, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, TARGET, TRANSACTION_ID
from payrisk.session import fresh_path
from payrisk.sources.tables import read_table


def category_risk_summary(df: DataFrame, cols: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Volume, frauds, fraud percentage, WoE and value per category of each column."""
    long = df.select(TARGET, F.col("Value").alias("_amount"),
                     *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [TARGET, "_amount"], cols, "column", "value")
    g = long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col(TARGET) == 1).alias("frauds"),
        F.count_if(F.col(TARGET) == 0).alias("goods"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).cast("double").alias("value_sum"))
    tot = df.agg(F.count_if(F.col(TARGET) == 0).alias("G"), F.count_if(F.col(TARGET) == 1).alias("B"),
                 F.count_if(F.col(TARGET).isNull() | ~F.col(TARGET).isin(0, 1)).alias("bad")).first()
    if tot["bad"]:
        raise ValueError(f"target holds values other than 0 and 1 in {tot['bad']} rows")
    G, B, e = float(tot["G"]), float(tot["B"]), WOE_EPSILON
    woe = F.log(((F.col("goods") + e) / F.lit(G + e)) / ((F.col("frauds") + e) / F.lit(B + e)))
    return g.where(F.col("value").isNotNull()).select(
        "column", "value", "transactions", "frauds",
        round_half_even(F.col("frauds") * 100.0 / F.col("transactions"), 2).alias("fraud_pct"),
        woe.alias("woe"), "value_sum")


def category_risk_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_risk_summary(distinct_clean(spark, data_dir))


def unseen_categories(history: DataFrame, new: DataFrame, cols: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Values of ``new`` absent from the same column of ``history``, with their row counts."""
    seen = category_counts(history, cols, target=None).select(
        F.col("feature").alias("column"), F.col("category").alias("value"))
    fresh = category_counts(new, cols, target=None).where(F.col("category").isNotNull()).select(
        F.col("feature").alias("column"), F.col("category").alias("value"),
        F.col("total_count").alias("pending_rows"))
    return fresh.join(seen, ["column", "value"], "left_anti")


def unseen_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pending = distinct_transactions(read_table(spark, data_dir, "pending_transactions"))
    return unseen_categories(distinct_transactions(transactions(spark, data_dir)), pending)


def approx_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.approx_quartiles(distinct_clean(spark, data_dir), AMOUNT_COLUMNS)


def approx_distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.approx_distinct_counts(transactions(spark, data_dir))


def approx_median_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_clean(spark, data_dir)
    med = ap.approx_medians(df, NUMERIC_COLUMNS)
    return df.select(TRANSACTION_ID, *[
        (F.coalesce(F.col(c).cast("double"), F.lit(med[c])) if med[c] is not None
         else F.col(c).cast("double")).alias(c) for c in NUMERIC_COLUMNS])


def approx_top_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.approx_top_values(transactions(spark, data_dir), "AccountId")


def binned_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.binned_kde(distinct_clean(spark, data_dir), "Amount")


def upsert_account_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store from history, merge pending rows twice (the second merge is a no-op)."""
    store = AccountStore(spark, fresh_path(spark, "account_store"))
    store.upsert(transactions(spark, data_dir))
    pending = read_table(spark, data_dir, "pending_transactions")
    store.upsert(pending)
    store.upsert(pending)
    return store.table()

