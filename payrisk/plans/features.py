"""Jobs of loading, feature engineering and encoding over a folder of workload tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs with their declared
schemas, and returns a lazy DataFrame (or one backed by a table it wrote under the
session's working folder).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import holdout_flag
from payrisk.operators import aggregates as agg
from payrisk.operators import encoders as enc
from payrisk.operators.cleaning import (clean_amounts, distinct_transactions, load_transactions,
                                        stored_valid_events, valid_events, validated)
from payrisk.operators.preprocess import (Preprocessor, fit_preprocessor, model_ready_base,
                                          with_calendar)
from payrisk.operators.velocity import account_velocity
from payrisk.schema import (CALENDAR_COLUMNS, CATEGORICAL_COLUMNS, DUMMY_COLUMNS,
                            EVENT_TIME, NUMERIC_COLUMNS, RAW_TRANSACTIONS, TARGET, TRAINING_NUMERIC, TRANSACTION_ID)
from payrisk.session import fresh_path, stored, work_path
from payrisk.sources.csv_files import read_csv_records
from payrisk.sources.tables import read_table

log = logging.getLogger("payrisk")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def distinct_clean(spark: SparkSession, data_dir: str, name: str = "transactions") -> DataFrame:
    """Distinct transactions with NaN amounts as null."""
    return clean_amounts(distinct_transactions(read_table(spark, data_dir, name)))


def stored_clean(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """``distinct_clean`` transactions with these columns, stored for jobs that read them repeatedly."""
    rows = transactions(spark, data_dir).select(TRANSACTION_ID, *columns)
    return stored(clean_amounts(distinct_transactions(rows)), "distinct_transactions")


# ------------------------------------------------------------------ loading

def load_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw transactions and upsert the valid ones into the clean table; return the table."""
    table = fresh_path(spark, "clean_transactions")
    report = load_transactions(spark, transactions(spark, data_dir), table, table + "_quarantine")
    log.info("load_transactions: %s", report)
    return spark.read.parquet(table)


def load_csv_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Load transactions from the CSV files in a folder into a clean table; return the table.

    Malformed records go to ``<table>_malformed`` with their file, rows that break a rule to
    ``<table>_quarantine``.
    """
    table = fresh_path(spark, "clean_transactions")
    records, malformed = read_csv_records(spark, path, RAW_TRANSACTIONS)
    malformed.write.parquet(table + "_malformed")
    report = load_transactions(spark, records, table, table + "_quarantine")
    log.info("load_csv_transactions: %s, %d malformed records", report,
             spark.read.parquet(table + "_malformed").count())
    return spark.read.parquet(table)


def rejected_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: distinct raw transactions failing a rule, with every reason code."""
    return validated(transactions(spark, data_dir))[1]


# ------------------------------------------------------------------ features

def datetime_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of the UTC event time; rows without a valid time are dropped and counted."""
    raw = transactions(spark, data_dir).select(TRANSACTION_ID, EVENT_TIME)
    return with_calendar(stored_valid_events(raw)).select(TRANSACTION_ID, *CALENDAR_COLUMNS)


def account_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account aggregates over all distinct transactions, stored as a table keyed by account."""
    table = fresh_path(spark, "account_aggregates")
    agg.account_aggregates(distinct_clean(spark, data_dir)).write.parquet(table)
    return spark.read.parquet(table)


def account_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction with its account's whole-history aggregates."""
    df = stored_clean(spark, data_dir, ["AccountId", "Amount", "Value"])
    return agg.account_features(df).select(TRANSACTION_ID, "AccountId", *agg.aggregate_names())


def account_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's account activity over the preceding 1, 7 and 30 days, free of look-ahead."""
    raw = transactions(spark, data_dir).select(TRANSACTION_ID, "AccountId", EVENT_TIME, "Amount", "Value")
    return account_velocity(stored_valid_events(raw))


def distinct_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct customer id in the transactions, null included."""
    return agg.distinct_values(transactions(spark, data_dir), "CustomerId")


def rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, against latest time plus one day."""
    return agg.rfm(valid_events(transactions(spark, data_dir)))


# ------------------------------------------------------------------ encoders

def woe_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence of every category of currency, product category and channel."""
    return enc.fit_woe(distinct_clean(spark, data_dir), CATEGORICAL_COLUMNS)[0]


def woe_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending transactions with categories replaced by WoE fitted on history."""
    table, fallback, _ = enc.fit_woe(distinct_clean(spark, data_dir), CATEGORICAL_COLUMNS)
    pending = distinct_transactions(read_table(spark, data_dir, "pending_transactions"))
    return enc.woe_encode(pending.select(TRANSACTION_ID, *CATEGORICAL_COLUMNS), stored(table, "woe"),
                          CATEGORICAL_COLUMNS, fallback)


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with nulls replaced by their exact median."""
    df = stored_clean(spark, data_dir, NUMERIC_COLUMNS)
    medians = enc.fit_medians(df, NUMERIC_COLUMNS)
    kept = [c for c in NUMERIC_COLUMNS if medians[c] is not None]
    return df.select(TRANSACTION_ID, *[F.coalesce(F.col(c).cast("double"),
                                                  F.lit(medians[c])).alias(c) for c in kept])


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled numerics standardised with the population std."""
    filled = impute_median_job(spark, data_dir)
    cols = [c for c in NUMERIC_COLUMNS if c in filled.columns]
    moments = enc.fit_moments(filled, cols)
    return filled.select(TRANSACTION_ID, *[enc.scale_expr(c, *moments[c]) for c in cols])


def impute_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns with nulls replaced by their most frequent value."""
    df = stored_clean(spark, data_dir, CATEGORICAL_COLUMNS)
    modes = enc.fit_modes(df, CATEGORICAL_COLUMNS)
    return df.select(TRANSACTION_ID, *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c)
                                       for c in CATEGORICAL_COLUMNS])


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form 0/1 indicators of currency and channel of pending rows over levels of history."""
    cols = ["CurrencyCode", "ChannelId"]
    levels = enc.fit_levels(distinct_clean(spark, data_dir), cols)
    pending = distinct_transactions(read_table(spark, data_dir, "pending_transactions"))
    return enc.indicator_long(pending, TRANSACTION_ID, levels)


def dummy_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    return {c: levels[1:] for c, levels in enc.fit_levels(df, cols).items()}


def dummy_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators of every level but the first of currency and product category."""
    df = stored_clean(spark, data_dir, DUMMY_COLUMNS)
    return enc.indicator_long(df, TRANSACTION_ID, dummy_levels(df, DUMMY_COLUMNS))


def column_preprocessor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column-wise preprocessor fitted and applied on all distinct rows, in long form."""
    df = stored_clean(spark, data_dir, [TARGET, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS])
    fitted = fit_preprocessor(df, numeric=NUMERIC_COLUMNS, one_hot=["CurrencyCode"],
                              woe=["ProductCategory", "ChannelId"])
    fitted.save(spark, fresh_path(spark, "column_preprocessor"))
    return long_features(fitted.transform(df), fitted.feature_names())


def long_features(wide: DataFrame, names: list[str]) -> DataFrame:
    """One row per transaction and feature, from a wide table of id, target and then the features."""
    wide = wide.toDF(TRANSACTION_ID, TARGET, *position_names(names))
    return wide.select(TRANSACTION_ID, TARGET, F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(position_name(i)).cast("double").alias("value"))
        for i, name in enumerate(names)])).alias("e")).select(TRANSACTION_ID, TARGET, "e.feature", "e.value")


def preprocess_fit(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Preprocessor, str]:
    """Fit the model-ready preprocessing on history; returns (base rows, fit, saved path)."""
    base = stored(model_ready_base(transactions(spark, data_dir)), "model_ready")
    fitted = fit_preprocessor(base)
    path = work_path(spark, "preprocessor", fresh_path(spark, "fit").rsplit("/", 1)[-1])
    fitted.save(spark, path)
    return base, fitted, path


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready feature table, written under the working folder."""
    base, fitted, _ = preprocess_fit(spark, data_dir)
    out = fresh_path(spark, "features")
    fitted.transform(base).write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ training inputs

TRAINING_INPUTS = [TARGET, *TRAINING_NUMERIC, *DUMMY_COLUMNS]


def training_frame(df: DataFrame, levels: dict[str, list[str]] | None = None,
                   keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """The wide all-double training table and its feature names, in training order.

    Indicators follow the levels of ``df`` unless ``levels`` gives those of other rows; columns of
    ``keep`` pass unchanged.

    Level names may differ only by case (``Airtime`` and ``AIRTIME``), which Spark
    column resolution would not tell apart, so the wide table names feature ``i``
    ``f<i>``; the returned list maps those positions to the real names.
    """
    levels = levels or dummy_levels(df, DUMMY_COLUMNS)
    exprs = [F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")),
                        F.lit(0.0)) for c in TRAINING_NUMERIC]
    exprs += [F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0))
              for c in DUMMY_COLUMNS for lv in levels[c]]
    names = TRAINING_NUMERIC + [f"{c}_{lv}" for c in DUMMY_COLUMNS for lv in levels[c]]
    return df.select(TRANSACTION_ID, TARGET, *keep, *[e.alias(position_name(i)) for i, e in enumerate(exprs)]), names


def position_name(i: int) -> str:
    return f"f{i}"


def position_names(names: list[str]) -> list[str]:
    return [position_name(i) for i in range(len(names))]


def training_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the training table: one row per transaction and feature."""
    return long_features(*training_frame(stored_clean(spark, data_dir, TRAINING_INPUTS)))


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded-hash holdout flag per distinct transaction."""
    return (transactions(spark, data_dir).select(TRANSACTION_ID).distinct()
            .select(TRANSACTION_ID, holdout_flag(TRANSACTION_ID).alias("is_test")))

