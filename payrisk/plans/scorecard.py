"""Jobs on binned features: drift of new transactions, the fraud scorecard, and scores with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import holdout_flag
from payrisk.operators.aggregates import account_aggregates, aggregate_names, attach_account_aggregates
from payrisk.operators.binning import fit_edges, stability_index, with_bins
from payrisk.operators.cleaning import validated
from payrisk.operators.preprocess import with_calendar
from payrisk.operators.scorecard import Scorecard, fit_scorecard
from payrisk.plans.features import distinct_clean
from payrisk.schema import (CATEGORICAL_COLUMNS, EVENT_TIME, MODEL_NUMERIC_FEATURES, TARGET, TRANSACTION_ID)
from payrisk.session import complete_attempt, mark_complete, new_attempt, stored, stored_path
from payrisk.sources.tables import read_table, table_path

SCORECARD_NUMERIC = ["Amount", "Value", "CountryCode", "PricingStrategy", "transaction_hour", "transaction_day_of_week"]


def clean_with_calendar(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Valid distinct transactions with their calendar parts."""
    raw = read_table(spark, data_dir, name)
    return with_calendar(validated(raw, has_target=TARGET in raw.columns)[0], EVENT_TIME)


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every model feature, from history to the pending transactions.

    Both take the accounts' aggregates from history, so new accounts show up as nulls.
    """
    totals = account_aggregates(distinct_clean(spark, data_dir))
    totals = stored(totals.withColumns({c: F.round(c, 6) for c in aggregate_names()[:-1]}), "account_totals")
    history, new = (stored(attach_account_aggregates(clean_with_calendar(spark, data_dir, name), totals).select(
        *MODEL_NUMERIC_FEATURES, *CATEGORICAL_COLUMNS), "drift_features") for name in ("transactions", "pending_transactions"))
    edges = fit_edges(history, MODEL_NUMERIC_FEATURES)
    history, new = (with_bins(df, edges, CATEGORICAL_COLUMNS, []) for df in (history, new))
    return stability_index(history, new, history.columns)


def scorecard_path(spark: SparkSession, data_dir: str) -> str:
    """The stored scorecard of ``data_dir``'s training rows, fitted when absent."""
    base = stored_path(spark, "scorecard", table_path(data_dir, "transactions"))
    done = complete_attempt(spark, base)
    if done is None:
        done = new_attempt(base)
        rows = clean_with_calendar(spark, data_dir, "transactions").where(~holdout_flag(TRANSACTION_ID))
        rows = stored(rows.select(TARGET, *SCORECARD_NUMERIC, *CATEGORICAL_COLUMNS), "scorecard_rows")
        fit_scorecard(rows, SCORECARD_NUMERIC, CATEGORICAL_COLUMNS).save(spark, done)
        mark_complete(spark, done)
    return done


def woe_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard: every bin with its counts, weight of evidence and contribution to the log-odds."""
    return Scorecard.load(spark, scorecard_path(spark, data_dir)).table()


def explain_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every pending transaction, with each feature's contribution, strongest first."""
    card = Scorecard.load(spark, scorecard_path(spark, data_dir))
    return stored(card.explain(clean_with_calendar(spark, data_dir, "pending_transactions")), "explained_scores")
