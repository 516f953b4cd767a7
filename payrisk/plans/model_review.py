"""Jobs that review the fraud forest on its holdout: biases, calibrated probabilities, column importance."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import holdout_flag
from payrisk.operators import model_review as review
from payrisk.operators import training as tr
from payrisk.operators.cleaning import clean_amounts, distinct_transactions
from payrisk.operators.metrics import score_auc_by
from payrisk.plans.features import TRAINING_INPUTS, position_names, training_frame, transactions
from payrisk.plans.training import EXPERIMENT, fraud_forest
from payrisk.schema import CUSTOMER_ID, DUMMY_COLUMNS, TARGET, TRAINING_NUMERIC, TRANSACTION_ID
from payrisk.session import fresh_path, stored, work_path
from payrisk.sources.tables import read_table

GROUP_COLUMNS = ["CountryCode", "CurrencyCode", "ProductCategory", "ChannelId"]
SHUFFLES = 5


def holdout_rows(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct test transactions with the columns that the forest's features come from, stored."""
    rows = transactions(spark, data_dir).where(holdout_flag(TRANSACTION_ID)).select(TRANSACTION_ID, *TRAINING_INPUTS, *extra)
    return stored(clean_amounts(distinct_transactions(rows)), "holdout")


def levels_of(names: list[str]) -> dict[str, list[str]]:
    """The category levels behind a model's indicator features."""
    return {c: [n[len(c) + 1:] for n in names[len(TRAINING_NUMERIC):] if n.startswith(f"{c}_")] for c in DUMMY_COLUMNS}


def scored_holdout(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Test rows with the forest's prediction and probability, stored; ``keep`` columns pass unchanged."""
    model, names = fraud_forest(spark, data_dir)
    wide, _ = training_frame(holdout_rows(spark, data_dir, extra), levels_of(names), keep)
    return stored(tr.predict_stored(model, wide, [TRANSACTION_ID, TARGET, *keep]), "scored")


def bias_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's errors for every country, currency, category, channel and customer segment."""
    scored = scored_holdout(spark, data_dir, ("ChannelId", CUSTOMER_ID), (*GROUP_COLUMNS, CUSTOMER_ID))
    roster = read_table(spark, data_dir, "customer_roster")
    counts = review.errors_by_group(scored, TARGET, "prediction", GROUP_COLUMNS).unionByName(
        review.errors_by_attribute(scored, TARGET, "prediction", CUSTOMER_ID, roster, "segment"))
    return review.with_rates(counts)


def calibrate_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's scores of the test rows turned into fraud probabilities; stores the calibration."""
    scored = scored_holdout(spark, data_dir).select(TRANSACTION_ID, TARGET, F.col("probability").alias("score"))
    if scored.isEmpty():
        return scored.withColumn("probability", F.lit(None).cast("double"))
    model = review.fit_calibration(scored, TARGET, "score")
    model.write().save(fresh_path(spark, "calibration"))
    return model.transform(scored).select(TRANSACTION_ID, TARGET, "score", "probability")


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the forest ranks the test rows once a column's values are shuffled among them.

    The importances are recorded with a run of the forest in the experiment table.
    """
    columns = [*TRAINING_NUMERIC, *DUMMY_COLUMNS]
    model, names = fraud_forest(spark, data_dir)
    variants = review.shuffled_variants(holdout_rows(spark, data_dir), TARGET, columns, SHUFFLES)
    wide, _ = training_frame(variants.withColumn(TRANSACTION_ID, F.lit(None).cast("long")), levels_of(names), ("variant",))
    scored = stored(tr.predict_stored(model, wide, [TARGET, "variant"]), "scored")
    areas = {r["variant"]: r["auc_score"] for r in score_auc_by(scored, TARGET, "probability", "variant").collect()}
    found = spark.createDataFrame(review.importances(areas, columns, SHUFFLES),
                                  "column string, auc double, shuffled_auc double, importance double")
    name, run = "RandomForest", uuid.uuid4().hex
    runs = tr.run_records(tr.model_metrics(scored.where("variant = 0"), TARGET, name), EXPERIMENT, run)
    own = found.select(F.lit(EXPERIMENT).alias("experiment"), F.lit(f"{run}-{name}").alias("run_id"), F.lit(name).alias("model"),
                       F.concat(F.lit("importance_"), "column").alias("metric"), F.col("importance").alias("value"))
    tr.append_runs(runs.unionByName(own), work_path(spark, "experiments"))
    return found
