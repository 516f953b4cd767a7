"""Data-quality jobs over the model-ready feature table built from the transactions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import quality as q
from payrisk.plans.features import preprocess_fit
from payrisk.schema import MODEL_NUMERIC_FEATURES, WOE_COLUMNS
from payrisk.session import stored

log = logging.getLogger("payrisk")


def _features(spark: SparkSession, data_dir: str):
    base, fitted, _ = preprocess_fit(spark, data_dir)
    return stored(fitted.transform(base), "features"), fitted


def check_no_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_no_missing(_features(spark, data_dir)[0])


def check_feature_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, fitted = _features(spark, data_dir)
    return q.check_feature_schema(feats, MODEL_NUMERIC_FEATURES + WOE_COLUMNS + fitted.indicator_columns())


def check_binary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, fitted = _features(spark, data_dir)
    return q.check_binary(feats, fitted.indicator_columns())


def check_scaled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_scaled(_features(spark, data_dir)[0], MODEL_NUMERIC_FEATURES)


def verify_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four checks on one materialised feature table; logs the overall verdict."""
    feats, fitted = _features(spark, data_dir)
    checks = (q.check_no_missing(feats)
              .unionByName(q.check_feature_schema(
                  feats, MODEL_NUMERIC_FEATURES + WOE_COLUMNS + fitted.indicator_columns()))
              .unionByName(q.check_binary(feats, fitted.indicator_columns()))
              .unionByName(q.check_scaled(feats, MODEL_NUMERIC_FEATURES)))
    log.info("verify_features: %s", "PASS" if q.all_passed(checks) else "FAIL")
    return checks
