"""Laws of jobs whose exact values are free: checks, classifiers, stored models and streams."""

import pytest
from pyspark.sql import functions as F

from payrisk.operators import quality as q
from payrisk.plans import profile, quality
from payrisk.session import fresh_path, stored_path
from payrisk.sources.tables import read_csv
from tests.helpers import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_feature_checks_pass_and_notice_spoilt_tables(spark, folder):
    assert q.all_passed(quality.verify_features_job(spark, folder))
    spoilt = spark.createDataFrame([(1, 0.0, 2), (2, None, 0)], "TransactionId long, x double, flag int")
    assert not q.all_passed(q.check_no_missing(spoilt))
    assert not q.all_passed(q.check_binary(spoilt, ["flag"]))
    assert not q.all_passed(q.check_feature_schema(spoilt, ["x", "absent"]))
    assert not q.all_passed(q.check_scaled(spoilt.fillna(7.0), ["x"]))


def test_new_history_gets_its_own_stored_model(spark):
    path = fresh_path(spark, "history")
    spark.range(5).write.parquet(path)
    first = stored_path(spark, "model", path)
    assert stored_path(spark, "model", path) == first
    spark.range(5).write.mode("append").parquet(path)
    assert stored_path(spark, "model", path) != first


def test_column_roles_come_from_the_files(spark):
    folder = fresh_path(spark, "delivery")
    spark.createDataFrame([("1", 2.0, 0)], "Amount string, extra double, FraudResult int").write.parquet(
        f"{folder}/transactions.parquet")
    rows = {r.column: (r.data_type, r.role) for r in profile.column_roles_job(spark, folder).collect()}
    assert rows == {"Amount": ("string", "categorical"), "extra": ("double", "numeric"),
                    "FraudResult": ("int", "target")}


def test_csv_with_a_timestamp_format(spark):
    path = fresh_path(spark, "csv")
    spark.createDataFrame([("1", "14.03.2025 02:18")], "id string, at string").write.option("header", True).csv(path)
    row = read_csv(spark, path, "id int, at timestamp", "dd.MM.yyyy HH:mm").select("id", F.hour("at").alias("h")).first()
    assert (row.id, row.h) == (1, 2)
