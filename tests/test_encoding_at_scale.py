"""Encoders on vocabularies of any size, levels that differ only by case, and the hot-account join."""

import math

from pyspark.sql import functions as F

import payrisk.operators.encoders as enc
from payrisk.operators.aggregates import account_features
from payrisk.operators.preprocess import Preprocessor, fit_preprocessor
from payrisk.session import fresh_path, stored


def test_large_vocabulary_is_filled_and_encoded(spark):
    n = 150_000
    df = spark.range(n + 3).select(
        F.when(F.col("id") < n, F.concat(F.lit("c"), F.col("id"))).when(F.col("id") == n, "c7").alias("cat"),
        (F.col("id") % 2).cast("int").alias("FraudResult"))
    table, fallback, modes = enc.fit_woe(df, ["cat"])
    assert modes == {"cat": "c7"} and table.count() == n
    rows = {r.cat_as_written: r.cat for r in enc.woe_encode(
        spark.createDataFrame([("c0", "c0"), ("none", "none")], "cat string, cat_as_written string"),
        table, ["cat"], fallback).collect()}
    assert rows["none"] == fallback and rows["c0"] > fallback


def test_levels_that_differ_by_case_get_their_own_columns(spark):
    df = spark.createDataFrame([(1, 0, 1.0, "KES", "a"), (2, 1, 2.0, "kes", "b"), (3, 0, None, None, None)],
                               "TransactionId long, FraudResult int, Amount double, CurrencyCode string, "
                               "ChannelId string")
    fitted = fit_preprocessor(df, ["Amount"], ["CurrencyCode"], ["ChannelId"], unseen_value=-5.0)
    assert fitted.feature_names() == ["Amount", "CurrencyCode_KES", "CurrencyCode_kes", "ChannelId"]
    assert fitted.indicator_columns() == ["CurrencyCode_KES", "CurrencyCode_kes_2"]
    path = fresh_path(spark, "preprocessor")
    fitted.save(spark, path)
    for f in (fitted, Preprocessor.load(spark, path)):
        rows = {r.TransactionId: r for r in f.transform(df).collect()}
        assert [(r["CurrencyCode_KES"], r["CurrencyCode_kes_2"]) for _, r in sorted(rows.items())] == [
            (1, 0), (0, 1), (1, 0)]
        new = df.where("TransactionId = 1").withColumn("ChannelId", F.lit("unseen"))
        assert f.transform(new).first()["ChannelId"] == -5.0


def test_distinct_names_never_clash():
    names = enc.distinct_names(["a", "A", "a_2", "A_2", "b"])
    assert len({n.lower() for n in names}) == 5 and names[0] == "a" and names[4] == "b"


def test_aggregates_can_keep_their_unit(spark):
    df = spark.createDataFrame([(1, 0, 1.0, 10.0), (2, 1, 3.0, 30.0)],
                               "TransactionId long, FraudResult int, Amount double, Amount_sum_accountid double")
    fitted = fit_preprocessor(df, ["Amount", "Amount_sum_accountid"], scale_aggregates=False)
    assert {(r.Amount, r.Amount_sum_accountid) for r in fitted.transform(df).collect()} == {(-1, 10), (1, 30)}


def test_hot_account_is_split_in_the_join(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.range(60_000).select(
            F.col("id").alias("TransactionId"), F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
            .alias("AccountId"),
            F.rand(1).alias("Amount"), F.rand(2).alias("Value"))
        out = account_features(stored(df.repartition(8), "rows"))
        assert len(out.collect()) == 60_000
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    hot = out.where("AccountId = 0").select("transaction_count_accountid").distinct().collect()
    assert [r[0] for r in hot] == [30_000] and math.isfinite(out.first()["Amount_sum_accountid"])
