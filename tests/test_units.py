"""Unit cases on small rows built here, including odd ones (nulls, NaN, copies, bad text)."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.functions.columns import calendar_parts, parse_event_time
from payrisk.operators import aggregates as agg
from payrisk.operators import encoders as enc
from payrisk.operators.quantiles import exact_quantiles
from payrisk.operators.cleaning import validated


def test_account_aggregates_values(spark):
    df = spark.createDataFrame([(1, 100.0, 10.0), (1, 200.0, 20.0), (2, 300.0, 30.0), (2, 400.0, 40.0),
                                (3, 500.0, 50.0)], "AccountId long, Amount double, Value double")
    rows = {r["AccountId"]: r for r in agg.account_aggregates(df).collect()}
    assert rows[1]["Amount_sum_accountid"] == 300 and rows[1]["Amount_mean_accountid"] == 150
    assert math.isclose(rows[1]["Amount_std_accountid"], 70.710678, rel_tol=1e-6)
    assert math.isclose(rows[2]["Value_std_accountid"], 7.071068, rel_tol=1e-6)
    assert rows[3]["Amount_std_accountid"] == 0 and rows[3]["transaction_count_accountid"] == 1
    raw = {r["AccountId"]: r for r in agg.account_aggregates(df, fill_std=False).collect()}
    assert raw[3]["Amount_std_accountid"] is None


def test_account_features_keeps_rows_and_requires_key(spark):
    df = spark.createDataFrame([(1, 1, 10.0, 1.0), (2, None, 5.0, 1.0), (3, 1, None, 2.0)],
                               "TransactionId long, AccountId long, Amount double, Value double")
    out = agg.account_features(df).collect()
    assert len(out) == 3
    by_id = {r["TransactionId"]: r for r in out}
    assert by_id[2]["Amount_sum_accountid"] is None
    assert by_id[1]["transaction_count_accountid"] == 1
    with pytest.raises(ValueError):
        agg.account_features(df.withColumnRenamed("AccountId", "WrongId"))


def test_event_time_parsing_and_calendar(spark):
    # Made-up event times, valid and invalid.
    texts = ["2024-06-01 12:34:56", "2024-06-02T00:00:00Z", "2025-03-14T01:30:00+03:00",
             "2025-03-14T02:18:49.123Z", "invalid_date", None, "2025-02-30T10:00:00Z", "1741918729",
             "14/03/2025 02:18", "2025-13-01T00:00:00Z", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    parts = calendar_parts(parse_event_time("s"))
    rows = df.select("s", parse_event_time("s").alias("t"), *[v.alias(k) for k, v in parts.items()]).collect()
    got = {r["s"]: r for r in rows}
    r = got["2024-06-01 12:34:56"]
    assert (r.transaction_hour, r.transaction_day_of_week, r.transaction_day_of_month,
            r.transaction_month, r.transaction_year) == (12, 5, 1, 6, 2024)
    r = got["2024-06-02T00:00:00Z"]
    assert (r.transaction_hour, r.transaction_day_of_week) == (0, 6)
    r = got["2025-03-14T01:30:00+03:00"]
    assert (r.transaction_hour, r.transaction_day_of_month) == (22, 13)
    for bad in ["invalid_date", None, "2025-02-30T10:00:00Z", "1741918729", "14/03/2025 02:18",
                "2025-13-01T00:00:00Z", ""]:
        assert got[bad]["t"] is None, bad


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [(1, "2025-01-01T00:00:00Z", 0), (2, "junk", 1), (3, "2025-01-01T00:00:00Z", 2),
         (4, None, None), (4, None, None)],
        "TransactionId long, TransactionStartTime string, FraudResult int")
    for c in ["BatchId", "AccountId", "SubscriptionId", "CustomerId", "CountryCode", "ProviderId",
              "ProductId", "PricingStrategy"]:
        df = df.withColumn(c, F.lit(None).cast("long"))
    for c in ["CurrencyCode", "ProductCategory", "ChannelId"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("Amount", F.lit(float("nan"))).withColumn("Value", F.lit(1.0))
    clean, rejected = validated(df)
    assert [r.TransactionId for r in clean.collect()] == [1]
    assert clean.first()["Amount"] is None
    reasons = {r.TransactionId: r.reasons for r in rejected.collect()}
    assert reasons == {2: ["bad_time"], 3: ["bad_target"], 4: ["bad_time", "bad_target"]}


def test_rfm_counts_whole_days(spark):
    df = spark.createDataFrame([
        (1, 1, dt.datetime(2024, 1, 1, 23), 100.0), (2, 1, dt.datetime(2024, 1, 1, 8), -30.0),
        (3, 2, dt.datetime(2024, 1, 2, 1), 5.0), (4, None, dt.datetime(2024, 1, 1, 0), 7.0)],
        "TransactionId long, CustomerId long, _event_ts timestamp, Amount double")
    rows = {r.CustomerId: (r.Recency, r.Frequency, r.Monetary) for r in agg.rfm(df).collect()}
    assert rows == {1: (1, 2, 70.0), 2: (1, 1, 5.0)}


def test_woe_edge_case(spark):
    df = spark.createDataFrame([("a", 0), ("a", 0), ("a", 1), ("b", 0), ("c", 1), (None, 0)],
                               "cat string, FraudResult int")
    t = {r.category: (r.woe, r.fallback_woe) for r in enc.fit_woe(df, ["cat"])[0].collect()}
    assert math.isclose(t["a"][0], 0.0, abs_tol=1e-6)
    assert math.isclose(t["b"][0], 13.122365, rel_tol=1e-6)
    assert math.isclose(t["c"][0], -14.508658, rel_tol=1e-6)
    assert math.isclose(t["a"][1], 0.693147, rel_tol=1e-6)
    table, fallback, _ = enc.fit_woe(df, ["cat"])
    new = spark.createDataFrame([(0, "a"), (1, "zzz"), (2, None)], "id int, cat string")
    vals = {r.id: r.cat for r in enc.woe_encode(new, table, ["cat"], fallback).collect()}
    assert math.isclose(vals[0], 0.0, abs_tol=1e-6)
    assert math.isclose(vals[1], 0.693147, rel_tol=1e-6) and math.isclose(vals[2], 0.693147, rel_tol=1e-6)


def test_woe_rejects_non_binary_target(spark):
    df = spark.createDataFrame([("a", 0), ("b", 2)], "cat string, FraudResult int")
    with pytest.raises(ValueError):
        enc.fit_woe(df, ["cat"])


def test_median_mode_and_scaling(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None),
                                (None, None), (None, None)], "x double, c string")
    med = enc.fit_medians(df, ["x"])["x"]
    assert med == 2.5
    filled = enc.impute_columns(df.limit(5), {"x": med})
    mean, std = enc.fit_moments(filled, ["x"])["x"]
    assert math.isclose(mean, 3.7) and math.isclose(std, 3.218695, rel_tol=1e-6)
    assert enc.fit_modes(df, ["c"]) == {"c": "a"}


def test_exact_quantiles_match_numpy_when_brackets_narrow(spark):
    rng = random.Random(7)
    vals = [rng.lognormvariate(0, 2) for _ in range(4000)] + [5.0] * 500
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(vals)], "v double, g int").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    res = exact_quantiles(df, ["v"], probs, max_bracket=50, accuracy=100)
    np.testing.assert_allclose(res.get("v"), np.quantile(vals, probs), rtol=1e-12)
    grouped = exact_quantiles(df, ["v"], [0.5], ["g"], max_bracket=30, accuracy=50)
    for g in range(3):
        sub = [v for i, v in enumerate(vals) if i % 3 == g]
        assert math.isclose(grouped.get("v", (g,))[0], float(np.median(sub)), rel_tol=1e-12)


def test_moment_merge_equals_direct_aggregate(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(1, 6), rng.uniform(-50, 50), rng.uniform(0, 80)) for i in range(300)]
    rows.append((999, 7, None, None))
    df = spark.createDataFrame(rows, "TransactionId long, AccountId long, Amount double, Value double")
    a, b = df.where("TransactionId < 120"), df.where("TransactionId >= 120")
    merged = agg.publish_moments(agg.merge_moments(agg.account_moments(a), agg.account_moments(b)))
    direct = {r.AccountId: r for r in agg.account_aggregates(df).collect()}
    for r in merged.collect():
        d = direct[r.AccountId]
        for c in d.asDict():
            x, y = r[c], d[c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), c
