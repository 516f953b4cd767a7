"""Training laws on small built data: optimum of the logistic objective, split, stored models."""

import math
import random
import tempfile

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import holdout_flag
from payrisk.operators import training as tr


def _data(spark, n=600, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.gauss(0, 1), rng.uniform(0, 50)
        y = 1 if rng.random() < 1 / (1 + math.exp(-(1.5 * a - 0.05 * b))) else 0
        rows.append((i, y, a, b))
    return spark.createDataFrame(rows, "TransactionId long, FraudResult int, f0 double, f1 double")


def test_logistic_refinement_reaches_zero_gradient(spark):
    df = _data(spark).cache()
    cols = ["f0", "f1"]
    model = tr.fit_pipeline(df, cols, tr.logistic_estimator(df.count(), "FraudResult"))
    w, b = tr.newton_refine(df, cols, "FraudResult", model)
    pdf = df.toPandas()
    x, y = pdf[cols].to_numpy(), pdf["FraudResult"].to_numpy()
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad = np.concatenate([x.T @ (p - y) + w, [np.sum(p - y)]])
    assert np.abs(grad).max() < 1e-6


def test_holdout_split_is_disjoint_complete_and_order_free(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "TransactionId")
    a = {r.TransactionId for r in df.where(holdout_flag("TransactionId")).collect()}
    b = {r.TransactionId for r in df.repartition(7).where(holdout_flag("TransactionId")).collect()}
    assert a == b and 800 < len(a) < 1200


def test_stored_model_scores_identically(spark):
    df = _data(spark, 300).cache()
    cols = ["f0", "f1"]
    model = tr.fit_pipeline(tr.with_class_weights(df, "FraudResult"), cols,
                            tr.forest_estimator("FraudResult", trees=10))
    path = tempfile.mkdtemp(prefix="run-model-")
    tr.save_model(spark, model, path, ["first", "second"], tr.example_rows(df, cols))
    loaded, names = tr.load_model(spark, path)
    assert names == ["first", "second"]
    a = tr.predict(model, df, ["TransactionId"]).orderBy("TransactionId").collect()
    b = tr.predict(loaded, df, ["TransactionId"]).orderBy("TransactionId").collect()
    assert a == b
    assert spark.read.parquet(f"{path}/examples").count() == 5


def test_equal_rows_of_a_forest_share_their_whole_weight(spark):
    columns = ["FraudResult", "_bin0"]
    rows = spark.range(5003).select(F.when(F.col("id") < 3, 1).otherwise(0).alias("FraudResult"),
                                    F.lit(2.0).alias("_bin0"), F.lit(0.5).alias("w"))
    out = tr.gathered(rows, columns, "w")
    sums = {r[0]: (r[1], r[2]) for r in out.groupBy("FraudResult").agg(F.count("w"), F.sum("w")).collect()}
    assert sums[1] == (3, 1.5)
    assert sums[0][0] == tr.MOST_COPIES and math.isclose(sums[0][1], 2500.0)


def test_bins_keep_rare_values_of_a_column_with_few(spark):
    df = spark.range(5000).select(F.when(F.col("id") == 7, 1.0).otherwise(0.0).alias("rare"), F.col("id").cast("double").alias("many"))
    rare, many = tr.bin_edges(df, ["rare", "many"])
    assert rare == [0.0, 1.0]
    assert 30 <= len(many) <= tr.FOREST_BINS and many == sorted(many)


def test_indicators_get_their_bins_without_a_sketch(spark, monkeypatch):
    sketched, sketch = [], F.approx_count_distinct
    monkeypatch.setattr(tr.F, "approx_count_distinct", lambda c: sketched.append(c) or sketch(c))
    df = spark.range(50).select((F.col("id") % 2).alias("both"), F.lit(1).alias("one"), F.lit(None).cast("double").alias("none"),
                                (F.col("id") % 3).alias("three"))
    assert tr.bin_edges(df, df.columns) == [[0.0, 1.0], [1.0], [], [0.0, 1.0, 2.0]]
    assert len(sketched) == 1


def test_a_forest_reads_an_even_share_of_rows_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(tr, "TASK_ROWS", 100)
    rows = spark.range(3000).coalesce(1).select(F.lit(0).alias("FraudResult"), F.col("id").alias("_bin0"), F.lit(1.0).alias("w"))
    sizes = [len(part) for part in tr.gathered(rows, ["FraudResult", "_bin0"], "w").rdd.glom().collect()]
    assert len(sizes) == 30 and max(sizes) <= 200


def test_rows_of_a_forest_remember_their_nodes(spark):
    forest = tr.forest_estimator("FraudResult", trees=5, weight_col=None)
    assert forest.getCacheNodeIds()
    rows = _data(spark, 400).cache()
    by_walking = tr.fit_pipeline(rows, ["f0", "f1"], forest.copy().setCacheNodeIds(False))
    remembered = tr.fit_pipeline(rows, ["f0", "f1"], forest)
    assert by_walking.stages[-1].toDebugString.split("\n")[1:] == remembered.stages[-1].toDebugString.split("\n")[1:]


def test_logistic_fit_reaches_the_optimum_of_all_rows_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(tr, "START_ROWS", 200)
    df = _data(spark, 3000).cache()
    passes, run = [], DataFrame.mapInPandas
    monkeypatch.setattr(DataFrame, "mapInPandas", lambda d, *a, **k: passes.append(d.count()) or run(d, *a, **k))
    model = tr.fit_logistic(df, ["f0", "f1"], "FraudResult")
    assert sum(n == 3000 for n in passes) <= 6
    lr, pdf = model.stages[-1], df.toPandas()
    x, y, w = pdf[["f0", "f1"]].to_numpy(), pdf["FraudResult"].to_numpy(), lr.coefficients.toArray()
    p = 1 / (1 + np.exp(-(x @ w + lr.intercept)))
    assert np.abs(np.append(x.T @ (p - y) + w, np.sum(p - y))).max() < 1e-5
    scored = {r.TransactionId: r.probability for r in tr.predict(model, df, ["TransactionId"]).collect()}
    assert np.allclose([scored[i] for i in pdf["TransactionId"]], p)


def test_logistic_fit_of_one_class_predicts_it(spark):
    df = _data(spark, 50).withColumn("FraudResult", F.lit(0))
    model = tr.fit_logistic(df, ["f0", "f1"], "FraudResult")
    assert {r.prediction for r in tr.predict(model, df, []).collect()} == {0.0}


def test_a_forest_scores_rows_with_equal_bins_once(spark, monkeypatch):
    df = _data(spark, 300).withColumns({"f0": F.round("f0"), "f1": F.round(F.col("f1") / 25)}).cache()
    model = tr.fit_pipeline(df, ["f0", "f1"], tr.forest_estimator("FraudResult", trees=10, weight_col=None))
    expected = sorted(tr.predict(model, df, ["TransactionId"]).collect())
    scored, predict = [], tr.predict
    monkeypatch.setattr(tr, "predict", lambda m, d, keep: scored.append(d.count()) or predict(m, d, keep))
    assert sorted(tr.predict_stored(model, df, ["TransactionId"]).collect()) == expected
    assert scored == [df.select("f0", "f1").distinct().count()]
