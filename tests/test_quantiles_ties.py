"""Exact quantiles end and stay exact where two frequent values meet at the wanted rank."""

from pyspark.sql import functions as F

from payrisk.operators.quantiles import exact_quantiles


def test_median_between_two_frequent_values(spark):
    halves = spark.range(400_000).select((F.col("id") % 2).cast("double").alias("x"))
    assert exact_quantiles(halves, ["x"], [0.5], max_bracket=1000).values[("x", ())] == [0.5]


def test_quartiles_with_small_brackets(spark):
    values = spark.range(50_001).select((F.col("id") * 7919 % 50_001).cast("double").alias("x"))
    assert exact_quantiles(values, ["x"], [0.25, 0.5, 0.75], max_bracket=100).values[("x", ())] == [12500.0, 25000.0, 37500.0]
