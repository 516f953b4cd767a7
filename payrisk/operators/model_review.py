"""Reviews of a fitted classifier on its holdout: errors by group, calibration, and what each column contributes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.metrics import confusion_counts
from payrisk.operators.ordering import running_sum_before
from payrisk.schema import TRANSACTION_ID

COUNTS = ["tp", "fp", "fn", "tn"]


def errors_by_group(scored: DataFrame, label: str, prediction: str, columns: list[str]) -> DataFrame:
    """(column, value, tp, fp, fn, tn) for every value of each column, null included, as text.

    One unpivot and one group-by serve all columns.
    """
    long = scored.select(label, prediction, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [label, prediction], columns, "column", "value")
    return confusion_counts(long, label, prediction, ["column", "value"])


def errors_by_attribute(scored: DataFrame, label: str, prediction: str, key: str, entities: DataFrame,
                        attribute: str) -> DataFrame:
    """Like ``errors_by_group`` for an attribute that ``entities`` holds per ``key``.

    Rows are counted per key before the join, so a hot key is one row there.  Repeated entities count
    once; unknown and null keys have a null attribute.
    """
    values = entities.groupBy(key).agg(F.min(attribute).cast("string").alias("value"))
    return (confusion_counts(scored, label, prediction, [key]).join(values, key, "left")
            .groupBy(F.lit(attribute).alias("column"), "value").agg(*[F.sum(c).alias(c) for c in COUNTS]))


def with_rates(counts: DataFrame) -> DataFrame:
    """Group sizes, recall and false positive rate beside the counts; a rate over nothing is null."""
    tp, fp, fn, tn = (F.col(c) for c in COUNTS)
    return counts.select("column", "value", (tp + fp + fn + tn).alias("transactions"), (tp + fn).alias("frauds"), *COUNTS,
                         F.try_divide(tp, tp + fn).alias("recall"), F.try_divide(fp, fp + tn).alias("false_positive_rate"))


def fit_calibration(scored: DataFrame, label: str, score: str) -> IsotonicRegressionModel:
    """The never-falling function of the score with the least squared error against the label.

    Rows are grouped to distinct scores first, so equal scores enter as one weighted point.  For other
    scores the model runs straight between its neighbours and stays constant beyond the ends.
    """
    points = scored.groupBy(F.col(score).alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="probability").fit(points)


def shuffled_variants(rows: DataFrame, label: str, columns: list[str], shuffles: int, seed: int = 42,
                      key: str = TRANSACTION_ID) -> DataFrame:
    """Every row as it is (variant 0), and once for each shuffle and column with only that column exchanged.

    Column ``i`` in shuffle ``s`` (both from 0) is variant ``1 + s * len(columns) + i``.  A shuffle ranks
    all rows in a random order of its own; a row takes its value from the row that has the same rank
    there as it has in the first order.  So each value occurs as often as before.  ``rows`` should be
    stored; ``key`` is unique.
    """
    n = rows.count()
    values = F.struct(*columns)
    orders = rows.select(key, label, values.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(shuffles))).alias("shuffle"))
    orders = orders.select(label, "own", "shuffle", F.lit(1).cast("long").alias("one"),
                           F.struct("shuffle", F.xxhash64(F.lit(seed), "shuffle", key).alias("random"), key).alias("at"))
    ranked = running_sum_before(orders, "at", "one", "place").withColumn("rank", F.col("place") - F.col("shuffle") * n)
    givers = ranked.where("shuffle > 0").groupBy("rank").agg(*[
        F.max(F.when(F.col("shuffle") == s + 1, F.col("own"))).alias(f"given{s}") for s in range(shuffles)])
    takers = ranked.where("shuffle = 0").select("rank", label, "own").join(givers, "rank")
    variants = [F.struct(F.lit(0).alias("variant"), *[F.col(f"own.{c}") for c in columns])]
    for s in range(shuffles):
        for i, changed in enumerate(columns):
            variants.append(F.struct(F.lit(1 + s * len(columns) + i).alias("variant"), *[
                F.col(f"given{s}.{c}" if c == changed else f"own.{c}") for c in columns]))
    return takers.select(label, F.explode(F.array(*variants)).alias("v")).select(label, "v.*")


def importances(areas: dict[int, float | None], columns: list[str], shuffles: int) -> list[tuple]:
    """(column, auc, shuffled_auc, importance) from the area under the curve of each variant."""
    auc = areas.get(0)
    if auc is None:
        return [(c, None, None, None) for c in columns]
    out = []
    for i, column in enumerate(columns):
        losses = [auc - areas[1 + s * len(columns) + i] for s in range(shuffles)]
        loss = sum(losses) / shuffles
        out.append((column, auc, auc - loss, loss))
    return out
