"""Training, evaluation, experiment records and model storage for the fraud classifiers.

Models are MLlib pipelines (a ``VectorAssembler`` and a classifier, for forests after a
``Bucketizer``) fitted on a materialised training split, so the iterative solvers never replay the
feature plan.  Stored models carry their input signature and example rows.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.encoders import load_json, save_json
from payrisk.operators.metrics import confusion_counts, metric_columns
from payrisk.schema import TRANSACTION_ID
from payrisk.session import compiled_in_parts, stored

FEATURES_VEC = "_features"
CLASS_WEIGHT = "_class_weight"
ROW_WEIGHT = "_row_weight"
# Default depth limit of a forest's trees; ``forest_estimator(depth=...)`` takes up to 30, MLlib's limit.
FOREST_DEPTH = 8
# Most values of a feature that a forest tells apart.
FOREST_BINS = 32
# Equal training rows beyond so many share weight instead of being drawn one by one.
MOST_COPIES = 100
# Training rows in one task; each takes up to 1,600 bytes there for a forest, and less for a regression.
TASK_ROWS = 250_000
FORESTS_AT_ONCE = 3
# About so many rows give a logistic regression its starting point.
START_ROWS = 250_000


def logistic_estimator(n_train: int, label: str, max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression with C = 1 on unscaled features.

    The objective sum(log-loss) + ||w||^2 / 2 equals n times MLlib's mean log-loss
    plus regParam/2 ||w||^2 with regParam = 1 / n; the intercept is not penalised.
    """
    return LogisticRegression(featuresCol=FEATURES_VEC, labelCol=label, maxIter=max_iter,
                              regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-6)


def forest_estimator(label: str, trees: int = 100, seed: int | None = 42,
                     depth: int = FOREST_DEPTH, weight_col: str | None = CLASS_WEIGHT,
                     leaf_rows: int = 1) -> RandomForestClassifier:
    """Bootstrapped Gini trees trying a square-root share of features per split.

    With ``weight_col`` the rows carry class-balancing weights (see ``with_class_weights``):
    at a fraud rate of a fraction of a percent an unweighted forest never lets a leaf
    reach a 0.5 share of fraud, so it would only ever predict 0.

    Each row remembers its node in every tree, instead of walking all trees from their roots at every level.
    """
    rf = RandomForestClassifier(featuresCol=FEATURES_VEC, labelCol=label, numTrees=trees,
                                featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
                                maxDepth=depth, maxBins=FOREST_BINS, subsamplingRate=1.0, minInstancesPerNode=leaf_rows,
                                cacheNodeIds=True)
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf.setSeed(seed) if seed is not None else rf


def with_class_weights(df: DataFrame, label: str, out: str = None) -> DataFrame:
    """Weight each row by n / (2 n_class), so both classes carry equal total weight."""
    out = out or CLASS_WEIGHT
    row = df.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = int(row["pos"] or 0), int(row["n"] or 0)
    if pos == 0 or pos == n:
        return df.withColumn(out, F.lit(1.0))
    w1, w0 = n / (2.0 * pos), n / (2.0 * (n - pos))
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))


def bin_edges(train: DataFrame, features: list[str], bins: int = FOREST_BINS) -> list[list[float]]:
    """Lower edges of up to ``bins`` bins per feature: its values when they are few, else quantiles.

    Indicators, most of the features, are found by their extremes; only the others need sketches and sets.
    """
    values = {c: F.col(c).cast("double") for c in features}
    ends = train.agg(*[F.array(F.min(v), F.max(v), F.count_if(~v.isin(0.0, 1.0)).cast("double")).alias(c)
                       for c, v in values.items()]).first()
    edges = {c: sorted({v for v in ends[c][:2] if v is not None}) for c in features if ends[c][2] == 0}
    others = [c for c in features if c not in edges]
    sizes = train.agg(*[F.approx_count_distinct(values[c]).alias(c) for c in others]).first() if others else {}
    few = [c for c in others if sizes[c] <= 2 * bins]
    found = train.agg(*[F.sort_array(F.collect_set(values[c])).alias(c) for c in few]).first().asDict() if few else {}
    edges.update({c: found[c] for c in few if len(found[c]) <= bins})
    many = [c for c in features if c not in edges]
    if many:
        cuts = train.select(*[values[c].alias(c) for c in many]).approxQuantile(many, [i / bins for i in range(bins)], 0.001)
        edges.update({c: sorted(set(q)) for c, q in zip(many, cuts)})
    return [edges[c] for c in features]


def gathered(binned: DataFrame, columns: list[str], weight: str) -> DataFrame:
    """The rows with equal values in ``columns`` as at most MOST_COPIES rows that share their whole weight.

    A forest sees nothing but the bins, so it learns from far fewer rows once a table has many
    transactions of a kind.  The rows are spread evenly over the tasks.
    """
    groups = stored(binned.groupBy(*columns).agg(F.sum(weight).alias("_total"), F.least(F.count(F.lit(1)), F.lit(MOST_COPIES))
                                                 .cast("int").alias("_copies")), "forest_rows")
    rows = groups.agg(F.sum("_copies")).first()[0] or 0
    tasks = max(binned.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    return groups.repartition(tasks).select(*columns, (F.col("_total") / F.col("_copies")).alias(weight),
                                            F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("col")


def fit_forests(train: DataFrame, features: list[str], forests: list[RandomForestClassifier]) -> list[PipelineModel]:
    """Bin ``features``, gather equal rows and fit forests with one label and weight; a model bins its input likewise.

    The forests share the gathered rows, and a few are fitted at a time.
    """
    label, bins = forests[0].getLabelCol(), [f"_bin{i}" for i in range(len(features))]
    splits = [[-math.inf, *[e for e in edges[1:] if math.isfinite(e)], math.inf] for edges in bin_edges(train, features)]
    splits = [s if len(s) > 2 else [-math.inf, 0.0, math.inf] for s in splits]
    binning = Bucketizer(inputCols=features, outputCols=bins, splitsArray=splits, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=bins, outputCol=FEATURES_VEC, handleInvalid="keep")
    weight = F.col(forests[0].getWeightCol()) if forests[0].isSet("weightCol") else F.lit(1.0)
    binned = binning.transform(train.withColumn(ROW_WEIGHT, weight)).select(label, ROW_WEIGHT, *bins)
    rows = assembler.transform(gathered(binned, [label, *bins], ROW_WEIGHT))

    def fit(forest: RandomForestClassifier) -> PipelineModel:
        return PipelineModel([binning, assembler, forest.copy().setWeightCol(ROW_WEIGHT).fit(rows)])

    with ThreadPool(min(len(forests), FORESTS_AT_ONCE)) as pool:
        return pool.map(inheritable_thread_target(train.sparkSession)(fit), forests)


def fit_pipeline(train: DataFrame, features: list[str], estimator) -> PipelineModel:
    """Assemble ``features`` (column names of ``train``) into a vector and fit the estimator."""
    if isinstance(estimator, RandomForestClassifier):
        return fit_forests(train, features, [estimator])[0]
    tasks = -(-train.count() // TASK_ROWS)
    if tasks > 1:  # well-compressed files would leave many rows to each task
        train = train.select(estimator.getLabelCol(), *features).repartition(max(tasks, train.sparkSession.sparkContext.defaultParallelism))
    assembler = VectorAssembler(inputCols=features, outputCol=FEATURES_VEC, handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator]).fit(train)


def fit_logistic(train: DataFrame, features: list[str], label: str) -> PipelineModel:
    """The regression of ``logistic_estimator``, found by Newton steps over all rows.

    Gradients alone need about a hundred passes over unscaled features.  These steps need a few, as they
    start from the optimum of some of the rows; where they end depends on all rows only.
    """
    rows, frauds, others = train.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    if not frauds or not others or frauds + others < rows:
        return fit_pipeline(train, features, logistic_estimator(rows, label))
    start = ()
    if rows > 2 * START_ROWS:
        some = stored(train.select(label, *features).sample(START_ROWS / rows, seed=42), "start_rows")
        start = minimize_logistic(some, features, label, tolerance=1e-6)
    weights, intercept = minimize_logistic(train, features, label, *start)
    assembler = VectorAssembler(inputCols=features, outputCol=FEATURES_VEC, handleInvalid="keep")
    return PipelineModel([assembler, logistic_model(train.sparkSession, weights, intercept, logistic_estimator(rows, label))])


def logistic_model(spark: SparkSession, weights, intercept: float, estimator: LogisticRegression):
    """A model with the given coefficients: bounds on both sides leave the estimator no other choice.

    Every feature of the three rows that it is fitted on has a deviation of 1, so nothing is rescaled.
    """
    k, label = len(weights), estimator.getLabelCol()
    w, b = Matrices.dense(1, k, [float(v) for v in weights]), Vectors.dense([float(intercept)])
    rows = spark.createDataFrame([(Vectors.dense([v] * k), y) for v, y in ((-1.0, 0.0), (0.0, 1.0), (1.0, 0.0))], [FEATURES_VEC, label])
    return (estimator.copy().setLowerBoundsOnCoefficients(w).setUpperBoundsOnCoefficients(w)
            .setLowerBoundsOnIntercepts(b).setUpperBoundsOnIntercepts(b).fit(rows))


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Hard class (double) and the class-1 probability for every row."""
    out = model.transform(df)
    return out.select(*keep, F.col("prediction").cast("double").alias("prediction"),
                      vector_to_array("probability")[1].alias("probability"))


def bin_numbers(binning: Bucketizer) -> list[Column]:
    """The bins of a ``Bucketizer`` that keeps invalid values, in built-in functions, which cost far less per row."""
    out = []
    for name, splits in zip(binning.getInputCols(), binning.getSplitsArray()):
        value = F.col(name).cast("double")
        reached = reduce(lambda x, y: x + y, [(value >= F.lit(e)).cast("int") for e in splits[1:-1]])
        out.append(F.when(F.isnan(value), F.lit(len(splits) - 1)).otherwise(reached).cast("smallint"))
    return out


def predict_stored(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``predict`` for many rows, from a stored table.

    A forest sees nothing but the bins, and walking all its trees is the costly part, so rows with equal
    bins are scored once.
    """
    binning, *others = model.stages
    if not isinstance(binning, Bucketizer):
        return predict(model, df, keep)
    with compiled_in_parts(df.sparkSession):
        rows = stored(df.select(*keep, F.array(*bin_numbers(binning)).alias("_bins")), "binned_rows")
    kinds = rows.select("_bins").distinct().repartition(df.sparkSession.sparkContext.defaultParallelism)
    kinds = kinds.select("_bins", *[F.col("_bins")[i].cast("double").alias(b) for i, b in enumerate(binning.getOutputCols())])
    scored = stored(predict(PipelineModel(others), kinds, ["_bins"]), "scored_bins")
    return rows.join(scored, "_bins").select(*keep, "prediction", "probability")


def model_metrics(scored: DataFrame, label: str, model_name: str) -> DataFrame:
    """One row: model, confusion counts and the five holdout metrics."""
    counts = confusion_counts(scored, label, "prediction")
    return counts.select(F.lit(model_name).alias("model"), "tp", "fp", "fn", "tn", *metric_columns())


def coefficients(model: PipelineModel, features: list[str], weights=None):
    """(feature, coefficient) rows and the intercept, from the model or refined ``weights``."""
    lr = model.stages[-1]
    w, b = weights if weights is not None else (lr.coefficients.toArray(), lr.intercept)
    rows = [(f, float(v)) for f, v in zip(features, w)]
    return rows + [("(intercept)", float(b))]


def newton_refine(train: DataFrame, columns: list[str], label: str, model: PipelineModel):
    """The optimum of sum(log-loss) + ||w||^2 / 2, searched from the fitted model's solution."""
    lr = model.stages[-1]
    return minimize_logistic(train, columns, label, lr.coefficients.toArray(), float(lr.intercept))


def minimize_logistic(train: DataFrame, columns: list[str], label: str, start=None, intercept: float = 0.0,
                      tolerance: float = 1e-12, most_steps: int = 100):
    """Coefficients and intercept that minimise sum(log-loss) + ||w||^2 / 2, by Newton steps.

    Each step is one distributed pass: every Arrow batch adds its loss, gradient and Hessian terms
    with NumPy, the partial sums are reduced with a group-by on their position, and only that small
    system reaches the driver.  A step that would raise the loss is halved.  The search ends when a
    further step could lower the loss by no more than ``tolerance`` of it.
    """
    import numpy as np
    import pandas as pd
    k = len(columns)
    data = train.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)],
                        F.col(label).cast("double").alias("y"))

    def sums_at(point):
        def partial(batches):
            for pdf in batches:
                x1 = np.hstack([pdf.iloc[:, :k].to_numpy(dtype=float), np.ones((len(pdf), 1))])
                y, z = pdf["y"].to_numpy(dtype=float), x1 @ point
                p = 0.5 * (1.0 + np.tanh(0.5 * z))
                loss = (np.logaddexp(0.0, z) - y * z).sum()
                h = (x1 * (p * (1.0 - p))[:, None]).T @ x1
                vals = np.concatenate([[loss], x1.T @ (p - y), h.ravel()])
                yield pd.DataFrame({"i": np.arange(len(vals), dtype=np.int32), "s": vals})

        vec = np.zeros(1 + (k + 1) + (k + 1) ** 2)
        for r in data.mapInPandas(partial, "i int, s double").groupBy("i").agg(F.sum("s").alias("s")).collect():
            vec[r["i"]] = r["s"]
        g, h = vec[1:k + 2].copy(), vec[k + 2:].reshape(k + 1, k + 1).copy()
        g[:k] += point[:k]
        h[np.arange(k), np.arange(k)] += 1.0
        return vec[0] + 0.5 * point[:k] @ point[:k], g, h

    at = np.append(np.zeros(k) if start is None else np.asarray(start, dtype=float), intercept)
    loss, g, h = sums_at(at)
    for _ in range(most_steps):
        scale = 1.0 / np.sqrt(np.maximum(np.diag(h), 1e-300))
        step = scale * np.linalg.lstsq(h * scale[:, None] * scale[None, :], g * scale, rcond=None)[0]
        if g @ step <= tolerance * max(loss, 1.0):
            at = at - step  # so close to the optimum that this step needs no check
            break
        there = sums_at(at - step)
        while there[0] > loss * (1 + 1e-14) and np.abs(step).max() > 1e-12:
            step = step / 2
            there = sums_at(at - step)
        if there[0] >= loss:
            break
        at, (loss, g, h) = at - step, there
    return at[:k], at[k]


# ------------------------------------------------------------------ experiment records

METRIC_NAMES = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]


def run_records(metrics: DataFrame, experiment: str, run_id: str | None = None) -> DataFrame:
    """Long rows (experiment, run_id, model, metric, value): a parameter row and five metrics.

    Every model row of ``metrics`` is its own run: the run id is a fresh id followed by
    the model name, so (run_id, metric) stays a key of the experiment table.
    """
    run_id = run_id or uuid.uuid4().hex
    entries = [F.struct(F.lit("model_param").alias("metric"), F.lit(None).cast("double").alias("value"))]
    entries += [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                for m in METRIC_NAMES]
    return metrics.select(F.lit(experiment).alias("experiment"),
                          F.concat(F.lit(run_id + "-"), F.col("model")).alias("run_id"),
                          "model", F.explode(F.array(*entries)).alias("e")).select(
        "experiment", "run_id", "model", "e.metric", "e.value")


def append_runs(records: DataFrame, table: str) -> None:
    """Append run records to the experiment table, partitioned by experiment."""
    records.write.mode("append").partitionBy("experiment").parquet(table)


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("experiment", "run_id", "model", "metric", "value")


# ------------------------------------------------------------------ model storage

def save_model(spark: SparkSession, model: PipelineModel, path: str, features: list[str],
               examples: DataFrame) -> None:
    """Store the pipeline, its signature (feature names in training order) and example rows.

    The pipeline reads feature ``i`` from the column that its first stage names at position ``i``.
    """
    model.write().save(f"{path}/model")
    inputs = model.stages[0].getInputCols()
    save_json(spark, {"inputs": [{"name": f, "column": c, "type": "double"}
                                 for f, c in zip(features, inputs)],
                      "outputs": [{"name": "prediction", "type": "double"}]}, f"{path}/signature")
    examples.write.parquet(f"{path}/examples")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    model = PipelineModel.load(f"{path}/model")
    sig = load_json(spark, f"{path}/signature")
    return model, [i["name"] for i in sig["inputs"]]


def example_rows(train: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """The ``n`` training rows with the smallest TransactionId (a distributed top-k).

    Columns keep the pipeline's input names; the signature maps them to feature names.
    """
    return train.orderBy(TRANSACTION_ID).limit(n).select(TRANSACTION_ID, *columns)
