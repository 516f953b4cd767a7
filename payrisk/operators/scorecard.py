"""A fraud scorecard: every feature in bins, a weight of evidence per bin, one coefficient per feature.

The scorecard is stored as a table of bins and a few numbers, and applied to new rows by lookups, with
each feature's contribution to the log-odds as the reason for the score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.binning import fit_edges, with_bins
from payrisk.operators.encoders import WOE_EPSILON, category_counts, load_json, save_json
from payrisk.operators.training import minimize_logistic
from payrisk.schema import TARGET, TRANSACTION_ID
from payrisk.session import stored


@dataclass
class Scorecard:
    """``bins`` holds feature, bin, upper, good_count, bad_count and woe."""
    edges: dict
    categories: list
    coefficients: dict
    intercept: float
    unseen_woe: float
    bins: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, {k: v for k, v in vars(self).items() if k != "bins"}, f"{path}/statistics")
        self.bins.write.parquet(f"{path}/bins")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        return cls(**load_json(spark, f"{path}/statistics"), bins=spark.read.parquet(f"{path}/bins"))

    def features(self) -> list[str]:
        return [*self.edges, *self.categories]

    def table(self) -> DataFrame:
        """One row per feature and bin, with its contribution to the log-odds of fraud."""
        coefficient = F.element_at(F.create_map(*[F.lit(x) for c in self.coefficients.items() for x in c]), F.col("feature"))
        return self.bins.select("*", coefficient.alias("coefficient"), (coefficient * F.col("woe")).alias("contribution"),
                                F.lit(self.intercept).alias("intercept"))

    def explain(self, rows: DataFrame, key: str = TRANSACTION_ID) -> DataFrame:
        """(key, feature, contribution, reason_rank, risk_probability), strongest reason first.

        A row's reasons are ranked inside the row, so nothing is shuffled unless a feature has too many
        categories to broadcast.  Bins that the scorecard lacks weigh as much as all history.
        """
        weighed = attach_woe(with_bins(rows, self.edges, self.categories, [key]), self.bins, self.features(), self.unseen_woe)
        parts = [F.lit(self.coefficients[f]) * F.col(f) for f in self.features()]
        odds = sum(parts, F.lit(self.intercept))
        reasons = F.sort_array(F.array(*[F.struct((-c).alias("order"), F.lit(f).alias("feature"), c.alias("contribution"))
                                         for f, c in zip(self.features(), parts)]))
        return (weighed.select(key, (1 / (1 + F.exp(-odds))).alias("risk_probability"), F.posexplode(reasons).alias("place", "r"))
                .select(key, "r.feature", "r.contribution", (F.col("place") + 1).alias("reason_rank"), "risk_probability"))


def attach_woe(binned: DataFrame, bins: DataFrame, features: list[str], unseen: float) -> DataFrame:
    """Replace each feature's bin by its weight of evidence; null is a bin like any other."""
    for f in features:
        lookup = bins.where(F.col("feature") == f).select(F.col("bin").alias("_bin"), F.col("woe").alias("_woe"))
        binned = (binned.join(lookup, F.col(f).eqNullSafe(F.col("_bin")), "left")
                  .withColumn(f, F.coalesce("_woe", F.lit(unseen))).drop("_bin", "_woe"))
    return binned


def fit_scorecard(rows: DataFrame, numeric: list[str], categories: list[str], target: str = TARGET) -> Scorecard:
    """Fit bins, weights of evidence and coefficients; ``rows`` is read repeatedly and should be stored.

    The regression minimises the log loss summed over rows plus half the squared coefficients.
    """
    edges = fit_edges(rows, numeric)
    features = [*numeric, *categories]
    binned = stored(with_bins(rows, edges, categories, [target]), "binned")
    totals = binned.agg(F.count_if(F.col(target) == 0).alias("good"), F.count_if(F.col(target) == 1).alias("bad")).first()
    good, bad = totals["good"] + WOE_EPSILON, totals["bad"] + WOE_EPSILON
    uppers = [F.struct(F.lit(f).alias("f"), F.lit(str(i + 1)).alias("b")) for f in numeric for i in range(len(edges[f]))]
    values = [F.lit(float(e)) for f in numeric for e in edges[f]]
    upper = (F.element_at(F.map_from_arrays(F.array(*uppers), F.array(*values)), F.struct(F.col("feature").alias("f"), F.col("category").alias("b")))
             if values else F.lit(None).cast("double"))
    bins = stored(category_counts(binned, features, target).select(
        "feature", F.col("category").alias("bin"), F.when(F.col("category").isNotNull(), upper).alias("upper"),
        "good_count", "bad_count",
        F.log(((F.col("good_count") + WOE_EPSILON) / good) / ((F.col("bad_count") + WOE_EPSILON) / bad)).alias("woe")), "woe_bins")
    unseen = binned.sparkSession.range(1).select(F.log(F.lit(good / bad))).first()[0]
    train = stored(attach_woe(binned, bins, features, unseen), "woe_rows")
    weights, intercept = minimize_logistic(train, features, target)
    return Scorecard(edges, categories, dict(zip(features, map(float, weights))), float(intercept), unseen, bins)
