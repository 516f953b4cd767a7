"""The model-ready feature table: calendar parts, account aggregates, imputation, scaling,
currency one-hot and category weight of evidence.

``model_ready_base`` builds the raw feature columns; ``fit_preprocessor`` fits every
statistic; ``Preprocessor.transform`` applies them as a projection and two lookups, so
new rows are scored with the statistics of history and no refit.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import calendar_parts
from payrisk.operators.aggregates import (account_features, aggregate_names,
                                          attach_account_aggregates)
from payrisk.operators.cleaning import EVENT_TS, stored_valid_events
from payrisk.operators.encoders import (category_counts, distinct_names, fit_medians, fit_moments, fit_woe,
                                        impute_columns, levels_of, load_json, modes_of, one_hot_columns,
                                        save_json, scale_expr, woe_encode)
from payrisk.schema import (ACCOUNT_ID, CUSTOMER_ID, EVENT_TIME, MODEL_NUMERIC_FEATURES, NUMERIC_COLUMNS,
                            ONE_HOT_COLUMNS, TARGET, TRANSACTION_ID, WOE_COLUMNS)
from payrisk.session import stored

# The raw columns that features, labels and lookups are made from.
MODEL_INPUTS = [TRANSACTION_ID, TARGET, ACCOUNT_ID, CUSTOMER_ID, EVENT_TIME, *NUMERIC_COLUMNS,
                "CurrencyCode", "ProductCategory", "ChannelId"]


def with_calendar(df: DataFrame, ts: str = EVENT_TS) -> DataFrame:
    return df.withColumns(calendar_parts(F.col(ts)))


def model_ready_base(raw: DataFrame, aggregates: DataFrame | None = None) -> DataFrame:
    """Distinct transactions with a valid time, calendar parts and account aggregates.

    Without ``aggregates`` the account aggregates are computed over these same rows;
    with a stored table they are looked up in it, and unknown accounts get nulls.
    """
    raw = raw.select(*[c for c in MODEL_INPUTS if c in raw.columns])
    kept = with_calendar(stored_valid_events(raw))
    if aggregates is None:
        return account_features(kept, ACCOUNT_ID)
    return attach_account_aggregates(kept, aggregates, ACCOUNT_ID)


@dataclass
class Preprocessor:
    """Fitted statistics of the column-wise preprocessor."""
    numeric: list = field(default_factory=list)
    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    one_hot: list = field(default_factory=list)
    levels: dict = field(default_factory=dict)
    woe_columns: list = field(default_factory=list)
    modes: dict = field(default_factory=dict)
    fallback_woe: float = 0.0
    woe: DataFrame | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the statistics as JSON, and the weights of evidence as a table beside them."""
        save_json(spark, {f.name: getattr(self, f.name) for f in fields(self) if f.name != "woe"},
                  f"{path}/statistics")
        if self.woe is not None:
            self.woe.write.parquet(f"{path}/woe")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        fitted = cls(**load_json(spark, f"{path}/statistics"))
        if fitted.woe_columns:
            fitted.woe = spark.read.parquet(f"{path}/woe")
        return fitted

    def numeric_kept(self) -> list[str]:
        return [c for c in self.numeric if self.medians.get(c) is not None]

    def feature_names(self) -> list[str]:
        """Every output feature in order, levels as written."""
        return (self.numeric_kept() + [f"{c}_{lv}" for c in self.one_hot for lv in self.levels[c]]
                + self.woe_columns)

    def column_names(self) -> list[str]:
        """Column of each feature; one that differs from an earlier one only by case gets a suffix."""
        return distinct_names(self.feature_names())

    def indicator_columns(self) -> list[str]:
        start = len(self.numeric_kept())
        return self.column_names()[start:start + sum(len(self.levels[c]) for c in self.one_hot)]

    def transform(self, df: DataFrame, passthrough: list[str] | None = None) -> DataFrame:
        """Apply the fit: scaled numerics, one-hot indicators, then WoE columns."""
        passthrough = passthrough if passthrough is not None else [TRANSACTION_ID, TARGET]
        passthrough = [c for c in passthrough if c in df.columns]
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])).alias(c)
                  for c in self.numeric_kept()]
        filled += [F.coalesce(F.col(c), F.lit(self.modes.get(c))).alias(c)
                   for c in self.one_hot + self.woe_columns]
        rows = df.select(*passthrough, *filled)
        if self.woe_columns:
            rows = woe_encode(rows, self.woe, self.woe_columns, self.fallback_woe)
        features = [scale_expr(c, self.means[c], self.stds[c]) for c in self.numeric_kept()]
        for c in self.one_hot:
            features += one_hot_columns(c, self.levels[c])
        features += [F.col(c) for c in self.woe_columns]
        return rows.select(*passthrough, *[f.alias(n) for f, n in zip(features, self.column_names())])


def fit_preprocessor(base: DataFrame, numeric: list[str] | None = None,
                     one_hot: list[str] | None = None, woe: list[str] | None = None,
                     target: str = TARGET, scale_aggregates: bool = True,
                     unseen_value: float | None = None) -> Preprocessor:
    """Fit medians, post-imputation moments, modes, one-hot levels and mode-filled WoE.

    ``base`` is read several times and should be stored.  Without ``scale_aggregates`` the account
    aggregates are filled but keep their unit.  ``unseen_value`` replaces the overall log-odds as
    the weight of categories that history lacks.
    """
    numeric = [c for c in (numeric or MODEL_NUMERIC_FEATURES) if c in base.columns]
    one_hot = [c for c in (one_hot or ONE_HOT_COLUMNS) if c in base.columns]
    woe = [c for c in (woe or WOE_COLUMNS) if c in base.columns]
    medians = fit_medians(base, numeric)
    imputed = impute_columns(base.select(*numeric), {c: medians[c] for c in numeric})
    kept = [c for c in numeric if medians[c] is not None]
    moments = fit_moments(imputed, kept) if kept else {}
    if not scale_aggregates:
        moments.update({c: (0.0, 1.0) for c in kept if c in aggregate_names()})
    table, fallback, modes, levels = None, 0.0, {}, {}
    if woe or one_hot:  # one grouping serves weights, modes and levels
        counts = stored(category_counts(base, list(dict.fromkeys(woe + one_hot)), target if woe else None), "category_counts")
        if woe:
            table, fallback, modes = fit_woe(base, woe, target, mode_fill=True, counts=counts)
        if one_hot:
            modes.update(modes_of(counts, one_hot))
            levels = levels_of(counts, one_hot)
    return Preprocessor(
        numeric=numeric, medians=medians,
        means={c: moments[c][0] for c in kept}, stds={c: moments[c][1] for c in kept},
        one_hot=one_hot, levels=levels,
        woe_columns=woe, modes=modes, woe=table,
        fallback_woe=fallback if unseen_value is None else unseen_value)
