"""Per-account aggregates, their merge back onto transactions, and per-customer RFM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import whole_days_between
from payrisk.operators.cleaning import EVENT_TS
from payrisk.schema import ACCOUNT_ID, CUSTOMER_ID, TRANSACTION_ID
from payrisk.session import stored


def aggregate_names(key: str = ACCOUNT_ID, cols: tuple[str, ...] = ("Amount", "Value")) -> list[str]:
    suffix = key.lower()
    names = [f"{c}_{f}_{suffix}" for c in cols for f in ("sum", "mean", "std")]
    return names + [f"transaction_count_{suffix}"]


def require_columns(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def account_aggregates(df: DataFrame, key: str = ACCOUNT_ID,
                       cols: tuple[str, ...] = ("Amount", "Value"),
                       fill_std: bool = True) -> DataFrame:
    """Per non-null key: sum (0 over none), mean and sample std of each column, count of the first.

    ``fill_std`` turns the std of fewer than two values into 0.  The group-by runs a
    map-side partial aggregation, so a hot key costs one row per task in the shuffle.
    """
    require_columns(df, [key])
    cols = tuple(c for c in cols if c in df.columns)
    suffix = key.lower()
    exprs = []
    for c in cols:
        exprs.append(F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(f"{c}_sum_{suffix}"))
        exprs.append(F.avg(c).cast("double").alias(f"{c}_mean_{suffix}"))
        std = F.stddev_samp(c).cast("double")
        exprs.append((F.coalesce(std, F.lit(0.0)) if fill_std else std).alias(f"{c}_std_{suffix}"))
    if cols:
        exprs.append(F.count(cols[0]).alias(f"transaction_count_{suffix}"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*exprs)


def attach_account_aggregates(df: DataFrame, aggregates: DataFrame,
                              key: str = ACCOUNT_ID) -> DataFrame:
    """Left join of the aggregates onto every row; null or unknown keys get nulls.

    ``aggregates`` should be a stored table: then the join sits directly on two shuffles, and
    adaptive execution can split a hot account, or broadcast a small table.
    """
    return df.join(aggregates, key, "left")


def account_features(df: DataFrame, key: str = ACCOUNT_ID,
                     cols: tuple[str, ...] = ("Amount", "Value"),
                     fill_std: bool = True) -> DataFrame:
    """Each row with the whole-history aggregates of its account (later rows included).

    The rows are read twice, so ``df`` should read a stored table.
    """
    require_columns(df, [key])
    cols = tuple(c for c in cols if c in df.columns)
    if not cols:
        return df
    aggregates = stored(account_aggregates(df, key, cols, fill_std), "account_totals")
    return attach_account_aggregates(df, aggregates, key)


def snapshot_instant(df: DataFrame, ts: str = EVENT_TS) -> int | None:
    """Latest event time plus 24 hours, over every row (null customers included), in epoch
    microseconds, so no time-zone conversion happens on the way through the driver."""
    return df.agg(F.unix_micros(F.max(ts) + F.expr("INTERVAL 24 HOURS")).alias("snapshot")).first()["snapshot"]


def customer_totals(df: DataFrame, ts: str = EVENT_TS, customer: str = CUSTOMER_ID,
                    txn_id: str = TRANSACTION_ID, amount: str = "Amount") -> DataFrame:
    """Latest time (``_last``), Frequency and Monetary of each customer, the null customer included."""
    return df.groupBy(customer).agg(
        F.max(ts).alias("_last"), F.count(txn_id).alias("Frequency"),
        F.coalesce(F.sum(amount), F.lit(0.0)).cast("double").alias("Monetary"))


def merge_totals(a: DataFrame, b: DataFrame, customer: str = CUSTOMER_ID) -> DataFrame:
    """``customer_totals`` of the transactions behind both tables, which must not share any."""
    return a.unionByName(b).groupBy(customer).agg(
        F.max("_last").alias("_last"), F.sum("Frequency").alias("Frequency"), F.sum("Monetary").alias("Monetary"))


def rfm(df: DataFrame, ts: str = EVENT_TS, customer: str = CUSTOMER_ID,
        txn_id: str = TRANSACTION_ID, amount: str = "Amount", snapshot=None) -> DataFrame:
    """Recency (whole days to the snapshot), Frequency (transactions) and Monetary (signed sum).

    ``df`` holds distinct transactions with a valid, parsed event time in ``ts``.  The snapshot
    comes from the customers' latest times, the null customer's included, so ``df`` is read once.
    """
    totals = customer_totals(df, ts, customer, txn_id, amount)
    return rfm_of_totals(totals if snapshot is not None else stored(totals, "customer_totals"), customer, snapshot)


def rfm_of_totals(totals: DataFrame, customer: str = CUSTOMER_ID, snapshot=None) -> DataFrame:
    """RFM from ``customer_totals``, which should be a stored table unless ``snapshot`` is given."""
    if snapshot is None:
        snapshot = snapshot_instant(totals, "_last")
    snap = F.timestamp_micros(F.lit(snapshot))
    return (totals.where(F.col(customer).isNotNull())
            .select(customer, whole_days_between(F.col("_last"), snap).alias("Recency"),
                    "Frequency", "Monetary"))


def distinct_values(df: DataFrame, col: str = CUSTOMER_ID) -> DataFrame:
    """Every distinct value of a column, a null included."""
    return df.select(col).distinct()


def account_moments(df: DataFrame, key: str = ACCOUNT_ID,
                    cols: tuple[str, ...] = ("Amount", "Value")) -> DataFrame:
    """Mergeable per-account state: count, sum and sum of squared deviations of each column."""
    exprs = []
    for c in cols:
        exprs += [F.count(c).cast("double").alias(f"{c}_n"),
                  F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(f"{c}_s"),
                  F.coalesce(F.var_pop(c) * F.count(c), F.lit(0.0)).cast("double").alias(f"{c}_m2")]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*exprs)


def merge_moments(a: DataFrame, b: DataFrame, key: str = ACCOUNT_ID,
                  cols: tuple[str, ...] = ("Amount", "Value")) -> DataFrame:
    """Combine two moment states exactly (Chan et al.'s parallel variance update)."""
    a, b = a.alias("a"), b.alias("b")
    out = [F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key)]
    for c in cols:
        na, nb = (F.coalesce(F.col(f"{x}.{c}_n"), F.lit(0.0)) for x in "ab")
        sa, sb = (F.coalesce(F.col(f"{x}.{c}_s"), F.lit(0.0)) for x in "ab")
        ma, mb = (F.coalesce(F.col(f"{x}.{c}_m2"), F.lit(0.0)) for x in "ab")
        n = na + nb
        delta = F.coalesce(F.try_divide(sb, F.when(nb > 0, nb)) - F.try_divide(sa, F.when(na > 0, na)),
                           F.lit(0.0))
        m2 = ma + mb + F.coalesce(delta * delta * na * nb / F.when(n > 0, n), F.lit(0.0))
        out += [n.alias(f"{c}_n"), (sa + sb).alias(f"{c}_s"), m2.alias(f"{c}_m2")]
    return a.join(b, F.col(f"a.{key}") == F.col(f"b.{key}"), "full_outer").select(*out)


def publish_moments(state: DataFrame, key: str = ACCOUNT_ID,
                    cols: tuple[str, ...] = ("Amount", "Value")) -> DataFrame:
    """The account_aggregates columns from a moment state."""
    suffix = key.lower()
    out = [F.col(key)]
    for c in cols:
        n = F.col(f"{c}_n")
        out += [F.col(f"{c}_s").alias(f"{c}_sum_{suffix}"),
                F.try_divide(F.col(f"{c}_s"), F.when(n > 0, n)).alias(f"{c}_mean_{suffix}"),
                F.when(n >= 2, F.sqrt(F.greatest(F.col(f"{c}_m2"), F.lit(0.0)) / (n - 1)))
                .otherwise(F.lit(0.0)).alias(f"{c}_std_{suffix}")]
    out.append(F.col(f"{cols[0]}_n").cast("long").alias(f"transaction_count_{suffix}"))
    return state.select(*out)
