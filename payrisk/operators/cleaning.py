"""Validation, deduplication, quarantine and upsert of raw transactions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.columns import nan_to_null, parse_event_time
from payrisk.schema import EVENT_TIME, TARGET, TRANSACTION_ID, TRANSACTION_FIELDS
from payrisk.session import path_exists, stored

log = logging.getLogger("payrisk")

EVENT_TS = "_event_ts"
REASONS = "_reasons"
REASON_BAD_TIME = "bad_time"
REASON_BAD_TARGET = "bad_target"


def distinct_transactions(df: DataFrame, key: str = TRANSACTION_ID) -> DataFrame:
    """One row per key.  Rows that repeat a key are identical deliveries, so any copy will do.

    Rows are dealt by key first: text columns make Spark sort the rows it groups, and a task would
    otherwise sort all that it reads from the files.
    """
    return df.repartition(key).dropDuplicates([key])


def clean_amounts(df: DataFrame, cols: tuple[str, ...] = ("Amount", "Value")) -> DataFrame:
    """NaN amounts become null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def with_event_time(df: DataFrame, source: str = EVENT_TIME, out: str = EVENT_TS) -> DataFrame:
    return df.withColumn(out, parse_event_time(source))


def with_clean_event_time(df: DataFrame) -> DataFrame:
    return clean_amounts(with_event_time(distinct_transactions(df)))


def valid_events(df: DataFrame) -> DataFrame:
    """Distinct transactions with a valid event time and clean amounts, parsed time in ``_event_ts``."""
    return with_clean_event_time(df).where(F.col(EVENT_TS).isNotNull())


def stored_valid_events(df: DataFrame) -> DataFrame:
    """``valid_events`` from a stored table, for jobs that read them repeatedly.

    Logs how many distinct transactions the time rule drops, counted in that table.
    """
    events = stored(with_clean_event_time(df), "events")
    log.info("%d transactions dropped for invalid time", events.where(F.col(EVENT_TS).isNull()).count())
    return events.where(F.col(EVENT_TS).isNotNull())


def with_reasons(df: DataFrame, has_target: bool = True) -> DataFrame:
    """Add the array of failed rule codes, in rule order, and the parsed time."""
    df = with_event_time(df)
    checks = [(F.col(EVENT_TS).isNull(), REASON_BAD_TIME)]
    if has_target:
        checks.append((F.col(TARGET).isNull() | ~F.col(TARGET).isin(0, 1), REASON_BAD_TARGET))
    return df.withColumn(REASONS, codes_where(checks))


def codes_where(checks: list[tuple]) -> "F.Column":
    """Array of the codes whose condition holds, in the given order.

    Built from concatenated one-element arrays rather than a lambda filter, so it
    stays inside generated code.
    """
    empty = F.array().cast("array<string>")
    parts = [F.when(cond, F.array(F.lit(code))).otherwise(empty) for cond, code in checks]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def clean_columns(has_target: bool = True) -> list:
    """Projection of the clean table: source columns, time as an instant."""
    out = []
    for name, _ in TRANSACTION_FIELDS:
        if name == TARGET and not has_target:
            continue
        out.append(F.col(EVENT_TS).alias(name) if name == EVENT_TIME else F.col(name))
    return out


def validated(df: DataFrame, has_target: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split distinct raw transactions into (clean rows, rejected rows with reasons)."""
    checked = with_reasons(clean_amounts(distinct_transactions(df)), has_target)
    clean = checked.where(F.size(REASONS) == 0).select(*clean_columns(has_target))
    rejected = checked.where(F.size(REASONS) > 0).select(
        TRANSACTION_ID, F.col(EVENT_TIME).alias("raw_time"), F.col(REASONS).alias("reasons"))
    return clean, rejected


@dataclass
class LoadReport:
    rows_read: int
    rows_kept: int
    rows_rejected: int
    rows_inserted: int


def upsert_by_key(spark: SparkSession, rows: DataFrame, table: str, key: str) -> int:
    """Insert rows whose key is not yet in the Parquet table at ``table``; return rows inserted.

    Rows of one key are identical copies, so an existing key needs no update and a
    rerun over the same or overlapping input inserts nothing.
    """
    if path_exists(spark, table):
        existing = spark.read.parquet(table).select(key)
        rows = rows.join(existing, key, "left_anti")
    rows = rows.persist()
    try:
        inserted = rows.count()
        rows.write.mode("append").parquet(table)
    finally:
        rows.unpersist()
    return inserted


def first_distinct(df: DataFrame, n: int = 5, key: str = TRANSACTION_ID) -> DataFrame:
    """The rows of the ``n`` smallest distinct keys, one each and unchanged; null keys are left out.

    Each pass takes a few smallest keys from every task, so nothing is sorted or shuffled as a whole.
    One that finds only repeats of a key is followed by a pass over the keys above it.
    """
    found: list = []
    while len(found) < n:
        above = df.where(F.col(key) > found[-1]) if found else df.where(F.col(key).isNotNull())
        ids = [r[0] for r in above.select(key).orderBy(key).limit(4 * n).collect()]
        if not ids:
            break
        found += sorted(set(ids))
    return df.where(F.col(key).isin(found[:n])).dropDuplicates([key])


def distinct_with_copies(df: DataFrame, key: str = TRANSACTION_ID) -> DataFrame:
    """One row per key plus ``_copies``, the number of stored rows that carried it."""
    others = [c for c in df.columns if c != key]
    return df.repartition(key).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"),
                                                *[F.first(c).alias(c) for c in others]).select(*df.columns, "_copies")


def load_transactions(spark: SparkSession, raw: DataFrame, table: str, quarantine: str,
                      has_target: bool = True) -> LoadReport:
    """Validate raw rows, upsert valid ones into ``table`` and invalid ones into ``quarantine``.

    Deduplication also counts the stored rows, so the report needs no extra scan.
    """
    checked = with_reasons(clean_amounts(distinct_with_copies(raw)), has_target)
    checked = checked.persist()
    try:
        clean = checked.where(F.size(REASONS) == 0).select(*clean_columns(has_target))
        rejected = checked.where(F.size(REASONS) > 0).select(
            TRANSACTION_ID, F.col(EVENT_TIME).alias("raw_time"), F.col(REASONS).alias("reasons"))
        counts = checked.agg(F.sum("_copies").alias("read"),
                             F.count_if(F.size(REASONS) == 0).alias("kept"),
                             F.count_if(F.size(REASONS) > 0).alias("rejected")).first()
        read, kept, n_rejected = (int(counts[k] or 0) for k in ("read", "kept", "rejected"))
        inserted = upsert_by_key(spark, clean, table, TRANSACTION_ID)
        upsert_by_key(spark, rejected, quarantine, TRANSACTION_ID)
    finally:
        checked.unpersist()
    return LoadReport(read, kept, n_rejected, inserted)
