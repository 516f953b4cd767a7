"""A stored per-account aggregate table that new transactions merge into incrementally.

The store keeps mergeable moments (count, sum, sum of squared deviations) per
account in numbered versions, each with a ledger of the transaction ids it merged.
An upsert merges only transactions missing from the committed ledgers, writes its
ledger and then its state into a fresh attempt folder; readers use the newest
committed state.  Merging the same rows twice therefore changes nothing, and an
interrupted upsert leaves an uncommitted attempt that is simply ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators.aggregates import account_moments, merge_moments, publish_moments
from payrisk.operators.cleaning import clean_amounts, distinct_transactions
from payrisk.schema import ACCOUNT_ID, TRANSACTION_ID
from payrisk.session import path_exists


class AccountStore:
    """Versions live in ``<path>/versions/v=<n>-<attempt>/{ledger,state}``.

    A version counts once its state is committed (``_SUCCESS``); attempts that stopped
    earlier are ignored and never removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _committed(self) -> list[tuple[int, str]]:
        root = f"{self.path}/versions"
        if not path_exists(self.spark, root):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(root)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, str] = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if not name.startswith("v="):
                continue
            version = int(name[2:].split("-", 1)[0])
            done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "state/_SUCCESS")
            if fs.exists(done) and (version not in found or name < found[version].rsplit("/", 1)[-1]):
                found[version] = f"{root}/{name}"
        return sorted(found.items())

    def version(self) -> int | None:
        c = self._committed()
        return c[-1][0] if c else None

    def state(self) -> DataFrame:
        return self.spark.read.parquet(f"{self._committed()[-1][1]}/state")

    def table(self) -> DataFrame:
        """The published account_aggregates columns."""
        return publish_moments(self.state())

    def upsert(self, rows: DataFrame) -> int:
        """Merge transactions not merged before; returns the new version (unchanged if none)."""
        committed = self._committed()
        current = committed[-1][0] if committed else None
        fresh = clean_amounts(distinct_transactions(rows)).select(TRANSACTION_ID, ACCOUNT_ID, "Amount", "Value")
        if committed:
            ledger = self.spark.read.parquet(*[f"{d}/ledger" for _, d in committed])
            fresh = fresh.join(ledger.select(TRANSACTION_ID), TRANSACTION_ID, "left_anti")
        fresh = fresh.persist()
        try:
            if current is not None and fresh.limit(1).count() == 0:
                return current
            nxt = 0 if current is None else current + 1
            folder = f"{self.path}/versions/v={nxt}-{uuid.uuid4().hex[:12]}"
            fresh.select(TRANSACTION_ID).write.parquet(f"{folder}/ledger")
            delta = account_moments(fresh)
            merged = delta if current is None else merge_moments(self.state(), delta)
            merged.write.parquet(f"{folder}/state")
            return nxt
        finally:
            fresh.unpersist()
