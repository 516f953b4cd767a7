"""Reruns change nothing: the clean-table upsert and the incremental account store."""

import tempfile

from payrisk.operators.accounts_store import AccountStore
from payrisk.operators.aggregates import account_aggregates
from payrisk.operators.cleaning import clean_amounts, distinct_transactions, load_transactions
from tests.builders import raw_frame, raw_rows


def test_load_rerun_and_partial_rerun_add_nothing(spark):
    base = tempfile.mkdtemp(prefix="run-load-")
    rows = raw_rows(70)
    first = load_transactions(spark, raw_frame(spark, rows), f"{base}/clean", f"{base}/quarantine")
    before = sorted(tuple(r) for r in spark.read.parquet(f"{base}/clean").collect())
    again = load_transactions(spark, raw_frame(spark, rows[10:40]), f"{base}/clean", f"{base}/quarantine")
    after = sorted(tuple(r) for r in spark.read.parquet(f"{base}/clean").collect())
    assert again.rows_inserted == 0 and before == after
    assert first.rows_kept + first.rows_rejected == len({r[0] for r in rows})
    assert first.rows_read == len(rows)


def test_account_store_merges_once(spark):
    store = AccountStore(spark, tempfile.mkdtemp(prefix="run-store-") + "/accounts")
    history, new = raw_rows(50, seed=1), raw_rows(30, seed=2, start_id=1000)
    store.upsert(raw_frame(spark, history))
    v1 = store.upsert(raw_frame(spark, new + new[:5]))
    v2 = store.upsert(raw_frame(spark, new))
    assert v1 == v2
    expected = {r.AccountId: r for r in account_aggregates(
        clean_amounts(distinct_transactions(raw_frame(spark, history + new)))).collect()}
    got = {r.AccountId: r for r in store.table().collect()}
    assert set(got) == set(expected)
    for k, r in expected.items():
        for c in r.asDict():
            x, y = got[k][c], r[c]
            assert (x is None and y is None) or abs(x - y) <= 1e-6 * max(1.0, abs(y)), (k, c)
