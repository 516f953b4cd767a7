"""Risk labels brought up to date with new transactions, on made-up rows."""

import random

import pytest

from payrisk.operators.aggregates import customer_totals, merge_totals, rfm, rfm_of_totals
from payrisk.operators.cleaning import valid_events
from tests.builders import raw_frame


def made_up(n, start_id, month, customers, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(start_id, start_id + n):
        customer = rng.choice([None, *(int(customers * rng.random() ** 2) for _ in range(30))])
        time = rng.choice([f"2025-{month:02d}-{rng.randint(1, 28):02d}T10:00:00Z"] * 9 + ["junk"])
        rows.append((i, 1, customer, 5, customer, "KES", 256, 1, 7, "Data", "Web", rng.choice([None, rng.uniform(-50, 900)]), 1.0,
                     time, 2, 0))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two folders of tables; the second delivers every pending row twice."""
    old, new = made_up(500, 0, 3, 60, 1), made_up(150, 1000, 5, 90, 2)
    folders = []
    for copies in (1, 2):
        folder = str(tmp_path_factory.mktemp("tables"))
        raw_frame(spark, old).write.parquet(f"{folder}/transactions.parquet")
        raw_frame(spark, new * copies).drop("FraudResult").write.parquet(f"{folder}/pending_transactions.parquet")
        folders.append(folder)
    return old, new, folders


def test_merged_totals_equal_one_pass(spark, tables):
    old, new, _ = tables
    parts = [customer_totals(valid_events(raw_frame(spark, rows))) for rows in (old, new)]
    merged = {r.CustomerId: r for r in rfm_of_totals(merge_totals(*parts)).collect()}
    whole = {r.CustomerId: r for r in rfm(valid_events(raw_frame(spark, old + new))).collect()}
    assert merged.keys() == whole.keys()
    assert all(merged[c] == pytest.approx(tuple(whole[c])) for c in whole)
