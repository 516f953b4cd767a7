"""Deduplication deals rows by key before it sorts them, so no task sorts all that it reads."""

from payrisk.operators.cleaning import distinct_transactions, distinct_with_copies
from tests.builders import raw_frame, raw_rows


def _below_exchange(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]


def test_rows_are_dealt_before_they_are_sorted(spark):
    rows = raw_rows(40)
    raw = raw_frame(spark, rows + rows[:10])
    for distinct in (distinct_transactions(raw), distinct_with_copies(raw)):
        assert "Sort" not in _below_exchange(distinct)
        assert distinct.count() == 40
    assert distinct_with_copies(raw).where("_copies = 2").count() == 10
