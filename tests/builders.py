"""Small raw transaction tables built for tests (all values made up)."""

from __future__ import annotations

import random

from payrisk.schema import RAW_TRANSACTIONS

CATS = ["Airtime", "Data", "Transport", " Bills", "airtime", None]
CHANNELS = ["Web", "Android", None]
CURRENCIES = ["KES", "UGX", None]
TIMES = ["2025-03-14T02:18:49Z", "2025-03-15 10:00:00", "2025-03-16T01:30:00+03:00",
         "2025-03-17T08:00:00.250Z", "not recorded", None, "2025-02-30T10:00:00Z"]


def raw_rows(n: int = 60, seed: int = 5, start_id: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(start_id, start_id + n):
        amount = rng.choice([rng.uniform(-500, 5000), float("nan"), None])
        rows.append((i, 1, rng.choice([10, 11, 12, None]), 5, rng.choice([100, 101, None]),
                     rng.choice(CURRENCIES), 256, 1, 7, rng.choice(CATS), rng.choice(CHANNELS),
                     amount, abs(amount) if isinstance(amount, float) and amount == amount else 1.0,
                     rng.choice(TIMES), 2, rng.choice([0, 0, 0, 1])))
    return rows


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)
