"""Balanced training rows have exact class sizes."""

import random
from collections import Counter

from payrisk.operators.sampling import balanced


def test_classes_become_equally_large(spark):
    rng = random.Random(3)
    rows = [(i, int(i % 9 == 0), rng.random()) for i in range(400)]
    train = spark.createDataFrame(rows, "TransactionId long, y int, x double").repartition(5)
    under, over = ([tuple(r) for r in balanced(train, "y", repeat).collect()] for repeat in (False, True))
    rare = {r for r in rows if r[1]}
    assert len(under) == len(set(under)) == 2 * len(rare) and rare < set(under) < set(rows)
    times = Counter(over)
    assert set(times) == set(rows) and sum(n for r, n in times.items() if r[1]) == len(rows) - len(rare)
    assert {n for r, n in times.items() if not r[1]} == {1}
    assert max(times[r] for r in rare) - min(times[r] for r in rare) <= 1
    assert sorted(under) == sorted(tuple(r) for r in balanced(train.repartition(2), "y", False).collect())


def test_a_single_class_stays_as_it_is(spark):
    train = spark.createDataFrame([(1, 0), (2, 0)], "TransactionId long, y int")
    assert balanced(train, "y", True).count() == balanced(train, "y", False).count() == 2
