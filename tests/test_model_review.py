"""Reviews of a classifier on made-up scores, against plain Python versions."""

import random
from collections import Counter

import pytest

from payrisk.operators import model_review as review

SCORED = "TransactionId long, FraudResult int, prediction double, score double, CustomerId long, country long, channel string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for i in range(400):
        score = rng.choice([0.0, 0.1, round(rng.random(), 2), rng.random()])
        out.append((i, int(rng.random() < score ** 2), float(score > 0.5), score, rng.choice([None, 1, 1, 1, 2, 3, 9]),
                    rng.choice([256, 404]), rng.choice(["Web", "web", "", None])))
    return out


def test_errors_by_group_count_every_row_once(spark, rows):
    scored = spark.createDataFrame(rows, SCORED)
    roster = spark.createDataFrame([(1, "retail"), (1, "retail"), (2, None), (3, "agent"), (None, "agent"), (7, "merchant")],
                                   "CustomerId long, segment string")
    segment = {1: "retail", 3: "agent"}
    counts = review.errors_by_group(scored, "FraudResult", "prediction", ["country", "channel"]).unionByName(
        review.errors_by_attribute(scored, "FraudResult", "prediction", "CustomerId", roster, "segment"))
    found = {(r.column, r.value): r for r in review.with_rates(counts).collect()}
    expected = Counter()
    for _, fraud, prediction, _, customer, country, channel in rows:
        for group in (("country", str(country)), ("channel", channel), ("segment", segment.get(customer))):
            expected[group, fraud, int(prediction)] += 1
    assert found.keys() == {group for group, _, _ in expected}
    for group, r in found.items():
        tp, fp, fn, tn = (expected[group, fraud, p] for fraud, p in ((1, 1), (0, 1), (1, 0), (0, 0)))
        assert (r.tp, r.fp, r.fn, r.tn, r.transactions, r.frauds) == (tp, fp, fn, tn, tp + fp + fn + tn, tp + fn)
        assert r.recall == (pytest.approx(tp / (tp + fn)) if tp + fn else None)
        assert r.false_positive_rate == (pytest.approx(fp / (fp + tn)) if fp + tn else None)


def plain_calibration(rows):
    """Pool neighbouring scores as long as their shares of fraud fall."""
    by_score = {}
    for r in rows:
        by_score.setdefault(r[3], []).append(r[1])
    pools = []
    for score in sorted(by_score):
        pools.append([sum(by_score[score]), len(by_score[score]), [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            frauds, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + frauds, pools[-1][1] + n, pools[-1][2] + scores]
    return {score: frauds / n for frauds, n, scores in pools for score in scores}


def test_calibration_is_the_best_rising_function(spark, rows):
    scored = spark.createDataFrame(rows, SCORED).select("TransactionId", "FraudResult", "score")
    expected = plain_calibration(rows)
    for parts in (1, 7):
        given = scored.repartition(parts)
        out = review.fit_calibration(given, "FraudResult", "score").transform(given).collect()
        assert all(r.probability == pytest.approx(expected[r.score], abs=1e-12) for r in out)
        assert sum(r.probability for r in out) == pytest.approx(sum(r[1] for r in rows))


def test_a_shuffle_exchanges_one_column_only(spark):
    table = [(i, i % 2, float(i), None if i % 5 == 0 else f"c{i}", 7) for i in range(101)]
    given = spark.createDataFrame(table, "TransactionId long, FraudResult int, a double, b string, same int")
    found = {}
    for r in review.shuffled_variants(given, "FraudResult", ["a", "b", "same"], 2).collect():
        found.setdefault(r.variant, []).append((r.FraudResult, r.a, r.b, r.same))
    original = Counter(t[1:] for t in table)
    assert sorted(found) == list(range(7)) and Counter(found[0]) == original
    for variant, out in found.items():
        changed = (variant - 1) % 3 + 1
        without = lambda t: t[:changed] + t[changed + 1:]
        assert Counter(t[changed] for t in out) == Counter(t[changed] for t in original.elements())
        assert Counter(map(without, out)) == Counter(map(without, original.elements()))
        if variant and changed < 3:
            assert sum(t in original for t in out) < 50
    assert Counter(found[1]) != Counter(found[4])


def test_importance_is_the_mean_loss(spark):
    areas = {0: 0.9, 1: 0.7, 2: 0.9, 3: 0.6, 4: 0.9}
    (a, b) = review.importances(areas, ["a", "b"], 2)
    assert a == ("a", 0.9, pytest.approx(0.65), pytest.approx(0.25)) and b == ("b", 0.9, 0.9, 0.0)
    assert review.importances({0: None}, ["a"], 2) == [("a", None, None, None)]
