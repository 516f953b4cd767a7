"""Bins, drift, scorecard and reasons on made-up rows, against plain Python versions."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from payrisk.operators.scorecard import Scorecard, fit_scorecard

ROWS = "TransactionId long, FraudResult int, a double, b long, c string"


def made_up(n, seed, shift=0.0):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        a = rng.choice([None, round(rng.gauss(shift, 1), 1), 0.0])
        c = rng.choice(["x", "X", "", None, "y"] + (["new"] if shift else []))
        out.append((i, int(rng.random() < (0.4 if c == "y" else 0.1)), a, rng.choice([1, 1, 1, 2, 7, None]), c))
    return out


def plain_edges(values):
    known = sorted(v for v in values if v is not None)
    return sorted({next(v for v in known if 10 * sum(w <= v for w in known) >= k * len(known)) for k in range(1, 10)}) if known else []


def plain_bin(value, edges):
    if value is None or isinstance(value, str):
        return value
    return str(next((i for i, e in enumerate(edges) if e >= value), len(edges)) + 1)


def bins_of(rows, edges):
    return [[plain_bin(r[2], edges["a"]), plain_bin(r[3], edges["b"]), r[4]] for r in rows]


def test_scorecard_is_the_optimum_and_explains_every_score(spark, tmp_path):
    rows, new = made_up(800, 3), made_up(60, 4, shift=5.0)
    card = fit_scorecard(spark.createDataFrame(rows, ROWS), ["a", "b"], ["c"])
    card.save(spark, str(tmp_path / "card"))
    card = Scorecard.load(spark, str(tmp_path / "card"))
    table = {(r.feature, r.bin): r for r in card.table().collect()}
    binned, y = bins_of(rows, card.edges), np.array([r[1] for r in rows])
    bad = y.sum() + 1e-6
    good = len(y) - y.sum() + 1e-6
    for i, f in enumerate("abc"):
        counts = Counter((r[i], t) for r, t in zip(binned, y))
        assert {b for b, _ in counts} == {b for g, b in table if g == f}
        for b in {b for b, _ in counts}:
            r = table[f, b]
            assert (r.good_count, r.bad_count) == (counts[b, 0], counts[b, 1])
            assert r.woe == pytest.approx(math.log((counts[b, 0] + 1e-6) / good / ((counts[b, 1] + 1e-6) / bad)), rel=1e-9)
            assert r.upper == (card.edges[f][int(b) - 1] if f != "c" and b and int(b) <= len(card.edges[f]) else None)

    x = np.array([[table[f, b].woe for f, b in zip("abc", r)] for r in binned])
    w = np.array([card.coefficients[f] for f in "abc"])
    residual = 1 / (1 + np.exp(-(x @ w + card.intercept))) - y
    assert np.abs(x.T @ residual + w).max() < 1e-4 and abs(residual.sum()) < 1e-4

    reasons = {}
    for r in card.explain(spark.createDataFrame(new, ROWS)).collect():
        reasons.setdefault(r.TransactionId, []).append(r)
    assert len(reasons) == len(new)
    for row, bins in zip(new, bins_of(new, card.edges)):
        own = sorted(reasons[row[0]], key=lambda r: r.reason_rank)
        expected = {f: card.coefficients[f] * (table[f, b].woe if (f, b) in table else math.log(good / bad)) for f, b in zip("abc", bins)}
        assert {r.feature: r.contribution for r in own} == pytest.approx(expected, rel=1e-9)
        assert [r.feature for r in own] == sorted(expected, key=lambda f: (-expected[f], f))
        p = own[0].risk_probability
        assert math.log(p / (1 - p)) - sum(expected.values()) == pytest.approx(card.intercept, rel=1e-9)
