"""Vector codes and hard negatives on made-up vectors, against plain searches of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from payrisk.llm import hard_negatives, vector_codes
from payrisk.llm.vectors import whole_vectors

ROWS = "vec_id long, embedding array<float>, label int, vector string"


def made_up(n, size, seed, labels=4):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = [rng.gauss(0, 0.3) for _ in range(size)]
        rows.append((i, v, rng.choice([None, *range(labels)]), "clash"))
    rows += [(n, None, 1, "x"), (n + 1, [None] * size, 1, "x"), (n + 2, [math.nan] * size, 1, "x"),
             (n + 3, [math.inf] * size, 1, "x"), (n + 4, [0.5] * (size - 1), 1, "x"), (n + 5, rows[3][1], 2, "x"),
             (n + 6, rows[3][1], 2, "x"), (n + 7, [0.0] * size, 2, "x")]
    return rows


def whole(spark, rows, scale):
    """The usable rows by the same rules, in plain Python; components go through 32 bits first."""
    data = spark.createDataFrame(rows, ROWS).collect()
    return [(r.vec_id, [math.floor(x * scale) for x in r.embedding], r.label) for r in data
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)
            and len(r.embedding) == len(data[0].embedding)]


def test_codes_equal_a_plain_search(spark):
    rows = made_up(300, 24, 1)
    kept = whole(spark, rows, 4096)
    books = [[v[3 * p:3 * p + 3] for _, v, _ in kept[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(6):
        for p in range(8):
            parts = [v[3 * p:3 * p + 3] for _, v, _ in kept]
            own = [nearest(x, books[p])[1] for x in parts]
            for e in range(16):
                members = [x for x, o in zip(parts, own) if o == e]
                if members:
                    books[p][e] = [sum(c) // len(members) for c in zip(*members)]
    expected = {}
    for i, v, label in kept:
        found = [nearest(v[3 * p:3 * p + 3], books[p]) for p in range(8)]
        expected[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label)
    codes, learned = vector_codes.compress_vectors(spark.createDataFrame(rows, ROWS).repartition(3))
    assert learned.tolist() == books
    assert {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()} == expected


@pytest.mark.parametrize("n", [0, 1, 5])
def test_fewer_rows_than_entries(spark, n):
    rows = spark.createDataFrame(made_up(20, 8, 2)[:n], ROWS)
    codes, books = vector_codes.compress_vectors(rows)
    assert books.shape[1] == n and [r.error for r in codes.collect()] == [0] * n


def expected_negatives(kept, anchors, positives=5, negatives=3):
    out = set()
    kept = [k for k in kept if k[2] is not None]
    for i, v, label in kept:
        if not anchors(i):
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in kept if j != i)
        for s, j, _ in [x for x in scores if x[2] == label][:positives]:
            fit = [x for x in scores if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s]
            out |= {(i, j, rank, x[1], -s, -x[0]) for rank, x in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("n, size, labels", [(400, 12, 4), (300, 20, 150), (60, 3, 1)])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, n, size, labels):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 40)
    rows = made_up(n, size, 3, labels)
    table = whole_vectors(spark.createDataFrame(rows, ROWS), 256, "label")
    found = hard_negatives.mine_hard_negatives(table.union(table.limit(5)), F.col("vec_id") % 3 == 0).collect()
    expected = expected_negatives(whole(spark, rows, 256), lambda i: i % 3 == 0)
    got = [(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found]
    assert len(got) == len(set(got)) and set(got) == expected and (expected or labels == 1)


def test_no_rows_no_negatives(spark):
    table = whole_vectors(spark.createDataFrame([], ROWS), 256, "label")
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0
