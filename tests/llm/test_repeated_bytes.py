"""Removal of repeated byte strings on made-up texts, against a search of every string."""

import hashlib
import random
from collections import Counter

import pytest

from payrisk.llm import repeated_bytes


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def letters(rng, n, alphabet="abcdefgh "):
    return "".join(rng.choices(alphabet, k=n))


def texts_of(length, seed):
    rng = random.Random(seed)
    shared = letters(rng, 4 * length)
    texts = [None, "", "a", shared[:length - 1], shared[:length], shared, shared + "end", "ä€😀" * length, "z" * (3 * length),
             "z" * (length + 2), "ab" * length, letters(rng, 2 * length, "ab")]
    for _ in range(30):
        at, size = rng.randrange(3 * length), rng.randint(length // 2, 2 * length)
        texts.append(letters(rng, rng.randint(0, 2 * length)) + shared[at:at + size] + letters(rng, rng.randint(0, 50)))
    cut = rng.randrange(length, 3 * length)
    texts.append(shared[:cut] + "#" + shared[cut + 1:])  # one letter changed
    texts.append(letters(rng, length) * 3)  # repeats inside one text
    return texts


@pytest.mark.parametrize("length, seed", [(16, 1), (48, 2), (100, 3), (400, 4)])
def test_equals_search_of_every_string(spark, length, seed):
    texts = texts_of(length, seed)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, first string")
    rows = sorted(repeated_bytes.remove_repeats(docs.repartition(3), length).collect())
    assert [tuple(r)[1:5] for r in rows] == expected(texts, length)
    assert all(r.n_removed == sum(s.end - s.start for s in r.spans) for r in rows)


def test_long_texts_are_cut_into_pieces(spark):
    rng = random.Random(5)
    text = letters(rng, 5_500_000)
    texts = [text, "x" + text[4_193_000:4_196_000] + "y", text[5_000_000:5_000_300]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_bytes.remove_repeats(docs).collect()}
    assert [(s.start, s.end) for s in rows[0].spans] == [(4_193_000, 4_196_000)]
    assert [(s.start, s.end) for s in rows[1].spans] == [(1, 3001)]
    assert rows[2].n_spans == 0


def test_repeated_rows_are_copies_and_empty_tables_give_nothing(spark):
    text = letters(random.Random(6), 500)
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other"), (None, None)], "doc_id long, text string")
    rows = repeated_bytes.remove_repeats(docs).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in rows) == [(0, 0), (5, 0), (500, 500), (500, 500)]
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0
