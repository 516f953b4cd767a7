"""Mine hard negatives: rows of another label that score just below an anchor's positives.

A threshold join finds them.  Vectors are indexed by slices of dimensions, without the first slices
of a vector as long as these can't reach the threshold by themselves: their norm times the anchor's
bounds what they add.  Partial scores are accumulated from the index, pairs whose remaining norms
can't lift them over the threshold are dropped, and the rest are scored in full.  The threshold starts
high and is lowered, for the anchors that need it, until their windows of scores are filled.

Anchors and rows meet in blocks of bounded size; every block returns the best few rows of each window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.tables import stored
from payrisk.llm.vectors import matrix, whole_vectors

POSITIVES = 5
NEGATIVES = 3
# A negative's score as a share of the positive's, in percent.
LOWEST, HIGHEST = 50, 95
SCALE = 256
# Rows and anchors that meet in one task, and anchors scored at once.
ROW_BLOCK = 8192
ANCHOR_BLOCK = 16384
AT_ONCE = 256
# Dimensions of a slice of the index.
SLICE = 8
# How far the threshold falls each time, as a share of the highest possible score.
STEP = 0.15
FAR = 1 << 62

FOUND = "anchor_id long, window int, vec_id long, score long"


class SliceIndex:
    """Rows of one block, with the norm of their first slices."""

    def __init__(self, vectors: np.ndarray):
        self.edges = np.arange(0, vectors.shape[1] + SLICE, SLICE).clip(max=vectors.shape[1])
        self.vectors = vectors.astype(float)
        self.norms = self.first_norms(self.vectors)

    def first_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of the first 0, 1, 2, ... slices of each vector."""
        squares = np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(vectors ** 2, axis=1)], axis=1)
        return np.sqrt(squares[:, self.edges])

    def above(self, anchors: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs that score at least the anchor's threshold."""
        anchor_norms = self.first_norms(anchors)
        # Slices of a row stay out of the index while their norm covers them for every anchor.
        reach = (threshold / np.maximum(anchor_norms[:, -1], 1e-9)).min() * (1 - 1e-9)
        begins = (self.norms[:, 1:] < reach).sum(axis=1)
        order = np.argsort(begins, kind="stable")
        begins = begins[order]
        partial = np.zeros((len(order), len(anchors)))
        for s in range(len(self.edges) - 1):
            indexed = int(np.searchsorted(begins, s, "right"))
            part = slice(self.edges[s], self.edges[s + 1])
            partial[:indexed] += self.vectors[order[:indexed], part] @ anchors[:, part].T
        left = self.norms[order, begins][:, None] * anchor_norms.T[begins]
        place, anchor = np.nonzero(partial + left * (1 + 1e-9) >= threshold)
        row = order[place]
        score = partial[place, anchor]
        for s in range(len(self.edges) - 1):  # what the index left out
            short = np.flatnonzero(begins[place] > s)
            part = slice(self.edges[s], self.edges[s + 1])
            for some in np.array_split(short, len(short) // 100_000 + 1):
                score[some] += np.einsum("ij,ij->i", self.vectors[row[some], part], anchors[anchor[some], part])
        over = score >= threshold[anchor]
        return anchor[over], row[over], score[over].astype(np.int64)


def _best_in_windows(rows: pa.Table, anchors: pa.Table, same_label: bool, wanted: int) -> pa.Table:
    """The ``wanted`` highest rows of the block in each window of scores of each anchor.

    Windows are given by their ends: ``low`` and ``high`` have one entry per window.
    """
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(rows) and len(anchors):
        index = SliceIndex(matrix(rows["vector"]))
        row_id, row_label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_id, anchor_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        vectors = matrix(anchors["vector"]).astype(float)
        low, high = matrix(anchors["low"]), matrix(anchors["high"])
        top = np.sqrt((vectors ** 2).sum(axis=1)) * index.norms[:, -1].max() + 1
        threshold = np.minimum(high.max(axis=1), (1 - 2 * STEP) * top)
        floor = np.maximum(low.min(axis=1), -top)
        for first in range(0, len(anchors), AT_ONCE):
            open_ = np.arange(first, min(first + AT_ONCE, len(anchors)))
            while len(open_):
                limit = np.maximum(threshold[open_], floor[open_])
                a, r, score = index.above(vectors[open_], limit)
                a = open_[a]
                fits = ((row_label[r] == anchor_label[a]) == same_label) & (row_id[r] != anchor_id[a])
                a, r, score = a[fits], r[fits], score[fits]
                order = np.lexsort((row_id[r], -score, a))
                a, r, score = a[order], r[order], score[order]
                filled = np.ones(len(anchors), bool)
                found = []
                for w in range(low.shape[1]):
                    inside = np.flatnonzero((score >= low[a, w]) & (score <= high[a, w]))
                    own = a[inside]
                    rank = np.arange(len(own)) - np.searchsorted(own, own)
                    best = inside[rank < wanted]
                    filled &= (np.bincount(own, minlength=len(anchors)) >= wanted) | (low[:, w] > high[:, w])
                    found.append((a[best], np.full(len(best), w, np.int32), row_id[r[best]], score[best]))
                done = filled[open_] | (threshold[open_] <= floor[open_])
                closed = np.zeros(len(anchors), bool)
                closed[open_[done]] = True
                for own, *columns in found:
                    keep = closed[own]
                    out.append((anchor_id[own[keep]], *(c[keep] for c in columns)))
                open_ = open_[~done]
                threshold[open_] -= STEP * top[open_]
    return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def best_in_windows(rows: DataFrame, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """anchor_id, window, vec_id, score and rank of the best rows in each anchor's windows of scores.

    ``rows`` has vec_id, label and vector, ``anchors`` also the windows' ends, ``low`` and ``high``
    (arrays).  Ties in score go by vec_id.  An anchor never finds itself.
    """
    row_blocks, anchor_blocks = rows.count() // ROW_BLOCK + 1, anchors.count() // ANCHOR_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rows.select("*", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    right = anchors.select("*", every(row_blocks).alias("row_block"), block(anchor_blocks).alias("anchor_block"))
    found = (left.groupBy("row_block", "anchor_block").cogroup(right.groupBy("row_block", "anchor_block"))
             .applyInArrow(lambda r, a: _best_in_windows(r, a, same_label, wanted), FOUND))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id, label and ``vector`` (whole numbers, see ``whole_vectors``); ``is_anchor``
    picks the anchors.  An anchor's positives are its best rows of the same label.  Its negatives for
    a positive are the best rows of other labels that score between ``lowest`` and ``highest`` percent
    of it.  Fewer are returned when there are no more, none for a positive that scores below 0.  Of
    rows that share a vec_id, the one with the lowest label and vector counts; rows without a label
    take no part.  Scores are exact while they stay below 2 ** 53.
    """
    rows = stored(rows.where("label is not null").groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("r")).select("vec_id", "r.*"), "labelled-vectors")
    anchors = rows.where(is_anchor)
    everything = anchors.withColumns({"low": F.array(F.lit(-FAR)), "high": F.array(F.lit(FAR))})
    found = stored(best_in_windows(rows, everything, True, positives).select(
        "anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    # Windows of absent positives are empty: they end before they begin.
    ends = found.groupBy("anchor_id").agg(*[
        F.array(*[F.coalesce(F.max(F.when(F.col("place") == p + 1, end)), F.lit(none)) for p in range(positives)]).alias(name)
        for name, end, none in (("low", F.ceil(score * lowest / 100), FAR), ("high", F.floor(score * highest / 100), -FAR))])
    windows = stored(anchors.join(ends, anchors["vec_id"] == ends["anchor_id"]).drop("anchor_id"), "windows")
    best = best_in_windows(rows, windows, False, negatives)
    return (best.join(found.withColumn("window", F.col("place") - 1), ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def hard_negatives_of(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of a table of embeddings: vec_id, embedding and label."""
    return mine_hard_negatives(whole_vectors(embeddings.where("label is not null"), SCALE, "label"), is_anchor)
