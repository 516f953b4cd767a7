"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry.

The nearest entry is found by slicing and intersecting.  For every dimension the entries are sorted
by their coordinate, and each place in that order carries a 64-bit mask of the entries before it.  A
radius around a vector selects a range of places per dimension, two masks tell which entries are in
it, and the masks of all dimensions ANDed leave the candidates.  The radius is the distance to one of
the entries, so no nearer one is ever left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.tables import read_table, stored
from payrisk.llm.vectors import matrix, whole_vectors

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


class Codebook:
    """Up to 64 entries for one part of the vectors."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        self.widest = int(np.argmax(np.ptp(entries, axis=0))) if entries.shape[1] else 0

    def distance(self, parts: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return ((parts - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries that lie within the radius in every dimension."""
        found = np.full(len(parts), np.iinfo(np.uint64).max)
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            found &= self.before[high, d] & ~self.before[low, d]
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry; ties go to the lower number."""
        if not parts.shape[1]:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        d = self.widest
        guess = self.order[np.minimum(np.searchsorted(self.sorted[:, d], parts[:, d]), len(self.entries) - 1), d]
        radius = np.ceil(np.sqrt(self.distance(parts, guess).astype(float))).astype(np.int64) + 1
        found = self.candidates(parts, radius)
        best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(found >> np.uint64(entry) & np.uint64(1))
            away = self.distance(parts[rows], entry)
            nearer = away < least[rows]
            best[rows[nearer]], least[rows[nearer]] = entry, away[nearer]
        return best, least


def _assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code and squared distance of every part; ``codebooks`` is parts x entries x dimensions."""
    width = codebooks.shape[2]
    found = [Codebook(book).nearest(vectors[:, p * width:(p + 1) * width]) for p, book in enumerate(codebooks)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _totals(codebooks: np.ndarray):
    """Component sums and number of the parts assigned to each entry, once per task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            if not len(vectors):
                continue
            codes, _ = _assign(vectors, codebooks)
            for p in range(parts):
                for entry in range(entries):
                    own = vectors[codes[:, p] == entry, p * width:(p + 1) * width]
                    sums[p * entries + entry] += np.r_[own.sum(axis=0), len(own)]
        cell = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel())], ["cell", "total"])
    return add


def _codes(codebooks: np.ndarray):
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, errors = _assign(matrix(batch.column("vector")), codebooks)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"),
                     pa.array([bytes(c).hex() for c in codes.astype(np.uint8)]), pa.array(errors.sum(axis=1))],
                    ["vec_id", "label", "code", "error"])
    return give


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x dimensions) after so many rounds of assigning and averaging.

    They start as the parts of the vectors with the smallest vec_ids.  A round returns one number per
    component of the codebooks to the driver, whatever the number of vectors.
    """
    first = np.array([r["vector"] for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()], np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (codebooks.shape[2] + 1), np.int64)
        for row in vectors.select("vector").mapInArrow(_totals(codebooks), "cell long, total long").groupBy("cell").agg(
                F.sum("total").alias("total")).collect():
            sums[row["cell"]] = row["total"]
        sums = sums.reshape(*codebooks.shape[:2], -1)
        count = sums[:, :, -1:]
        codebooks = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable row, and the codebooks that read the codes.

    ``rows`` has vec_id, embedding and label; other columns are ignored.  See ``whole_vectors`` for
    the rows left out.  A code has two hex digits a part; ``error`` is the squared distance between
    the vector, in units of 1 / scale, and what its code stands for.  Repeated rows are coded each.
    With fewer rows than entries, the codebooks are that small; without any, they are empty.
    """
    if not 0 < entries <= 64:
        raise ValueError("a mask holds 64 entries at most")
    vectors = whole_vectors(rows, scale, "label")
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    if vectors.isEmpty():
        return rows.sparkSession.createDataFrame([], f"{kinds}, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    codebooks = learn_codebooks(vectors, parts, entries, rounds)
    return stored(vectors.mapInArrow(_codes(codebooks), f"{kinds}, code string, error long"), "vector-codes"), codebooks


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error per row and per label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
