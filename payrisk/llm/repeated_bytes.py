"""Remove every long byte string that occurs more than once, by merging Burrows-Wheeler transforms.

Texts are cut into phrases at anchors: places whose 8-byte hash is the least around them.  Anchors
depend on nearby bytes alone, so equal strings have equal phrases inside.  Each shard of texts sorts
its suffixes that begin at anchors, and keeps their transform: the phrase before each suffix, and
that phrase's own place in the order.

The shards' transforms are merged by refining their interleave.  It is kept as blocks: runs of
suffixes that begin with the same phrases, with the stretch that every shard contributes.  A round
puts one more phrase in front of all suffixes of a block, straight from the transform, so no suffix
is sorted again.  A block left with one suffix is done: the rounds it lasted are the longest prefix
that this suffix has in common with another.  After the last round the blocks are the repeated
intervals, and hashes of whole strings decide which strings in them are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.shingles import BASE, BASE_INVERSE, _powers, mix, small_batches
from payrisk.llm.tables import read_table, stored, temporary

# Bytes of the shortest string that counts as repeated.
LENGTH = 400
# Bytes hashed at each place.
GRAM = 8
# Phrases that the merged transforms compare, which is also the number of rounds.
PHRASES = 3
# Text bytes of a shard; the working arrays are some fifty times as large.
SHARD_BYTES = 1 << 21

KEY = ["key_1", "key_2"]
KEY_TYPE = "key_1 long, key_2 long"
RUNS = "shard long, first int, size int, block long"


class Bytes:
    """A stretch of bytes with the hash of any part of it at hand."""

    def __init__(self, raw: np.ndarray):
        grams = np.ndarray(max(0, len(raw) - GRAM + 1), "<u8", raw, 0, (1,)) if len(raw) >= GRAM else np.zeros(0, np.uint64)
        self.values = mix(grams)
        up, self.down = _prepared(len(raw) + 1)
        self.sums = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(self.values * up[:len(grams)], out=self.sums[1:])

    def hash(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``first`` on, up to the last byte of the gram before ``last``."""
        return mix((self.sums[last] - self.sums[first]) * self.down[first] + (last - first).astype(np.uint64))

    def strings(self, first: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes at each place."""
        return self.hash(first, first + (length - GRAM + 1))


_powers_made: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _prepared(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for hashes of ``n`` places, kept for the next stretch of bytes."""
    if not _powers_made or max(_powers_made) < n:
        _powers_made.clear()
        _powers_made[n] = _powers(BASE, n), _powers(BASE_INVERSE, n)
    return next(iter(_powers_made.values()))


def _pieces(batches: Iterator[pa.RecordBatch], length: int):
    """Texts in pieces of bounded size: rows, bytes, text bounds, and the place of the piece in its text.

    Short texts come together.  A text beyond SHARD_BYTES comes in several pieces, each with the
    bytes that strings starting in it reach into the next.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SHARD_BYTES, "right")) - 1)
            size = bounds[last] - bounds[first]
            for at in range(0, size, SHARD_BYTES):
                own = raw[bounds[first] + at:min(bounds[last], bounds[first] + at + SHARD_BYTES + length - 1)]
                within = bounds[first:last + 1] - bounds[first] if size <= SHARD_BYTES else np.array([0, len(own)])
                yield batch.slice(first, last - first), own, within, at
            first = last


def anchors(values: np.ndarray, radius: int) -> np.ndarray:
    """Places whose value no other within ``radius`` undercuts."""
    n = len(values) - 2 * radius
    if n <= 0:
        return np.zeros(0, np.int64)
    small = (values >> np.uint64(32)).astype(np.uint32)
    least, width = small, 1
    while width < radius:
        step = min(width, radius - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    centre = small[radius:radius + n]
    return np.flatnonzero((centre <= least[:n]) & (centre <= least[radius + 1:radius + 1 + n])) + radius


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([values.tobytes()], pa.binary())


SHARD = ("shard long, at long, keys binary, bounds binary, symbol binary, back binary, first binary, count binary, "
         "core binary, context binary, alone binary")


def _shards(length: int):
    """One row per shard: its transform, what each suffix stands for, and the strings without phrases.

    A suffix stands for the strings whose first anchor inside is the suffix's own: ``count`` of
    them, from ``first`` on.  ``core`` is a short hash of the bytes that all strings around such an
    anchor share, and ``context`` the hash of all bytes of the suffix's own strings together.
    Texts of the shard lie between ``bounds``; the first begins ``at`` bytes before the shard.
    """
    radius, farthest = max(1, length // 16), length * 2 // 5  # from a string's start to its first anchor

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, raw, bounds, at in _pieces(batches, length):
            text = Bytes(raw)
            place = anchors(text.values, radius)
            owner = np.searchsorted(bounds[:-1], place, "right") - 1
            inside = (place - radius >= bounds[owner]) & (place + radius + GRAM <= bounds[owner + 1])
            place, owner = place[inside], owner[inside]
            n = len(place)
            follows = np.r_[False, owner[1:] == owner[:-1]][:n]  # another phrase of the text ends here
            phrase = np.zeros(n, np.uint64)
            phrase[:-1] = np.where(follows[1:], text.hash(place[:-1], place[1:]), 0) if n else phrase[:-1]

            # Strings with this anchor as their first, not far inside, and all further phrases complete.
            end = np.full(n, len(raw) + 2 * length)
            if n > PHRASES:
                end[:-PHRASES] = np.where(owner[PHRASES:] == owner[:-PHRASES], place[PHRASES:], end[:-PHRASES])
            first = np.where(follows, np.r_[0, place[:-1]][:n] - radius + 1, bounds[owner])
            first = np.maximum(np.maximum(first, place - farthest), end + radius + GRAM - length)
            last = np.minimum(place - radius, bounds[owner + 1] - length)
            count = np.maximum(last - first + 1, 0)
            some = count > 0
            core, context = np.zeros(n, np.uint32), np.zeros(n, np.uint64)
            core[some] = text.strings(place[some] - radius, radius + length - farthest) >> np.uint64(32)
            context[some] = text.hash(first[some], last[some] + length - GRAM + 1)

            steps = np.zeros(len(raw) + 2, np.int8)
            full = bounds[1:] - bounds[:-1] >= length
            np.add.at(steps, bounds[:-1][full], 1)
            np.add.at(steps, bounds[1:][full] - length + 1, -1)
            np.add.at(steps, first[some], -1)
            np.add.at(steps, last[some] + 1, 1)
            alone = np.flatnonzero(np.cumsum(steps, dtype=np.int8) > 0)
            hashes = [text.strings(alone, n) if len(alone) else np.zeros(0, np.uint64)
                      for n in (max(GRAM, length // 2), length)]

            ahead = [phrase]
            for _ in range(PHRASES - 1):
                ahead.append(np.where(ahead[-1] != 0, np.r_[ahead[-1][1:], np.zeros(1, np.uint64)][:n], 0))
            order = np.lexsort(ahead[::-1])
            rank = np.empty(n, np.int32)
            rank[order] = np.arange(n, dtype=np.int32)
            back = np.where(follows[order], rank[order - 1], -1).astype(np.int32)
            symbol = np.where(follows[order], phrase[order - 1], 0).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([at]), _binary(np.stack([batch.column(k).to_numpy() for k in KEY])),
                 _binary(bounds), _binary(symbol), _binary(back), _binary(first[order].astype(np.int32)),
                 _binary(count[order].astype(np.uint16)), _binary(core[order]), _binary(context[order]),
                 _binary(np.stack([alone.view(np.uint64), *hashes]))],
                [c.split()[0] for c in SHARD.split(", ")])
            number += 1
    return build


def _put_in_front(shard: int, symbol: np.ndarray, back: np.ndarray, place: np.ndarray, block: np.ndarray) -> pa.Table:
    """Runs of the suffixes one phrase longer than those at ``place``, which belong to ``block``."""
    known = back[place] >= 0
    place, block = place[known], block[known]
    longer = mix(symbol[place] + mix(block))
    order = np.argsort(back[place])
    to, longer = back[place][order], longer[order]
    start = np.flatnonzero(np.r_[True, longer[1:] != longer[:-1]][:len(longer)])
    return pa.table({"shard": pa.array(np.full(len(start), shard)), "first": pa.array(to[start]),
                     "size": pa.array(np.diff(np.r_[start, len(to)]).astype(np.int32)),
                     "block": pa.array(longer[start].view(np.int64))})


def _first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All suffixes of a shard begin in one block, of no phrase at all."""
    for batch in batches:
        for row in batch.to_pylist():
            back = np.frombuffer(row["back"], np.int32)
            runs = _put_in_front(row["shard"], np.frombuffer(row["symbol"], np.uint64), back,
                                 np.arange(len(back)), np.zeros(len(back), np.uint64))
            yield from runs.to_batches()


def _places(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Place in the shard's order, and block, of every suffix of the runs."""
    size = runs["size"].to_numpy()
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return (np.repeat(runs["first"].to_numpy(), size) + within,
            np.repeat(runs["block"].to_numpy().view(np.uint64), size))


def _next_round(shard: pa.Table, runs: pa.Table) -> pa.Table:
    row = shard.to_pylist()[0]
    return _put_in_front(row["shard"], np.frombuffer(row["symbol"], np.uint64),
                         np.frombuffer(row["back"], np.int32), *_places(runs))


ENTRIES = f"{KEY_TYPE}, first long, count int, block long, context long"


def _in_texts(row: dict, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both keys of the text that holds each place of the shard, and the place in that text."""
    bounds = np.frombuffer(row["bounds"], np.int64)
    owner = np.searchsorted(bounds[:-1], place, "right") - 1
    return (*np.frombuffer(row["keys"], np.int64).reshape(2, -1)[:, owner], place - bounds[owner] + row["at"])


def _entries(shard: pa.Table, runs: pa.Table) -> pa.Table:
    """What the suffixes of the repeated intervals stand for; intervals are split by ``core``."""
    row = shard.to_pylist()[0]
    place, block = _places(runs)
    count = np.frombuffer(row["count"], np.uint16)[place]
    place, block, count = place[count > 0], block[count > 0], count[count > 0]
    core = np.frombuffer(row["core"], np.uint32)[place].astype(np.uint64)
    key_1, key_2, first = _in_texts(row, np.frombuffer(row["first"], np.int32)[place])
    return pa.table({"key_1": key_1, "key_2": key_2, "first": first, "count": count.astype(np.int32),
                     "block": mix(block + core).view(np.int64), "context": np.frombuffer(row["context"], np.int64)[place]})


def merged_intervals(shards: DataFrame) -> DataFrame:
    """Suffixes that share their first PHRASES phrases with another, after merging all shards.

    Each round reads the transforms and moves runs, never texts.  A passage that very many texts
    hold is one run per shard.
    """
    live = shards.select("shard", "symbol", "back").mapInArrow(_first_round, RUNS)
    for done in range(1, PHRASES + 1):
        together = F.sum("size").over(Window.partitionBy("block"))
        live = live.withColumn("together", together).where("together > 1").drop("together")
        step, columns, result = ((_next_round, ["symbol", "back"], RUNS) if done < PHRASES else
                                 (_entries, ["at", "keys", "bounds", "first", "count", "core", "context"], ENTRIES))
        live = stored(live, "runs", free_shuffles=True)
        live = (shards.join(live.select("shard").distinct(), "shard", "left_semi").select("shard", *columns)
                .groupBy("shard").cogroup(live.groupBy("shard")).applyInArrow(step, result))
    return stored(live, "repeated-intervals", free_shuffles=True)


STRINGS = f"{KEY_TYPE}, place long, block long, hash long"


def _strings_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings that hold too few anchors, as in text of one repeated letter."""
    for batch in batches:
        for row in batch.to_pylist():
            place, half, whole = np.frombuffer(row["alone"], np.int64).reshape(3, -1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*_in_texts(row, place), half, whole)],
                                             [*KEY, "place", "block", "hash"])


def _strings_of(length: int):
    """The strings of each text at the wanted places: rows of ``wanted`` are first, count and block."""
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, bounds, at in _pieces(batches, length):
            wanted = batch.column("wanted")
            first, count, block = (c.to_numpy() for c in wanted.flatten().flatten())
            owner = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            here = (first >= at) & (first < at + SHARD_BYTES) if len(batch) == 1 else np.ones(len(first), bool)
            first, count, block, owner = first[here] - at + bounds[owner[here]], count[here], block[here], owner[here]
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place, owner = np.repeat(first, count) + within, np.repeat(owner, count)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k).take(pa.array(owner)) for k in KEY], pa.array(place - bounds[owner] + at),
                 pa.array(np.repeat(block, count)), pa.array(Bytes(raw).strings(place, length).view(np.int64))],
                [*KEY, "place", "block", "hash"])
    return give


def repeated_strings(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of repeated strings: a text's key, and where its strings begin (``first``, ``count``).

    ``texts`` has key_1, key_2 and text, and is read twice.
    """
    with temporary(texts.mapInArrow(_shards(length), SHARD), "transforms") as shards:
        entries = merged_intervals(shards)
        alone = stored(shards.select("at", "keys", "bounds", "alone").mapInArrow(_strings_alone, STRINGS), "strings-alone")
    # Suffixes of one block with the same bytes around them stand for the same strings: one speaks for all.
    alike = stored(entries.groupBy("block", "context").agg(
        F.count("*").alias("members"), F.min(F.struct(*KEY, "first", "count")).alias("one")), "alike", free_shuffles=True)
    certain = entries.join(alike.where("members > 1"), ["block", "context"], "left_semi").select(*KEY, "first", "count")
    unlike = alike.groupBy("block").count().where("count > 1")
    wanted = (alike.join(unlike, "block", "left_semi").select("one.*", "block")
              .groupBy(*KEY).agg(F.collect_list(F.struct("first", "count", "block")).alias("wanted")))
    strings = stored(texts.join(wanted, KEY).mapInArrow(_strings_of(length), STRINGS), "strings", free_shuffles=True)
    strings = strings.unionByName(alone)
    twice = stored(strings.groupBy("block", "hash").count().where("count > 1"), "twice", free_shuffles=True)
    return certain.unionByName(strings.join(twice, ["block", "hash"], "left_semi")
                               .select(*KEY, F.col("place").alias("first"), F.lit(1).alias("count")))


def _remove(length: int):
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, found in zip(batch.column("text"), batch.column("found")):
                raw = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
                spans = np.zeros((0, 2), np.int64)
                if found.is_valid:
                    first, count = (c.to_numpy() for c in found.values.flatten())
                    order = np.argsort(first)
                    first, last = first[order], np.maximum.accumulate((first + count + length - 1)[order])
                    opens = np.flatnonzero(np.r_[True, first[1:] > last[:-1]])
                    spans = np.stack([first[opens], np.r_[last[opens[1:] - 1], last[-1]]], axis=1)
                kept, at = hashlib.sha256(), 0
                for start, end in spans.tolist():
                    kept.update(raw[at:start])
                    at = end
                kept.update(raw[at:])
                rows.append((len(raw), int((spans[:, 1] - spans[:, 0]).sum()), len(spans), kept.hexdigest(),
                             [{"start": s, "end": e} for s, e in spans.tolist()]))
            n_bytes, n_removed, n_spans, digest, spans = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(n_spans, pa.int64()), pa.array(digest, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
    return give


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each document without the strings of ``length`` bytes that start anywhere else too.

    Per row of ``documents`` (doc_id, text; other columns are ignored): doc_id, n_bytes, n_removed,
    n_spans, kept_sha256 (of the bytes left) and ``spans``, the removed stretches of the UTF-8 text as
    start and end.  Every copy of a string goes, the first included; copies may overlap and lie in one
    document.  Null texts are empty.  Rows that repeat a document, or its doc_id, are documents of
    their own, so an exact copy of a long row removes both.
    """
    if not GRAM <= length < 1 << 16:
        raise ValueError(f"length must be between {GRAM} and {(1 << 16) - 1}")
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key_1"),
                             F.xxhash64("text", "doc_id").alias("key_2"))
    found = stored(repeated_strings(keyed.select(*KEY, "text"), length)
                   .groupBy(*KEY).agg(F.collect_list(F.struct("first", "count")).alias("found")), "found", free_shuffles=True)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return keyed.join(found, KEY, "left").mapInArrow(
        _remove(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                         "spans array<struct<start: long, end: long>>")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("spans")
