"""Find passages that repeat, word for word or nearly so, across documents.

Every run of shingles long enough to be a passage has a smallest hash under each of several hash
functions.  Runs of a document that share it form a compact window (the node of a Cartesian tree
over the hashes), so a text has few windows however many runs it has.  Windows of different
documents with the same smallest shingle may hold a common passage.  Windows that agree on where
the texts lie against each other, under enough hash functions, are joined as intervals, and the
shingles inside decide.

Each window meets one partner only, which may hold less than the passage.  Around windows that are
not part of a found passage, texts therefore meet a second time, by every run as long as a passage:
once by all its words, which finds every exact copy, and once by its ends and middle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.bitmaps import bitmap_of, passes
from payrisk.llm.shingles import SHINGLE, mix, shingles, small_batches
from payrisk.llm.tables import read_table, stored, temporary

# Words of the shortest passage.
MIN_WORDS = 50
HASHES = 3
# Hash functions under which a passage must meet its copy.
MIN_HASHES = 2
SIMILARITY = 0.8
# Matches that a run must have for each miss, the longest runs first; the last allows no miss.
COSTS = (8, 16, 32, 1 << 31)
# Texts may lie up to so many words apart from one hash function to another.
SLACK = 16
# A smallest hash is kept in the upper bits, its place in the text in the lower ones.
PLACE_BITS = np.uint64(28)
# The farthest that a window is followed to each side of its centre.
LONGEST = (1 << 31) - 1
# Places in a text are noted for the second turn in stretches of so many shingles.
STRETCH = 64
WINDOW_COLUMNS = ["minimum", "text_key", "place", "reach"]


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, first and last place of each compact window at least ``width`` wide.

    Sliding minima come from block-wise running minima from both sides; neighbouring runs with
    the same minimum make one window.
    """
    n = len(hashes)
    if n < width:
        return (np.zeros(0, np.int64),) * 3
    key = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = key
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)] - 1 + width - 1
    return (least[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64), first, last


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each text under two keys: the smallest shingle with the one half a passage before or after it.

    A common passage reaches that far to one side at least, so texts that share only the smallest
    shingle, say in a common phrase, don't get between those that share the passage.
    """
    width = MIN_WORDS - SHINGLE + 1
    half = (width - 1) // 2
    seen: set[int] = set()  # equal texts of a task go out once
    for batch in small_batches(batches):
        hashes, offsets = shingles(batch.column("text"))
        texts = _text_keys(hashes, offsets)
        out = [[np.zeros(0, np.int64)] for _ in range(4)]
        for i in np.flatnonzero(np.diff(offsets) >= width):
            key = int(texts[i])
            if key in seen:
                continue
            seen.add(key)
            own = hashes[offsets[i]:offsets[i + 1]]
            for k in range(HASHES):
                centre, first, last = compact_windows(mix(own + np.uint64(k + 1)), width)
                reach = (np.minimum(centre - first, LONGEST) << 31) | np.minimum(last - centre, LONGEST)
                for side, fits in ((-half, centre - half >= first), (half, centre + half <= last)):
                    c = centre[fits]
                    minimum = mix(own[c] + mix(own[c + side] + np.uint64(2 * k + (side > 0))))
                    for column, values in zip(out, (minimum.view(np.int64), np.full(len(c), key), c * HASHES + k, reach[fits])):
                        column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], WINDOW_COLUMNS)


def _text_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each text's sequence of shingles."""
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(place)))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window with the first text that has the same minimum; rows come sorted by minimum and text.

    Keeps one row in memory, so a minimum may occur any number of times.
    """
    held = None
    for batch in batches:
        columns = [batch.column(n).to_numpy() for n in WINDOW_COLUMNS]
        if not len(columns[0]):
            continue
        if held is not None:
            columns = [np.r_[h, c] for h, c in zip(held, columns)]
        minimum, text, place, reach = columns
        centre, k, before, after = place // HASHES, place % HASHES, reach >> 31, reach & LONGEST
        start = np.r_[True, minimum[1:] != minimum[:-1]]
        pivot = np.flatnonzero(start)[np.cumsum(start) - 1]
        held = [c[pivot[-1]] for c in columns]
        row = np.flatnonzero(text != text[pivot])
        lead = pivot[row]
        left, right = np.minimum(before[row], before[lead]), np.minimum(after[row], after[lead])
        yield pa.RecordBatch.from_arrays(
            [pa.array(text[row]), pa.array(text[lead]), pa.array((centre[row] - left).astype(np.int32)),
             pa.array((centre[row] + right).astype(np.int32)), pa.array((centre[row] - centre[lead]).astype(np.int32)),
             pa.array(k[row].astype(np.int8)), pa.array(centre[row].astype(np.int32))],
            ["text_key", "other_key", "first", "last", "shift", "k", "centre"])


def _sequences(bitmap: np.ndarray):
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            hashes, offsets = shingles(batch.column("text"))
            keys = _text_keys(hashes, offsets)
            hit = passes(bitmap, keys.view(np.uint64))
            rows = [i for i in np.flatnonzero(hit).tolist() if not (keys[i] in seen or seen.add(keys[i]))]
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), lists], ["text_key", "sequence"]).take(pa.array(rows, pa.int64()))
    return give


def _runs(bitmap: np.ndarray | None, kinds: tuple[int, ...] = (0, 1)):
    """Windows of the second turn: runs as long as a passage, near the places of earlier meetings.

    Without a bitmap these are the runs outside of found passages, else all whose key the bitmap holds.
    A run's key is made of all its words (kind 0), or of its ends and middle (kind 1).
    """
    width = MIN_WORDS - SHINGLE + 1
    half = width // 2
    # Every SHINGLE-th shingle covers all words of a run.
    keyed = (range(0, width, SHINGLE), (0, half, width - 1))

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[np.zeros(0, np.int64)] for _ in range(4)]
            for row in range(len(batch)):
                own = batch.column("sequence")[row].values.to_numpy().view(np.uint32).astype(np.uint64)
                wanted = np.zeros(max(0, len(own) - width + 1), bool)
                for stretch in batch.column("stretches")[row].as_py():
                    wanted[max(0, stretch * STRETCH - width + 1):(stretch + 1) * STRETCH] = True
                if bitmap is None:
                    for span in batch.column("spans")[row].as_py() or []:
                        wanted[span["start"]:max(0, span["end"] - MIN_WORDS + 1)] = False
                at = np.flatnonzero(wanted)
                for kind in kinds:
                    key = np.full(len(at), kind, np.uint64)
                    for place in keyed[kind]:
                        key = mix(key + own[at + place])
                    keep = slice(None) if bitmap is None else passes(bitmap, key)
                    n = len(at[keep])
                    for column, values in zip(out, (key[keep].view(np.int64), np.full(n, batch.column("text_key")[row].as_py()),
                                                    (at[keep] + half) * HASHES, np.full(n, half << 31 | width - 1 - half))):
                        column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], WINDOW_COLUMNS)
    return give


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        hashes, offsets = shingles(batch.column("text"))
        sizes = np.diff(offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(_text_keys(hashes, offsets)), pa.array(np.where(sizes > 0, sizes + SHINGLE - 1, 0))],
            ["doc_id", "text_key", "n_words"])


def _longest_run(match: np.ndarray, cost: int) -> tuple[int, int]:
    """Bounds of the longest run from match to match that has at least ``cost`` matches for each miss."""
    places = np.flatnonzero(match)
    if not len(places):
        return 0, 0
    sums = np.r_[0, np.cumsum(np.where(match, 1, -cost))]
    # The earliest place from which the sum up to each match is not negative, moved on to a match.
    earliest = np.searchsorted(-np.minimum.accumulate(sums), -sums[places + 1])
    starts = places[np.searchsorted(places, earliest)]
    best = int(np.argmax(places - starts))
    return int(starts[best]), int(places[best]) + 1


def _aligned(mine: np.ndarray, theirs: np.ndarray, ahead: int) -> np.ndarray:
    """Whether each shingle stands in the other text where the shift puts it; one row per offset within SLACK.

    ``theirs`` begins ``ahead`` places before the counterpart of ``mine``.  The shift is the least of those
    that met, which differ by less than 2 * SLACK.
    """
    offsets = 4 * SLACK
    padded = np.zeros(len(mine) + offsets, np.int64) + (1 << 40)  # no shingle has this value
    skipped = 3 * SLACK - ahead
    part = theirs[:len(padded) - skipped]
    padded[skipped:skipped + len(part)] = part
    return np.lib.stride_tricks.sliding_window_view(padded, len(mine))[:offsets] == mine


def _counterpart(aligned: np.ndarray, start: int, end: int) -> tuple[int, int]:
    """Offsets at which the first and the last shingle of a run stand in the other text, as alike as possible."""
    first, last = np.flatnonzero(aligned[:, start]), np.flatnonzero(aligned[:, end - 1])
    apart = np.abs(first[:, None] - last)
    i, j = np.unravel_index(np.argmin(apart), apart.shape)
    return int(first[i]), int(last[j])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = MIN_WORDS - SHINGLE + 1
    for batch in batches:
        found = []
        for row in range(len(batch)):
            text, other = (batch.column(c)[row].values.to_numpy() for c in ("sequence", "other_sequence"))
            a, b, shift = (batch.column(c)[row].as_py() for c in ("first", "last", "shift"))
            mine = text[a:b + 1]
            # Offset 0 of a place lies 3 * SLACK before its counterpart by the shift.
            low = max(0, a - shift - 3 * SLACK)
            aligned = _aligned(mine, other[low:], a - shift - low)
            match = aligned.any(axis=0)
            stretches = [(0, len(mine))]
            while stretches:
                left, right = stretches.pop()
                # A changed word is a miss in both texts, so 8 matches a miss make a similarity of 0.8.  Where the
                # other text has more changes than that, a shorter run with fewer misses is tried.
                for cost in COSTS:
                    start, end = (left + i for i in _longest_run(match[left:right], cost))
                    if end - start < width:
                        break
                    before, after = _counterpart(aligned, start, end)
                    begin, stop = (a - shift - 3 * SLACK + i for i in (start + before, end + after))
                    run, span = np.unique(mine[start:end]), np.unique(other[begin:stop])
                    both = len(np.intersect1d(run, span, assume_unique=True))
                    if both >= SIMILARITY * (len(run) + len(span) - both):
                        found.append((row, a + start, a + end + SHINGLE - 1, begin, stop + SHINGLE - 1))
                        break
                if end - start >= width:
                    stretches += [(left, start), (end, right)]
        rows, *bounds = np.array(found, np.int64).reshape(-1, 5).T
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key").take(pa.array(rows)), batch.column("other_key").take(pa.array(rows)), *map(pa.array, bounds)],
            ["text_key", "other_key", "start", "end", "other_start", "other_end"])


def find_passages(documents: DataFrame) -> DataFrame:
    """Repeated passages: doc_id, start, end (words, end exclusive) and first_doc_id, a document with the same passage.

    ``documents`` has doc_id and text; other columns are ignored.  Every document with a repeated passage
    of at least MIN_WORDS words gives a row for each; overlapping finds are merged.  In one document of
    those that share a passage it is marked as well, with itself as first_doc_id.  Null, empty and short
    texts have none, and equal texts repeat as a whole.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(f"{c} long" for c in WINDOW_COLUMNS)
    with temporary(_met(documents.select("text").mapInArrow(_windows, schema)), "met") as met:
        needed = met.select(F.explode(F.array("text_key", "other_key")).alias("text_key")).distinct()
        sequences = stored(documents.select("text")
                           .mapInArrow(_sequences(bitmap_of(needed, "text_key")), "text_key long, sequence array<int>")
                           .dropDuplicates(["text_key"]), "sequences", free_shuffles=True)
        first_turn = stored(_compared(met.where(F.col("hashes") >= MIN_HASHES), sequences), "found", free_shuffles=True)
        places = stored(_open_places(met, first_turn), "places", free_shuffles=True)
    near = sequences.join(places, "text_key")
    bitmap = bitmap_of(near.mapInArrow(_runs(None), schema), "minimum")
    # One kind of key after the other, so that only half of the runs are on disk at once.
    by_kind = [stored(_met(near.mapInArrow(_runs(bitmap, (kind,)), schema)), "met-again", free_shuffles=True) for kind in (0, 1)]
    again = by_kind[0].union(by_kind[1]).groupBy("text_key", "other_key", "lane").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("shift").alias("shift"))
    found = first_turn.union(stored(_compared(again, sequences), "found-again", free_shuffles=True))
    texts = stored(documents.mapInArrow(_texts, f"doc_id {kind}, text_key long, n_words long"), "texts", free_shuffles=True)
    same = texts.groupBy("text_key").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n"),
                                         F.first("n_words").alias("n_words"))
    whole = same.where((F.col("n") > 1) & (F.col("n_words") >= MIN_WORDS)).select(
        "text_key", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end"), F.col("text_key").alias("other_key"))
    spans = (found.select("text_key", "start", "end", "other_key")
             .union(found.select("other_key", "other_start", "other_end", "other_key")).union(whole)
             .where(F.col("end") - F.col("start") >= MIN_WORDS).distinct())
    merged = stored(_merged(spans).join(same.select(F.col("text_key").alias("other_key"), "first_doc_id"), "other_key"), "spans", free_shuffles=True)
    return texts.join(merged, "text_key").select("doc_id", "start", "end", "first_doc_id").distinct()


def _met(windows: DataFrame) -> DataFrame:
    """Pairs of texts whose windows meet, with the part of the first text to compare and the places of both."""
    meetings = (windows.repartition("minimum").sortWithinPartitions("minimum", "text_key", "place")
                .mapInArrow(_meetings, "text_key long, other_key long, first int, last int, shift int, k byte, centre int"))
    # Windows of one passage have nearly the same shift; a shift near a bound counts on both sides.
    lane = F.floor(F.col("shift") / SLACK)
    stretch = lambda place: F.collect_set(F.floor(place / STRETCH).cast("int"))
    return (meetings.select("*", F.explode(F.array(lane, lane + 1)).alias("lane"))
            .groupBy("text_key", "other_key", "lane")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("shift").alias("shift"),
                 F.size(F.collect_set("k")).alias("hashes"), stretch(F.col("centre")).alias("stretches"),
                 stretch(F.col("centre") - F.col("shift")).alias("other_stretches")))


def _compared(met: DataFrame, sequences: DataFrame) -> DataFrame:
    """The passages that pairs of texts really share."""
    others = sequences.select(F.col("text_key").alias("other_key"), F.col("sequence").alias("other_sequence"))
    return (met.select("text_key", "other_key", "first", "last", "shift").distinct()
            .join(sequences, "text_key").join(others, "other_key").mapInArrow(
                _verify, "text_key long, other_key long, start long, end long, other_start long, other_end long"))


def _open_places(met: DataFrame, found: DataFrame) -> DataFrame:
    """Per text the stretches where it met others, and the spans found so far; both are bounded by its length."""
    stretches = (met.select("text_key", F.explode("stretches").alias("stretch"))
                 .union(met.select("other_key", F.explode("other_stretches"))).groupBy("text_key")
                 .agg(F.collect_set("stretch").alias("stretches")))
    spans = (found.select("text_key", "start", "end").union(found.select("other_key", "other_start", "other_end"))
             .groupBy("text_key", "start").agg(F.max("end").alias("end"))
             .groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return stretches.join(spans, "text_key", "left")


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping spans of a text as one, with the text that the earliest of them was found in."""
    order = Window.partitionBy("text_key").orderBy("start", "end", "other_key")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans.withColumn("fresh", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
               .withColumn("island", F.sum("fresh").over(order)))
    return (islands.groupBy("text_key", "island")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min_by("other_key", F.struct("start", "end", "other_key")).alias("other_key")).drop("island"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the documents that other documents repeat."""
    return find_passages(read_table(spark, data_dir, "documents"))
