"""Exact Jaccard join of documents on word shingles, as a join in metric space.

Documents whose shingle sets have a Jaccard similarity of at least 0.8 are linked, and linked
documents form components.  Jaccard distance is a metric, so regions around pivots can be joined
one by one: a region holds every document that may have a partner there, and documents near the
edge of a region are copied into the next one.

A document taken at random is at distance 1 from nearly all others, so the first regions can't be
drawn around such pivots.  They are drawn around small pieces instead: shingles are dealt into
parts by hash, and documents whose part holds exactly the same shingles share a region.  Two
linked sets differ in few shingles, each of which spoils one part, so among a stated number of
parts at least one is shared (see ``_region_keys``).  Sets near the edge of a size class are
copied into the next one.

Inside a region, sets are compared by profile: how many shingles fall into each of 256 cells.  The
distance of two profiles is a metric, and never more than the number of shingles in which the
sets differ.  The region's first member is the pivot.  Members are ordered by their distance from
it, and by the triangle inequality only members within a window of that order can be linked.  A
large region is joined again in smaller ones, block by block.  Pairs that pass are compared
exactly, in two turns: first each member with one partner, then only what those links left apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.bitmaps import bitmap_of, passes
from payrisk.llm.components import connected_components
from payrisk.llm.shingles import distinct_shingles, mix, small_batches
from payrisk.llm.tables import read_table, stored

# Linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
# Sets below this size have one shingle a part.
SMALL = 32
# Cells of a profile.
CELLS = 256
# Members of a region that one task compares at once.
BLOCK = 4096
# Mark of rows that are compared with every other row of their region.
WHOLE = -1


def _class_parts(size_class: np.ndarray) -> np.ndarray:
    """Parts of sets with 2**c to 2**(c+1) - 1 shingles: at most 1, 2 or 3 shingles a part on average."""
    top = 2.0 ** (size_class + 1)
    return np.ceil(top / np.select([top <= 2 * SMALL, top <= 256], [1, 2], 3)).astype(np.int64)


def _allowed(sizes: np.ndarray) -> np.ndarray:
    """The most shingles in which a set can differ from one it is linked with."""
    return sizes * (100 - PERCENT) // PERCENT


def _parts(hashes: np.ndarray, offsets: np.ndarray, single: frozenset[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Region keys of all parts, with the set and the size class each belongs to.

    A set takes part in its own size class, and in the next if a partner can be there.  A key is
    a hash of a part's content; keys of larger parts come first in order, since small parts often
    hold nothing but a common phrase.
    """
    sizes = np.diff(offsets)
    own = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    next_too = np.flatnonzero(sizes * 100 >= PERCENT * 2 ** (own + 1))
    copies = np.concatenate([np.flatnonzero(sizes > 0), next_too])
    classes = np.concatenate([own[sizes > 0], own[next_too] + 1])
    order = np.argsort(copies, kind="stable")
    copies, classes = copies[order], classes[order]
    counts = sizes[copies]
    at = np.repeat(offsets[copies] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    shingle = hashes[at]
    alone = (2 ** (classes + 1) <= SMALL) | np.isin(classes, list(single))
    parts = np.where(alone, counts, _class_parts(classes))
    first = np.concatenate([[0], np.cumsum(parts)])
    place = (mix(shingle) >> np.uint64(11)).astype(np.int64) % np.repeat(parts, counts)
    alone_rows = np.repeat(alone, counts)
    place[alone_rows] = (np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts))[alone_rows]
    cell = place + np.repeat(first[:-1], counts)
    held = np.bincount(cell, minlength=first[-1])
    mixed = mix(shingle + np.uint64(1))
    low = np.bincount(cell, (mixed & np.uint64(0xFFFFFFFF)).astype(np.float64), first[-1]).astype(np.uint64)
    high = np.bincount(cell, (mixed >> np.uint64(32)).astype(np.float64), first[-1]).astype(np.uint64)
    content = mix(low + (high << np.uint64(32)) + np.repeat(classes, parts).astype(np.uint64))
    full = held > 0
    key = ((np.uint64(255) - np.minimum(held, 255).astype(np.uint64)) << np.uint64(55)) | (content >> np.uint64(9))
    copy = np.repeat(np.arange(len(copies)), parts)[full]
    return key[full], copies[copy], classes[copy]


def _region_keys(hashes: np.ndarray, offsets: np.ndarray, single: frozenset[int]) -> tuple[np.ndarray, np.ndarray]:
    """The region keys of each set, and the index of the set.

    Linked sets x and y differ in at most d = ``_allowed`` shingles, which spoil at most d parts.
    If more than d parts of a set are in use, x and y share a part, and they share one among the
    first d + 1 of each under any common order of keys.
    """
    key, owner, classes = _parts(hashes, offsets, single)
    runs = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (classes[1:] != classes[:-1])]) if len(key) else []
    wanted = np.zeros(len(key), bool)
    needed = _allowed(np.diff(offsets)) + 1
    for first, last in zip(runs, np.r_[runs[1:], len(key)]):
        key[first:last].sort()
        wanted[first:min(last, first + needed[owner[first]])] = True
    return key[wanted].view(np.int64), owner[wanted]


def _set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set; 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    sizes = np.diff(offsets).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes) | np.uint64(1), np.uint64(0)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identity and size of each document's set, and the size class in which it uses too few parts (-1: none)."""
    for batch in small_batches(batches):
        hashes, offsets = distinct_shingles(batch.column("text"))
        sizes = np.diff(offsets)
        _, owner, classes = _parts(hashes, offsets, frozenset())
        used = np.bincount(owner * 64 + classes, minlength=64 * len(sizes)).reshape(-1, 64)
        short = (used > 0) & (used <= _allowed(sizes)[:, None])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(_set_ids(hashes, offsets)),
             pa.array(np.where(short.any(axis=1), short.argmax(axis=1), -1))],
            ["doc_id", "n_shingles", "set_id", "short_class"])


def _members(single: frozenset[int]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a task go out once
        for batch in small_batches(batches):
            hashes, offsets = distinct_shingles(batch.column("text"))
            ids = _set_ids(hashes, offsets)
            fresh = np.array([not (i in seen or seen.add(i)) for i in ids.tolist()], bool)
            keys, owner = _region_keys(hashes, offsets, single)
            keep = fresh[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[keep]), pa.array(ids[owner[keep]]), pa.array(np.diff(offsets)[owner[keep]].astype(np.int32))],
                ["region", "set_id", "size"])
    return place


def _shared_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops repeated rows and regions with one member from rows sorted by region and set.

    Holds one row back at a time, so a region may have any number of members.
    """
    held, held_shared = None, False
    names = ["region", "set_id", "size"]
    for batch in batches:
        columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        if held is not None:
            columns = [np.concatenate([[h], c]) for h, c in zip(held, columns)]
        if not len(columns[0]):
            continue
        region, ids, _ = columns
        fresh = np.r_[True, (region[1:] != region[:-1]) | (ids[1:] != ids[:-1])]
        region, ids, size = (c[fresh] for c in columns)
        same = region[1:] == region[:-1]
        shared = np.r_[same, False] | np.r_[held_shared, same]
        held, held_shared = (region[-1], ids[-1], size[-1]), bool(shared[-1])
        out = np.flatnonzero(shared[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(region[out]), pa.array(ids[out]), pa.array(size[out].astype(np.int32))], names)
    if held_shared:
        yield pa.RecordBatch.from_arrays([pa.array([held[0]]), pa.array([held[1]]), pa.array([held[2]], pa.int32())], names)


def _sets(bitmap: np.ndarray):
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(passes(bitmap, batch.column("doc_key").to_numpy().view(np.uint64))))
            hashes, offsets = distinct_shingles(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_key"), pa.array(_set_ids(hashes, offsets)), lists],
                                             ["doc_key", "set_id", "shingles"])
    return give


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles in each of CELLS cells, at most 255, one byte each."""
    for batch in batches:
        lists = batch.column("shingles")
        counts = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy().view(np.uint64)
        cell = np.repeat(np.arange(len(batch)), counts) * CELLS + (values % np.uint64(CELLS)).astype(np.int64)
        profile = np.minimum(np.bincount(cell, minlength=len(batch) * CELLS), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_id"), pa.array([row.tobytes() for row in profile.reshape(-1, CELLS)], pa.binary())],
            ["set_id", "profile"])


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64)


def _join_regions(first_only: bool):
    """Pairs (a < b) of each region that may be linked.

    Rows come sorted by region; a region's rows are held until it is complete, which its block
    size bounds.  With ``first_only`` each member is given with its nearest partner before it, else
    with all partners outside its component.
    """
    def pairs(region, ids, size, side, component, profile):
        start = np.r_[True, region[1:] != region[:-1]]
        pivot = np.flatnonzero(start)[np.cumsum(start) - 1]
        away = np.concatenate([_distance(profile[i:i + 8192], profile[pivot[i:i + 8192]])
                               for i in range(0, len(region), 8192)])
        order = np.lexsort((away, np.cumsum(start)))
        region, ids, size, side, component, profile, away = (
            c[order] for c in (region, ids, size, side, component, profile, away))
        left, shift, found = np.arange(len(region)), 0, []
        alone = np.ones(len(region), bool)
        while len(left):
            shift += 1
            left = left[left + shift < len(region)]
            right = left + shift
            # Linked sets differ in at most (x + y) * (100 - PERCENT) / (100 + PERCENT) shingles; the window
            # for the order by distance takes the largest partner that a set can have.
            near = (region[left] == region[right]) & (away[right] - away[left] <= _allowed(size[left]))
            left, right = left[near], right[near]
            x, y = size[left], size[right]
            fits = ((100 * np.minimum(x, y) >= PERCENT * np.maximum(x, y)) & (component[left] != component[right])
                    & ((side[left] != side[right]) | (side[left] == WHOLE)))
            if first_only:
                fits &= alone[right]
            i = np.flatnonzero(fits)
            for i in np.array_split(i, len(i) // 8192 + 1):
                i = i[(100 + PERCENT) * _distance(profile[left[i]], profile[right[i]]) <= (100 - PERCENT) * (x[i] + y[i])]
                alone[right[i]] = False
                found.append(np.stack([ids[left[i]], ids[right[i]]]))
        both = np.sort(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            profile = np.frombuffer(b"".join(batch.column("profile").to_pylist()), np.uint8).reshape(-1, CELLS)
            now = [batch.column(n).to_numpy(zero_copy_only=False)
                   for n in ("region", "set_id", "size", "side", "component")] + [profile]
            now = [np.concatenate(c) for c in zip(held, now)] if held else now
            if not len(now[0]):
                continue
            whole = int(np.searchsorted(now[0], now[0][-1]))  # the last region may go on in the next batch
            held = [c[whole:] for c in now]
            if whole:
                yield pairs(*[c[:whole] for c in now])
        if held:
            yield pairs(*held)
    return join


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs that are linked."""
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        sides = [(c.flatten().to_numpy(), c.offsets.to_numpy() - c.offsets[0].as_py())
                 for c in (batch.column("left"), batch.column("right"))]
        (x, at), (y, to) = sides
        for i in range(len(batch)):
            total = at[i + 1] - at[i] + to[i + 1] - to[i]
            both = total - len(np.unique(np.concatenate([x[at[i]:at[i + 1]], y[to[i]:to[i + 1]]])))
            keep[i] = 100 * both >= PERCENT * (total - both)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))


def _candidates(members: DataFrame, profiles: DataFrame, components: DataFrame | None) -> DataFrame:
    """Pairs of sets that may be linked, from all regions."""
    component = F.col("set_id")
    if components is not None:
        members = stored(members.join(components.withColumnRenamed("id", "set_id"), "set_id", "left")
                         .withColumn("component", F.coalesce("component", "set_id")), "members")
        apart = members.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        members = members.join(apart.select("region"), "region")
        component = F.col("component")
    blocks = F.ceil(F.col("members") / BLOCK)
    large = (members.groupBy("region").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK)
             .select("region", blocks.alias("blocks")))
    mine = F.pmod(F.xxhash64("set_id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("blocks") - 1, F.lit(0).cast("long"))))
    placed = (members.join(stored(large, "large-regions"), "region", "left").select("*", component.alias("of"), other.alias("other"))
              .select(F.when(F.col("blocks").isNull(), F.col("region"))
                      .otherwise(F.xxhash64("region", F.least(mine, "other"), F.greatest(mine, "other"))).alias("region"),
                      "set_id", "size", F.col("of").alias("component"),
                      F.when(F.col("blocks").isNull() | (mine == F.col("other")), WHOLE).otherwise(mine.cast("int")).alias("side")))
    return (placed.join(profiles, "set_id").repartition("region").sortWithinPartitions("region")
            .select("region", "set_id", "size", "side", "component", "profile")
            .mapInArrow(_join_regions(components is None), "a long, b long").distinct())


def link_sets(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between shingle sets that connect all that are similar enough.

    Sets that the first turn connects are linked to the smallest of them, and links that would only
    join what others already connect are left out.
    """
    short = sets.where("short_class >= 0").select("short_class").distinct().collect()  # at most one row per size class
    schema = "region long, set_id long, size int"
    members = stored(documents.select("text").mapInArrow(_members(frozenset(r[0] for r in short)), schema)
                     .repartition("region").sortWithinPartitions("region", "set_id")
                     .mapInArrow(_shared_regions, schema), "members")
    # Close copies share many regions; regions with the same members are joined once.
    same = (members.groupBy("region").agg(F.bit_xor(F.xxhash64("set_id")).alias("who"), F.count("*").alias("n"))
            .groupBy("who", "n").agg(F.min("region").alias("region")))
    members = stored(members.join(same.select("region"), "region"), "members")
    needed = stored(members.select("set_id").distinct()
                    .join(sets.groupBy("set_id").agg(F.min("doc_key").alias("doc_key")), "set_id"), "needed")
    shingled = stored(documents.select(F.xxhash64("doc_id").alias("doc_key"), "text")
                      .mapInArrow(_sets(bitmap_of(needed, "doc_key")), "doc_key long, set_id long, shingles array<long>")
                      .join(needed, ["doc_key", "set_id"], "left_semi").dropDuplicates(["set_id"]).drop("doc_key"), "shingle-sets")
    profiles = stored(shingled.mapInArrow(_profiles, "set_id long, profile binary"), "profiles")

    def verified(pairs: DataFrame) -> DataFrame:
        side = lambda key, name: shingled.select(F.col("set_id").alias(key), F.col("shingles").alias(name))
        return stored(pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").select("a", "b", "left", "right")
                      .mapInArrow(_compare, "a long, b long"), "links")

    components = stored(connected_components(verified(_candidates(members, profiles, None))), "components")
    return components.select("id", "component").toDF("a", "b").union(verified(_candidates(members, profiles, components)))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id in reach by links) and component_size.

    ``documents`` has doc_id and text; other columns are ignored.  Null texts and texts without a
    word have no shingles and are linked with nothing.  Every row gives a row; rows that share a
    doc_id are one document where they are linked.  Similarities are exact up to collisions of
    64-bit hashes.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    sets = stored(documents.mapInArrow(_describe, f"doc_id {kind}, n_shingles long, set_id long, short_class long")
                  .withColumn("doc_key", F.xxhash64("doc_id")), "sets")
    components = stored(connected_components(link_sets(documents, sets.where("n_shingles > 0"))), "components")
    known = stored(sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                   .join(components.withColumnRenamed("id", "set_id"), "set_id", "left")
                   .withColumn("component", F.coalesce("component", "set_id")), "known-sets")
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("n").alias("component_size"))
    named = stored(known.join(smallest, "component").select("set_id", "component_id", "component_size"), "named-sets")
    return (sets.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("component_size", F.lit(1)).alias("component_size")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
