"""Find benchmark items inside documents by MinHash containment search.

Items are partitioned by size.  The partition sets how many of an item's smallest shingle hashes
(its MinHash values) are indexed: so many that a document holding the required share of the item
must hold at least one of them, however long the document is.  Documents that do are candidates,
and the exact number of shared shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.bitmaps import bitmap_of, passes
from payrisk.llm.shingles import distinct_shingles, small_batches
from payrisk.llm.tables import read_table, stored

CONTAINMENT = 0.8


def _item_shingles(least: float):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, offsets = distinct_shingles(batch.column("text"))
            sizes = np.diff(offsets)
            top = 2 ** np.ceil(np.log2(np.maximum(sizes, 1) + 1)) - 1  # the largest size in the item's partition
            minima = np.floor((1 - least) * top + 1e-9) + 1
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(hashes)) - offsets[owner]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_key").take(pa.array(owner)), pa.array(hashes.view(np.int64)),
                 pa.array(sizes[owner]), pa.array(place < minima[owner])],
                ["item_key", "hash", "item_shingles", "is_minimum"])
    return explode


def _marks(bitmap: np.ndarray):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, offsets = distinct_shingles(batch.column("text"))
            hit = np.flatnonzero(passes(bitmap, hashes))
            owner = np.searchsorted(offsets, hit, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(hashes[hit].view(np.int64))], ["doc_id", "hash"])
    return explode


def find_leaks(documents: DataFrame, items: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """Pairs of document and benchmark item it contains: doc_id, item_id, shared, item_shingles.

    A document contains an item when it holds at least ``least`` of the item's distinct 5-word
    shingles.  ``documents`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Null and empty texts contain nothing and are contained nowhere.  An item under five
    words is found only as a whole short text.  Repeated rows count once; items that share an
    item_id but not the text are searched one by one.
    """
    items = (items.select("item_id", "text").distinct()
             .withColumn("item_key", F.xxhash64("item_id", "text")))
    parts = stored(items.select("item_key", "text").mapInArrow(
        _item_shingles(least), "item_key long, hash long, item_shingles long, is_minimum boolean"), "item-shingles")
    kind = documents.schema["doc_id"].dataType.simpleString()
    marks = stored(documents.select("doc_id", "text").mapInArrow(
        _marks(bitmap_of(parts, "hash")), f"doc_id {kind}, hash long").distinct(), "item-marks")
    candidates = marks.join(parts.where("is_minimum"), "hash").select("doc_id", "item_key").distinct()
    shared = (candidates.join(parts, "item_key").join(marks, ["doc_id", "hash"])
              .groupBy("doc_id", "item_key").agg(F.count("*").alias("shared"), F.first("item_shingles").alias("item_shingles"))
              .where(F.col("shared") >= least * F.col("item_shingles") - 1e-9))
    return (shared.join(items.select("item_key", "item_id"), "item_key")
            .select("doc_id", "item_id", "shared", "item_shingles").distinct())


def leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
