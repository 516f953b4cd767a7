"""Mix document sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled into one stream of words and cut into blocks of equal
size.  A golden-ratio lattice deals the slots of the mixture to the sources, so that every
stretch of the mixture, however short, holds the sources close to their weights.  The slots of
a source are ranked, and each takes the block of its rank; a source that is asked for more than
it has starts again from its first block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.tables import read_table, stored, word_count

# Words of a block.
BLOCK_WORDS = 1024
# Rows that one ranking group holds on average; prefix sums over groups join them.
GROUP_ROWS = 10_000
GOLDEN = (math.sqrt(5) - 1) / 2


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size, ``weights`` source and weight.  The targets add up to
    ``share`` of all words, in proportion to the weights, but none is above ``repeats`` times its
    source; what a capped source leaves is shared among the others by weight.

    The level that all uncapped sources share per unit of weight follows from one ordered pass:
    sources are capped in order of their cap per weight.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).drop(weights["source"])
            .withColumn("cap", F.lit(repeats) * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"),
                                              F.col("level"))).over(everything))
            .withColumn("target", F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")),
                                             F.col("cap")).cast("double"))
            .select("source", "source_size", "target"))


def _running(rows: DataFrame, order: list[str], value: str, total: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` over earlier rows of the same source_no.

    Rows are ranked inside their ``part``, and the totals of earlier parts are added, so a source
    with a third of all rows is spread over many tasks.
    """
    inside = (Window.partitionBy("source_no", "part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    parts = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source_no", "part").agg(F.sum(value).alias("in_part"))
              .select("source_no", "part", F.coalesce(F.sum("in_part").over(parts), F.lit(0)).alias("part_start")))
    return (rows.withColumn(total, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, ["source_no", "part"])
            .withColumn(total, F.col(total) + F.col("part_start")).drop("part_start"))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2,
                block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Schedule documents so that sources appear by weight.

    ``documents`` has doc_id, source and text; other columns are ignored.  ``weights`` has one
    row per source with a positive weight; a source without one is left out.  Returns

    * the schedule: slot (place in the mixture), doc_id, from_word, n_words;
    * the documents: doc_id, size, source_size, target.

    Rows with the same doc_id are one document (the longest row counts).  A null source is a
    source of its own; null and empty texts have no words and are never taken; an empty table
    gives empty results.  Everything follows from hashes of doc_id, so reruns agree.
    """
    spark = documents.sparkSession
    rows = stored(documents.select("doc_id", F.struct(word_count(F.col("text")).alias("size"), "source").alias("it"))
                  .groupBy("doc_id").agg(F.max("it").alias("it")).select("doc_id", "it.size", "it.source"), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats)
    blocks = F.ceil(F.floor("target") / block_words)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = stored(targets.select("*", F.row_number().over(order).alias("source_no"), blocks.alias("blocks"),
                                    (F.sum(blocks).over(order) - blocks).alias("first_cell")), "sources")
    slots = sources.agg(F.sum("blocks")).first()[0] or 0
    groups = max(1, rows.count() // GROUP_ROWS)

    known = F.col("d.source").eqNullSafe(F.col("s.source"))
    documents = (rows.alias("d").join(sources.alias("s"), known)
                 .select("doc_id", "size", "source_no", "source_size", "target"))
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    placed = _running(documents.where("size > 0").withColumn("place", shuffled)
                      .withColumn("part", F.shiftrightunsigned("place", 1) % groups),
                      ["place", "doc_id"], "size", "start")
    passes = (placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn"))
              .withColumn("start", F.col("start") + F.col("turn") * F.col("source_size"))
              .withColumn("end", F.least(F.col("start") + F.col("size"), F.floor("target")))
              .where("start < end"))
    pieces = (passes.select("*", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                      F.floor((F.col("end") - 1) / block_words))).alias("rank"))
              .select("source_no", "rank", "doc_id",
                      (F.greatest("start", F.col("rank") * block_words) - F.col("start")).alias("from_word"),
                      (F.least("end", (F.col("rank") + 1) * block_words)
                       - F.greatest("start", F.col("rank") * block_words)).alias("n_words")))
    schedule = (_slots(spark, sources, slots).join(pieces, ["source_no", "rank"])
                .select("slot", "doc_id", "from_word", "n_words"))
    return schedule, documents.drop("source_no")


def _slots(spark: SparkSession, sources: DataFrame, slots: int) -> DataFrame:
    """slot, source_no and rank: the golden-ratio lattice mapped through cumulative block counts.

    Point j of the lattice lies in cell ``j * step mod slots``; every cell is met exactly once and
    belongs to the source whose range of cells holds it.  So the slots are made from each source's
    cells, in pieces, by the inverse of the step.
    """
    step = max(1, round(slots * GOLDEN))
    while math.gcd(step, max(1, slots)) > 1:
        step += 1
    back = pow(step, -1, slots) if slots > 1 else 0
    piece = GROUP_ROWS
    cells = (sources.where("blocks > 0")
             .select("source_no", "first_cell", "blocks",
                     F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / piece))).alias("piece"))
             .repartition("source_no", "piece")
             .select("source_no", F.explode(F.sequence(
                 F.col("first_cell") + F.col("piece") * piece,
                 F.col("first_cell") + F.least("blocks", (F.col("piece") + 1) * piece) - 1)).alias("cell")))
    slot = (F.col("cell").cast("decimal(19,0)") * F.lit(back).cast("decimal(19,0)")
            % F.lit(max(1, slots)).cast("decimal(19,0)")).cast("long")
    ranked = _running(cells.select("source_no", slot.alias("slot"), F.lit(1).alias("one"))
                      .withColumn("part", F.floor(F.col("slot") / (4 * piece))), ["slot"], "one", "rank")
    return ranked.select("slot", "source_no", "rank")


def ordered_weights(documents: DataFrame, pattern: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights that repeat ``pattern`` over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, pattern)), (place % len(pattern) + 1).cast("int"))
    return documents.select("source").distinct().select("source", weight.alias("weight"))


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture of all documents takes from each of them."""
    documents = read_table(spark, data_dir, "documents")
    schedule, sized = mix_sources(documents, ordered_weights(documents))
    taken = schedule.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (sized.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
