"""Random samples of an exact size, drawn without sorting a class in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.ordering import running_sum_before
from payrisk.schema import TRANSACTION_ID


def shuffled_rank(df: DataFrame, seed: int, out: str, key: str = TRANSACTION_ID) -> DataFrame:
    """Add the place (from 0) of each row in a random order that depends on keys and seed alone."""
    order = F.struct(F.xxhash64(F.lit(seed), key), F.col(key))
    return running_sum_before(df.withColumns({"_order": order, "_one": F.lit(1)}), "_order", "_one", out).drop("_order", "_one")


def balanced(train: DataFrame, label: str, repeat_rarer: bool, seed: int = 42) -> DataFrame:
    """Both classes equally large, by drawing from the larger or by repeating rows of the rarer.

    Drawn rows are distinct.  Repeats are even: every rare row is taken as often as the others, but
    for the remainder, which falls on random ones.  Rows of a single class are returned as they are.
    """
    sizes = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    if len(sizes) < 2:
        return train
    rarer = min(sizes, key=lambda c: (sizes[c], -c))
    few, many = sizes[rarer], sum(sizes.values()) - sizes[rarer]
    rare, common = train.where(F.col(label) == rarer), train.where(F.col(label) != rarer)
    if not repeat_rarer:
        return rare.unionByName(shuffled_rank(common, seed, "_place").where(F.col("_place") < few).drop("_place"))
    times = F.lit(many // few) + (F.col("_place") < many % few).cast("int")
    repeated = shuffled_rank(rare, seed, "_place").withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
    return common.unionByName(repeated.drop("_place", "_copy"))
