"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects documents with too much of any signal.  Per stratum (language), the bad documents
and a part of the good ones put rules in one order, each stricter than the one before.  The other
good documents certify them in that order until one fails: an exact binomial bound must show that
a rule rejects at most a stated share of good documents.  A test in a fixed order needs no
correction for the number of rules, so the error level is divided among strata only.  Where the
labels can't certify any rule, only the fixed limits reject.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.tables import GAP, read_table, stored

# Signals, each a share of the text, and how they follow from the counts of ``text_counts``.
SIGNALS = {"symbols": "n_symbols / n_words", "capitals": "n_capitals / word_chars",
           "repeated_lines": "n_dup_lines / n_lines", "repeated_words": "n_repeat_words / n_words"}
# Cutoffs that are tried for every signal, the mildest first: 4, 2.83, 2, ... 0.004.
CUTOFFS = [2 ** (2 - i / 2) for i in range(21)]
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
# One in so many good documents helps to order the rules; the others certify them.
DESIGN_PART = 4
# Turn of documents that no rule rejects.
NEVER = 1 << 30
WINDOW = 8


def text_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the columns ``keep``, and counts over each whole text (null counts as empty).

    n_words, word_chars, n_symbols, n_capitals, n_lines (lines with a word), n_dup_lines (those
    equal to an earlier one) and n_repeat_words (words in 8-word windows that occur twice or more,
    compared by a 64-bit hash).
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = documents.select(
        "doc_id", *keep, F.array_remove(F.split(text, GAP), "").alias("words"), lines.alias("lines"),
        (F.length(text) - count(r"[\x20\x09-\x0D]")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count(r"\p{Lu}").alias("n_capitals"))
    grams = words.select(
        "*", F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).alias("grams")).drop("words", "lines")
    # Only texts that repeat a window are sorted.
    ordered = grams.withColumn("ordered", F.when(
        F.size(F.array_distinct("grams")) < F.size("grams"),
        F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i")))))).drop("grams")
    twin = lambda x, i, step: F.coalesce(F.get("ordered", i + step)["g"] == x["g"], F.lit(False))
    places = ordered.withColumn("places", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: twin(x, i, 1) | twin(x, i, -1)), lambda x: x["i"]))).drop("ordered")
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate("places", start, lambda a, p: F.struct(
        (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")


def _ln_factorial(x: Column) -> Column:
    """Natural logarithm of x!, exact below 20 and by Stirling's series from there on."""
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(x < 20, F.log(F.factorial(F.least(x, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` trials of chance ``p``; terms too small to count are left out."""
    n, k = n.cast("double"), k.cast("double")
    top = F.exp(_ln_factorial(n) - _ln_factorial(k) - _ln_factorial(n - k) + k * math.log(p) + (n - k) * math.log(1 - p))
    steps = F.least(k, 50 + 10 * F.sqrt(n)).cast("int")
    start = F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] * (k - i + 1) * (1 - p) / ((n - k + i) * p)
        return F.struct((a["sum"] + term).alias("sum"), term.alias("term"))

    terms = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    return F.when(k > n * p, 1.0).otherwise(top * F.aggregate(terms, start, add, lambda a: a["sum"]))


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                      error_level: float = ERROR_LEVEL) -> DataFrame:
    """One row per stratum with a certified rule: a cutoff per signal (null: the rule leaves it out).

    ``labelled`` has doc_id, stratum, good (boolean) and the signals.
    """
    names, cutoffs = list(SIGNALS), F.array(*map(F.lit, CUTOFFS))
    # Per signal the first of the falling cutoffs that the value exceeds: it and all later ones reject the row.
    first = lambda signal: F.size(F.filter(cutoffs, lambda c: c >= F.col(signal)))
    steps = F.array(*map(first, names))
    design = F.pmod(F.xxhash64("doc_id"), F.lit(DESIGN_PART)) == 0
    counts = stored(labelled.groupBy("stratum", steps.alias("steps")).agg(
        F.count_if(F.col("good") & design).alias("design"), F.count_if(F.col("good") & ~design).alias("holdout"),
        F.count_if(~F.col("good")).alias("bad")), "label-counts")
    # Single cutoffs that catch further bad documents, those that cost the fewest good ones for each first.
    # Where no good document is rejected, the cost falls with the distance to the nearest one.
    so_far = Window.partitionBy("stratum", "signal").orderBy("step")
    whole = Window.partitionBy("stratum", "signal")
    nearest = F.coalesce(F.min(F.when(F.col("design") > 0, F.col("step"))).over(whole), F.lit(len(CUTOFFS)))
    cost = F.sum("design").over(so_far) + F.least(F.lit(1.0), F.pow(F.lit(2.0), (F.col("step") - nearest) / 2))
    single = (counts.select("stratum", F.posexplode("steps").alias("signal", "step"), "design", "bad")
              .groupBy("stratum", "signal", "step").agg(F.sum("design").alias("design"), F.sum("bad").alias("bad"))
              .select("stratum", "signal", "step", "bad", (cost / F.sum("bad").over(so_far)).alias("cost"))
              .where((F.col("bad") > 0) & (F.col("step") < len(CUTOFFS)))
              .withColumn("turn", F.row_number().over(Window.partitionBy("stratum").orderBy("cost", "signal", "step"))))
    ordered = stored(single.groupBy(F.col("stratum").alias("of")).agg(
        F.collect_list(F.struct("signal", "step", "turn")).alias("rules")), "quality-rules")
    # The rule of a turn joins all cutoffs up to it, so each rule rejects what the one before it does.
    turn = F.array_min(F.transform(F.filter("rules", lambda r: F.get("steps", r["signal"]) <= r["step"]), lambda r: r["turn"]))
    turns = (counts.join(ordered, counts["stratum"].eqNullSafe(ordered["of"]))
             .groupBy("stratum", F.coalesce(turn, F.lit(NEVER)).alias("turn"))
             .agg(*[F.sum(c).alias(c) for c in ("design", "holdout", "bad")]))
    total = F.sum("holdout").over(Window.partitionBy("stratum"))
    # Strata with too few labels for any certificate take no share of the error level.
    able = F.when(F.col("n") * math.log(1 - max_false_rejection) <= math.log(error_level), F.struct("stratum"))
    so_far = Window.partitionBy("stratum").orderBy("turn")
    passed = binomial_tail(F.col("n"), F.col("rejected"), max_false_rejection) <= error_level / F.col("strata")
    best = (turns.withColumn("n", total).withColumn("strata", F.size(F.collect_set(able).over(Window.partitionBy())))
            .select("stratum", "turn", "n", "strata", F.sum("holdout").over(so_far).alias("rejected"),
                    F.sum(F.col("bad") - DESIGN_PART * F.col("design")).over(so_far).alias("gain"))
            .where((F.col("turn") < NEVER) & (F.col("strata") > 0)).withColumn("certified", F.min(passed).over(so_far))
            .where("certified and gain > 0").groupBy("stratum").agg(F.max_by("turn", F.struct("gain", -F.col("turn"))).alias("last")))
    strictest = lambda i: F.array_max(F.transform(
        F.filter("rules", lambda r: (r["signal"] == i) & (r["turn"] <= F.col("last"))), lambda r: r["step"]))
    return (best.join(ordered, best["stratum"].eqNullSafe(ordered["of"]))
            .select("stratum", *[F.get(cutoffs, strictest(i)).alias(f"max_{s}") for i, s in enumerate(names)]))


def judge_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of each document, base_failed, and whether it is kept.

    ``documents`` has doc_id, text and the column named by ``stratum`` (null is a stratum of its
    own); ``labels`` has doc_id and quality (1 good, 0 bad; null is ignored).  Other columns are
    ignored.  Texts under 20 words, or with over 30% of their words in repeated windows, fail
    whatever the labels say.  Each row gives one row.
    """
    counts = stored(text_counts(documents.select("doc_id", "text", F.col(stratum).alias("stratum")), "stratum"), "text-counts")
    signals = counts.select("*", *[F.coalesce(F.expr(f"try_divide({v.replace(' /', ',')})"), F.lit(0.0)).alias(s)
                                   for s, v in SIGNALS.items()])
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = certified_cutoffs(signals.join(good, "doc_id")).withColumnRenamed("stratum", "of")
    over = F.lit(False)
    for s in SIGNALS:
        over = over | F.coalesce(F.col(s) > F.col(f"max_{s}"), F.lit(False))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (signals.join(cutoffs, signals["stratum"].eqNullSafe(cutoffs["of"]), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~over).alias("kept")))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
