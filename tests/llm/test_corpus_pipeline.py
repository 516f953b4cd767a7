"""The corpus pipeline on made-up documents: each stage's decisions take effect."""

import random

import corpus_pipeline


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(40, 900)
    rows = [(i, prose(80, i) + "\nShared menu line", "a" if i % 2 else "b") for i in range(40)]
    rows += [(100, rows[3][1], "a"), (101, prose(60, 101) + " " + item, "b"), (102, "too short", "a"), (103, None, None), (104, "", "a")]
    kind = "doc_id long, text string, source string, lang string, taken int, first_slot string, stratum string"
    spark.createDataFrame([(*r, "en", 7, "x", "y") for r in rows], kind).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(40))
    assert all(r.text == prose(80, d) and r.taken > 0 for d, r in got.items())
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "line dedup", "near duplicates", "benchmark decontamination", "source mixing"]
