"""Every pipeline stage on odd rows, and what a whole run leaves behind.  Texts and labels are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    r = random.Random(9)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(r.choices(words, k=80)) for _ in range(120)] + ["buy cheap pills now " * 12 + str(i) for i in range(60)]
    passage = " ".join(f"exam{i}" for i in range(20))
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(1000, texts[0], None, None, None), (1001, texts[0] + " word1", "en", "s0", 3), (1002, passage, "en", "s1", 9),
             (1003, None, None, None, None), (1004, "", "en", "s0", 0), (None, texts[1], "en", "s0", 1), (5, texts[5], "en", "s2", len(texts[5]))]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(0, 180, 2)] + [(1, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        after = apply(spark, docs, base)
        assert after.columns == docs.columns and apply(spark, docs.limit(0), base).count() == 0
        kept[name] = [r["doc_id"] for r in after.collect()]
    assert not set(kept["quality classifier"]) & set(range(120, 180)) and set(range(120)) <= set(kept["quality classifier"])
    once = kept["exact dedup"]
    assert len(once) == len(set(once)) and 1000 not in once and None not in once and {0, 1, 5, 1003} <= set(once)
    assert 1002 not in kept["benchmark decontamination"] and set(range(120)) <= set(kept["benchmark decontamination"])


def test_run_leaves_only_what_it_returns(spark, base):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "shoal", "corpus-pipeline")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    out = corpus_pipeline.run(spark, base)
    assert out.count() > 50
    assert len(set(os.listdir(folder)) - before) == 1  # the last stage still reads its input
