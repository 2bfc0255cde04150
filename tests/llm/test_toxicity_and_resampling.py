"""Held-out accuracy of the toxicity scores, and what the resampling prefers."""

import random

from pyspark.sql import functions as F

from txwatch.llm.resampling import resample
from txwatch.llm.toxicity import toxicity_scores


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(200)]
    # Made-up abuse: nonsense words stand for terms that no list knows.
    abuse = ["grobnik", "zarvole", "plimfud", "idiot"]
    texts = [prose(rng, plain, 40) + (" " + prose(rng, abuse, 4) if i % 5 == 0 else "") for i in range(600)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1000, None, None), (1001, "", "x"), (1002, "word1 " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, labels, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(rows)
    held_out = range(0, 600, 3)
    assert sum(got[i].predicted == (i % 5 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert [got[i].predicted for i in (1000, 1001, 1002)] == [0, 0, 0]


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "you worthless idiot"), (2, "a calm day at the sea")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity_scores(docs, labels, F.lit(True)).collect()}
    assert got == {1: 1, 2: 0}
    assert toxicity_scores(docs.limit(0), labels, F.lit(True)).count() == 0
    assert toxicity_scores(docs, labels, F.lit(False)).count() == 2


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(4)
    good, bad = [f"good{i}" for i in range(50)], [f"bad{i}" for i in range(50)]
    rows = [(i, prose(rng, good if i % 2 else bad, 60), 0.0) for i in range(400)] + [(500, None, None), (501, "", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key double")
    target = docs.where("doc_id % 2 = 1 and doc_id < 100").select("doc_id")
    got = resample(docs, target, share=0.5).collect()
    assert len(got) == len(rows)
    assert sum(r.selected for r in got) == round(0.5 * len(rows))
    assert sum(r.selected and r.doc_id % 2 for r in got) >= 190
    assert {r.log_weight for r in got if r.doc_id >= 500} == {0.0}
    assert sorted(got) == sorted(resample(docs, target, share=0.5).collect())
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).where("log_weight <> 0").count() == 0


def test_log_weight_adds_up_over_words_and_pairs(spark):
    texts = ["good", "good good", "good good good", "bad bad bad bad"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, two, three, _ = (r.log_weight for r in resample(docs, docs.where("doc_id < 3").select("doc_id")).orderBy("doc_id").collect())
    assert one > 0 and abs((three - two) - (two - one)) < 1e-9
