"""The stages from raw documents to token ids, on a small corpus with odd rows."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(8)
    # Made-up prose and abuse.
    words = [f"{a}{b}" for a in ("mar", "sel", "tov", "lin", "dra") for b in ("en", "ik", "osa", "ul", "ep", "ant")]
    texts = {i: " ".join(rng.choice(words) for _ in range(60)) for i in range(100)}
    item = " ".join(rng.choice(words) for _ in range(15))
    texts |= {i: texts[i] + " you idiot worthless scum moron" for i in range(0, 100, 4)}
    texts |= {200: texts[1], 201: texts[2] + " more", 202: f"{texts[3][:30]} {item.upper()}", 203: None, 204: ""}
    save(spark, tmp_path, "documents", [(i, t, None, "s", len(t or "")) for i, t in texts.items()], SCHEMA)
    save(spark, tmp_path, "labels", [(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")
    save(spark, tmp_path, "benchmark", [("b1", item), ("b2", None)], "item_id string, text string")
    return str(tmp_path)


def test_each_decision_takes_effect(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert {i for i in range(100) if i % 4} <= kept
    assert not kept & {*range(0, 100, 4), 200, 201, 202}


def test_stages_keep_the_columns_and_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert out.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == 0
