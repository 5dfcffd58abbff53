"""The stages in order over an invented corpus with one fault per document."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import prose


def test_pipeline(spark, tmp_path):
    rng = random.Random(8)
    clean = {i: prose(rng, 60) for i in range(50)}
    copied = clean[3] + "\n"
    item = prose(rng, 20)
    faulty = {100: "too short", 101: copied, 102: f"{item} {prose(rng, 30)}", 103: None,
              104: f"{prose(rng, 40)} a.b@mail.example"}
    rows = [(i, t, "en", "src", len(t or "")) for i, t in {**clean, **faulty}.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert ids["quality_rules"] == {*clean, 101, 102, 104}
    assert ids["near_duplicates"] == {*clean, 102, 104}
    assert ids["decontamination"] == ids["personal_data"] == {*clean, 104}
    assert docs.where("doc_id = 104").first().text.endswith(" [EMAIL]")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*clean, 104}
