"""All stages, one after the other, over a few documents with odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    text = lambda: " ".join(word() for _ in range(60))
    asked, copied = text(), text()
    rows = [(i, text(), "en", f"source {i % 3}", 420) for i in range(200)]
    odd = [(300, None, "en", None, None), (301, "", None, "source 1", 0), (302, "too short", "en", "x", 9),
           (303, copied, "en", "source 1", 420), (304, copied, "en", "source 2", 420),
           (305, f"{text()} {asked}", "en", "source 0", 900), (306, " ".join(text() for _ in range(200)), None, None, 84_000)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = spark.createDataFrame(rows + odd, schema)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", asked), ("q2", None)], "item_id string, text string"
                          ).write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == documents.columns, name
        kept.append({r.doc_id for r in docs.collect()})
    plain = set(range(200))
    assert kept[0] == plain | {303, 304, 305, 306}
    assert kept[1] == plain | {303, 305, 306}
    assert kept[2] == plain | {303, 306}
    assert kept[3] <= kept[2]
    files = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in files} == kept[3] and all(r.n_tokens > 1 for r in files)
    # A table without rows goes through every stage.
    none = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0
