"""The corpus pipeline: every stage keeps the documents' columns and takes effect."""

from __future__ import annotations

import corpus_pipeline
from pairaudit.llm import queries


def test_stages(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    docs = queries.read(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns == columns
        assert 0.5 * before < docs.count() < before, name
        before = docs.count()
    kept = {r[0] for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == kept


def test_stages_leave_columns_with_clashing_names_alone(spark, scratch):
    """Columns named like the stages' own, made up for the test, come back unchanged."""
    clashing = ["_dropped", "_n", "_text", "_hits", "_items", "_id", "kept", "component_id", "accepted", "c0"]
    words = " ".join(f"word{i}" for i in range(40))
    texts = [words, words, words + " more", "some other text", "", None, " ".join(f"bench{i}" for i in range(20))]
    rows = [(i, t, "en", *[100 * i + j for j in range(len(clashing))]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{c} long" for c in clashing))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, texts[-1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        found = {r.doc_id: tuple(r) for r in result.collect()}
        assert all(found[i] == rows[i] for i in found), name
        kept[name] = set(found)
        assert stage(spark, docs.limit(0), scratch).count() == 0
    assert kept["exact copies"] == {1, 2, 3, 5, 6}
    assert kept["near copies"] == {0, 3, 4, 5, 6}
    assert kept["benchmark texts"] == {0, 1, 2, 3, 4, 5}
