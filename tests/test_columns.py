"""Column selection, side tags and their removal."""

from __future__ import annotations

import pytest

from pairaudit.operators.columns import side_frame, strip_tags, tag_columns
from pairaudit.operators.reconcile import audit_frame

from pairs import exceptions, predictions, row, truth


def test_tag_and_strip_round_trip(spark):
    df = spark.createDataFrame([(1, "a", 0.5)], "doc_tfidf int, name string, score double")
    tagged = tag_columns(df, "_tf", ["name", "score"])
    assert tagged.columns == ["doc_tfidf", "name_tf", "score_tf"]
    assert strip_tags(tagged).columns == ["doc_tfidf", "name", "score"]


def test_strip_refuses_duplicates(spark):
    df = spark.createDataFrame([(1, 2)], "a_tf int, a_eo int")
    with pytest.raises(ValueError, match="duplicate"):
        strip_tags(df)


def test_side_frames_of_an_audit(spark):
    frame = audit_frame(predictions(spark, [row()]), truth(spark, [row(source_city="X")]), exceptions(spark, []))
    eo = side_frame(frame, "p", "_eo")
    tf = side_frame(frame, "t", "_tf")
    assert "source_city_eo" in eo.columns and "source_city_tf" in tf.columns
    assert tf.first()["source_city_tf"] == "X"
    assert "human_review_tf" in tf.columns
