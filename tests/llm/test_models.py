"""Language-model scores and the quality filter."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain
from pairaudit.llm import context_mixing, quality, queries
from pairaudit.session import checkpoint_root


def test_held_out_texts_score_better_than_word_counts(spark, data_root):
    scored = queries.score_texts(spark, f"{data_root}/sf0.01").where("held_out")
    row = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.avg("bits_per_byte").alias("rate")).first()
    assert row["score"] > row["base"]
    assert 0.5 < row["rate"] < 3


def test_spelling_is_a_distribution(spark):
    """The chances of all words of one and two letters, each with its end, stay below 1."""
    words = spark.createDataFrame([(w,) for w in ("the", "then", "than", "a", "an", "to")], "word string")
    mixer = context_mixing.train_mixer(words)
    letters = [chr(i) for i in range(33, 127)]
    every = pa.array(letters + [a + b for a in letters for b in letters])
    spelled = next(context_mixing._spell(mixer)(iter([pa.RecordBatch.from_arrays([every], names=["word"])])))
    chances = np.exp2(-spelled.column("bits").to_numpy())
    assert 0.05 < chances.sum() < 1
    assert chances[letters.index("a")] > chances[letters.index("q")]


def test_quality_separates_labelled_documents(spark, data_root):
    """Fitted on half of the labels, judged on the other half."""
    folder = f"{data_root}/sf0.1"
    docs, labels = queries.read(spark, folder, "documents"), queries.read(spark, folder, "labels")
    half = labels.where("doc_id % 2 = 0")
    judged = quality.judge_quality(docs, half).join(labels.where("doc_id % 2 = 1"), "doc_id")
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("bad")
    shares = {r[0]: r[1] for r in judged.groupBy(kind).agg(F.avg(F.col("accepted").cast("int"))).collect()}
    assert shares["good"] > 0.99 and shares["bad"] < 0.25 and shares["toxic"] < 0.35, shares


def test_quality_ranges_cover_all_trusted_documents(spark, data_root):
    """The ranges don't depend on how few documents the model is fitted to."""
    folder = f"{data_root}/sf0.01"
    docs, labels = queries.read(spark, folder, "documents"), queries.read(spark, folder, "labels")
    judged = quality.judge_quality(docs, labels, trusted=3).join(labels.where("quality = 1 and toxic = 0"), "doc_id")
    inside = F.col("perplexity").between(F.col("low"), F.col("high"))
    shares = {r[0]: r[1] for r in judged.groupBy("lang").agg(F.avg(inside.cast("int"))).collect()}
    assert min(shares.values()) > 0.97, shares


def test_kneser_ney_sums_to_one(spark):
    """After any two characters, the chances of all 128 next characters sum to 1."""
    docs = spark.createDataFrame([(1, "the then than that. To be, or not to be"), (2, "a tent")], "doc_id long, text string")
    counts = quality.trigrams(docs, "doc_id", "text").groupBy("gram").agg(F.sum("n").alias("n"))
    threes, rests, twos = (dict(map(tuple, t.collect())) for t in quality.kneser_ney(counts))
    for pair in ("th", "he", "to", "zz"):
        context = ord(pair[0]) * 128 + ord(pair[1])
        chances = [
            2 ** threes.get(context * 128 + c, rests.get(context, 0.0) + twos[context % 128 * 128 + c]) for c in range(128)
        ]
        assert sum(chances) == pytest.approx(1, abs=1e-6)


def test_next_word_chances_are_probabilities(spark):
    """The chances of all known words and of the end add up to at most 1."""
    import zlib

    held = (i for i in range(10**6) if zlib.crc32(str(i).encode()) % 10 == 0)
    trained = (i for i in range(10**6) if zlib.crc32(str(i).encode()) % 10)
    words = ["red", "green", "blue", "grey"]
    rows = [(next(trained), f"{a} {b}") for a in words for b in words for _ in range(20)]
    single = {next(held): text for text in ["", *words]}
    docs = spark.createDataFrame([(i, t, None) for i, t in [*rows, *single.items()]], "doc_id long, text string, lang string")
    score = {single[r.doc_id]: r.score for r in context_mixing.score_documents(docs).collect() if r.doc_id in single}
    chances = [10 ** (score[w] - score[""]) for w in words]
    assert 0.9 < sum(chances) + 10 ** score[""] <= 1


def test_stored_blocks_are_read_one_at_a_time(spark):
    """A task's blocks of text don't share a row group, which would be held in memory whole."""
    root = checkpoint_root(spark)
    before = set(glob.glob(f"{root}/blocks-*"))
    docs = spark.range(0, 25_000, 1, 1).selectExpr("id AS doc_id", "'a b' AS text", "'en' AS lang")
    context_mixing.score_documents(docs)
    (folder,) = set(glob.glob(f"{root}/blocks-*")) - before
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/*.parquet")]
    assert sum(f.num_rows for f in files) > 1
    assert all(f.num_row_groups == f.num_rows for f in files)
