"""Streaming jobs against their batch results, and result export round trips."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairaudit.plans import jobs
from pairaudit.plans.audit import report_view, validate
from pairaudit.sources.sinks import read_result, write_result
from pairaudit.streaming.daily import stream_daily_error_counts
from pairaudit.streaming.report import current_report, start_report_stream, stream_validate_predictions


def _split_predictions(spark, folder, out, parts=4):
    """Writes er_pairs as several files in stored order, to stream in batches."""
    df = spark.read.parquet(f"{folder}/er_pairs.parquet").withColumn("_i", F.monotonically_increasing_id())
    bounds = df.approxQuantile("_i", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for n in range(parts):
        part = df
        if edges[n] is not None:
            part = part.where(F.col("_i") > edges[n])
        if edges[n + 1] is not None:
            part = part.where(F.col("_i") <= edges[n + 1])
        part.drop("_i").coalesce(1).write.mode("overwrite").parquet(f"{out}/staging/part{n}")
    return f"{out}/staging"


def _files(staging):
    return sorted(
        os.path.join(root, f) for root, _, fs in os.walk(staging) for f in fs if f.endswith(".parquet")
    )


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_streamed_report_equals_batch_report(spark, data_root, scratch, name):
    folder = f"{data_root}/{name}"
    staging = _split_predictions(spark, folder, scratch)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    truth = spark.read.parquet(f"{folder}/reviewed_pairs.parquet")
    exc = spark.read.parquet(f"{folder}/exception_pairs.parquet")
    out, ckpt = f"{scratch}/report", f"{scratch}/ckpt"
    files = _files(staging)
    # First half of the files, one run; then the rest in a second run that resumes from the checkpoint.
    for i, f in enumerate(files[: len(files) // 2]):
        os.link(f, f"{incoming}/p{i}.parquet")
    q = start_report_stream(spark, incoming, truth, exc, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    for i, f in enumerate(files[len(files) // 2:], start=len(files) // 2):
        os.link(f, f"{incoming}/p{i}.parquet")
    streamed = stream_validate_predictions(spark, incoming, truth, exc, out, ckpt, "b", max_files_per_trigger=1)
    batch = jobs.validation_report(spark, folder, batch_id="b")
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))
    assert Counter(map(tuple, current_report(spark, out, "b").collect())) == Counter(map(tuple, batch.collect()))


def test_report_after_restarts(spark, data_root, scratch):
    """A resume with another batch id, then a new checkpoint on the old report with fewer predictions."""
    folder = f"{data_root}/odd"
    truth = spark.read.parquet(f"{folder}/reviewed_pairs.parquet")
    exc = spark.read.parquet(f"{folder}/exception_pairs.parquet")
    everything, out = _split_predictions(spark, folder, scratch, parts=3) + "/*", f"{scratch}/report"
    first = stream_validate_predictions(spark, everything, truth, exc, out, f"{scratch}/one", "a", max_files_per_trigger=1)
    before = first.count()
    resumed = stream_validate_predictions(spark, everything, truth, exc, out, f"{scratch}/one", "b")
    assert {r[0] for r in resumed.select("batch_id").distinct().collect()} == {"b"}
    assert resumed.count() == before
    part = f"{scratch}/staging/part0"
    again = stream_validate_predictions(spark, part, truth, exc, out, f"{scratch}/two", "c").collect()
    want = report_view(validate(spark.read.parquet(part), truth, exc, batch_id="c")).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, want))


def test_streamed_daily_counts_equal_batch(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    staging = _split_predictions(spark, folder, scratch, parts=3)
    truth = spark.read.parquet(f"{folder}/reviewed_pairs.parquet")
    exc = spark.read.parquet(f"{folder}/exception_pairs.parquet")
    got = stream_daily_error_counts(
        spark, staging + "/*", truth, exc, f"{scratch}/daily", f"{scratch}/daily_ckpt", max_files_per_trigger=1
    )
    from pairaudit.operators.reconcile import labelled_truth
    from pairaudit.streaming.daily import daily_counts

    decisions = labelled_truth(truth, exc).select("_pair", "_truth_matched")
    want = daily_counts(spark.read.parquet(f"{folder}/er_pairs.parquet"), decisions)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    total = sum(r.pairs for r in got.collect())
    assert total >= spark.read.parquet(f"{folder}/er_pairs.parquet").count()


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_round_trip(spark, data_root, scratch, fmt):
    folder = f"{data_root}/odd"
    out = f"{scratch}/export"
    first = jobs.validation_result_export(spark, folder, out, fmt, batch_id="a").count()
    second = jobs.validation_result_export(spark, folder, out, fmt, batch_id="b")
    result = jobs.er_validation_run(spark, folder, batch_id="b")
    assert [(f.name, f.dataType) for f in second.schema] == [(f.name, f.dataType) for f in result.schema]
    assert Counter(map(tuple, second.collect())) == Counter(map(tuple, result.collect()))
    assert first == second.count()
    assert {r[0] for r in second.select("batch_id").distinct().collect()} == {"b"}


def test_csv_keeps_awkward_text(spark, scratch):
    # Made-up values for the test: commas, quotes, line breaks, '' and NULL.
    rows = [("a,b", 'say "hi"', "line1\nline2", "", None, True, 1.5)]
    schema = "a string, b string, c string, d string, e string, f boolean, g double"
    df = spark.createDataFrame(rows, schema)
    write_result(df, f"{scratch}/csv", "csv")
    back = read_result(spark, f"{scratch}/csv", df.schema, "csv").collect()
    assert [tuple(r) for r in back] == rows
    with open([os.path.join(f"{scratch}/csv", f) for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "a,b,c,d,e,f,g"


def test_quarantine_splits_every_row(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    q = jobs.pair_key_quarantine(spark, folder, f"{scratch}/quarantine")
    counts = Counter(r.table_name for r in q.collect())
    from pairaudit.operators.profiles import quarantine

    er = spark.read.parquet(f"{folder}/er_pairs.parquet")
    rv = spark.read.parquet(f"{folder}/reviewed_pairs.parquet")
    _, remaining = quarantine({"er_pairs": er, "reviewed_pairs": rv})
    assert counts["er_pairs"] + remaining["er_pairs"].count() == er.count()
    assert counts["reviewed_pairs"] + remaining["reviewed_pairs"].count() == rv.count()
