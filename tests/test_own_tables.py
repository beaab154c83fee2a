"""Audits of views and tables by name, of tables with other column names, and narrow plans."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from pairaudit import CORRECTED, PARITY, report_view, validate
from pairaudit.plans import jobs
from pairaudit.plans.audit import validate_named
from pairaudit.sources.tables import PairTables
from pairaudit.spec import COMPARED_COLUMNS

from pairs import exceptions, predictions, row, truth


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_view_and_table_give_the_same_result(spark, odd_dir, tmp_path):
    t = PairTables(spark, odd_dir)
    narrow = t.predictions.select(*reversed(COMPARED_COLUMNS))
    narrow.createOrReplaceTempView("odd_predictions")
    t.truth.createOrReplaceTempView("odd_truth")
    spark.sql("CREATE DATABASE IF NOT EXISTS audits LOCATION '%s'" % (tmp_path / "audits"))
    t.predictions.write.mode("overwrite").option("path", str(tmp_path / "p")).saveAsTable("audits.predictions")
    by_view = validate_named(spark, "odd_predictions", "odd_truth", batch_id="b1")
    by_table = validate_named(spark, "audits.predictions", "odd_truth", batch_id="b1")
    assert _rows(by_view) == _rows(by_table)
    with pytest.raises(AnalysisException):
        validate_named(spark, "no_such_input", "odd_truth")


def test_survivor_of_named_tables_has_the_smallest_fingerprint(spark):
    cities = ["Zenbrin", "Olbrask", "Quintor", None, ""]
    pairs = predictions(spark, [row(source_city=c) for c in cities])
    pairs.createOrReplaceTempView("tied_predictions")
    truth(spark, [row(source_primary_key="other")]).createOrReplaceTempView("tied_truth")
    fingerprints = {
        r.md5: r.source_city
        for r in pairs.select("source_city", jobs.row_fingerprint(pairs.schema, COMPARED_COLUMNS).alias("md5")).collect()
    }
    [kept] = validate_named(spark, "tied_predictions", "tied_truth").where("NOT extra_or_missing_flag").collect()
    assert kept.source_city == fingerprints[min(fingerprints)]


def test_renamed_columns_change_only_names(spark, small_dir):
    t = PairTables(spark, small_dir)
    names = {"er_score": "similarity", "scored_at": "run_time", "model_version": "release", "human_review": "flag"}
    spec = replace(CORRECTED, names=names)
    own = [df.withColumnsRenamed(names) for df in (t.predictions, t.truth)]
    got = validate(*own, t.exceptions, spec, "b1")
    want = validate(t.predictions, t.truth, t.exceptions, batch_id="b1")
    assert {"similarity", "run_time", "release", "flag"} <= set(got.columns)
    plain = got.drop("run_time", "release", "mismatches_columns")
    assert _rows(plain) == _rows(want.drop("mismatches_columns"))
    assert got.where("mismatches_columns LIKE '%similarity%'").count() == want.where("mismatches_columns LIKE '%er_score%'").count()
    assert "flag" in report_view(got, spec).columns


def test_mapping_to_a_missing_column_is_an_error(spark):
    tables = predictions(spark, [row()]), truth(spark, [row()]), exceptions(spark, [])
    with pytest.raises(ValueError, match="when_scored"):
        validate(*tables, replace(CORRECTED, names={"scored_at": "when_scored"}))
    with pytest.raises(ValueError, match="standard"):
        validate(*tables, replace(PARITY, names={"scored_at": "when_scored"}))


def test_exchange_frames_keep_every_row(spark, odd_dir, tmp_path):
    t = PairTables(spark, odd_dir)
    back = jobs.exchange_frames(spark, odd_dir, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out/predictions"))
    assert all(c.endswith("_eo") for c in written.columns)
    for side, table in (("predictions", t.predictions), ("truth", t.truth)):
        assert _rows(back.where(f"side = '{side}'").select(*COMPARED_COLUMNS)) == _rows(table.select(*COMPARED_COLUMNS))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decisions_do_not_shuffle_addresses(spark, small_dir, capsys):
    def shuffled(job) -> list[str]:
        job(spark, small_dir).explain("formatted")
        nodes = capsys.readouterr().out.split("\n\n")
        return [line for n in nodes if ") Exchange" in n for line in n.splitlines() if line.startswith("Input")]

    narrow, wide = shuffled(jobs.precision_recall_f1), shuffled(jobs.validation_report)
    assert narrow and not any("address" in line for line in narrow)
    assert any("address" in line for line in wide)


@pytest.mark.parametrize(
    "job", [jobs.matched_records, jobs.mismatched_records, jobs.extra_records, jobs.column_value_diff, jobs.daily_validation_trend]
)
def test_differences_read_two_tables(spark, small_dir, job):
    assert _plan(job(spark, small_dir)).count("Scan parquet") == 2


def test_all_jobs_keep_the_same_survivor(spark, odd_dir):
    wide = validate(*(getattr(PairTables(spark, odd_dir), n) for n in ("predictions", "truth", "exceptions")))
    narrow = jobs.error_matrix(spark, odd_dir)
    columns = ["source_primary_key", "target_primary_key", "match_status_er", "match_status_manual", "error_matrix"]
    assert _rows(wide.where("match_status_er IS NOT NULL").select(*columns)) == _rows(narrow.select(*columns))
