"""The command line: run the audit and save or show it."""

from __future__ import annotations

from pairaudit.__main__ import main
from pairaudit.plans import jobs


def test_cli_saves_the_whole_audit(spark, small_dir, scratch):
    out = f"{scratch}/audit"
    main(["--data", small_dir, "--output", out, "--batch-id", "20260110000000"])
    saved = spark.read.parquet(out)
    assert saved.count() == jobs.er_validation_run(spark, small_dir, batch_id="x").count()
    assert {r[0] for r in saved.select("batch_id").distinct().collect()} == {"20260110000000"}


def test_cli_report_under_a_rule_set_as_csv(spark, small_dir, scratch):
    out = f"{scratch}/report"
    main(["--data", small_dir, "--rule-set", "tight", "--report", "--output", out, "--format", "csv", "--batch-id", "b"])
    saved = spark.read.option("header", True).csv(out)
    assert saved.columns == jobs.validation_report(spark, small_dir, batch_id="b").columns
    assert saved.count() == jobs.custom_rule_validation(spark, small_dir, "tight", batch_id="b").count()


def test_cli_shows_parity_report(spark, small_dir, capsys):
    main(["--data", small_dir, "--preset", "parity", "--report", "--show", "3"])
    assert "mismatches_code" in capsys.readouterr().out
