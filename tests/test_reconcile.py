"""Reconciliation on small made-up tables: keys, duplicates, presence and laws."""

from __future__ import annotations

from collections import Counter

from pairaudit.operators.reconcile import audit_frame, keyed_diff
from pairaudit.plans.audit import validate
from pairaudit.plans.parity import parity_keyed_diff
from pairaudit.spec import PARITY

from pairs import exceptions, predictions, row, truth


def _diff(spark, pred_rows, truth_rows):
    frame = audit_frame(predictions(spark, pred_rows), truth(spark, truth_rows), exceptions(spark, []))
    return keyed_diff(frame).collect()


def test_hyphenated_keys_do_not_collide(spark):
    out = _diff(spark, [row(source_primary_key="a-b", target_primary_key="c")],
                [row(source_primary_key="a", target_primary_key="b-c")])
    flags = sorted(r.extra_or_missing_flag for r in out)
    assert flags == [False, True]
    old = parity_keyed_diff(
        predictions(spark, [row(source_primary_key="a-b", target_primary_key="c")]),
        truth(spark, [row(source_primary_key="a", target_primary_key="b-c")]),
        exceptions(spark, []),
        PARITY,
    ).collect()
    assert len(old) == 1 and old[0].in_prediction and old[0].in_truth


def test_null_keys_pair_null_safely(spark):
    out = _diff(spark, [row(source_primary_key=None, target_primary_key="x")],
                [row(source_primary_key=None, target_primary_key="x", source_city="Elsewhere")])
    assert len(out) == 1
    r = out[0]
    assert r.in_prediction and r.in_truth and r.validation_status == "Mismatch"
    assert r.mismatches_code[8] == "0" and r.mismatches_code.count("0") == 1


def test_null_and_empty_keys_differ(spark):
    out = _diff(spark, [row(source_primary_key="")], [row(source_primary_key=None)])
    assert sorted(r.extra_or_missing_flag for r in out) == [False, True]


def test_truth_only_null_key_is_missing(spark):
    out = _diff(spark, [], [row(source_primary_key=None)])
    assert [(r.extra_or_missing_flag, r.validation_status, r.mismatches_code) for r in out] == [
        (True, "Mismatch", "0" * 29)
    ]


def test_survivor_and_conflicting_truth(spark):
    preds = [
        row(er_rank=2, er_score=0.99, source_city="A"),
        row(er_rank=1, er_score=0.5, source_city="B"),
        row(er_rank=1, er_score=0.7, source_city="C"),
        row(er_rank=1, er_score=0.7, source_city="C"),
    ]
    truths = [row(source_city="C", er_score=0.7), row(source_city="C", er_score=0.7, human_review="N"), row(source_city="C", er_score=0.7)]
    result = validate(predictions(spark, preds), truth(spark, truths), exceptions(spark, []), batch_id="b").collect()
    assert len(result) == 2
    assert {r.source_city for r in result} == {"C"}
    assert {r.human_review for r in result} == {"Y", "N"}
    assert {r.validation_status for r in result} == {"Match"}


def test_conflicting_truth_decisions_each_classified(spark):
    preds = [row()]
    truths = [row(), row(er_score=0.1, first_name_score=0.0)]
    result = validate(predictions(spark, preds), truth(spark, truths), exceptions(spark, []), batch_id="b").collect()
    assert sorted(r.error_matrix for r in result) == ["FP", "TP"]


def test_self_diff_is_all_match(spark, small_dir):
    pred = spark.read.parquet(f"{small_dir}/er_pairs.parquet")
    from pairaudit.operators.dedupe import dedupe_predictions

    survivors = dedupe_predictions(pred).drop("rows_for_key", "scored_at", "model_version")
    as_truth = survivors.selectExpr("*", "'Y' AS human_review")
    frame = audit_frame(pred, as_truth, None)
    counts = Counter((r.validation_status, r.mismatches_code) for r in keyed_diff(frame).collect())
    assert set(counts) == {("Match", "1" * 29)}


def test_swapping_sides_swaps_extra_and_missing(spark, small_dir):
    from pairaudit.operators.dedupe import dedupe_predictions

    pred = spark.read.parquet(f"{small_dir}/er_pairs.parquet")
    tru = spark.read.parquet(f"{small_dir}/reviewed_pairs.parquet")
    # One row per key on both sides, so either can play either role.
    p1 = dedupe_predictions(pred).drop("rows_for_key")
    t1 = dedupe_predictions(
        tru.withColumnRenamed("reviewed_at", "scored_at").withColumnRenamed("human_review", "model_version")
    ).drop("rows_for_key")
    forward = keyed_diff(audit_frame(p1, t1.withColumnRenamed("model_version", "human_review"), None))
    backward = keyed_diff(audit_frame(t1, p1.withColumnRenamed("model_version", "human_review"), None))
    f = Counter(r.extra_or_missing_flag for r in forward.collect())
    b = Counter(r.extra_or_missing_flag for r in backward.collect())
    assert (f[None], f[False], f[True]) == (b[None], b[True], b[False])


def test_every_key_appears_and_partitioning_does_not_matter(spark, odd_dir):
    pred = spark.read.parquet(f"{odd_dir}/er_pairs.parquet")
    tru = spark.read.parquet(f"{odd_dir}/reviewed_pairs.parquet")
    exc = spark.read.parquet(f"{odd_dir}/exception_pairs.parquet")
    result = validate(pred, tru, exc, batch_id="b")
    keys = {(r[0], r[1]) for r in result.select("source_primary_key", "target_primary_key").collect()}
    inputs = {(r[0], r[1]) for r in pred.select("source_primary_key", "target_primary_key").collect()}
    inputs |= {(r[0], r[1]) for r in tru.select("source_primary_key", "target_primary_key").collect()}
    assert keys == inputs
    again = validate(pred.repartition(7), tru.repartition(5), exc, batch_id="b")
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, again.collect()))


def test_no_python_and_one_join_in_the_plan(spark, small_dir):
    pred = spark.read.parquet(f"{small_dir}/er_pairs.parquet")
    tru = spark.read.parquet(f"{small_dir}/reviewed_pairs.parquet")
    exc = spark.read.parquet(f"{small_dir}/exception_pairs.parquet")
    plan = validate(pred, tru, exc, batch_id="b")._jdf.queryExecution().sparkPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FullOuter") == 1
    assert plan.count("FileScan parquet") == 3


def test_validate_accepts_paths_and_parity(spark, small_dir):
    paths = [f"{small_dir}/{t}.parquet" for t in ("er_pairs", "reviewed_pairs", "exception_pairs")]
    by_path = validate(*paths, batch_id="b")
    frames = [spark.read.parquet(p) for p in paths]
    by_frame = validate(*frames, batch_id="b")
    assert Counter(map(tuple, by_path.collect())) == Counter(map(tuple, by_frame.collect()))
    old = validate(*frames, spec=PARITY, batch_id="b")
    assert old.columns == by_frame.columns
    assert {r.mismatch_deviation for r in old.where("extra_or_missing_flag IS NOT NULL").collect()} <= {87}


def test_custom_spec_other_columns_and_one_key(spark):
    from dataclasses import replace

    from pairaudit.spec import CORRECTED

    spec = replace(
        CORRECTED,
        compared_columns=("source_primary_key", "source_first_name", "source_city", "target_entity_id"),
        key_columns=("source_primary_key",),
        token_columns=("source_first_name",),
        report_columns=("source_primary_key", "mismatches_code", "mismatch_type", "error_matrix"),
    )
    preds = [row(), row(source_primary_key="s9", target_entity_id="E9")]
    truths = [row(source_first_name="vorla-x", target_entity_id="E2", target_city="changed"), row(source_primary_key="s8")]
    result = validate(predictions(spark, preds), truth(spark, truths), exceptions(spark, []), spec, batch_id="b")
    assert result.columns[:4] == list(spec.compared_columns)
    got = {r.source_primary_key: (r.mismatches_code, r.mismatch_type) for r in result.collect()}
    assert got == {
        "s1": ("1110", "Only WE_PID mismatch"),
        "s9": ("0000", "Extra Record in ER Output"),
        "s8": ("0000", "Record Missing from ER Output"),
    }
