"""The historical preset on made-up tables: its known quirks are reproduced."""

from __future__ import annotations

from pairaudit.plans.parity import parity_keyed_diff, parity_result

from pairs import exceptions, predictions, row, truth


def _run(spark, preds, truths, listed=()):
    return parity_result(
        predictions(spark, preds), truth(spark, truths), exceptions(spark, list(listed)), batch_id="b"
    ).collect()


def test_one_sided_rows_get_fixed_code_and_lose_identity(spark):
    out = _run(spark, [row(source_primary_key="x")], [row(source_primary_key="y")])
    extra = [r for r in out if r.source_primary_key == "x"]
    missing = [r for r in out if r.source_primary_key is None]
    assert len(extra) == 1 and len(missing) == 1
    for r in extra + missing:
        assert r.mismatches_code == "0" * 21 and r.mismatch_deviation == 87
    assert extra[0].mismatch_type == "Extra Record in ER Output"
    assert missing[0].mismatch_type == "Record Missing from ER Output"
    assert missing[0].target_entity_id is None and missing[0].match_status_manual == "Matched"


def test_null_key_mismatch_is_dropped_and_null_truth_key_flagged_extra(spark):
    dropped = _run(spark, [row(source_primary_key=None)], [row(source_primary_key=None, source_city="Z")])
    assert dropped == []
    only_truth = _run(spark, [], [row(source_primary_key=None)])
    assert [r.extra_or_missing_flag for r in only_truth] == [False]


def test_names_and_labels_follow_history(spark):
    out = _run(spark, [row(source_last_name="Smith", first_name_score=0.1)], [row(source_last_name="Jones")])
    assert len(out) == 1
    r = out[0]
    # Capitalised names share the empty token, so the last name counts as equal.
    assert r.mismatches_code[4] == "1"
    assert r.mismatches_columns == "match_status_er" and r.mismatch_deviation == 4
    assert r.validation_status == "Mismatch"


def test_null_key_never_finds_truth_for_error_class(spark):
    out = _run(spark, [row(source_primary_key=None)], [row(source_primary_key=None)])
    assert len(out) == 1 and out[0].validation_status == "Match" and out[0].error_matrix is None


def test_hyphen_collision_pairs_rows(spark):
    diff = parity_keyed_diff(
        predictions(spark, [row(source_primary_key="a-b", target_primary_key="c")]),
        truth(spark, [row(source_primary_key="a", target_primary_key="b-c")]),
        exceptions(spark, []),
    ).collect()
    assert len(diff) == 1 and diff[0].key_columns == "a-b-c"
