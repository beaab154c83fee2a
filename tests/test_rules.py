"""The match rule: gates, tiers, comparisons, NULLs and exception inversion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pairaudit.functions.rules import decision_path, rule_matches
from pairaudit.operators.labels import label_predictions, label_truth
from pairaudit.sources.rules import load_rule_set, load_rule_sets
from pairaudit.spec import DEFAULT_RULE, MatchRule, Threshold

from pairs import exceptions, predictions, row, truth

# Base row of the attribute tier: overall score too low for the high tier.
TIER = dict(er_score=0.7)


def _decide(spark, rows, rule=DEFAULT_RULE):
    df = predictions(spark, rows)
    return [r[0] for r in df.select(rule_matches(rule)).collect()]


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({}, True),
        (dict(er_rank=2), False),
        (dict(suffix_score=0.0), False),
        (dict(suffix_score=None), False),
        (dict(er_score=0.8), True),
        (dict(er_score=None), False),
        (dict(er_score=0.8, first_name_score=None), True),
        ({**TIER}, True),
        ({**TIER, "er_score": 0.6}, False),
        ({**TIER, "er_score": 0.6000001}, True),
        ({**TIER, "first_name_score": 0.11}, False),
        ({**TIER, "last_name_score": 0.1199}, False),
        ({**TIER, "middle_name_score": 0.019}, False),
        ({**TIER, "city_score": 0.079}, False),
        ({**TIER, "address_line_score": 0.14}, False),
        ({**TIER, "address_line_score": 0.1400001}, True),
        ({**TIER, "state_score": 0.049}, False),
        ({**TIER, "postal_code_score": 0.109}, False),
        ({**TIER, "postal_code_score": None}, False),
        ({**TIER, "city_score": None}, False),
    ],
)
def test_rule_boundaries(spark, changes, expected):
    assert _decide(spark, [row(**changes)]) == [expected]


def test_decision_paths_cover_the_rule(spark):
    rows = [row(er_rank=3), row(suffix_score=0.0), row(), row(**TIER), row(er_score=0.5)]
    df = predictions(spark, rows)
    got = [r[0] for r in df.select(decision_path(DEFAULT_RULE)).collect()]
    assert got == ["rank_gate", "suffix_gate", "high_tier", "attribute_tier", "no_tier"]


def test_labels_keep_every_row_and_never_null(spark):
    rows = [row(), row(), row(er_score=None, er_rank=1)]
    out = label_predictions(predictions(spark, rows)).collect()
    assert [r["match_status_er"] for r in out] == ["Matched", "Matched", "NOT Matched"]
    assert len(out[0]) == 30


def test_exception_pairs_invert_truth_once(spark):
    rows = [row(), row(source_primary_key="s2"), row(source_primary_key=None), row(source_primary_key="s3", er_score=0.1)]
    listed = exceptions(spark, [("s1", "t1"), ("s1", "t1"), ("s3", "t1"), ("S2", "t1"), ("s2 ", "t1")])
    out = {r["source_primary_key"]: r["match_status_manual"] for r in label_truth(truth(spark, rows), listed).collect()}
    assert out == {"s1": "NOT Matched", "s2": "Matched", None: "Matched", "s3": "Matched"}


def test_empty_exception_list_is_the_plain_rule(spark):
    rows = [row(), row(er_score=0.1)]
    empty = exceptions(spark, [])
    got = sorted(r["match_status_manual"] for r in label_truth(truth(spark, rows), empty).collect())
    assert got == ["Matched", "NOT Matched"]


def test_rule_sets_from_a_table(spark):
    rules = spark.createDataFrame(
        [("x", n, t.comparison, t.value) for n, t in DEFAULT_RULE.thresholds.items()]
        + [("y", "er_score_threshold", ">", 0.5)],
        "rule_set string, rule_name string, comparison string, threshold double",
    )
    sets = load_rule_sets(rules.where(F.col("rule_set") == "x"))
    assert sets["x"].thresholds == DEFAULT_RULE.thresholds
    with pytest.raises(ValueError, match="lacks"):
        load_rule_set(rules, "y")
    with pytest.raises(ValueError, match="unknown rule set"):
        load_rule_set(rules, "z")


def test_strict_comparison_from_a_rule(spark):
    strict = MatchRule({**DEFAULT_RULE.thresholds, "er_score_threshold": Threshold(">", 0.9)})
    rows = [row(er_score=0.9, first_name_score=0.0), row(er_score=0.91, first_name_score=0.0)]
    assert _decide(spark, rows, strict) == [False, True]
