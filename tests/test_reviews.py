"""The review queue and the tuned rule against plain Python, on the smallest and the odd tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pairaudit.operators.reviews import set_aside, settled_truth
from pairaudit.operators.tuning import reviewed_examples, tune_rule
from pairaudit.plans import jobs
from pairaudit.sources.tables import PairTables
from pairaudit.spec import ATTRIBUTE_RULE_NAMES, DEFAULT_RULE, RULE_NAMES

from pairs import predictions, row, truth


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _passes(score, threshold) -> bool:
    if score is None:
        return False
    return score >= threshold.value if threshold.comparison == ">=" else score > threshold.value


def _matches(r: dict, rule=DEFAULT_RULE) -> bool:
    t = rule.thresholds
    gates = r["er_rank"] == 1 and r["suffix_score"] is not None and r["suffix_score"] > 0
    tier = _passes(r["er_score"], t["er_score_min"]) and all(_passes(r[n], t[n]) for n in ATTRIBUTE_RULE_NAMES)
    return gates and (_passes(r["er_score"], t["er_score_threshold"]) or tier)


def _nearest_flip(r: dict):
    """Tries to move every score just across every threshold."""
    found = []
    for place, name in enumerate(RULE_NAMES):
        column = name if name in ATTRIBUTE_RULE_NAMES else "er_score"
        t, score = DEFAULT_RULE.thresholds[name], r[column]
        if score is None:
            continue
        steps = [t.value, math.nextafter(t.value, -1), math.nextafter(t.value, 2)]
        moved = next(s for s in sorted(steps, key=lambda s: abs(s - score)) if _passes(s, t) != _passes(score, t))
        if _matches({**r, column: moved}) != _matches(r):
            found.append((round(abs(score - t.value), 6), place, name, score))
    return min(found, default=None)


def test_review_queue(spark, folder):
    t = PairTables(spark, folder)
    survivors = [r.asDict() for r in jobs.dedupe_predictions(spark, folder).collect()]
    reviewed = {
        (r.source_primary_key, r.target_primary_key)
        for r in t.truth.select("source_primary_key", "target_primary_key", "human_review").collect()
        if r.human_review is not None and r.human_review.strip()
    }
    want = {}
    for r in survivors:
        key = (r["source_primary_key"], r["target_primary_key"])
        flip = _nearest_flip(r) if all(key) and key not in reviewed else None
        if flip:
            want[key] = (flip[0], flip[2], flip[3], "Matched" if _matches(r) else "NOT Matched")
    got = {(r.source_primary_key, r.target_primary_key): r for r in jobs.review_queue(spark, folder).collect()}
    assert {k: (r.margin, r.threshold_name, r.score, r.match_status_er) for k, r in got.items()} == want
    margins = sorted(v[0] for v in want.values())
    assert all(r.review_rank == 1 + sum(m < r.margin for m in margins) for r in got.values())


def _f1(examples: list[dict], rule) -> float | None:
    tp = fp = fn = 0
    for e in examples:
        hit = _matches({**e, "er_rank": 1, "suffix_score": 1.0}, rule) and e["gated"]
        tp, fp, fn = tp + (hit and e["wanted"]), fp + (hit and not e["wanted"]), fn + (not hit and e["wanted"])
    return 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else None


def _assert_no_single_change_helps(examples: list[dict], rule, f1: float) -> None:
    from dataclasses import replace

    assert _f1(examples, rule) == pytest.approx(f1)
    for name in RULE_NAMES:
        column = name if name in ATTRIBUTE_RULE_NAMES else "er_score"
        for value in {e[column] for e in examples if e[column] is not None}:
            other = replace(rule, thresholds={**rule.thresholds, name: replace(rule.thresholds[name], value=value)})
            assert (_f1(examples, other) or 0) <= f1 + 1e-9


def test_tuned_rule_is_a_best_one(spark, folder):
    t = PairTables(spark, folder)
    examples = reviewed_examples(t.predictions, t.truth).checkpoint()
    rule, f1 = tune_rule(examples, DEFAULT_RULE)
    rows = [e.asDict() for e in examples.collect()]
    assert f1 >= _f1(rows, DEFAULT_RULE)
    _assert_no_single_change_helps(rows, rule, f1)
    result = jobs.review_tuned_rule(spark, folder).collect()
    assert {r.rule_name: r.threshold for r in result} == {n: t.value for n, t in rule.thresholds.items()}


def test_tuning_finds_a_lower_city_threshold(spark):
    # Made-up pairs: reviewers want those whose city score is at least 0.03.
    scores = dict(er_score=0.7, city_score=0.0)
    made = [row(source_primary_key=f"s{i}", **{**scores, "city_score": i / 100}) for i in range(8)]
    flags = [row(source_primary_key=f"s{i}", human_review="Y" if i >= 3 else "n") for i in range(8)]
    examples = reviewed_examples(predictions(spark, made), truth(spark, flags)).checkpoint()
    rule, f1 = tune_rule(examples, DEFAULT_RULE, ranges=3)
    assert f1 == 1.0 and rule.thresholds["city_score"].value == 0.03


def test_tuning_without_examples_keeps_the_rule(spark):
    none = predictions(spark, [row()]).limit(0)
    assert tune_rule(reviewed_examples(none, truth(spark, [row()])), DEFAULT_RULE) == (DEFAULT_RULE, None)


def test_conflicting_reviews_are_set_aside(spark):
    day = [dt.datetime(2026, 3, d) for d in (1, 2)]
    rows = [
        row(source_primary_key="later", source_city="A", reviewed_at=day[0]),
        row(source_primary_key="later", source_city="B", reviewed_at=day[1]),
        row(source_primary_key="later", source_city="B", reviewed_at=day[1]),
        row(source_primary_key="tied", source_city="A", reviewed_at=day[1]),
        row(source_primary_key="tied", source_city="B", reviewed_at=day[1]),
        row(source_primary_key="tied", source_city="A", reviewed_at=day[0]),
        row(source_primary_key="undated", source_city="A", reviewed_at=None, human_review=None),
        row(source_primary_key="", source_city="A"),
        row(source_primary_key=None, source_city="A"),
    ]
    keys = settled_truth(truth(spark, rows)).checkpoint()
    kept = {r.source_primary_key: (r.source_city, r.versions) for r in keys.where("settled").collect()}
    assert kept == {"later": ("B", 2), "undated": ("A", 1)}
    aside = [(r.source_primary_key, r.reason) for r in set_aside(truth(spark, rows), keys).collect()]
    assert sorted(aside, key=repr) == sorted(
        [("tied", "conflicting_reviews")] * 3 + [("", "blank_key"), (None, "null_key")], key=repr
    )


def test_queue_order_survives_any_tie(spark):
    # Both thresholds are equally far from the score; the first in order is named.
    made = [row(er_score=0.7, city_score=c, target_primary_key=f"t{c}") for c in (0.07, 0.08)]
    got = {r.target_primary_key: r for r in _queue(spark, made)}
    assert (got["t0.07"].threshold_name, got["t0.07"].match_status_er) == ("city_score", "NOT Matched")
    assert got["t0.08"].margin == 0.0 and got["t0.08"].review_rank == 1


def _queue(spark, made):
    from pairaudit.operators.reviews import review_queue

    return review_queue(predictions(spark, made), truth(spark, [row(source_primary_key="other")])).collect()
