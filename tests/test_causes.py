"""Causes of errors, entity assignment, confidence, implied reviews and key repair against plain Python."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest

from pairaudit.operators import evidence
from pairaudit.operators.causes import RULE_INPUTS
from pairaudit.operators.repair import ATTRIBUTES
from pairaudit.operators.reconcile import audit_frame
from pairaudit.plans import jobs
from pairaudit.sources.tables import PairTables
from pairaudit.spec import COMPARED_COLUMNS, CORRECTED

from test_reviews import _matches

KEYS = ("source_primary_key", "target_primary_key")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def _frame(spark, folder) -> list[dict]:
    t = PairTables(spark, folder)
    return _rows(audit_frame(t.predictions, t.truth, t.exceptions))


def test_wrong_decision_causes(spark, folder):
    want = Counter()
    for r in _frame(spark, folder):
        p, t = ({n: r[f"{side}__{n}"] for n in RULE_INPUTS} for side in "pt")
        if not (r["_in_p"] and r["_in_t"]) or r["p___pred_matched"] == r["t___truth_matched"]:
            continue
        error = "FP" if r["p___pred_matched"] else "FN"
        listed = r["t___rule_matched"] != r["t___truth_matched"]
        fewest = causes = None
        if not listed:
            turns = lambda names: _matches({**p, **{n: t[n] for n in names}}) == _matches(t)
            sizes = (n for n in range(11) for names in itertools.combinations(RULE_INPUTS, n) if turns(names))
            fewest, causes = next(sizes), ",".join(n for n in RULE_INPUTS if turns([n]))
        want[r["p__source_primary_key"], r["p__target_primary_key"], error, listed, fewest, causes] += 1
    assert Counter(map(tuple, jobs.wrong_decision_causes(spark, folder).collect())) == want


def test_several_changes_are_counted(spark):
    from pairaudit.operators.causes import wrong_decision_causes

    from pairs import predictions, row, truth

    low = dict(er_score=0.5, city_score=0.0, state_score=0.0)
    cases = {
        "tiers": (row(er_score=0.9), row(er_score=0.7, city_score=0.0), 2),
        "ranks": (row(er_rank=2, suffix_score=0.0, **low), row(er_score=0.7), 5),
        "score": (row(**low), row(er_score=0.85), 1),
    }
    made = [[{**case[i], "source_primary_key": name} for name, case in cases.items()] for i in (0, 1)]
    got = wrong_decision_causes(predictions(spark, made[0]), truth(spark, made[1]), None).collect()
    assert {r.source_primary_key: r.fewest_changes for r in got} == {name: case[2] for name, case in cases.items()}


def test_entity_assignment_audit(spark, folder):
    predicted, expected, reviewed = defaultdict(set), defaultdict(set), set()
    for r in _frame(spark, folder):
        for side, found, matched in (("p", predicted, "p___pred_matched"), ("t", expected, "t___truth_matched")):
            if r[f"_in_{side}"] and r[f"{side}__source_primary_key"]:
                key = r[f"{side}__source_primary_key"]
                found[key] |= {r[f"{side}__target_entity_id"]} - {None} if r[matched] else set()
                reviewed |= {key} if side == "t" else set()
    want = {}
    for key in {*predicted, *expected}:
        p, e = predicted[key], expected[key]
        rules = [(key not in reviewed, "no_truth"), (not p and not e, "none"), (not p, "missed"), (not e, "unexpected"),
                 (p == e, "correct"), (not p & e, "wrong"), (True, "partial")]
        want[key] = (len(p), len(e), len(p & e), next(name for applies, name in rules if applies))
    assert {r[0]: tuple(r)[1:] for r in jobs.entity_assignment_audit(spark, folder).collect()} == want


def _metrics(rows: list[str]) -> dict:
    tp, fp, fn = (rows.count(c) for c in ("TP", "FP", "FN"))
    p, r = tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None
    return {"precision": p, "recall": r, "f1": 2 * p * r / (p + r) if p is not None and r is not None and p + r else None}


def test_release_metric_confidence(spark, folder):
    releases = defaultdict(lambda: defaultdict(list))
    for r in _frame(spark, folder):
        if r["_in_p"] and r["_in_t"]:
            pair = (r["p___pred_matched"], r["t___truth_matched"])
            error = {(True, True): "TP", (False, False): "TN", (True, False): "FP", (False, True): "FN"}[pair]
            releases[r["p__model_version"]][r["p__source_primary_key"]].append(error)
    got = {(r.model_version, r.metric): r for r in jobs.release_metric_confidence(spark, folder).collect()}
    assert len(got) == 3 * len(releases)
    for release, sources in releases.items():
        every = [e for rows in sources.values() for e in rows]
        left = [_metrics([e for s, rows in sources.items() if s != out for e in rows]) for out in sources]
        for metric, value in _metrics(every).items():
            r, v = got[release, metric], [m[metric] for m in left]
            assert r.sources == len(sources) and r.value == pytest.approx(value)
            if len(v) < 2 or None in [value, *v]:
                assert r.standard_error is None
            else:
                mean, n = sum(v) / len(v), len(v)
                assert r.standard_error == pytest.approx(math.sqrt((n - 1) / n * sum((x - mean) ** 2 for x in v)))


def test_implied_reviews(spark, folder, tmp_path):
    t = PairTables(spark, folder)
    flags = defaultdict(set)
    for r in t.truth.select(*KEYS, "human_review").collect():
        flag = {"y": "Y", "yes": "Y", "n": "N", "no": "N"}.get((r.human_review or "").strip().lower())
        if flag and r[0] and r[1]:
            flags["s" + r[0], "t" + r[1]].add(flag)
    group = {}

    def find(x):
        while group.get(x, x) != x:
            x = group[x]
        return x

    for (a, b), found in flags.items():
        if found == {"Y"}:
            group[find(a)] = find(b)
    apart = [(a, b) for (a, b), found in flags.items() if found == {"N"}]
    disputed = {find(a) for a, b in apart if find(a) == find(b)}
    links = {frozenset((find(a), find(b))) for a, b in apart}
    want = {}
    for s, e in {(r[0], r[1]) for r in t.predictions.select(*KEYS).collect() if r[0] and r[1]}:
        a, b = find("s" + s), find("t" + e)
        if ("s" + s, "t" + e) not in flags and (a == b or frozenset((a, b)) in links):
            want[s, e] = ("Y" if a == b else "N", a in disputed or b in disputed)
    got = jobs.implied_reviews(spark, folder, str(tmp_path / "out")).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want and len(got) == len(want)
    contradictions = spark.read.parquet(str(tmp_path / "out-contradictions")).collect()
    assert {("s" + r[0], "t" + r[1]) for r in contradictions} == {(a, b) for a, b in apart if find(a) == find(b)}


def test_missing_key_repair(spark, folder, tmp_path):
    t = PairTables(spark, folder)
    tables = {"er_pairs": _rows(t.predictions), "reviewed_pairs": _rows(t.truth)}
    known = defaultdict(set)
    shown = lambda r, side: (side, *(r[f"{side}_{a}"] for a in ATTRIBUTES))
    for r in (r for rows in tables.values() for r in rows):
        for side in ("source", "target"):
            if r[f"{side}_primary_key"] and any(shown(r, side)[1:]):
                known[shown(r, side)].add(r[f"{side}_primary_key"])
    want = Counter()
    for name, rows in tables.items():
        for r in (r for r in rows if not (r[KEYS[0]] and r[KEYS[1]])):
            fits = {s: None if r[f"{s}_primary_key"] else known.get(shown(r, s), set()) for s in ("source", "target")}
            keys = [r[f"{s}_primary_key"] or (min(f) if len(f) == 1 else None) for s, f in fits.items()]
            want[(name, *keys, *(None if f is None else len(f) for f in fits.values()), None not in keys)] += 1
    got = jobs.missing_key_repair(spark, folder, str(tmp_path / "out"))
    assert Counter(map(tuple, got.collect())) == want
    fixed = spark.read.parquet(str(tmp_path / "out-er_pairs"))
    assert set(COMPARED_COLUMNS) <= set(fixed.columns)
    assert fixed.count() == sum(n for k, n in want.items() if k[0] == "er_pairs" and k[-1])


def test_disputed_value_evidence(spark, folder):
    t = PairTables(spark, folder)
    shown = defaultdict(lambda: defaultdict(set))
    for r in _rows(t.predictions) + _rows(t.truth):
        if r[KEYS[0]] and r[KEYS[1]]:
            for side, (own, other) in (("source", KEYS), ("target", KEYS[::-1])):
                for a in ATTRIBUTES:
                    shown[f"{side}_{a}", r[own]][r[other]].add(r[f"{side}_{a}"])
    want = Counter()
    for r in jobs.column_value_diff(spark, folder).collect():
        if r[0] and r[1] and r.column_name.split("_", 1)[1] in ATTRIBUTES:
            own, other = (r[0], r[1]) if r.column_name.startswith("source") else (r[1], r[0])
            others = [v for k, v in shown[r.column_name, own].items() if k != other]
            p, q = (sum(value in v for v in others) for value in (r.prediction_value, r.truth_value))
            want[(*r, len(others), p, q, "prediction" if p > q else "truth" if q > p else "neither")] += 1
    assert Counter(map(tuple, jobs.disputed_value_evidence(spark, folder).collect())) == want


def test_evidence_moves_rows_once_per_side(spark, folder):
    """Each usable row goes to its two records whole, not once for each of the 16 attributes."""
    pairs = PairTables(spark, folder).predictions
    usable = [r for r in _rows(pairs) if r[KEYS[0]] and r[KEYS[1]]]
    moved = evidence._records(pairs, CORRECTED)
    assert moved.columns == ["side", "record", "other", *ATTRIBUTES]
    assert moved.count() == 2 * len(usable)


def test_unscored_lookalikes(spark, folder):
    rows = _rows(PairTables(spark, folder).predictions)
    tokens = {r.name: set(r.tokens) for r in jobs.name_tokens_letters(spark, folder).collect()} | {None: set()}
    looks, entities = {"source": defaultdict(set), "target": defaultdict(set)}, defaultdict(set)
    for r in rows:
        for side, found in looks.items():
            code = (r[f"{side}_postal_code"] or "").strip()[:5]
            if r[f"{side}_primary_key"] and code:
                names = tokens[r[f"{side}_first_name"]], tokens[r[f"{side}_last_name"]]
                for look in itertools.product([code], *names):
                    found[look].add(r[f"{side}_primary_key"])
            if r["target_entity_id"] is not None:
                entities[side, r[f"{side}_primary_key"]].add(r["target_entity_id"])
    scored = {(r[KEYS[0]], r[KEYS[1]]) for r in rows}
    alike = {(s, t) for look, found in looks["source"].items() for s in found for t in looks["target"].get(look, ())}
    want = {(s, t): bool(entities["source", s] & entities["target", t]) for s, t in alike - scored}
    got = jobs.unscored_lookalikes(spark, folder).collect()
    assert {(r[0], r[1]): r[2] for r in got} == want and len(got) == len(want)
