"""Jobs without reference SQL, checked against plain-Python computations."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from pairaudit.plans import jobs
from pairaudit.spec import COMPARED_COLUMNS, DEFAULT_RULE

NAMES = ("source_first_name", "target_first_name", "source_last_name", "target_last_name")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _pdf(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def _letters(s):
    return re.findall(r"[^\W\d_]+", s.lower()) if s is not None else None


def _is_letter(ch):
    return unicodedata.category(ch).startswith("L")


def _letter_runs(s):
    out, cur = [], ""
    for ch in s.lower():
        if _is_letter(ch):
            cur += ch
        elif cur:
            out.append(cur)
            cur = ""
    if cur:
        out.append(cur)
    return out


def _ascii(s):
    return re.split(r"\s+", re.sub(r"[^a-z]", " ", s))


def test_name_tokens(spark, folder):
    er = _pdf(folder, "er_pairs")
    names = {v for c in NAMES for v in er[c].dropna().tolist()}
    got = {r.name: list(r.tokens) for r in jobs.name_tokens_letters(spark, folder).collect()}
    assert set(got) == names
    assert got == {n: _letter_runs(n) for n in names}
    old = {r.name: list(r.tokens) for r in jobs.name_tokens_ascii(spark, folder).collect()}
    assert old == {n: _ascii(n) for n in names}


def _agree(a, b, parity):
    if parity:
        return a is not None and b is not None and bool(set(_ascii(a)) & set(_ascii(b)))
    if a is None or b is None:
        return a is None and b is None
    return a == b or bool(set(_letter_runs(a)) & set(_letter_runs(b)))


@pytest.mark.parametrize("parity", [False, True])
def test_token_overlap(spark, folder, parity):
    job = jobs.token_overlap_parity if parity else jobs.token_overlap
    rows = job(spark, folder).collect()
    er = _pdf(folder, "er_pairs")
    assert len(rows) == len(er)
    def none(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    want = Counter(
        (
            none(r.source_first_name), none(r.target_first_name),
            _agree(none(r.source_first_name), none(r.target_first_name), parity),
            _agree(none(r.source_last_name), none(r.target_last_name), parity),
        )
        for r in er.itertuples()
    )
    got = Counter((r.source_first_name, r.target_first_name, r.first_name_agree, r.last_name_agree) for r in rows)
    assert got == want


WS = "\u0009\u000a\u000b\u000c\u000d \u0085  " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def test_column_null_profile(spark, folder):
    got = {(r.table_name, r.column_name): tuple(r[2:]) for r in jobs.column_null_profile(spark, folder).collect()}
    for table, cols in (("er_pairs", COMPARED_COLUMNS), ("reviewed_pairs", (*COMPARED_COLUMNS, "human_review"))):
        df = _pdf(folder, table)
        for c in cols:
            s = df[c]
            if s.dtype == object:
                vals = [v for v in s.tolist() if v is not None]
                empty = sum(v == "" for v in vals)
                untrimmed = sum(v != "" and (v[0] in WS or v[-1] in WS) for v in vals)
            else:
                empty = untrimmed = 0
            assert got[(table, c)] == (len(df), int(s.isna().sum()), empty, untrimmed), (table, c)
    assert len(got) == 59


def test_rescore_decision_changes(spark, folder):
    er = _pdf(folder, "er_pairs")
    got = {(r.source_primary_key, r.target_primary_key): r for r in jobs.rescore_decision_changes(spark, folder).collect()}
    groups = er.groupby(["source_primary_key", "target_primary_key"], dropna=False)
    expected = {}
    for key, g in groups:
        key = tuple(None if (isinstance(k, float) and math.isnan(k)) else k for k in key)
        if g["scored_at"].nunique() >= 2:
            expected[key] = (g["scored_at"].min(), g["scored_at"].max())
    assert set(got) == set(expected)
    for key, (first, last) in expected.items():
        assert pd.Timestamp(got[key].first_scored_at) == first and pd.Timestamp(got[key].last_scored_at) == last
        assert got[key].changed == (got[key].first_status != got[key].last_status)


def test_approximate_sketches(spark, folder):
    er = _pdf(folder, "er_pairs")
    got = {r.key_name: r for r in jobs.approx_distinct_keys(spark, folder).collect()}
    both = er.dropna(subset=["source_primary_key", "target_primary_key"])
    exact = {
        "source_primary_key": er["source_primary_key"].nunique(),
        "target_primary_key": er["target_primary_key"].nunique(),
        "target_entity_id": er["target_entity_id"].nunique(),
        "pair": len(both.drop_duplicates(["source_primary_key", "target_primary_key"])),
    }
    for k, n in exact.items():
        assert abs(got[k].approx_distinct - n) <= 0.05 * n
    assert got["pair"].exact_rows == len(both)
    for r in jobs.approx_score_quantiles(spark, folder).collect():
        s = np.sort(er.loc[er.model_version == r.model_version, "er_score"].dropna().to_numpy())
        n = len(s)
        assert r.n == n and r.score in set(s)
        assert (s <= r.score).sum() >= (r.q - 0.01) * n and (s >= r.score).sum() >= (1 - r.q - 0.01) * n


def _error_rows(spark, folder):
    em = jobs.error_matrix(spark, folder).alias("e")
    surv = jobs.dedupe_predictions(spark, folder).alias("s")
    keys = ["source_primary_key", "target_primary_key"]
    cond = [em[k].eqNullSafe(surv[k]) for k in keys]
    return em.join(surv, cond).select("e.*", "s.er_score", "s.er_rank").toPandas()


def test_best_score_threshold(spark, folder):
    rows = _error_rows(spark, folder)
    rows = rows[rows.error_matrix.notna()]
    truth = rows.match_status_manual == "Matched"
    best = None
    for t in sorted(rows.er_score.dropna().unique()):
        pred = (rows.er_rank == 1) & (rows.er_score >= t)
        tp, fp, fn = int((pred & truth).sum()), int((pred & ~truth).sum()), int((~pred & truth).sum())
        if 2 * tp + fp + fn == 0:
            continue
        f1 = 2 * tp / (2 * tp + fp + fn)
        if best is None or f1 > best[4] + 1e-15:
            best = (t, tp, fp, fn, f1)
    got = jobs.best_score_threshold(spark, folder).collect()
    assert len(got) == 1
    assert tuple(got[0])[:4] == best[:4] and abs(got[0].f1 - best[4]) < 1e-12


def test_logistic_calibration_matches_newton(spark, folder):
    rows = _error_rows(spark, folder)
    rows = rows[rows.error_matrix.notna() & rows.er_score.notna()]
    x = rows.er_score.to_numpy(float)
    y = (rows.match_status_manual == "Matched").to_numpy(float)
    beta = np.zeros(2)
    X = np.column_stack([np.ones_like(x), x])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    got = jobs.logistic_score_calibration(spark, folder).first()
    assert got.rows == len(x)
    assert got.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    assert got.slope == pytest.approx(beta[1], rel=1e-6, abs=1e-6)
    z = X @ beta
    loss = np.mean(np.logaddexp(0, z) - y * z)
    assert got.log_loss == pytest.approx(loss, rel=1e-6)


def test_threshold_sweep_default_row_equals_precision_recall(spark, folder):
    sweep = {r.rule_set: r for r in jobs.threshold_sweep(spark, folder).collect()}
    prf = jobs.precision_recall_f1(spark, folder).first()
    d = sweep["default"]
    assert (d.tp, d.tn, d.fp, d.fn, d.no_truth) == (prf.tp, prf.tn, prf.fp, prf.fn, prf.no_truth)
    if prf.f1 is not None:
        assert d.f1 == pytest.approx(prf.f1)
    assert set(sweep) == {"default", "tight", "loose"}


def test_custom_rule_validation_changes_only_decisions(spark, folder):
    base = jobs.validation_report(spark, folder, batch_id="b")
    tight = jobs.custom_rule_validation(spark, folder, "tight", batch_id="b")
    fixed = [c for c in base.columns if c not in ("match_status_er", "match_status_manual", "error_matrix")]
    assert Counter(map(tuple, base.select(*fixed).collect())) == Counter(map(tuple, tight.select(*fixed).collect()))
    with pytest.raises(ValueError):
        jobs.custom_rule_validation(spark, folder, "nope")


def test_sampled_estimate_is_deterministic(spark, folder):
    a = sorted(map(tuple, jobs.sampled_error_rate_estimate(spark, folder, seed=7).collect()))
    b = sorted(map(tuple, jobs.sampled_error_rate_estimate(spark, folder, seed=7).collect()))
    assert a == b
    assert {r[0] for r in a} == {"TP", "TN", "FP", "FN", "none"}
    total = sum(r[1] for r in a)
    assert total == 0 or sum(r[2] for r in a) == pytest.approx(1.0)


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        parent[find(("s", s))] = find(("t", t))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    return list(groups.values())


def _matched_survivor_edges(spark, folder):
    from pairaudit.functions.rules import rule_sql

    flags = jobs.dedupe_predictions(spark, folder).selectExpr(
        "source_primary_key", "target_primary_key", "target_entity_id", f"{rule_sql(DEFAULT_RULE)} AS m"
    ).toPandas()
    flags = flags[flags.m & flags.source_primary_key.notna() & flags.target_primary_key.notna()]
    return list(flags.itertuples(index=False))


def test_entity_clusters(spark, folder):
    edges = _matched_survivor_edges(spark, folder)
    comps = _components([(e.source_primary_key, e.target_primary_key) for e in edges])
    expected = {}
    for comp in comps:
        targets = sorted(k for kind, k in comp if kind == "t")
        ents = {e.target_entity_id for e in edges if ("t", e.target_primary_key) in comp and e.target_entity_id is not None}
        n_edges = sum(1 for e in edges if ("t", e.target_primary_key) in comp)
        expected[targets[0]] = (len(comp) - len(targets), len(targets), n_edges, len(ents), len(ents) <= 1)
    got = {r.cluster_id: tuple(r[1:]) for r in jobs.entity_cluster_consistency(spark, folder).collect()}
    assert got == expected


def test_cluster_pair_metrics(spark, folder):
    got = jobs.cluster_pair_metrics(spark, folder).first()
    edges = _matched_survivor_edges(spark, folder)
    pred = _components([(e.source_primary_key, e.target_primary_key) for e in edges])
    def pairs(comps):
        return {frozenset((a, b)) for c in comps for a in c for b in c if a != b}

    p = pairs(pred)
    assert got.predicted_pairs == len(p)
    assert got.predicted_clusters == len(pred)
    assert 0 <= got.shared_pairs <= min(got.predicted_pairs, got.truth_pairs)


def test_review_latency_profile(spark, folder):
    got = {r.error_matrix: r for r in jobs.review_latency_profile(spark, folder).collect()}
    surv = jobs.dedupe_predictions(spark, folder).toPandas()
    tru = _pdf(folder, "reviewed_pairs")
    cols = list(COMPARED_COLUMNS) + ["human_review", "reviewed_at"]
    tru = tru[cols].drop_duplicates()
    merged = tru.merge(surv[["source_primary_key", "target_primary_key", "scored_at"]],
                       on=["source_primary_key", "target_primary_key"], how="inner")
    merged = merged[merged.reviewed_at.notna()]
    days = (merged.reviewed_at - merged.scored_at).dt.total_seconds() / 86400
    assert sum(r.reviews for r in got.values()) == len(merged)
    if len(merged):
        assert min(r.min_days for r in got.values()) == pytest.approx(days.min())
        assert max(r.max_days for r in got.values()) == pytest.approx(days.max())
        assert sum(r.reviewed_before_scoring for r in got.values()) == int((days < 0).sum())


def test_attribute_score_drift(spark, folder):
    er = _pdf(folder, "er_pairs")
    got = {(r.model_version, r.score_name): r for r in jobs.attribute_score_drift(spark, folder).collect()}
    for (mv, name), r in got.items():
        s = er.loc[er.model_version == mv, name].dropna()
        assert r.n == len(s)
        if len(s):
            assert r.mean_score == pytest.approx(s.mean())
            assert r.mean_shift == pytest.approx(s.mean() - er[name].dropna().mean())
    assert len(got) == er.model_version.nunique() * 9


def test_truth_entity_fragmentation(spark, folder):
    edges = _matched_survivor_edges(spark, folder)
    comps = _components([(e.source_primary_key, e.target_primary_key) for e in edges])
    cluster_of = {node: i for i, comp in enumerate(comps) for node in comp}
    from pairaudit.operators.reconcile import labelled_truth

    tru = spark.read.parquet(f"{folder}/reviewed_pairs.parquet")
    exc = spark.read.parquet(f"{folder}/exception_pairs.parquet")
    rows = labelled_truth(tru, exc).where("_truth_matched AND target_entity_id IS NOT NULL").collect()
    records = defaultdict(set)
    for r in rows:
        if r.source_primary_key is not None:
            records[r.target_entity_id].add(("s", r.source_primary_key))
        if r.target_primary_key is not None:
            records[r.target_entity_id].add(("t", r.target_primary_key))
    got = {r.truth_entity_id: tuple(r[1:]) for r in jobs.truth_entity_fragmentation(spark, folder).collect()}
    want = {}
    for entity, nodes in records.items():
        clusters = {cluster_of[n] for n in nodes if n in cluster_of}
        loose = sum(1 for n in nodes if n not in cluster_of)
        want[entity] = (len(nodes), len(clusters), loose, len(clusters) + (1 if loose else 0) > 1)
    assert got == want


def _norm(s):
    if s is None:
        return None
    folded = unicodedata.normalize("NFC", s).casefold()
    return " ".join(re.split(f"[{re.escape(WS)}]+", folded)).strip(WS) if folded.strip(WS) else folded.strip(WS)


def test_normalised_mismatch_residue(spark, folder):
    frame_rows = jobs.mismatch_code(spark, folder)
    assert frame_rows.count() >= 0
    from pairaudit.operators.reconcile import audit_frame
    from pairaudit.spec import STRING_COLUMNS

    pred = spark.read.parquet(f"{folder}/er_pairs.parquet")
    tru = spark.read.parquet(f"{folder}/reviewed_pairs.parquet")
    paired = audit_frame(pred, tru, None).where("_in_p AND _in_t").select(
        *[f"p__{c}" for c in STRING_COLUMNS], *[f"t__{c}" for c in STRING_COLUMNS]
    ).collect()
    want = {}
    for c in STRING_COLUMNS:
        exact = [(r[f"p__{c}"], r[f"t__{c}"]) for r in paired if r[f"p__{c}"] != r[f"t__{c}"]]
        still = [1 for a, b in exact if _norm(a) != _norm(b)]
        want[c] = (len(exact), len(still))
    got = {r.column_name: (r.exact_mismatches, r.normalised_mismatches) for r in jobs.normalised_mismatch_residue(spark, folder).collect()}
    assert got == want


def test_classifier_is_scored_on_held_out_pairs(spark, folder):
    rows = {r.model: r for r in jobs.match_classifier_training(spark, folder).collect()}
    assert set(rows) == {"logistic_regression", "threshold_rule"}
    lr, rule = rows["logistic_regression"], rows["threshold_rule"]
    assert lr.rows == rule.rows == lr.tp + lr.tn + lr.fp + lr.fn
    assert lr.rows > 0
    # The truth decision is a threshold rule on nearly the same scores, so a
    # linear model on the scores must separate most held-out pairs.
    assert lr.accuracy >= 0.8


def test_cluster_pair_metrics_brute_force(spark, folder):
    from pairaudit.operators.reconcile import labelled_truth

    got = jobs.cluster_pair_metrics(spark, folder).first()
    edges = _matched_survivor_edges(spark, folder)
    pred = _components([(e.source_primary_key, e.target_primary_key) for e in edges])
    tru = spark.read.parquet(f"{folder}/reviewed_pairs.parquet")
    exc = spark.read.parquet(f"{folder}/exception_pairs.parquet")
    trows = labelled_truth(tru, exc).where(
        "_truth_matched AND source_primary_key IS NOT NULL AND target_primary_key IS NOT NULL"
    ).select("source_primary_key", "target_primary_key").collect()
    truth = _components([(r[0], r[1]) for r in trows])

    def pairs(comps):
        return {frozenset((a, b)) for c in comps for a in c for b in c if a != b}

    p, t = pairs(pred), pairs(truth)
    assert (got.predicted_pairs, got.truth_pairs, got.shared_pairs) == (len(p), len(t), len(p & t))
    assert (got.predicted_clusters, got.truth_clusters) == (len(pred), len(truth))
    if p:
        assert got.pairwise_precision == pytest.approx(len(p & t) / len(p))
    if t:
        assert got.pairwise_recall == pytest.approx(len(p & t) / len(t))


def test_exception_pair_expiry(spark, folder):
    from pairaudit.functions.rules import rule_sql

    tru = spark.read.parquet(f"{folder}/reviewed_pairs.parquet").selectExpr(
        "source_primary_key", "target_primary_key", "human_review", f"{rule_sql(DEFAULT_RULE)} AS m"
    ).toPandas()
    exc = _pdf(folder, "exception_pairs").dropna(subset=["source_primary_key", "target_primary_key"])
    want = {}
    for s, t in set(zip(exc.source_primary_key, exc.target_primary_key)):
        rows = tru[(tru.source_primary_key == s) & (tru.target_primary_key == t)]
        review = rows.human_review.map(lambda v: None if v is None else v.strip(WS).upper())
        review = review.map(lambda v: "Y" if v in ("Y", "YES") else "N" if v in ("N", "NO") else v)
        reviewed = review.isin(["Y", "N"])
        agree = ((review == "Y") & rows.m) | ((review == "N") & ~rows.m)
        want[(s, t)] = (len(rows), int(reviewed.sum()), int(agree.sum()), bool(reviewed.sum() > 0 and agree.sum() == reviewed.sum()))
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.exception_pair_expiry(spark, folder).collect()}
    assert got == want
