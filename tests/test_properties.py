"""Random small tables: the reconciliation against a plain-Python version of it."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pairaudit.operators.reconcile import audit_frame, keyed_diff
from pairaudit.spec import COMPARED_COLUMNS

from pairs import BASE, predictions, truth

# Made-up values chosen to collide: hyphenated and empty keys, NULLs,
# compound and differently cased names.
KEYS = ["a", "a-b", "b", "", None]
NAMES = ["Vorla", "vorla-Kestin", "KESTIN", "", None]
CITIES = ["Zenbrin", "zenbrin", None]
SCORES = [None, 0.1, 0.7, 0.9]


def _row(draw_values):
    spk, tpk, first, last, city, score, rank = draw_values
    r = dict(BASE)
    r.update(
        source_primary_key=spk, target_primary_key=tpk, source_first_name=first, source_last_name=last,
        source_city=city, er_score=score, er_rank=rank,
    )
    return r


row_values = st.tuples(
    st.sampled_from(KEYS), st.sampled_from(KEYS), st.sampled_from(NAMES), st.sampled_from(NAMES),
    st.sampled_from(CITIES), st.sampled_from(SCORES), st.sampled_from([1, 2]),
)


def _tokens(s):
    out, cur = [], ""
    for ch in s.lower():
        if unicodedata.category(ch).startswith("L"):
            cur += ch
        elif cur:
            out.append(cur)
            cur = ""
    return out + ([cur] if cur else [])


def _agree(col, a, b):
    if col in ("source_first_name", "source_last_name"):
        if a is None or b is None:
            return a is None and b is None
        return a == b or bool(set(_tokens(a)) & set(_tokens(b)))
    return a == b


def _expected(pred_rows, truth_rows):
    # Survivor: lowest rank, highest score (NULL lowest), latest scoring.
    best = {}
    for r in pred_rows:
        key = (r["source_primary_key"], r["target_primary_key"])
        order = (-r["er_rank"], r["er_score"] is not None, r["er_score"] or 0.0, r["scored_at"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    surv = {k: v[1] for k, v in best.items()}
    distinct = {tuple(r.get(c) for c in COMPARED_COLUMNS) + (r.get("human_review"),) for r in truth_rows}
    out = Counter()
    truth_keys = set()
    for t in distinct:
        key = t[:2]
        truth_keys.add(key)
        p = surv.get(key)
        if p is None:
            out[(key[0], key[1], False, True, True, "Mismatch", "0" * 29)] += 1
            continue
        bits = "".join("1" if _agree(c, p.get(c), t[i]) else "0" for i, c in enumerate(COMPARED_COLUMNS))
        same = all(p.get(c) == t[i] for i, c in enumerate(COMPARED_COLUMNS))
        out[(key[0], key[1], True, True, None, "Match" if same else "Mismatch", bits)] += 1
    for key in surv:
        if key not in truth_keys:
            out[(key[0], key[1], True, False, False, "Mismatch", "0" * 29)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_values, max_size=6), st.lists(row_values, max_size=6))
def test_keyed_diff_matches_python(spark, pred_values, truth_values):
    start = dt.datetime(2026, 1, 1)
    pred_rows = [dict(_row(v), scored_at=start + dt.timedelta(hours=i)) for i, v in enumerate(pred_values)]
    truth_rows = [dict(_row(v), human_review="Y") for v in truth_values]
    frame = audit_frame(predictions(spark, pred_rows), truth(spark, truth_rows), None)
    got = Counter(tuple(r) for r in keyed_diff(frame).collect())
    assert got == _expected(pred_rows, truth_rows)
