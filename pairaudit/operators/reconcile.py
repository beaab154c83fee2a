"""Reconciling predictions with truth by pair key.

:func:`audit_frame` is the plan every audit output is derived from. It holds
one row per

* surviving prediction paired with a distinct truth row of its key,
* surviving prediction whose key has no truth row, and
* distinct truth row whose key has no prediction,

with the prediction side in columns ``p__<name>`` and the truth side in
``t__<name>`` (NULL when absent), and presence flags ``_in_p`` and ``_in_t``.
Sides are flat columns rather than structs so that Catalyst prunes and pushes
down each column on its own.

The pairing is one full outer join on ``_pair``, so each input is scanned
once. Copies are collapsed before the join by partial aggregation on the map
side, and the survivors' aggregation already partitions them by ``_pair``, so
predictions are shuffled once.

:func:`decision_frame` is the same plan for jobs that ask about decisions, not
about differing values: it carries the decisions and the columns named by the
caller, so addresses and names are read but never shuffled.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pairaudit.functions.codes import mismatch_code_sql
from pairaudit.functions.rules import decision_sql, error_class_sql, rule_matches
from pairaudit.functions.sql import ident, string
from pairaudit.operators.dedupe import (
    PAIR,
    PREDICTION_EXTRA,
    ROWS_FOR_KEY,
    dedupe_with_pair,
    distinct_truth,
    distinct_truth_columns,
    with_optional,
)
from pairaudit.operators.labels import PRED_MATCHED, RULE_MATCHED, TRUTH_MATCHED, invert_listed, with_truth_decision
from pairaudit.spec import CORRECTED, AuditSpec

P = "p"
T = "t"
IN_P_COL = "_in_p"
IN_T_COL = "_in_t"


def survivors(predictions: DataFrame, spec: AuditSpec = CORRECTED, keep: Sequence[str] = PREDICTION_EXTRA) -> DataFrame:
    """Survivors with ``_pair`` and the boolean rule decision ``_pred_matched``."""
    return dedupe_with_pair(predictions, spec, keep).withColumn(PRED_MATCHED, rule_matches(spec.rule))


def labelled_truth(truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Distinct truth rows with ``_pair``, ``_rule_matched`` and ``_truth_matched``."""
    return with_truth_decision(distinct_truth(truth, spec), exceptions, spec)


def decided_survivors(predictions: DataFrame, columns: Sequence[str] = (), spec: AuditSpec = CORRECTED) -> DataFrame:
    """Survivors with ``_pair``, the key columns, ``_pred_matched``, ``rows_for_key`` and ``columns`` only."""
    pairs = with_optional(predictions, PREDICTION_EXTRA).withColumn(PRED_MATCHED, rule_matches(spec.rule))
    shown = [c for c in columns if c not in spec.key_columns]
    best = dedupe_with_pair(pairs, spec, payload=[PRED_MATCHED, *shown])
    keys = [f"{PAIR}.{ident(k)} AS {ident(k)}" for k in spec.key_columns]
    return best.selectExpr(PAIR, *keys, PRED_MATCHED, ROWS_FOR_KEY, *[ident(c) for c in shown])


def decided_truth(
    truth: DataFrame, exceptions: DataFrame | None, columns: Sequence[str] = (), spec: AuditSpec = CORRECTED
) -> DataFrame:
    """Distinct truth rows with ``_pair``, both decisions and ``columns`` only."""
    ruled = truth.withColumn(RULE_MATCHED, rule_matches(spec.rule))
    rows = distinct_truth_columns(ruled, [RULE_MATCHED, *columns], spec)
    return invert_listed(rows, exceptions, spec)


def side_name(side: str, name: str) -> str:
    """Column of the reconciled frame holding ``name`` of one side."""
    return f"{side}__{name}"


def side_ref(side: str, name: str) -> str:
    return ident(side_name(side, name))


def side_types(frame: DataFrame, side: str) -> dict[str, DataType]:
    """Types of one side's columns, by unprefixed name."""
    prefix = f"{side}__"
    return {f.name[len(prefix):]: f.dataType for f in frame.schema.fields if f.name.startswith(prefix)}


def _pack(df: DataFrame, columns: Sequence[str], side: str, flag: str) -> DataFrame:
    return df.selectExpr(
        ident(PAIR), f"true AS {flag}", *[f"{ident(c)} AS {side_ref(side, c)}" for c in columns]
    )


def prediction_side(surv: DataFrame) -> DataFrame:
    """Survivors as ``_pair``, ``_in_p`` and ``p__*`` columns."""
    return _pack(surv, [c for c in surv.columns if c != PAIR], P, IN_P_COL)


def truth_side(tl: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Labelled distinct truth rows as ``_pair``, ``_in_t`` and ``t__*`` columns."""
    return _pack(tl, [*spec.carried(spec.truth_extra_columns), RULE_MATCHED, TRUTH_MATCHED], T, IN_T_COL)


def pair_sides(p: DataFrame, t: DataFrame) -> DataFrame:
    """Reconciled rows of a prediction side and a truth side (see module docstring)."""
    p_cols = [c for c in p.columns if c not in (PAIR, IN_P_COL)]
    t_cols = [c for c in t.columns if c not in (PAIR, IN_T_COL)]
    joined = t.join(p, on=PAIR, how="full_outer")
    return joined.selectExpr(
        PAIR,
        f"coalesce({IN_P_COL}, false) AS {IN_P_COL}",
        *p_cols,
        f"coalesce({IN_T_COL}, false) AS {IN_T_COL}",
        *t_cols,
    )


def audit_frame(
    predictions: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None,
    spec: AuditSpec = CORRECTED,
    keep: Sequence[str] = PREDICTION_EXTRA,
) -> DataFrame:
    """Columns ``_pair``, ``_in_p``, ``p__*``, ``_in_t`` and ``t__*``; see the module docstring."""
    p = prediction_side(survivors(predictions, spec, keep))
    t = truth_side(labelled_truth(truth, exceptions, spec), spec)
    return pair_sides(p, t)


def decision_frame(
    predictions: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None,
    columns: Sequence[str] = (),
    truth_columns: Sequence[str] = (),
    spec: AuditSpec = CORRECTED,
) -> DataFrame:
    """The rows of :func:`audit_frame` with the keys, the decisions and the named columns only."""
    p = prediction_side(decided_survivors(predictions, columns, spec))
    t = decided_truth(truth, exceptions, truth_columns, spec)
    return pair_sides(p, _pack(t, [RULE_MATCHED, TRUTH_MATCHED, *truth_columns], T, IN_T_COL))


IN_P = f"`{IN_P_COL}`"
IN_T = f"`{IN_T_COL}`"
BOTH = f"({IN_P} AND {IN_T})"


def in_prediction() -> Column:
    return F.expr(IN_P)


def in_truth() -> Column:
    return F.expr(IN_T)


PRESENCE_FLAG_SQL = f"CASE WHEN {BOTH} THEN CAST(NULL AS BOOLEAN) ELSE {IN_T} END"


def shown_sql(name: str) -> str:
    """The prediction's value of a column, else truth's."""
    return f"CASE WHEN {IN_P} THEN {side_ref(P, name)} ELSE {side_ref(T, name)} END"


def _value_equal_sql(a: str, b: str, dtype: str) -> str:
    if dtype in ("double", "float"):
        # Fingerprints compare text, where 0.0 and -0.0 differ.
        return f"(({a} <=> {b}) AND NOT coalesce({a} = 0 AND CAST({a} AS STRING) != CAST({b} AS STRING), false))"
    return f"({a} <=> {b})"


def rows_identical_sql(frame: DataFrame, spec: AuditSpec = CORRECTED) -> str:
    """Whether both sides exist and their fingerprints would be equal.

    Fingerprints are injective encodings of the values' text, so comparing
    the values themselves gives the same verdict without hashing both sides.
    """
    kinds = {n: t.simpleString() for n, t in side_types(frame, P).items()}
    tests = [_value_equal_sql(side_ref(P, n), side_ref(T, n), kinds[n]) for n in spec.compared_columns]
    return "(" + " AND ".join([BOTH, *tests]) + ")"


def validation_status_sql(frame: DataFrame, spec: AuditSpec = CORRECTED) -> str:
    return f"CASE WHEN {rows_identical_sql(frame, spec)} THEN 'Match' ELSE 'Mismatch' END"


def code_sql(spec: AuditSpec = CORRECTED) -> str:
    """Mismatch code of paired rows; the one-sided code otherwise."""
    return f"CASE WHEN {BOTH} THEN {mismatch_code_sql(spec, P, T, side_ref)} ELSE {string(spec.unpaired_code)} END"


PRED_STATUS_SQL = f"CASE WHEN {IN_P} THEN {decision_sql(side_ref(P, PRED_MATCHED))} END"
TRUTH_STATUS_SQL = f"CASE WHEN {IN_T} THEN {decision_sql(side_ref(T, TRUTH_MATCHED))} END"
ERROR_CLASS_SQL = error_class_sql(side_ref(P, PRED_MATCHED), side_ref(T, TRUTH_MATCHED))


def error_matrix_class() -> Column:
    return F.expr(ERROR_CLASS_SQL)


def _as(expr: str, name: str) -> str:
    return f"{expr} AS {ident(name)}"


def keyed_diff(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Presence on each side, fingerprint verdict and mismatch code per row."""
    return frame.selectExpr(
        *[_as(shown_sql(k), k) for k in spec.key_columns],
        _as(IN_P, "in_prediction"),
        _as(IN_T, "in_truth"),
        _as(PRESENCE_FLAG_SQL, "extra_or_missing_flag"),
        _as(validation_status_sql(frame, spec), "validation_status"),
        _as(code_sql(spec), "mismatches_code"),
    )


def error_matrix(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """One row per survivor and paired distinct truth row (or none)."""
    return frame.where(IN_P).selectExpr(
        *[_as(side_ref(P, k), k) for k in spec.key_columns],
        _as(PRED_STATUS_SQL, "match_status_er"),
        _as(TRUTH_STATUS_SQL, "match_status_manual"),
        _as(side_ref(T, "human_review"), "human_review"),
        _as(ERROR_CLASS_SQL, "error_matrix"),
    )


def side_columns_sql(side: str, spec: AuditSpec = CORRECTED) -> list[str]:
    return [_as(side_ref(side, c), c) for c in spec.compared_columns]


def matched_records(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Paired survivors whose compared row equals the truth row."""
    ones = string("1" * len(spec.compared_columns))
    return frame.where(rows_identical_sql(frame, spec)).selectExpr(
        *side_columns_sql(P, spec), _as(ones, "mismatches_code")
    )


def mismatched_records(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Paired survivors whose compared row differs from the truth row."""
    return frame.where(f"{BOTH} AND NOT {rows_identical_sql(frame, spec)}").selectExpr(
        *side_columns_sql(P, spec), _as(mismatch_code_sql(spec, P, T, side_ref), "mismatches_code")
    )


def extra_records(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Survivors whose key has no truth row."""
    return frame.where(f"NOT {IN_T}").selectExpr(
        *side_columns_sql(P, spec),
        _as(decision_sql(side_ref(P, PRED_MATCHED)), "match_status_er"),
        _as(string(spec.unpaired_code), "mismatches_code"),
        "false AS extra_or_missing_flag",
        "'Mismatch' AS validation_status",
    )


def missing_records(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Distinct truth rows whose key has no prediction."""
    return frame.where(f"NOT {IN_P}").selectExpr(
        *side_columns_sql(T, spec),
        *[_as(side_ref(T, c), c) for c in spec.truth_extra_columns],
        _as(decision_sql(side_ref(T, TRUTH_MATCHED)), "match_status_manual"),
        _as(string(spec.unpaired_code), "mismatches_code"),
        "true AS extra_or_missing_flag",
        "'Mismatch' AS validation_status",
    )


def outcome_sql(frame: DataFrame, spec: AuditSpec = CORRECTED) -> str:
    """``matched``, ``mismatched``, ``extra`` or ``missing`` per row."""
    return (
        f"CASE WHEN NOT {IN_T} THEN 'extra' WHEN NOT {IN_P} THEN 'missing' "
        f"WHEN {rows_identical_sql(frame, spec)} THEN 'matched' ELSE 'mismatched' END"
    )


__all__ = [
    "PAIR",
    "ROWS_FOR_KEY",
    "audit_frame",
    "keyed_diff",
    "error_matrix",
    "matched_records",
    "mismatched_records",
    "extra_records",
    "missing_records",
]
