"""The match rule as a Spark predicate.

A pair is ``Matched`` when it passes both gates (``er_rank = 1`` and
``suffix_score > 0``) and at least one tier:

* the high tier: ``er_score`` passes ``er_score_threshold``;
* the attribute tier: ``er_score`` passes ``er_score_min`` and each of the
  seven attribute scores passes the threshold named after it.

Each test uses its own comparison (``>=`` or ``>``), and a test on NULL
fails, so the decision is never NULL. Thresholds are literals, so Catalyst
folds them and the predicate runs inside generated code.

The ``*_sql`` functions return expression text; the others wrap it as a
``Column``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairaudit.functions.sql import double, ident
from pairaudit.spec import ATTRIBUTE_RULE_NAMES, MATCHED, NOT_MATCHED, MatchRule, Threshold


def passes_sql(score: str, threshold: Threshold) -> str:
    """``score <op> threshold`` with NULL read as a failed test."""
    return f"coalesce({score} {threshold.comparison} {double(threshold.value)}, false)"


Ref = Callable[[str], str]


def _namer(qualifier: str | None, ref: Ref | None) -> Ref:
    """How score columns are named: ``ref(name)``, else ``qualifier.name``."""
    return ref if ref is not None else (lambda name: ident(name, qualifier))


def gates_sql(qualifier: str | None = None, ref: Ref | None = None) -> str:
    col = _namer(qualifier, ref)
    return f"(coalesce({col('er_rank')} = 1, false) AND coalesce({col('suffix_score')} > 0, false))"


def high_tier_sql(rule: MatchRule, qualifier: str | None = None, ref: Ref | None = None) -> str:
    return passes_sql(_namer(qualifier, ref)("er_score"), rule.thresholds["er_score_threshold"])


def attribute_tier_sql(rule: MatchRule, qualifier: str | None = None, ref: Ref | None = None) -> str:
    col = _namer(qualifier, ref)
    tests = [passes_sql(col("er_score"), rule.thresholds["er_score_min"])]
    tests += [passes_sql(col(n), rule.thresholds[n]) for n in ATTRIBUTE_RULE_NAMES]
    return "(" + " AND ".join(tests) + ")"


def rule_sql(rule: MatchRule, qualifier: str | None = None, ref: Ref | None = None) -> str:
    """Boolean, never NULL: whether the rule matches the row's scores."""
    return (
        f"({gates_sql(qualifier, ref)} AND "
        f"({high_tier_sql(rule, qualifier, ref)} OR {attribute_tier_sql(rule, qualifier, ref)}))"
    )


def rule_matches(rule: MatchRule, qualifier: str | None = None) -> Column:
    return F.expr(rule_sql(rule, qualifier))


def decision_sql(matched: str) -> str:
    """``Matched`` / ``NOT Matched`` text of a boolean decision."""
    return f"CASE WHEN {matched} THEN '{MATCHED}' ELSE '{NOT_MATCHED}' END"


def decision(matched: Column) -> Column:
    return F.when(matched, F.lit(MATCHED)).otherwise(F.lit(NOT_MATCHED))


def decision_path_sql(rule: MatchRule, qualifier: str | None = None, ref: Ref | None = None) -> str:
    """The first part of the rule that decides the row.

    ``rank_gate``, ``suffix_gate``, ``high_tier``, ``attribute_tier`` or
    ``no_tier``; the two tiers are exactly the ``Matched`` rows.
    """
    col = _namer(qualifier, ref)
    rank, suffix = col("er_rank"), col("suffix_score")
    return (
        f"CASE WHEN NOT coalesce({rank} = 1, false) THEN 'rank_gate' "
        f"WHEN NOT coalesce({suffix} > 0, false) THEN 'suffix_gate' "
        f"WHEN {high_tier_sql(rule, qualifier, ref)} THEN 'high_tier' "
        f"WHEN {attribute_tier_sql(rule, qualifier, ref)} THEN 'attribute_tier' "
        "ELSE 'no_tier' END"
    )


def decision_path(rule: MatchRule, qualifier: str | None = None) -> Column:
    return F.expr(decision_path_sql(rule, qualifier))


def error_class_sql(pred: str, truth: str) -> str:
    """TP / TN / FP / FN from two boolean decisions; NULL when either is NULL."""
    return (
        f"CASE WHEN {pred} AND {truth} THEN 'TP' "
        f"WHEN NOT {pred} AND NOT {truth} THEN 'TN' "
        f"WHEN {pred} AND NOT {truth} THEN 'FP' "
        f"WHEN NOT {pred} AND {truth} THEN 'FN' END"
    )


def error_class(pred_matched: Column, truth_matched: Column) -> Column:
    return (
        F.when(pred_matched & truth_matched, F.lit("TP"))
        .when(~pred_matched & ~truth_matched, F.lit("TN"))
        .when(pred_matched & ~truth_matched, F.lit("FP"))
        .when(~pred_matched & truth_matched, F.lit("FN"))
    )
