"""Which score or rank made a decision wrong.

A wrong decision turns right when the prediction's inputs of the rule are
replaced by those of the truth row. Replacing one at a time names the single
causes. How many are needed together follows from the shape of the rule (two
gates, and a high tier or an attribute tier), so no combinations are tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pairaudit.functions.rules import high_tier_sql, passes_sql, rule_sql
from pairaudit.functions.sql import ident
from pairaudit.operators.labels import PRED_MATCHED, RULE_MATCHED, TRUTH_MATCHED
from pairaudit.operators.reconcile import ERROR_CLASS_SQL, P, T, decision_frame, side_ref
from pairaudit.spec import ATTRIBUTE_RULE_NAMES, CORRECTED, AuditSpec

RULE_INPUTS = ("er_score", "er_rank", *ATTRIBUTE_RULE_NAMES, "suffix_score")


def _p(name: str) -> str:
    return side_ref(P, name)


def _t(name: str) -> str:
    return side_ref(T, name)


def _replaced(spec: AuditSpec, name: str) -> str:
    """The rule's decision on the prediction with one input taken from truth."""
    return rule_sql(spec.rule, ref=lambda n: _t(n) if n == name else _p(n))


def _changes_to_match(spec: AuditSpec) -> str:
    """Fewest inputs to replace so that a prediction matches as its truth row does."""
    floor = spec.rule.thresholds["er_score_min"]
    attributes = [(passes_sql(_p(n), spec.rule.thresholds[n]), passes_sql(_t(n), spec.rule.thresholds[n])) for n in ATTRIBUTE_RULE_NAMES]
    failing = " + ".join(f"CAST(NOT {p} AS INT)" for p, _ in attributes)
    mendable = " AND ".join(f"({p} OR {t})" for p, t in attributes)

    def tiers(score) -> str:
        return (
            f"CASE WHEN {high_tier_sql(spec.rule, ref=score)} THEN 0 "
            f"WHEN {passes_sql(score('er_score'), floor)} AND {mendable} THEN {failing} END"
        )

    gates = f"CAST(NOT coalesce({_p('er_rank')} = 1, false) AS INT) + CAST(NOT coalesce({_p('suffix_score')} > 0, false) AS INT)"
    return f"({gates} + least({tiers(_p)}, 1 + {tiers(_t)}))"


def wrong_decision_causes(
    predictions: DataFrame, truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED
) -> DataFrame:
    """Per false positive and false negative, the inputs of the rule that caused it.

    ``single_causes`` names every input that alone turns the decision right when it
    takes truth's value; ``fewest_changes`` is how many must be replaced together.
    A listed pair is wrong because its truth decision was inverted: both are NULL.
    """
    frame = decision_frame(predictions, truth, exceptions, RULE_INPUTS, RULE_INPUTS, spec)
    matched = _p(PRED_MATCHED)
    causes = ", ".join(f"CASE WHEN {_replaced(spec, n)} != {matched} THEN '{n}' END" for n in RULE_INPUTS)
    wrong = frame.where(f"{ERROR_CLASS_SQL} IN ('FP', 'FN')").selectExpr(
        *[f"{_p(k)} AS {ident(k)}" for k in spec.key_columns],
        f"{ERROR_CLASS_SQL} AS error_matrix",
        f"{_t(RULE_MATCHED)} != {_t(TRUTH_MATCHED)} AS listed",
        f"concat_ws(',', {causes}) AS causes",
        # A match that no single change undoes rests on the high tier with all
        # attributes passing: the overall score and one attribute undo it.
        f"CASE WHEN {matched} THEN 2 ELSE {_changes_to_match(spec)} END AS several",
    )
    return wrong.selectExpr(
        *[ident(k) for k in spec.key_columns], "error_matrix", "listed",
        "CASE WHEN listed THEN NULL WHEN causes != '' THEN 1 ELSE several END AS fewest_changes",
        "CASE WHEN NOT listed THEN causes END AS single_causes",
    )
