"""Work with reviewers' flags: which pairs to review next, and one truth row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.functions.rules import gates_sql, passes_sql, rule_sql
from pairaudit.functions.sql import ident, string
from pairaudit.operators.dedupe import row_digest_sql, with_optional
from pairaudit.operators.labels import PAIR, PRED_MATCHED, pair_key_sql
from pairaudit.operators.reconcile import decided_survivors
from pairaudit.operators.running import running_totals
from pairaudit.operators.verdicts import usable_keys_sql
from pairaudit.session import checkpoint_root
from pairaudit.spec import ATTRIBUTE_RULE_NAMES, CORRECTED, MATCHED, NOT_MATCHED, RULE_NAMES, AuditSpec, MatchRule, Threshold


def score_of(threshold_name: str) -> str:
    """The score column that a threshold of the match rule tests."""
    return threshold_name if threshold_name in ATTRIBUTE_RULE_NAMES else "er_score"


def _just_past(moved: Threshold, passes: bool, other: Threshold) -> bool:
    """Whether a score that has only just crossed ``moved`` passes ``other``.

    ``passes`` tells on which side of ``moved`` the score now is: at the
    threshold itself, or closer to it than any other value.
    """
    if moved.value != other.value:
        return moved.value > other.value
    at_threshold = passes == (moved.comparison == ">=")
    return other.comparison == ">=" if at_threshold else passes


def decides_sql(rule: MatchRule, name: str) -> str:
    """Whether moving one score just across threshold ``name`` flips the decision.

    Both ``er_score`` thresholds test the same score, so the other one is read
    at the place the score moves to. A score that is NULL or not a number can't
    move.
    """
    score = ident(score_of(name))
    passes = passes_sql(score, rule.thresholds[name])
    attributes = " AND ".join(passes_sql(ident(n), rule.thresholds[n]) for n in ATTRIBUTE_RULE_NAMES if n != name)
    high, floor = rule.thresholds["er_score_threshold"], rule.thresholds["er_score_min"]

    def lit(value: bool) -> str:
        return "true" if value else "false"

    def moved(now_passes: bool) -> str:
        if name == "er_score_threshold":
            return f"({lit(now_passes)} OR ({lit(_just_past(high, now_passes, floor))} AND {attributes}))"
        if name == "er_score_min":
            return f"({lit(_just_past(floor, now_passes, high))} OR ({lit(now_passes)} AND {attributes}))"
        tier = f"{passes_sql('`er_score`', floor)} AND {attributes}"
        return f"({passes_sql('`er_score`', high)} OR ({lit(now_passes)} AND {tier}))"

    after = f"({gates_sql()} AND CASE WHEN {passes} THEN {moved(False)} ELSE {moved(True)} END)"
    return f"({score} IS NOT NULL AND NOT isnan({score}) AND {after} != {rule_sql(rule)})"


def review_queue(predictions: DataFrame, truth: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Unreviewed pairs, those first whose decision hangs on the smallest change of one score.

    One row per survivor with complete keys, no reviewed truth row, and a score
    whose move across a threshold would flip its decision; ``margin`` is the
    shortest such move. Pairs with equal margins share a rank. Ranks are counted
    per distinct margin in ranges, so no task sees the whole queue.
    """
    checkpoint_root(predictions.sparkSession)
    keys = [ident(k) for k in spec.key_columns]
    moves = []
    for order, name in enumerate(RULE_NAMES):
        score = ident(score_of(name))
        margin = f"round(abs({score} - {spec.rule.thresholds[name].value!r}D), 6)"
        moves.append(
            f"CASE WHEN {decides_sql(spec.rule, name)} THEN "
            f"struct({margin} AS margin, {order} AS place, {string(name)} AS threshold_name, {score} AS score) END"
        )
    nearest = predictions.withColumn("_move", F.expr("array_min(array(" + ", ".join(moves) + "))"))
    survivors = decided_survivors(nearest, ["_move"], spec).where(f"{usable_keys_sql(spec)} AND _move IS NOT NULL")
    reviewed = truth.where(r"human_review RLIKE '[^\\p{IsWhite_Space}]'").selectExpr(f"{pair_key_sql(spec)} AS {PAIR}")
    open_pairs = survivors.join(reviewed, PAIR, "left_anti").selectExpr(
        *keys,
        f"CASE WHEN {PRED_MATCHED} THEN '{MATCHED}' ELSE '{NOT_MATCHED}' END AS match_status_er",
        "_move.threshold_name AS threshold_name",
        "_move.score AS score",
        "_move.margin AS margin",
    ).checkpoint()
    margins = open_pairs.groupBy("margin").agg(F.expr("count(1) AS here"), F.expr("count(1) AS upto")).checkpoint()
    ranks = running_totals(margins, "margin", ["upto"]).selectExpr("margin", "upto - here + 1 AS review_rank")
    return open_pairs.join(ranks, "margin").select(
        "review_rank", *spec.key_columns, "match_status_er", "threshold_name", "score", "margin"
    )


REVIEWED_AT = "reviewed_at"


def settled_truth(truth: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """One row per complete pair key: its latest review, and whether that settles the key.

    A key is settled when all its rows of the latest review time (a missing one
    is the earliest) are equal in the compared columns and ``human_review``.
    ``versions`` counts its distinct rows. Copies are merged first, then the
    versions of a key, both by partial aggregation.
    """
    values = [*spec.compared_columns, "human_review"]
    rows = truth.where(usable_keys_sql(spec)).selectExpr(
        f"{pair_key_sql(spec)} AS {PAIR}",
        f"{row_digest_sql(values)} AS version",
        f"struct({', '.join(ident(c) for c in values)}) AS row",
        REVIEWED_AT,
    )
    versions = rows.groupBy(PAIR, "version").agg(F.expr(f"max(struct({REVIEWED_AT}, row)) AS last"))
    # The latest version by largest and by smallest digest: the same one if all are equal.
    latest = versions.groupBy(PAIR).agg(
        F.expr(f"max(struct(last.{REVIEWED_AT} AS at, version, last.row AS row)) AS top"),
        F.expr(f"max(struct(last.{REVIEWED_AT} AS at, struct(~version.a AS a, ~version.b AS b) AS version)) AS bottom"),
        F.expr("count(1) AS versions"),
    )
    return latest.selectExpr(
        PAIR, "top.row.*", f"top.at AS {REVIEWED_AT}", "versions",
        "(top.version.a = ~bottom.version.a AND top.version.b = ~bottom.version.b) AS settled",
    )


def set_aside(truth: DataFrame, settled: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """The truth rows that give no curated row, with the ``reason``.

    ``null_key`` and ``blank_key`` for incomplete keys, ``conflicting_reviews``
    for every row of a key whose latest reviews differ.
    """
    null_key = " OR ".join(f"{ident(k)} IS NULL" for k in spec.key_columns)
    incomplete = truth.where(f"NOT {usable_keys_sql(spec)}").withColumn(
        "reason", F.expr(f"CASE WHEN {null_key} THEN 'null_key' ELSE 'blank_key' END")
    )
    disputed = settled.where("NOT settled").select(*spec.key_columns)
    conflicting = truth.join(disputed, list(spec.key_columns), "left_semi").withColumn("reason", F.lit("conflicting_reviews"))
    return incomplete.unionByName(conflicting)
