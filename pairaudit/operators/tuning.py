"""Fitting the match rule's thresholds to reviewers' flags.

The nine thresholds are improved one at a time. A step looks at every value
that any threshold could take, without a scan per value: with the other eight
held fixed, an example's decision depends on one score only, so counting the
examples per score value and adding the counts up from the highest value down
gives the confusion counts of every possible threshold. The best change of all
nine is kept, and the search ends when none helps, which is the very condition
the result has to meet.

Score values are cut into ranges once, at approximate quantiles. Each range is
added up by its own task and starts from the totals of the ranges above it, so
continuous scores with very many values are no obstacle.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairaudit.functions.rules import gates_sql, passes_sql
from pairaudit.functions.sql import double, ident
from pairaudit.operators.labels import PAIR, pair_key_sql
from pairaudit.operators.profiles import normalised_review
from pairaudit.operators.reconcile import decided_survivors
from pairaudit.operators.reviews import score_of
from pairaudit.operators.verdicts import usable_keys_sql
from pairaudit.session import checkpoint_root
from pairaudit.spec import ATTRIBUTE_RULE_NAMES, CORRECTED, RULE_NAMES, AuditSpec, MatchRule, Threshold

SCORES = ("er_score", *ATTRIBUTE_RULE_NAMES)
RESULT_SCHEMA = "rule_set string, rule_name string, comparison string, threshold double, f1 double"


def reviewed_examples(predictions: DataFrame, truth: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Survivors whose key has reviews of one kind only: gates, scores, and whether reviewers want a match."""
    flags = truth.select(F.expr(f"{pair_key_sql(spec)} AS {PAIR}"), normalised_review(F.col("human_review")).alias("_flag"))
    wanted = (
        flags.where("_flag IN ('Y', 'N')")
        .groupBy(PAIR)
        .agg(F.expr("bool_or(_flag = 'Y') AS wanted"), F.expr("bool_or(_flag = 'N') AS unwanted"))
        .where("wanted != unwanted")
    )
    gated = predictions.withColumn("gated", F.expr(gates_sql()))
    survivors = decided_survivors(gated, ["gated", *SCORES], spec).where(usable_keys_sql(spec))
    return survivors.join(wanted, PAIR).select("wanted", "gated", *SCORES)


def _open_sql(rule: MatchRule, name: str) -> tuple[str, str]:
    """Whether an example matches whatever threshold ``name`` is, and whether that threshold decides it."""
    high = passes_sql("`er_score`", rule.thresholds["er_score_threshold"])
    tests = {n: passes_sql(ident(score_of(n)), rule.thresholds[n]) for n in RULE_NAMES[1:]}
    tier = " AND ".join(test for n, test in tests.items() if n != name)
    if name == "er_score_threshold":
        return f"(gated AND {tier})", f"(gated AND NOT ({tier}))"
    return f"(gated AND {high})", f"(gated AND NOT {high} AND {tier})"


def _range_sql(name: str, splits: dict[str, list[float]]) -> str:
    """Number of split points below a score."""
    points = ", ".join(double(s) for s in splits[score_of(name)])
    return f"size(filter(CAST(array({points}) AS ARRAY<DOUBLE>), s -> s < {ident(score_of(name))}))"


def best_change(examples: DataFrame, rule: MatchRule, splits: dict[str, list[float]]) -> tuple[str, float, float] | None:
    """The single threshold change that gives the best F1: name, value and F1."""
    structs, fixed = [], []
    for name in RULE_NAMES:
        always, decided = _open_sql(rule, name)
        fixed += [F.expr(f"count_if({always} AND wanted) AS `tp_{name}`"), F.expr(f"count_if({always} AND NOT wanted) AS `fp_{name}`")]
        structs.append(
            f"struct('{name}' AS name, {_range_sql(name, splits)} AS part, {ident(score_of(name))} AS value, "
            f"CAST({decided} AND wanted AS BIGINT) AS tp, CAST({decided} AND NOT wanted AS BIGINT) AS fp)"
        )
    always_row = examples.agg(F.expr("count_if(wanted) AS positives"), *fixed).first()
    values = (
        examples.selectExpr("inline(array(" + ", ".join(structs) + "))")
        .where("value IS NOT NULL")
        .groupBy("name", "part", "value")
        .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"))
    )
    # One row per threshold and range: a few hundred at most.
    above = Window.partitionBy("name").orderBy(F.col("part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("name", "part").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp")).select(
        "name", "part", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("tp", "fp")]
    )
    within = Window.partitionBy("name", "part").orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = values.select(
        "name", "part", "value", *[F.sum(c).over(within).alias(f"{c}_within") for c in ("tp", "fp")], "tp", "fp"
    )
    strict = [n for n in RULE_NAMES if rule.thresholds[n].comparison == ">"]
    own = "name IN (" + ", ".join(f"'{n}'" for n in strict) + ")" if strict else "false"
    counts = {}
    for c in ("tp", "fp"):
        base = " ".join(f"WHEN '{n}' THEN {always_row[f'{c}_{n}']}L" for n in RULE_NAMES)
        # A strict comparison leaves out the value itself.
        counts[c] = f"{c}_above + {c}_within - CASE WHEN {own} THEN {c} ELSE 0L END + CASE name {base} END AS all_{c}"
    placed = sums.join(F.broadcast(offsets), ["name", "part"]).selectExpr("name", "value", *counts.values())
    # 2 tp + fp + fn, where tp + fn are all positives.
    total = f"(all_tp + all_fp + {always_row['positives']}L)"
    best = placed.where(f"{total} > 0").agg(F.expr(f"max(struct(2 * all_tp / {total} AS f1, name, value)) AS best")).first()["best"]
    return None if best is None else (best["name"], best["value"], best["f1"])


def rule_f1(examples: DataFrame, rule: MatchRule) -> float | None:
    """F1 of the rule's decisions over the examples; None without any positive, wanted or decided."""
    always, decided = _open_sql(rule, "er_score_threshold")
    match = f"({always} OR ({decided} AND {passes_sql('`er_score`', rule.thresholds['er_score_threshold'])}))"
    row = examples.agg(
        F.expr(f"count_if({match} AND wanted) AS tp"), F.expr(f"count_if({match}) AS matched"), F.expr("count_if(wanted) AS wanted")
    ).first()
    total = row["matched"] + row["wanted"]
    return 2 * row["tp"] / total if total else None


def tune_rule(examples: DataFrame, start: MatchRule, least_gain: float = 1e-9, ranges: int = 64) -> tuple[MatchRule, float | None]:
    """The rule that no change of a single threshold improves by more than ``least_gain``, and its F1.

    The comparisons stay those of ``start``, and F1 never falls below that of
    ``start``. New thresholds are score values of the examples.
    """
    f1, rule = rule_f1(examples, start), start
    if f1 is None:
        return rule, None
    points = examples.approxQuantile(list(SCORES), [i / ranges for i in range(1, ranges)], 0.001)
    splits = {score: sorted(set(found)) for score, found in zip(SCORES, points)}
    while True:
        change = best_change(examples, rule, splits)
        if change is None or change[2] <= f1 + least_gain:
            return rule, f1
        name, value, f1 = change
        rule = replace(rule, thresholds={**rule.thresholds, name: Threshold(rule.thresholds[name].comparison, value)})


def review_tuned_rule(
    predictions: DataFrame, truth: DataFrame, start: MatchRule, name: str = "tuned", spec: AuditSpec = CORRECTED
) -> DataFrame:
    """The tuned thresholds as nine rows of a rule table, each with the F1 of all nine together.

    Without any wanted or decided match F1 is undefined; the thresholds of
    ``start`` are then returned with a NULL F1.
    """
    spark: SparkSession = predictions.sparkSession
    checkpoint_root(spark)
    rule, f1 = tune_rule(reviewed_examples(predictions, truth, spec).checkpoint(), start)
    rows = [(name, n, rule.thresholds[n].comparison, rule.thresholds[n].value, f1) for n in RULE_NAMES]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
