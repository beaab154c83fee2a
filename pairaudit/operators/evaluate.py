"""Decision quality: confusion counts and the summaries built on them.

All functions start from an :func:`~pairaudit.operators.reconcile.audit_frame`
and aggregate its rows that have a prediction (the rows of the error matrix).
They are single aggregations with partial (map-side) aggregation; totals used
as denominators are scalar subqueries, so nothing runs before the caller's
action and no cross join is needed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairaudit.functions.rules import error_class_sql, rule_sql
from pairaudit.functions.sql import string
from pairaudit.operators.labels import PRED_MATCHED, RULE_MATCHED, TRUTH_MATCHED
from pairaudit.operators.reconcile import ERROR_CLASS_SQL as ERROR_CLASS_SQL_REF
from pairaudit.operators.reconcile import IN_P, IN_T, P, T, error_matrix_class, in_prediction, side_name, side_ref
from pairaudit.session import checkpoint_root
from pairaudit.spec import CORRECTED, SCORE_COLUMNS, MatchRule

CLASSES = ("TP", "TN", "FP", "FN")


def classified(frame: DataFrame) -> DataFrame:
    """Error-matrix rows: the frame's rows with a prediction, plus ``error_matrix``."""
    return frame.where(in_prediction()).withColumn("error_matrix", error_matrix_class())


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def class_count_columns(cls: Column) -> list[Column]:
    return [
        *[_count_if(cls == c).alias(c.lower()) for c in CLASSES],
        _count_if(cls.isNull()).alias("no_truth"),
    ]


def quality_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Precision, recall and F1 of confusion counts; NULL where the denominator is 0."""
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return {"precision": precision, "recall": recall, "f1": f1}


def precision_recall_f1(frame: DataFrame) -> DataFrame:
    """One row: confusion counts, precision, recall and F1."""
    counts = classified(frame).agg(*class_count_columns(F.col("error_matrix")))
    metrics = quality_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.select("tp", "tn", "fp", "fn", "no_truth", *[m.alias(name) for name, m in metrics.items()])


def error_matrix_by(frame: DataFrame, column: str, share: bool = False) -> DataFrame:
    """Error-matrix rows counted per survivor ``column`` value and class."""
    rows = classified(frame).select(F.col(f"{P}__{column}").alias(column), "error_matrix")
    counted = rows.groupBy(column, "error_matrix").agg(F.count(F.lit(1)).alias("pairs"))
    if not share:
        return counted
    # One row per value and class (at most five per value), so this window
    # holds a handful of rows per partition.
    total = F.sum("pairs").over(Window.partitionBy(column))
    return counted.withColumn("share", F.col("pairs") / total)


def score_calibration_bins(frame: DataFrame) -> DataFrame:
    """Share of truth matches per tenth of the survivor's ``er_score``."""
    rows = classified(frame).where(F.col("error_matrix").isNotNull())
    score = F.col(f"{P}__er_score")
    score_bin = F.when(score >= 1.0, F.lit(9)).otherwise(F.floor(score * 10)).cast("int")
    agg = rows.groupBy(score_bin.alias("score_bin")).agg(
        F.count(F.lit(1)).alias("pairs"),
        _count_if(F.col(f"{T}__{TRUTH_MATCHED}")).alias("truth_matched"),
        _count_if(F.col(f"{P}__{PRED_MATCHED}")).alias("predicted_matched"),
    )
    return agg.withColumn("truth_share", F.col("truth_matched") / F.col("pairs"))


def attribute_score_profile(frame: DataFrame, scores: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Count, min, max and mean of each score column per error class."""
    rows = classified(frame).select("error_matrix", *[F.col(f"{P}__{c}").alias(c) for c in scores])
    long = rows.unpivot(["error_matrix"], list(scores), "score_name", "score")
    return long.groupBy("error_matrix", "score_name").agg(
        F.count("score").alias("non_null"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
    )


def top_error_sources(frame: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` source records with the most FP and FN rows."""
    rows = classified(frame).where(F.col(f"{P}__source_primary_key").isNotNull())
    cls = F.col("error_matrix")
    per = rows.groupBy(F.col(f"{P}__source_primary_key").alias("source_primary_key")).agg(
        _count_if(cls == "FP").alias("false_positives"),
        _count_if(cls == "FN").alias("false_negatives"),
        _count_if(cls.isin("FP", "FN")).alias("errors"),
        _count_if(cls.isNotNull()).alias("compared"),
    )
    order = [F.col("errors").desc(), F.col("source_primary_key").asc()]
    # The limit keeps n rows per partition before merging (a top-k), so the
    # window below ranks at most n rows.
    top = per.where(F.col("errors") > 0).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("error_rank"),
        "source_primary_key", "false_positives", "false_negatives", "errors", "compared",
    )


def rule_decisions_sql(rule: MatchRule) -> tuple[str, str]:
    """Prediction and truth decisions of the frame's rows under ``rule``, as SQL.

    The truth decision keeps the exception inversion recorded in the frame:
    a listed pair is one whose inverted decision differs from the plain rule.
    """
    listed = f"({side_ref(T, RULE_MATCHED)} != {side_ref(T, TRUTH_MATCHED)})"
    return rule_sql(rule, ref=lambda n: side_ref(P, n)), f"({rule_sql(rule, ref=lambda n: side_ref(T, n))} != {listed})"


def threshold_sweep(frame: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Confusion counts and F1 per rule set, all in one pass over the frame."""
    classes = []
    for i, rule in enumerate(rules):
        pred, truth = rule_decisions_sql(rule)
        classes.append(f"CASE WHEN {IN_T} THEN {error_class_sql(pred, truth)} END AS _c{i}")
    rows = frame.where(IN_P).selectExpr(*classes)
    aggs = []
    for i in range(len(rules)):
        aggs += [F.expr(f"count_if(_c{i} = '{c}') AS r{i}_{c.lower()}") for c in CLASSES]
        aggs.append(F.expr(f"count_if(_c{i} IS NULL) AS r{i}_no_truth"))
    wide = rows.agg(*aggs)
    structs = [
        f"struct({string(rule.name)} AS rule_set, "
        + ", ".join(f"r{i}_{k} AS {k}" for k in ("tp", "tn", "fp", "fn", "no_truth"))
        + ")"
        for i, rule in enumerate(rules)
    ]
    long = wide.selectExpr("explode(array(" + ", ".join(structs) + ")) AS r").selectExpr("r.*")
    return long.selectExpr("*", "CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1")


def sampled_error_shares(frame: DataFrame, seed: int, fraction: float = 0.1) -> DataFrame:
    """Error-class shares estimated from a Bernoulli sample of survivors.

    Each survivor is kept when a hash of its pair key and ``seed``, mapped to
    [0, 1), is below ``fraction``: independent of partitioning and row order,
    so the same seed and input always give the same sample.
    """
    fields = [F.col(side_name(P, k)) for k in CORRECTED.key_columns]
    hashed = F.xxhash64(F.lit(seed), *[x for f in fields for x in (f.isNull(), f)])
    draw = hashed.bitwiseAND(F.lit((1 << 52) - 1)).cast("double") / float(1 << 52)
    rows = classified(frame).where(draw < fraction)
    cls = F.coalesce(F.col("error_matrix"), F.lit("none"))
    counted = rows.agg(*[_count_if(cls == c).alias(c) for c in (*CLASSES, "none")])
    structs = [F.struct(F.lit(c).alias("error_class"), F.col(c).alias("sampled_rows")) for c in (*CLASSES, "none")]
    long = counted.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    total = F.sum("sampled_rows").over(Window.partitionBy())
    return long.withColumn("estimated_share", F.when(total > 0, F.col("sampled_rows") / total).otherwise(F.lit(0.0)))


def best_score_threshold(frame: DataFrame) -> DataFrame:
    """The overall-score cut-off with the best F1 against truth decisions.

    For a cut-off ``t`` a survivor is predicted Matched when its rank is 1 and
    ``er_score >= t``. Candidates are the distinct scores. Counts per distinct
    score are accumulated from the top score down with a distributed running
    total, so no single task sees all candidates.
    """
    from pairaudit.operators.running import running_totals

    rows = classified(frame).where(F.col("error_matrix").isNotNull())
    score = F.col(f"{P}__er_score")
    rank1 = F.coalesce(F.col(f"{P}__er_rank") == 1, F.lit(False))
    truth = F.col(f"{T}__{TRUTH_MATCHED}")
    checkpoint_root(frame.sparkSession)
    # One row per score, NULL included: all further steps read this small table.
    counts = rows.groupBy(score.alias("threshold")).agg(
        _count_if(rank1 & truth).alias("d_tp"), _count_if(rank1 & ~truth).alias("d_fp"), _count_if(truth).alias("wanted")
    ).checkpoint()
    truth_total = counts.select(F.coalesce(F.sum("wanted"), F.lit(0))).scalar()
    per_score = counts.where("threshold IS NOT NULL").drop("wanted")
    cum = running_totals(per_score, "threshold", ["d_tp", "d_fp"], descending=True)
    scored = cum.select(
        "threshold",
        F.col("d_tp").alias("tp"),
        F.col("d_fp").alias("fp"),
        (truth_total - F.col("d_tp")).alias("fn"),
    )
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    with_f1 = scored.withColumn("f1", F.when(den > 0, 2 * F.col("tp") / den)).where(F.col("f1").isNotNull())
    return with_f1.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def review_latency(frame: DataFrame) -> DataFrame:
    """Days from the survivor's scoring to each truth review, per error class.

    ``frame`` must carry ``reviewed_at`` on its truth side. Rows without a
    review time are left out; a negative latency means the pair was reviewed
    before the survivor was scored. Percentiles are approximate (1/10000 rank
    error) and aggregate partially per map task.
    """
    seconds = (
        f"timestampdiff(MICROSECOND, {side_ref(P, 'scored_at')}, {side_ref(T, 'reviewed_at')}) / 86400000000.0D"
    )
    rows = frame.where(f"{IN_P} AND {IN_T} AND {side_ref(T, 'reviewed_at')} IS NOT NULL").selectExpr(
        f"{ERROR_CLASS_SQL_REF} AS error_matrix", f"{seconds} AS days"
    )
    return rows.groupBy("error_matrix").agg(
        F.expr("count(1) AS reviews"),
        F.expr("min(days) AS min_days"),
        F.expr("avg(days) AS mean_days"),
        F.expr("percentile_approx(days, 0.5, 10000) AS median_days"),
        F.expr("percentile_approx(days, 0.9, 10000) AS p90_days"),
        F.expr("max(days) AS max_days"),
        F.expr("count_if(days < 0) AS reviewed_before_scoring"),
    )
