"""Comparing matcher releases on the pairs they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairaudit.functions.rules import rule_sql
from pairaudit.functions.sql import ident
from pairaudit.operators.dedupe import SURVIVOR_ORDER_SQL, tie_break_sql
from pairaudit.operators.evaluate import classified, quality_metrics
from pairaudit.operators.labels import PAIR, pair_key_sql
from pairaudit.operators.reconcile import P, side_name
from pairaudit.operators.verdicts import ANY_MATCHED, class_flags_sql, truth_verdicts, usable_keys_sql
from pairaudit.spec import CORRECTED, AuditSpec


def release_decision_agreement(
    predictions: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None,
    spec: AuditSpec = CORRECTED,
    release: str = "model_version",
) -> DataFrame:
    """How often two releases decide alike on a pair, per error class of the later one.

    A release's decision on a pair key is that of its best row for the key.
    Releases are ordered by their first scoring in all of ``predictions``, then
    by name. A key scored by three releases counts in three pairs of them; one
    whose truth rows conflict counts under each of its classes.

    Each key keeps one row per release, and only releases of the same key meet.
    Which of two releases is the later one is settled after counting, on a table
    as small as the list of release pairs.
    """
    name = ident(release)
    order = ", ".join([*SURVIVOR_ORDER_SQL, f"{tie_break_sql(predictions, spec)} AS _o_tie"])
    usable = predictions.where(usable_keys_sql(spec))
    decided = usable.groupBy(F.expr(f"{pair_key_sql(spec)} AS {PAIR}"), F.expr(f"{name} AS release")).agg(
        F.expr(f"max(struct({order}, {rule_sql(spec.rule)} AS matched)).matched AS matched")
    )
    by_key = decided.groupBy(PAIR).agg(F.expr("sort_array(collect_list(struct(release, matched))) AS seen")).where("size(seen) > 1")
    couples = by_key.selectExpr(PAIR, "seen", "posexplode(seen) AS (at, a)").selectExpr(
        PAIR, "a", "explode(slice(seen, at + 2, size(seen))) AS b"
    )
    flags = ["a.release AS a", "b.release AS b", "a.matched AS a_matched", "b.matched AS b_matched"]
    counted = (
        couples.join(truth_verdicts(truth, exceptions, spec), PAIR, "left")
        .selectExpr(*flags, ANY_MATCHED, "_any_unmatched")
        .groupBy("a", "b", "a_matched", "b_matched", ANY_MATCHED, "_any_unmatched")
        .agg(F.expr("count(1) AS pairs"))
    )
    first = predictions.groupBy(F.expr(f"{name} AS release")).agg(F.expr("min(scored_at) AS at"))
    started = first.select("release", F.struct("at", "release").alias("start"))
    placed = counted.join(started.select(F.col("release").alias("ra"), F.col("start").alias("sa")), F.expr("a <=> ra")).join(
        started.select(F.col("release").alias("rb"), F.col("start").alias("sb")), F.expr("b <=> rb")
    )
    ordered = placed.selectExpr(
        "least(sa, sb).release AS earlier_release",
        "greatest(sa, sb).release AS later_release",
        "CASE WHEN sa < sb THEN b_matched ELSE a_matched END AS later_matched",
        "a_matched = b_matched AS agrees",
        ANY_MATCHED,
        "_any_unmatched",
        "pairs",
    )
    classes = ", ".join(f"CASE WHEN {flag} THEN '{name}' END" for name, flag in class_flags_sql("later_matched").items())
    # Without truth there is no class, but the pair still counts.
    classed = ordered.selectExpr("*", f"explode_outer(array_compact(array({classes}))) AS error_matrix")
    return classed.groupBy("earlier_release", "later_release", "error_matrix").agg(
        F.expr("sum(pairs) AS pairs"),
        F.expr("coalesce(sum(pairs) FILTER (WHERE agrees), 0L) AS agreeing"),
        F.expr("coalesce(sum(pairs) FILTER (WHERE agrees), 0L) / sum(pairs) AS agreement"),
    )


def release_metric_confidence(frame: DataFrame, spec: AuditSpec = CORRECTED, release: str = "model_version") -> DataFrame:
    """Precision, recall and F1 per release, each with its standard error.

    ``frame`` carries the survivor's ``release``. Pairs of one source record
    depend on each other, so errors come from leaving out one source at a time
    (the jackknife). A source's influence depends only on its three counts, so
    sources with equal counts are one row with a weight, and a release has few of
    them however many sources it scored.
    """
    source = side_name(P, spec.key_columns[0])
    rows = classified(frame).where("error_matrix IS NOT NULL")
    classes = {c: F.count_if(F.col("error_matrix") == c.upper()).alias(c) for c in ("tp", "fp", "fn")}
    per_source = rows.groupBy(F.col(side_name(P, release)).alias(release), F.col(source).alias("source")).agg(*classes.values())
    alike = per_source.groupBy(release, *classes).agg(F.count(F.lit(1)).alias("sources"))
    whole = Window.partitionBy(release)
    totals = {c: F.sum(F.col(c) * F.col("sources")).over(whole) for c in classes}
    all_of_them = quality_metrics(*totals.values())
    without = quality_metrics(*[total - F.col(c) for c, total in totals.items()])
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), all_of_them[m].alias("value"), without[m].alias("v")) for m in without])
    each = alike.select(release, "sources", metrics.alias("metrics")).select(release, "sources", F.inline("metrics"))
    same = Window.partitionBy(release, "metric")
    mean = F.sum(F.col("v") * F.col("sources")).over(same) / F.sum("sources").over(same)
    spread = each.withColumn("square", F.pow(F.col("v") - mean, 2) * F.col("sources"))
    return spread.groupBy(release, "metric").agg(
        F.first("value").alias("value"),
        F.sum("sources").alias("sources"),
        F.expr(
            "CASE WHEN sum(sources) > 1 AND count(v) = count(1) AND count(value) = count(1)"
            " THEN sqrt((sum(sources) - 1) / sum(sources) * sum(square)) END AS standard_error"
        ),
    )
