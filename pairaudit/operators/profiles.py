"""Input quality and matcher behaviour profiles of the pair tables.

Each profile is an aggregation over the raw tables. Groups that can be huge
(a hub source record, a key repeated many times, a matcher release) are
aggregated with partial aggregation, and distinct counts are written as two
aggregation levels, so a hot group is collapsed inside every map task before
it is shuffled.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.functions.rules import decision, decision_path, rule_matches
from pairaudit.functions.sql import ident, string
from pairaudit.functions.text import composite_key_sql
from pairaudit.operators.labels import split_blank_keys, with_truth_decision
from pairaudit.spec import CORRECTED, AuditSpec

UNTRIMMED = r"^\p{IsWhite_Space}|\p{IsWhite_Space}$"


def column_null_profile(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULL values, ``''`` values and untrimmed text."""
    kinds = dict(df.dtypes)
    aggs = ["count(1) AS _rows"]
    structs = []
    for i, name in enumerate(columns):
        c = ident(name)
        aggs.append(f"count_if({c} IS NULL) AS _n{i}")
        text = kinds[name] == "string"
        if text:
            aggs.append(f"count_if({c} = '') AS _e{i}")
            aggs.append(f"count_if({c} != '' AND {c} RLIKE {string(UNTRIMMED)}) AS _u{i}")
        structs.append(
            f"struct({string(table_name)} AS table_name, {string(name)} AS column_name, _rows AS rows, "
            f"_n{i} AS null_count, {f'_e{i}' if text else '0L'} AS empty_count, "
            f"{f'_u{i}' if text else '0L'} AS untrimmed_count)"
        )
    wide = df.agg(*[F.expr(a) for a in aggs])
    return wide.selectExpr("explode(array(" + ", ".join(structs) + ")) AS r").selectExpr("r.*")


def candidate_fanout(pairs: DataFrame) -> DataFrame:
    """Per source record: candidate rows, distinct targets, rank-1 rows, share of all rows."""
    total = pairs.select(F.count(F.lit(1))).scalar()
    per_target = pairs.groupBy("source_primary_key", "target_primary_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("er_rank") == 1, F.lit(False))).alias("r1")
    )
    per_source = per_target.groupBy("source_primary_key").agg(
        F.sum("n").alias("candidate_rows"),
        F.count("target_primary_key").alias("distinct_targets"),
        F.sum("r1").alias("rank_one_rows"),
    )
    return per_source.withColumn("share", F.col("candidate_rows") / total)


def duplicate_keys(table_name: str, df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Keys with two or more rows: row count, distinct rows over ``columns``, conflict flag."""
    per_row = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(table_name).alias("table_name"),
        *keys,
        "rows",
        "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def multi_match_sources(pairs: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Source records that the rule matches to two or more distinct targets."""
    matched = pairs.where(
        rule_matches(spec.rule) & F.col("source_primary_key").isNotNull() & F.col("target_primary_key").isNotNull()
    )
    per_target = matched.groupBy("source_primary_key", "target_primary_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_entity = matched.where(F.col("target_entity_id").isNotNull()).groupBy(
        "source_primary_key", "target_entity_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    targets = per_target.groupBy("source_primary_key").agg(
        F.count(F.lit(1)).alias("matched_targets"), F.sum("n").alias("matched_rows")
    ).where(F.col("matched_targets") >= 2)
    entities = per_entity.groupBy("source_primary_key").agg(F.count(F.lit(1)).alias("distinct_entities"))
    return targets.join(entities, "source_primary_key", "left").select(
        "source_primary_key",
        "matched_targets",
        "matched_rows",
        F.coalesce("distinct_entities", F.lit(0)).cast("long").alias("distinct_entities"),
    )


def exception_pair_audit(
    exceptions: DataFrame, predictions: DataFrame, truth: DataFrame, spec: AuditSpec = CORRECTED
) -> DataFrame:
    """Per listed pair: listings, prediction rows, truth rows and rule matches before inversion."""
    keys = list(spec.key_columns)
    listed = exceptions.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
    lk = listed.select(*keys)
    pred_counts = predictions.join(lk, keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("prediction_rows")
    )
    truth_counts = truth.join(lk, keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("truth_rows"), F.count_if(rule_matches(spec.rule)).alias("truth_rule_matched")
    )
    # Listed keys are compared null-safely so a NULL listed key (never
    # matched by any table) still gets its own row with zeros.
    out = listed
    for counts in (pred_counts, truth_counts):
        cond = [out[k].eqNullSafe(counts[k]) for k in keys]
        out = out.join(counts, cond, "left").select(out["*"], *[counts[c] for c in counts.columns if c not in keys])
    return out.select(
        *keys,
        "listings",
        F.coalesce("prediction_rows", F.lit(0)).cast("long").alias("prediction_rows"),
        F.coalesce("truth_rows", F.lit(0)).cast("long").alias("truth_rows"),
        F.coalesce("truth_rule_matched", F.lit(0)).cast("long").alias("truth_rule_matched"),
    )


def rescore_changes(pairs: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Pairs scored at two or more times: first and last scoring's decision."""
    labelled = pairs.withColumn("_status", decision(rule_matches(spec.rule)))
    score_missing = F.col("er_score").isNull()
    first = F.min(
        F.struct(
            F.col("scored_at").alias("at"),
            F.col("er_rank").alias("rank"),
            score_missing.alias("no_score"),
            (-F.col("er_score")).alias("neg_score"),
            F.col("_status").alias("status"),
            F.col("er_score").alias("score"),
        )
    )
    last = F.max(
        F.struct(
            F.col("scored_at").alias("at"),
            (-F.col("er_rank")).alias("neg_rank"),
            (~score_missing).alias("has_score"),
            F.col("er_score").alias("score"),
            F.col("_status").alias("status"),
        )
    )
    keys = list(spec.key_columns)
    agg = labelled.groupBy(*keys).agg(first.alias("f"), last.alias("l"))
    return agg.where(F.col("f.at") != F.col("l.at")).select(
        *keys,
        F.col("f.at").alias("first_scored_at"),
        F.col("l.at").alias("last_scored_at"),
        F.col("f.status").alias("first_status"),
        F.col("l.status").alias("last_status"),
        F.col("f.score").alias("first_er_score"),
        F.col("l.score").alias("last_er_score"),
        (F.col("f.status") != F.col("l.status")).alias("changed"),
    )


def normalised_review(c: Column) -> Column:
    """``Y`` / ``N`` / ``OTHER`` of a reviewer flag, ignoring case and white space."""
    v = F.upper(F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(v.isin("Y", "YES"), "Y").when(
        v.isin("N", "NO"), "N"
    ).otherwise("OTHER")


def human_review_agreement(truth: DataFrame, exceptions: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Reviewer flag against the rule-based truth decision, every truth row counted."""
    from pairaudit.operators.labels import TRUTH_MATCHED

    decided = with_truth_decision(truth.select(*spec.compared_columns, "human_review"), exceptions, spec)
    return decided.groupBy(
        normalised_review(F.col("human_review")).alias("review"),
        decision(F.col(TRUTH_MATCHED)).alias("match_status_manual"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def decision_paths(pairs: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Rows per part of the rule that decided them."""
    return pairs.groupBy(decision_path(spec.rule).alias("decision_path")).agg(F.count(F.lit(1)).alias("pairs"))


def quarantine(tables: dict[str, DataFrame], spec: AuditSpec = CORRECTED) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rows with a NULL or blank key from each table, and the remaining rows.

    Returns the quarantined rows of all tables (with ``table_name`` and
    ``reason``) and, per table, the rows passed on unchanged.
    """
    quarantined = None
    remaining = {}
    for name, df in tables.items():
        bad, good = split_blank_keys(df, spec)
        part = bad.select(
            F.lit(name).alias("table_name"), *spec.key_columns, "er_score", "er_rank", "reason"
        )
        quarantined = part if quarantined is None else quarantined.unionByName(part)
        remaining[name] = good
    return quarantined, remaining


def approx_distinct_keys(pairs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of keys, entity ids and key pairs, with exact non-NULL rows.

    Key pairs are represented by their unambiguous key string, which is equal
    exactly when both keys are. An empty table gives four rows of zeros.
    """
    pair = composite_key_sql(pairs.schema, ("source_primary_key", "target_primary_key"), unambiguous=True)
    both = "source_primary_key IS NOT NULL AND target_primary_key IS NOT NULL"
    names = ("source_primary_key", "target_primary_key", "target_entity_id", "pair")
    counts = pairs.withColumn("pair", F.expr(f"CASE WHEN {both} THEN {pair} END")).agg(
        *(F.approx_count_distinct(n, relative_error).cast("double").alias(f"{n}_distinct") for n in names),
        *(F.count(n).alias(f"{n}_rows") for n in names),
    )
    rows = ", ".join(f"'{n}', {n}_distinct, {n}_rows" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {rows}) AS (key_name, approx_distinct, exact_rows)")


def approx_score_quantiles(
    pairs: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``er_score`` per matcher release (NULLs ignored)."""
    agg = pairs.groupBy("model_version").agg(
        F.percentile_approx("er_score", list(quantiles), accuracy).alias("qs"),
        F.count("er_score").alias("n"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.where(F.col("n") > 0).select(
        "model_version", F.explode(F.arrays_zip(qs.alias("q"), F.col("qs").alias("score"))).alias("z"), "n"
    ).select("model_version", F.col("z.q").alias("q"), F.col("z.score").alias("score"), "n")


__all__ = [
    "approx_distinct_keys",
    "approx_score_quantiles",
    "candidate_fanout",
    "column_null_profile",
    "decision_paths",
    "duplicate_keys",
    "exception_expiry",
    "exception_pair_audit",
    "human_review_agreement",
    "multi_match_sources",
    "quarantine",
    "rescore_changes",
    "score_drift",
]


def score_drift(pairs: DataFrame, scores: Sequence[str] | None = None) -> DataFrame:
    """Per matcher release and score column: summary and shift from all releases.

    For each ``model_version`` and score: non-NULL count, mean, standard
    deviation, approximate 10th / 50th / 90th percentiles, and the release's
    mean minus the mean over all releases, to catch score-scale changes that
    silently move pairs across the rule's thresholds.
    """
    from pairaudit.spec import SCORE_COLUMNS

    cols = list(scores or SCORE_COLUMNS)
    long = pairs.select("model_version", *cols).unpivot(["model_version"], cols, "score_name", "score")
    per_release = long.groupBy("model_version", "score_name").agg(
        F.expr("count(score) AS n"),
        F.expr("avg(score) AS mean_score"),
        F.expr("stddev_samp(score) AS stddev_score"),
        F.expr("percentile_approx(score, array(0.1, 0.5, 0.9), 10000) AS q"),
    )
    overall = long.groupBy("score_name").agg(F.expr("avg(score) AS overall_mean"))
    return per_release.join(overall, "score_name").selectExpr(
        "model_version", "score_name", "n", "mean_score", "stddev_score",
        "q[0] AS p10_score", "q[1] AS p50_score", "q[2] AS p90_score",
        "mean_score - overall_mean AS mean_shift",
    )


def exception_expiry(exceptions: DataFrame, truth: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Listed exception pairs whose inversion the reviewers no longer support.

    For each distinct listed pair (exact key text, NULL keys skipped): its
    truth rows, those with a Y or N reviewer flag (normalised as in
    ``human_review_agreement``), and those whose flag agrees with the plain
    rule. A pair is ``expired`` when it has reviewed rows and every one agrees
    with the plain rule: inverting the decision then contradicts the review,
    so the listing can be removed.
    """
    keys = list(spec.key_columns)
    listed = exceptions.select(*keys).where(" AND ".join(f"{ident(k)} IS NOT NULL" for k in keys)).distinct()
    rows = truth.join(listed, keys, "left_semi").select(
        *keys,
        rule_matches(spec.rule).alias("_rule"),
        normalised_review(F.col("human_review")).alias("_review"),
    )
    counts = rows.groupBy(*keys).agg(
        F.expr("count(1) AS truth_rows"),
        F.expr("count_if(_review IN ('Y', 'N')) AS reviewed_rows"),
        F.expr("count_if((_review = 'Y' AND _rule) OR (_review = 'N' AND NOT _rule)) AS agreeing_rows"),
    )
    out = listed.join(counts, keys, "left")
    return out.selectExpr(
        *[ident(k) for k in keys],
        "coalesce(truth_rows, 0L) AS truth_rows",
        "coalesce(reviewed_rows, 0L) AS reviewed_rows",
        "coalesce(agreeing_rows, 0L) AS agreeing_rows",
        "coalesce(reviewed_rows > 0 AND agreeing_rows = reviewed_rows, false) AS expired",
    )
