"""Audit results by source record.

A hub record can be in a third of all pairs, so nothing here gathers the pairs
of a source: they are counted by partial aggregation, and only counts are
joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairaudit.functions.sql import ident
from pairaudit.operators.labels import PAIR, PRED_MATCHED, TRUTH_MATCHED
from pairaudit.operators.reconcile import decided_survivors, decided_truth
from pairaudit.operators.verdicts import ANY_MATCHED, class_flags_sql, truth_verdicts, usable_keys_sql
from pairaudit.spec import CORRECTED, AuditSpec


def hub_source_error_profile(
    predictions: DataFrame, truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED
) -> DataFrame:
    """Source records by their number of candidates, with error classes and ranks of their pairs.

    Pairs are survivors with complete keys. A pair whose truth rows conflict
    counts under each of its classes. ``fp_share_so_far`` is the share of all
    false positives that fall on sources with at least as many candidates.
    """
    source = spec.key_columns[0]
    flags = {k.lower(): f for k, f in class_flags_sql(PRED_MATCHED).items()}
    pairs = decided_survivors(predictions, ["er_rank"], spec).where(usable_keys_sql(spec))
    judged = pairs.join(truth_verdicts(truth, exceptions, spec), PAIR, "left").selectExpr(
        ident(source), "er_rank", f"{ANY_MATCHED} IS NULL AS no_truth", *[f"{f} AS {k}" for k, f in flags.items()]
    )
    counted = [*flags, "no_truth"]
    ranks = judged.groupBy(source, "er_rank").agg(
        F.expr("count(1) AS n"), F.expr("count(er_rank) AS ranked"), *[F.expr(f"count_if({k}) AS {k}") for k in counted]
    )
    # Equal ranks are counted already, so a source's rows are its distinct ranks
    # here. The median is the mean of the ranks at the two middle positions, which
    # are the same for an odd count.
    whole = Window.partitionBy(source)
    upto = whole.orderBy("er_rank").rowsBetween(Window.unboundedPreceding, 0)
    placed_ranks = ranks.withColumns({"_upto": F.sum("ranked").over(upto), "_all": F.sum("ranked").over(whole)})
    per_source = placed_ranks.groupBy(source).agg(
        F.expr("sum(n) AS candidates"),
        *[F.expr(f"sum({k}) AS {k}") for k in counted],
        F.expr("coalesce(sum(n) FILTER (WHERE er_rank = 1), 0L) AS rank_one"),
        F.expr(
            "(min(er_rank) FILTER (WHERE _upto >= (_all + 1) div 2)"
            " + min(er_rank) FILTER (WHERE _upto >= _all div 2 + 1)) / 2.0D AS median_rank"
        ),
        F.expr("max(er_rank) AS max_rank"),
    )
    # Sources with k different numbers of candidates have at least k * (k + 1) / 2
    # pairs, so a million million pairs give at most 1.5 million rows here: few
    # enough for one task and for a broadcast.
    steps = per_source.groupBy("candidates").agg(F.expr("count(1) AS sources"), F.expr("sum(fp) AS step_fp"))
    larger = Window.orderBy(F.col("candidates").desc()).rowsBetween(Window.unboundedPreceding, 0)
    placed = steps.select(
        "candidates",
        (F.sum("sources").over(larger) - F.col("sources") + 1).alias("hub_rank"),
        F.sum("step_fp").over(larger).alias("_fp"),
        F.sum("step_fp").over(Window.partitionBy()).alias("_all_fp"),
    )
    return per_source.join(F.broadcast(placed), "candidates").selectExpr(
        ident(source), "hub_rank", "candidates", *counted, "rank_one", "median_rank", "max_rank",
        "CASE WHEN _all_fp > 0 THEN _fp / _all_fp END AS fp_share_so_far",
    )


def missed_match_causes(
    predictions: DataFrame, truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED
) -> DataFrame:
    """Why each match that truth expects has no prediction.

    One row per distinct Matched truth row whose pair key was never predicted.
    ``cause`` is the first that applies: ``no_source_key``, ``source_unseen``
    (the source has no candidates), ``entity_unseen`` (none belongs to the
    expected entity), ``entity_not_matched`` (some do, but none is Matched), or
    ``entity_matched`` (the source reached the entity through another record).
    """
    source, entity = spec.key_columns[0], spec.entity_column
    keys = [ident(k) for k in spec.key_columns]
    survivors = decided_survivors(predictions, [entity], spec)
    expected = decided_truth(truth, exceptions, [entity], spec).where(TRUTH_MATCHED)
    missed = expected.join(survivors.select(PAIR), PAIR, "left_anti").selectExpr(
        *[f"{PAIR}.{k} AS {k}" for k in keys], ident(entity), f"nullif({PAIR}.{ident(source)}, '') AS _source"
    )
    by_entity = survivors.where(f"{ident(source)} != ''").groupBy(
        F.col(source).alias("_source"), F.col(entity).alias("_entity")
    ).agg(F.expr("count(1) AS entity_candidates"), F.expr(f"count_if({PRED_MATCHED}) AS entity_matched"))
    by_source = by_entity.groupBy("_source").agg(F.expr("sum(entity_candidates) AS candidates"))
    same_entity = (F.col("_source") == F.col("_s")) & (F.col(entity) == F.col("_entity"))
    found = (
        missed.join(by_source, "_source", "left")
        .join(by_entity.withColumnRenamed("_source", "_s"), same_entity, "left")
        .na.fill(0, ["candidates", "entity_candidates", "entity_matched"])
    )
    return found.selectExpr(
        *keys, ident(entity), "candidates", "entity_candidates", "entity_matched",
        "CASE WHEN _source IS NULL THEN 'no_source_key' WHEN candidates = 0 THEN 'source_unseen' "
        "WHEN entity_candidates = 0 THEN 'entity_unseen' WHEN entity_matched = 0 THEN 'entity_not_matched' "
        "ELSE 'entity_matched' END AS cause",
    )


def entity_assignment_audit(
    predictions: DataFrame, truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED
) -> DataFrame:
    """Whether each source record is assigned to the entities that truth expects.

    Which target record led to an entity doesn't matter. ``outcome`` is the first
    that applies: ``no_truth``, ``none`` (neither side has an entity), ``missed``,
    ``unexpected``, ``correct``, ``wrong`` (nothing in common) or ``partial``.
    """
    source, entity = spec.key_columns[0], spec.entity_column
    found = decided_survivors(predictions, [entity], spec).selectExpr(
        ident(source), f"CASE WHEN {PRED_MATCHED} THEN {ident(entity)} END AS entity", "false AS expected"
    )
    wanted = decided_truth(truth, exceptions, [entity], spec).selectExpr(
        f"{PAIR}.{ident(source)} AS {ident(source)}", f"CASE WHEN {TRUTH_MATCHED} THEN {ident(entity)} END AS entity", "true AS expected"
    )
    entities = found.unionByName(wanted).where(f"{ident(source)} != ''").groupBy(source, "entity").agg(
        F.expr("bool_or(NOT expected) AS predicted"), F.expr("bool_or(expected) AS expected")
    )
    counts = entities.groupBy(source).agg(
        F.expr("count_if(entity IS NOT NULL AND predicted) AS predicted_entities"),
        F.expr("count_if(entity IS NOT NULL AND expected) AS expected_entities"),
        F.expr("count_if(entity IS NOT NULL AND predicted AND expected) AS shared_entities"),
        F.expr("bool_or(expected) AS has_truth"),
    )
    return counts.selectExpr(
        ident(source), "predicted_entities", "expected_entities", "shared_entities",
        "CASE WHEN NOT has_truth THEN 'no_truth' WHEN predicted_entities + expected_entities = 0 THEN 'none' "
        "WHEN predicted_entities = 0 THEN 'missed' WHEN expected_entities = 0 THEN 'unexpected' "
        "WHEN shared_entities = predicted_entities AND shared_entities = expected_entities THEN 'correct' "
        "WHEN shared_entities = 0 THEN 'wrong' ELSE 'partial' END AS outcome",
    )
