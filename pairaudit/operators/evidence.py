"""What the other pairs of a record say about a disputed value, and pairs the matcher never scored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairaudit.functions.sql import ident, string
from pairaudit.functions.tokens import name_tokens
from pairaudit.operators.diagnose import column_value_diff
from pairaudit.operators.repair import ATTRIBUTES, SIDES
from pairaudit.operators.verdicts import usable_keys_sql
from pairaudit.spec import CORRECTED, AuditSpec


def _records(pairs: DataFrame, spec: AuditSpec) -> DataFrame:
    """``(side, record, other, *ATTRIBUTES)``: both records of each pair's row, with the attributes it shows of them."""
    entries = []
    for side, other in zip(SIDES, reversed(SIDES)):
        values = ", ".join(f"{ident(f'{side}_{a}')} AS {ident(a)}" for a in ATTRIBUTES)
        entries.append(f"struct('{side}' AS side, {side}_primary_key AS record, {other}_primary_key AS other, {values})")
    return pairs.where(usable_keys_sql(spec)).selectExpr("inline(array(" + ", ".join(entries) + "))")


def disputed_value_evidence(frame: DataFrame, tables: list[DataFrame], spec: AuditSpec = CORRECTED) -> DataFrame:
    """Which value the record's other pairs support, where prediction and truth differ.

    ``frame`` is an audit frame, ``tables`` the pair tables that serve as evidence.
    A pair supports a value if any of its rows, in any table, shows it; it can
    support both. Pairs are counted per record and value before they meet the
    disputes, so the pairs of a hub record are never joined with each other. Each
    dispute's own pair is among those counted, for both values, and is taken off.

    Rows travel to their record whole, and only there split into the disputed
    attributes: that moves each row once per side, not once per attribute.
    """
    attributes = [f"{s}_{a}" for s in SIDES for a in ATTRIBUTES]
    side = "CASE WHEN startswith(column_name, 'source_') THEN 'source' ELSE 'target' END"
    disputes = column_value_diff(frame, spec).where(usable_keys_sql(spec) + f" AND column_name IN {tuple(attributes)}")
    disputes = disputes.withColumn("side", F.expr(side)).withColumn(
        "record", F.expr("CASE WHEN side = 'source' THEN source_primary_key ELSE target_primary_key END")
    )
    asked = disputes.groupBy("side", "record").agg(F.collect_set("column_name").alias("asked"))
    shown = ", ".join(f"struct(concat(side, {string('_' + a)}) AS column_name, {ident(a)} AS value)" for a in ATTRIBUTES)
    rows = reduce(DataFrame.unionByName, [_records(t, spec) for t in tables]).join(asked, ["side", "record"])
    rows = rows.selectExpr(
        "side", "record", "other", f"inline(filter(array({shown}), shown -> array_contains(asked, shown.column_name)))"
    ).distinct()
    # One row of each pair stands for the pair, the others for further values it shows.
    pair = Window.partitionBy("side", "record", "column_name", "other").orderBy("value")
    support = rows.withColumn("first", F.row_number().over(pair) == 1).groupBy("side", "record", "column_name", "value").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("first").alias("firsts")
    )
    everyone = support.groupBy("column_name", "record").agg(F.expr("sum(firsts) - 1 AS other_pairs"))
    found = disputes.join(everyone, ["column_name", "record"])
    for named_side in ("prediction", "truth"):
        named = support.selectExpr("column_name AS _c", "record AS _r", "value AS _v", f"pairs - 1 AS {named_side}_support")
        found = found.join(named, F.expr(f"column_name = _c AND record = _r AND {named_side}_value <=> _v")).drop("_c", "_r", "_v")
    return found.selectExpr(
        *[ident(k) for k in spec.key_columns], "column_name", "prediction_value", "truth_value",
        "other_pairs", "prediction_support", "truth_support",
        "CASE WHEN prediction_support > truth_support THEN 'prediction' "
        "WHEN truth_support > prediction_support THEN 'truth' ELSE 'neither' END AS supported",
    )


def _looks(pairs: DataFrame, side: str, spec: AuditSpec) -> DataFrame:
    """``(record, first, last, zip)``: every way in which a record can look like another."""
    trimmed = F.regexp_replace(F.col(f"{side}_postal_code"), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    rows = pairs.where(f"{side}_primary_key != ''").select(
        F.col(f"{side}_primary_key").alias("record"), F.col(f"{side}_first_name").alias("first_name"),
        F.col(f"{side}_last_name").alias("last_name"), F.left(trimmed, F.lit(5)).alias("zip"),
    ).where("zip != ''").distinct()
    tokens = [name_tokens(c, spec.tokenizer) for c in ("first_name", "last_name")]
    named = rows.select("record", "zip", F.explode(tokens[0]).alias("first"), "last_name")
    return named.select("record", "zip", "first", F.explode(tokens[1]).alias("last")).distinct()


def unscored_lookalikes(pairs: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Source and target records that look like one person but were never scored as a pair.

    They share a part of the first name, a part of the last name and the first
    five characters of the postal code in some of their rows. ``entity_scored``
    tells that the source was at least paired with another record of an entity
    that the target belongs to.
    """
    source, target = spec.key_columns
    entity = spec.entity_column
    alike = _looks(pairs, "source", spec).withColumnRenamed("record", source).join(
        _looks(pairs, "target", spec).withColumnRenamed("record", target), ["zip", "first", "last"]
    ).select(source, target).distinct()
    unscored = alike.join(pairs.select(source, target).distinct(), [source, target], "left_anti")
    # A target record belongs to few entities, a source can have been paired with many.
    of_target = pairs.where(F.col(entity).isNotNull()).select(target, entity).distinct()
    of_source = pairs.where(F.col(entity).isNotNull()).select(source, entity, F.lit(True).alias("scored")).distinct()
    seen = unscored.join(of_target, target, "left").join(of_source, [source, entity], "left")
    return seen.groupBy(source, target).agg(F.expr("coalesce(bool_or(scored), false) AS entity_scored"))
