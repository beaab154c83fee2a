"""Where and how predictions differ from truth.

These operators read the paired rows of an audit frame (both sides present)
or the audit result, and summarise the differences: per column, per value,
per entity id and per day. Per-column counts are computed in one aggregation
with one conditional count per column, then turned into rows, so the paired
rows are read once.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pairaudit.functions.codes import agreement_sql
from pairaudit.functions.sql import ident, string
from pairaudit.functions.text import value_text_sql
from pairaudit.functions.time import utc_day_sql
from pairaudit.operators.reconcile import BOTH, IN_P, IN_T, P, T, rows_identical_sql, side_ref, side_types
from pairaudit.spec import CORRECTED, AuditSpec


def paired(frame: DataFrame) -> DataFrame:
    return frame.where(BOTH)


def _explode_structs(df: DataFrame, structs: list[str], keep: list[str] = ()) -> DataFrame:
    """One row per non-NULL struct of ``structs`` (NULL entries are skipped)."""
    array = "array_compact(array(" + ", ".join(structs) + "))"
    return df.selectExpr(*keep, f"explode({array}) AS d").selectExpr(*keep, "d.*")


def mismatch_column_frequency(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Per compared column: paired rows whose code has ``0`` there, and their share."""
    agrees = agreement_sql(spec, P, T, side_ref)
    counts = paired(frame).selectExpr(*[f"{a} AS _a{i}" for i, a in enumerate(agrees)]).agg(
        F.expr("count(1) AS _n"), *[F.expr(f"count_if(NOT _a{i}) AS _z{i}") for i in range(len(agrees))]
    )
    structs = [
        f"struct({string(name)} AS column_name, {i + 1} AS position, _z{i} AS mismatches, "
        f"CASE WHEN _n > 0 THEN _z{i} / _n ELSE 0.0D END AS mismatch_share)"
        for i, name in enumerate(spec.compared_columns)
    ]
    return _explode_structs(counts, structs)


def column_value_diff(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """One row per paired row and disagreeing column, with both values as text."""
    types = side_types(frame, P)
    entries = []
    for name, agrees in zip(spec.compared_columns, agreement_sql(spec, P, T, side_ref)):
        dtype = types[name]
        pv, tv = value_text_sql(side_ref(P, name), dtype), value_text_sql(side_ref(T, name), dtype)
        entries.append(
            f"CASE WHEN NOT {agrees} THEN struct({string(name)} AS column_name, "
            f"{pv} AS prediction_value, {tv} AS truth_value) END"
        )
    keys = [f"{side_ref(P, k)} AS {ident(k)}" for k in spec.key_columns]
    rows = paired(frame).selectExpr(*keys, "explode(array_compact(array(" + ", ".join(entries) + "))) AS d")
    return rows.selectExpr(*[ident(k) for k in spec.key_columns], "d.column_name", "d.prediction_value", "d.truth_value")


def entity_id_crosswalk(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Predicted and truth entity ids of paired rows that disagree on them."""
    entity = spec.entity_column
    agrees = agreement_sql(spec, P, T, side_ref)
    pos = spec.compared_columns.index(entity)
    others = " AND ".join(a for i, a in enumerate(agrees) if i != pos) or "true"
    rows = paired(frame).where(f"NOT {agrees[pos]}").selectExpr(
        f"{side_ref(P, entity)} AS predicted_entity_id", f"{side_ref(T, entity)} AS truth_entity_id", f"{others} AS _only"
    )
    return rows.groupBy("predicted_entity_id", "truth_entity_id").agg(
        F.expr("count(1) AS pairs"), F.expr("count_if(_only) AS only_entity")
    )


def daily_validation_trend(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Per day of the survivor's scoring: compared, differing and unpaired rows."""
    day = utc_day_sql(side_ref(P, "scored_at"), side_types(frame, P)["scored_at"])
    rows = frame.where(IN_P).selectExpr(
        f"{day} AS score_day",
        f"{IN_T} AS _both",
        f"{IN_T} AND NOT {rows_identical_sql(frame, spec)} AS _differ",
    )
    agg = rows.groupBy("score_day").agg(
        F.expr("count_if(_both) AS compared"),
        F.expr("count_if(_differ) AS mismatched"),
        F.expr("count_if(NOT _both) AS extra"),
    )
    return agg.selectExpr(
        "score_day", "compared", "mismatched", "extra",
        "CASE WHEN compared > 0 THEN mismatched / compared END AS mismatch_share",
    )


def count_by(result: DataFrame, *columns: str, name: str = "rows") -> DataFrame:
    """Row counts per combination of ``columns``."""
    return result.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


# Unicode White_Space characters, for trimming and collapsing white space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WS_RUN = re.compile(f"[{re.escape(WHITE_SPACE)}]+")


def normalise_text(s: str | None) -> str | None:
    """NFC, full case folding, trimmed, inner white-space runs as one space."""
    if s is None:
        return None
    folded = unicodedata.normalize("NFC", s).casefold()
    return _WS_RUN.sub(" ", folded).strip(WHITE_SPACE)


@F.pandas_udf(StringType())
def normalise(values: pd.Series) -> pd.Series:
    return values.map(normalise_text, na_action="ignore")


def normalised_mismatch_residue(frame: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Per string column: exact disagreements, and those left after normalising.

    Only the disagreeing values are normalised: the paired rows are turned
    into one row per differing string value pair first, so the Python step
    sees just those, in Arrow batches.
    """
    types = side_types(frame, P)
    names = [n for n in spec.compared_columns if types[n].simpleString() == "string"]
    entries = [
        f"CASE WHEN NOT ({side_ref(P, n)} <=> {side_ref(T, n)}) THEN "
        f"struct({string(n)} AS column_name, {side_ref(P, n)} AS a, {side_ref(T, n)} AS b) END"
        for n in names
    ]
    diffs = _explode_structs(paired(frame), entries)
    residue = diffs.select(
        "column_name", (~normalise(F.col("a")).eqNullSafe(normalise(F.col("b")))).alias("still_differs")
    )
    counts = residue.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("exact_mismatches"), F.count_if("still_differs").alias("normalised_mismatches")
    )
    spark = frame.sparkSession
    all_names = spark.createDataFrame([(n,) for n in names], "column_name string")
    return all_names.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("exact_mismatches", F.lit(0)).cast("long").alias("exact_mismatches"),
        F.coalesce("normalised_mismatches", F.lit(0)).cast("long").alias("normalised_mismatches"),
    )


__all__ = [
    "column_value_diff",
    "count_by",
    "daily_validation_trend",
    "entity_id_crosswalk",
    "mismatch_column_frequency",
    "normalised_mismatch_residue",
]
