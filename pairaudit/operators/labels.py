"""Labelling pair tables with the match rule.

``label_predictions`` and ``label_truth`` select the configured compared
columns by name and add the rule's decision. Truth decisions are inverted for
listed exception pairs, a manual way to force a pair to count as a false
positive or false negative.

The exception list is joined as a de-duplicated key table. Its size is only
known at run time, so no broadcast is forced: Spark broadcasts it when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE
re-checks the real size), and falls back to a shuffle join beyond that.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.functions.rules import decision, rule_matches
from pairaudit.functions.sql import ident
from pairaudit.spec import CORRECTED, AuditSpec

PAIR = "_pair"
LISTED = "_listed"
RULE_MATCHED = "_rule_matched"
PRED_MATCHED = "_pred_matched"
TRUTH_MATCHED = "_truth_matched"


def pair_key_sql(spec: AuditSpec = CORRECTED) -> str:
    """The pair key as a struct of the key columns, as SQL."""
    return "struct(" + ", ".join(ident(k) for k in spec.key_columns) + ")"


def label_predictions(pairs: DataFrame, spec: AuditSpec = CORRECTED, keep: Sequence[str] = ()) -> DataFrame:
    """The compared columns (and ``keep``) plus ``match_status_er``; every row kept."""
    return pairs.select(
        *spec.compared_columns, *keep, decision(rule_matches(spec.rule)).alias("match_status_er")
    )


def listed_pairs(exceptions: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Distinct listed key pairs, marked ``_listed``; NULL keys never match."""
    keys = list(spec.key_columns)
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return exceptions.select(*keys).where(cond).distinct().withColumn(LISTED, F.lit(True))


def flag_listed(df: DataFrame, exceptions: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Adds boolean ``_listed``: whether the row's key pair is an exception.

    Keys are matched as exact text with plain equality, so NULL keys are
    never listed. A pair listed several times counts once.
    """
    listed = listed_pairs(exceptions, spec)
    if PAIR in df.columns:
        # Listed keys are never NULL, so struct equality on the pair key is the
        # plain equality of both keys; joining on the same key as the
        # reconciliation lets a shuffled exception join share its exchange.
        keyed = listed.selectExpr(f"{pair_key_sql(spec)} AS {PAIR}", LISTED)
        joined = df.join(keyed, on=PAIR, how="left")
        return joined.withColumn(LISTED, F.coalesce(F.col(LISTED), F.lit(False)))
    keys = list(spec.key_columns)
    cond = [df[k] == listed[k] for k in keys]
    joined = df.join(listed, on=cond, how="left")
    return joined.select(df["*"], F.coalesce(listed[LISTED], F.lit(False)).alias(LISTED))


def with_truth_decision(df: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Adds ``_rule_matched`` (the plain rule) and ``_truth_matched`` (after inversion)."""
    return invert_listed(df.withColumn(RULE_MATCHED, rule_matches(spec.rule)), exceptions, spec)


def invert_listed(ruled: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Adds ``_truth_matched``: ``_rule_matched``, inverted for listed pairs."""
    if exceptions is None:
        return ruled.withColumn(TRUTH_MATCHED, F.col(RULE_MATCHED))
    flagged = flag_listed(ruled, exceptions, spec)
    return flagged.withColumn(TRUTH_MATCHED, F.col(RULE_MATCHED) != F.col(LISTED)).drop(LISTED)


def label_truth(
    truth: DataFrame,
    exceptions: DataFrame | None,
    spec: AuditSpec = CORRECTED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compared columns, ``human_review`` (and ``keep``) plus ``match_status_manual``.

    The rule runs on the truth row's own scores and is then inverted for
    listed pairs. ``human_review`` is carried, never read.
    """
    cols = [*spec.compared_columns, *spec.truth_extra_columns, *keep]
    decided = with_truth_decision(truth.select(*spec.carried(spec.truth_extra_columns, keep)), exceptions, spec)
    return decided.select(*cols, decision(F.col(TRUTH_MATCHED)).alias("match_status_manual"))


def blank_fill(pairs: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Writes the text ``null`` into NULL or ``''`` string values.

    An optional clean-up for consumers that cannot hold NULLs; values made of
    spaces and all non-string columns stay as they are. Idempotent.
    """
    kinds = dict(pairs.select(*spec.compared_columns).dtypes)
    cols = []
    for name in spec.compared_columns:
        c = ident(name)
        cols.append(f"coalesce(nullif({c}, ''), 'null') AS {c}" if kinds[name] == "string" else c)
    return pairs.selectExpr(*cols)


def split_blank_keys(pairs: DataFrame, spec: AuditSpec = CORRECTED) -> tuple[DataFrame, DataFrame]:
    """Splits rows whose key is NULL or ``''`` from the rest.

    Returns ``(quarantined, remaining)``. Quarantined rows get ``reason``:
    ``null_key`` when a key is NULL, else ``blank_key``. Keys of spaces or any
    other text stay in ``remaining``, which is passed on unchanged.
    """
    keys = [F.col(k) for k in spec.key_columns]
    any_null = F.lit(False)
    any_blank = F.lit(False)
    for k in keys:
        any_null = any_null | k.isNull()
        any_blank = any_blank | F.coalesce(k == "", F.lit(False))
    bad = any_null | any_blank
    quarantined = pairs.where(bad).withColumn(
        "reason", F.when(any_null, F.lit("null_key")).otherwise(F.lit("blank_key"))
    )
    remaining = pairs.where(~bad)
    return quarantined, remaining
