"""The audit as historical outputs were produced, quirks included.

Use this to compare new audits with audit results produced before the
corrections of the default preset. It keeps the earlier logic rather than the
documented meaning:

* the error class joins predictions to truth on the raw key columns, so a
  NULL key never finds its truth row; a key with conflicting truth rows is
  classified by its smallest truth decision;
* predictions and truth are paired on the plain key string (NULL and ''
  collide, and so do ``('a-b', 'c')`` and ``('a', 'b-c')``) and compared by the
  plain fingerprint;
* names are compared by the ASCII tokeniser, NULL names never agree;
* paired rows that differ and have a NULL ``source_primary_key`` on either
  side are dropped;
* one-sided rows get a fixed code of 21 zeros; a truth-only row is flagged
  missing only when its ``source_primary_key`` is not NULL;
* a truth-only row shows the prediction side's (absent) values;
* codes are decoded with the 24-entry label list and a deviation over 24;
* identical result rows are collapsed, before truth columns are dropped.

Survivor choice among duplicate predictions is the deterministic one of the
corrected audit (lowest rank, highest score, latest scoring).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.functions.codes import mismatch_code_sql
from pairaudit.functions.rules import decision, error_class, rule_matches
from pairaudit.functions.sql import ident, string
from pairaudit.functions.text import composite_key_sql, row_fingerprint_sql
from pairaudit.operators.dedupe import dedupe_predictions, with_optional
from pairaudit.operators.labels import TRUTH_MATCHED, with_truth_decision
from pairaudit.plans.audit import diagnose_sql, new_batch_id
from pairaudit.spec import PARITY, AuditSpec

KEY_STRING = "_key_string"


def _predictions(predictions: DataFrame, truth_labelled: DataFrame, spec: AuditSpec) -> DataFrame:
    keys = list(spec.key_columns)
    surv = dedupe_predictions(predictions, spec, keep=("scored_at",)).select(*spec.compared_columns)
    surv = surv.withColumn("_pm", rule_matches(spec.rule))
    # Conflicting truth rows: the smallest decision ('Matched' < 'NOT Matched').
    per_key = truth_labelled.groupBy(*keys).agg(F.min(decision(F.col(TRUTH_MATCHED))).alias("_tstatus"))
    cond = [surv[k] == per_key[k] for k in keys]
    joined = surv.join(per_key, cond, "left").select(surv["*"], per_key["_tstatus"])
    truth_matched = F.when(F.col("_tstatus").isNotNull(), F.col("_tstatus") == "Matched")
    return joined.select(
        *spec.compared_columns,
        decision(F.col("_pm")).alias("match_status_er"),
        error_class(F.col("_pm"), truth_matched).alias("error_matrix"),
    )


def parity_frame(
    predictions: DataFrame, truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = PARITY
) -> DataFrame:
    """Reconciled rows as structs ``p`` and ``t`` plus the historical verdicts."""
    truth = with_optional(truth, spec.truth_extra_columns)
    tl = with_truth_decision(truth.select(*spec.compared_columns, *spec.truth_extra_columns), exceptions, spec)
    pred = _predictions(predictions, tl, spec)
    truth_rows = tl.select(
        *spec.compared_columns, *spec.truth_extra_columns, decision(F.col(TRUTH_MATCHED)).alias("match_status_manual")
    ).distinct()

    def side(df: DataFrame, name: str) -> DataFrame:
        schema = df.schema
        key = composite_key_sql(schema, spec.key_columns, unambiguous=False)
        fingerprint = row_fingerprint_sql(schema, spec.compared_columns, unambiguous=False)
        fields = ", ".join(ident(c) for c in df.columns)
        return df.selectExpr(f"{key} AS {KEY_STRING}", f"struct({fields}, {fingerprint} AS _hash) AS {name}")

    p = side(pred, "p")
    t = side(truth_rows, "t")
    rows = t.join(p, KEY_STRING, "full_outer").select(KEY_STRING, "p", "t")

    both = "(p IS NOT NULL AND t IS NOT NULL)"
    verdicts = rows.selectExpr(
        KEY_STRING, "p", "t",
        "CASE WHEN p._hash = t._hash THEN 'Match' ELSE 'Mismatch' END AS validation_status",
        f"CASE WHEN {both} THEN {mismatch_code_sql(spec, 'p', 't')} ELSE {string(spec.unpaired_code)} END"
        " AS mismatches_code",
        f"CASE WHEN {both} THEN CAST(NULL AS BOOLEAN) WHEN p IS NOT NULL THEN false"
        " ELSE t.source_primary_key IS NOT NULL END AS extra_or_missing_flag",
    )
    dropped = (
        f"{both} AND validation_status = 'Mismatch' "
        "AND (p.source_primary_key IS NULL OR t.source_primary_key IS NULL)"
    )
    return verdicts.where(f"NOT ({dropped})")


def parity_keyed_diff(
    predictions: DataFrame, truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = PARITY
) -> DataFrame:
    """The historical reconciliation: key string, shown keys, verdict, code and flag."""
    frame = parity_frame(predictions, truth, exceptions, spec)
    return frame.selectExpr(
        f"{KEY_STRING} AS key_columns",
        *[f"{ident(k, 'p')} AS {ident(k)}" for k in spec.key_columns],
        "p IS NOT NULL AS in_prediction",
        "t IS NOT NULL AS in_truth",
        "extra_or_missing_flag",
        "validation_status",
        "mismatches_code",
    )


def parity_result(
    predictions: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None,
    spec: AuditSpec = PARITY,
    batch_id: str | None = None,
) -> DataFrame:
    """The historical 41-column result."""
    frame = parity_frame(predictions, truth, exceptions, spec)
    batch = batch_id if batch_id is not None else new_batch_id()
    return frame.selectExpr(
        *[f"{ident(c, 'p')} AS {ident(c)}" for c in spec.compared_columns],
        "p.match_status_er AS match_status_er",
        "p.error_matrix AS error_matrix",
        "p._hash AS src_tgt_md5_hash_column",
        "t.match_status_manual AS match_status_manual",
        "t.human_review AS human_review",
        "validation_status",
        "mismatches_code",
        "extra_or_missing_flag",
        *diagnose_sql(spec),
        f"{string(batch)} AS batch_id",
    )
