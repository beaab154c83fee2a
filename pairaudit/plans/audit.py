"""The whole audit as one lazy plan.

``validate`` labels both pair tables, keeps one prediction per key, pairs
predictions with distinct truth rows, fingerprints and compares them column by
column, decodes the comparison and stamps every row with one batch id. It
returns the 41-column result without running any Spark job; the caller's
action (show, write, count) runs it once.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pairaudit.functions.codes import deviation_sql, mismatch_columns_sql, mismatch_type_sql
from pairaudit.functions.sql import ident, string
from pairaudit.functions.text import row_fingerprint_sql
from pairaudit.operators.dedupe import PREDICTION_EXTRA
from pairaudit.operators.reconcile import (
    ERROR_CLASS_SQL,
    PRED_STATUS_SQL,
    PRESENCE_FLAG_SQL,
    TRUTH_STATUS_SQL,
    audit_frame,
    code_sql,
    side_ref,
    side_types,
    shown_sql,
    validation_status_sql,
)
from pairaudit.sources.tables import read_source
from pairaudit.spec import CORRECTED, AuditSpec


def new_batch_id() -> str:
    """UTC time now as ``yyyyMMddHHmmss``."""
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")


def diagnose_sql(spec: AuditSpec, code: str = "mismatches_code", flag: str = "extra_or_missing_flag") -> list[str]:
    """``mismatches_columns``, ``mismatch_deviation`` and ``mismatch_type`` expressions."""
    c, f = ident(code), ident(flag)
    return [
        f"{mismatch_columns_sql(c, spec.code_labels)} AS mismatches_columns",
        f"{deviation_sql(c, spec.label_count, spec.deviation)} AS mismatch_deviation",
        f"{mismatch_type_sql(c, f, spec.entity_position)} AS mismatch_type",
    ]


def audit_result(
    frame: DataFrame, spec: AuditSpec = CORRECTED, batch_id: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The 41 result columns from an :func:`audit_frame`, then the survivor's columns ``keep``."""
    batch = batch_id if batch_id is not None else new_batch_id()
    types = side_types(frame, "p")
    shown_schema = StructType([StructField(c, types[c]) for c in spec.compared_columns])
    base = frame.selectExpr(
        *[f"{shown_sql(c)} AS {ident(c)}" for c in spec.compared_columns],
        f"{PRED_STATUS_SQL} AS match_status_er",
        f"{ERROR_CLASS_SQL} AS error_matrix",
        f"{TRUTH_STATUS_SQL} AS match_status_manual",
        f"{side_ref('t', 'human_review')} AS human_review",
        f"{validation_status_sql(frame, spec)} AS validation_status",
        f"{code_sql(spec)} AS mismatches_code",
        f"{PRESENCE_FLAG_SQL} AS extra_or_missing_flag",
        *[f"{side_ref('p', c)} AS {ident(c)}" for c in keep],
    )
    fingerprint = row_fingerprint_sql(shown_schema, spec.compared_columns, unambiguous=spec.unambiguous_encoding)
    return base.selectExpr(
        *[ident(c) for c in spec.compared_columns],
        "match_status_er",
        "error_matrix",
        f"{fingerprint} AS src_tgt_md5_hash_column",
        "match_status_manual",
        "human_review",
        "validation_status",
        "mismatches_code",
        "extra_or_missing_flag",
        *diagnose_sql(spec),
        f"{string(batch)} AS batch_id",
        *[ident(c) for c in keep],
    )


def _frame_of(spark: SparkSession, source: DataFrame | str | None) -> DataFrame | None:
    if source is None or isinstance(source, DataFrame):
        return source
    return read_source(spark, source)


def validate(
    predictions: DataFrame | str,
    truth: DataFrame | str,
    exceptions: DataFrame | str | None = None,
    spec: AuditSpec = CORRECTED,
    batch_id: str | None = None,
) -> DataFrame:
    """The whole audit: 41 columns, one row per reconciled pair row.

    Inputs are DataFrames, catalog table names or file paths (Parquet). A
    spec with the ``parity`` preset runs the historical plan. With ``spec.names``
    the tables have their own column names, and so has the result; it then also
    has the survivor's scoring time and release.
    """
    frames = [x for x in (predictions, truth, exceptions) if isinstance(x, DataFrame)]
    spark = frames[0].sparkSession if frames else SparkSession.active()
    pred, tru, exc = (_frame_of(spark, x) for x in (predictions, truth, exceptions))
    if spec.names:
        if spec.preset == "parity":
            raise ValueError("the parity preset needs the standard column names")
        return _validate_renamed(pred, tru, exc, spec, batch_id)
    if spec.preset == "parity":
        from pairaudit.plans.parity import parity_result

        return parity_result(pred, tru, exc, spec, batch_id)
    return audit_result(audit_frame(pred, tru, exc, spec), spec, batch_id)


def _by_role(table: DataFrame, columns: Sequence[str], spec: AuditSpec) -> DataFrame:
    """The columns under the names of their roles; one that the table lacks is an error."""
    missing = [spec.name_of(c) for c in columns if spec.name_of(c) not in table.columns]
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")
    return table.selectExpr(*[f"{ident(spec.name_of(c))} AS {ident(c)}" for c in columns])


def _validate_renamed(
    pred: DataFrame, tru: DataFrame, exc: DataFrame | None, spec: AuditSpec, batch_id: str | None
) -> DataFrame:
    plain = replace(spec, names={})
    shown = [*spec.compared_columns, *spec.truth_extra_columns, *PREDICTION_EXTRA]
    frame = audit_frame(
        _by_role(pred, spec.carried(PREDICTION_EXTRA), spec),
        _by_role(tru, spec.carried(spec.truth_extra_columns), spec),
        None if exc is None else _by_role(exc, spec.key_columns, spec),
        plain,
    )
    result = audit_result(frame, plain, batch_id, PREDICTION_EXTRA)
    labels = mismatch_columns_sql("mismatches_code", [spec.name_of(c) for c in spec.code_labels])
    named = result.withColumn("mismatches_columns", F.expr(labels))
    return named.withColumnsRenamed({c: spec.name_of(c) for c in shown})


def validate_named(
    spark: SparkSession,
    predictions: str,
    truth: str,
    exceptions: str | None = None,
    spec: AuditSpec = CORRECTED,
    batch_id: str | None = None,
) -> DataFrame:
    """The whole audit of a view or catalog table by name, on the columns every pair table has.

    Scoring time, release and review time are not read, even where the tables
    have them: of a key's predictions, the one with the lowest rank, the highest
    score and the smallest row fingerprint survives. A view and a table with the
    same rows therefore give the same result. An unknown name is an error.
    """
    pred = spark.table(predictions).select(*spec.carried())
    tru = spark.table(truth).select(*spec.carried(spec.truth_extra_columns))
    exc = None if exceptions is None else spark.table(exceptions)
    return validate(pred, tru, exc, replace(spec, tie_break="fingerprint"), batch_id)


def report_view(result: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """The report projection of an audit result."""
    return result.select(*[spec.name_of(c) for c in spec.report_columns])
