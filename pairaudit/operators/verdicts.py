"""What truth says about each pair key.

Jobs that count pair keys, not rows, need no join of every survivor with every
truth row of its key. Truth is first reduced to one row per key with two
flags: whether any of its rows is Matched, and whether any is not. A key whose
truth rows conflict has both. A decision together with the flags gives every
error class the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.functions.rules import rule_sql
from pairaudit.functions.sql import ident
from pairaudit.operators.labels import LISTED, PAIR, flag_listed, pair_key_sql
from pairaudit.spec import CORRECTED, AuditSpec

ANY_MATCHED = "_any_matched"
ANY_UNMATCHED = "_any_unmatched"


def truth_verdicts(truth: DataFrame, exceptions: DataFrame | None, spec: AuditSpec = CORRECTED) -> DataFrame:
    """``_pair``, ``_any_matched`` and ``_any_unmatched``, one row per key of ``truth``."""
    ruled = truth.selectExpr(f"{pair_key_sql(spec)} AS {PAIR}", f"{rule_sql(spec.rule)} AS _rule")
    keys = ruled.groupBy(PAIR).agg(
        F.expr(f"bool_or(_rule) AS {ANY_MATCHED}"), F.expr(f"bool_or(NOT _rule) AS {ANY_UNMATCHED}")
    )
    if exceptions is None:
        return keys
    # Inverting every decision of a listed key exchanges its two flags.
    return flag_listed(keys, exceptions, spec).selectExpr(
        PAIR,
        f"CASE WHEN {LISTED} THEN {ANY_UNMATCHED} ELSE {ANY_MATCHED} END AS {ANY_MATCHED}",
        f"CASE WHEN {LISTED} THEN {ANY_MATCHED} ELSE {ANY_UNMATCHED} END AS {ANY_UNMATCHED}",
    )


def class_flags_sql(matched: str) -> dict[str, str]:
    """Whether a key has each error class, given its decision; all false without truth."""
    yes, no = f"coalesce({ANY_MATCHED}, false)", f"coalesce({ANY_UNMATCHED}, false)"
    return {
        "TP": f"({matched} AND {yes})",
        "TN": f"(NOT {matched} AND {no})",
        "FP": f"({matched} AND {no})",
        "FN": f"(NOT {matched} AND {yes})",
    }


def usable_keys_sql(spec: AuditSpec = CORRECTED) -> str:
    """Whether no key column is NULL or empty."""
    return "(" + " AND ".join(f"coalesce({ident(k)} != '', false)" for k in spec.key_columns) + ")"
