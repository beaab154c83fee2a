"""One prediction per pair key, and distinct truth rows.

Both are aggregations with partial (map-side) aggregation, so a key or a
group of copies that holds a large share of the rows is collapsed inside each
map task before anything is shuffled; no key's rows are ever gathered into
one task.

The pair key is carried as one struct column, ``_pair``. Struct equality is
exact on text and treats a NULL field as equal only to NULL, which is the key
semantics of the audit ('' differs from NULL). Grouping and joining on the
same struct means the shuffle that de-duplicates predictions also partitions
them for the reconciliation join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.functions.sql import ident
from pairaudit.functions.text import row_fingerprint_sql
from pairaudit.operators.labels import PAIR, pair_key_sql
from pairaudit.spec import CORRECTED, AuditSpec

ROWS_FOR_KEY = "rows_for_key"
PREDICTION_EXTRA = ("scored_at", "model_version")
#: Columns that a pair table may lack, with their types; they count as NULL.
OPTIONAL = {"scored_at": "timestamp", "model_version": "string", "human_review": "string"}


def with_optional(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The pairs with a NULL column for each optional one that they lack."""
    return pairs.withColumns({c: F.lit(None).cast(OPTIONAL[c]) for c in columns if c in OPTIONAL and c not in pairs.columns})


def pair_key(spec: AuditSpec = CORRECTED) -> Column:
    """The pair key as a struct of the key columns."""
    return F.expr(pair_key_sql(spec))


# Survivor preference: lowest rank, highest score (NULL lowest), latest scoring.
SURVIVOR_ORDER_SQL = [
    "0L - CAST(`er_rank` AS BIGINT) AS _o_rank",
    "`er_score` AS _o_score",
    "`scored_at` AS _o_time",
]


def row_digest_sql(columns: Sequence[str]) -> str:
    """128 bits that tell rows apart, as SQL: two hashes with different first values.

    Hashing skips NULLs, so each value is followed by whether it is NULL. It is
    about four times as fast as the MD5 fingerprint, which has to write every
    number as text first.
    """
    values = ", ".join(f"{ident(c)}, {ident(c)} IS NULL" for c in columns)
    return f"struct(xxhash64(1, {values}) AS a, xxhash64(2, {values}) AS b)"


def tie_break_sql(pairs: DataFrame, spec: AuditSpec = CORRECTED) -> str:
    """What decides between rows of equal rank, score and scoring time.

    Computed before the shuffle, it stands for the whole row: a job that shows
    few columns chooses the same survivors as one that shows all, yet shuffles
    only what it shows. With ``tie_break="fingerprint"`` the row with the
    smallest fingerprint survives, which other tools can reproduce.
    """
    if spec.tie_break == "digest":
        return row_digest_sql(spec.compared_columns)
    fingerprint = row_fingerprint_sql(pairs.schema, spec.compared_columns)
    # The largest value of the inverted digits belongs to the smallest fingerprint.
    return f"translate({fingerprint}, '0123456789abcdef', 'fedcba9876543210')"


def best_row(pairs: DataFrame, payload: Sequence[str], spec: AuditSpec = CORRECTED) -> Column:
    """``max`` of the preference order followed by ``payload``: the survivor's values."""
    order = [*SURVIVOR_ORDER_SQL, f"{tie_break_sql(pairs, spec)} AS _o_tie"]
    return F.expr("max(struct(" + ", ".join([*order, *[ident(c) for c in payload]]) + ")) AS _best")


def dedupe_with_pair(
    pairs: DataFrame,
    spec: AuditSpec = CORRECTED,
    keep: Sequence[str] = PREDICTION_EXTRA,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Survivors with the ``_pair`` column, grouped (and partitioned) by it.

    The survivor is the maximum of a struct that starts with the preference
    order and a digest of the row, so the result does not depend on row order. The columns returned, and shuffled, are ``payload``; by default all
    compared columns and ``keep``.
    """
    payload = list(spec.carried(keep) if payload is None else payload)
    pairs = with_optional(pairs, PREDICTION_EXTRA)
    grouped = pairs.groupBy(pair_key(spec).alias(PAIR)).agg(best_row(pairs, payload, spec), F.expr(f"count(1) AS {ROWS_FOR_KEY}"))
    return grouped.selectExpr(PAIR, *[f"{ident(c, '_best')} AS {ident(c)}" for c in payload], ROWS_FOR_KEY)


def dedupe_predictions(
    pairs: DataFrame,
    spec: AuditSpec = CORRECTED,
    keep: Sequence[str] = PREDICTION_EXTRA,
) -> DataFrame:
    """One row per pair key: the survivor's columns plus ``rows_for_key``."""
    return dedupe_with_pair(pairs, spec, keep).drop(PAIR)


def distinct_truth(truth: DataFrame, spec: AuditSpec = CORRECTED) -> DataFrame:
    """Truth rows equal in the compared and extra columns kept once, with ``_pair``."""
    cols = list(spec.carried(spec.truth_extra_columns))
    return with_optional(truth, spec.truth_extra_columns).select(*cols).distinct().selectExpr(*[ident(c) for c in cols], f"{pair_key_sql(spec)} AS {PAIR}")


def distinct_truth_columns(truth: DataFrame, payload: Sequence[str], spec: AuditSpec = CORRECTED) -> DataFrame:
    """As :func:`distinct_truth`, but only ``_pair`` and ``payload`` of each row.

    Rows are told apart by a digest of all columns that count, computed before
    the shuffle, so the other columns stay behind.
    """
    digest = row_digest_sql(spec.carried(spec.truth_extra_columns))
    rows = with_optional(truth, spec.truth_extra_columns).selectExpr(
        f"{pair_key_sql(spec)} AS {PAIR}", f"{digest} AS _digest", *[ident(c) for c in payload]
    )
    return rows.distinct().drop("_digest")
