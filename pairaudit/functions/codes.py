"""Mismatch codes and their diagnosis.

A mismatch code has one character per compared column, ``1`` when the
prediction and truth values agree and ``0`` when they differ. From a code
(and the presence flag of one-sided rows) the audit derives

* the names of the differing columns, joined with ``,``;
* a deviation percentage: the share of ``0`` characters among the labels;
* a category (``mismatch_type``) that singles out differences in the entity
  id, the column an entity-resolution decision hinges on.

All are unrolled ``CASE`` / ``substring`` expressions over a fixed label
list, so they run as generated code rather than Python.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairaudit.functions.sql import concat, ident, string
from pairaudit.functions.tokens import names_agree_sql
from pairaudit.spec import AuditSpec

NA = "NA"
ONLY_ENTITY = "Only WE_PID mismatch"
ENTITY_AND_OTHER = "WE_PID and other column mismatch"
OTHER_COLUMNS = "Other columns mismatch"
EXTRA = "Extra Record in ER Output"
MISSING = "Record Missing from ER Output"
UNKNOWN = "Unknown Error"


def column_agrees_sql(spec: AuditSpec, name: str, pred: str, truth: str) -> str:
    """Boolean, never NULL: whether one compared column agrees."""
    if name in spec.token_columns:
        return names_agree_sql(pred, truth, spec.tokenizer, spec.null_names_agree)
    return f"({pred} <=> {truth})"


def qualified(side: str, name: str) -> str:
    """``side.name``: a field of a struct column or a column of an aliased frame."""
    return ident(name, side)


def agreement_sql(spec: AuditSpec, pred: str, truth: str, ref: Callable[[str, str], str] = qualified) -> list[str]:
    """Per compared column, whether the two sides agree; ``ref(side, name)`` names a side's column."""
    return [column_agrees_sql(spec, n, ref(pred, n), ref(truth, n)) for n in spec.compared_columns]


def mismatch_code_sql(spec: AuditSpec, pred: str, truth: str, ref: Callable[[str, str], str] = qualified) -> str:
    """Code of a paired row; ``pred`` and ``truth`` name the two sides."""
    return concat([f"CASE WHEN {a} THEN '1' ELSE '0' END" for a in agreement_sql(spec, pred, truth, ref)])


def mismatch_code(spec: AuditSpec, pred: str, truth: str, ref: Callable[[str, str], str] = qualified) -> Column:
    return F.expr(mismatch_code_sql(spec, pred, truth, ref))


def zero_count_sql(code: str) -> str:
    """Number of ``0`` characters; NULL for a NULL code."""
    return f"CAST(length({code}) - length(replace({code}, '0', '')) AS INT)"


def zero_count(code: str) -> Column:
    return F.expr(zero_count_sql(ident(code)))


def mismatch_columns_sql(code: str, labels: Sequence[str]) -> str:
    """Labels at the ``0`` positions, in order, joined with ``,``.

    ``''`` when nothing differs, NULL for a NULL code. A ``0`` past the label
    list is named ``bit_<position>`` (1-based); codes built by the audit
    always have a label for every position.
    """
    parts = [f"CASE WHEN substring({code}, {i + 1}, 1) = '0' THEN {string(label)} END" for i, label in enumerate(labels)]
    named = "concat_ws(',', " + ", ".join(parts) + ")"
    width = len(labels)
    tail = (
        f"array_join(transform(filter(sequence({width + 1}, greatest(length({code}), {width + 1})), "
        f"i -> substring({code}, i, 1) = '0'), i -> concat('bit_', CAST(i AS STRING))), ',')"
    )
    long_code = f"concat_ws(',', nullif({named}, ''), nullif({tail}, ''))"
    return f"CASE WHEN {code} IS NULL THEN NULL WHEN length({code}) <= {width} THEN {named} ELSE {long_code} END"


def mismatch_columns(code: str, labels: Sequence[str]) -> Column:
    return F.expr(mismatch_columns_sql(ident(code), labels))


def deviation_sql(code: str, label_count: int, method: str = "floor") -> str:
    """Share of ``0`` characters among ``label_count`` labels, in percent."""
    zeros = zero_count_sql(code)
    if method == "floor":
        return f"CAST(floor({zeros} * 100 / {label_count}) AS INT)"
    if method == "truncate":
        return f"CAST(CAST({zeros} AS DOUBLE) / {float(label_count)!r}D * 100.0D AS INT)"
    raise ValueError(f"unknown deviation method {method!r}")


def deviation(code: str, label_count: int, method: str = "floor") -> Column:
    return F.expr(deviation_sql(ident(code), label_count, method))


def code_status_sql(code: str) -> str:
    """``Mismatch`` if the code has a ``0``, else ``Match``; NULL for NULL."""
    return f"CASE WHEN {code} IS NULL THEN NULL WHEN contains({code}, '0') THEN 'Mismatch' ELSE 'Match' END"


def code_status(code: str) -> Column:
    return F.expr(code_status_sql(ident(code)))


def mismatch_type_sql(code: str, flag: str, entity_position: int | None) -> str:
    """Category of a code and presence flag.

    With no flag (both sides present): ``NA`` without zeros, then by the
    entity bit. A ``0`` in the entity bit alone is ``Only WE_PID mismatch``,
    with other zeros ``WE_PID and other column mismatch``; zeros elsewhere
    only are ``Other columns mismatch``. The entity bit reads as ``1`` when
    the entity column is unlabelled or the code is too short. Flag false is
    an extra prediction, flag true a missing one; a flag without zeros is
    ``Unknown Error``. NULL code, NULL category.
    """
    zeros = zero_count_sql(code)
    if entity_position is None:
        bit = "'1'"
    else:
        bit = f"CASE WHEN length({code}) > {entity_position} THEN substring({code}, {entity_position + 1}, 1) ELSE '1' END"
    return (
        f"CASE WHEN {code} IS NULL THEN NULL "
        f"WHEN {flag} IS NULL AND {zeros} = 0 THEN '{NA}' "
        f"WHEN {flag} IS NULL AND {bit} = '0' AND {zeros} = 1 THEN '{ONLY_ENTITY}' "
        f"WHEN {flag} IS NULL AND {bit} = '0' AND {zeros} > 1 THEN '{ENTITY_AND_OTHER}' "
        f"WHEN {flag} IS NULL AND {zeros} >= 1 THEN '{OTHER_COLUMNS}' "
        f"WHEN NOT {flag} AND {zeros} >= 1 THEN '{EXTRA}' "
        f"WHEN {flag} AND {zeros} >= 1 THEN '{MISSING}' "
        f"ELSE '{UNKNOWN}' END"
    )


def mismatch_type(code: str, flag: str, entity_position: int | None) -> Column:
    return F.expr(mismatch_type_sql(ident(code), ident(flag), entity_position))
