"""Recovering missing record keys from rows that show the same record.

A row without its source or target key still shows the record's names and
address. If all rows with exactly these attributes have one key, it is the
missing one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.functions.sql import ident
from pairaudit.operators.verdicts import usable_keys_sql
from pairaudit.spec import CORRECTED, AuditSpec

SIDES = ("source", "target")
ATTRIBUTES = ("first_name", "last_name", "address_line", "city", "middle_name", "postal_code", "state", "suffix")


def _shown(side: str) -> str:
    """A side's attributes as one value; NULL if none has any text, since that shows no record."""
    columns = [ident(f"{side}_{a}") for a in ATTRIBUTES]
    anything = " OR ".join(f"coalesce({c} != '', false)" for c in columns)
    return f"CASE WHEN {anything} THEN struct({', '.join(f'{c} AS a{i}' for i, c in enumerate(columns))}) END"


def _known_keys(tables: list[DataFrame], side: str) -> DataFrame:
    """Per set of attributes: how many keys the side has with them, and one of these."""
    key = ident(f"{side}_primary_key")
    rows = [t.where(f"{key} != ''").selectExpr(f"{_shown(side)} AS _{side}", f"{key} AS found").distinct() for t in tables]
    distinct = reduce(DataFrame.unionByName, rows).where(f"_{side} IS NOT NULL").distinct()
    return distinct.groupBy(f"_{side}").agg(
        F.expr(f"count(1) AS _{side}_candidates"), F.expr(f"min(found) AS _{side}_found")
    )


def repair_keys(tables: dict[str, DataFrame], spec: AuditSpec = CORRECTED) -> dict[str, DataFrame]:
    """Per table, its rows with an incomplete key, completed as far as possible.

    All columns are kept. A key of the row itself never changes; a recovered one
    takes its place, and one that can't be told is NULL. ``source_candidates`` and
    ``target_candidates`` count the keys that would fit, NULL where the row has
    its own. ``repaired`` rows have both keys. The keys of all tables serve as
    evidence for each.
    """
    known = {side: _known_keys(list(tables.values()), side) for side in SIDES}
    repaired = {}
    for name, table in tables.items():
        rows = table.where(f"NOT {usable_keys_sql(spec)}")
        for side in SIDES:
            key = f"{side}_primary_key"
            lacking = f"coalesce({ident(key)} = '', true)"
            # Only rows that lack the key look for one.
            asking = rows.withColumn(f"_{side}", F.expr(f"CASE WHEN {lacking} THEN {_shown(side)} END"))
            rows = asking.join(known[side], f"_{side}", "left").withColumns({
                f"{side}_candidates": F.expr(f"CASE WHEN {lacking} THEN coalesce(_{side}_candidates, 0L) END"),
                key: F.expr(f"CASE WHEN NOT {lacking} THEN {ident(key)} WHEN _{side}_candidates = 1 THEN _{side}_found END"),
            }).drop(f"_{side}", f"_{side}_candidates", f"_{side}_found")
        complete = " AND ".join(f"{ident(k)} IS NOT NULL" for k in spec.key_columns)
        repaired[name] = rows.withColumn("repaired", F.expr(complete))
    return repaired
