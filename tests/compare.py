"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("er_pairs", "reviewed_pairs", "exception_pairs", "match_rules")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall())


def columns_of_duck(con, sql: str) -> list[str]:
    return [d[0] for d in con.sql(sql).description]


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    assert df.columns == columns_of_duck(con, sql), (df.columns, columns_of_duck(con, sql))
    got, want = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:2]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:2]}"
    )


def copy_without_ties(source: str, target: str) -> str:
    """Copies a data folder so that rank, score and scoring time choose every survivor.

    Which of several equally good predictions of a key survives is the library's
    own choice. Here their scoring times are moved apart by microseconds, so
    reference SQL can name the survivor; repeated rows stay repeats.
    """
    con = duck(source)
    for name in TABLES:
        con.execute(f"COPY {name} TO '{target}/{name}.parquet' (FORMAT parquet)")
    con.execute(f"""
        COPY (SELECT * REPLACE (scored_at + to_microseconds(dense_rank() OVER (
                  PARTITION BY source_primary_key, target_primary_key, er_rank, er_score, scored_at
                  ORDER BY to_json(er_pairs))) AS scored_at)
              FROM er_pairs) TO '{target}/er_pairs.parquet' (FORMAT parquet)""")
    return target
