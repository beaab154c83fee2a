"""Column utilities: selection, side tags and their removal.

Audit frames keep the two sides of a pair in prefixed columns (``p__name``,
``t__name``). For exchanging results with tools that expect suffixed columns
(``name_eo`` for the prediction side, ``name_tf`` for truth), these functions
add and remove such tags from explicit column lists; a tag is removed only
where it is a true suffix, so names such as ``doc_tfidf`` are left alone.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

from pairaudit.functions.sql import ident
from pairaudit.spec import CORRECTED, AuditSpec

PREDICTION_TAG = "_eo"
TRUTH_TAG = "_tf"


def tag_columns(df: DataFrame, tag: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Appends ``tag`` to the names of ``columns`` (all columns by default)."""
    chosen = set(df.columns if columns is None else columns)
    return df.selectExpr(
        *[f"{ident(c)} AS {ident(c + tag)}" if c in chosen else ident(c) for c in df.columns]
    )


def strip_tags(df: DataFrame, tags: Sequence[str] = (TRUTH_TAG, PREDICTION_TAG)) -> DataFrame:
    """Removes the first of ``tags`` that ends each column name.

    Raises if two columns would end up with the same name.
    """
    names = []
    for c in df.columns:
        new = c
        for tag in tags:
            if c.endswith(tag) and len(c) > len(tag):
                new = c[: -len(tag)]
                break
        names.append(new)
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"removing tags would duplicate columns: {dupes}")
    return df.toDF(*names)


def side_frame(frame: DataFrame, side: str, tag: str) -> DataFrame:
    """One side of an audit frame (``p`` or ``t``) with tagged column names."""
    prefix = f"{side}__"
    cols = [c for c in frame.columns if c.startswith(prefix) and not c[len(prefix):].startswith("_")]
    return frame.selectExpr(*[f"{ident(c)} AS {ident(c[len(prefix):] + tag)}" for c in cols])
