"""Text forms of values, pair keys and row fingerprints.

Every value that takes part in a key or fingerprint is first turned into text:
strings stay as stored, integers are written in decimal and floating-point
numbers in the shortest decimal form that reads back to the same number,
always with at least one fractional digit and never with an exponent
(``0.8``, ``1.0``, ``10000000.0``, ``0.0001``).

Two encodings join those texts:

* the plain encoding joins them with ``-`` and writes NULL as ``''``; it is
  what historical audit outputs were keyed and hashed on, and it cannot tell
  NULL from ``''`` or ``('a-b', 'c')`` from ``('a', 'b-c')``;
* the unambiguous encoding writes each value as ``<code points>:<text>`` and
  NULL as ``~``, concatenated without a separator, so two encodings are equal
  exactly when all values are.

Expressions are Spark built-ins only, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from pairaudit.functions.sql import ident


def plain_number_text_sql(x: str) -> str:
    """Shortest round-trip decimal text of a double, without an exponent.

    Spark writes doubles below 1e-3 or from 1e7 on in scientific notation
    (``1.0E-4``). Those texts are parsed back as exact decimals, wide enough
    for every digit of a shortest form (17 significant digits) with exponents
    from -21 to 27, written in plain notation and stripped of trailing zeros.
    Other values keep Spark's shortest form, which already has a fractional
    digit; values outside that exponent range keep scientific notation.
    """
    s = f"CAST({x} AS STRING)"
    small = f"CAST(try_cast({s} AS DECIMAL(38,37)) AS STRING)"
    large = f"CAST(try_cast({s} AS DECIMAL(38,10)) AS STRING)"
    plain = (
        f"regexp_replace(regexp_replace(CASE WHEN contains({s}, 'E-') THEN {small} ELSE {large} END, "
        f"r'0+$', ''), r'\\.$', '.0')"
    )
    return f"CASE WHEN contains({s}, 'E') THEN coalesce({plain}, {s}) ELSE {s} END"


def plain_number_text(c: str) -> Column:
    return F.expr(plain_number_text_sql(ident(c)))


def value_text_sql(x: str, dtype: DataType) -> str:
    """Text of a value for keys and fingerprints; NULL stays NULL."""
    if isinstance(dtype, StringType):
        return x
    if isinstance(dtype, (DoubleType, FloatType)):
        return plain_number_text_sql(x)
    return f"CAST({x} AS STRING)"


def _types(schema: StructType, columns: Iterable[str]) -> list[tuple[str, DataType]]:
    by_name = {f.name: f.dataType for f in schema.fields}
    out = []
    for name in columns:
        if name not in by_name:
            raise ValueError(f"column {name!r} not in {sorted(by_name)}")
        out.append((name, by_name[name]))
    return out


def plain_encoding_sql(schema: StructType, columns: Iterable[str], qualifier: str | None = None) -> str:
    """Texts joined with ``-``, NULL written as ``''``."""
    parts = [f"coalesce({value_text_sql(ident(n, qualifier), t)}, '')" for n, t in _types(schema, columns)]
    return "concat_ws('-', " + ", ".join(parts) + ")"


def unambiguous_encoding_sql(schema: StructType, columns: Iterable[str], qualifier: str | None = None) -> str:
    """Each value as ``<length>:<text>``, NULL as ``~``, with no separator."""
    parts = []
    for n, t in _types(schema, columns):
        v = value_text_sql(ident(n, qualifier), t)
        parts.append(f"coalesce(concat(CAST(char_length({v}) AS STRING), ':', {v}), '~')")
    return "concat(" + ", ".join(parts) + ")"


def composite_key_sql(
    schema: StructType, key_columns: Iterable[str], unambiguous: bool = False, qualifier: str | None = None
) -> str:
    """Pair key string of the key columns; never NULL."""
    enc = unambiguous_encoding_sql if unambiguous else plain_encoding_sql
    return enc(schema, key_columns, qualifier)


def composite_key(
    schema: StructType, key_columns: Iterable[str], unambiguous: bool = False, qualifier: str | None = None
) -> Column:
    return F.expr(composite_key_sql(schema, key_columns, unambiguous, qualifier))


def row_fingerprint_sql(
    schema: StructType, columns: Iterable[str], unambiguous: bool = True, qualifier: str | None = None
) -> str:
    """Lower-case hex MD5 of the encoded row; never NULL."""
    enc = unambiguous_encoding_sql if unambiguous else plain_encoding_sql
    return f"md5({enc(schema, columns, qualifier)})"


def row_fingerprint(
    schema: StructType, columns: Iterable[str], unambiguous: bool = True, qualifier: str | None = None
) -> Column:
    return F.expr(row_fingerprint_sql(schema, columns, unambiguous, qualifier))
