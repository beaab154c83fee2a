"""Small helpers for writing Spark SQL expression text.

The column functions of this package assemble their expressions as SQL text
and hand each finished expression to Spark once (``F.expr`` or
``selectExpr``). Building the same expression from many small ``Column``
objects costs one round trip between Python and the JVM per object, which for
the audit's wide, per-column expressions dominates plan construction.
"""

from __future__ import annotations


def ident(name: str, qualifier: str | None = None) -> str:
    """A (possibly qualified) column reference, quoted."""
    quoted = "`" + name.replace("`", "``") + "`"
    if qualifier:
        return "`" + qualifier.replace("`", "``") + "`." + quoted
    return quoted


def string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """A SQL double literal."""
    return f"CAST({value!r} AS DOUBLE)"


def concat(parts: list[str]) -> str:
    return "concat(" + ", ".join(parts) + ")"
