"""Secret scan with linking of multipart credentials, as built-in functions only.

Strong patterns are reported wherever they occur: assignments to a secret's
name, cloud access identifiers and long hexadecimal strings. Other parts of a
credential are weak on their own: a bare 40-character key or an endpoint
address looks like much harmless text. An interval join inside each document
links them: a weak part is reported only when its complements lie within
``SCOPE`` characters. The join needs no shuffle, because a scope never leaves
its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.spans import any_near, in_chunks, with_spans

SCOPE = 300
MIN_SECRET = 12

#: Column: (pattern, group whose text is the part).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""",
        1,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}+", 0),
    "hex": (r"[0-9a-f]{16,}+", 0),
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0),
    "endpoint": (r"""(?:https?|s3|jdbc:[a-z]{1,20}|postgres|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]++""", 0),
}
STRONG = ("assign", "access", "hex")


def _near(span: Column, others: str) -> Column:
    """Whether any of the other spans lies within the scope."""
    start, end = span["start"] - SCOPE, span["end"] + SCOPE
    return any_near(f"{others}_chunks", start, end, lambda o: (o["start"] < end) & (start < o["end"]))


def _inside(span: Column, others: str) -> Column:
    inside = lambda o: (o["start"] <= span["start"]) & (span["end"] <= o["end"])
    return any_near(f"{others}_chunks", span["start"], span["end"], inside)


def _kind(name: str, rank: int) -> Column:
    return F.transform(
        name,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), s["end"].alias("end")
        ),
    )


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All secrets of every whole text: ``(id, spans)``, one row per input row.

    A span is ``(start, rank, kind, end)`` in code points, end exclusive, and
    spans are ordered by start, then rank. Kinds ``assign``, ``access`` and
    ``hex`` are always reported; ``key`` needs an access identifier in scope,
    ``endpoint`` both an access identifier and a secret. NULL and empty texts
    have no spans; repeated rows give repeated results.
    """
    rows = docs.select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text")
    )
    found = with_spans(rows, "_text", PATTERNS).drop("_text")
    found = found.withColumn("assign", F.filter("assign", lambda s: F.char_length(s["part"]) >= MIN_SECRET))
    found = found.withColumns({f"{name}_chunks": in_chunks(name) for name in STRONG})
    found = found.withColumn(
        "key", F.filter("key", lambda s: _near(s, "access") & ~_inside(s, "assign") & ~_inside(s, "hex"))
    )
    found = found.withColumn("key_chunks", in_chunks("key"))
    found = found.withColumn(
        "endpoint",
        F.filter("endpoint", lambda s: _near(s, "access") & (_near(s, "key") | _near(s, "assign") | _near(s, "hex"))),
    )
    spans = F.concat(*(_kind(name, rank) for rank, name in enumerate(PATTERNS)))
    return found.select(F.col("_id").alias(id_column), F.array_sort(spans).alias("spans"))
