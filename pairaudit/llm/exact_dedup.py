"""Exact de-duplication of texts that differ at most in the case of A-Z.

A text's digest is SHA-256 over its normalised form. A few digests may belong
to a large share of all rows. A frequent-items sketch (the Misra-Gries family:
bounded counters, no frequent item missed) finds those candidates, an exact
count verifies them, and the verified winners, at most ``HEAVY`` rows, are
broadcast, so rows of hot groups are decided where they are read. All other
groups are small and are decided by one ordinary shuffle of digests. The texts
themselves are never shuffled. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairaudit.session import checkpoint_root

HEAVY = 256
TRACKED = 4096
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is; NULL becomes empty text."""
    filled = F.coalesce(text.cast("string"), F.lit(""))
    is_ascii = F.octet_length(filled) == F.char_length(filled)
    return F.when(is_ascii, F.lower(filled)).otherwise(F.translate(filled, UPPER, UPPER.lower()))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row, the copy that stays: the largest id among equal texts.

    Returns ``(id, keep_id, group_size, kept, text_sha256)``, one row per input
    row. NULL and empty texts are equal. Rows that repeat an id belong to one
    document and share its verdict; a group whose ids are all NULL is kept. An
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select(
        F.col(id_column).alias("_id"), F.sha2(lower_ascii(F.col(text_column)), 256).alias("_digest")
    ).checkpoint()
    frequent = digests.select(F.explode(F.expr(f"approx_top_k(_digest, {HEAVY}, {TRACKED})")).alias("_top")).select(
        F.col("_top.item").alias("_digest")
    )
    group = (F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = digests.join(F.broadcast(frequent), "_digest", "left_semi").groupBy("_digest").agg(*group).checkpoint()
    heavy = digests.join(F.broadcast(winners), "_digest")
    same = Window.partitionBy("_digest")
    rest = digests.join(F.broadcast(winners), "_digest", "left_anti").select(
        "_digest", "_id", F.max("_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return heavy.unionByName(rest).select(
        F.col("_id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    groups = duplicate_groups(docs, id_column, text_column)
    dropped = groups.where(~F.col("kept")).select(F.col(id_column).alias("_dropped"))
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")
