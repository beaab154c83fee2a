"""A Merkle manifest: one root digest for a dataset, and a short proof for every row.

Within each group (a language, say) the rows' digests are leaves in the order of
their ids. Every eight consecutive nodes give a parent until one is left, the
group's subroot; the subroots give the dataset's root in the same way. A row's
proof lists the siblings that have to be hashed with it on the way to the root,
so a reader can check one row without the others.

The tree is a rollup over the base-eight digits of a leaf's rank. Leaves are cut
into blocks of 4,096, which are shuffled once; then the last digit is grouped
away, and the next, each parent nesting its children as structs. Exploding the
nested structs again, from the top down, hands every leaf its siblings, so the
proofs need no join of leaves. The roots of the blocks are the leaves of the next
tier, 4,096 times smaller. No task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.session import checkpoint_root

FANOUT = 8
BLOCK_LEVELS = 4
PROOF_TYPE = "array<struct<left:string,right:string>>"
#: Most levels that a tree of 2^63 leaves can have.
MOST_LEVELS = 21


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 over the values: byte count, colon and text each, or a hyphen for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each node's ``rank`` in its ``group`` and the ``height`` of the group's tree.

    Rows are sorted into ranges, not group by group, so a group may hold most of
    them. Ranks follow from the rows' places in their range and from the number
    of the group's rows in the ranges before.
    """
    keys = ["group", *order]
    placed = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_range", F.expr("shiftright(_at, 33)")).checkpoint()
    ranges = placed.groupBy("group", "_range").agg(F.expr("count(1) AS n"), F.expr("min(_at) AS first"))
    # At most one row per range and group.
    sums = ranges.selectExpr(
        "group AS _g", "_range AS _r", "first",
        "coalesce(sum(n) OVER (PARTITION BY group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS before",
        "sum(n) OVER (PARTITION BY group) AS total",
    )
    height = "CASE " + " ".join(f"WHEN total <= {FANOUT**h}L THEN {h}" for h in range(MOST_LEVELS)) + f" ELSE {MOST_LEVELS} END"
    joined = placed.join(sums, F.expr("_range = _r AND group <=> _g"))
    return joined.selectExpr("group", f"{height} AS height", "before + _at - first AS rank", "hash", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Groups up to ``BLOCK_LEVELS`` rank digits away: one row per block, its nodes nested in ``item``."""
    level = nodes.selectExpr("group", "height", f"rank div {FANOUT**BLOCK_LEVELS}L AS block", "rank", "hash", "item")
    # All levels group by the block too, so only this exchange moves rows.
    level = level.repartition("group", "height", "block")
    for height in range(1, BLOCK_LEVELS + 1):
        children = level.groupBy("group", "height", "block", F.expr(f"rank div {FANOUT}L AS parent")).agg(
            F.expr("sort_array(collect_list(struct(rank, hash, item))) AS item")
        )
        joined = "sha2(array_join(transform(item, c -> c.hash), ''), 256)"
        level = children.selectExpr(
            "group", "height", "block", "parent AS rank",
            # A tree that has reached its root stays as it is.
            f"CASE WHEN height >= {height} THEN {joined} ELSE item[0].hash END AS hash",
            "item",
        )
    return level.select("group", "height", "rank", "hash", "item")


def _proofs(nodes: DataFrame, levels: int) -> DataFrame:
    """``group``, ``hash``, ``item``, the group's ``top`` and every node's ``proof``, lowest level first."""
    blocks = _blocks(nodes).checkpoint()
    if levels > BLOCK_LEVELS:
        above = _proofs(
            blocks.selectExpr("group", f"greatest(height - {BLOCK_LEVELS}, 0) AS height", "rank", "hash", "rank AS item"),
            levels - BLOCK_LEVELS,
        ).selectExpr("group AS _g", "item AS _r", "top", "proof")
        rows = blocks.join(above, F.expr("rank = _r AND group <=> _g"))
    else:
        rows = blocks.selectExpr("*", "hash AS top", f"CAST(array() AS {PROOF_TYPE}) AS proof")
    for height in range(BLOCK_LEVELS, 0, -1):
        nested = rows.selectExpr(
            "group", "height", "top", "proof", "transform(item, c -> c.hash) AS hashes", "posexplode(item) AS (at, child)"
        )
        step = (
            "named_struct('left', array_join(slice(hashes, 1, at), ''),"
            " 'right', array_join(slice(hashes, at + 2, size(hashes)), ''))"
        )
        rows = nested.selectExpr(
            "group", "height", "top", f"CASE WHEN height >= {height} THEN concat(array({step}), proof) ELSE proof END AS proof",
            "child.hash AS hash", "child.item AS item",
        )
    return rows


def _tree(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    ranked = _ranked(nodes, order)
    return _proofs(ranked, ranked.agg(F.max("height")).first()[0] or 0)


def merkle_manifest(rows: DataFrame, id_column: str = "doc_id", group_column: str = "lang", leaf_column: str = "leaf") -> DataFrame:
    """All columns of ``rows``, with their group's ``subroot``, the ``root`` and a ``proof``.

    ``leaf_column`` holds each row's digest (see :func:`row_digest`). Rows without
    a group form one of their own, the first; a NULL id sorts first, and equal ids
    follow the order of their digests. A single leaf is its own subroot. An empty
    table gives an empty manifest. Text columns are best left out of ``rows``: they
    would be shuffled with the digests.
    """
    checkpoint_root(rows.sparkSession)
    packed = rows.select(
        F.col(group_column).alias("group"),
        F.col(id_column).alias("_id"),
        F.col(leaf_column).alias("hash"),
        F.struct(*[F.col(c) for c in rows.columns]).alias("item"),
    )
    leaves = _tree(packed, ["_id", "hash"]).checkpoint()
    subroots = leaves.groupBy("group").agg(F.first("top").alias("hash"))
    tops = _tree(subroots.selectExpr("CAST(NULL AS STRING) AS group", "group AS _name", "hash", "group AS item"), ["_name"])
    tops = tops.selectExpr("item AS _name", "top AS root", "proof AS upper")
    return leaves.join(tops, F.expr("group <=> _name")).selectExpr("item.*", "top AS subroot", "root", "concat(proof, upper) AS proof")


def folded_root(leaf: str | Column, proof: str = "proof") -> Column:
    """The root that a leaf's digest gives with the siblings of a proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 over all siblings of a proof, lowest level first."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
