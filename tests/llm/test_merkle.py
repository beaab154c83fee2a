"""The Merkle manifest against a plain Python tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pairaudit.llm.merkle import folded_root, merkle_manifest, row_digest

SCHEMA = "doc_id long, lang string, text string, proof string, height int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and per leaf the siblings to its left and right on every level."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for i, (_, below) in enumerate(run):
                step = "".join(h for h, _ in run[:i]), "".join(h for h, _ in run[i + 1 :])
                for leaf in below:
                    proofs[leaf].append(step)
            parents.append((sha("".join(h for h, _ in run)), [x for _, below in run for x in below]))
        nodes = parents
    return nodes[0][0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, lang, text, *_ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, digest(doc_id, lang, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted(
        (leaf, trees[name][0], root, tuple(proof + above[place]))
        for place, name in enumerate(names)
        for (*_, leaf), proof in zip(sorted(groups[name]), trees[name][1])
    )


def rows(sizes: dict) -> list[tuple]:
    made = [(i, lang, f"text {i}", "x", 1) for lang, n in sizes.items() for i in range(n)]
    return made


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 8}, {"en": 9, None: 1, "": 65, "é": 3}, {"en": 4097, "de": 30}, {f"l{i}": 2 for i in range(11)}],
    ids=["one leaf", "full run", "small groups", "two tiers", "many groups"],
)
def test_manifest_is_the_plain_tree(spark, sizes):
    made = rows(sizes)
    made[0] = (None, *made[0][1:2], None, None, None)
    docs = spark.createDataFrame(made, SCHEMA).repartition(5)
    leaves = docs.select("doc_id", "lang", F.col("height"), row_digest(["doc_id", "lang", "text"]).alias("leaf"))
    got = merkle_manifest(leaves).withColumn("folded", folded_root("leaf")).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == expected(made)


def test_changed_and_repeated_rows(spark):
    made = rows({"en": 20}) + [(3, "en", "text 3", "x", 1)] * 9
    docs = spark.createDataFrame(made, SCHEMA)
    leaves = docs.select("doc_id", "lang", row_digest(["doc_id", "lang", "text"]).alias("leaf"))
    manifest = merkle_manifest(leaves)
    assert manifest.count() == 29
    changed = F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    failed = manifest.where(folded_root(changed) != F.col("root")).select("doc_id").collect()
    assert [r.doc_id for r in failed] == [7]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle_manifest(none).collect() == []
