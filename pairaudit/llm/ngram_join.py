"""Near-duplicate groups: an exact Jaccard join on word n-grams, vertically partitioned.

Each document becomes its set of n-gram hashes. The order of all n-grams is
cut into fragments, and each fragment is handled on its own: it numbers the
n-grams that two or more different sets hold and counts them per set. Sums over
the fragments show which sets share enough with others to be linked at all;
usually few do. Their rarest shared n-grams (a prefix long enough that two
linked sets must meet in one) become the keys that propose pairs. For each
proposed pair the overlap is counted separately in every fragment and summed.

Large groups of near copies would propose all their pairs. Only connected
groups matter here, so each key first compares its members with one hub, the
member nearest to what the group has in common, and members that this connects
are not compared again. What remains open, every pair of a key across two groups
that can still be linked, is then compared in full. Two sets meet first in their
rarest common n-gram, so neither shares more than what it has from there on; most
pairs of a key are ruled out by that and their sizes. No link between different
sets is lost, and equal sets count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.words import LOWER, byte_slices, split_words, text_column, translate
from pairaudit.operators.components import connected_components
from pairaudit.session import checkpoint_root

NGRAM = 5
#: Similarity of a link, in hundredths.
PERCENT = 75
#: N-grams of a fragment, and the least number of fragments.
FRAGMENT = 4 << 20
FRAGMENTS = 16
#: Bytes of text turned into n-grams at a time; the arrays for them take about 15 times as much.
SLICE = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser, so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Sets(NamedTuple):
    """N-gram hashes of a batch, distinct and ascending within each row, and the rows' set ids."""

    row: np.ndarray
    gram: np.ndarray
    size: np.ndarray
    set_id: np.ndarray


def ngram_sets(batch: pa.RecordBatch, ngram: int) -> Sets:
    """The set of every text; one with fewer words than ``ngram`` has them all as one n-gram."""
    words = split_words(translate(text_column(batch, "_text"), LOWER))
    rows = batch.num_rows
    value = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[words.code]
    total = np.zeros(max(0, len(value) - ngram + 1), dtype=np.uint64)
    for i in range(ngram if len(total) else 0):
        total = total * _MIX + value[i : i + len(total)]
    inside = words.row[: len(total)] == words.row[ngram - 1 :][: len(total)]
    row, gram = words.row[: len(total)][inside], total[inside]
    starts = words.starts(rows)
    for short in np.flatnonzero((np.diff(starts) > 0) & (np.diff(starts) < ngram)):
        whole = np.uint64(0)
        for v in value[starts[short] : starts[short + 1]]:
            whole = np.array(whole * _MIX + v, dtype=np.uint64)[()]
        row, gram = np.append(row, short), np.append(gram, whole)
    gram = _mixed(gram)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    row, gram = row[new], gram[new]
    size = np.bincount(row, minlength=rows)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(gram + _MIX), dtype=np.uint64)])
    edges = np.concatenate([[0], np.cumsum(size)])
    return Sets(row, gram, size, (sums[edges[1:]] - sums[edges[:-1]]).view(np.int64))


def _set_table(ngram: int):
    """Arrow function: id, set size and set id of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE):
                sets = ngram_sets(part, ngram)
                arrays = [part.column(0), pa.array(sets.size.astype(np.int64)), pa.array(sets.set_id)]
                yield pa.RecordBatch.from_arrays(arrays, names=["_id", "size", "set_id"])

    return measure


def _fragment_rows(ngram: int, fragments: int):
    """Arrow function: the batch's n-grams by fragment, one packed row for each fragment.

    Sets that this task has sent before are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE):
                sets = ngram_sets(part, ngram)
                fresh = np.zeros(part.num_rows, dtype=bool)
                for i, key in enumerate(sets.set_id.tolist()):
                    if key not in sent:
                        sent.add(key)
                        fresh[i] = True
                kept = fresh[sets.row]
                row, gram = sets.row[kept], sets.gram[kept]
                fragment = ((gram >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(fragment, kind="stable")
                bounds = np.searchsorted(fragment[order], np.arange(fragments + 1))
                packed = []
                for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    if end > start:
                        at = order[start:end]
                        owners, counts = np.unique(row[at], return_counts=True)
                        data = (sets.set_id[owners], sets.size[owners].astype(np.int32), counts.astype(np.int32), gram[at])
                        packed.append((number, *(x.tobytes() for x in data)))
                columns = list(zip(*packed)) or [[]] * 5
                names = ["fragment", "owners", "sizes", "counts", "grams"]
                kinds = [pa.int32(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return cut


SHARED = "set_id long, size int, fragment int, places array<int>, holders array<int>"


def _shared_grams(table: pa.Table) -> pa.Table:
    """One fragment: for every set, its n-grams that other sets hold too.

    ``places`` numbers them within the fragment; ``holders`` has the number of
    sets that hold each.
    """

    def joined(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table.column(name)])

    counts = joined("counts", np.int32)
    owner = np.repeat(joined("owners", np.int64), counts)
    size = np.repeat(joined("sizes", np.int32), counts)
    gram = joined("grams", np.uint64)
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    same = gram[1:] == gram[:-1]
    several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    gram, order = gram[several], order[several]
    owner, size = owner[order], size[order]
    order = np.lexsort((owner, gram))
    gram, owner, size = gram[order], owner[order], size[order]
    new = np.ones(len(gram), dtype=bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    gram, owner, size = gram[new], owner[new], size[new]
    first = np.ones(len(gram), dtype=bool)
    first[1:] = gram[1:] != gram[:-1]
    place = np.cumsum(first) - 1
    holders = np.bincount(place)[place] if len(place) else place
    kept = holders > 1
    owner, size, place, holders = owner[kept], size[kept], place[kept], holders[kept]
    order = np.argsort(owner, kind="stable")
    owner, size, place, holders = owner[order], size[order], place[order], holders[order]
    start = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.empty(0, np.int64)
    offsets = pa.array(np.append(start, len(owner)).astype(np.int32))
    return pa.table(
        {
            "set_id": owner[start],
            "size": size[start],
            "fragment": pa.array(np.full(len(start), table.column("fragment")[0].as_py()), pa.int32()),
            "places": pa.ListArray.from_arrays(offsets, pa.array(place.astype(np.int32))),
            "holders": pa.ListArray.from_arrays(offsets, pa.array(holders.astype(np.int32))),
        }
    )


def _enough(overlap: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """overlap / union >= percent / 100, in whole numbers."""
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def _linkable_sets(rows: DataFrame, ngram: int, fragments: int, percent: int) -> DataFrame:
    """Sets that share enough n-grams with others: ``(set_id, size, shared, central, parts)``.

    ``central`` is the average number of sets that hold one of its n-grams.
    """
    packed = rows.mapInArrow(
        _fragment_rows(ngram, fragments), "fragment int, owners binary, sizes binary, counts binary, grams binary"
    )
    parts = packed.groupBy("fragment").applyInArrow(_shared_grams, SHARED)
    return (
        parts.groupBy("set_id")
        .agg(
            F.first("size").cast("long").alias("size"),
            F.sum(F.size("places")).alias("shared"),
            F.sum(F.aggregate("holders", F.lit(0).cast("long"), lambda total, n: total + n)).alias("central"),
            F.collect_list(F.struct("fragment", "places", "holders")).alias("parts"),
        )
        .withColumn("central", F.col("central") / F.col("size"))
        .where(100 * F.col("shared") >= percent * F.col("size"))
    )


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix of every set: its rarest shared n-grams, as rows ``(holders, fragment, place, set_id, ...)``.

    Of the whole prefix, the n-grams that no other set holds come first in the
    order and can be left out. ``remaining`` counts the set's shared n-grams from
    this one on.
    """
    grams = F.expr(
        "array_sort(flatten(transform(parts, p -> transform(p.places, (place, i) -> "
        "struct(p.holders[i] as holders, p.fragment as fragment, place as place)))))"
    )
    needed = F.ceil(F.col("size") * percent / 100)
    length = (F.col("shared") - needed + 1).cast("int")
    prefix = F.posexplode(F.slice(grams, F.lit(1), length)).alias("position", "g")
    return sets.select("set_id", "size", "shared", "central", prefix).select(
        "g.*", "set_id", "size", "shared", "central", (F.col("shared") - F.col("position")).alias("remaining")
    )


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b, size_a, size_b)`` that are similar enough.

    Overlaps are counted in every fragment separately and summed per pair.
    """
    left = segments.select(F.col("set_id").alias("a"), "fragment", F.col("places").alias("places_a"))
    right = segments.select(F.col("set_id").alias("b"), "fragment", F.col("places").alias("places_b"))
    partial = (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", "size_a", "size_b", F.size(F.array_intersect("places_a", "places_b")).alias("part"))
    )
    overlap = partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("part").alias("overlap"))
    return overlap.where(_enough(F.col("overlap"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def _possible(percent: int) -> Column:
    """Whether two sets can be similar enough, judging by sizes and shared n-grams alone."""
    return _enough(F.least("shared_a", "shared_b"), F.col("size_a"), F.col("size_b"), percent)


def _side(keys: DataFrame, side: str) -> DataFrame:
    return keys.select(
        "fragment",
        "place",
        F.col("set_id").alias(side),
        F.col("size").alias(f"size_{side}"),
        F.col("remaining").alias(f"shared_{side}"),
        F.col("group").alias(f"group_{side}"),
    )


def _hub_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """Every member of a key with the key's hub: the member whose n-grams most other sets hold."""
    member = F.struct(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("shared_b"))
    hubs = keys.groupBy("fragment", "place").agg(F.max_by(member, F.struct("central", "set_id")).alias("hub"))
    left = keys.select(
        "fragment", "place", F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("shared").alias("shared_a")
    )
    pairs = left.join(hubs.select("fragment", "place", "hub.*"), ["fragment", "place"])
    return _distinct_pairs(pairs.where("a != b"), percent)


def _distinct_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    swap = F.col("a") > F.col("b")
    return (
        pairs.where(_possible(percent))
        .select(
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
            F.when(swap, F.col("size_b")).otherwise(F.col("size_a")).alias("size_a"),
            F.when(swap, F.col("size_a")).otherwise(F.col("size_b")).alias("size_b"),
        )
        .distinct()
    )


def _without_repeated_keys(keys: DataFrame) -> DataFrame:
    """The rarest key of those that exactly the same sets hold; keys of a single set are left out.

    Near copies share long passages, whose n-grams would all propose the same pairs.
    The first in the order of n-grams stays, so two sets still meet in their first common one.
    """
    members = keys.groupBy("holders", "fragment", "place").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members")
    )
    first = members.where("n > 1").groupBy("n", "members").agg(
        F.min(F.struct("holders", "fragment", "place")).alias("key")
    )
    return keys.join(first.select("key.fragment", "key.place"), ["fragment", "place"])


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of linked sets, ``(node, component)``, by set id; sets without a link are left out."""
    segments = sets.select("set_id", F.explode("parts").alias("p")).select("set_id", "p.fragment", "p.places")
    keys = _without_repeated_keys(_keys(sets, percent).checkpoint()).checkpoint()
    hub_links = _linked(_hub_pairs(keys, percent), segments, percent).checkpoint()
    groups = connected_components(hub_links, "a", "b")
    grouped = keys.join(groups, F.col("set_id") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "set_id")
    )
    still_open = (
        grouped.groupBy("fragment", "place").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    )
    grouped = grouped.join(still_open, ["fragment", "place"]).select(*keys.columns, "group").checkpoint()
    both = _side(grouped, "a").join(_side(grouped, "b"), ["fragment", "place"])
    pairs = _distinct_pairs(both.where("group_a < group_b"), percent)
    links = _linked(pairs, segments, percent).unionByName(hub_links)
    return connected_components(links, "a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column_name: str = "text",
    ngram: int = NGRAM,
    percent: int = PERCENT,
) -> DataFrame:
    """Per document: ``(id, n_shingles, component_id)``.

    A text's set holds its distinct n-grams of words (white space between
    words, A-Z lower-cased). Two documents are linked when their sets have a
    Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is
    the smallest id reachable through links, the document's own included. One
    row per input row. NULL, empty and blank texts have an empty set and are
    linked with nothing. Sets are compared by 64-bit hashes of their n-grams.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    measured = rows.mapInArrow(_set_table(ngram), f"_id {id_type}, size long, set_id long").checkpoint()
    total = measured.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    fragments = max(FRAGMENTS, -(-total // FRAGMENT))
    sets = _linkable_sets(rows, ngram, fragments, percent).checkpoint()
    groups = linked_sets(sets, percent)
    first = measured.where("size > 0").groupBy("set_id").agg(F.min("_id").alias("first"))
    placed = first.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first", F.coalesce("component", "set_id").alias("group")
    )
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    by_set = placed.join(smallest, "group").select("set_id", "component_id")
    joined = measured.join(by_set, "set_id", "left")
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("_id"))
    return joined.select(F.col("_id").alias(id_column), F.col("size").alias("n_shingles"), own.alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all columns."""
    groups = near_duplicate_groups(docs)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
