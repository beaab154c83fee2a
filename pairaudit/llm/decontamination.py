"""Benchmark decontamination: documents that repeat passages of test items.

Benchmark texts become windows of ``WINDOW`` consecutive normalised words (an
item with fewer words is one window). Their hashes form a sorted set that
travels to the executors; each batch of documents looks up its own windows and
every hit is verified word by word. A set holds the windows of at most
``BLOCK_BYTES`` of benchmark text. A larger benchmark is taken in several
blocks, one pass over the documents for each, and the hits are merged, so the
memory of a task never grows with the benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.words import ALPHANUMERIC, byte_slices, split_words, text_column, translate
from pairaudit.session import checkpoint_root

WINDOW = 13
BLOCK_BYTES = 32 << 20
MULTIPLIER = 0x9E3779B97F4A7C15


class WindowSet(NamedTuple):
    """Distinct windows of one length: sorted hashes, their word codes and items."""

    multiplier: int
    hashes: np.ndarray
    words: np.ndarray
    items: list[list[str]]


def _window_hashes(code: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    """Polynomial hash of every run of ``length`` codes."""
    count = len(code) - length + 1
    total = np.zeros(max(count, 0), dtype=np.uint64)
    if count > 0:
        values = code.astype(np.uint64) + np.uint64(1)
        for i in range(length):
            total = total * np.uint64(multiplier) + values[i : i + count]
    return total


def window_sets(items: list[tuple[str, str]], window: int = WINDOW) -> tuple[pa.StringArray, dict[int, WindowSet]]:
    """The vocabulary and, by window length, the distinct windows of ``(item, text)``."""
    words = split_words(translate(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC))
    starts = words.starts(len(items))
    found: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for (item, _), start, end in zip(items, starts, starts[1:]):
        code = words.code[start:end].tolist()
        length = min(window, len(code))
        for i in range(len(code) - length + 1 if code else 0):
            found[length][tuple(code[i : i + length])].add(item)
    sets = {}
    for length, windows in found.items():
        matrix = np.array(list(windows), dtype=np.int64).reshape(len(windows), length)
        multiplier = MULTIPLIER
        while True:
            hashes = np.array([_window_hashes(row, length, multiplier)[0] for row in matrix], dtype=np.uint64)
            if len(np.unique(hashes)) == len(hashes):
                break
            multiplier += 2
        order = np.argsort(hashes)
        owners = [sorted(x) for x in windows.values()]
        sets[length] = WindowSet(multiplier, hashes[order], matrix[order], [owners[i] for i in order])
    return words.dictionary, sets


def _merged(before: list, found: set | None) -> list:
    return sorted(found.union(before)) if found else before


def _scan(vocabulary: pa.StringArray, sets: dict[int, WindowSet]) -> Callable:
    """Adds this block's hit words and items to rows of (text, _n, _hits, _items)."""

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(translate(text_column(batch, "_text"), ALPHANUMERIC))
        starts = words.starts(batch.num_rows)
        known = pc.fill_null(pc.index_in(words.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)
        code = known[words.code].astype(np.int64)
        change = np.zeros(len(code) + 1, dtype=np.int64)
        owners: dict[int, set[str]] = defaultdict(set)
        for length, windows in sets.items():
            hashes = _window_hashes(code, length, windows.multiplier)
            slot = np.minimum(np.searchsorted(windows.hashes, hashes), len(windows.hashes) - 1)
            at = np.flatnonzero(windows.hashes[slot] == hashes)
            at = at[words.row[at] == words.row[at + length - 1]]
            if len(at):
                at = at[(code[at[:, None] + np.arange(length)] == windows.words[slot[at]]).all(axis=1)]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            for row, window in set(zip(words.row[at].tolist(), slot[at].tolist())):
                owners[row].update(windows.items[window])
        hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        hits: dict[int, set[int]] = defaultdict(set)
        for row, place in zip(words.row[hit].tolist(), (hit - starts[words.row[hit]]).tolist()):
            hits[row].add(place)
        before_hits, before_items = batch.column("_hits").to_pylist(), batch.column("_items").to_pylist()
        rows = range(batch.num_rows)
        columns = {
            "_n": pa.array(np.diff(starts)),
            "_hits": pa.array([_merged(before_hits[i], hits.get(i)) for i in rows], pa.list_(pa.int32())),
            "_items": pa.array([_merged(before_items[i], owners.get(i)) for i in rows], pa.list_(pa.string())),
        }
        names = batch.schema.names
        return pa.RecordBatch.from_arrays([columns.get(n, batch.column(n)) for n in names], names=names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "_text"):
                yield scan_batch(part)

    return scan


def _blocks(benchmark: DataFrame, item_column: str, text_column_name: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded text; streamed, never collected whole."""
    block, size = [], 0
    items = benchmark.select(F.col(item_column).cast("string"), F.col(text_column_name).cast("string"))
    for item, text in items.where(F.col(text_column_name).isNotNull()).toLocalIterator():
        block.append(("" if item is None else item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _scanned(docs: DataFrame, benchmark: DataFrame, text: str, item_column: str, window: int) -> DataFrame:
    """The documents with ``_text, _n, _hits, _items`` behind their own columns."""
    frame = docs.withColumns(
        {
            "_text": F.col(text).cast("string"),
            "_n": F.lit(0).cast("long"),
            "_hits": F.array().cast("array<int>"),
            "_items": F.array().cast("array<string>"),
        }
    )
    schema = frame.schema
    blocks = 0
    for block in _blocks(benchmark, item_column, "text"):
        if blocks:
            checkpoint_root(docs.sparkSession)
            frame = frame.checkpoint()
        frame = frame.mapInArrow(_scan(*window_sets(block, window)), schema)
        blocks += 1
    return frame if blocks else frame.mapInArrow(_scan(*window_sets([], window)), schema)


def _is_contaminated(one_in: int) -> Column:
    hits = F.size("_hits")
    return (hits > 0) & (hits * one_in >= F.col("_n"))


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column_name: str = "text",
    item_column: str = "item_id",
    window: int = WINDOW,
    one_in: int = 20,
) -> DataFrame:
    """Per document: its words, the places of words inside benchmark windows, and the items.

    Words are runs of letters and digits after lower-casing A-Z; characters
    beyond ASCII count as letters. Returns ``(id, n_words, hit_words, items,
    contaminated)``, one row per input row; a document is contaminated when at
    least one word in ``one_in``, and one at least, is hit. NULL or empty
    texts have no words and no hits; NULL or empty items and an empty
    benchmark match nothing; repeated items count once.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_source"))
    found = _scanned(rows, benchmark, "_source", item_column, window)
    return found.select(
        F.col("_id").alias(id_column),
        F.col("_n").alias("n_words"),
        F.col("_hits").alias("hit_words"),
        F.col("_items").alias("items"),
        _is_contaminated(one_in).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """The documents that are not contaminated, with all their columns; no shuffle."""
    # The scan adds columns of its own, so the documents' columns go by number meanwhile.
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    text = numbered.columns[docs.columns.index("text")]
    clean = _scanned(numbered, benchmark, text, "item_id", WINDOW).where(~_is_contaminated(one_in))
    return clean.select(numbered.columns).toDF(*docs.columns)
