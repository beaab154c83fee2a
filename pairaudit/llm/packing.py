"""Packing tokenised documents into training sequences of near-equal length.

A document longer than a window gives full windows first; its rest and all
shorter documents, which stay whole, are dealt to windows by Karmarkar-Karp
differencing. Partial
partitions are merged in order of their imbalance, the heavy windows of one
with the light windows of the other, until one partition is left. When its
heaviest window exceeds the capacity, the number of windows rises and the
differencing starts again; half a percent of windows more than needed is
accepted.

Documents are packed in groups of about ``GROUP_TOKENS`` tokens inside each
input partition. No shuffle is needed, memory is bounded by one group, and a
lost task is repeated on its own.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.tokens import Encoded, WordTokenizer, read_definition, word_tokenizer
from pairaudit.llm.words import byte_slices, split_words, text_column

WINDOW = 4096
GROUP_TOKENS = 4 << 20
SLICE = 8 << 20


def _merged(heavy: list, light: list, windows: int) -> list:
    """Two partial partitions as one; bins are ``(load, serial, items)``, sorted by load."""
    free = windows - len(heavy)
    if len(light) <= free:
        if len(light) == 1:
            insort(heavy, light[0])
            return heavy
        return sorted(heavy + light)
    shared = len(light) - free
    joined = [(a[0] + b[0], a[1], (a[2], b[2])) for a, b in zip(heavy, reversed(light[:shared]))]
    return sorted(joined + heavy[shared:] + light[shared:])


def _difference(sizes: list[int], windows: int) -> list:
    """Karmarkar-Karp differencing of the items into ``windows`` bins."""
    heap = [(-size, i, [(size, i, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = count(len(sizes))
    while len(heap) > 1:
        _, _, heavy = heapq.heappop(heap)
        _, _, light = heapq.heappop(heap)
        bins = _merged(heavy, light, windows)
        lightest = bins[0][0] if len(bins) == windows else 0
        heapq.heappush(heap, (lightest - bins[-1][0], next(serial), bins))
    return heap[0][2] if heap else []


def balanced_windows(sizes: list[int], capacity: int = WINDOW) -> list[list[int]]:
    """Item numbers per window, no window heavier than ``capacity``.

    Every size must be between 1 and ``capacity``.
    """
    total = sum(sizes)
    windows = enough = -(-total // capacity)
    bins, step = _difference(sizes, windows), 1
    while bins and bins[-1][0] > capacity:
        # Make room for the heaviest window's distance from the average, and ever more after that.
        room = max(capacity - (bins[-1][0] - total / windows), capacity / 2)
        enough = windows + 1
        windows = max(windows + step, int(total / room) + 1)
        bins, step = _difference(sizes, windows), step * 2
    while windows - enough > windows // 200:
        middle = (enough + windows) // 2
        fewer = _difference(sizes, middle)
        if fewer[-1][0] <= capacity:
            windows, bins = middle, fewer
        else:
            enough = middle + 1
    return [sorted(_items(tree)) for _, _, tree in bins]


def _items(tree) -> Iterator[int]:
    stack = [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        else:
            yield node


class Document(NamedTuple):
    key: object
    ids: np.ndarray


def _tokenised(batch: pa.RecordBatch, tokenizer: WordTokenizer, end_id: int) -> Iterator[Document]:
    """The ids of every text of the batch, each with the end id behind it."""
    text = text_column(batch, "_text")
    words = split_words(text)
    encoded: Encoded = tokenizer.encode(words.dictionary.to_pylist())
    length = encoded.length[words.code]
    total = np.concatenate([[0], np.cumsum(length)])
    place = np.repeat(encoded.start[words.code] - total[:-1], length) + np.arange(total[-1])
    edges = total[words.starts(len(text))]
    ids = np.insert(encoded.ids[place], edges[1:], end_id).astype("<u4")
    edges = edges + np.arange(len(edges))
    for key, start, end in zip(batch.column("_id").to_pylist(), edges, edges[1:]):
        yield Document(key, ids[start:end])


def _packed(group: list[Document], first_sequence: int, capacity: int) -> tuple[list[tuple], int]:
    """Pieces ``(document, start, length, sequence, offset)`` and the next free sequence."""
    pieces, rests, sequence = [], [], first_sequence
    for number, document in enumerate(group):
        full = len(document.ids) // capacity
        for i in range(full):
            pieces.append((number, i * capacity, capacity, sequence, 0))
            sequence += 1
        if rest := len(document.ids) - full * capacity:
            rests.append((number, full * capacity, rest))
    for window in balanced_windows([r[2] for r in rests], capacity):
        offset = 0
        for item in window:
            number, start, length = rests[item]
            pieces.append((number, start, length, sequence, offset))
            offset += length
        sequence += 1
    return pieces, sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = WINDOW,
    id_column: str = "doc_id",
    text_column_name: str = "text",
) -> DataFrame:
    """All documents as pieces of training sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``(id, start, length, ids, doc_tokens,
    sequence_id, offset)``, ``ids`` being little-endian unsigned 32-bit token
    ids. Every token lies in exactly one piece, and a sequence's pieces follow
    each other without gaps. A NULL or empty text is its end id alone.
    Repeated rows are packed as often as they occur; an empty table gives no
    pieces. ``tokenizer_file`` must define a tokenizer that drops white space.
    """
    definition = read_definition(tokenizer_file)

    def pieces_of(group: list[Document], sequence: int, schema: pa.Schema) -> tuple[pa.RecordBatch, int]:
        pieces, after = _packed(group, sequence, capacity)
        columns = [
            [group[n].key for n, *_ in pieces],
            [start for _, start, *_ in pieces],
            [length for _, _, length, *_ in pieces],
            [group[n].ids[start : start + length].tobytes() for n, start, length, *_ in pieces],
            [len(group[n].ids) for n, *_ in pieces],
            [s for *_, s, _ in pieces],
            [offset for *_, offset in pieces],
        ]
        arrays = [pa.array(c, f.type) for c, f in zip(columns, schema)]
        return pa.RecordBatch.from_arrays(arrays, schema=schema), after

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        sequence = TaskContext.get().partitionId() << 40
        group, size, schema = [], 0, None
        for batch in batches:
            schema = schema or pa.schema(
                [("_id", batch.schema.field("_id").type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
                + [(n, pa.int64()) for n in ("doc_tokens", "sequence_id", "offset")]
            )
            for part in byte_slices(batch, "_text", SLICE):
                for document in _tokenised(part, tokenizer, end_id):
                    group.append(document)
                    size += len(document.ids)
                    if size >= GROUP_TOKENS:
                        packed, sequence = pieces_of(group, sequence, schema)
                        yield packed
                        group, size = [], 0
        if group:
            yield pieces_of(group, sequence, schema)[0]

    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    columns = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, f"_id {id_type}, {columns}").withColumnRenamed("_id", id_column)
