"""Splitting Arrow text columns into words, a whole batch at a time.

All functions take an Arrow string array and work on its byte buffer, so a
batch of documents is split and numbered without one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z to a-z, everything else as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Lower-cased; every ASCII byte that is neither letter nor digit becomes a space.
ALPHANUMERIC = np.where(
    (LOWER < 0x30) | ((LOWER > 0x39) & (LOWER < 0x61)) | ((LOWER > 0x7A) & (LOWER < 0x80)), 32, LOWER
).astype(np.uint8)


class Words(NamedTuple):
    """The words of a batch: row and dictionary code of each, in text order."""

    row: np.ndarray
    code: np.ndarray
    dictionary: pa.StringArray

    def starts(self, rows: int) -> np.ndarray:
        """Offset of each row's first word, with the total at the end."""
        return np.concatenate([[0], np.cumsum(np.bincount(self.row, minlength=rows))])


def text_column(batch: pa.RecordBatch, name: str) -> pa.StringArray:
    """The named column as text; NULL becomes the empty text."""
    return pc.fill_null(batch.column(name).cast(pa.string()), "")


def byte_slices(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows of about ``limit`` bytes of text each.

    Rows stay whole: a row larger than ``limit`` is a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    edges = [0, *cuts.tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def translate(text: pa.StringArray, table: np.ndarray) -> pa.StringArray:
    """Every byte of the texts replaced through a 256-entry table of ASCII changes."""
    validity, offsets, data = text.buffers()
    if data is None or data.size == 0:
        return text
    mapped = table[np.frombuffer(data, dtype=np.uint8)]
    return pa.Array.from_buffers(text.type, len(text), [validity, offsets, pa.py_buffer(mapped)], offset=text.offset)


def split_words(text: pa.StringArray) -> Words:
    """Words between runs of space, tab, line feed, vertical tab, form feed and return."""
    lists = pc.ascii_split_whitespace(text)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    encoded = lists.flatten().dictionary_encode()
    code = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(text)), counts)
    empty = encoded.dictionary.index("").as_py()
    if empty >= 0:
        kept = code != empty
        code, row = code[kept], row[kept]
    return Words(row, code, encoded.dictionary)
