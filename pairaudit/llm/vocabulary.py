"""Corpus totals of words, for blocks of text that each have a dictionary of their own.

Words are dealt to shards by their hash. Every block sends its words and their
counts to the shards, packed together in the order of its dictionary. A shard
adds up the counts of equal words and keeps each distinct word once, with the
words of every block as numbers into that list. So the answers to a block need
neither the words nor their places: it knows from the hashes which ones they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairaudit.llm.expected_words import packed, unpacked

PIECES = "shard long, block long, size int, letters long, words binary, train binary"
SHARDS = "shard long, distinct int, letters long, words binary, totals binary, blocks array<long>, sizes array<int>, codes binary"
#: Words of a shard passed on at a time.
PART = 1 << 13


def packed_long(rows: np.ndarray) -> bytes:
    """A table of 64-bit numbers, compressed byte by byte of equal place."""
    planes = np.ascontiguousarray(rows.astype("<i8")).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True)


def unpacked_long(data: pa.BinaryScalar, rows: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), rows * size * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").reshape(rows, size)


def _joined(words: pa.StringArray) -> bytes:
    """The words with a space between them; they have none inside."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer().to_pybytes()


def _split(data: pa.BinaryScalar, letters: pa.Scalar) -> pa.StringArray:
    text = pa.decompress(data.as_buffer(), letters.as_py(), "zstd", asbytes=True)
    return pc.split_pattern(pa.array([text], pa.binary()).cast(pa.string()), " ").flatten()


def by_shard(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a block's words, shard after shard, and where each shard begins; ``shards`` is a power of two."""
    shard = hashes & np.uint32(shards - 1)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def word_pieces(block: int, words: pa.StringArray, train: np.ndarray, hashes: np.ndarray, shards: int) -> pa.RecordBatch:
    """A block's words and training counts, one row for each shard."""
    order, edges = by_shard(hashes, shards)
    words, train, rows = words.take(pa.array(order)), train[:, order], []
    for shard in np.flatnonzero(np.diff(edges)):
        a, b = edges[shard], edges[shard + 1]
        text = _joined(words[a:b])
        rows.append((shard, block, b - a, len(text), pa.compress(text, "zstd", asbytes=True), packed(train[:, a:b])))
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [()] * len(types)
    names = ["shard", "block", "size", "letters", "words", "train"]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


def add_up(kinds: int) -> Callable[[pa.Table], pa.Table]:
    """Grouped Arrow function: one shard's distinct words with their totals of each of ``kinds`` counts."""

    def total(pieces: pa.Table) -> pa.Table:
        sizes = pieces.column("size").to_pylist()
        words = pa.concat_arrays([_split(*x) for x in zip(pieces.column("words"), pieces.column("letters"))]).dictionary_encode()
        code = words.indices.to_numpy()
        totals = np.zeros((kinds, len(words.dictionary)), np.int64)
        start = 0
        for data, size in zip(pieces.column("train"), sizes):
            # A block has each word once.
            totals[:, code[start : start + size]] += unpacked(data, kinds, size)
            start += size
        text = _joined(words.dictionary)
        return pa.table(
            {
                "shard": pieces.column("shard")[:1],
                "distinct": pa.array([totals.shape[1]], pa.int32()),
                "letters": pa.array([len(text)]),
                "words": pa.array([pa.compress(text, "zstd", asbytes=True)]),
                "totals": pa.array([packed_long(totals)]),
                "blocks": pa.array([pieces.column("block").to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([sizes], pa.list_(pa.int32())),
                "codes": pa.array([packed(code[None])]),
            }
        )

    return total


def _words_and_totals(shard: dict, kinds: int) -> tuple[pa.StringArray, np.ndarray]:
    return _split(shard["words"], shard["letters"]), unpacked_long(shard["totals"], kinds, shard["distinct"].as_py())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def distinct_words(names: list[str]):
    """Arrow function: the distinct words of stored shards, with their totals under the given names."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            words, totals = _words_and_totals(shard, len(names))
            for start in range(0, len(words), PART):
                part = slice(start, start + PART)
                yield pa.RecordBatch.from_arrays([words[part], *map(pa.array, totals[:, part])], names=["word", *names])

    return distinct


def trained_words(kinds: int):
    """Reads stored shards: the distinct words that have any count, in random order, as online learning needs them."""

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            words, totals = _words_and_totals(shard, kinds)
            used = np.flatnonzero(totals.any(axis=0))
            words = words.take(pa.array(np.random.default_rng(len(used)).permutation(used)))
            for start in range(0, len(words), PART):
                yield pa.RecordBatch.from_arrays([words[start : start + PART]], names=["word"])

    return trained


def answers(kinds: int, describe: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]):
    """Arrow function: for each block of a stored shard, its words' totals and one more number, which ``describe`` gives."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            words, totals = _words_and_totals(shard, kinds)
            parts = (pa.RecordBatch.from_arrays([words[i : i + PART]], names=["word"]) for i in range(0, len(words), PART))
            facts = np.concatenate([totals, np.concatenate(list(describe(parts)))[None]])
            sizes = shard["sizes"].as_py()
            code, start = unpacked(shard["codes"], 1, sum(sizes))[0], 0
            for block, size in zip(shard["blocks"].as_py(), sizes):
                known = packed_long(facts[:, code[start : start + size]])
                start += size
                columns = [pa.array([block]), pa.array([shard["shard"].as_py()]), pa.array([size], pa.int32()), pa.array([known])]
                yield pa.RecordBatch.from_arrays(columns, names=["of", "words", "size", "expected"])

    return answer
