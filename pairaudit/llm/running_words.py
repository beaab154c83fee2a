"""Bit predictions over running text, by logistic mixing of contexts.

A word's hash puts it into one of 256 groups. At every place of a text the
group of the next word is predicted bit by bit. For each bit, several contexts of
preceding words are hashed into tables that say how often the bit was 0 and 1. A
logistic mixer combines them with weights for each of the eight bits, and a
refinement table corrects the result by what happened before at that
confidence. Tables, mixer and refinement learn from every place of all training
texts, the mixer online in reading order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.expected_words import Block, packed, running_text, unpacked

BITS = 8
GROUPS = 1 << BITS
#: Words before the place that each context has: none, the last, the last but one, both.
WORDS_BACK = ((), (1,), (2,), (1, 2))
ORDERS = len(WORDS_BACK)
#: Table lines per context, each with the 15 predictions of four bits.
LINE_BITS = 15
SLOTS = 16 << LINE_BITS
CHUNK = 1 << 14
#: Weight that a context's prediction starts with, and how fast it learns.
WEIGHT, RATE = 0.35, 0.05
#: Added to the counts of both values of a bit.
UNSEEN = 0.4
STEPS = 24
#: Places predicted at a time.
BATCH = 1 << 15

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def group(hashes: np.ndarray) -> np.ndarray:
    """Group of words, from their 32-bit hashes."""
    return (hashes >> np.uint32(32 - BITS)).astype(np.int64)


def _keys(text: Block, places: np.ndarray) -> list[np.ndarray]:
    """Hash of each context at the given places."""
    position = text.position[places]
    before = {
        back: np.where(position >= back, text.word[places - back].astype(np.uint64) + np.uint64(1), np.uint64(0)) for back in (1, 2)
    }
    keys = []
    for order, backs in enumerate(WORDS_BACK):
        key = np.full(len(places), order + 1, np.uint64)
        for back in backs:
            key = (key + before[back]) * _FACTOR
            key ^= key >> np.uint64(31)
        keys.append(key)
    return keys


def _lines(keys: list[np.ndarray], seen: np.ndarray | int) -> list[np.ndarray]:
    """First slot of each context's table line; ``seen`` is 0 for the first four bits, then one more than their value."""
    shift = np.uint64(64 - LINE_BITS)
    return [((key + np.asarray(seen).astype(np.uint64) * _MIX) * _FACTOR >> shift).astype(np.int64) << 4 for key in keys]


def halves(keys: list[np.ndarray], value: np.ndarray) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """The two halves of each place's group: number of the first bit, table lines and value."""
    high = value >> 4
    yield 0, _lines(keys, 0), high
    yield 4, _lines(keys, high + 1), value & 15


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Context keys and next group at every place of the stored blocks' training texts, a run of places at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = running_text({name: batch.column(name)[i] for name in batch.schema.names})
            places = np.flatnonzero(np.repeat(~text.held, np.diff(text.edges)))
            for start in range(0, len(places), BATCH):
                part = places[start : start + BATCH]
                yield _keys(text, part), group(text.word[part])


def count_values(orders: int, learned: Iterator[tuple[list[np.ndarray], np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """How often each context was followed by each half of an eight-bit value, packed in chunks of the table."""
    counts = np.zeros((orders, SLOTS), np.uint32)
    for keys, following in learned:
        for _, lines, value in halves(keys, following):
            for order, line in enumerate(lines):
                np.add.at(counts[order], line + value, np.uint32(1))
    rows = counts.reshape(-1, CHUNK)
    used = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([packed(rows[i]) for i in used], pa.binary())], names=["chunk", "counts"])


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of the task's training texts."""
    yield from count_values(ORDERS, _learned(batches))


def _sum_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(CHUNK, np.float32)
    for value in table.column("counts"):
        total += unpacked(value, 1, CHUNK)[0]
    return pa.table({"chunk": table.column("chunk")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _by_bit(counts: np.ndarray) -> np.ndarray:
    """Counts of four-bit values as counts of their bits: how often each was 0, and 1."""
    lines = counts.reshape(-1, 16)
    bits = np.zeros((2, *lines.shape), np.float32)
    for i in range(4):
        bits[:, :, 1 << i : 2 << i] = lines.reshape(len(lines), 1 << i, 2, -1).sum(axis=3).transpose(2, 0, 1)
    return bits.reshape(2, -1, SLOTS)


def count_bits(chunks: DataFrame, orders: int) -> np.ndarray:
    """The sum of all tasks' ``count_values``, by bit: how often each was 0, and 1."""
    counts = np.zeros((orders * SLOTS // CHUNK, CHUNK), np.float32)
    for chunk, total in chunks.groupBy("chunk").applyInArrow(_sum_counts, "chunk long, counts binary").collect():
        counts[chunk] = np.frombuffer(total, np.float32)
    return _by_bit(counts)


def _predictions(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((np.maximum(ones, 0) + np.float32(UNSEEN)) / (np.maximum(zeros, 0) + np.float32(UNSEEN)))


def _without_own(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Predictions for training: two for each slot, without one 0 and without one 1."""
    return np.stack([_predictions(zeros - 1, ones), _predictions(zeros, ones - 1)], axis=2).reshape(ORDERS, -1)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


class Mixer(NamedTuple):
    """Predictions of each context, the weights of each bit and the refinement table."""

    tables: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def mixed(self, number: int, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The contexts' predictions, their weighted sum and its place in the refinement table."""
        inputs = np.empty((ORDERS, len(places[0])), np.float32)
        for order, place in enumerate(places):
            np.take(self.tables[order], place, out=inputs[order], mode="clip")
        odds = np.clip(self.weights[number] @ inputs, np.float32(-11.9), np.float32(11.9))
        known = (inputs[1] != 0).astype(np.int32) + (inputs[3] != 0)
        return inputs, odds, (known * BITS + number) * STEPS + (odds + np.float32(12)).astype(np.int32)

    def chances(self, text: Block, places: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The chance of a group to follow at each of the places; those of all groups add up to 1."""
        found, refined = np.ones(len(places), np.float32), self.refined.astype(np.float32)
        for start in range(0, len(places), BATCH):
            part = slice(start, start + BATCH)
            for first, lines, half in halves(_keys(text, places[part]), following[part]):
                node = np.ones(len(half), np.int64)
                for i in range(4):
                    bit = half >> (3 - i) & 1
                    _, odds, place = self.mixed(first + i, [line + node for line in lines])
                    one = (_chance(odds) + refined[place]) / 2
                    found[part] *= np.abs(one - (1 - bit).astype(np.float32))
                    node = node * 2 + bit
        return found


def _learn(mixer: Mixer):
    """Arrow function: online learning over the task's texts; gives sums to average over tasks."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = mixer._replace(weights=mixer.weights.copy())
        outcomes, read = np.zeros((len(mixer.refined), 2)), 0
        for keys, following in _learned(batches):
            for first, lines, half in halves(keys, following):
                node, pairs = np.ones(len(half), np.int64), [line * 2 for line in lines]
                for i in range(4):
                    bit = half >> (3 - i) & 1
                    node = node * 2 + bit
                    # The bit's own occurrence must not predict it.
                    inputs, odds, place = own.mixed(first + i, [pair + node for pair in pairs])
                    outcomes += np.bincount(place * 2 + bit, minlength=outcomes.size).reshape(-1, 2)
                    error = (bit - _chance(odds)).astype(np.float32)
                    own.weights[first + i] += RATE * (inputs @ error) / len(bit)
            read += len(following)
        sums = np.concatenate([own.weights.ravel() * float(read), outcomes.sum(axis=1), outcomes[:, 1], [read]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "value"])

    return learn


def train_on_text(blocks: DataFrame) -> Mixer:
    """Context tables, weights and refinement learned from the running text of all training documents in ``blocks``."""
    text = blocks.select("lengths", "codes", "hashes", "held")
    chunks = text.mapInArrow(_count_contexts, "chunk long, counts binary")
    zeros, ones = count_bits(chunks, ORDERS)
    start = untrained(_without_own(zeros, ones))
    sums = np.zeros(start.weights.size + 2 * len(start.refined) + 1)
    for place, value in text.mapInArrow(_learn(start), "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    return trained(start, sums)._replace(tables=_predictions(zeros, ones))


def untrained(tables: np.ndarray) -> Mixer:
    middle = _chance(np.tile(np.arange(STEPS) - 11.5, 3 * BITS))
    return Mixer(tables, np.full((BITS, ORDERS), WEIGHT, np.float32), middle)


def trained(start: Mixer, sums: np.ndarray) -> Mixer:
    """The mixer with the weights and outcomes that ``_learn`` summed up."""
    if not sums[-1]:
        return start
    weights = (sums[: start.weights.size] / sums[-1]).reshape(BITS, ORDERS).astype(np.float32)
    total, ones = sums[start.weights.size : -1].reshape(2, -1)
    return Mixer(start.tables, weights, (ones + 4 * start.refined) / (total + 4))
