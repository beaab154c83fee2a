"""Which word the corpus expects after two others, and how far to trust it.

Every place of a running text has a context: the hash of the two words before
it. Over all training documents a context's most frequent next word is its
expected word. Reading a text then is a row of yes-or-no decisions: is the next
word the expected one? ``Trust`` answers with a probability. Several predictors
read different parts of the place's state (how often the context was right and
wrong, which of the document's last expectations came true), a logistic mixer
combines them with weights gated by the last outcomes, and a refinement table
corrects the result by what happened in the same state.

Contexts are counted in shards whose number grows with the corpus. Blocks of
documents send each distinct pair of context and next word once, so frequent
contexts are small everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Training words per shard of contexts.
SHARD_WORDS = 1 << 21
#: Bits of a context's key within its shard.
KEY_BITS = 28
#: Places looked up at a time.
STRETCH = 1 << 18
#: Lower ends of the classes of right and wrong expectations.
CLASSES = np.array([1, 2, 3, 5, 9, 33])
COUNTS = len(CLASSES) + 1
#: Outcomes of the last expectations of a document that belong to the state.
RECENT = 4
STATES = COUNTS * COUNTS << RECENT
LEARNING_STEPS = 400

PIECE_TYPES = pa.schema(
    {"shard": pa.int64(), "block": pa.int64(), "size": pa.int32(), "pairs": pa.binary(), "distinct": pa.int32(), "words": pa.binary()}
)
PIECES = "shard long, block long, size int, pairs binary, distinct int, words binary"
REPLIES = "of long, shard long, size int, expected binary"


def shard_bits(words: int) -> int:
    """Bits of a context's hash that name its shard, for a corpus of ``words``."""
    return max(words // SHARD_WORDS, 0).bit_length()


def packed(rows: np.ndarray) -> bytes:
    """A table of 32-bit numbers, compressed byte by byte of equal place."""
    planes = np.ascontiguousarray(rows.astype("<u4")).view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.BinaryScalar, rows: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), rows * size * 4, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(rows, size)


def contexts(word: np.ndarray, position: np.ndarray, bits: int) -> np.ndarray:
    """Hash of the two words before each place; its upper part is the shard, the lower ``KEY_BITS`` the key."""
    found = np.empty(len(word), np.uint64 if KEY_BITS + bits > 32 else np.uint32)
    # A stretch at a time: the 64-bit steps between would take several times the text's own memory.
    for start in range(0, len(word), STRETCH):
        end = min(start + STRETCH, len(word))
        mixed = np.zeros(end - start, np.uint64)
        for back in (2, 1):
            before = np.zeros(end - start, np.uint64)
            skipped = min(max(back - start, 0), end - start)
            before[skipped:] = word[start + skipped - back : end - back]
            before += np.uint64(1)
            mixed = (mixed + np.where(position[start:end] >= back, before, np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
        found[start:end] = (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - KEY_BITS - bits)
    return found


class Block(NamedTuple):
    """A block's running text: hash of each word, its place in its document, and the documents' edges."""

    word: np.ndarray
    code: np.ndarray
    position: np.ndarray
    edges: np.ndarray
    held: np.ndarray
    hashes: np.ndarray


def running_text(row: dict) -> Block:
    """The text of a stored block, from its columns ``lengths, codes, hashes, held``."""
    lengths = np.frombuffer(row["lengths"].as_buffer(), np.int32).astype(np.int64)
    size = int(lengths.sum())
    code = np.frombuffer(pa.decompress(row["codes"].as_buffer(), size * 4, "zstd", asbytes=True), np.int32)
    edges = np.concatenate([[0], np.cumsum(lengths)])
    position = np.arange(size, dtype=np.int32)
    position -= np.repeat(edges[:-1].astype(np.int32), lengths)
    hashes = row["hashes"].values.to_numpy(zero_copy_only=False).astype(np.int32).view(np.uint32)
    return Block(hashes[code], code, position, edges, row["held"].values.to_numpy(zero_copy_only=False).astype(bool), hashes)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def _pairs(bits: int):
    """Arrow function: each block's distinct pairs of context and next word, by shard.

    A pair's number is twice its training occurrences, plus one if held-out
    documents of the block have it as well.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                text = running_text(row)
                if not len(text.word):
                    continue
                context = contexts(text.word, text.position, bits)
                held = np.repeat(text.held, np.diff(text.edges))
                # Whole shards at a time, so that sorting takes little memory.
                split = min(bits, 3)
                part = (context >> context.dtype.type(KEY_BITS + bits - split)).astype(np.uint8)
                for number in range(1 << split):
                    chosen = np.flatnonzero(part == number)
                    if len(chosen):
                        pieces = _pieces(context[chosen].astype(np.uint64), text.code[chosen], held[chosen], text.hashes)
                        yield pa.RecordBatch.from_pylist([{**piece, "block": row["block"].as_py()} for piece in pieces], PIECE_TYPES)

    return pairs


def _sorted(context: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Order by context, then code; both together as one number where they fit, which is faster."""
    width = int(code.max()).bit_length()
    if int(context.max()).bit_length() + width > 64:
        return np.lexsort((code, context))
    return np.argsort(context << np.uint64(width) | code.astype(np.uint64))


def _pieces(context: np.ndarray, code: np.ndarray, held: np.ndarray, hashes: np.ndarray) -> Iterator[dict]:
    """The distinct pairs of some shards; every piece numbers its own words, which takes less room than hashes."""
    order = _sorted(context, code)
    context, code = context[order], code[order]
    first = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (code[1:] != code[:-1])]))
    held = held[order]
    number = 2 * np.add.reduceat((~held).astype(np.int64), first) + np.maximum.reduceat(held, first)
    context, code = context[first], code[first]
    shard, key = context >> np.uint64(KEY_BITS), (context & np.uint64((1 << KEY_BITS) - 1)).astype(np.uint32)
    cuts = np.append(_starts(shard), len(shard))
    for a, b in zip(cuts, cuts[1:]):
        used, word = np.unique(code[a:b], return_inverse=True)
        # In the order of their hashes, which then take half the room.
        by_hash = np.argsort(hashes[used])
        used, rank = used[by_hash], np.empty(len(used), np.int64)
        rank[by_hash] = np.arange(len(used))
        word = rank[word]
        pairs = packed(np.stack([np.diff(key[a:b], prepend=np.uint32(0)), word, number[a:b]]))
        yield {"shard": int(shard[a]), "size": b - a, "pairs": pairs, "distinct": len(used), "words": packed(np.diff(hashes[used], prepend=np.uint32(0))[None])}


def _expect(pieces: pa.Table) -> pa.Table:
    """One shard: tells each block what its contexts expect, in the order of the contexts."""
    sizes = pieces.column("size").to_pylist()
    parts = [unpacked(data, 3, size) for data, size in zip(pieces.column("pairs"), sizes)]
    for part, words, distinct in zip(parts, pieces.column("words"), pieces.column("distinct").to_pylist()):
        part[1] = np.cumsum(unpacked(words, 1, distinct)[0], dtype=np.uint32)[part[1]]
    keys = [np.cumsum(p[0], dtype=np.uint32) for p in parts]
    pair = np.concatenate([k.astype(np.uint64) << np.uint64(32) | p[1] for k, p in zip(keys, parts)])
    number = np.concatenate([p[2] >> 1 for p in parts]).astype(np.int64)
    order = np.argsort(pair)
    pair, number = pair[order], number[order]
    first = _starts(pair)
    pair, number = pair[first], np.add.reduceat(number, first)
    key = (pair >> np.uint64(32)).astype(np.uint32)
    first = _starts(key)
    total, most = np.add.reduceat(number, first), np.maximum.reduceat(number, first)
    top = np.flatnonzero(number == np.repeat(most, np.diff(np.append(first, len(key)))))
    top = top[_starts(key[top])]
    known = np.stack([pair[top].astype(np.uint32), most, total - most]).astype(np.uint32)
    key, replies, counts = key[first], [], []
    for own, part in zip(keys, parts):
        begin = _starts(own)
        reply = known[:, np.searchsorted(key, own[begin])]
        # A context that only one training word of the block has can't tell anything about that word.
        alone = (np.add.reduceat(part[2].astype(np.int64), begin) == 2) & (reply[1] + reply[2] == 1)
        reply[:, alone | (reply[1] == 0)] = 0
        replies.append(packed(reply))
        counts.append(len(begin))
    columns = [pieces.column("block"), pieces.column("shard"), pa.array(counts, pa.int32()), pa.array(replies, pa.binary())]
    return pa.table(columns, names=["of", "shard", "size", "expected"])


def expectations(blocks: DataFrame, bits: int) -> DataFrame:
    """For each block and shard, the expected words of the block's distinct contexts."""
    text = blocks.select("block", "lengths", "codes", "hashes", "held")
    return text.mapInArrow(_pairs(bits), PIECES).groupBy("shard").applyInArrow(_expect, REPLIES)


class Outcomes(NamedTuple):
    """Per place: whether the expected word came, the state before it, and the code of an expected word that didn't come.

    The state is -1 where nothing was expected; so is the code there, and for words that the block doesn't have.
    """

    came: np.ndarray
    state: np.ndarray
    rejected: np.ndarray


def outcomes(text: Block, replies: pa.Table, bits: int) -> Outcomes:
    """What a block's places expected, and what came.

    In training documents a place's own occurrence is taken out of its
    context's counts first.
    """
    came, state = np.zeros(len(text.word), bool), np.full(len(text.word), -1, np.int32)
    rejected = state.copy()
    if not len(text.word) or not replies.num_rows:
        return Outcomes(came, state, rejected)
    replies = replies.sort_by("shard")
    known = np.concatenate([unpacked(d, 3, s) for d, s in zip(replies.column("expected"), replies.column("size").to_pylist())], axis=1)
    context = contexts(text.word, text.position, bits)
    # Sorting once is much faster than a search for every place.
    order = np.argsort(context)
    new = np.diff(context[order], prepend=context[order[:1]]) != 0
    answer = np.empty(len(context), np.int32)
    answer[order] = np.cumsum(new)
    del context, order, new
    by_hash = np.argsort(text.hashes)
    sorted_hashes = text.hashes[by_hash]
    for start in range(0, len(answer), STRETCH):
        part = slice(start, start + STRETCH)
        expected, right, wrong = known[:, answer[part]].astype(np.int64)
        hit = (expected == text.word[part]) & (right > 0)
        trained = ~text.held[np.searchsorted(text.edges, np.arange(start, start + len(hit)), side="right") - 1]
        right -= trained & hit
        wrong -= trained & ~hit & (wrong > 0)
        some = right + wrong > 0
        came[part] = hit & some
        missed = np.flatnonzero(some & ~hit)
        wanted = expected[missed].astype(np.uint32)
        slot = np.minimum(np.searchsorted(sorted_hashes, wanted), len(by_hash) - 1)
        rejected[start + missed] = np.where(sorted_hashes[slot] == wanted, by_hash[slot], -1)
        classes = np.searchsorted(CLASSES, right, side="right") * COUNTS + np.searchsorted(CLASSES, wrong, side="right")
        state[part] = np.where(some, classes << RECENT, -1)
    recent = np.zeros(len(came), np.int32)
    for back in range(1, RECENT + 1):
        recent[back:] |= (came[:-back] & (text.position[back:] >= back)).astype(np.int32) << (back - 1)
    return Outcomes(came, np.where(state >= 0, state | recent, -1), rejected)


def _logit(chance: np.ndarray) -> np.ndarray:
    return np.log(chance / (1 - chance))


def learn_trust(came: np.ndarray, missed: np.ndarray) -> np.ndarray:
    """The chance that the expected word comes, for every state.

    ``came`` and ``missed`` count the outcomes of all training documents by state.
    """
    states = np.arange(STATES)
    recent, counts = states & (1 << RECENT) - 1, states >> RECENT
    right, wrong = counts // COUNTS, counts % COUNTS
    views = [counts, recent * COUNTS + right, recent * COUNTS + wrong, recent]
    both = came + missed
    inputs = []
    for view in views:
        hits, all_ = np.bincount(view, came), np.bincount(view, both)
        inputs.append(_logit((hits + 0.4) / (all_ + 1.0))[view])
    inputs = np.stack([*inputs, np.ones(STATES)])
    gate = recent & 3
    weights = np.full((len(inputs), 4), 1.0 / len(views))
    weights[-1] = 0
    scale = np.maximum(np.bincount(gate, both, minlength=4), 1)[gate]
    for _ in range(LEARNING_STEPS):
        mixed = 1 / (1 + np.exp(-np.clip((inputs * weights[:, gate]).sum(axis=0), -12, 12)))
        error = (came - both * mixed) / scale
        for i, values in enumerate(inputs):
            weights[i] += 0.05 * np.bincount(gate, error * values, minlength=4)
    mixed = 1 / (1 + np.exp(-np.clip((inputs * weights[:, gate]).sum(axis=0), -12, 12)))
    return (came + 8 * mixed) / (both + 8)
