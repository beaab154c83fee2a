"""Corpus totals of the words of blocks, compared with plain counting."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from pairaudit.llm import vocabulary


def _exchange(blocks: list[Counter], shards: int) -> tuple[pa.Table, pa.Table, pa.Table]:
    """What the blocks send, the shards' totals and the answers, with each word's length as the further number."""
    pieces = []
    for number, block in enumerate(blocks):
        words, hashes = list(block), np.array([crc32(w.encode()) for w in block], np.uint32)
        train = np.array([[block[w], 2 * block[w]] for w in words]).reshape(-1, 2).T
        pieces.append(vocabulary.word_pieces(number, pa.array(words, pa.string()), train, hashes, shards))
    pieces = pa.Table.from_batches(pieces)
    dealt = [pieces.filter(pa.compute.equal(pieces.column("shard"), s)) for s in set(pieces.column("shard").to_pylist())]
    stored = pa.concat_tables(map(vocabulary.add_up(2), dealt))
    lengths = lambda parts: (np.array([len(w) for w in part.column("word").to_pylist()]) for part in parts)
    return pieces, stored, pa.Table.from_batches(vocabulary.answers(2, lengths)(iter(stored.to_batches())))


@pytest.mark.parametrize("shards", [1, 8])
def test_totals_match_plain_counts(shards):
    chosen = random.Random(5)
    known = ["", "é", "don't", *(f"w{i}" for i in range(300))]
    blocks = [Counter(chosen.choices(known, k=size)) for size in (1, 40, 900)] + [Counter({"": 0})]
    _, stored, told = _exchange(blocks, shards)
    total = sum(blocks, Counter())
    distinct = pa.Table.from_batches(vocabulary.distinct_words(["n", "twice"])(iter(stored.to_batches()))).to_pylist()
    assert {r["word"]: (r["n"], r["twice"]) for r in distinct if r["n"]} == {w: (n, 2 * n) for w, n in total.items() if n}
    assert len(distinct) == len({r["word"] for r in distinct})
    for number, block in enumerate(blocks):
        words, found = list(block), {}
        order, edges = vocabulary.by_shard(np.array([crc32(w.encode()) for w in words], np.uint32), shards)
        for row in told.filter(pa.compute.equal(told.column("of"), number)).to_batches():
            for shard, size, data in zip(row["words"].to_pylist(), row["size"].to_pylist(), row["expected"]):
                facts = vocabulary.unpacked_long(data, 3, size).T.tolist()
                found |= {words[i]: fact for i, fact in zip(order[edges[shard] : edges[shard + 1]], facts)}
        assert found == {w: [total[w], 2 * total[w], len(w)] for w in words}


def test_words_travel_in_little_room():
    """Rare words are most of a large corpus' dictionaries: both ways together must take few bytes for each."""
    chosen = random.Random(9)
    blocks = [Counter(f"{chosen.randrange(200_000):x}" for _ in range(20_000)) for _ in range(4)]
    pieces, stored, told = _exchange(blocks, 4)
    words = sum(map(len, blocks))
    assert pieces.nbytes + stored.nbytes + told.nbytes < 12 * words
