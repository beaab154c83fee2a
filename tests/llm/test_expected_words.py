"""Expected words of running text, compared with plain counting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pairaudit.llm import context_mixing, expected_words, queries

SHARD_BITS = 3


def _stored_block(number: int, texts: list[list[str]], held: list[bool]) -> pa.RecordBatch:
    words = sorted({w for text in texts for w in text})
    codes = np.array([words.index(w) for text in texts for w in text], np.int32)
    hashes = [crc32(w.encode()) - (1 << 31) for w in words]
    columns = {
        "block": pa.array([number]),
        "lengths": pa.array([np.array([len(t) for t in texts], np.int32).tobytes()]),
        "codes": pa.array([pa.compress(codes.tobytes(), "zstd", asbytes=True)]),
        "hashes": pa.array([hashes], pa.list_(pa.int32())),
        "held": pa.array([held]),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _before(text: list[str], place: int) -> tuple:
    return tuple(text[i] if i >= 0 else None for i in (place - 2, place - 1))


def test_outcomes_match_plain_counts():
    """Over several blocks and shards, every place has the counts that a dictionary gives."""
    chosen = random.Random(7)
    texts = [[chosen.choice("abcde") for _ in range(chosen.choice([0, 1, 2, 9, 60]))] for _ in range(80)]
    held = [i % 5 == 0 for i in range(80)]
    blocks = [_stored_block(n, texts[n * 20 : n * 20 + 20], held[n * 20 : n * 20 + 20]) for n in range(4)]
    pieces = pa.Table.from_batches(list(expected_words._pairs(SHARD_BITS)(iter(blocks))))
    shards = set(pieces.column("shard").to_pylist())
    assert len(shards) > 4
    of_shard = (pieces.filter(pa.compute.equal(pieces.column("shard"), s)) for s in shards)
    replies = pa.concat_tables(expected_words._expect(p) for p in of_shard)

    following = defaultdict(Counter)
    for text, out in zip(texts, held):
        for i, word in enumerate(text):
            if not out:
                following[_before(text, i)][word] += 1
    code = lambda word: (crc32(word.encode()) - (1 << 31)) % (1 << 32)
    for n, block in enumerate(blocks):
        row = {name: block.column(name)[0] for name in block.schema.names}
        own = replies.filter(pa.compute.equal(replies.column("of"), n))
        found = expected_words.outcomes(expected_words.running_text(row), own, SHARD_BITS)
        want_came, want_counts = [], []
        for text, out in zip(texts[n * 20 : n * 20 + 20], held[n * 20 : n * 20 + 20]):
            for i, word in enumerate(text):
                seen = following[_before(text, i)]
                best = min(seen, key=lambda w: (-seen[w], code(w)), default=None)
                right, wrong = seen[best], sum(seen.values()) - seen[best]
                right, wrong = right - (not out and word == best), wrong - (not out and word != best)
                want_came.append(right + wrong > 0 and word == best)
                classes = [int(np.searchsorted(expected_words.CLASSES, x, side="right")) for x in (right, wrong)]
                want_counts.append(classes[0] * expected_words.COUNTS + classes[1] if right + wrong > 0 else -1)
        assert found.came.tolist() == want_came
        assert (found.state >> expected_words.RECENT).tolist() == want_counts


def test_contexts_do_not_depend_on_stretches(monkeypatch):
    word = np.random.default_rng(3).integers(0, 1 << 32, 40).astype(np.uint32)
    position = np.concatenate([np.arange(23), np.arange(17)]).astype(np.int32)
    whole = expected_words.contexts(word, position, 6)
    for size in (1, 2, 7):
        monkeypatch.setattr(expected_words, "STRETCH", size)
        assert (expected_words.contexts(word, position, 6) == whole).all()


def test_trust_follows_outcomes():
    came, missed = np.zeros(expected_words.STATES), np.zeros(expected_words.STATES)
    came[::2], missed[::2], came[1::2], missed[1::2] = 10, 90, 90, 10
    trust = expected_words.learn_trust(came, missed)
    assert ((trust > 0) & (trust < 1)).all()
    assert trust[::2].max() < 0.2 and trust[1::2].min() > 0.8
    untold = expected_words.learn_trust(came * 0, missed * 0)
    assert ((untold > 0) & (untold < 1)).all()


def test_word_order_counts(spark, data_root):
    """Held-out texts with their words shuffled score clearly worse."""
    docs = queries.read(spark, f"{data_root}/sf0.01", "documents")
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    mixed = F.array_join(F.shuffle(F.split("text", r"\s+"), 5), " ")
    shuffled = docs.withColumn("text", F.when(held, mixed).otherwise(F.col("text")))
    rates = []
    for given in (docs, shuffled):
        scored = context_mixing.score_documents(given).where("held_out")
        rates.append(scored.agg(F.sum("score") / F.sum("n_tokens")).first()[0])
    assert rates[0] > rates[1] + 0.5, rates
