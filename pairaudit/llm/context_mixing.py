"""Language-model scores by logistic context mixing.

A text's probability is built from binary predictions. At each place of the
running text, the first one says whether the next word is the one that the
corpus expects after the two words before it (see ``expected_words``). Only
other words need the word model that follows.

Other words are predicted in running text too. At every place, contexts of
preceding words tell bit by bit which group the next word belongs to; a logistic
mixer that learned from all training texts combines them (see
``running_words``). The word's chance within its group comes from word counts.
Each language has counts of its own: every document starts with all languages
possible, each word it reads shifts their weights, and the document's own words
become more probable.

Words that the corpus doesn't know are spelled, again bit by bit: contexts of
preceding letters are hashed into tables, mixed and refined. An unknown word is
new only once, so this part learns from each distinct word once.

Counts cover all training documents. Texts are encoded once, in blocks that
carry their own dictionary; only the distinct words of each block are shuffled
and joined with the corpus counts. The tables of word contexts grow with the
corpus; those of letter contexts have a fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.expected_words import (
    STATES,
    STRETCH,
    expectations,
    learn_trust,
    outcomes,
    packed,
    running_text,
    shard_bits,
    unpacked,
)
from pairaudit.llm.running_words import BITS, GROUPS, Mixer as TextMixer, count_bits, count_values, group, halves, train_on_text
from pairaudit.llm.vocabulary import PIECES, SHARDS, add_up, answers, by_shard, distinct_words, trained_words, unpacked_long, word_pieces
from pairaudit.llm.words import LOWER, Words, byte_slices, split_words, text_column, translate
from pairaudit.session import shared_folder

#: Text per block. A task holds one block at a time, and its memory follows from this alone.
BLOCK_BYTES = 16 << 20
ORDERS = 5
GATES = 32
STEPS = 24
RATE = 0.02
BATCH = 1 << 14
#: Weight of a document's own words: OWN * t / (t + HALF) after t words.
OWN, HALF = 0.1, 40.0
#: Languages with word counts of their own (the most frequent), and their weight beside all others.
LANGUAGES = 8
LANGUAGE_WEIGHT = 0.95
COUNTS = [f"n{i}" for i in range(LANGUAGES)]
#: Words of a block passed on at a time.
REQUESTS = 1 << 14
#: Steps per bit in which the length of a spelled word is passed on.
BIT_STEPS = 256


def _ordered(words: Words) -> Words:
    """The words numbered by frequency, then alphabetically, which compresses best."""
    times = np.bincount(words.code, minlength=len(words.dictionary))
    listed = pa.table({"times": times, "word": words.dictionary})
    order = pc.sort_indices(listed, sort_keys=[("times", "descending"), ("word", "ascending")])
    number = np.empty(len(times), np.int64)
    number[order.to_numpy()] = np.arange(len(times))
    return Words(words.row, number[words.code], words.dictionary.take(order))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of documents: their ids, coded words, and the block's dictionary with training counts."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in byte_slices(batch, "_text", BLOCK_BYTES):
            text = text_column(part, "_text")
            words = _ordered(split_words(translate(text, LOWER)))
            ends = pa.array([0, part.num_rows], pa.int32())
            held = part.column("_held").to_numpy(zero_copy_only=False)
            language = part.column("_language").to_numpy()
            learned = ~held[words.row]
            place = words.code[learned] * LANGUAGES + language[words.row[learned]]
            train = np.bincount(place, minlength=len(words.dictionary) * LANGUAGES)
            spelled = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
            spaced = b" ".join([*spelled, b""])
            hashes = np.array([crc32(word) for word in spelled], np.int64) - (1 << 31)
            lengths = np.diff(words.starts(part.num_rows)).astype(np.int32)
            columns = {
                "block": pa.array([block]),
                "ids": pa.ListArray.from_arrays(ends, part.column("_id")),
                "held": pa.array([held.tolist()]),
                "lengths": pa.array([lengths.tobytes()]),
                "bytes": pa.ListArray.from_arrays(ends, pc.binary_length(text).cast(pa.int64())),
                "codes": pa.array([pa.compress(words.code.astype(np.int32).tobytes(), "zstd", asbytes=True)]),
                "language_documents": pa.array([np.bincount(language[~held], minlength=LANGUAGES).tolist()]),
                "hashes": pa.ListArray.from_arrays(pa.array([0, len(hashes)], pa.int32()), pa.array(hashes, pa.int32())),
                "words": pa.array([pa.compress(spaced, "zstd", asbytes=True)]),
                "letters": pa.array([len(spaced)]),
                "train": pa.array([packed(train.reshape(-1, LANGUAGES).T)]),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
            block += 1


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block, with their places in its dictionary and their training counts."""
    for batch in batches:
        for block, words, letters, train in zip(*(batch.column(name) for name in ("block", "words", "letters", "train"))):
            text = pa.decompress(words.as_buffer(), letters.as_py(), "zstd", asbytes=True).decode()
            # Words have no spaces inside, and each has one behind it.
            word = pc.split_pattern(pa.array([text]), " ").flatten()[:-1]
            counts = unpacked(train, LANGUAGES, len(word)).astype(np.int64)
            for start in range(0, len(word), REQUESTS):
                part = word[start : start + REQUESTS]
                place = np.arange(start, start + len(part), dtype=np.int32)
                columns = [pa.array(np.full(len(part), block.as_py())), pa.array(place), part, *map(pa.array, counts[:, place])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "place", "word", *COUNTS])


def _word_pieces(shards: int):
    """Arrow function: the words of each block, dealt to the shards of the vocabulary."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                parts = list(_requests(iter([batch.slice(i, 1)])))
                if not parts:
                    continue
                words = pa.concat_arrays([part.column("word") for part in parts])
                train = np.stack([np.concatenate([part.column(n) for part in parts]) for n in COUNTS])
                hashes = batch.column("hashes")[i].values.to_numpy().view(np.uint32)
                yield word_pieces(batch.column("block")[i].as_py(), words, train, hashes, shards)

    return pieces


class Letters(NamedTuple):
    """All letters of a list of words, each word with a space behind it."""

    word: np.ndarray
    value: np.ndarray
    place: np.ndarray
    contexts: list[np.ndarray]


def _letters(words: pa.StringArray) -> Letters:
    spaced = pc.binary_join_element_wise(words, "", " ")
    length = pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64)
    value = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[: length.sum()].astype(np.int64)
    word = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(value)) - np.repeat(np.cumsum(length) - length, length)
    context, contexts = np.zeros(len(value), np.uint64), []
    for order in range(ORDERS):
        contexts.append(context * np.uint64(8) + np.uint64(order))
        shifted = np.concatenate([np.zeros(order + 1, np.uint64), value[: len(value) - order - 1].astype(np.uint64)])[: len(value)]
        context = context * np.uint64(0x9E3779B97F4A7C15) + np.where(place > order, shifted + np.uint64(1), np.uint64(0))
        context ^= context >> np.uint64(31)
    return Letters(word, value, place, contexts)


def _bits(letters: Letters, part: slice) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Slots, bit and gate of the letters, from the first bit to the last."""
    gate = np.minimum(letters.place[part], 3) * 8
    for first, lines, half in halves([context[part] for context in letters.contexts], letters.value[part]):
        node = np.ones(len(half), np.int64)
        for i in range(4):
            bit = half >> (3 - i) & 1
            yield [line + node for line in lines], bit, gate + (first + i)
            node = node * 2 + bit


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each context was followed by each half of a letter, over the distinct words of the task."""
    read = (_letters(batch.column("word")) for batch in batches)
    yield from count_values(ORDERS, ((letters.contexts, letters.value) for letters in read))


class Mixer(NamedTuple):
    """Context tables in the logistic domain, mixing weights and refinement table."""

    tables: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def mixed(self, slots: list[np.ndarray], gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The contexts' predictions and their weighted sum."""
        inputs = np.empty((ORDERS, len(gate)), np.float32)
        for table, places, found in zip(self.tables, slots, inputs):
            np.take(table, places, out=found, mode="clip")
        # All letters are at the same bit, so few gates are possible.
        sums = self.weights[:, gate[0] % 8 :: 8].T.astype(np.float32) @ inputs
        odds = np.take(sums, (gate >> 3) * len(gate) + np.arange(len(gate)))
        return inputs, np.clip(odds, np.float32(-11.9), np.float32(11.9))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


def _learn(mixer: Mixer):
    """Arrow function: online learning over the task's words; gives sums to average over tasks."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = mixer._replace(weights=mixer.weights.copy())
        outcomes, letters_read = np.zeros((GATES * STEPS, 2)), 0
        for batch in batches:
            letters = _letters(batch.column("word"))
            for start in range(0, len(letters.value), BATCH):
                # Gates are the letter's place in its word, as far as it counts, and the number of the bit.
                places = np.minimum(letters.place[start : start + BATCH], GATES // 8 - 1) == np.arange(GATES // 8)[:, None]
                seen = np.maximum(places.sum(axis=1), 1)
                for number, (slots, bit, gate) in enumerate(_bits(letters, slice(start, start + BATCH))):
                    inputs, odds = own.mixed(slots, gate)
                    step = gate * STEPS + (odds + 12).astype(np.int64)
                    outcomes += np.bincount(step * 2 + bit, minlength=outcomes.size).reshape(-1, 2)
                    error = (bit - _chance(odds)).astype(np.float32)
                    own.weights[:, number::8] += RATE * ((inputs * error) @ places.T.astype(np.float32)) / seen
            letters_read += len(letters.value)
        sums = np.concatenate([own.weights.ravel() * letters_read, outcomes.sum(axis=1), outcomes[:, 1], [letters_read]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "value"])

    return learn


def train_mixer(vocabulary: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> Mixer:
    """Context tables, weights and refinement for the spelling of unknown words, learned from all words of ``vocabulary``.

    ``read`` gives the batches with a column ``word`` where ``vocabulary`` stores words otherwise.
    """
    zeros, ones = count_bits(vocabulary.mapInArrow(lambda batches: _count_contexts(read(batches)), "chunk long, counts binary"), ORDERS)
    tables = np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)))
    start = Mixer(tables, np.full((ORDERS, GATES), 1.0 / ORDERS), np.empty(0))
    learn = _learn(start)
    learned = vocabulary.mapInArrow(lambda batches: learn(read(batches)), "place long, value double")
    sums = np.zeros(ORDERS * GATES + 2 * GATES * STEPS + 1)
    for place, value in learned.groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    weights = sums[: ORDERS * GATES].reshape(ORDERS, GATES) / max(sums[-1], 1)
    total, ones = sums[ORDERS * GATES : -1].reshape(2, GATES * STEPS)
    middle = _chance(np.tile(np.arange(STEPS) - 11.5, GATES))
    return Mixer(tables, weights if sums[-1] else start.weights, (ones + 4 * middle) / (total + 4))


def _spell(mixer: Mixer):
    """Arrow function: adds each word's bits when it is spelled out."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = _letters(batch.column("word"))
            found = np.ones(len(letters.value))
            for start in range(0, len(found), BATCH):
                part = slice(start, start + BATCH)
                for slots, bit, gate in _bits(letters, part):
                    _, odds = mixer.mixed(slots, gate)
                    chance = (_chance(odds) + mixer.refined[gate * STEPS + (odds + 12).astype(np.int64)]) / 2
                    found[part] *= np.abs(chance - (1 - bit))
            bits = -np.bincount(letters.word, np.log2(found), minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits)], names=[*batch.schema.names, "bits"])

    return spell


def _spelled(mixer: Mixer):
    """The words' bits in steps of 1 / ``BIT_STEPS``, rounded up so that chances don't add up to more than 1."""
    spell = _spell(mixer)
    return lambda batches: (np.ceil(batch.column("bits").to_numpy() * BIT_STEPS).astype(np.int64) for batch in spell(batches))


class Corpus(NamedTuple):
    """Training totals: tokens, distinct tokens, documents, the discount of seen words, and documents per language.

    ``group_words`` has the words of each group and language, ``group_distinct`` the distinct words of each group.
    """

    tokens: int
    distinct: int
    documents: int
    discount: float
    language_documents: np.ndarray
    group_words: np.ndarray
    group_distinct: np.ndarray

    def in_group(self, by_language: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
        """For each language that occurs, the chances of words among the known ones of their groups."""
        room = self.group_words.sum(axis=1) - self.discount * self.group_distinct
        general = np.maximum(by_language.sum(axis=1) - self.discount, 0) / np.maximum(room, 1e-9)[groups]
        chances = []
        for i in self.languages():
            words = self.group_words[groups, i]
            weight = np.where(words > 0, LANGUAGE_WEIGHT, 0.0)
            chances.append(weight * by_language[:, i] / np.maximum(words, 1) + (1 - weight) * general)
        return chances

    def languages(self) -> np.ndarray:
        return np.flatnonzero(self.language_documents) if self.documents else np.zeros(1, np.int64)

    def unknown(self) -> float:
        """The chance that a word is not known, from the words seen once and twice."""
        words = self.group_words.sum()
        return self.discount * self.group_distinct.sum() / words if words else 1.0


def _ending(corpus: Corpus) -> float:
    """The chance that a text ends at a place."""
    total = max(corpus.tokens, 1)
    spelled = corpus.discount * corpus.distinct / total if corpus.tokens else 1.0
    return max(corpus.documents - corpus.discount, 0) / total + spelled / 256


def _score(corpus: Corpus, mixer: TextMixer, shards: int, word_shards: int):
    """Cogrouped Arrow function: scores the documents of one block.

    ``score`` leaves out the decisions about expected words. ``decisions``
    counts them per document: twice the state, plus one where the word came.
    """

    def score(blocks: pa.Table, joined: pa.Table) -> pa.Table:
        row = {name: blocks.column(name)[0] for name in blocks.column_names}
        text = running_text(row)
        came, state, rejected = outcomes(text, joined.filter(pc.is_valid(joined.column("shard"))), shards)
        told = joined.filter(pc.is_valid(joined.column("words")))
        bits, by_language = np.zeros(len(text.hashes)), np.zeros((len(text.hashes), LANGUAGES))
        order, edges = by_shard(text.hashes, word_shards)
        for number, data, size in zip(told.column("words").to_pylist(), told.column("expected"), told.column("size").to_pylist()):
            place = order[edges[number] : edges[number + 1]]
            *counts, spelled = unpacked_long(data, LANGUAGES + 1, size)
            bits[place] = spelled / BIT_STEPS
            by_language[place] = np.transpose(counts)
        count = by_language.sum(axis=1)
        groups = group(text.hashes)
        known = [np.append((1 - corpus.unknown()) * chances, 0.0) for chances in corpus.in_group(by_language, groups)]
        spelled = np.append(corpus.unknown() * np.exp2(-bits), 0.0)
        # How likely the groups of the next word and of a rejected one are after the words before.
        follows, rejects = np.zeros((2, len(text.word)), np.float32)
        for code, chances, places in ((text.code, follows, np.flatnonzero(~came)), (rejected, rejects, np.flatnonzero(rejected >= 0))):
            chances[places] = mixer.chances(text, places, groups[code[places]])
        languages = corpus.languages()
        priors = [corpus.language_documents[i] / corpus.documents if corpus.documents else 1.0 for i in languages]
        room = corpus.tokens + 0.1 * (corpus.distinct + 1)
        base = np.log10((count + 0.1) / room)
        end = _ending(corpus)

        def documents(first: int, last: int) -> pa.Table:
            places = slice(text.edges[first], text.edges[last])
            edges = text.edges[first : last + 1] - text.edges[first]
            lengths = np.diff(edges)
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[edges])
            code, position, hit = text.code[places], text.position[places], came[places]
            document = np.repeat(np.arange(len(lengths)), lengths)
            own = OWN * position / (position + HALF)
            repeated = own * _earlier(document, code) / np.maximum(position, 1)
            # Where the expected word came, nothing else is asked; where it didn't, its share goes to all others.
            left = np.flatnonzero(~hit)
            refused = np.flatnonzero(rejected[places][left] >= 0)
            word, follow, again, fresh = code[left], follows[places][left], repeated[left], 1 - own[left]
            other, reject = rejected[places][left][refused], rejects[places][left][refused]
            logs, weighted = np.zeros(len(code)), []
            for prior, chances in zip(priors, known):
                chance = fresh * (chances[word] * follow + spelled[word]) + again
                chance[refused] /= 1 - fresh[refused] * (chances[other] * reject + spelled[other])
                logs[left] = np.log10(chance)
                weighted.append(np.log10(prior) + sums(logs))
            most = np.max(weighted, axis=0)
            mixed = most + np.log10(np.sum(10 ** (np.array(weighted) - most), axis=0))
            asked = state[places] >= 0
            decision = state[places][asked] * 2 + hit[asked]
            kinds, times = np.unique(document[asked] * (2 * STATES) + decision, return_counts=True)
            cuts = pa.array(np.searchsorted(kinds, np.arange(len(lengths) + 1) * (2 * STATES)).astype(np.int32))
            take = lambda name: row[name].values.slice(first, last - first)
            return pa.table(
                {
                    "_id": take("ids"),
                    "held_out": take("held"),
                    "n_tokens": lengths + 1,
                    "n_known": sums(count[code] > 0) + int(corpus.documents > 0),
                    "train_tokens": np.full(len(lengths), corpus.tokens),
                    "base_score": sums(base[code]) + np.log10((corpus.documents + 0.1) / room),
                    # After every word the text either ends or goes on with one of the words.
                    "score": mixed + lengths * np.log10(1 - end) + np.log10(end),
                    "bytes": take("bytes"),
                    "decisions": pa.ListArray.from_arrays(cuts, pa.array((kinds % (2 * STATES)).astype(np.int32))),
                    "times": pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32))),
                }
            )

        inner = np.searchsorted(text.edges[:-1], np.arange(STRETCH, text.edges[-1], STRETCH))
        cuts = np.unique([0, *inner, len(text.edges) - 1]).tolist()
        return pa.concat_tables([documents(first, last) for first, last in zip(cuts, cuts[1:])])

    return score


def _decide(chance: np.ndarray):
    """Arrow function: adds the decisions about expected words to the scores."""
    logs = np.log10(np.stack([1 - chance, chance], axis=1)).ravel()

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decisions, times = (batch.column(name) for name in ("decisions", "times"))
            document = pc.list_parent_indices(decisions).to_numpy()
            terms = logs[decisions.flatten().to_numpy()] * times.flatten().to_numpy()
            score = batch.column("score").to_numpy() + np.bincount(document, terms, minlength=batch.num_rows)
            rate = -score / np.log10(2) / np.maximum(batch.column("bytes").to_numpy(), 1)
            names = batch.schema.names[:6]
            columns = [*(batch.column(name) for name in names), pa.array(score), pa.array(rate)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "score", "bits_per_byte"])

    return decide


def _earlier(row: np.ndarray, code: np.ndarray) -> np.ndarray:
    """For each word, how often it occurs before in its document."""
    key = (row << 32) | code
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(key) else np.empty(0, np.int64)
    rank = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
    earlier = np.empty(len(key), np.int64)
    earlier[order] = rank
    return earlier


def _numbered_languages(docs: DataFrame, language_column: str) -> Column:
    """The number of each document's language; rare ones and NULL share the last."""
    language = F.coalesce(F.col(language_column).cast("string"), F.lit(""))
    frequent = docs.groupBy(language.alias("name")).count().orderBy(F.desc("count"), "name").limit(LANGUAGES - 1)
    number = F.lit(LANGUAGES - 1)
    for i, row in enumerate(frequent.collect()):
        number = F.when(language == row["name"], i).otherwise(number)
    return number


def _stored(table: DataFrame, name: str, **options: int) -> DataFrame:
    """The table written to the shared folder; as Parquet its many small counts take little room."""
    path = shared_folder(table.sparkSession, name)
    table.write.options(**options).parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def score_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Log10 probability of every whole text, learned from nine tenths of the documents.

    Documents whose id's CRC-32 is divisible by 10 are held out. Returns ``(id,
    held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte)``: tokens are words between white space, A-Z lower-cased,
    and one end of text; ``base_score`` is that of a smoothed word count model.
    NULL and empty texts have the end alone. One row per input row; repeated
    rows count as often as they occur. An empty table gives no rows.
    """
    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    text = F.coalesce(F.col(text_column_name).cast("string"), F.lit(""))
    language = _numbered_languages(docs, language_column)
    rows = docs.select(
        F.col(id_column).alias("_id"),
        text.alias("_text"),
        (F.crc32(name) % 10 == 0).alias("_held"),
        language.cast("int").alias("_language"),
    )
    kind = rows.schema["_id"].dataType.simpleString()
    blocks = rows.mapInArrow(
        _encode,
        f"block long, ids array<{kind}>, held array<boolean>, lengths binary, bytes array<long>, codes binary, "
        "language_documents array<long>, hashes array<int>, words binary, letters long, train binary",
    )
    # A block is a large row. In row groups of their own, blocks are written and read one at a time.
    blocks = _stored(blocks, "blocks", **{"parquet.block.row.count.limit": 1})
    documents = blocks.select(F.sum(F.size("hashes")), *(F.sum(F.col("language_documents")[i]) for i in range(LANGUAGES))).first()
    in_blocks, *documents = (x or 0 for x in documents)
    documents = np.array(documents)
    word_shards = 1 << shard_bits(in_blocks)
    pieces = blocks.select("block", "words", "letters", "train", "hashes").mapInArrow(_word_pieces(word_shards), PIECES)
    # Shards are large rows too.
    words = _stored(pieces.groupBy("shard").applyInArrow(add_up(LANGUAGES), SHARDS), "words", **{"parquet.block.row.count.limit": 1})
    vocabulary = words.mapInArrow(distinct_words(COUNTS), ", ".join(["word string", *(f"{n} long" for n in COUNTS)]))
    total = sum((F.col(n) for n in COUNTS), F.lit(0))
    hashed = (F.crc32("word") + (1 << 31)) % (1 << 32)
    seen = np.zeros((GROUPS, 3 + LANGUAGES), np.int64)
    totals = (*(F.count(F.when(test, 1)) for test in (total > 0, total == 1, total == 2)), *map(F.sum, COUNTS))
    for number, *sums in vocabulary.groupBy(F.shiftright(hashed, 32 - BITS)).agg(*totals).collect():
        seen[number] = sums
    distinct, once, twice = seen[:, :3].sum(axis=0).tolist()
    trained = int(documents.sum())
    discount = (once + 1) / (once + 2 * twice + 2)
    tokens = int(seen[:, 3:].sum())
    corpus = Corpus(tokens + trained, distinct + int(trained > 0), trained, discount, documents, seen[:, 3:], seen[:, 0])
    mixer = train_mixer(words, trained_words(LANGUAGES))
    known = words.mapInArrow(answers(LANGUAGES, _spelled(mixer)), "of long, words long, size int, expected binary")
    texts = blocks.drop("words", "letters", "train", "language_documents")
    shards = shard_bits(corpus.tokens)
    joined = known.unionByName(expectations(texts, shards), allowMissingColumns=True)
    result = f"_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = texts.groupBy("block").cogroup(joined.groupBy("of")).applyInArrow(
        _score(corpus, train_on_text(texts), shards, word_shards), f"{result}, bytes long, decisions array<int>, times array<int>"
    )
    scored = _stored(scored, "scored")
    learned = scored.where("not held_out").select(F.explode(F.arrays_zip("decisions", "times")).alias("d"))
    seen = np.zeros(2 * STATES)
    for decision, times in learned.groupBy("d.decisions").agg(F.sum("d.times")).collect():
        seen[decision] = times
    decided = scored.mapInArrow(_decide(learn_trust(seen[1::2], seen[::2])), f"{result}, bits_per_byte double")
    return decided.withColumnRenamed("_id", id_column)
