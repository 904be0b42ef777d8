"""Scoring texts with a weighted backoff automaton of word n-grams.

Histories of two words are states, and every word seen after one is an arc. A state without
an arc for the next word fails over to the state of its shorter history, at a cost. One pass
over a text follows the arcs and adds up their log-probabilities.

All words and n-grams count, so the automaton grows with the corpus and stays distributed.
Documents are stored in blocks. Each block asks for the counts of just its own words, and
then of its own n-grams. The questions are dealt by their content, so that one task sees all
that is known of a word or n-gram, and the answers return to the blocks. Both travel packed,
one row for each block and task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.llm.text import binary_array, return_memory, slices, split_words, text_bytes
from feedcurator.session import work_dir

#: Bytes of text in a block.
BLOCK_BYTES = 6 << 20
#: Words or n-grams that one task counts, repeats in other blocks included.
COUNTED = 2 << 20
#: Numbers that stand for no word and for the end of a text; words follow.
NONE, END, FIRST = 0, 1, 2
#: Weight of a failure arc, in words seen, from histories of one word and of two.
FAILURE = (100.0, 100.0)


class Automaton(NamedTuple):
    """log10 weights of arcs by (last but one word, last word, next word), failures already followed."""

    arcs: np.ndarray


def follow(arcs: np.ndarray, seen: np.ndarray, lower: np.ndarray, failure: float) -> np.ndarray:
    """Probability of next words, from a state seen ``seen`` times that saw them ``arcs`` times.

    ``lower`` is their probability in the state that a failure leads to. An arc also holds its
    share of that, so a state's probabilities add up to one.
    """
    fails = failure / (seen + failure) * lower
    return np.where(arcs > 0, arcs / (seen + failure) + fails, fails)


def backoff_automaton(counts: np.ndarray) -> Automaton:
    """The whole automaton of a vocabulary small enough for a cube of (last but one, last, next) counts."""
    size = len(counts)
    lower = follow(counts.sum(axis=(0, 1)), counts.sum(), np.full(size, 1 / size), size)
    for arcs, failure in zip((counts.sum(axis=0), counts), FAILURE):
        lower = follow(arcs, arcs.sum(axis=-1, keepdims=True), lower, failure)
    return Automaton(np.log10(lower))


def _pack(values: np.ndarray) -> bytes:
    """Compressed whole numbers; their high bytes, mostly zero, stand together."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _pack_words(words: pa.Array) -> bytes:
    """Compressed words, each closed by a line feed, which no word holds."""
    data, offsets = text_bytes(words)
    return zstandard.compress(np.insert(data, offsets[1:], 10).tobytes(), 1)


def _unpack_words(packed: bytes) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    inside = data != 10
    return binary_array(np.append(0, np.cumsum(inside)[~inside]), data[inside])


def _pack_ngrams(history: np.ndarray, word: np.ndarray) -> list[bytes]:
    """Packed n-grams, sorted by history with NONE as first word; each history is packed once."""
    starts = np.flatnonzero(np.diff(history, prepend=-1))
    pairs = word[starts] == NONE
    triples = np.diff(np.append(starts, len(history))) - pairs
    return [_pack(values) for values in (np.diff(history[starts] >> 32, prepend=0), history[starts] & 0xFFFFFFFF, pairs, triples, word[word != NONE])]


def _unpack_ngrams(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    first, second, pairs, triples, words = map(_unpack, packed)
    sizes = pairs + triples
    word = np.full(sizes.sum(), -1)
    word[(np.cumsum(sizes) - sizes)[pairs > 0]] = NONE
    word[word < 0] = words
    return np.repeat(np.cumsum(first) << 32 | second, sizes), word


def _dealt(task: np.ndarray, tasks: int) -> Iterator[tuple[int, slice]]:
    """Each task that has values, and where they stand among values sorted by task."""
    ends = np.cumsum(np.bincount(task, minlength=tasks))
    return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(np.append(0, ends), ends)) if b > a)


def _hashes(words: pa.Array) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def _store_blocks(documents: DataFrame, path: str) -> None:
    """Writes blocks of documents: distinct words in the order of their hashes, with training counts, and coded texts."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, size=BLOCK_BYTES):
            parts = [split_words(part["text"]) for part in slices(iter([batch]))]
            sizes = np.concatenate([np.diff(words.first) for words in parts])
            coded = pa.concat_arrays([words.values for words in parts]).dictionary_encode()
            order = np.argsort(_hashes(coded.dictionary), kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            codes = rank[coded.indices.to_numpy()]
            training = ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(codes[np.repeat(training, sizes)], minlength=len(coded.dictionary))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    one(batch["doc_id"]),
                    one(batch["held_out"]),
                    pa.array([_pack(sizes)], pa.binary()),
                    pa.array([_pack(codes)], pa.binary()),
                    pa.array([_pack_words(coded.dictionary.take(pa.array(order)))], pa.binary()),
                    pa.array([_pack(counts)], pa.binary()),
                    pa.array([len(counts)]),
                    pa.array([len(codes) + len(sizes)]),
                    pa.array([int(training.sum())]),
                ],
                names=["block", "doc_id", "held_out", "sizes", "codes", "words", "counts", "n_words", "n_tokens", "n_training"],
            )
            block += 1
        return_memory()

    schema = "block long, doc_id array<long>, held_out array<boolean>, sizes binary, codes binary, words binary, counts binary, n_words long, n_tokens long, n_training long"
    documents.mapInArrow(blocks, schema).write.parquet(path)


def _count_words(stored: DataFrame, tasks: int) -> DataFrame:
    """Number and training count of every word, and whether blocks share it, for each block that holds it.

    In a task, frequent words get small numbers, which pack well. ``total`` and ``kinds`` add
    up to the training words and the different ones.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = _unpack_words(row["words"]), _unpack(row["counts"])
                task = ((_hashes(words) >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
                asked = [(k, row["block"], _pack_words(words[own.start : own.stop]), _pack(counts[own])) for k, own in _dealt(task, tasks)]
                if asked:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*asked)], names=["task", "block", "words", "counts"])
        return_memory()

    def answer(asked: pa.Table) -> pa.Table:
        task = asked["task"][0].as_py()
        words = [_unpack_words(packed.as_py()) for packed in asked["words"]]
        codes = pa.chunked_array(words).combine_chunks().dictionary_encode().indices.to_numpy()
        c = np.zeros(codes.max() + 1, np.int64)
        np.add.at(c, codes, np.concatenate([_unpack(packed.as_py()) for packed in asked["counts"]]))
        number = np.empty(len(c), np.int64)
        number[np.argsort(-c, kind="stable")] = FIRST + task + tasks * np.arange(len(c))
        parts = np.split(codes, np.cumsum([len(part) for part in words])[:-1])
        once = lambda value: pa.array([int(value)] + [0] * (len(parts) - 1), pa.int64())
        shared = np.bincount(codes) > 1
        numbers, counts, shared = (pa.array([_pack(values[part]) for part in parts], pa.binary()) for values in (number, c, shared))
        return pa.table([asked["block"], asked["task"], numbers, counts, shared, once(c.sum()), once((c > 0).sum())], names=["block", "task", "numbers", "counts", "shared", "total", "kinds"])

    asked = stored.select("block", "words", "counts").mapInArrow(ask, "task long, block long, words binary, counts binary")
    return asked.groupBy("task").applyInArrow(answer, "block long, task long, numbers binary, counts binary, shared binary, total long, kinds long")


class Block(NamedTuple):
    """Texts of a block, laid end to end with END after each, and the n-grams in them.

    ``words`` holds the training count of each token. ``pair`` and ``triple`` say which n-gram
    ends there; first words end no triple and have -1. ``counts`` are the training counts of
    n-grams within the block. ``asked`` lists those that other blocks may hold, too, sorted by
    the ``task`` that counts them; ``history`` has their first two numbers, ``word`` the third or NONE.
    """

    sizes: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    pair: np.ndarray
    triple: np.ndarray
    counts: np.ndarray
    asked: np.ndarray
    task: np.ndarray
    history: np.ndarray
    word: np.ndarray


def _read_block(row: dict, texts: int, total: int, tasks: int) -> Block:
    """A stored block with ``found``, what :func:`_count_words` says of its words.

    All n-grams with the same first two words go to one task, which packs them well, unless
    both are common: then the third decides, too, so that no task grows with a common pair.
    """
    sizes, found = _unpack(row["sizes"]), sorted(row["found"] or [], key=lambda part: part["task"])
    ends = {"numbers": END, "counts": texts, "shared": 1}
    numbers, counts, shared = (np.concatenate([[end], *(_unpack(part[name]) for part in found)]) for name, end in ends.items())
    order, size = np.argsort(numbers), len(numbers)
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    numbers, counts, shared = numbers[order], counts[order], shared[order] > 0
    ends = np.cumsum(sizes)
    tokens = np.insert(rank[1 + _unpack(row["codes"])], ends, 0)  # END has the smallest number

    last = np.append(0, tokens[:-1])
    pairs, pair = np.unique(last * size + tokens, return_inverse=True)
    later = np.flatnonzero(last)
    triples, at = np.unique(pair[later - 1] * size + tokens[later], return_inverse=True)
    triple = np.full(len(tokens), -1)
    triple[later] = len(pairs) + at
    training = np.repeat(~np.array(row["held_out"], bool), sizes + 1)
    within = np.bincount(np.concatenate([pair[training], triple[training & (triple >= 0)]]), minlength=len(pairs) + len(triples))

    first, second = pairs // size, pairs % size
    head, third = np.append(np.arange(len(pairs)), triples // size), triples % size
    # No other block holds an n-gram with a word that only this one has.
    common, asked = counts * 1000 > total, (shared[first] & shared[second])[head]
    asked[len(pairs) :] &= shared[third]
    asked = np.flatnonzero(asked)
    head, word = head[asked], np.append(np.full(len(pairs), NONE), numbers[third])[asked]
    history = (numbers[first] << 32 | numbers[second])[head]
    mixed = history * 0x1E3779B97F4A7C15 + (common[first] & common[second])[head] * word * 0x2545F4914F6CDD1D
    task = (mixed.view(np.uint64) >> np.uint64(33)).astype(np.int64) % tasks
    order = np.argsort(task * len(pairs) + head, kind="stable")
    return Block(sizes, ends - sizes + np.arange(len(sizes)), counts[tokens], pair, triple, within, asked[order], task[order], history[order], word[order])


def _count_ngrams(blocks: DataFrame, texts: int, total: int, tasks: int) -> DataFrame:
    """Training counts of the n-grams that each block asks for, in its order."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _read_block(row, texts, total, tasks)
                counts, parts = block.counts[block.asked], list(_dealt(block.task, tasks))
                columns = [
                    pa.array([k for k, _ in parts], pa.int64()),
                    pa.array([row["block"]] * len(parts), pa.int64()),
                    pa.array([_pack_ngrams(block.history[own], block.word[own]) for _, own in parts], pa.list_(pa.binary())),
                    pa.array([_pack(counts[own]) for _, own in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["task", "block", "ngrams", "counts"])
        return_memory()

    def answer(asked: pa.Table) -> pa.Table:
        parts = [_unpack_ngrams(packed.as_py()) for packed in asked["ngrams"]]
        ends = np.cumsum([len(word) for _, word in parts])
        history, word = map(np.concatenate, zip(*parts))
        counts = np.concatenate([_unpack(packed.as_py()) for packed in asked["counts"]])
        order = np.lexsort((word, history))
        history, word = history[order], word[order]
        new = np.append(True, (history[1:] != history[:-1]) | (word[1:] != word[:-1]))
        counts[order] = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        packed = pa.array([_pack(part) for part in np.split(counts, ends[:-1])], pa.binary())
        return pa.table([asked["block"], asked["task"], packed], names=["block", "task", "counts"])

    asked = blocks.mapInArrow(ask, "task long, block long, ngrams array<binary>, counts binary")
    return asked.groupBy("task").applyInArrow(answer, "block long, task long, counts binary")


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores every ``doc_id``, ``text``, ``held_out`` row with a model of the rows not held out.

    Tokens are the words, which end at ASCII white space, with A-Z lower-cased, and one end.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one unigrams) and score (the automaton), both log10 probabilities over
    the training words and one unknown word. A null or empty text has only its end; without
    training rows every token is unknown; repeated rows are scored, and learnt from, each.
    A null held_out counts as false. Other columns are ignored.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "scored")
    held_out = F.coalesce("held_out", F.lit(False)).alias("held_out")
    _store_blocks(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out), f"{path}/blocks")
    stored = spark.read.parquet(f"{path}/blocks")
    sums = stored.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("n_words", "n_tokens", "n_training"))).first()
    # A token ends a pair and a triple, and about a fifth of them repeat within a block.
    word_tasks, ngram_tasks, texts = 1 + sums[0] // COUNTED, 1 + sums[1] * 8 // 5 // COUNTED, sums[2]
    _count_words(stored, word_tasks).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    known = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    total, kinds = known[0] + texts, known[1] + (texts > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.drop_columns("doc_id").slice(i, 1).to_pylist()[0]
                block = _read_block(row, texts, total, ngram_tasks)
                arcs, seen = block.counts, block.words
                if row["ngrams"]:
                    answers = sorted(row["ngrams"], key=lambda part: part["task"])
                    arcs[block.asked] = np.concatenate([_unpack(part["counts"]) for part in answers])
                base = (seen + 1) / (total + kinds + 1)
                # Words new to the model share what a new word is worth: one for each known one.
                root = np.where(seen > 0, seen, max(kinds, 1)) / (total + max(kinds, 1))
                weights = follow(arcs[block.pair], np.append(texts, seen[:-1]), root, FAILURE[0])
                later = np.flatnonzero(block.triple >= 0)
                weights[later] = follow(arcs[block.triple[later]], arcs[block.pair[later - 1]], weights[later], FAILURE[1])
                added = lambda values: pa.array(np.add.reduceat(values, block.starts))
                columns = [
                    batch["doc_id"][i].values,
                    batch["held_out"][i].values,
                    pa.array(block.sizes + 1),
                    added((seen > 0).astype(np.int64)),
                    added(np.log10(base)),
                    added(np.log10(weights)),
                ]
                names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        return_memory()

    found = words.groupBy("block").agg(F.collect_list(F.struct("task", "numbers", "counts", "shared")).alias("found"))
    blocks = stored.select("block", "doc_id", "held_out", "sizes", "codes").join(found, "block", "left")
    ngrams = _count_ngrams(blocks.drop("doc_id"), texts, total, ngram_tasks)
    answered = ngrams.groupBy("block").agg(F.collect_list(F.struct("task", "counts")).alias("ngrams"))
    result = blocks.join(answered, "block", "left").mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return result.withColumn("train_tokens", F.lit(total).cast("long"))
