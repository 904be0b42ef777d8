"""Packing documents into training sequences by fitted length patterns.

Documents become pieces no longer than a sequence. Only the histogram of piece lengths,
at most one row for each possible length, comes to the driver. There, patterns of a few
lengths that fill a sequence exactly are enumerated, the number of repeats of each is
fitted to the histogram by non-negative least squares and rounded down, and what the
patterns leave over is packed largest first. The plan says for the n-th piece of each
length where it goes; the pieces look up their own place in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcurator.llm.encoding import encoder
from feedcurator.llm.text import return_memory, slices
from feedcurator.session import work_dir

#: Most patterns that take part in the fit; the pieces that others would hold are packed afterwards.
PATTERNS = 60_000
#: Text encoded at once, which bounds the memory of a task.
SLICE = 1 << 20
_RANKS = 1 << 48


class Plan(NamedTuple):
    """Runs of equally long pieces: from the ``first``-th piece of a length on, ``each`` of
    them go side by side, from ``offset`` on, into every next sequence from ``sequence`` on.
    ``key`` is length * 2**48 + first, ascending."""

    key: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``rank``-th piece (from 0) of each length."""
        key = length.astype(np.int64) * _RANKS + rank
        run = np.searchsorted(self.key, key, side="right") - 1
        turn, beside = np.divmod(key - self.key[run], self.each[run])
        return self.sequence[run] + turn, self.offset[run] + beside * length


def exact_patterns(counts: np.ndarray, limit: int = PATTERNS) -> np.ndarray:
    """Rows of up to three lengths (0: none) that sum to a full sequence, likeliest first."""
    size = len(counts) - 1
    a, b = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    c = size - a - b
    fits = (a <= b) & (b <= c)
    rows = np.stack([a[fits], b[fits], c[fits]], axis=1)
    rows = rows[((rows == 0) | (counts[rows] > 0)).all(axis=1)]
    chance = np.where(rows > 0, np.log(np.maximum(counts[rows], 1) / max(counts.sum(), 1)), 0).sum(axis=1)
    return rows[np.argsort(-chance, kind="stable")[:limit]]


def fit_repeats(rows: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come closest to ``counts`` in
    squared error, by accelerated projected gradient steps."""
    goal = counts.astype(float)
    goal[0] = 0
    used = (rows > 0).astype(float)
    spread = lambda x: np.bincount(rows.ravel(), (x[:, None] * used).ravel(), len(counts))
    gather = lambda r: (r[rows] * used).sum(axis=1)
    probe = np.ones(len(rows))
    for _ in range(20):  # largest eigenvalue, which bounds the step
        probe = gather(spread(probe))
        scale = np.linalg.norm(probe)
        probe /= scale
    x = ahead = np.zeros(len(rows))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - gather(spread(ahead) - goal) / (1.05 * scale))
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / grown * (new - x), new, grown
    return x


def plan_sequences(counts: np.ndarray) -> Plan:
    """Packs ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` ids."""
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    taken, runs, sequence = np.zeros_like(left), [], 0

    def use(pattern: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length, each in pattern:
            runs.append((length * _RANKS + int(taken[length]), each, sequence, offset))
            taken[length] += each * repeats
            left[length] -= each * repeats
            offset += each * length
        sequence += repeats

    rows = exact_patterns(counts)
    if len(rows):
        repeats = np.floor(fit_repeats(rows, counts) + 1e-6).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths, each = np.unique(rows[i][rows[i] > 0], return_counts=True)
            if most := int(min(repeats[i], (left[lengths] // each).min())):
                use(list(zip(lengths.tolist(), each.tolist())), most)
    while left.any():
        room, pattern = size, []
        free = left.copy()
        while room and len(fitting := np.flatnonzero(free[: room + 1])):
            length = int(fitting[-1])
            each = int(min(room // length, free[length]))
            pattern.append((length, each))
            free[length] = 0
            room -= each * length
        use(pattern, min(int(left[length]) // each for length, each in pattern))
    runs.sort()
    return Plan(*(np.array([run[i] for run in runs], np.int64) for i in range(4)))


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, size: int, with_ids: bool = False) -> DataFrame:
    """Encoded documents as pieces of at most ``size`` ids; of a longer one, the first piece
    takes the odd rest. ``part`` and ``nth`` number the pieces of each length."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", *["ids"] * with_ids]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in slices(batches, size=SLICE):
            ids, offsets = encoder(tokenizer).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            total = np.diff(offsets)
            n = -(-total // size)
            doc = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            head = (total - (n - 1) * size)[doc]
            start = np.where(piece > 0, head + (piece - 1) * size, 0)
            length = np.where(piece > 0, size, head)
            begin = offsets[doc] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            order = np.argsort(length, kind="stable")
            same = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = seen[same] + np.arange(len(same)) - np.searchsorted(same, same)
            seen += np.bincount(length, minlength=size + 1)
            columns = [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length)]
            columns += [pa.array(crc, pa.int64()), pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth)]
            if with_ids:  # the pieces lie end to end
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=names)
        return_memory()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return rows.mapInArrow(pieces, schema + ", ids array<int>" * with_ids)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """Places every document of ``doc_id``, ``text`` rows into sequences of ``size`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset and, if
    asked for, the ids themselves. Only
    documents longer than a sequence are cut. A null text counts as empty and still has
    its end id; rows that share a doc_id are packed separately; an empty table gives no
    rows; other columns are ignored.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "pieces")
    cut_pieces(documents, tokenizer, end_id, size, with_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    numbers = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in numbers.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = pieces.join(numbers.select("part", "length", before.alias("before")), ["part", "length"])

    kept, ids = ["doc_id", "piece", "start", "length", "ids_crc32"], ["ids"] * with_ids

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = plan.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            columns = [*(batch[name] for name in kept), *map(pa.array, places), *(batch[name] for name in ids)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "sequence_id", "offset", *ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    rank = (F.col("before") + F.col("nth")).alias("rank")
    return ranked.select(*kept, rank, *ids).mapInArrow(placed, schema + ", ids array<int>" * with_ids)
