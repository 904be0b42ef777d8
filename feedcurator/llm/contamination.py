"""Finding benchmark passages in documents with a Wu-Manber search over words.

Every window of consecutive benchmark words is a pattern. The search looks at the block
of words that would end a window: a shift table says how far it may skip when no window
holds that block so late, a bucket of windows that end in the block is compared word by
word otherwise. Most documents are passed over in steps of nearly a window.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.llm.text import NOT_ALPHANUMERIC, slices, split_words

#: Bytes of benchmark text searched for in one pass over the documents.
PASS_BYTES = 16 << 20


class WindowSearch:
    """Tables for the windows of ``window`` words of some items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        coded = words.values.dictionary_encode()
        self.vocabulary, self.base = coded.dictionary, len(coded.dictionary) + 1
        codes = coded.indices.to_pylist()
        windows: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for (name, _), a, b in zip(items, words.first, words.first[1:]):
            size = min(window, b - a)
            for i in range(a, b - size + 1) if size else ():
                windows[size][tuple(codes[i : i + size])].add(name)
        self.groups = [(size, *self.tables(size, own)) for size, own in windows.items()]

    def block(self, pattern: tuple, end: int) -> int:
        """Code of the one or two words of a pattern that end at ``end``."""
        return pattern[end] + (self.base * pattern[end - 1] if len(pattern) > 1 else 0)

    def tables(self, size: int, patterns: dict[tuple, set]) -> tuple[dict, dict]:
        """Shift of each block, and the patterns that end in it."""
        shift: dict[int, int] = {}
        buckets = defaultdict(list)
        for pattern, names in patterns.items():
            for end in range(min(size - 1, 1), size):
                code = self.block(pattern, end)
                shift[code] = min(shift.get(code, size), size - 1 - end)
            buckets[self.block(pattern, size - 1)].append((list(pattern), names))
        return shift, buckets

    def find(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text: its number of words, the matched word spans, the items they are from."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        coded = words.values.dictionary_encode()
        known = pc.fill_null(pc.index_in(coded.dictionary, self.vocabulary), self.base - 1)
        codes = known.to_numpy(zero_copy_only=False).astype(np.int64)[coded.indices.to_numpy()]
        pairs = codes.copy()
        pairs[1:] += self.base * codes[:-1]
        codes, pairs = codes.tolist(), pairs.tolist()
        first = words.first.tolist()
        for a, b in zip(first, first[1:]):
            spans, names = [], set()
            for size, shift, buckets in self.groups:
                blocks, skip, at = pairs if size > 1 else codes, max(size - 1, 1), a + size - 1
                while at < b:
                    step = shift.get(blocks[at], skip)
                    if not step:
                        for pattern, owners in buckets.get(blocks[at], ()):
                            if codes[at - size + 1 : at + 1] == pattern:
                                spans.append((at - size + 1 - a, at + 1 - a))
                                names |= owners
                    at += step or 1
            yield b - a, spans, names


def covered(spans: list[tuple[int, int]]) -> int:
    """Number of words inside any of the spans."""
    total = end = 0
    for a, b in sorted(spans):
        total += max(0, b - max(a, end))
        end = max(end, b)
    return total


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Marks the words of ``doc_id``, ``text`` rows that lie in a benchmark window.

    ``benchmark`` (``item_id``, ``text``) is a set of queries; it is taken in parts of about
    ``pass_bytes``, each sought in all documents. Words are runs of ASCII letters and digits
    and other characters beyond ASCII; A-Z are lower-cased. Returns doc_id, n_words, n_hit
    (words inside any occurrence), n_items, items_sha256 (of the item ids, sorted as strings
    and joined by commas) and contaminated. A null or empty text has no words and is clean;
    items without words match nothing; an item without an id counts under the name ''.
    Repeated documents are each reported; other columns are ignored.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size // pass_bytes
    item = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    found = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.array().cast("array<struct<a: int, b: int>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )

    def search(own: WindowSearch, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                before = zip(batch["spans"].to_pylist(), batch["items"].to_pylist())
                rows = [
                    (n, spans + [(x["a"], x["b"]) for x in old], names | set(items))
                    for (n, spans, names), (old, items) in zip(own.find(batch["text"]), before)
                ]
                if last:
                    columns = [
                        pa.array([n for n, _, _ in rows], pa.int64()),
                        pa.array([covered(spans) for _, spans, _ in rows], pa.int64()),
                        pa.array([len(names) for _, _, names in rows], pa.int64()),
                        pa.array([hashlib.sha256(",".join(sorted(names)).encode()).hexdigest() for _, _, names in rows], pa.string()),
                    ]
                    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=names)
                else:
                    spans = [[{"a": a, "b": b} for a, b in spans] for _, spans, _ in rows]
                    columns = [
                        pa.array(spans, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))),
                        pa.array([sorted(names) for _, _, names in rows], pa.list_(pa.string())),
                    ]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *columns], names=batch.schema.names)

        return run

    for k in range(passes):
        part = benchmark.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(passes)) == k))
        own = WindowSearch([tuple(row) for row in part.select(item, "text").collect()], window)
        last = k == passes - 1
        kept = "n_words long, n_hit long, n_items long, items_sha256 string"
        carried = "text string, spans array<struct<a: int, b: int>>, items array<string>"
        found = found.mapInArrow(search(own, last), "doc_id long, " + (kept if last else carried))
    return found.withColumn("contaminated", F.col("n_hit") > 0)
