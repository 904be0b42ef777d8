"""Exact token counts of whole texts under a sentencepiece model.

Huge texts are encoded in overlapping chunks with the offsets of their pieces. Two
neighbouring chunks are spliced where both begin a piece at the same space and the
character before it is not a space: the model has no piece that reaches into a space, so
its merges cannot cross there and both encodings equal that of the whole text. If an
overlap holds no such place, it is widened, up to the end of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.llm.text import slices

#: Bytes of a text that are encoded at once, and bytes that neighbouring chunks share.
CHUNK, OVERLAP = 1 << 16, 1 << 9
#: How models of this library write a space.
MARK = "▁"
_BOUNDARY = re.compile(rb"(?<![ \x81]) ")


@lru_cache(maxsize=2)
def model(path: str):
    """One loaded model for each worker and file."""
    import sentencepiece

    loaded = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (loaded.id_to_piece(i) for i in range(loaded.get_piece_size()))
    loaded.splices = not any(MARK in piece.lstrip(MARK) for piece in pieces)
    return loaded


def count_in_chunks(loaded, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, encoding at most ``chunk`` bytes and the overlap at a time."""
    data = text.encode()

    def edge(at: int) -> int:
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        return min(at, len(data))

    def begins(a: int, b: int) -> list[int]:
        return [a + piece.begin for piece in loaded.encode(data[a:b].decode(), return_type="proto").pieces]

    total = here = spliced = 0
    left_end = edge(chunk + overlap)
    left = begins(0, left_end)
    while left_end < len(data):
        there = edge(here + chunk)
        right_end = edge(max(there + chunk, left_end) + overlap)
        right = begins(there, right_end)
        both = set(left) & set(right)
        shared = next((m.start() for m in _BOUNDARY.finditer(data, there + 1, left_end) if m.start() in both), None)
        if shared is None:
            left_end = edge(2 * left_end - here)
            left = begins(here, left_end)
            continue
        total += sum(spliced <= at < shared for at in left)
        here, spliced, left, left_end = there, shared, right, right_end
    return total + sum(at >= spliced for at in left)


def count_tokens(documents: DataFrame, path: str, limit: int = 4096, chunk: int = CHUNK) -> DataFrame:
    """Counts the tokens of every ``doc_id``, ``text`` row with the model file ``path``.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).
    No begin or end tokens are added. A null text counts as empty, with no tokens; repeated
    rows are counted each; other columns are ignored.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = model(path)
        for batch in slices(batches):
            texts = [text or "" for text in batch["text"].to_pylist()]
            sizes = batch["n_bytes"].to_pylist()
            huge = [size > chunk and loaded.splices for size in sizes]
            plain = iter(loaded.encode([t for t, h in zip(texts, huge) if not h], num_threads=1))
            tokens = [count_in_chunks(loaded, t, chunk) if h else len(next(plain)) for t, h in zip(texts, huge)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", size.alias("n_bytes"))
    counted = rows.mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
