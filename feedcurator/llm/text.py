"""Vectorised splitting of whole text columns, for use inside Spark's Arrow tasks.

Texts stay in Arrow buffers: words are found with byte masks over a whole batch, so
the cost of a task is that of a few array passes and of its distinct words, not of a
Python loop over every word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; longer single texts are still handled whole.
SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of 256 entries that is true inside the inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words end at ASCII white space.
WHITE_SPACE = byte_table((0x09, 0x0D), (0x20, 0x20))
#: Words end at any ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def lower_bytes(text: str) -> bytes:
    """UTF-8 bytes of a text with A-Z lower-cased."""
    return text.encode().translate(_LOWER.tobytes())


class Words(NamedTuple):
    """Words of a batch of texts.

    ``values``: the lower-cased words as Arrow binary; ``first``: index of each text's
    first word, with the total as last entry; ``starts``: byte position of each word
    from the start of its own text.
    """

    values: pa.Array
    first: np.ndarray
    starts: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds about ``size`` bytes of the text column."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def return_memory() -> None:
    """Gives freed memory back to the system.

    Python workers wait for the next task beside those of other stages, so what one keeps
    is missing elsewhere. Call it where a task ends.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each starts; null counts as empty."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of each text with A-Z lower-cased; ``separators`` says which lower-cased bytes end a word."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    kept = np.cumsum(inside, dtype=np.int32)
    ends = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0).astype(np.int32)
    first = np.searchsorted(starts, offsets)
    values = binary_array(ends, data[inside])
    return Words(values, first, starts - np.repeat(offsets[:-1], np.diff(first)))


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Arrow binary values over existing bytes."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
