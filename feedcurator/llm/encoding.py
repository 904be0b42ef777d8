"""Token ids of whole texts, encoding each distinct stretch of text once.

A byte-pair tokenizer of the ``tokenizers`` library first splits a text by a pattern
and then merges inside each part. No part reaches from a character that is not white
space into white space, or from a letter into punctuation, so a text may be cut there
without changing its ids. Natural text repeats its words, so a task encodes the distinct
stretches of its texts with the library and assembles the ids of the texts from them.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from feedcurator.llm.text import binary_array, byte_table, text_bytes

#: Distinct stretches remembered by a worker before it starts afresh.
REMEMBERED = 1_000_000

_SPACE = byte_table((0x09, 0x0D), (0x20, 0x20))
_LETTER = byte_table((0x41, 0x5A), (0x61, 0x7A))
#: White space and punctuation, but for the bar, which special tokens hold after a letter.
_CAN_CUT = byte_table((0x09, 0x0D), (0x20, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E))
_SPACE_LIKE = byte_table((0x09, 0x0D), (0x1C, 0x20))
#: Last and last-but-one UTF-8 bytes of the white space characters beyond ASCII.
_WIDE_LAST = byte_table((0x80, 0x8A), (0x9F, 0xA0), (0xA8, 0xA9), (0xAF, 0xAF))
_WIDE_BEFORE = byte_table((0x80, 0x81), (0x9A, 0x9A), (0xC2, 0xC2))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut where a part of the tokenizer's pattern surely ends.

    Returns the stretches and the index of each text's first one. Where a preceding byte
    might belong to white space there is no cut; that is always safe.
    """
    data, offsets = text_bytes(texts)
    places = np.flatnonzero(_CAN_CUT[data])
    places = places[places > 0]
    last, before = data[places - 1], data[np.maximum(places - 2, 0)]
    after_word = ~(_SPACE_LIKE[last] | (_WIDE_LAST[last] & _WIDE_BEFORE[before]))
    places = places[np.where(_SPACE[data[places]], after_word, _LETTER[last])]
    cut = np.zeros(len(data), dtype=bool)
    cut[places] = True
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    cuts = np.flatnonzero(cut)
    return binary_array(np.append(cuts, len(data)), data), np.searchsorted(cuts, offsets)


class Encoder:
    """Encodes batches of texts to ids with a tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (unsigned 32-bit), and where each text starts."""
        parts, first = stretches(texts)
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        if new := [x for x in distinct if x not in known]:
            found = self.tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)
            known.update((x, array("I", e.ids).tobytes()) for x, e in zip(new, found))
        ids = pa.array([known[x] for x in distinct], pa.binary()).take(coded.indices)
        data, offsets = _binary_bytes(ids)
        return data.view("<u4"), offsets[first] // 4


def _binary_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    if values.buffers()[2] is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    return np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker and file, so its memory serves all tasks of the worker."""
    return Encoder(path)
