"""Token files, token counts and packing against direct encoding of the whole texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from feedcurator.llm import packing, token_counts, token_files
from feedcurator.llm.encoding import encoder, tokenizer_file

# Made-up texts with the cases that split tokenizer patterns: runs of white space, wide
# spaces, contractions, special tokens, characters beyond ASCII.
TEXTS = [
    "", None, "a", " a  b", "x\t y\n z", "é à  ù　 k", "a\x1c b", "foo<|endoftext|> bar  <|endoftext|>  x", "  ", "\n\n a",
    "don't 's 've", "Σ ΑΣ.", "e ́x", "…  …", "\u0085 a\u0085 b", "The end. The end, again; and Again!", "word " * 3000, "x" * 5000,
]
SCHEMA = "doc_id long, text string, extra string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i // 2 if i % 5 == 0 else i, text, "kept out") for i, text in enumerate(TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(name, text, end):
    found = encoder(tokenizer_file(name)).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], "<u4")


def key(rows):
    return sorted(rows, key=lambda row: tuple((x is not None, x or 0) for x in row))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_equals_whole_texts(name):
    found, offsets = encoder(tokenizer_file(name)).encode(pa.array(TEXTS))
    for text, a, b in zip(TEXTS, offsets, offsets[1:]):
        assert found[a:b].tolist() == ids(name, text, 0)[:-1].tolist()


def test_token_files_give_back_every_id(spark, documents, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(documents, path, tokenizer_file("word_bpe_49k.json"), end_id=2, block_ids=1000)
    found = token_files.read_token_files(spark, path).collect()
    want = [(r.doc_id, len(x), zlib.crc32(x)) for r in documents.collect() for x in [ids("word_bpe_49k.json", r.text, 2)]]
    assert key((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == key(want)
    found.sort(key=lambda r: r.start)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda x: -1 if x is None else x)


def test_planes_round_trip():
    values = np.random.default_rng(0).integers(0, 1 << 32, 777, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(values)) == values).all()


def test_pieces_fill_sequences_without_gaps(documents):
    found = packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=512).collect()
    want = []
    for row in documents.collect():
        own = ids("byte_bpe_50k.json", row.text, 0)
        cuts = [0, *range((len(own) - 1) % 512 + 1, len(own) + 1, 512)]
        want += [(row.doc_id, i, a, b - a, zlib.crc32(own[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert key((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == key(want)
    ends = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 512
    whole = packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=512, with_ids=True).collect()
    assert key(row[:7] for row in whole) == key(map(tuple, found))
    assert all(zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 and len(row.ids) == row.length for row in whole)


def test_patterns_pack_within_a_thousandth_of_the_bound():
    lengths = np.minimum(2048, np.random.default_rng(1).lognormal(6.5, 0.9, 50_000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=2049)
    plan = packing.plan_sequences(counts)
    sequence, _ = plan.place(np.repeat(np.arange(2049), counts), np.concatenate([np.arange(n) for n in counts]))
    assert sequence.max() + 1 <= 1.001 * lengths.sum() / 2048 + 1


def test_token_counts_match_the_library(documents):
    path = tokenizer_file("piece_bpe_32k.model")
    plain = token_counts.model(path)
    for chunk in (1 << 16, 300):
        found = token_counts.count_tokens(documents, path, limit=100, chunk=chunk).collect()
        want = [(r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or ""))) for r in documents.collect()]
        assert key((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == key(want)
        assert all(r.over_limit == (r.n_tokens > 100) for r in found)


def test_empty_tables_give_no_rows(spark, documents, scratch):
    none = documents.limit(0)
    token_files.write_token_files(none, f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
