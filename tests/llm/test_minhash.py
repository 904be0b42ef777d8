"""Near duplicates by similarity of shingle sets against all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from feedcurator.llm import minhash

LOWER = {code: code + 32 for code in range(65, 91)}


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def edited(rng, text, share):
    """The text with some of its words replaced by made-up ones."""
    return " ".join(f"w{rng.random()}" if rng.random() < share else word for word in text.split())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.choice((2, 5, 8)))) for _ in range(n))
    base = [prose(n) for n in (4, 5, 6, 60, 300, 900)]
    texts = [*base, *base, None, "", "  \n", "One", "one", base[4].upper(), base[4] + " more", prose(30_000)]
    texts += [edited(rng, base[i], share) for i in (3, 4, 5) for share in (0.002, 0.005, 0.01, 0.015, 0.02, 0.03) for _ in range(6)]
    made = [(i, text, "x", "y") for i, text in enumerate(texts)]
    return [*made, made[4], (None, base[5], None, None), (None, prose(9), None, None), (None, None, None, None)]


@pytest.mark.parametrize("block", [512, 8])
def test_groups_match_all_pairs(spark, rows, block):
    sets = [shingles(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    near = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= 85 * len(a | b)] or [i] for i, a in enumerate(sets)]
    for _ in rows:
        group = [min(group[j] for j in own) for own in near]
    ids = lambda own: [row[0] for row, g in zip(rows, group) if g == own and row[0] is not None]
    want = [(row[0], len(own), min(ids(g), default=None)) for row, own, g in zip(rows, sets, group)]
    table = spark.createDataFrame(rows, "doc_id long, text string, keys string, digest string")
    found = minhash.near_duplicate_sets(table, block=block).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted([(*row, row[0] == row[2]) for row in want], key=key)
    assert 20 < len(set(group)) < len(rows) - 20


def test_empty_table(spark):
    assert minhash.near_duplicate_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shares_of_equal_coordinates_estimate_similarity():
    rng = np.random.default_rng(1)
    common, own = rng.integers(0, 2**64, 400, np.uint64), rng.integers(0, 2**64, 200, np.uint64)
    both = np.concatenate([common, own[:100], common, own[100:]])
    signature = minhash.signatures(both, np.array([0, 500]), 2000)
    assert abs((signature[:, 0] == signature[:, 1]).mean() - 400 / 600) < 0.05


def test_permutation_meets_every_place_once():
    places = np.arange(1 << 16, dtype=np.uint32) * np.uint32(65537)
    assert len(np.unique(minhash.permute(places.copy(), 5, np.empty_like(places)))) == len(places)


def test_shingles_are_those_of_the_words():
    texts = ["a b c d e f a b c d e", "A b", None, "", "a b c d e", "a b c d e f"]
    hashes, starts = minhash.shingle_hashes(pa.array(texts), 5)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(starts, starts[1:])]
    assert [len(x) for x in sets] == [len(shingles(text)) for text in texts] and sets[4] < sets[5] < sets[0]
