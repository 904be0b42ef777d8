"""Merkle manifest against a plain tree built level by level."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from feedcurator.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[1], row[2], row[3], text)
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def levels(nodes):
    """All levels of a tree, lowest first."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, place):
    for row in tree[:-1]:
        start = place - place % 3
        yield row[start:place], row[place + 1 : start + 3]
        place //= 3


def expected(rows):
    by_source = {}
    for row in sorted(rows, key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, leaf(row, row[4]))):
        by_source.setdefault(row[1], []).append(row)
    trees = [levels([leaf(row, row[4]) for row in own]) for own in by_source.values()]
    over = levels([tree[-1][0] for tree in trees])
    for i, (own, tree) in enumerate(zip(by_source.values(), trees)):
        for j, row in enumerate(own):
            path = [*siblings(tree, j), *siblings(over, i)]
            folded = leaf(row, row[4] and row[4].replace("\n", ""))
            for left, right in path:
                folded = digest(*left, folded, *right)
            proof = digest(*(x for sides in path for side in sides for x in side))
            yield row[0], tree[0][j], tree[-1][0], over[-1][0], proof, folded, folded == over[-1][0]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = [None, "", "a", "é", "z", *(f"s{i}" for i in range(9))]
    made = [(i, "big" if i % 3 else rng.choice(sources), rng.choice(("en", None)), rng.choice((None, i)), rng.choice((None, "", "a\nb", f"é{i}")), "x") for i in range(400)]
    return [*made, made[7], made[7], (None, "big", None, None, None, None), (None, None, "en", 1, "\n", "x"), (900, "alone", "en", 3, "a\n" * 50_000, "x")]


@pytest.mark.parametrize("height", [7, 2])
def test_proofs_match_a_plain_tree(spark, scratch, rows, height):
    table = spark.createDataFrame(rows, SCHEMA)
    made = merkle.write_manifest(table, os.path.join(scratch, "manifest"), {"text": F.replace("text", F.lit("\n"), F.lit(""))}, height)
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, merkle.verify(made).collect()), key=key) == sorted(expected(rows), key=key)


@pytest.mark.parametrize("count", [0, 1])
def test_tables_without_a_second_row(spark, scratch, rows, count):
    made = merkle.write_manifest(spark.createDataFrame(rows[:count], SCHEMA), os.path.join(scratch, "manifest"))
    found = merkle.verify(made).collect()
    assert len(found) == count and all(row.verified and row.leaf == row.root for row in found)


@pytest.mark.parametrize("levels_", range(1, 9))
def test_addresses_fill_a_block_once_and_keep_subtrees_together(levels_):
    places = [merkle.addresses(levels_, depth) for depth in range(levels_)]
    assert sorted(x for own in places for x in own.tolist()) == list(range(merkle.nodes_in(levels_)))
    upper = levels_ // 2
    assert all(own.max() < merkle.nodes_in(upper) for own in places[:upper])
