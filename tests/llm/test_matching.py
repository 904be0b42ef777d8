"""Near duplicates, shared passages, benchmark windows and nearest vectors against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from feedcurator.llm import contamination, passages, simhash, top_k

LOWER = {code: code + 32 for code in range(65, 91)}
SCHEMA = "doc_id long, text string, items string"


def prose(rng, n):
    """Made-up words; short ones come up often."""
    return " ".join("".join(rng.choices("abcdeé", k=rng.choice((1, 2, 5, 8)))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    base = [prose(rng, n) for n in (3, 40, 200, 400)]
    shared = prose(rng, 70)
    texts = [*base, *base, None, "", "One", base[2] + " more", base[3].upper(), *(f"{prose(rng, 60)} {shared}\n{prose(rng, 30)}" for _ in range(6))]
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(3, base[3], "x"), (None, base[1], None)], SCHEMA)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents):
    rows = [(row.doc_id, fingerprint(row.text)) for row in documents.collect()]
    for bits in (4, 12):
        group = list(range(len(rows)))
        for _ in rows:
            for i, (_, a) in enumerate(rows):
                group[i] = min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= bits)
        names = {g: min(doc for (doc, _), own in zip(rows, group) if own == g and doc is not None) for g in group}
        want = sorted((str(doc), f"{print_:016x}", names[g]) for (doc, print_), g in zip(rows, group))
        found = simhash.near_duplicates(documents, 4, bits).collect()
        assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == want


def test_one_document_of_each_group_stays(documents):
    kept = simhash.keep_one(documents, simhash.near_duplicates(documents)).where("doc_id is not null").collect()
    prints = [fingerprint(row.text) for row in kept]
    assert all((a ^ b).bit_count() > 4 for i, a in enumerate(prints) for b in prints[:i])
    assert [row.doc_id for row in kept if row.doc_id == 3] == [3]


def test_shared_passages_are_found_and_cut(documents):
    found = passages.shared_passages(documents)
    spans = {(row.doc_id, row.source_id): row for row in found.collect()}
    for doc in range(14, 19):  # after document 13, the first with the shared passage
        row = spans[doc, 13]
        assert 60 - 9 <= row.first_word <= 60 + 9 and 129 - 9 <= row.last_word <= 129 + 9
    assert not {13, 8, 9, 10} & {doc for doc, _ in spans}
    cut = {row.doc_id: row for row in passages.cut_passages(documents, found).collect()}
    assert len(cut[14].text.split()) <= 90 + 18 and cut[14]["items"] == "x"
    assert cut[13].text == documents.where("doc_id = 13").first().text
    assert 8 in cut and 9 in cut and passages.shared_passages(documents.limit(0)).count() == 0


def test_a_partial_quote_does_not_hide_whole_copies(spark):
    rng = random.Random(8)
    shared = prose(rng, 60).split()
    quote = " ".join(shared[:28])
    texts = [f"{prose(rng, 80)} {quote} {prose(rng, 80)}", *(f"{prose(rng, 70)} {' '.join(shared)} {prose(rng, 70)}" for _ in range(3))]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(row.doc_id, row.source_id) for row in found} == {(2, 1), (3, 1)}
    assert all(row.first_word <= 79 and row.last_word >= 120 for row in found)


def test_whole_copies_are_found_behind_quotes_and_frequent_lines(spark):
    rng = random.Random(9)
    shared, lines = prose(rng, 100).split(), [prose(rng, 35) for _ in range(4)]
    around = lambda text: f"{prose(rng, 60)} {text} {prose(rng, 60)}"
    texts = [around(" ".join(shared[30:70])), *(around(" ".join(shared)) for _ in range(3))]
    texts += [*map(around, lines), *(around(" ".join(lines)) for _ in range(2))]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(tuple(row)[:4] for row in found) == [(2, 60, 159, 1), (3, 60, 159, 1), (9, 60, 199, 8)]


def test_exact_passages_around_an_unshared_stretch_are_both_found():
    # Two passages of ten shared seeds each, and six seeds between them that differ.
    seed = np.array([*range(3, 13), *range(19, 29)])
    matches = {"seed": seed, "source_seed": seed + 2, "word": 5 * seed, "source_word": 5 * seed + 10}
    found = sorted(passages.passages_of(matches, 50, 0.8))
    assert found == [(15, 64, 25, 74, 1.0), (95, 144, 105, 154, 1.0)]


def test_passages_have_exact_ends_and_length(spark):
    rng = random.Random(12)
    texts, shared = [], {49: prose(rng, 49), 50: prose(rng, 50), 90: prose(rng, 90)}
    for _ in range(2):
        texts += [f"{prose(rng, 60)} start{len(texts)} {shared[n]} end{len(texts)} {prose(rng, 60)}" for n in shared]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(tuple(row)[:6] for row in found) == [(4, 61, 110, 1, 61, 110), (5, 61, 150, 2, 61, 150)]


def test_loose_copies_chain_across_edits():
    rng = random.Random(5)
    a = list(range(0, 300, 5))
    b = [x + 1000 + (3 if x > 150 else 0) for x in a]
    noise = [(rng.randrange(300), rng.randrange(5000)) for _ in range(5)]
    xs, ys = (np.array([*own, *(n[i] for n in noise)]) for i, own in enumerate((a, b)))
    best = max(passages.chain(xs, ys), key=len)
    assert set(range(len(a))) <= set(best.tolist())


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_contamination_matches_plain_search(spark, documents, pass_bytes):
    texts = [row.text or "" for row in documents.orderBy("doc_id").collect()]
    words = texts[4].split()
    items = [(1, " ".join(words[:2])), (20, texts[3]), (3, ""), (4, None), (5, "no such, words"), (None, "one"), (20, "ONE"), (7, texts[-1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    want = []
    for row in documents.collect():
        own, hit, names = split(row.text), set(), set()
        for name, text in items:
            item = split(text)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add("" if name is None else str(name))
        want.append((str(row.doc_id), len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    found = contamination.find_contamination(documents, benchmark, 10, pass_bytes).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)


def test_nearest_vectors_match_all_products(spark):
    rng = random.Random(7)
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(40)]) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, vectors[7][1]), (302, None), (303, [float("nan")] * 40), (304, [None] * 40), (None, vectors[0][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    rows = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in table.collect() if r.vec_id is not None and r.vec_id < 302}
    want = set()
    for query in range(0, 302, 50):
        scores = sorted((-sum(x * y for x, y in zip(rows[query], own)), i) for i, own in rows.items() if i != query)
        want |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])}
    for size in (20_000, 3):
        found = top_k.nearest(table, table.where("vec_id % 50 = 0"), k=5, pass_queries=size)
        assert {tuple(r) for r in found.collect()} == want
    assert top_k.nearest(table.limit(0), table.limit(0)).count() == 0
