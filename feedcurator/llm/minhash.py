"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. One permutation deals the shingles out over a
circle of 2**32 places; a second one, turned by one more place each time, ranks them anew, and
the smallest rank is a coordinate of the signature. So two permutations stand for as many as a
signature has coordinates. Bands of coordinates put sets that may be similar into the same
bucket. There their whole sets are compared, and only real similarity links them.

Equal sets form one class and are never compared. Large buckets are dealt into blocks, and
each pair of blocks is compared by one matrix product, of which no more links come out than
the block has documents. So no task holds a whole bucket, and no table holds all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcurator.llm.components import connected_components
from feedcurator.llm.passages import word_hashes
from feedcurator.llm.text import slices, split_words
from feedcurator.session import work_dir

#: Bands and coordinates in each: of pairs with a similarity of 0.85, one in 80,000 shares no band.
BANDS, ROWS = 24, 6
#: Most documents of a bucket that are compared at once are those of two blocks of this size.
BLOCK = 512
#: Shared shingles in one matrix product.
COLUMNS = 4096
#: Text handled at once.
SLICE = 1 << 20
#: Bits of the filter for the texts to be read again; 64 make up a row of the broadcast table.
FILTER_BITS = 1 << 24


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, end to end, and where each text starts.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    words = split_words(texts)
    hashes, first = word_hashes(words.values), words.first
    text, n = np.repeat(np.arange(len(texts)), np.diff(first)), len(hashes)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        own = (mixed[: n - i] ^ hashes[i:]) * np.uint64(0x9E3779B97F4A7C15)
        own ^= own >> np.uint64(29)
        mixed[: n - i] = np.where(text[: n - i] == text[i:], own, mixed[: n - i])
    starts = np.arange(n) <= np.maximum(first[1:] - size, first[:-1])[text]
    mixed, text = mixed[starts], text[starts]
    order = np.lexsort((mixed, text))
    mixed, text = mixed[order], text[order]
    distinct = np.ones(len(mixed), bool)
    distinct[1:] = (mixed[1:] != mixed[:-1]) | (text[1:] != text[:-1])
    return mixed[distinct], np.searchsorted(text[distinct], np.arange(len(texts) + 1))


def permute(places: np.ndarray, key: int, spare: np.ndarray) -> np.ndarray:
    """A permutation of the 2**32 places of the circle, worked out in place."""
    np.bitwise_xor(places, np.uint32(key), out=places)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        np.right_shift(places, np.uint32(shift), out=spare)
        np.bitwise_xor(places, spare, out=places)
        np.multiply(places, np.uint32(factor), out=places)
    return places


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """Signature of each set (columns), of which ``starts`` has the first hash; none may be empty."""
    spare = np.empty(len(hashes), np.uint32)
    dealt = permute((hashes >> np.uint64(32)).astype(np.uint32), 0x3C6EF372, spare)
    turned, found = np.empty_like(dealt), np.empty((coordinates, len(starts)), np.uint32)
    for turn in range(coordinates):
        np.add(dealt, np.uint32(turn), out=turned)
        np.minimum.reduceat(permute(turned, 0x1B873593, spare), starts, out=found[turn])
    return found


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each set (rows) and band, different between bands."""
    rows = signature.reshape(bands, -1, signature.shape[1]).astype(np.uint64)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], signature.shape[1], axis=1)
    for row in rows.swapaxes(0, 1):
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64).T


def sketch(shingle: int, bands: int, rows: int):
    """Arrow task from (doc_id, text) to the size, the digest and the band keys of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in slices(batches, size=SLICE):
            hashes, starts = shingle_hashes(batch["text"], shingle)
            sizes = np.diff(starts)
            digests = [xxh3_128_digest(hashes[a:b]) if b > a else None for a, b in zip(starts, starts[1:])]
            keys = band_keys(signatures(hashes, starts[:-1][sizes > 0], bands * rows), bands) if len(hashes) else np.zeros(0, np.int64)
            offsets = np.append(0, np.cumsum(bands * (sizes > 0)))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel()))
            columns = [batch["doc_id"], pa.array(sizes), pa.array(digests, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "keys"])

    return run


def whole_sets(shingle: int):
    """Arrow task from texts to the digest and all hashes of each one's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in slices(batches, size=SLICE):
            hashes, starts = shingle_hashes(batch["text"], shingle)
            sets = [hashes[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(map(xxh3_128_digest, sets), pa.binary()), pa.array(sets, pa.binary())], names=["digest", "hashes"])

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Places (a, b) of sets that similarity joins, also over others: one for each set but the first of a group."""
    sizes = np.array([len(x) for x in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    starts = np.flatnonzero(np.append(True, items[1:] != items[:-1]))
    times = np.diff(np.append(starts, len(items)))
    shared = np.repeat(times > 1, times)
    column, owner = np.repeat(np.cumsum(times > 1) - 1, times)[shared], owner[shared]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        own = slice(*np.searchsorted(column, (at, at + COLUMNS)))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[own], column[own] - at] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    found, left = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        reached = np.zeros(len(sets), bool)
        new = np.arange(len(sets)) == first if left[first] else reached
        while new.any():
            reached |= new
            new = linked[new].any(axis=0) & ~reached
        left &= ~reached
        found += [(first, other) for other in np.flatnonzero(reached) if other != first]
    return found


def compare_blocks(percent: int):
    """Arrow task over sorted rows (key, i, j, digest, hashes): links inside each pair of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("key", "i", "j", "digest", "hashes"))))
        for _, block in groupby(rows, key=lambda row: row[:3]):
            digests, sets = zip(*(row[3:] for row in block))
            links = linked_sets([np.frombuffer(x, np.uint64) for x in sets], percent)
            ends = [pa.array([digests[link[side]] for link in links], pa.binary()) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return run


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Buckets (key, n) with more than one class; of those with the same members in several bands, one."""
    members = F.count("*").alias("n"), F.bit_xor(F.xxhash64("digest")).alias("x"), F.bit_xor(F.xxhash64("digest", F.lit(1))).alias("y")
    buckets = keys.groupBy("key").agg(*members).where("n > 1")
    return buckets.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key", "n")


def possibly_in(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``documents`` whose doc_id is in ``wanted``, and a few others.

    A filter of FILTER_BITS bits is broadcast, whatever the number of ids, so texts that are
    surely not wanted are dropped where they are read. The more ids, the less it drops.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    row, bit = F.shiftright(place, 6).alias("row"), F.pmod(place, F.lit(64)).cast("int").alias("bit")
    bits = wanted.select(row, bit).groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    placed = documents.select("*", row, bit)
    return placed.join(F.broadcast(bits), "row").where("shiftright(bits, bit) & 1 = 1").select(documents.columns)


def similar_classes(documents: DataFrame, classes: DataFrame, shingle: int, percent: int, block: int) -> DataFrame:
    """Links (a, b) between the digests of different sets, enough to join all that are similar.

    ``classes``: digest, keys and the doc_id of one document with that set.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "buckets")
    keys = classes.select("doc_id", "digest", F.explode("keys").alias("key"))
    keys.join(shared_buckets(keys), "key").write.parquet(path)
    members = spark.read.parquet(path)
    texts = possibly_in(documents, members.select("doc_id").distinct())
    sets = texts.select("text").mapInArrow(whole_sets(shingle), "digest binary, hashes binary").dropDuplicates(["digest"])
    # Every member meets the blocks of its bucket, its own among them, in a pair named by both.
    blocks = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("digest"), blocks)
    dealt = members.select("key", "digest", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pairs = dealt.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "digest")
    compared = pairs.join(sets, "digest").select("key", "i", "j", "digest", "hashes")
    sorted_ = compared.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return sorted_.mapInArrow(compare_blocks(percent), "a binary, b binary")


def near_duplicate_sets(documents: DataFrame, shingle: int = 5, percent: int = 85, bands: int = BANDS, rows: int = ROWS, block: int = BLOCK) -> DataFrame:
    """Groups the rows (doc_id, text) whose shingle sets share ``percent`` of their union, also over others.

    Words end at ASCII white space and A-Z are lower-cased; a text with fewer than ``shingle``
    words is one shingle. Returns doc_id, n_shingles (size of the set), component_id (the
    smallest doc_id reachable) and kept (whether that is the document itself). Null and empty
    texts have no shingles and stand alone. Repeated rows each get their row; a null doc_id is
    grouped, but names a component only if nothing else does. Other columns are ignored.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "sketches")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, digest binary, keys array<long>"
    texts.mapInArrow(sketch(shingle, bands, rows), schema).write.parquet(path)
    sketches = spark.read.parquet(path)
    full = sketches.where("digest is not null")
    smallest = full.groupBy("digest").agg(F.min("doc_id").alias("smallest"))
    classes = full.groupBy("digest").agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("doc_id"))
    roots = connected_components(similar_classes(texts, classes, shingle, percent, block)).withColumnRenamed("a", "digest")
    rooted = smallest.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component")), "root").select("digest", "component")
    found = sketches.join(named, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    found = found.select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
