"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints form one class, so copies are never compared with each other. Of each
class's 64-bit fingerprint, the set bits of every two-bit segment are counted. The
Manhattan distance of two such vectors of counts is never above the number of bits in which
the fingerprints differ. The segments are dealt into one group more than the allowed number
of bits; two fingerprints that link must then have the same counts in at least one group,
which is the cell of the grid they are joined in. Within a cell the Manhattan distance of
all counts rules out most pairs, and the fingerprints themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcurator.llm.components import connected_components
from feedcurator.llm.text import return_memory, slices, split_words
from feedcurator.session import work_dir

#: Seed of the shingle hashes.
SEED = 42
#: Text fingerprinted at once, which bounds the memory of a task.
SLICE = 1 << 20
#: The lower bit of every two-bit segment.
LOW_BITS = 0x5555555555555555


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprint of each text as a signed 64-bit integer; zero for a text without words."""
    from xxhash import xxh64_intdigest

    words = split_words(texts)
    counts = np.diff(words.first)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), words.values), b" ")
    sizes = pc.binary_length(words.values).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    result = np.zeros(len(texts), np.uint64)
    hashes, first = [], [0]
    for text, a, b in zip(joined, words.first.tolist(), words.first[1:].tolist()):
        if b > a:
            data, shift = text.as_py(), starts[a]
            begins = (starts[a : max(b - shingle + 1, a + 1)] - shift).tolist()
            stops = (ends[min(a + shingle, b) - 1 : b] - shift).tolist()
            hashes.extend(map(xxh64_intdigest, [data[i:j] for i, j in zip(begins, stops)], repeat(SEED)))
            first.append(len(hashes))
    if hashes:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, first[:-1], axis=0, dtype=np.int64)
        set_bits = 2 * ones > np.diff(first)[:, None]
        result[counts > 0] = np.packbits(set_bits, axis=1).view(">u8").ravel()
    return result.view(np.int64)


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each two-bit segment, in place of the segment."""
    low = fingerprint.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def manhattan(a: Column, b: Column) -> Column:
    """Sum of the differences of two vectors of segment counts."""
    x = a.bitwiseXOR(b)
    low = x.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.bit_count(low) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(low)))


def link_fingerprints(classes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs a < b of the distinct fingerprints in column ``fp`` that differ in at most ``max_bits`` bits."""
    groups = max_bits + 1
    masks = [sum(3 << 2 * segment for segment in range(group, 32, groups)) for group in range(groups)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    counts = segment_counts(F.col("fp"))
    cells = F.array(*(F.struct(F.lit(i).alias("i"), counts.bitwiseAND(F.lit(mask)).alias("cell")) for i, mask in enumerate(signed)))
    points = classes.select("fp", counts.alias("counts"), F.inline(cells))
    a, b = points.alias("a"), points.alias("b")
    near = (
        (F.col("a.i") == F.col("b.i"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (manhattan(F.col("a.counts"), F.col("b.counts")) <= max_bits)
        & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits)
    )
    return a.join(b, near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups the ``doc_id``, ``text`` rows whose fingerprints are linked.

    Words end at ASCII white space and A-Z are lower-cased; a shorter text is one shingle.
    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    reachable over links. Null and empty texts have the fingerprint zero and link like any
    other. Repeated rows each get their row; a null doc_id is grouped, but never names a
    component unless nothing else does. Other columns are ignored.
    """
    spark = documents.sparkSession

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fingerprints(batch["text"], shingle))], names=["doc_id", "fp"])
        return_memory()

    path = work_dir(spark, "fingerprints")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.mapInArrow(hashed, "doc_id long, fp long").write.parquet(path)
    prints = spark.read.parquet(path)
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(link_fingerprints(classes, max_bits)).withColumnRenamed("a", "fp")
    rooted = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").select("fp", "component_id")
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(named, "fp").select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def keep_one(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each group that :func:`near_duplicates` found: that with its smallest doc_id.

    All columns stay. Of rows that share that doc_id, one stays. Rows without a doc_id stay,
    as nothing tells them apart.
    """
    members = groups.where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    others = members.where("doc_id <> first or n > 1").select("doc_id")
    repeated = members.where("doc_id = first and n > 1").select("doc_id")
    once = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return documents.join(others, "doc_id", "left_anti").unionByName(once)
