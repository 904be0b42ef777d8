"""Token-id files: bit-plane shuffled, compressed blocks with a chunk index.

Documents are put in ascending id order, encoded, and laid end to end. Every shard (one
Spark partition) is cut into blocks of a fixed number of ids. A block's ids are
transposed into byte planes, so that the rarely changing high bytes of many ids lie side
by side, and each plane is compressed with zstandard on its own. A row of the index
names its shard, its place there and the documents that reach into it, so a reader can
open one document without decoding the rest.

The blocks are rows of a Parquet folder. Spark commits its files as a whole, so a lost
executor or a repeated task leaves no partial or double block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcurator.llm.encoding import encoder
from feedcurator.llm.text import slices

BLOCK_IDS = 1 << 16
BLOCK_SCHEMA = (
    "shard int, block int, start long, n_ids int, planes array<binary>, "
    "documents array<struct<doc_id: long, start: long, n_tokens: long>>"
)
_DOCUMENT = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of unsigned 32-bit ids, lowest byte first, each compressed."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` packed."""
    unpack = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpack.decompress(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encodes ``doc_id``, ``text`` rows and writes their blocks to the new folder ``path``.

    ``end_id`` follows every document. A null text counts as empty and keeps its end id;
    a null doc_id sorts first; rows that share a doc_id stay separate documents, next to
    each other. An empty table gives an empty folder of blocks. Other columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, begin = TaskContext.get().partitionId(), 0, 0
        ids = np.zeros(0, "<u4")
        names, starts, sizes = pa.array([], pa.int64()), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def packed(part: np.ndarray) -> pa.RecordBatch:
            inside = int(np.searchsorted(starts, begin + len(part)))
            index = pa.StructArray.from_arrays(
                [names[:inside], pa.array(starts[:inside]), pa.array(sizes[:inside])], fields=list(_DOCUMENT)
            )
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([block], pa.int32()),
                    pa.array([begin], pa.int64()),
                    pa.array([len(part)], pa.int32()),
                    pa.array([to_planes(part)], pa.list_(pa.binary())),
                    pa.ListArray.from_arrays(pa.array([0, inside], pa.int32()), index),
                ],
                names=["shard", "block", "start", "n_ids", "planes", "documents"],
            )

        for batch in slices(batches):
            new, offsets = encoder(tokenizer).encode(batch["text"])
            starts = np.append(starts, begin + len(ids) + offsets[:-1] + np.arange(batch.num_rows))
            sizes = np.append(sizes, np.diff(offsets) + 1)
            names = pa.concat_arrays([names, batch["doc_id"]])
            ids = np.append(ids, np.insert(new, offsets[1:], end_id))
            while len(ids) >= block_ids:
                yield packed(ids[:block_ids])
                ids, block, begin = ids[block_ids:], block + 1, begin + block_ids
                done = int(np.searchsorted(starts + sizes, begin, side="right"))
                names, starts, sizes = names[done:], starts[done:], sizes[done:]
        if len(ids):
            yield packed(ids)

    tie = F.xxhash64("text")
    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id", tie)
        .sortWithinPartitions("doc_id", tie)
    )
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "uncompressed").parquet(path)


def joined_crc32(parts: list[tuple[int, int]]) -> int:
    """CRC-32 of bytes laid end to end, from the (length, CRC-32) of each part."""
    total = 0
    for length, crc in parts:
        zeros = bytes(length)
        total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros) ^ crc
    return total


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the files of ``path``, and a checksum of its stored ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers). Each block is decoded by itself;
    checksums of documents that cross blocks are joined from those of their parts.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, found = from_planes(row["planes"]), []
                for doc in row["documents"]:
                    a = max(doc["start"] - row["start"], 0)
                    b = min(doc["start"] + doc["n_tokens"] - row["start"], len(ids))
                    found.append(doc | {"shard": row["shard"], "at": row["start"] + a, "bytes": 4 * (b - a), "crc": zlib.crc32(ids[a:b])})
                yield pa.RecordBatch.from_pylist(found, schema=part_schema)

    part_schema = pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens")]
        + [("shard", pa.int32()), ("at", pa.int64()), ("bytes", pa.int64()), ("crc", pa.int64())]
    )

    @F.pandas_udf("long")
    def whole_crc(parts):
        return parts.map(lambda own: joined_crc32([(x["bytes"], x["crc"]) for x in own]))

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard, so one task can add them up.
    shards = (
        blocks.groupBy("shard")
        .agg(F.max(F.col("start") + F.col("n_ids")).alias("size"))
        .select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    )
    whole = (
        blocks.mapInArrow(parts, "doc_id long, start long, n_tokens long, shard int, at long, bytes long, crc long")
        .groupBy("shard", "start", "doc_id", "n_tokens")
        .agg(F.sort_array(F.collect_list(F.struct("at", "bytes", "crc"))).alias("parts"))
    )
    return whole.join(shards, "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", whole_crc("parts").alias("ids_crc32")
    )
