"""Exact k-means with the dimensions dealt out: each task works with a slice of the centroids.

Vectors are stored as column blocks, some dimensions of some thousand vectors each. In a
round, every block gives the exact distances of its vectors to its slice of the centroids,
the blocks of the same vectors are added up, and the smallest sum names the cluster. Then
every slice of the centroids is replaced by the means of its own columns. The blocks are
bucketed by vector, so they are written once and never shuffled again; only distances and
cluster numbers move.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcurator.session import work_dir

#: Dimensions of a column block.
SHARD = 16
RESULT_SCHEMA = "vec_id long, cluster int, distance long"


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has all its components, none null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def whole(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component; refuses vectors (rows) whose squared distances could leave 64 bits."""
    scaled, most = np.floor(scale * values.astype(np.float64)), (2**63 / values.shape[1]) ** 0.5 / 2
    if np.abs(scaled).max(initial=0) >= min(most, 2**31):
        raise ValueError(f"components beyond {most / scale:.0f} have no exact distance in 64 bits")
    return scaled.astype(np.int32)


def cut_blocks(dimensions: int, scale: int):
    """Arrow task that turns rows (vec_id, embedding) into column blocks; the first of each part has the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in zip(count(TaskContext.get().partitionId() << 33), batches):
            values = whole(batch["embedding"].flatten().to_numpy().reshape(-1, dimensions), scale)
            blocks = [np.ascontiguousarray(values[:, at : at + SHARD]).tobytes() for at in range(0, dimensions, SHARD)]
            ids = pa.ListArray.from_arrays([0, *[batch.num_rows] * len(blocks)], batch["vec_id"])
            columns = [pa.array([part] * len(blocks)), pa.array(range(len(blocks)), pa.int32()), ids, pa.array(blocks)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "shard", "ids", "columns"])

    return cut


def block_distances(centroids: np.ndarray):
    """Arrow task from column blocks to the squared distances of their vectors to a slice of the centroids."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, columns in zip(*(batch[name].to_pylist() for name in ("part", "shard", "columns"))):
                own = centroids[:, shard * SHARD : (shard + 1) * SHARD]
                vectors = np.frombuffer(columns, np.int32).reshape(-1, own.shape[1])
                distances = np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in own], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([distances.tobytes()])], names=["part", "distances"])

    return measure


def assign(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Cluster and distance of every vector, by part; the smaller cluster number wins ties."""

    def nearest(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in group["distances"].to_pylist()).reshape(-1, len(centroids))
        clusters = np.argmin(total, axis=1)
        found = clusters.astype(np.int32).tobytes(), total[np.arange(len(total)), clusters].tobytes()
        return pa.table([group["part"].slice(0, 1), *(pa.array([x]) for x in found)], ["part", "clusters", "distances"])

    distances = blocks.select("part", "shard", "columns").mapInArrow(block_distances(centroids), "part long, distances binary")
    return distances.groupBy("part").applyInArrow(nearest, "part long, clusters binary, distances binary")


def slice_means(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every slice of the centroids as the floored means of its own columns; empty clusters stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        sizes = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for shard, columns, clusters in zip(*(batch[name].to_pylist() for name in ("shard", "columns", "clusters"))):
                own = slice(shard * SHARD, (shard + 1) * SHARD)
                labels = np.frombuffer(clusters, np.int32)
                vectors = np.frombuffer(columns, np.int32).reshape(len(labels), -1)
                for cluster in np.unique(labels):
                    sums[cluster, own] += vectors[labels == cluster].sum(axis=0, dtype=np.int64)
                    sizes[cluster, own] += (labels == cluster).sum()
        cluster, dimension = np.nonzero(sizes)
        columns = [cluster, dimension, sums[cluster, dimension], sizes[cluster, dimension]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["cluster", "dimension", "total", "size"])

    joined = blocks.select("part", "shard", "columns").join(assigned.select("part", "clusters"), "part")
    added = joined.mapInArrow(add, "cluster long, dimension long, total long, size long").groupBy("cluster", "dimension")
    means = added.agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
    means = means.select("cluster", "dimension", F.expr("(total - pmod(total, size)) div size"))
    moved = centroids.copy()
    for cluster, dimension, mean in means.collect():  # one row for each component of a centroid
        moved[cluster, dimension] = mean
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, dimensions: int = 64) -> DataFrame:
    """Clusters the rows (vec_id, embedding) around ``k`` centroids.

    Components x become floor(scale * x). The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``. After ``rounds`` updates, or once nothing moves,
    every vector is assigned to its nearest centroid. Returns vec_id, cluster, distance
    (squared), cluster_inertia, inertia (distances summed over the cluster and over all) and
    centroid_sha256 (of the centroid's components, joined by commas).

    Vectors that are null, of another length, or hold null or non-finite components are left
    out. Repeated rows each count; rows without an id are clustered, but start no cluster
    while others can. With fewer than ``k`` vectors, each starts one. Other columns are ignored.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "clusters")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(usable(F.col("embedding"), dimensions))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(chance.asc_nulls_last(), "embedding").limit(k).collect()
    centroids = whole(np.array([row["embedding"] for row in first]).reshape(-1, dimensions), scale).astype(np.int64)

    table = f"column_blocks_{uuid4().hex}"
    blocks = rows.mapInArrow(cut_blocks(dimensions, scale), "part long, shard int, ids array<long>, columns binary")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.repartition(buckets, "part").write.bucketBy(buckets, "part").option("path", f"{path}/blocks").saveAsTable(table)
    try:
        blocks = spark.table(table)
        for _ in range(rounds if first else 0):
            moved = slice_means(blocks, assign(blocks, centroids), centroids)
            if (moved == centroids).all():
                break
            centroids = moved
        named = blocks.where("shard = 0").select("part", "ids").join(assign(blocks, centroids), "part")
        named.mapInArrow(single_vectors, RESULT_SCHEMA).write.parquet(f"{path}/assigned")
    finally:
        spark.sql(f"DROP TABLE {table}")  # the catalog's entry; its files stay with the other work files
    assigned = spark.read.parquet(f"{path}/assigned")

    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    shas = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = [(i, inertia[i], sum(inertia.values()), sha) for i, sha in enumerate(shas) if i in inertia]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def single_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each vector of the assigned parts."""
    for batch in batches:
        for i in range(batch.num_rows):
            clusters, distances = (np.frombuffer(batch[name][i].as_py(), kind) for name, kind in (("clusters", np.int32), ("distances", np.int64)))
            yield pa.RecordBatch.from_arrays([batch["ids"][i].values, pa.array(clusters), pa.array(distances)], names=["vec_id", "cluster", "distance"])
