"""Merkle manifest of a table: one root for all rows, and a short proof for each.

Every row is a leaf. The leaves of each source are hashed upwards in runs until one node
is left, and so are the nodes of all sources. The tree is stored in blocks: aligned
subtrees of a fixed height, whose roots are the leaves of the blocks above them. Inside a
block the nodes lie in van Emde Boas order: the upper half of the levels first, then every
subtree below it, each laid out the same way. So a walk from a leaf to the root touches
few places near each other, whatever the size of a page or cache line, and every place
follows from arithmetic alone, when a block is built and when siblings are read.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcurator.session import work_dir

#: Nodes hashed into one.
RUN = 3
#: Levels of hashes in a stored block, which so has up to 2,187 leaves.
HEIGHT = 7
#: Columns that make up a leaf, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

BLOCK_SCHEMA = "tree long, size long, block long, leaves int, nodes binary, root binary"
#: Text on either side of a node in its run, for every level from the node up.
PATH = "array<struct<left: string, right: string>>"
PROOF_SCHEMA = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def leaf_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 over the values, each with its length before it; null is a dash."""
    texts = [value.cast("string") for value in columns.values()]
    sized = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def nodes_in(levels: int) -> int:
    """Nodes of a complete tree of so many levels."""
    return (RUN**levels - 1) // (RUN - 1)


@lru_cache(maxsize=None)
def addresses(levels: int, depth: int) -> np.ndarray:
    """Places of all nodes at one depth, from left to right, in a tree of so many levels."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth)
    below = nodes_in(upper) + np.arange(RUN**upper) * nodes_in(levels - upper)
    return (below[:, None] + addresses(levels - upper, depth - upper)).ravel()


def height_of(size: int, most: int) -> int:
    """Levels of hashes in a block of at most ``most``, in a tree with ``size`` nodes at the block's lowest level."""
    return next(height for height in range(most + 1) if height == most or RUN**height >= size)


def build_block(leaves: list[str], height: int) -> np.ndarray:
    """Digests of a block's nodes in their places; those that a last, partial run lacks stay zero."""
    nodes, row = np.zeros((nodes_in(height + 1), 32), np.uint8), leaves
    for depth in range(height, -1, -1):
        if depth < height:
            row = [sha256("".join(row[i : i + RUN]).encode()).hexdigest() for i in range(0, len(row), RUN)]
        nodes[addresses(height + 1, depth)[: len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
    return nodes


def leaf_paths(nodes: bytes, height: int, leaves: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """Siblings of each leaf of a block and of all nodes over it; ``above``: those of the block's root."""
    stored, paths = np.frombuffer(nodes, np.uint8).reshape(-1, 32), [above]
    for depth in range(1, height + 1):
        count = -(-leaves // RUN ** (height - depth))
        text = stored[addresses(height + 1, depth)[:count]].tobytes().hex()
        paths = [
            [(text[64 * (i - i % RUN) : 64 * i], text[64 * (i + 1) : 64 * (i - i % RUN + RUN)]), *paths[i // RUN]]
            for i in range(count)
        ]
    return paths


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """Root that a leaf and the siblings on its way up lead to."""
    return reduce(lambda node, sides: sha256((sides[0] + node + sides[1]).encode()).hexdigest(), path, leaf)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their ``position`` (from 0) in the order of some columns, without a task that sees them all."""
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "numbered")
    rows.orderBy(*order).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    # One row for each partition of the sort.
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect())
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    starts = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, before)], "part long, start long")
    position = F.col("start") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "part").withColumn("position", position).drop("part", "start", "row")


def grow(rows: DataFrame, path: str, height: int) -> list[DataFrame]:
    """Writes the blocks over ``rows`` (tree, size, position, digest), lowest first.

    ``size`` is the number of nodes that the row's tree has at this level.
    """

    def build(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        tree, size, block = (x.as_py() for x in key)
        nodes = build_block([x.hex() for x in group["digest"].to_pylist()], height_of(size, height))
        columns = [pa.array([x], pa.int64()) for x in (tree, size, block)]
        columns += [pa.array([len(group)], pa.int32()), pa.array([nodes.tobytes()]), pa.array([nodes[0].tobytes()])]
        return pa.table(columns, ["tree", "size", "block", "leaves", "nodes", "root"])

    spark, tiers, width = rows.sparkSession, [], RUN**height
    most = rows.agg(F.max("size")).first()[0] or 0
    while True:
        tier = f"{path}-{len(tiers)}"
        keyed = rows.select("tree", "size", F.expr(f"position div {width}").alias("block"), "position", "digest")
        keyed.groupBy("tree", "size", "block").applyInArrow(build, BLOCK_SCHEMA).write.parquet(tier)
        tiers.append(spark.read.parquet(tier))
        if most <= width:
            return tiers
        most = -(-most // width)
        size = F.expr(f"(size + {width - 1}) div {width}").alias("size")
        rows = tiers[-1].where(F.col("size") > width).select("tree", size, F.col("block").alias("position"), F.col("root").alias("digest"))


def tree_roots(tiers: list[DataFrame], height: int) -> DataFrame:
    """The last node of every tree (tree, root)."""
    tops = [tier.where(F.col("size") <= RUN**height).select("tree", "root") for tier in tiers]
    return reduce(DataFrame.unionByName, tops)


def leaf_blocks(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest blocks, each with the path of its root; ``above``: tree, subroot and path of every tree's root."""
    known = None
    for tier in reversed(tiers):
        found = tier.where(F.col("size") <= RUN**height).join(above, "tree")
        if known is not None:
            found = found.unionByName(tier.where(F.col("size") > RUN**height).join(known, ["tree", "block"]))
        known = paths_below(found, height)
    return found


def paths_below(blocks: DataFrame, height: int) -> DataFrame:
    """The path of every leaf of the blocks; a leaf is named as the ``block`` whose root it is."""

    def lower(group: pa.Table) -> pa.Table:
        block = group.to_pylist()[0]
        above = [(sides["left"], sides["right"]) for sides in block["path"]]
        paths = leaf_paths(block["nodes"], height_of(block["size"], height), block["leaves"], above)
        made = [[{"left": left, "right": right} for left, right in path] for path in paths]
        first = RUN**height * block["block"]
        columns = [[block["tree"]] * len(paths), range(first, first + len(paths)), [block["subroot"]] * len(paths), made]
        return pa.table([pa.array(x, group[y].type) for x, y in zip(columns, ("tree", "block", "subroot", "path"))], ["tree", "block", "subroot", "path"])

    return blocks.groupBy("tree", "block").applyInArrow(lower, f"tree long, block long, subroot string, path {PATH}")


class Manifest(NamedTuple):
    """A written manifest: the height of its blocks, its root (None without rows), the numbered rows, and the lowest blocks with their paths."""

    height: int
    root: str | None
    rows: DataFrame
    blocks: DataFrame


def write_manifest(documents: DataFrame, path: str, received: dict[str, Column] | None = None, height: int = HEIGHT) -> Manifest:
    """Writes the blocks of the manifest of all rows under ``path``.

    Rows are ordered by ``source`` (null first, then by bytes) and ``doc_id``; repeated rows
    are leaves of their own. ``received`` gives columns that a receiver got with another value,
    for :func:`verify`. Columns beside those of a leaf are ignored.
    """
    spark, written = documents.sparkSession, work_dir(documents.sparkSession, "leaves")
    own = {name: documents[name] for name in LEAF_COLUMNS}
    digests = leaf_digest(own).alias("digest"), leaf_digest(own | (received or {})).alias("received")
    documents.select(documents["source"], documents["doc_id"].cast("long").alias("doc_id"), *digests).write.parquet(written)
    rows = numbered(spark.read.parquet(written), "source", "doc_id", "digest")
    # A tree is named by the place of its first row, so trees have the order of their sources.
    trees = rows.groupBy(F.col("source").alias("name")).agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    rows = rows.join(trees, F.col("source").eqNullSafe(F.col("name")))
    rows = rows.select("tree", "size", (F.col("position") - F.col("tree")).alias("position"), "doc_id", "digest", "received")
    tiers = grow(rows, f"{path}/documents", height)

    subroots = numbered(tree_roots(tiers, height), "tree")
    sources = F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).alias("size")
    over = grow(subroots.select(*sources, "position", F.col("root").alias("digest")), f"{path}/sources", height)
    top = tree_roots(over, height).first()
    start = spark.createDataFrame([(0, "", [])], f"tree long, subroot string, path {PATH}")
    paths = paths_below(leaf_blocks(over, start, height), height).select(F.col("block").alias("position"), "path")
    above = subroots.join(paths, "position").select("tree", F.lower(F.hex("root")).alias("subroot"), "path")
    return Manifest(height, top and top["root"].hex(), rows, leaf_blocks(tiers, above, height))


def verify(manifest: Manifest) -> DataFrame:
    """Checks every received row against the manifest, by its proof alone.

    Returns doc_id, leaf, the subroot of its source, root, proof_sha256 (over the siblings
    from the leaf to the root), folded_root (what the received row and the siblings lead to)
    and verified (whether that is the root).
    """
    root, height = manifest.root, manifest.height

    def prove(group: pa.Table, stored: pa.Table) -> pa.Table:
        group, block = group.sort_by("position"), stored.to_pylist()[0]
        above = [(sides["left"], sides["right"]) for sides in block["path"]]
        paths = leaf_paths(block["nodes"], height_of(block["size"], height), block["leaves"], above)
        proofs = [sha256("".join(map("".join, path)).encode()).hexdigest() for path in paths]
        folded = [fold(leaf.hex(), path) for leaf, path in zip(group["received"].to_pylist(), paths)]
        n, leaves = len(paths), [leaf.hex() for leaf in group["digest"].to_pylist()]
        columns = [leaves, [block["subroot"]] * n, [root] * n, proofs, folded]
        verified = pa.array([own == root for own in folded])
        names = [field.split()[0] for field in PROOF_SCHEMA.split(", ")]
        return pa.table([group["doc_id"], *(pa.array(x, pa.string()) for x in columns), verified], names)

    rows = manifest.rows.withColumn("block", F.expr(f"position div {RUN**height}"))
    blocks = manifest.blocks.select("tree", "block", "size", "leaves", "nodes", "subroot", "path")
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, PROOF_SCHEMA)
