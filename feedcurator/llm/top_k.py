"""Exact nearest neighbours by inner product with a columnar branch and bound.

Vectors are kept one dimension after another. Scores grow by a block of dimensions at a
time; after each block, the lengths of what remains of the query and of a candidate bound
how far the score can still move, and candidates that can no longer reach the k best are
dropped from the following blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions added between two rounds of dropping candidates.
BLOCK = 16
#: Queries sought in one pass over the candidates.
PASS_QUERIES = 20_000


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and integer vectors (one column each) of the usable rows, by number of dimensions."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.values.slice(vectors.offsets[0].as_py(), int(sizes.sum())).to_numpy(zero_copy_only=False)
    begins = np.cumsum(sizes) - sizes
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
    names = ids.fill_null(0).to_numpy()
    for size in np.unique(sizes[usable & (sizes > 0)]):
        rows = np.flatnonzero(usable & (sizes == size))
        own = values[begins[rows][:, None] + np.arange(size)].astype(np.float64)
        good = np.isfinite(own).all(axis=1)
        yield names[rows[good]], np.floor(scale * own[good]).astype(np.int64).T.copy()


def best_of(query: np.ndarray, vectors: np.ndarray, tails: np.ndarray, own_tails: np.ndarray, k: int, floor: int | None):
    """Rows of ``vectors`` (dimensions by candidates) that may be among the k best, with scores.

    ``tails`` and ``own_tails`` hold the lengths that remain after each block. ``floor``: a
    score that k others have already reached, if known.
    """
    rows, scores = np.arange(vectors.shape[1]), np.zeros(vectors.shape[1], np.int64)
    for block, at in enumerate(range(0, len(query), BLOCK)):
        part = vectors[at : at + BLOCK]
        scores = scores + query[at : at + BLOCK] @ (part if len(rows) == part.shape[1] else part[:, rows])
        reach = own_tails[block] * tails[block, rows] * (1 + 1e-9) + 1e-6
        least = -np.inf if floor is None else floor
        if len(rows) > k:
            least = max(least, np.partition(scores - reach, len(rows) - k)[len(rows) - k])
        kept = scores + reach >= least
        rows, scores = rows[kept], scores[kept]
    return rows, scores


def remaining(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector beyond each block of dimensions."""
    squares = vectors.astype(np.float64) ** 2
    return np.sqrt(np.stack([squares[at + BLOCK :].sum(axis=0) for at in range(0, len(vectors), BLOCK)]))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, pass_queries: int = PASS_QUERIES) -> DataFrame:
    """The k highest integer inner products of each query with the other rows of ``vectors``.

    Both tables have ``vec_id`` and ``embedding``; each component x becomes floor(scale * x).
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a
    query with fewer than k candidates gets them all. Rows without an id or a vector, and
    vectors that are empty or hold a null or non-finite component, take no part. Vectors are
    compared with those of as many dimensions. Rows that share a query's id are that query,
    which is asked once, with the smallest of its vectors. The query set is taken in passes
    of about ``pass_queries``, each over all rows.
    """
    asked = queries.where("vec_id is not null and embedding is not null and size(embedding) > 0").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    asked = asked.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    passes = 1 + asked.count() // pass_queries

    def search(sought: list[tuple[np.ndarray, np.ndarray]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            prepared = {len(own): (names, own, remaining(own)) for names, own in sought}
            best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for ids, own in whole_vectors(batch["vec_id"], batch["embedding"], scale):
                    names, asked_for, own_tails = prepared.get(len(own), (np.zeros(0, np.int64), own, None))
                    tails = remaining(own)
                    for i, name in enumerate(names.tolist()):
                        old_ids, old = best.get(name, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                        # The query's own row may be among the best and is then left out.
                        found, scores = best_of(asked_for[:, i], own, tails, own_tails[:, i], k + int((ids == name).sum()), old[-1] if len(old) == k else None)
                        found = ids[found]
                        other = found != name
                        found, scores = np.append(old_ids, found[other]), np.append(old, scores[other])
                        order = np.lexsort((found, -scores))[:k]
                        best[name] = found[order], scores[order]
            for name, (found, scores) in best.items():
                columns = [pa.array(np.full(len(found), name)), pa.array(found), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

        return run

    found = None
    for part in range(passes):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).toArrow().combine_chunks()
        sought = [x for batch in own.to_batches() for x in whole_vectors(batch["vec_id"], batch["embedding"], scale)]
        one = rows.mapInArrow(search(sought), "query_id long, vec_id long, score long")
        found = one if found is None else found.unionAll(one)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
