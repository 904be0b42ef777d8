"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.session import work_dir


def _stars(links: DataFrame, to_larger: bool) -> DataFrame:
    """Moves links to the smallest neighbour of their ends, on the larger or the smaller side."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionAll(turned) if to_larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    moved = near.join(least, "a")
    if to_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionAll(least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach, as (a, root).

    Every round links nodes to smaller ones they can reach, in two steps that keep the
    number of links from growing, until each component is a star around its smallest node.
    Rounds are written to the shared folder, so a lost executor repeats one round at most.
    Nodes without a link to another node are not listed.
    """
    spark, before = links.sparkSession, None
    while True:
        path = work_dir(spark, "components")
        links.where("a <> b").write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select("a", F.col("b").alias("root"))
        before = now
        links = _stars(_stars(links, to_larger=True), to_larger=False)
