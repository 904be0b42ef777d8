"""Sketch-based profiles: distinct keys, lag quantiles and heavy-hitter keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.spec import PARTY_FEED, FeedSpec


def approx_batch_profile(raw: DataFrame, rsd: float = 0.01, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct non-null keys per batch.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps estimates
    well inside a 5% relative error. Sketches merge map-side, so a batch never
    moves its keys through one task.
    """
    return raw.groupBy(spec.batch).agg(
        F.count(F.lit(1)).alias("raw_total"),
        F.approx_count_distinct(spec.key, rsd).cast("double").alias("approx_unique_keys"),
    )


def approx_ingest_lag_quantiles(raw: DataFrame, accuracy: int = 10_000, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Per batch: rows with both times, and approximate p50/p95 of ingest lag in hours.

    ``percentile_approx`` with ``accuracy`` A has rank error at most rows / A, so the
    default is well inside a 1% rank bound.
    """
    lag = (F.unix_seconds(F.col(spec.ingest_time)) - F.unix_seconds(F.col(spec.event_time))) / F.lit(3600.0)
    rows = raw.where(F.col(spec.ingest_time).isNotNull() & F.col(spec.event_time).isNotNull())
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return rows.groupBy(spec.batch).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        spec.batch,
        "rows",
        F.col("_q")[0].cast("double").alias("p50_lag_hours"),
        F.col("_q")[1].cast("double").alias("p95_lag_hours"),
    )


def approx_hot_keys(
    raw: DataFrame, min_share: float = 0.01, tracked: int = 16_384, spec: FeedSpec = PARTY_FEED
) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their estimated share.

    Every task keeps one frequent-items sketch of at most ``tracked`` keys; sketches are
    merged, so no key is shuffled and one scan is enough. An estimate is off by at most
    3.5 / ``tracked`` of all rows (0.02%). Keys are listed from three quarters of ``min_share``
    on, so none that reaches it is missed and none below half of it is listed. Null keys
    count as rows, but are never listed.
    """
    listed = int(2 / min_share)
    top = F.expr(f"approx_top_k({spec.key}, {listed}, {tracked}) FILTER (WHERE {spec.key} IS NOT NULL)")
    found = raw.agg(top.alias("_top"), F.count(F.lit(1)).alias("_total")).select("_total", F.inline("_top"))
    share = F.col("count") / F.col("_total")
    return found.where(share >= 0.75 * min_share).select(F.col("item").alias(spec.key), share.alias("approx_share"))
