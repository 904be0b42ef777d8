"""Merging a stream of deltas into the current table, micro-batch by micro-batch.

No watermark: versions of any age are accepted, because the merge keeps the
newest version per key whatever order rows arrive in. Each micro-batch drops
rows breaking a hard rule, merges the rest into the newest snapshot (re-ranking
only the keys it touches; the store must hold one row per key, see
:func:`feedcurator.plans.upsert.seed_current`) and commits a complete new
snapshot. Merging is idempotent, so a micro-batch replayed after
a restart leaves the table unchanged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedcurator.functions.rules import broken_hard_rules, hard_rules, stamp_ingest_time
from feedcurator.operators.history import merge_touched
from feedcurator.sinks.snapshots import SnapshotStore
from feedcurator.spec import DEFAULT_AS_OF, PARTY_FEED, FeedSpec


def valid_rows(deltas: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Stamped rows breaking no hard rule (row by row; keys are not withheld)."""
    stamped = stamp_ingest_time(deltas, as_of, spec)
    return stamped.where(F.size(broken_hard_rules(hard_rules(spec, as_of))) == 0)


def start_stream_upsert(
    stream: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    spec: FeedSpec = PARTY_FEED,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging ``stream`` (a streaming DataFrame of deltas) into ``store``."""

    def merge(batch: DataFrame, _epoch: int) -> None:
        store.commit_merge(*merge_touched(store.read_latest(), batch, spec))

    writer = valid_rows(stream, as_of, spec).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def stream_upsert(
    spark: SparkSession,
    stream: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    spec: FeedSpec = PARTY_FEED,
) -> DataFrame:
    """Merge everything available on ``stream`` and return the current table."""
    start_stream_upsert(stream, store, checkpoint, as_of, spec).awaitTermination()
    return store.read_latest()


# Reference SQL over the stored tables, used by the tests: history merged with
# every delta row that breaks no hard rule, whatever the micro-batches were.
STREAM_UPSERT_SQL = """
SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY source_updated_at DESC NULLS LAST,
    ingested_at DESC NULLS LAST, is_deleted DESC NULLS LAST, name DESC NULLS LAST, dob DESC NULLS LAST,
    country DESC NULLS LAST, batch_date DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM (
    SELECT *, CAST(NULL AS VARCHAR) AS batch_date, CAST(NULL AS VARCHAR) AS source_file FROM party_curated
    UNION ALL
    SELECT party_key, source_updated_at, name, dob, country, is_deleted,
           COALESCE(ingested_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS ingested_at, batch_date, source_file
    FROM party_deltas
    WHERE party_key IS NOT NULL AND is_deleted IS NOT NULL AND source_updated_at IS NOT NULL
      AND source_updated_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
      AND source_updated_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
  )
) WHERE rn = 1
"""
