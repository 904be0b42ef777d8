"""Sequential backfill: replay staged batches in date order through validation and merge.

The gate verdicts of all batches come from one aggregation. Each run computes the
clean rows of the batches it is going to merge once, from the rows as they are now,
and writes them to a work table of its own partitioned by batch, which cuts lineage
and lets each step read only its own batch. Each
merged batch then commits a new snapshot, which holds only what the batch brought while
that is little beside the table, and is tagged with the batch date once complete. So a
stopped run restarts after the last merged batch.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcurator.functions.rules import stamp_ingest_time
from feedcurator.operators.dedup import latest_per_key
from feedcurator.operators.joins import hot_keys
from feedcurator.operators.validation import CLEAN, classify_rows, gate_stats
from feedcurator.sinks.snapshots import SnapshotStore, path_exists
from feedcurator.spec import DEFAULT_AS_OF, PARTY_FEED, FeedSpec

MERGED_STATUS = "MERGED"
BLOCKED_STATUS = "BLOCKED"
NOT_REACHED = "NOT_REACHED"


class BackfillRun(NamedTuple):
    table: DataFrame
    status: DataFrame


def sequential_backfill(
    spark: SparkSession,
    raw: DataFrame,
    history: DataFrame,
    store: SnapshotStore,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    gate: float | None = None,
    spec: FeedSpec = PARTY_FEED,
) -> BackfillRun:
    """Merge batches one by one, each on the table the previous one left.

    Stops at the first batch whose reject rate is above the gate and keeps the
    table as it was. Returns the final table and one status row per batch
    (MERGED, BLOCKED or NOT_REACHED). Equals one merge of the clean rows of all
    batches before the first blocked one.
    """
    stamped = stamp_ingest_time(raw, as_of, spec)
    verdicts = [
        (r[spec.batch], bool(r["blocked"]))
        for r in gate_stats(stamped, spec, as_of, gate).select(spec.batch, "blocked").orderBy(spec.batch).collect()
    ]
    done = set(store.tags().values())
    reached = next((i for i, (_, blocked) in enumerate(verdicts) if blocked), len(verdicts))
    pending = [batch for batch, _ in verdicts[:reached] if batch not in done]
    clean_path = f"{store.root}/_clean-{uuid.uuid4().hex[:12]}"
    if pending:
        due = stamped.where(F.col(spec.batch).isin(pending))
        clean = classify_rows(due, spec, as_of, hot_keys=hot_keys(due, spec.key)).where(F.col("disposition") == CLEAN).select(*raw.columns)
        clean.write.mode("errorifexists").partitionBy(spec.batch).parquet(clean_path)

    statuses = []
    current = store.latest_committed()
    if current is None:
        current = store.commit(latest_per_key(history, spec).select(*spec.feed_columns))
    stopped = False
    for batch, blocked in verdicts:
        if stopped:
            statuses.append((batch, NOT_REACHED))
            continue
        if blocked:
            statuses.append((batch, BLOCKED_STATUS))
            stopped = True
            continue
        if batch not in done:
            batch_path = f"{clean_path}/{spec.batch}={batch}"
            if path_exists(spark, batch_path):
                rows = spark.read.schema(raw.schema).parquet(batch_path).withColumn(spec.batch, F.lit(batch))
                rows = rows.select(*raw.columns)
            else:  # this run found no clean row in the batch
                rows = spark.createDataFrame([], raw.schema)
            current = store.merge(rows)
            store.tag(current, batch)
        statuses.append((batch, MERGED_STATUS))
    status = spark.createDataFrame(statuses, f"{spec.batch} string, status string")
    return BackfillRun(store.read(current), status)


def backfill_plan(
    raw: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, gate: float | None = None, spec: FeedSpec = PARTY_FEED
) -> DataFrame:
    """What a sequential backfill would do with each batch, without running it.

    One row per batch: its reject rate, whether it is blocked, and the status it
    would get: MERGED before the first blocked batch, BLOCKED for that batch and
    NOT_REACHED after it. The per-batch verdicts come from one aggregation; the
    window then runs over one row per batch.
    """
    from pyspark.sql import Window

    stats = gate_stats(stamp_ingest_time(raw, as_of, spec), spec, as_of, gate)
    blocked_before = F.max(F.col("blocked").cast("int")).over(
        Window.orderBy(spec.batch).rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        F.when(F.coalesce(blocked_before, F.lit(0)) == 1, F.lit(NOT_REACHED))
        .when(F.col("blocked"), F.lit(BLOCKED_STATUS))
        .otherwise(F.lit(MERGED_STATUS))
    )
    return stats.select(spec.batch, "reject_rate", "blocked", status.alias("status"))


def _backfill_sql() -> str:
    from feedcurator.operators.dedup import VERSION_ORDER_SQL
    from feedcurator.operators.validation import VALIDATION_CTES_SQL

    return (
        "WITH "
        + VALIDATION_CTES_SQL
        + f""", g AS (
  SELECT b.batch_date, COALESCE(p.reject_pairs, 0) / b.n > 0.05 AS blocked
  FROM (SELECT batch_date, COUNT(*) AS n FROM s GROUP BY batch_date) b
  LEFT JOIN pairs p ON p.batch_date = b.batch_date
), first_blocked AS (SELECT MIN(batch_date) AS b FROM g WHERE blocked),
clean AS (
  SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at, batch_date, source_file
  FROM d WHERE disposition = 'CLEAN'
    AND batch_date < COALESCE((SELECT b FROM first_blocked), '9999-12-31')
)
SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM (
    SELECT *, CAST(NULL AS VARCHAR) AS batch_date, CAST(NULL AS VARCHAR) AS source_file FROM party_curated
    UNION ALL SELECT * FROM clean
  )
) WHERE rn = 1"""
    )


# Reference SQL: one merge of the clean rows of every batch before the first blocked one.
SEQUENTIAL_BACKFILL_SQL = _backfill_sql()


# Reference SQL: the status each batch gets in a sequential backfill.
BACKFILL_PLAN_SQL = """
WITH s AS (
  SELECT *, COALESCE(ingested_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS ing FROM party_deltas
), r AS (
  SELECT DISTINCT party_key, source_updated_at, name, dob, country, is_deleted, ing, batch_date, source_file, reason
  FROM (
    SELECT *, 'NULL_PARTY_KEY' AS reason FROM s WHERE party_key IS NULL
    UNION ALL SELECT *, 'INVALID_SOURCE_UPDATED_AT' FROM s
      WHERE source_updated_at IS NULL OR source_updated_at < TIMESTAMPTZ '2000-01-01 00:00:00+00'
         OR source_updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
    UNION ALL SELECT *, 'NULL_IS_DELETED' FROM s WHERE is_deleted IS NULL
  )
), g AS (
  SELECT b.batch_date, COALESCE(p.n, 0) / b.n AS reject_rate, COALESCE(p.n, 0) / b.n > 0.05 AS blocked
  FROM (SELECT batch_date, COUNT(*) AS n FROM s GROUP BY batch_date) b
  LEFT JOIN (SELECT batch_date, COUNT(*) AS n FROM r GROUP BY batch_date) p ON p.batch_date = b.batch_date
)
SELECT batch_date, reject_rate, blocked,
  CASE WHEN COALESCE(MAX(CAST(blocked AS INTEGER)) OVER (ORDER BY batch_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 THEN 'NOT_REACHED'
       WHEN blocked THEN 'BLOCKED' ELSE 'MERGED' END AS status
FROM g
"""
