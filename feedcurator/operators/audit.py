"""Batch audit reports over the raw, current and quarantine tables.

Each report is a DataFrame, so a daily job can store, compare or alert on it
instead of printing it. Batch dates are always passed as values, never pasted
into query text. Each report has a reference SQL text over tables named
``party_deltas``, ``party_curated`` and ``party_rejects``, used by the tests.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcurator.operators.joins import hot_key_join
from feedcurator.spec import PARTY_FEED, FeedSpec
from feedcurator.sources.tables import filter_batch


def duplicate_keys(raw: DataFrame, batch_date: str | None = None, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Keys seen more than once in a raw batch (each batch grouped alone).

    Null keys form one group. Sorted by count descending, then key ascending with
    nulls first; the sort is the report order and costs one range shuffle.
    """
    rows = filter_batch(raw, batch_date, spec.batch)
    # Two plain aggregations instead of a distinct count: the first groups by
    # ingest time too (so each distinct value is one row), the second counts them.
    per_time = rows.groupBy(spec.batch, spec.key, spec.ingest_time).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(spec.event_time).alias("_min"),
        F.max(spec.event_time).alias("_max"),
    )
    return (
        per_time.groupBy(spec.batch, spec.key)
        .agg(
            F.sum("_n").alias("record_count"),
            F.min("_min").alias("earliest_update"),
            F.max("_max").alias("latest_update"),
            F.count(spec.ingest_time).alias("distinct_ingested_at_values"),
        )
        .where(F.col("record_count") > 1)
        .orderBy(F.col("record_count").desc(), F.col(spec.key).asc_nulls_first(), F.col(spec.batch))
    )


DUPLICATE_KEYS_SQL = """
SELECT batch_date, party_key, COUNT(*) AS record_count,
       MIN(source_updated_at) AS earliest_update, MAX(source_updated_at) AS latest_update,
       COUNT(DISTINCT ingested_at) AS distinct_ingested_at_values
FROM party_deltas
GROUP BY batch_date, party_key
HAVING COUNT(*) > 1
"""


def batch_profile(raw: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Per batch present: rows, distinct non-null keys and soft deletes."""
    return raw.groupBy(spec.batch).agg(
        F.count(F.lit(1)).alias("raw_total"),
        F.count_distinct(spec.key).alias("raw_unique_keys"),
        F.count_if(F.col(spec.delete_flag)).alias("raw_soft_deletes"),
    )


BATCH_PROFILE_SQL = """
SELECT batch_date, COUNT(*) AS raw_total, COUNT(DISTINCT party_key) AS raw_unique_keys,
       COUNT(*) FILTER (WHERE is_deleted) AS raw_soft_deletes
FROM party_deltas GROUP BY batch_date
"""


def curated_profile(curated: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Rows, distinct non-null keys and soft deletes of the whole table; always one row."""
    return curated.agg(
        F.count(F.lit(1)).alias("curated_total"),
        F.count_distinct(spec.key).alias("curated_unique_keys"),
        F.count_if(F.col(spec.delete_flag)).alias("curated_soft_deletes"),
    )


CURATED_PROFILE_SQL = """
SELECT COUNT(*) AS curated_total, COUNT(DISTINCT party_key) AS curated_unique_keys,
       COUNT(*) FILTER (WHERE is_deleted) AS curated_soft_deletes
FROM party_curated
"""


def reconcile_counts(raw: DataFrame, curated: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Each batch's counts beside the whole current table's, with three differences.

    ``raw_duplicates_eliminated`` = raw rows - raw keys (null keys count as
    duplicates); ``curated_anomalies`` = curated rows - curated keys (0 for a
    correct table); ``net_new_or_updated_keys`` = batch keys - all curated keys,
    usually negative. The curated side is one aggregated row, broadcast.
    """
    cur = F.broadcast(curated_profile(curated, spec))
    return (
        batch_profile(raw, spec)
        .crossJoin(cur)
        .select(
            spec.batch,
            "raw_total",
            "raw_unique_keys",
            "curated_total",
            "curated_unique_keys",
            (F.col("raw_total") - F.col("raw_unique_keys")).alias("raw_duplicates_eliminated"),
            (F.col("curated_total") - F.col("curated_unique_keys")).alias("curated_anomalies"),
            (F.col("raw_unique_keys") - F.col("curated_unique_keys")).alias("net_new_or_updated_keys"),
        )
    )


RECONCILE_COUNTS_SQL = """
WITH r AS (
  SELECT batch_date, COUNT(*) AS raw_total, COUNT(DISTINCT party_key) AS raw_unique_keys
  FROM party_deltas GROUP BY batch_date
), c AS (
  SELECT COUNT(*) AS curated_total, COUNT(DISTINCT party_key) AS curated_unique_keys FROM party_curated
)
SELECT r.batch_date, r.raw_total, r.raw_unique_keys, c.curated_total, c.curated_unique_keys,
       r.raw_total - r.raw_unique_keys AS raw_duplicates_eliminated,
       c.curated_total - c.curated_unique_keys AS curated_anomalies,
       r.raw_unique_keys - c.curated_unique_keys AS net_new_or_updated_keys
FROM r, c
"""


def rejected_records(
    rejects: DataFrame, curated: DataFrame, batch_date: str | None = None, spec: FeedSpec = PARTY_FEED
) -> DataFrame:
    """A batch's quarantined rows with whether their key is in the current table.

    Left join on exact key equality: a reject appears once per current-table row
    of its key, or once with ``exists_in_curated = 'NO'``; null keys never match.
    """
    rej = filter_batch(rejects, batch_date, spec.batch)
    cur = curated.select(F.col(spec.key).alias("_ck")).where(F.col("_ck").isNotNull())
    cur = cur.withColumn("_found", F.lit("YES"))
    return (
        hot_key_join(rej, cur, spec.key, "_ck", "left")
        .select(
            spec.key,
            spec.event_time,
            "reject_reason",
            spec.ingest_time,
            spec.batch,
            F.coalesce("_found", F.lit("NO")).alias("exists_in_curated"),
        )
        .orderBy(F.col("reject_reason").asc_nulls_first(), F.col(spec.key).asc_nulls_first())
    )


REJECTED_RECORDS_SQL = """
SELECT q.party_key, q.source_updated_at, q.reject_reason, q.ingested_at, q.batch_date,
       CASE WHEN c.party_key IS NOT NULL THEN 'YES' ELSE 'NO' END AS exists_in_curated
FROM party_rejects q LEFT JOIN party_curated c ON q.party_key = c.party_key
"""


def reject_reason_counts(rejects: DataFrame, batch_date: str | None = None, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Quarantined rows per batch and reason, most frequent first."""
    return (
        filter_batch(rejects, batch_date, spec.batch)
        .groupBy(spec.batch, "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
        .orderBy(F.col("rejected_count").desc(), spec.batch, "reject_reason")
    )


REJECT_REASON_COUNTS_SQL = """
SELECT batch_date, reject_reason, COUNT(*) AS rejected_count
FROM party_rejects GROUP BY batch_date, reject_reason
"""


def reject_reason_share(rejects: DataFrame, batch_date: str | None = None, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Each reason's count and its percentage of the batch's rejects, 2 places, half up.

    The window runs over the per-reason counts (a handful of rows per batch), so
    partitioning it by batch moves almost nothing.
    """
    counts = (
        filter_batch(rejects, batch_date, spec.batch)
        .groupBy(spec.batch, "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
    )
    total = F.sum("rejected_count").over(Window.partitionBy(spec.batch))
    pct = F.round(F.col("rejected_count").cast("decimal(38,6)") * F.lit(100) / total, 2).cast("double")
    return counts.select(spec.batch, "reject_reason", "rejected_count", pct.alias("pct_of_total_rejections")).orderBy(
        F.col("rejected_count").desc(), spec.batch, "reject_reason"
    )


REJECT_REASON_SHARE_SQL = """
SELECT batch_date, reject_reason, COUNT(*) AS rejected_count,
       CAST(ROUND(CAST(COUNT(*) AS DECIMAL(38,6)) * 100 / SUM(COUNT(*)) OVER (PARTITION BY batch_date), 2) AS DOUBLE)
         AS pct_of_total_rejections
FROM party_rejects GROUP BY batch_date, reject_reason
"""


def reject_recovery_summary(rejects: DataFrame, curated: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Per batch and reason: rejected rows, their distinct keys, and how many of those keys are current."""
    keys = curated.select(F.col(spec.key).alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    # One row per key, batch and reason, so a hot key takes no more part in the join than others.
    counted = rejects.groupBy(spec.batch, "reject_reason", spec.key).agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.join(keys, counted[spec.key] == keys["_ck"], "left")
    return joined.groupBy(spec.batch, "reject_reason").agg(
        F.sum("_n").alias("rejected_rows"),
        F.count_distinct(spec.key).alias("rejected_keys"),
        F.count_distinct("_ck").alias("keys_in_curated"),
    )


REJECT_RECOVERY_SUMMARY_SQL = """
SELECT q.batch_date, q.reject_reason, COUNT(*) AS rejected_rows,
       COUNT(DISTINCT q.party_key) AS rejected_keys, COUNT(DISTINCT c.party_key) AS keys_in_curated
FROM party_rejects q LEFT JOIN (SELECT DISTINCT party_key FROM party_curated) c ON q.party_key = c.party_key
GROUP BY q.batch_date, q.reject_reason
"""


def report_top_n(raw: DataFrame, batch_date: str, n: int = 20, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """The ``n`` most duplicated keys of a batch with their rank (1..n).

    ``orderBy().limit()`` plans a distributed top-k (each task keeps n rows), so
    only n rows per task ever reach the final step.
    """
    top = (
        duplicate_keys(raw, batch_date, spec)
        .select(spec.key, "record_count")
        .orderBy(F.col("record_count").desc(), F.col(spec.key).asc_nulls_first())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("record_count").desc(), F.col(spec.key).asc_nulls_first()))
    return top.select(rank.cast("int").alias("rank"), spec.key, "record_count")


class AuditReports(NamedTuple):
    summary: DataFrame
    duplicates: DataFrame
    rejected: DataFrame
    reason_share: DataFrame


def audit_reports(
    raw: DataFrame,
    curated: DataFrame,
    rejects: DataFrame,
    batch_date: str | None = None,
    spec: FeedSpec = PARTY_FEED,
) -> AuditReports:
    """The batch audit: a one-row-per-batch summary plus the three detail reports.

    Summary columns: duplicate key groups; the reconciliation measures; rejected
    rows of the batch and how many of them have a key in the current table.
    """
    raw_b = filter_batch(raw, batch_date, spec.batch)
    rej_b = filter_batch(rejects, batch_date, spec.batch)
    dup_groups = (
        raw_b.groupBy(spec.batch, spec.key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy(spec.batch)
        .agg(F.count(F.lit(1)).alias("duplicate_key_groups"))
    )
    keys = curated.select(F.col(spec.key).alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    rejected = rej_b.groupBy(spec.batch, spec.key).agg(F.count(F.lit(1)).alias("_n"))
    rej_stats = (
        rejected.join(keys, rejected[spec.key] == keys["_ck"], "left")
        .groupBy(spec.batch)
        .agg(
            F.sum("_n").alias("rejected_rows"),
            F.sum(F.when(F.col("_ck").isNotNull(), F.col("_n"))).alias("rejected_in_curated"),
        )
    )
    summary = (
        reconcile_counts(raw_b, curated, spec)
        .join(dup_groups, spec.batch, "left")
        .join(rej_stats, spec.batch, "left")
        .select(
            spec.batch,
            F.coalesce("duplicate_key_groups", F.lit(0)).cast("bigint").alias("duplicate_key_groups"),
            "raw_total",
            "raw_unique_keys",
            "curated_total",
            "curated_unique_keys",
            "raw_duplicates_eliminated",
            "curated_anomalies",
            "net_new_or_updated_keys",
            F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
            F.coalesce("rejected_in_curated", F.lit(0)).cast("bigint").alias("rejected_in_curated"),
        )
    )
    return AuditReports(
        summary=summary,
        duplicates=duplicate_keys(raw, batch_date, spec),
        rejected=rejected_records(rejects, curated, batch_date, spec),
        reason_share=reject_reason_share(rejects, batch_date, spec),
    )


AUDIT_REPORTS_SQL = """
WITH r AS (
  SELECT batch_date, COUNT(*) AS raw_total, COUNT(DISTINCT party_key) AS raw_unique_keys
  FROM party_deltas GROUP BY batch_date
), d AS (
  SELECT batch_date, COUNT(*) AS duplicate_key_groups FROM (
    SELECT batch_date, party_key FROM party_deltas GROUP BY batch_date, party_key HAVING COUNT(*) > 1
  ) GROUP BY batch_date
), c AS (
  SELECT COUNT(*) AS curated_total, COUNT(DISTINCT party_key) AS curated_unique_keys FROM party_curated
), q AS (
  SELECT batch_date, COUNT(*) AS rejected_rows,
         COUNT(*) FILTER (WHERE party_key IN (SELECT party_key FROM party_curated WHERE party_key IS NOT NULL))
           AS rejected_in_curated
  FROM party_rejects GROUP BY batch_date
)
SELECT r.batch_date, COALESCE(d.duplicate_key_groups, 0) AS duplicate_key_groups,
       r.raw_total, r.raw_unique_keys, c.curated_total, c.curated_unique_keys,
       r.raw_total - r.raw_unique_keys AS raw_duplicates_eliminated,
       c.curated_total - c.curated_unique_keys AS curated_anomalies,
       r.raw_unique_keys - c.curated_unique_keys AS net_new_or_updated_keys,
       COALESCE(q.rejected_rows, 0) AS rejected_rows, COALESCE(q.rejected_in_curated, 0) AS rejected_in_curated
FROM r CROSS JOIN c LEFT JOIN d ON d.batch_date = r.batch_date LEFT JOIN q ON q.batch_date = r.batch_date
"""

REPORT_TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY record_count DESC, party_key ASC NULLS FIRST) AS INTEGER) AS rank,
       party_key, record_count
FROM (
  SELECT party_key, COUNT(*) AS record_count FROM party_deltas
  WHERE batch_date = (SELECT MIN(batch_date) FROM party_deltas)
  GROUP BY party_key HAVING COUNT(*) > 1
)
QUALIFY rank <= 20
"""
