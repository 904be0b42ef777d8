"""Version-history reports: stale deltas, revived tombstones, country moves, change labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.functions.order import version_struct
from feedcurator.operators.dedup import STAMPED_DELTAS_SQL, VERSION_ORDER_SQL, latest_per_key, union_by_name
from feedcurator.operators.joins import hot_key_join
from feedcurator.spec import PARTY_FEED, FeedSpec


def merge_current(history: DataFrame, deltas: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """One winning row per key over history and deltas, as the seven feed columns."""
    merged = latest_per_key(union_by_name(history, deltas), spec)
    return merged.select(*spec.feed_columns)


def merge_touched(history: DataFrame, deltas: DataFrame, spec: FeedSpec = PARTY_FEED) -> tuple[DataFrame, DataFrame]:
    """(untouched, merged) parts of merging ``deltas`` into a one-row-per-key ``history``.

    Only keys present in the deltas are re-ranked: ``untouched`` is history minus
    those keys (an anti join on the distinct delta keys, which adaptive execution
    broadcasts when they are few, so history is not shuffled), ``merged`` the
    winners over history rows of those keys and the deltas. Their union equals
    :func:`merge_current` whenever history holds one row per key, as every
    snapshot written by a merge does. Null keys form one group.
    """
    keys = deltas.select(F.col(spec.key).alias("_tk")).distinct()
    cond = history[spec.key].eqNullSafe(keys["_tk"])
    untouched = history.join(keys, cond, "left_anti").select(*spec.feed_columns)
    touched = history.join(keys, cond, "left_semi")
    merged = latest_per_key(union_by_name(touched, deltas), spec).select(*spec.feed_columns)
    return untouched, merged


def stale_updates(deltas: DataFrame, curated: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Delta rows whose (source time, ingest time) is strictly below the current version of their key.

    ``deltas`` should already carry stamped ingest times. The current version
    per key is a pre-aggregated struct max (nulls lowest), one row per key; hot
    delta keys are salted in the join.
    """
    cur = (
        curated.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.max(version_struct(spec, curated.columns)).alias("_cur"))
    )
    mine = version_struct(spec, deltas.columns)
    lag = F.floor(
        (F.unix_seconds(F.col(f"_cur.{spec.event_time}")) - F.unix_seconds(F.col(spec.event_time))) / F.lit(86400)
    ).cast("bigint")
    rows = deltas.select(spec.key, spec.batch, *spec.version)
    return (
        hot_key_join(rows, cur, spec.key)
        .where(mine < F.col("_cur"))
        .select(
            spec.key,
            spec.batch,
            spec.event_time,
            F.col(f"_cur.{spec.event_time}").alias("curated_source_updated_at"),
            lag.alias("lag_days"),
        )
    )


def tombstone_revivals(curated: DataFrame, deltas: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Keys with a live version newer than some tombstone, across history and deltas.

    ``live_at`` is the newest live source time; ``deleted_at`` the newest tombstone
    strictly before it. Two pre-aggregations and one join on the per-key result.
    """
    cols = [spec.key, spec.event_time, spec.delete_flag]
    rows = (
        curated.select(*cols)
        .unionByName(deltas.select(*cols))
        .where(F.col(spec.key).isNotNull() & F.col(spec.event_time).isNotNull() & F.col(spec.delete_flag).isNotNull())
    )
    per_key = rows.groupBy(spec.key).agg(
        F.max(F.when(~F.col(spec.delete_flag), F.col(spec.event_time))).alias("live_at"),
        F.count_if(F.col(spec.delete_flag)).alias("tombstones"),
    )
    live = per_key.where(F.col("live_at").isNotNull()).select(F.col(spec.key).alias("_lk"), "live_at")
    tomb = rows.where(F.col(spec.delete_flag))
    deleted = (
        tomb.join(live, tomb[spec.key] == live["_lk"], "inner")
        .where(F.col(spec.event_time) < F.col("live_at"))
        .groupBy(F.col("_lk").alias(spec.key))
        .agg(F.max(spec.event_time).alias("deleted_at"))
    )
    return deleted.join(per_key, spec.key, "inner").select(spec.key, "deleted_at", "live_at", "tombstones")


TOMBSTONE_REVIVALS_SQL = """
WITH rows AS (
  SELECT party_key, source_updated_at, is_deleted FROM party_curated
  UNION ALL SELECT party_key, source_updated_at, is_deleted FROM party_deltas
), r AS (
  SELECT * FROM rows WHERE party_key IS NOT NULL AND source_updated_at IS NOT NULL AND is_deleted IS NOT NULL
), k AS (
  SELECT party_key, MAX(source_updated_at) FILTER (WHERE NOT is_deleted) AS live_at,
         COUNT(*) FILTER (WHERE is_deleted) AS tombstones
  FROM r GROUP BY party_key
)
SELECT k.party_key, MAX(r.source_updated_at) AS deleted_at, k.live_at, k.tombstones
FROM k JOIN r ON r.party_key = k.party_key AND r.is_deleted AND r.source_updated_at < k.live_at
GROUP BY k.party_key, k.live_at, k.tombstones
"""


def country_moves(curated: DataFrame, deltas: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Keys whose new winning version sits in another country than the current table's.

    Their old country partition must be rewritten along with the new one.
    Comparison is null-safe and exact.
    """
    old = (
        latest_per_key(curated.where(F.col(spec.key).isNotNull()), spec)
        .select(F.col(spec.key).alias("_ok"), F.col(spec.country).alias("old_country"))
    )
    new = merge_current(curated, deltas, spec).where(F.col(spec.key).isNotNull())
    return (
        new.join(old, new[spec.key] == old["_ok"], "inner")
        .where(~F.col(spec.country).eqNullSafe(F.col("old_country")))
        .select(spec.key, "old_country", F.col(spec.country).alias("new_country"))
    )


def curated_change_summary(curated: DataFrame, deltas: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """One change label per key of the merged table against the table before the merge.

    INSERTED (no row before), DELETED (now a tombstone, before not), REVIVED
    (before a tombstone, now not), UPDATED (any feed column differs), else
    UNCHANGED. Null keys form one group.
    """
    feed = list(spec.feed_columns)
    before = latest_per_key(curated, spec).select(
        *[F.col(c).alias(f"_b_{c}") for c in feed], F.lit(True).alias("_present")
    )
    after = merge_current(curated, deltas, spec)
    joined = after.join(before, after[spec.key].eqNullSafe(before[f"_b_{spec.key}"]), "left")
    same = F.lit(True)
    for c in feed:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    now_deleted = F.coalesce(F.col(spec.delete_flag), F.lit(False))
    was_deleted = F.coalesce(F.col(f"_b_{spec.delete_flag}"), F.lit(False))
    change = (
        F.when(F.col("_present").isNull(), F.lit("INSERTED"))
        .when(now_deleted & ~was_deleted, F.lit("DELETED"))
        .when(was_deleted & ~now_deleted, F.lit("REVIVED"))
        .when(~same, F.lit("UPDATED"))
        .otherwise(F.lit("UNCHANGED"))
    )
    return joined.select(spec.key, change.alias("change"))


# Reference SQL over the stored tables, used by the tests.
STALE_UPDATES_SQL = f"""
WITH s AS ({STAMPED_DELTAS_SQL}),
c AS (
  SELECT party_key, source_updated_at, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY party_key
                                 ORDER BY source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST) AS rn
    FROM party_curated WHERE party_key IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.party_key, s.batch_date, s.source_updated_at, c.source_updated_at AS curated_source_updated_at,
       CAST(floor((epoch(c.source_updated_at) - epoch(s.source_updated_at)) / 86400) AS BIGINT) AS lag_days
FROM s JOIN c ON s.party_key = c.party_key
WHERE (s.source_updated_at IS NULL AND c.source_updated_at IS NOT NULL)
   OR s.source_updated_at < c.source_updated_at
   OR (s.source_updated_at IS NOT DISTINCT FROM c.source_updated_at AND s.ingested_at < c.ingested_at)
"""

_BEFORE_SQL = f"""
SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM (SELECT *, CAST(NULL AS VARCHAR) AS batch_date, CAST(NULL AS VARCHAR) AS source_file FROM party_curated)
) WHERE rn = 1
"""

_AFTER_SQL = f"""
SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM (
    SELECT *, CAST(NULL AS VARCHAR) AS batch_date, CAST(NULL AS VARCHAR) AS source_file FROM party_curated
    UNION ALL SELECT * FROM ({STAMPED_DELTAS_SQL})
  )
) WHERE rn = 1
"""

COUNTRY_MOVES_SQL = f"""
WITH b AS ({_BEFORE_SQL}), a AS ({_AFTER_SQL})
SELECT a.party_key, b.country AS old_country, a.country AS new_country
FROM a JOIN b ON a.party_key = b.party_key
WHERE a.country IS DISTINCT FROM b.country
"""

CURATED_CHANGE_SUMMARY_SQL = f"""
WITH b AS ({_BEFORE_SQL}), a AS ({_AFTER_SQL})
SELECT a.party_key,
  CASE WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.party_key IS NOT DISTINCT FROM a.party_key) THEN 'INSERTED'
       ELSE (SELECT CASE
         WHEN COALESCE(a.is_deleted, false) AND NOT COALESCE(b.is_deleted, false) THEN 'DELETED'
         WHEN COALESCE(b.is_deleted, false) AND NOT COALESCE(a.is_deleted, false) THEN 'REVIVED'
         WHEN a.source_updated_at IS DISTINCT FROM b.source_updated_at OR a.name IS DISTINCT FROM b.name
           OR a.dob IS DISTINCT FROM b.dob OR a.country IS DISTINCT FROM b.country
           OR a.is_deleted IS DISTINCT FROM b.is_deleted OR a.ingested_at IS DISTINCT FROM b.ingested_at
           THEN 'UPDATED'
         ELSE 'UNCHANGED' END
         FROM b WHERE b.party_key IS NOT DISTINCT FROM a.party_key) END AS change
FROM a
"""
