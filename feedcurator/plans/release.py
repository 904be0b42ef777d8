"""Gives quarantined rows a second chance once the reason they were rejected for has passed.

A row whose source time lay in the future becomes valid when that time has come. Rows that
break no hard rule any more are merged into the current table first and taken out of
quarantine after that. If the run stops in between, the next one merges them again, which
changes nothing, and then takes them out.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcurator.functions.rules import breaks_any, hard_rules, stamp_ingest_time
from feedcurator.plans.upsert import merge_into
from feedcurator.session import work_dir
from feedcurator.sinks.batches import finish_replacement
from feedcurator.sinks.quarantine import read_quarantine, replace_quarantine
from feedcurator.sinks.snapshots import SnapshotStore
from feedcurator.spec import MALFORMED_ROW, PARTY_FEED, FeedSpec


def release_quarantine(
    spark: SparkSession,
    quarantine: str,
    store: SnapshotStore,
    as_of: _dt.datetime,
    keep_reasons: tuple[str, ...] = (MALFORMED_ROW,),
    spec: FeedSpec = PARTY_FEED,
) -> DataFrame:
    """Merge quarantined rows that are valid at ``as_of`` and take them out of quarantine.

    Returns the distinct released rows, missing ingest times filled with ``as_of``, and
    ``is_current``: whether the row is the one the merged table now holds for its key. All
    other quarantined rows stay, repeats included; batches without released rows are not
    rewritten. Rows rejected for one of ``keep_reasons`` stay too: by default those of malformed
    lines, as their values may not be what the line said.
    """
    finish_replacement(spark, quarantine)
    rejects = read_quarantine(spark, quarantine)
    held = breaks_any(hard_rules(spec, as_of)) | F.col("reject_reason").isin(*keep_reasons)
    due = rejects.where(~held)
    batches = sorted(row[0] for row in due.select(spec.batch).distinct().collect())  # one value per day
    path = work_dir(spark, "released")
    stamp_ingest_time(due, as_of, spec).select(*spec.feed_columns).distinct().write.parquet(path)
    released = spark.read.schema(spec.feed_schema).parquet(path)
    if batches:
        merge_into(store, released, spec)
        replace_quarantine(rejects.where(F.col(spec.batch).isin(batches) & held), quarantine, batches)
    current = store.read_latest().select(*(F.col(c).alias(f"_{c}") for c in spec.feed_columns), F.lit(True).alias("_current"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in spec.feed_columns))
    found = released.join(current, same, "left")
    return found.select(*spec.feed_columns, F.coalesce("_current", F.lit(False)).alias("is_current"))


# Reference SQL over the stored tables for a release on 2025-04-02, used by the tests.
RELEASED_SQL = """
WITH released AS (
  SELECT DISTINCT party_key, source_updated_at, name, dob, country, is_deleted,
         COALESCE(ingested_at, TIMESTAMPTZ '2025-04-02 00:00:00+00') AS ingested_at
  FROM party_rejects
  WHERE party_key IS NOT NULL AND is_deleted IS NOT NULL AND source_updated_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
    AND source_updated_at <= TIMESTAMPTZ '2025-04-02 00:00:00+00'
), merged AS (
  SELECT * FROM (SELECT * FROM party_curated UNION ALL SELECT * FROM released)
  QUALIFY row_number() OVER (
    PARTITION BY party_key ORDER BY source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
      is_deleted DESC NULLS LAST, name DESC NULLS LAST, dob DESC NULLS LAST, country DESC NULLS LAST) = 1
)
SELECT r.*, m.party_key IS NOT NULL AS is_current
FROM released r LEFT JOIN merged m
  ON r.party_key = m.party_key AND r.source_updated_at = m.source_updated_at AND r.name IS NOT DISTINCT FROM m.name
  AND r.dob IS NOT DISTINCT FROM m.dob AND r.country IS NOT DISTINCT FROM m.country AND r.is_deleted = m.is_deleted
  AND r.ingested_at = m.ingested_at
"""
