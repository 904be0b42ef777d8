"""Latest version per key, with or without ties, and the history/delta union."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcurator.spec import PARTY_FEED, FeedSpec


def union_by_name(history: DataFrame, deltas: DataFrame) -> DataFrame:
    """Bag union matched by column name; columns one side lacks are null."""
    return history.unionByName(deltas, allowMissingColumns=True)


def _newest_first(spec: FeedSpec, columns) -> list:
    return [F.col(c).desc_nulls_last() for c in spec.order_columns(columns)]


def latest_per_key(df: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Exactly one row per key: the first in version order.

    Version order is the spec's version columns, then its tie-breakers, then any
    other column, all descending with nulls last, so rows still tied are
    identical. Null keys form one group.

    ``row_number() == 1`` is planned as a group limit: each map task first keeps
    only its newest row per key (a partial ``WindowGroupLimit`` before the
    shuffle), so a key holding a large share of the rows reaches the reducer as
    one row per task, never as all of its versions.
    """
    w = Window.partitionBy(spec.key).orderBy(*_newest_first(spec, df.columns))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key_ties(df: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Every row tied for newest in its key on the version columns.

    Exact repeats of the newest version are all kept. ``dense_rank() == 1`` is
    planned as a group limit too: each map task keeps only its rows tied for
    newest per key before the shuffle.
    """
    order = [F.col(c).desc_nulls_last() for c in spec.version if c in df.columns]
    w = Window.partitionBy(spec.key).orderBy(*order)
    return df.withColumn("_rk", F.dense_rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


# Reference SQL over the stored tables, used by the tests. Deltas read a missing
# ingest time as the default run time, 2025-04-01 00:00:00 UTC.
STAMPED_DELTAS_SQL = """
SELECT party_key, source_updated_at, name, dob, country, is_deleted,
       COALESCE(ingested_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS ingested_at, batch_date, source_file
FROM party_deltas
"""

VERSION_ORDER_SQL = (
    "source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, is_deleted DESC NULLS LAST, "
    "name DESC NULLS LAST, dob DESC NULLS LAST, country DESC NULLS LAST, batch_date DESC NULLS LAST, "
    "source_file DESC NULLS LAST"
)

LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM ({STAMPED_DELTAS_SQL})
) WHERE rn = 1
"""

LATEST_PER_KEY_TIES_SQL = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, dense_rank() OVER (PARTITION BY party_key
                               ORDER BY source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST) AS rk
  FROM ({STAMPED_DELTAS_SQL})
) WHERE rk = 1
"""

UNION_BY_NAME_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS batch_date, CAST(NULL AS VARCHAR) AS source_file FROM party_curated
UNION ALL
SELECT * FROM party_deltas
"""

STAMP_INGEST_TIME_SQL = STAMPED_DELTAS_SQL
