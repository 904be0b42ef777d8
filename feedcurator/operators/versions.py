"""How records changed over time: periods of equal state, counts after each load, people held twice.

A few keys may hold a large share of all versions. Their versions are therefore compared day
by day, and only one row per day and key is compared across days.
"""

from __future__ import annotations

import datetime as _dt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcurator.functions.rules import breaks_any, hard_rules, stamp_ingest_time
from feedcurator.operators.dedup import VERSION_ORDER_SQL, latest_per_key, union_by_name
from feedcurator.operators.joins import hot_key_join
from feedcurator.spec import DEFAULT_AS_OF, PARTY_FEED, FeedSpec


def valid_versions(rows: DataFrame, as_of: _dt.datetime, spec: FeedSpec) -> DataFrame:
    """Stamped rows that break no hard rule, each judged alone."""
    return stamp_ingest_time(rows, as_of, spec).where(~breaks_any(hard_rules(spec, as_of)))


def with_neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """Adds ``value`` (never null) of the same key's previous row in time, or of its next one; null without one.

    ``key`` and ``time`` must be set, and no two rows may share both.
    """
    dated = rows.withColumns({"_day": F.to_date(time), "_value": value})
    order = (lambda x: F.col(x).desc()) if later else F.col
    within = Window.partitionBy(key, "_day").orderBy(order(time))
    edge = (F.min_by if later else F.max_by)("_value", time)
    across = Window.partitionBy(key).orderBy(order("_day"))
    days = dated.groupBy(key, "_day").agg(edge.alias("_edge")).select(key, "_day", F.lag("_edge").over(across).alias("_beyond"))
    near = dated.withColumn("_near", F.lag("_value").over(within))
    return near.join(days, [key, "_day"]).select(*rows.columns, F.coalesce("_near", "_beyond").alias(name))


def version_history(
    curated: DataFrame, deltas: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, spec: FeedSpec = PARTY_FEED
) -> DataFrame:
    """One row per period in which a record's attributes and its deletion state stayed the same.

    Versions of both tables that break a hard rule are left out one by one. Of versions with
    the same source time, the first in version order counts. A period starts with the version
    that changed something and ends where the next one starts; the last has no end.
    """
    state = [c for c in spec.feed_columns if c not in (spec.key, *spec.version)]
    valid = valid_versions(union_by_name(curated, deltas), as_of, spec)
    order = [F.col(c).desc_nulls_last() for c in spec.order_columns(valid.columns)]
    first = F.row_number().over(Window.partitionBy(spec.key, spec.event_time).orderBy(*order))
    versions = valid.withColumn("_n", first).where("_n = 1").select(spec.key, spec.event_time, *state)
    before = with_neighbour(versions, spec.key, spec.event_time, F.struct(*state), "_before")
    opened = before.where(~F.col("_before").eqNullSafe(F.struct(*state))).drop("_before")
    periods = with_neighbour(opened, spec.key, spec.event_time, F.struct(spec.event_time), "_next", later=True)
    end = F.col("_next")[spec.event_time]
    return periods.select(spec.key, F.col(spec.event_time).alias("valid_from"), end.alias("valid_to"), *state, end.isNull().alias("is_current"))


def counts_by_day(
    curated: DataFrame, deltas: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, spec: FeedSpec = PARTY_FEED
) -> DataFrame:
    """Active and deleted records per country in the current table as it stood after each batch.

    Per key and batch only the best version is kept. Where it replaces the winner so far, it
    adds to its own country and takes the old winner from its one; running sums of these
    changes give every day's counts, without building a day's table. Countries are listed
    from the first day on which some record is in them, also when nothing arrived.
    """
    batches = sorted(row[0] for row in deltas.select(spec.batch).distinct().collect())  # one value per day
    named = F.lit(batches).cast("array<string>")
    version = F.struct(*(c for c in spec.order_columns(spec.feed_columns)))
    day = F.array_position(named, F.col(spec.batch)).cast("int")
    rows = valid_versions(deltas, as_of, spec).select(spec.key, day.alias("day"), version.alias("version"))
    rows = rows.unionByName(curated.select(spec.key, F.lit(0).alias("day"), version.alias("version")))
    best = rows.groupBy(spec.key, "day").agg(F.max("version").alias("version"))
    by_day = Window.partitionBy(spec.key).orderBy("day")
    winners = best.withColumn("winner", F.max("version").over(by_day))
    winners = winners.withColumn("before", F.lag("winner").over(by_day)).where(~F.col("winner").eqNullSafe(F.col("before")))

    def change(side: str, sign: int) -> Column:
        country, deleted = F.col(side)[spec.country], F.col(side)[spec.delete_flag]
        counted = {"parties": F.lit(sign), "active": F.when(~deleted, sign).otherwise(0), "deleted": F.when(deleted, sign).otherwise(0)}
        return F.when(F.col(side).isNotNull(), F.struct(country.alias("country"), *(x.alias(name) for name, x in counted.items())))

    changes = winners.select(F.greatest("day", F.lit(1)).alias("day"), F.inline(F.array_compact(F.array(change("winner", 1), change("before", -1)))))
    counted = ("parties", "active", "deleted")
    daily = changes.groupBy("country", "day").agg(*(F.sum(name).alias(name) for name in counted))
    over = Window.partitionBy("country").orderBy("day")
    running = daily.select("country", "day", F.lead("day", 1, len(batches) + 1).over(over).alias("next"), *(F.sum(name).over(over).alias(name) for name in counted))
    days = running.where("parties > 0 AND next > day").withColumn("day", F.explode(F.expr("sequence(day, next - 1)")))
    return days.select(
        F.element_at(named, F.col("day")).alias(spec.batch),
        "country",
        F.col("active").alias("active_parties"),
        F.col("deleted").alias("deleted_parties"),
    )


@F.arrow_udf(T.StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in Unicode's composed form (NFC)."""
    return pc.utf8_normalize(texts, form="NFC")


def same_people(
    curated: DataFrame, deltas: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, spec: FeedSpec = PARTY_FEED, born: str = "dob"
) -> DataFrame:
    """Active records of the merged table that share a name and a date of birth, with their group.

    Names are compared in composed Unicode form, lower-cased and without spaces at either end;
    an empty name matches nothing. ``person_key`` is the smallest key of the group. Groups are
    counted before they are joined, and a very common name is spread over several tasks.
    """
    merged = latest_per_key(union_by_name(curated, valid_versions(deltas, as_of, spec)), spec)
    active = merged.where(~F.col(spec.delete_flag) & F.col(spec.key).isNotNull() & F.col(born).isNotNull())
    name = F.trim(F.lower(composed(spec.name)))
    people = active.select(spec.key, F.struct(name.alias("name"), F.col(born).alias("born")).alias("person")).where("person.name <> ''")
    groups = people.groupBy("person").agg(F.min(spec.key).alias("person_key"), F.count("*").alias("parties")).where("parties > 1")
    return hot_key_join(people, groups, "person").select(spec.key, "person_key", "parties")


# Reference SQL over the stored tables, used by the tests.
_VALID_SQL = """
party_key IS NOT NULL AND is_deleted IS NOT NULL AND source_updated_at IS NOT NULL
  AND source_updated_at >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND source_updated_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'"""
_STAMPED_SQL = """
SELECT party_key, source_updated_at, name, dob, country, is_deleted,
       COALESCE(ingested_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS ingested_at, batch_date, source_file"""
_CURATED_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS batch_date, CAST(NULL AS VARCHAR) AS source_file FROM party_curated"

VERSION_HISTORY_SQL = f"""
WITH v AS (
  SELECT * FROM ({_STAMPED_SQL} FROM ({_CURATED_SQL} UNION ALL SELECT * FROM party_deltas) WHERE {_VALID_SQL})
  QUALIFY row_number() OVER (PARTITION BY party_key, source_updated_at ORDER BY {VERSION_ORDER_SQL}) = 1
), opened AS (
  SELECT * FROM v WINDOW w AS (PARTITION BY party_key ORDER BY source_updated_at)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR dob IS DISTINCT FROM lag(dob) OVER w
    OR country IS DISTINCT FROM lag(country) OVER w OR is_deleted <> lag(is_deleted) OVER w
)
SELECT party_key, source_updated_at AS valid_from, lead(source_updated_at) OVER w AS valid_to, name, dob, country,
       is_deleted, lead(source_updated_at) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY party_key ORDER BY source_updated_at)
"""

COUNTS_BY_DAY_SQL = f"""
WITH b AS (SELECT DISTINCT batch_date AS day FROM party_deltas),
rows AS ({_CURATED_SQL} UNION ALL {_STAMPED_SQL} FROM party_deltas WHERE {_VALID_SQL}),
winners AS (
  SELECT day, party_key, country, is_deleted FROM b JOIN rows ON rows.batch_date IS NULL OR rows.batch_date <= b.day
  QUALIFY row_number() OVER (PARTITION BY day, party_key ORDER BY {VERSION_ORDER_SQL}) = 1
)
SELECT day AS batch_date, country, COUNT(*) FILTER (WHERE NOT is_deleted) AS active_parties,
       COUNT(*) FILTER (WHERE is_deleted) AS deleted_parties
FROM winners GROUP BY day, country
"""

SAME_PEOPLE_SQL = f"""
WITH merged AS (
  SELECT * FROM ({_CURATED_SQL} UNION ALL {_STAMPED_SQL} FROM party_deltas WHERE {_VALID_SQL})
  QUALIFY row_number() OVER (PARTITION BY party_key ORDER BY {VERSION_ORDER_SQL}) = 1
), people AS (
  SELECT party_key, trim(lower(nfc_normalize(name)), ' ') AS name, dob FROM merged
  WHERE NOT is_deleted AND party_key IS NOT NULL AND dob IS NOT NULL
)
SELECT party_key, min(party_key) OVER w AS person_key, COUNT(*) OVER w AS parties
FROM people WHERE name <> '' WINDOW w AS (PARTITION BY name, dob) QUALIFY COUNT(*) OVER w > 1
"""
