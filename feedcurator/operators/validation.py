"""Hard and soft validation of feed batches.

Every batch is validated on its own. Hard rules decide which rows are rejected
(quarantined), the reject-rate gate decides whether a batch may be merged at
all, and rows of a key that had a rejected row in the same batch are withheld.
Soft rules never drop a row: they flag it and raise alerts when too many rows
break them. All rules are evaluated in one projection per scan.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcurator.functions.rules import breaks_any, broken_hard_rules, hard_rules, quality_flag, soft_rules
from feedcurator.spec import DEFAULT_AS_OF, MALFORMED_ROW, PARTY_FEED, FeedSpec

CLEAN = "CLEAN"
REJECTED = "REJECTED"
WITHHELD = "WITHHELD"


class BatchBlocked(RuntimeError):
    """Raised when a batch's reject rate is above the gate."""


def rule_list(spec: FeedSpec, as_of: _dt.datetime, malformed_column: str | None = None) -> list[tuple[str, Column]]:
    """Hard rules, plus the malformed-line rule when rows carry their raw text."""
    rules = hard_rules(spec, as_of)
    if malformed_column is not None:
        rules = rules + [(MALFORMED_ROW, F.col(malformed_column).isNotNull())]
    return rules


def with_broken_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Adds ``_broken``: the codes of the hard rules each row breaks."""
    return df.withColumn("_broken", broken_hard_rules(rules))


def quarantine_rows(
    df: DataFrame,
    spec: FeedSpec = PARTY_FEED,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    malformed_column: str | None = None,
) -> DataFrame:
    """One row per distinct (input row, broken rule), tagged ``reject_reason``.

    A row breaking two rules appears twice; identical rows breaking the same rule
    appear once. The distinct shuffles on every column, so even a hot key
    spreads over all reducers.
    """
    cols = [c for c in df.columns if c != malformed_column]
    rules = rule_list(spec, as_of, malformed_column)
    return (
        with_broken_rules(df.where(breaks_any(rules)), rules)
        .select(*cols, F.explode("_broken").alias("reject_reason"))
        .distinct()
    )


def _bad_keys(df: DataFrame, rules: list[tuple[str, Column]], spec: FeedSpec) -> DataFrame:
    """Distinct (batch, key) pairs with at least one rejected row; null keys excluded."""
    return (
        df.where(breaks_any(rules) & F.col(spec.key).isNotNull())
        .select(F.col(spec.batch).alias("_bk_batch"), F.col(spec.key).alias("_bk_key"))
        .distinct()
        .withColumn("_bk_bad", F.lit(True))
    )


def _flag_bad_keys(rows: DataFrame, bad: DataFrame, spec: FeedSpec) -> DataFrame:
    cond = (rows[spec.batch] == bad["_bk_batch"]) & (rows[spec.key] == bad["_bk_key"])
    return rows.join(bad, cond, "left").drop("_bk_batch", "_bk_key")


def classify_rows(
    df: DataFrame,
    spec: FeedSpec = PARTY_FEED,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    malformed_column: str | None = None,
    withhold_keys: bool = True,
    hot_keys: list | None = None,
) -> DataFrame:
    """Adds ``disposition`` (CLEAN, REJECTED or WITHHELD) and ``_broken`` to each row.

    A row breaking a rule is REJECTED. A row breaking none is WITHHELD when another
    row of its key in the same batch is rejected (``withhold_keys=False`` keeps
    such rows CLEAN), else CLEAN. The bad-key side holds one row per rejected
    (batch, key) pair; adaptive execution broadcasts it when it turns out small
    and otherwise joins by shuffle, splitting hot partitions.

    ``hot_keys`` (e.g. from :func:`feedcurator.operators.joins.hot_keys`) are keys
    holding a large share of the rows: their bad pairs number at most
    ``len(hot_keys)`` per batch, so that slice is broadcast and the hot rows are
    flagged where they are, never shuffled to one task.
    """
    rules = rule_list(spec, as_of, malformed_column)
    flagged = with_broken_rules(df, rules)
    if withhold_keys:
        bad = _bad_keys(df, rules, spec)
        if hot_keys:
            keys = list(hot_keys)
            is_hot = F.col(spec.key).isin(keys)
            hot_bad = F.broadcast(bad.where(F.col("_bk_key").isin(keys)))
            cold_bad = bad.where(~F.col("_bk_key").isin(keys))
            hot = _flag_bad_keys(flagged.where(is_hot), hot_bad, spec)
            cold = _flag_bad_keys(flagged.where(~F.coalesce(is_hot, F.lit(False))), cold_bad, spec)
            flagged = hot.unionByName(cold)
        else:
            flagged = _flag_bad_keys(flagged, bad, spec)
        withheld = F.coalesce(F.col("_bk_bad"), F.lit(False))
    else:
        withheld = F.lit(False)
    disposition = (
        F.when(F.size("_broken") > 0, F.lit(REJECTED)).when(withheld, F.lit(WITHHELD)).otherwise(F.lit(CLEAN))
    )
    out = flagged.withColumn("disposition", disposition)
    return out.drop("_bk_bad") if withhold_keys else out


def gate_stats(
    df: DataFrame,
    spec: FeedSpec = PARTY_FEED,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    gate: float | None = None,
    malformed_column: str | None = None,
) -> DataFrame:
    """Per batch: input rows, distinct rejected (row, rule) pairs, bad rows, rate, blocked.

    ``reject_rate`` = pairs / input rows (0 for no input), so it can exceed the
    share of bad rows; ``blocked`` is true when the rate is strictly above the gate.
    """
    gate = spec.reject_rate_gate if gate is None else gate
    rules = rule_list(spec, as_of, malformed_column)
    rows = df.groupBy(spec.batch).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(breaks_any(rules)).alias("bad_rows"),
    )
    pairs = (
        quarantine_rows(df, spec, as_of, malformed_column)
        .groupBy(spec.batch)
        .agg(F.count(F.lit(1)).alias("reject_pairs"))
    )
    rate = F.coalesce(F.try_divide(F.col("reject_pairs").cast("double"), F.col("input_rows")), F.lit(0.0))
    return (
        rows.join(pairs, spec.batch, "left")
        .select(
            spec.batch,
            "input_rows",
            F.coalesce("reject_pairs", F.lit(0)).cast("bigint").alias("reject_pairs"),
            "bad_rows",
        )
        .withColumn("reject_rate", rate)
        .withColumn("blocked", F.col("reject_rate") > F.lit(gate))
    )


def row_disposition_counts(
    df: DataFrame, spec: FeedSpec = PARTY_FEED, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per batch: input, clean, rejected and withheld rows, and distinct reject pairs."""
    classified = classify_rows(df, spec, as_of)
    counts = classified.groupBy(spec.batch).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("disposition") == CLEAN).alias("clean_rows"),
        F.count_if(F.col("disposition") == REJECTED).alias("rejected_rows"),
        F.count_if(F.col("disposition") == WITHHELD).alias("withheld_rows"),
    )
    pairs = gate_stats(df, spec, as_of).select(spec.batch, "reject_pairs")
    return counts.join(pairs, spec.batch, "left").select(
        spec.batch, "input_rows", "clean_rows", "rejected_rows", "withheld_rows", "reject_pairs"
    )


class HardValidation(NamedTuple):
    clean: DataFrame
    rejects: DataFrame
    withheld: DataFrame
    stats: DataFrame


def hard_validation(
    df: DataFrame,
    spec: FeedSpec = PARTY_FEED,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    gate: float | None = None,
    gate_on: bool = True,
    malformed_column: str | None = None,
    hot_keys: list | None = None,
) -> HardValidation:
    """Split batches into clean, rejected and withheld rows and apply the gate.

    With the gate on, the per-batch rates are computed first (a small result, one
    row per batch) and :class:`BatchBlocked` is raised when any batch is above it.
    ``hot_keys`` is passed to :func:`classify_rows`.
    """
    gate = spec.reject_rate_gate if gate is None else gate
    stats = gate_stats(df, spec, as_of, gate, malformed_column)
    if gate_on:
        blocked = stats.where("blocked").select(spec.batch, "reject_pairs", "input_rows", "reject_rate").collect()
        if blocked:
            worst = ", ".join(f"{r[0]}: {r[1]}/{r[2]} = {r[3]:.2%}" for r in blocked)
            raise BatchBlocked(f"reject rate above {gate:.0%} in batch(es) {worst}")
    classified = classify_rows(df, spec, as_of, malformed_column, hot_keys=hot_keys)
    cols = [c for c in df.columns if c != malformed_column]
    return HardValidation(
        clean=classified.where(F.col("disposition") == CLEAN).select(*cols),
        rejects=quarantine_rows(df, spec, as_of, malformed_column),
        withheld=classified.where(F.col("disposition") == WITHHELD).select(*cols),
        stats=stats,
    )


def soft_rule_rates(df: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """Per batch and soft rule: rows breaking it, batch rows and their ratio.

    Rules are counted independently; both get a row even when nothing breaks.
    """
    rules = soft_rules(spec)
    counts = df.groupBy(spec.batch).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(pred).alias(f"_n{i}") for i, (_, pred) in enumerate(rules)],
    )
    per_rule = F.explode(
        F.array(
            *[
                F.struct(F.lit(code).alias("rule"), F.col(f"_n{i}").alias("broken_rows"))
                for i, (code, _) in enumerate(rules)
            ]
        )
    ).alias("_r")
    return counts.select(spec.batch, "total_rows", per_rule).select(
        spec.batch,
        "_r.rule",
        "_r.broken_rows",
        "total_rows",
        F.coalesce(F.try_divide(F.col("_r.broken_rows").cast("double"), F.col("total_rows")), F.lit(0.0)).alias(
            "rate"
        ),
    )


def quality_alerts(rates: DataFrame, spec: FeedSpec = PARTY_FEED) -> DataFrame:
    """One alert row per batch and soft rule whose rate is strictly above its threshold."""
    threshold = F.create_map(*[x for code, t in spec.soft_thresholds.items() for x in (F.lit(code), F.lit(float(t)))])
    alert = F.create_map(*[x for code, a in spec.soft_alert_codes.items() for x in (F.lit(code), F.lit(a))])
    return (
        rates.withColumn("threshold", threshold[F.col("rule")])
        .withColumn("alert_code", alert[F.col("rule")])
        .where(F.col("rate") > F.col("threshold"))
        .select(spec.batch, "alert_code", "broken_rows", "rate", "threshold")
    )


class SoftValidation(NamedTuple):
    flagged: DataFrame
    alerts: DataFrame


def soft_validation(df: DataFrame, spec: FeedSpec = PARTY_FEED) -> SoftValidation:
    """Flag each row with its first broken soft rule and compute the alerts.

    Never drops a row and never fails: the output has exactly the input's rows.
    """
    flagged = df.withColumn("quality_flag", quality_flag(spec))
    alerts = quality_alerts(soft_rule_rates(df, spec), spec)
    return SoftValidation(flagged, alerts)


# Reference SQL over ``party_deltas`` with the default run time and rules, used by the tests.
_ALLOWED_SQL = ", ".join(f"'{c}'" for c in PARTY_FEED.allowed_countries)
VALIDATION_CTES_SQL = """
s AS (
  SELECT party_key, source_updated_at, name, dob, country, is_deleted,
         COALESCE(ingested_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS ingested_at, batch_date, source_file
  FROM party_deltas
), r AS (
  SELECT *, 'NULL_PARTY_KEY' AS reject_reason FROM s WHERE party_key IS NULL
  UNION ALL
  SELECT *, 'INVALID_SOURCE_UPDATED_AT' FROM s
  WHERE source_updated_at IS NULL OR source_updated_at < TIMESTAMPTZ '2000-01-01 00:00:00+00'
     OR source_updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
  UNION ALL
  SELECT *, 'NULL_IS_DELETED' FROM s WHERE is_deleted IS NULL
), bad AS (
  SELECT DISTINCT batch_date, party_key FROM r WHERE party_key IS NOT NULL
), pairs AS (
  SELECT batch_date, COUNT(*) AS reject_pairs FROM (SELECT DISTINCT * FROM r) GROUP BY batch_date
), d AS (
  SELECT s.*,
    CASE WHEN s.party_key IS NULL OR s.is_deleted IS NULL OR s.source_updated_at IS NULL
              OR s.source_updated_at < TIMESTAMPTZ '2000-01-01 00:00:00+00'
              OR s.source_updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 'REJECTED'
         WHEN bad.party_key IS NOT NULL THEN 'WITHHELD' ELSE 'CLEAN' END AS disposition
  FROM s LEFT JOIN bad ON s.batch_date = bad.batch_date AND s.party_key = bad.party_key
)
"""

QUARANTINE_ROWS_SQL = "WITH " + VALIDATION_CTES_SQL + "SELECT DISTINCT * FROM r"

HARD_VALIDATION_SQL = "WITH " + VALIDATION_CTES_SQL + "SELECT * FROM d"

WITHHELD_ROWS_SQL = (
    "WITH "
    + VALIDATION_CTES_SQL
    + """SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at, batch_date, source_file
FROM d WHERE disposition = 'WITHHELD'"""
)

REJECT_RATE_GATE_SQL = (
    "WITH "
    + VALIDATION_CTES_SQL
    + """, b AS (
  SELECT batch_date, COUNT(*) AS input_rows, COUNT(*) FILTER (WHERE disposition = 'REJECTED') AS bad_rows
  FROM d GROUP BY batch_date
)
SELECT b.batch_date, b.input_rows, COALESCE(p.reject_pairs, 0) AS reject_pairs, b.bad_rows,
       COALESCE(p.reject_pairs, 0) / b.input_rows AS reject_rate,
       COALESCE(p.reject_pairs, 0) / b.input_rows > 0.05 AS blocked
FROM b LEFT JOIN pairs p ON p.batch_date = b.batch_date"""
)

ROW_DISPOSITION_COUNTS_SQL = (
    "WITH "
    + VALIDATION_CTES_SQL
    + """, b AS (
  SELECT batch_date, COUNT(*) AS input_rows,
         COUNT(*) FILTER (WHERE disposition = 'CLEAN') AS clean_rows,
         COUNT(*) FILTER (WHERE disposition = 'REJECTED') AS rejected_rows,
         COUNT(*) FILTER (WHERE disposition = 'WITHHELD') AS withheld_rows
  FROM d GROUP BY batch_date
)
SELECT b.*, COALESCE(p.reject_pairs, 0) AS reject_pairs FROM b LEFT JOIN pairs p ON p.batch_date = b.batch_date"""
)

SOFT_RULE_RATES_SQL = f"""
WITH b AS (
  SELECT batch_date, COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE country IS NULL OR country NOT IN ({_ALLOWED_SQL})) AS c,
         COUNT(*) FILTER (WHERE name IS NULL) AS n
  FROM party_deltas GROUP BY batch_date
)
SELECT batch_date, 'UNKNOWN_COUNTRY' AS rule, c AS broken_rows, total_rows, c / total_rows AS rate FROM b
UNION ALL
SELECT batch_date, 'MISSING_NAME' AS rule, n AS broken_rows, total_rows, n / total_rows AS rate FROM b
"""

QUALITY_ALERTS_SQL = f"""
WITH rates AS ({SOFT_RULE_RATES_SQL})
SELECT batch_date,
       CASE rule WHEN 'UNKNOWN_COUNTRY' THEN 'SOFT_COUNTRY_ANOMALY' ELSE 'SOFT_NAME_NULL_HIGH' END AS alert_code,
       broken_rows, rate, CASE rule WHEN 'UNKNOWN_COUNTRY' THEN 0.01 ELSE 0.10 END AS threshold
FROM rates
WHERE rate > CASE rule WHEN 'UNKNOWN_COUNTRY' THEN 0.01 ELSE 0.10 END
"""

_FLAG_SQL = (
    f"CASE WHEN country IS NULL OR country NOT IN ({_ALLOWED_SQL}) THEN 'UNKNOWN_COUNTRY' "
    "WHEN name IS NULL THEN 'MISSING_NAME' END"
)

QUALITY_FLAG_SQL = f"SELECT *, {_FLAG_SQL} AS quality_flag FROM party_curated"

SOFT_VALIDATION_SQL = f"SELECT *, {_FLAG_SQL} AS quality_flag FROM party_deltas"

VALIDATE_FIRST_BATCH_SQL = (
    "WITH "
    + VALIDATION_CTES_SQL
    + f"""
SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at, batch_date, source_file,
       {_FLAG_SQL} AS quality_flag
FROM d WHERE disposition = 'CLEAN' AND batch_date = (SELECT MIN(batch_date) FROM party_deltas)"""
)

# Reference SQL for the single rules and the key exclusion.
RULE_NULL_KEY_SQL = "SELECT * FROM party_deltas WHERE party_key IS NULL"
RULE_TIMESTAMP_RANGE_SQL = """
SELECT * FROM party_deltas
WHERE source_updated_at IS NULL OR source_updated_at < TIMESTAMPTZ '2000-01-01 00:00:00+00'
   OR source_updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""
RULE_NULL_DELETE_FLAG_SQL = "SELECT * FROM party_deltas WHERE is_deleted IS NULL"
RULE_ALLOWED_VALUES_SQL = f"SELECT * FROM party_deltas WHERE country IS NULL OR country NOT IN ({_ALLOWED_SQL})"
RULE_NULL_NAME_SQL = "SELECT * FROM party_deltas WHERE name IS NULL"
EXCLUDE_REJECTED_KEYS_SQL = (
    "WITH "
    + VALIDATION_CTES_SQL
    + """SELECT party_key, source_updated_at, name, dob, country, is_deleted, ingested_at, batch_date, source_file
FROM d WHERE disposition = 'CLEAN'"""
)
