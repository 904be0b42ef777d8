"""Hard and soft rules as native Column predicates.

Each rule states what null means, so three-valued logic never lets a row slip
through: a predicate is true exactly when the row breaks the rule.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcurator.spec import (
    INVALID_SOURCE_UPDATED_AT,
    MISSING_NAME,
    NULL_IS_DELETED,
    NULL_PARTY_KEY,
    UNKNOWN_COUNTRY,
    FeedSpec,
)


def hard_rules(spec: FeedSpec, as_of: _dt.datetime) -> list[tuple[str, Column]]:
    """(code, breaks) pairs of the hard rules, in reporting order.

    - the key is null (an empty or blank key passes);
    - the source time is null, before the earliest valid time or after ``as_of``
      (both bounds are valid);
    - the delete flag is null.
    """
    ts = F.col(spec.event_time)
    out_of_range = ts.isNull() | (ts < F.lit(spec.earliest_valid_time)) | (ts > F.lit(as_of))
    return [
        (NULL_PARTY_KEY, F.col(spec.key).isNull()),
        (INVALID_SOURCE_UPDATED_AT, out_of_range),
        (NULL_IS_DELETED, F.col(spec.delete_flag).isNull()),
    ]


def breaks_any(rules: list[tuple[str, Column]]) -> Column:
    """True when a row breaks at least one rule.

    A plain OR of null tests and comparisons, so Parquet scans can push it down
    and skip row groups whose statistics rule every break out.
    """
    cond = F.lit(False)
    for _, pred in rules:
        cond = cond | pred
    return cond


def broken_hard_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the codes of the rules a row breaks (empty when it breaks none)."""
    return F.filter(F.array(*[F.when(pred, F.lit(code)) for code, pred in rules]), lambda c: c.isNotNull())


def soft_rules(spec: FeedSpec) -> list[tuple[str, Column]]:
    """(code, breaks) pairs of the soft rules, in flag priority order.

    The country rule is case-sensitive with no trimming: 'sg', ' SG' and
    'Singapore' are unknown. Only a null name is missing; '' is a name.
    """
    country = F.col(spec.country)
    known = country.isin(list(spec.allowed_countries))
    return [
        (UNKNOWN_COUNTRY, ~F.coalesce(known, F.lit(False))),
        (MISSING_NAME, F.col(spec.name).isNull()),
    ]


def quality_flag(spec: FeedSpec) -> Column:
    """Code of the first soft rule a row breaks, else null."""
    return F.coalesce(*[F.when(pred, F.lit(code)) for code, pred in soft_rules(spec)])


def stamp_ingest_time(df: DataFrame, as_of: _dt.datetime, spec: FeedSpec) -> DataFrame:
    """Fill a missing ingest time with the run's single ``as_of`` time.

    Taking ``as_of`` once per batch (not the clock per action) keeps counts,
    writes and retries consistent; applying it twice changes nothing.
    """
    return df.withColumn(spec.ingest_time, F.coalesce(F.col(spec.ingest_time), F.lit(as_of)))
