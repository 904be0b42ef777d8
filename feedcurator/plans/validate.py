"""Validation of one batch end to end: quarantine, gate, withhold, flag."""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.functions.rules import stamp_ingest_time
from feedcurator.operators.validation import (
    CLEAN,
    BatchBlocked,
    classify_rows,
    gate_stats,
    quarantine_rows,
    soft_validation,
)
from feedcurator.sinks.quarantine import write_quarantine
from feedcurator.sources.tables import filter_batch
from feedcurator.spec import DEFAULT_AS_OF, PARTY_FEED, FeedSpec


class BatchValidation(NamedTuple):
    flagged: DataFrame
    alerts: DataFrame
    stats: dict
    quarantine_path: str


def validate_batch(
    raw: DataFrame,
    batch_date: str,
    quarantine_root: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    gate: float | None = None,
    spec: FeedSpec = PARTY_FEED,
    malformed_column: str | None = None,
    hot_keys: list | None = None,
) -> BatchValidation:
    """Validate batch ``batch_date`` of ``raw``.

    1. Stamp missing ingest times with ``as_of``.
    2. Replace the batch's quarantine partition with its rejects, before the gate,
       so a blocked batch still leaves its evidence.
    3. Fail with :class:`BatchBlocked` when the reject rate is above the gate.
    4. Withhold every row of a key with a rejected row (``hot_keys`` are flagged
       against a broadcast slice of the bad keys); flag soft-rule breaks on the
       clean rows and compute the alerts.
    """
    gate = spec.reject_rate_gate if gate is None else gate
    rows = stamp_ingest_time(filter_batch(raw, batch_date, spec.batch), as_of, spec)
    cols = [c for c in rows.columns if c != malformed_column]
    path = write_quarantine(quarantine_rows(rows, spec, as_of, malformed_column), quarantine_root, batch_date)
    stats = gate_stats(rows, spec, as_of, gate, malformed_column).first()
    stats = stats.asDict() if stats is not None else {"input_rows": 0, "reject_pairs": 0, "reject_rate": 0.0}
    if stats.get("blocked"):
        raise BatchBlocked(
            f"batch {batch_date} blocked: {stats['reject_pairs']} reject pairs in {stats['input_rows']} rows "
            f"({stats['reject_rate']:.2%} > {gate:.0%})"
        )
    classified = classify_rows(rows, spec, as_of, malformed_column, hot_keys=hot_keys)
    clean = classified.where(F.col("disposition") == CLEAN).select(*cols)
    soft = soft_validation(clean, spec)
    return BatchValidation(soft.flagged, soft.alerts, stats, path)
