"""Runnable jobs over a folder of stored tables.

Each job takes a session and the folder holding the feed's Parquet tables
(``party_deltas``, ``party_curated``, ``party_rejects``, ``delta_lines``,
``load_markers``, ``country_codes``) and returns its result as a DataFrame.
Jobs that write (snapshots, staging, compaction) write under a fresh folder in
the shared checkpoint root (``spark.checkpoint.dir``).

Where a job is about one batch and the caller names none, it runs on the
earliest batch present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcurator.functions.rules import quality_flag as quality_flag_column
from feedcurator.functions.rules import stamp_ingest_time as stamp
from feedcurator.operators import approx, audit, dedup, history, joins, profiles, validation, versions
from feedcurator.plans import backfill as backfill_plans
from feedcurator.plans.backfill import backfill_plan as backfill_plan_op
from feedcurator.plans import upsert as upsert_plan
from feedcurator.session import work_dir
from feedcurator.sinks import layout, ledger
from feedcurator.sinks.snapshots import SnapshotStore
from feedcurator.sources import csv_feed
from feedcurator.sources.tables import read_table
from feedcurator.spec import DEFAULT_AS_OF, FEED_COLUMNS, PARTY_FEED, STAGED_COLUMNS


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _stamped_deltas(spark: SparkSession, root: str) -> DataFrame:
    return stamp(_t(spark, root, "party_deltas"), DEFAULT_AS_OF, PARTY_FEED)


def first_batch(raw: DataFrame) -> str:
    """Earliest batch date present (one aggregated row)."""
    return raw.agg(F.min("batch_date")).first()[0]


# Audit reports


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen more than once in each raw batch."""
    return audit.duplicate_keys(_t(spark, root, "party_deltas"))


def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and soft deletes of each raw batch."""
    return audit.batch_profile(_t(spark, root, "party_deltas"))


def curated_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and soft deletes of the current table."""
    return audit.curated_profile(_t(spark, root, "party_curated"))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each raw batch's counts against the current table's."""
    return audit.reconcile_counts(_t(spark, root, "party_deltas"), _t(spark, root, "party_curated"))


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of every batch with whether their key is current."""
    return audit.rejected_records(_t(spark, root, "party_rejects"), _t(spark, root, "party_curated"))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per batch and reason."""
    return audit.reject_reason_counts(_t(spark, root, "party_rejects"))


def reject_reason_share(spark: SparkSession, root: str) -> DataFrame:
    """Each reason's share of its batch's quarantined rows."""
    return audit.reject_reason_share(_t(spark, root, "party_rejects"))


def reject_recovery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and reason, rejected keys that are current anyway."""
    return audit.reject_recovery_summary(_t(spark, root, "party_rejects"), _t(spark, root, "party_curated"))


def report_top_n(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The most duplicated keys of the earliest batch."""
    raw = _t(spark, root, "party_deltas")
    return audit.report_top_n(raw, first_batch(raw), n)


def audit_reports(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per batch (duplicates, reconciliation, rejects)."""
    return audit.audit_reports(
        _t(spark, root, "party_deltas"), _t(spark, root, "party_curated"), _t(spark, root, "party_rejects")
    ).summary


# Profiles


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch by delay between source change and batch date."""
    return profiles.late_arrival_profile(_t(spark, root, "party_deltas"))


def source_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys and source-time span per staged source file."""
    return profiles.source_file_profile(_t(spark, root, "party_deltas"))


def staging_layout_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and fewest files per staged (batch, country) partition."""
    return profiles.staging_layout_profile(_t(spark, root, "party_deltas"))


def skew_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Party keys holding more than 1% of raw rows."""
    return profiles.skew_key_report(_t(spark, root, "party_deltas"), "party_key", 0.01)


def curated_country_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, live and deleted parties per country of the current table."""
    return profiles.curated_country_profile(_t(spark, root, "party_curated"))


def curated_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys with more than one current row."""
    return profiles.curated_duplicate_keys(_t(spark, root, "party_curated"))


def raw_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows delivered more than once with identical values."""
    return profiles.raw_exact_duplicates(_t(spark, root, "party_deltas"))


def quarantine_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct quarantine rows with their repeat counts."""
    return profiles.quarantine_history_dedup(_t(spark, root, "party_rejects"))


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, active and deleted rows of the current table."""
    return profiles.snapshot_counts(_t(spark, root, "party_curated"))


def split_soft_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Current rows labelled ACTIVE or DELETED."""
    return profiles.split_soft_deletes(_t(spark, root, "party_curated"))


def approx_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding at least 1% of raw rows."""
    return approx.approx_hot_keys(_t(spark, root, "party_deltas"))


def approx_batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct keys per batch."""
    return approx.approx_batch_profile(_t(spark, root, "party_deltas"))


def approx_ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p95 ingest lag per batch."""
    return approx.approx_ingest_lag_quantiles(_t(spark, root, "party_deltas"))


# Rows and rules


def catalog_scan_batch(spark: SparkSession, root: str) -> DataFrame:
    """The earliest batch read from the raw table registered in the catalog."""
    from feedcurator.sources.tables import scan_batch

    raw = _t(spark, root, "party_deltas")
    raw.createOrReplaceTempView("party_deltas")
    return scan_batch(spark, "party_deltas", first_batch(raw))


def stamp_ingest_time(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with missing ingest times filled with the run time."""
    return _stamped_deltas(spark, root).select(*STAGED_COLUMNS)


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """History and deltas in one bag, matched by column name."""
    return dedup.union_by_name(_t(spark, root, "party_curated"), _t(spark, root, "party_deltas"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One newest raw row per key."""
    return dedup.latest_per_key(_stamped_deltas(spark, root))


def latest_per_key_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row tied for newest in its key."""
    return dedup.latest_per_key_ties(_stamped_deltas(spark, root))


def quality_flag(spark: SparkSession, root: str) -> DataFrame:
    """Current rows with their first broken soft rule."""
    cur = _t(spark, root, "party_curated")
    return cur.select(*FEED_COLUMNS, quality_flag_column(PARTY_FEED).alias("quality_flag"))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (row, broken hard rule) pairs of every batch."""
    return validation.quarantine_rows(_stamped_deltas(spark, root))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    rows = _stamped_deltas(spark, root)
    return validation.classify_rows(rows, hot_keys=joins.hot_keys(rows, "party_key"))


def hard_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its disposition, each batch validated alone, gate off."""
    return _classified(spark, root).select(*STAGED_COLUMNS, "disposition")


def withheld_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows held back because their key broke a rule in the same batch."""
    classified = _classified(spark, root)
    return classified.where(F.col("disposition") == validation.WITHHELD).select(*STAGED_COLUMNS)


def reject_rate_gate(spark: SparkSession, root: str) -> DataFrame:
    """Reject rate and gate verdict per batch."""
    return validation.gate_stats(_stamped_deltas(spark, root))


def row_disposition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean, rejected and withheld rows per batch."""
    return validation.row_disposition_counts(_stamped_deltas(spark, root))


def soft_rule_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each soft rule per batch."""
    return validation.soft_rule_rates(_t(spark, root, "party_deltas"))


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Soft-rule alerts per batch."""
    return validation.quality_alerts(validation.soft_rule_rates(_t(spark, root, "party_deltas")))


def soft_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row flagged with its first broken soft rule."""
    return validation.soft_validation(_t(spark, root, "party_deltas")).flagged


def validate_all(spark: SparkSession, root: str) -> DataFrame:
    """The earliest batch validated end to end; its rejects go to a new quarantine folder."""
    raw = _t(spark, root, "party_deltas")
    from feedcurator.plans.validate import validate_batch

    return validate_batch(raw, first_batch(raw), work_dir(spark, "quarantine")).flagged


# Joins


def broadcast_join(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows enriched with the country reference table."""
    return joins.broadcast_join(_t(spark, root, "party_deltas"), _t(spark, root, "country_codes"), "country", "code")


def salted_join(spark: SparkSession, root: str) -> DataFrame:
    """The country enrichment with countries spread over as many tasks as their rows need."""
    return joins.hot_key_join(_t(spark, root, "party_deltas"), _t(spark, root, "country_codes"), "country", "code")


def skewed_key_join(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows joined to current rows of the same key."""
    return joins.skewed_key_join(_t(spark, root, "party_deltas"), _t(spark, root, "party_curated"))


# History


def stale_updates(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows older than the current version of their key."""
    return history.stale_updates(_stamped_deltas(spark, root), _t(spark, root, "party_curated"))


def tombstone_revivals(spark: SparkSession, root: str) -> DataFrame:
    """Keys deleted and later brought back."""
    return history.tombstone_revivals(_t(spark, root, "party_curated"), _t(spark, root, "party_deltas"))


def country_moves(spark: SparkSession, root: str) -> DataFrame:
    """Parties whose merged version moves to another country."""
    return history.country_moves(_t(spark, root, "party_curated"), _stamped_deltas(spark, root))


def curated_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Change label per key after merging every raw batch."""
    return history.curated_change_summary(_t(spark, root, "party_curated"), _stamped_deltas(spark, root))


def party_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a party's data and deletion state stayed the same."""
    return versions.version_history(_t(spark, root, "party_curated"), _t(spark, root, "party_deltas"))


def party_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Active and deleted parties per country after each day's load."""
    return versions.counts_by_day(_t(spark, root, "party_curated"), _t(spark, root, "party_deltas"))


def same_person_parties(spark: SparkSession, root: str) -> DataFrame:
    """Active parties that share a name and a date of birth with another one."""
    return versions.same_people(_t(spark, root, "party_curated"), _t(spark, root, "party_deltas"))


# Merges and layouts


def idempotent_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Every raw batch merged into the current table, as a new snapshot read back."""
    store = SnapshotStore(spark, work_dir(spark, "curated"))
    result = upsert_plan.upsert(spark, store, _t(spark, root, "party_deltas"), history=_t(spark, root, "party_curated"))
    return result.table


def current_party_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest clean version per key from the staged feed alone."""
    return upsert_plan.current_party_state(_t(spark, root, "party_deltas"))


def curated_full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The current table rebuilt from history and every passing batch, as a new snapshot."""
    rebuilt = upsert_plan.full_rebuild(_t(spark, root, "party_curated"), _t(spark, root, "party_deltas"))
    store = SnapshotStore(spark, work_dir(spark, "rebuild"))
    return store.read(store.commit(rebuilt))


def sequential_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every batch replayed in date order until the first blocked one."""
    run = backfill_plans.sequential_backfill(
        spark,
        _t(spark, root, "party_deltas"),
        _t(spark, root, "party_curated"),
        SnapshotStore(spark, work_dir(spark, "backfill")),
    )
    return run.table


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """The status each raw batch would get in a sequential backfill."""
    return backfill_plan_op(_t(spark, root, "party_deltas"))


def compact_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw table rewritten as at most 120 files plus one per 500,000 rows."""
    out = layout.compact_files(_t(spark, root, "party_deltas"), work_dir(spark, "compact"))
    return spark.read.schema(_t(spark, root, "party_deltas").schema).parquet(out)


def repartition_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition after spreading the raw table by its stored size."""
    raw = _t(spark, root, "party_deltas")
    size = layout.stored_size_gb(spark, f"{root.rstrip('/')}/party_deltas.parquet")
    n = layout.partitions_for_size(size)
    return layout.partition_row_counts(spark, layout.repartition_by_size(raw, size), n)


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Landed batches without a committed staging marker."""
    return ledger.pending_batches(_t(spark, root, "delta_lines"), _t(spark, root, "load_markers"))


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """The re-run plan per batch from the completion markers."""
    return ledger.resume_plan(_t(spark, root, "party_deltas"), _t(spark, root, "load_markers"))


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose first line is not the expected header."""
    return csv_feed.header_check(_t(spark, root, "delta_lines"))


# Single rules and steps


def _rule_rows(spark: SparkSession, root: str, code: str, soft: bool = False) -> DataFrame:
    from feedcurator.functions.rules import hard_rules, soft_rules

    rules = dict(soft_rules(PARTY_FEED) if soft else hard_rules(PARTY_FEED, DEFAULT_AS_OF))
    return _t(spark, root, "party_deltas").where(rules[code])


def rule_null_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows breaking the null-key rule ('' and blank keys pass)."""
    return _rule_rows(spark, root, "NULL_PARTY_KEY")


def rule_timestamp_range(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose source time is null, before 2000-01-01 or after the run time."""
    return _rule_rows(spark, root, "INVALID_SOURCE_UPDATED_AT")


def rule_null_delete_flag(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with no delete flag."""
    return _rule_rows(spark, root, "NULL_IS_DELETED")


def rule_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose country is null or not exactly an allowed code."""
    return _rule_rows(spark, root, "UNKNOWN_COUNTRY", soft=True)


def rule_null_name(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with no name."""
    return _rule_rows(spark, root, "MISSING_NAME", soft=True)


def exclude_rejected_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows left after removing every row of a key with a rejected row in the same batch."""
    classified = _classified(spark, root)
    return classified.where(F.col("disposition") == validation.CLEAN).select(*STAGED_COLUMNS)


def snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """The current table written as a new snapshot partitioned by country, read back."""
    store = SnapshotStore(spark, work_dir(spark, "snapshot"))
    return store.read(store.commit(_t(spark, root, "party_curated")))


def batch_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Committed (batch, stage) pairs of the completion markers."""
    return ledger.committed_markers(_t(spark, root, "load_markers"))
