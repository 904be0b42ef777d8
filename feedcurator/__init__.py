"""feedcurator: curate daily change feeds into validated, one-row-per-key tables on Spark.

Subpackages:

- ``functions``: Column expressions (version order, hard and soft rules, stamping).
- ``sources``: stored tables, landed CSV files and their checks.
- ``operators``: DataFrame-to-DataFrame steps (dedup, validation, audit, joins, profiles).
- ``sinks``: staging, quarantine, snapshots, the load ledger and file layout.
- ``plans``: multi-step jobs (upsert, batch validation, daily run, backfill).
- ``streaming``: Structured Streaming ingestion, validation and merge.
- ``jobs``: one runnable job per report or step over a folder of stored tables.
"""

__version__ = "0.1.0"
