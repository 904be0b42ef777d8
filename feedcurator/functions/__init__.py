"""Column expressions shared by the operators: version order, rules, stamping."""

from feedcurator.functions.order import version_struct
from feedcurator.functions.rules import (
    broken_hard_rules,
    hard_rules,
    quality_flag,
    soft_rules,
    stamp_ingest_time,
)

__all__ = [
    "broken_hard_rules",
    "hard_rules",
    "quality_flag",
    "soft_rules",
    "stamp_ingest_time",
    "version_struct",
]
