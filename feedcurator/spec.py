"""Feed description: column names, schemas, version order and rule settings.

Every operator in the library takes a :class:`FeedSpec`. The defaults describe the
party (customer) change feed: one row per delivered version of a party, keyed by
``party_key`` and ordered by ``source_updated_at`` then ``ingested_at``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

UTC = _dt.timezone.utc

# Countries the party feed expects; anything else (including case or spacing
# variants) breaks the soft country rule.
ALLOWED_COUNTRIES = ("SG", "MY", "TH", "PH", "ID", "VN", "MM", "KH", "LA", "BN")

# Run time used as "now" by rules and reports unless a caller passes another.
DEFAULT_AS_OF = _dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=UTC)

# Earliest valid source change time (inclusive).
EARLIEST_VALID_TIME = _dt.datetime(2000, 1, 1, 0, 0, 0, tzinfo=UTC)

# Gate and alert thresholds of the party feed.
REJECT_RATE_GATE = 0.05
COUNTRY_ALERT_THRESHOLD = 0.01
NAME_NULL_ALERT_THRESHOLD = 0.10

# Physical layout settings.
ROWS_PER_FILE = 500_000
TARGET_PARTITION_MB = 256
MIN_PARTITIONS = 200
SALT_FACTOR = 20
COMPACT_FILES = 120

# Rule codes.
NULL_PARTY_KEY = "NULL_PARTY_KEY"
INVALID_SOURCE_UPDATED_AT = "INVALID_SOURCE_UPDATED_AT"
NULL_IS_DELETED = "NULL_IS_DELETED"
MALFORMED_ROW = "MALFORMED_ROW"
UNKNOWN_COUNTRY = "UNKNOWN_COUNTRY"
MISSING_NAME = "MISSING_NAME"
SOFT_COUNTRY_ANOMALY = "SOFT_COUNTRY_ANOMALY"
SOFT_NAME_NULL_HIGH = "SOFT_NAME_NULL_HIGH"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("party_key", T.StringType()),
        T.StructField("source_updated_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)
STAGED_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField("batch_date", T.StringType()), T.StructField("source_file", T.StringType())]
)
STAGED_COLUMNS = tuple(f.name for f in STAGED_SCHEMA.fields)
REJECT_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField("reject_reason", T.StringType()), T.StructField("batch_date", T.StringType())]
)
REJECT_COLUMNS = tuple(f.name for f in REJECT_SCHEMA.fields)

# Header line the landed CSV files are expected to start with.
EXPECTED_HEADER = ",".join(FEED_COLUMNS)

# CSV formats of the landed feed.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class FeedSpec:
    """Names and rule settings of one change feed.

    ``version`` orders versions of a key (newest first, nulls last);
    ``tiebreak`` lists the columns that break remaining ties so that exactly one
    row per key can win. Columns missing from a DataFrame are skipped.
    """

    key: str = "party_key"
    version: tuple[str, ...] = ("source_updated_at", "ingested_at")
    tiebreak: tuple[str, ...] = ("is_deleted", "name", "dob", "country", "batch_date", "source_file")
    event_time: str = "source_updated_at"
    ingest_time: str = "ingested_at"
    delete_flag: str = "is_deleted"
    batch: str = "batch_date"
    source_file: str = "source_file"
    country: str = "country"
    name: str = "name"
    feed_schema: T.StructType = FEED_SCHEMA
    allowed_countries: tuple[str, ...] = ALLOWED_COUNTRIES
    earliest_valid_time: _dt.datetime = EARLIEST_VALID_TIME
    reject_rate_gate: float = REJECT_RATE_GATE
    soft_thresholds: dict = field(
        default_factory=lambda: {UNKNOWN_COUNTRY: COUNTRY_ALERT_THRESHOLD, MISSING_NAME: NAME_NULL_ALERT_THRESHOLD}
    )
    soft_alert_codes: dict = field(
        default_factory=lambda: {UNKNOWN_COUNTRY: SOFT_COUNTRY_ANOMALY, MISSING_NAME: SOFT_NAME_NULL_HIGH}
    )

    @property
    def feed_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.feed_schema.fields)

    def order_columns(self, available) -> list[str]:
        """Version then tie-break columns present in ``available``, in priority order."""
        cols = [c for c in (*self.version, *self.tiebreak) if c in available]
        rest = [c for c in available if c not in cols and c != self.key]
        return cols + rest


PARTY_FEED = FeedSpec()
