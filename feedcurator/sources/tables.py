"""Reading the feed's stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcurator.spec import FEED_SCHEMA, REJECT_SCHEMA, STAGED_SCHEMA

# Column layout of each stored table, so reads never infer types.
TABLE_SCHEMAS = {
    "party_deltas": STAGED_SCHEMA,
    "party_curated": FEED_SCHEMA,
    "party_rejects": REJECT_SCHEMA,
    "delta_lines": "source_file string, batch_date string, line_no bigint, line string",
    "load_markers": "batch_date string, stage string, completed_at string, marker_path string",
    "country_codes": "code string, country_name string, region string, allowed boolean",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its fixed schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_batch(spark: SparkSession, table: str, batch_date: str, batch_column: str = "batch_date") -> DataFrame:
    """Rows of one batch from a catalog table, the date bound as a value.

    The date never becomes part of query text, so a hostile value such as
    ``"2025-01-01' OR '1'='1"`` only matches rows equal to that exact string.
    """
    return spark.table(table).where(F.col(batch_column) == F.lit(batch_date))


def filter_batch(df: DataFrame, batch_date: str | None, batch_column: str = "batch_date") -> DataFrame:
    """Rows of one batch, or all rows when ``batch_date`` is None."""
    if batch_date is None:
        return df
    return df.where(F.col(batch_column) == F.lit(batch_date))


# Reference SQL over the stored tables, used by the tests: the earliest batch.
CATALOG_SCAN_FIRST_BATCH_SQL = """
SELECT * FROM party_deltas WHERE batch_date = (SELECT MIN(batch_date) FROM party_deltas)
"""
