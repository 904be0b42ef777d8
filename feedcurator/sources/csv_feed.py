"""Landed CSV files of the feed: typed scans, malformed-line capture and checks.

Landing layout: ``<landing_root>/<batch_date>/<file>``, one folder per batch; every file
there is read, whatever its name.
Files are read with a fixed schema (no inference) and the feed's exact formats:

- each file's first line is the header and is dropped, whatever it holds;
  fields bind by position;
- fields split on commas outside double quotes, and a doubled quote inside a
  quoted field stands for one quote (RFC 4180); an empty field, quoted or
  not, is null; white space is kept;
- timestamps must be ``yyyy-MM-dd'T'HH:mm:ss`` (UTC), dates ``yyyy-MM-dd`` and
  booleans ``true``/``false`` in any case; any other text nulls that field only;
- missing trailing fields are null and extra ones are ignored.

A line with the wrong number of fields, an unparsable non-empty value or an
unbalanced quote is malformed; its raw text is kept in a separate column so it
can be quarantined as ``MALFORMED_ROW``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcurator.spec import DATE_FORMAT, EXPECTED_HEADER, FEED_SCHEMA, TIMESTAMP_FORMAT

CORRUPT_COLUMN = "_corrupt_record"
MALFORMED_COLUMN = "malformed_line"


#: How the text of one line is parsed.
LINE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "timeZone": "UTC",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: A line of which some field opens a quote that never closes.
OPEN_QUOTE = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+$'


def landing_glob(landing_root: str, batch_date: str | None = None, pattern: str = "*") -> str:
    folder = "*" if batch_date is None else batch_date
    return f"{landing_root.rstrip('/')}/{folder}/{pattern}"


def lineage_columns(path: Column, lineage_root: str | None) -> tuple[Column, Column]:
    """(source_file, batch_date) of a landed file path.

    The batch is the name of the folder holding the file. With ``lineage_root``,
    the source file is recorded as ``<lineage_root>/<batch>/<file>``, so lineage
    does not depend on where the landing folder happens to be mounted.
    """
    batch = F.element_at(F.split(path, "/"), -2)
    if lineage_root is None:
        return path, batch
    name = F.element_at(F.split(path, "/"), -1)
    return F.concat_ws("/", F.lit(lineage_root.rstrip("/")), batch, name), batch


def without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of one task (line, path, block_start) without the first line of each file.

    A task reads one block of a file after another, each from its start, so a file's first
    line is where the path or block changes to a block at byte 0.
    """
    before = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        path, start = batch["path"], batch["block_start"]
        same = pc.and_(pc.equal(path[1:], path[:-1]), pc.equal(start[1:], start[:-1]))
        continued = pa.concat_arrays([pa.array([before == (path[0], start[0])]), same])
        before = (path[-1], start[-1])
        yield batch.filter(pc.or_(continued, pc.greater(start, 0)))


def typed_lines(lines: DataFrame, lineage_root: str | None, feed_schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Feed columns, lineage and the malformed-line text from a text read of landed files.

    Lines end at a line feed only. Python tasks drop each file's first line; the rest is
    parsed by Spark's own CSV parser.
    """
    data = lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    ).mapInArrow(without_first_lines, "line string, path string, block_start long")
    fields = [*feed_schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fields)
    parsed = (
        data.withColumn("line", F.regexp_replace("line", "\r$", ""))
        .where(F.col("line") != "")
        .withColumn("parsed", F.from_csv("line", schema, LINE_OPTIONS))
    )
    # The parser also takes signed years of five and more digits, which the format does not allow.
    times = [f.name for f in feed_schema.fields if isinstance(f.dataType, (T.TimestampType, T.DateType))]
    long_year = {name: F.coalesce(F.year(F.col("parsed")[name]) > 9999, F.lit(False)) for name in times}
    open_quote = F.contains("line", F.lit('"')) & F.col("line").rlike(OPEN_QUOTE)
    malformed = reduce(Column.__or__, long_year.values(), F.col("parsed")[CORRUPT_COLUMN].isNotNull() | open_quote)
    source_file, batch = lineage_columns(F.col("path"), lineage_root)
    return parsed.select(
        *[
            (F.when(~long_year[f.name], F.col("parsed")[f.name]) if f.name in long_year else F.col("parsed")[f.name]).alias(f.name)
            for f in feed_schema.fields
        ],
        source_file.alias("source_file"),
        batch.alias("batch_date"),
        F.when(malformed, F.col("line")).alias(MALFORMED_COLUMN),
    )


def read_landed(
    spark: SparkSession,
    landing_root: str,
    batch_date: str | None = None,
    lineage_root: str | None = None,
    feed_schema: T.StructType = FEED_SCHEMA,
) -> DataFrame:
    """Typed rows of the landed files, one batch or all; ``{a,b}`` names several batches.

    Columns: the feed columns, ``source_file``, ``batch_date`` and
    ``malformed_line`` (raw text of a malformed line, else null).
    """
    lines = spark.read.option("lineSep", "\n").text(landing_glob(landing_root, batch_date))
    return typed_lines(lines, lineage_root, feed_schema)


def malformed_lines(typed: DataFrame, *others: str) -> DataFrame:
    """(source_file, raw_line) of every malformed line, and ``others`` of its columns; repeats kept."""
    return typed.where(F.col(MALFORMED_COLUMN).isNotNull()).select(
        "source_file", F.col(MALFORMED_COLUMN).alias("raw_line"), *others
    )


def corrupt_line_report(typed: DataFrame) -> DataFrame:
    """Per file with data lines: data lines, malformed lines and their share."""
    return typed.groupBy("source_file").agg(
        F.max("batch_date").alias("batch_date"),
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col(MALFORMED_COLUMN).isNotNull()).alias("malformed_lines"),
    ).withColumn("malformed_share", F.col("malformed_lines") / F.col("data_lines"))


def header_check(lines: DataFrame, expected: str = EXPECTED_HEADER) -> DataFrame:
    """Files whose first line is not exactly the expected header.

    ``lines`` holds one row per line (source_file, batch_date, line_no, line).
    The first line per file is a pre-aggregated struct minimum, one row per file.
    status: MISSING when the text before the first comma is not the first column
    name (the line holds data a headed read would drop), else MISMATCH.
    """
    first_col = expected.split(",")[0]
    first = lines.groupBy("source_file").agg(
        F.min(F.struct("line_no", "line")).alias("_first"), F.max("batch_date").alias("batch_date")
    )
    text = F.regexp_replace(F.col("_first.line"), "\r$", "")
    status = F.when(F.substring_index(F.col("first_line"), ",", 1) != F.lit(first_col), F.lit("MISSING")).otherwise(
        F.lit("MISMATCH")
    )
    return (
        first.select("source_file", "batch_date", text.alias("first_line"))
        .where(F.col("first_line") != F.lit(expected))
        .select("source_file", "batch_date", "first_line", status.alias("status"))
    )


CSV_HEADER_CHECK_SQL = """
WITH f AS (
  SELECT source_file, batch_date, regexp_replace(line, '\\r$', '') AS first_line
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM delta_lines)
  WHERE rn = 1
)
SELECT source_file, batch_date, first_line,
       CASE WHEN split_part(first_line, ',', 1) <> 'party_key' THEN 'MISSING' ELSE 'MISMATCH' END AS status
FROM f
WHERE first_line <> 'party_key,source_updated_at,name,dob,country,is_deleted,ingested_at'
"""


def landing_manifest(spark: SparkSession, landing_root: str, pattern: str = "part-*.csv") -> DataFrame:
    """Per batch folder: matching files, total bytes, smallest and largest file.

    Uses the binary-file source for listing only: ``length`` comes from file
    metadata and the ``content`` column is never selected, so no file is read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(landing_glob(landing_root, None, pattern))
        .select(F.element_at(F.split("path", "/"), -2).alias("batch_date"), "length")
    )
    return files.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("length").alias("total_bytes"),
        F.min("length").alias("smallest_file_bytes"),
        F.max("length").alias("largest_file_bytes"),
    )
