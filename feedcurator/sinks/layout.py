"""File layout: compaction and partition sizing for a table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcurator.sinks.snapshots import hadoop_fs
from feedcurator.spec import COMPACT_FILES, MIN_PARTITIONS, ROWS_PER_FILE, TARGET_PARTITION_MB


def partitions_for_size(size_gb: float, target_mb: int = TARGET_PARTITION_MB, minimum: int = MIN_PARTITIONS) -> int:
    """max(minimum, floor(GB x 1024 / target MB)): 60 GB gives 240, 1 GB gives 200."""
    return max(minimum, int(math.floor(size_gb * 1024 / target_mb)))


def stored_size_gb(spark: SparkSession, path: str) -> float:
    """Bytes under ``path`` in GB, from the file system's content summary."""
    fs, p = hadoop_fs(spark, path)
    return fs.getContentSummary(p).getLength() / float(1024**3)


def repartition_by_size(df: DataFrame, size_gb: float, columns: list[str] | None = None) -> DataFrame:
    """Spread one table over the sized partition count, hashed on ``columns`` if given.

    Affects only this DataFrame; session settings are untouched.
    """
    n = partitions_for_size(size_gb)
    return df.repartition(n, *columns) if columns else df.repartition(n)


def partition_row_counts(spark: SparkSession, df: DataFrame, n: int) -> DataFrame:
    """Rows in each partition index 0..n-1 of ``df``, empty partitions included."""
    counts = df.groupBy(F.spark_partition_id().alias("partition_index")).agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_index"))
    return ids.join(counts, "partition_index", "left").select(
        "partition_index", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def compact_files(
    df: DataFrame,
    output_path: str,
    n_files: int = COMPACT_FILES,
    rows_per_file: int = ROWS_PER_FILE,
) -> str:
    """Rewrite ``df`` as at most ``n_files + rows / rows_per_file`` Snappy Parquet files.

    ``output_path`` must be a new location; the source table is left as it is. Rows are
    dealt evenly to one writer per file, whose number grows with the table, so reading
    stays as parallel as the input and no file exceeds the row cap.
    """
    shaped = df.repartition(n_files + df.count() // rows_per_file)
    (
        shaped.write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", "snappy")
        .parquet(output_path)
    )
    return output_path


# Reference SQL over the stored tables, used by the tests: compaction changes no row.
COMPACT_FILES_SQL = "SELECT * FROM party_deltas"
