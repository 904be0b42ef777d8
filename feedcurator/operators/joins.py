"""Joins for lookups and skewed keys.

- :func:`broadcast_join` lets Spark broadcast the small side while its bytes allow,
  and shuffles both sides beyond that.
- :func:`salted_join` spreads a hot key of the large side over ``salt_factor``
  tasks by hashing each large row to one salt and copying each small row once
  per salt; it matches exactly the pairs of the plain join.
- :func:`hot_key_join` gives each key as many salts as its size needs, one for
  most; for joins where both sides are large (:func:`skewed_key_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcurator.spec import SALT_FACTOR

#: Rows of one key that a single task should join.
ROWS_PER_TASK = 1_000_000
#: Most keys that can be spread, which bounds the list of them.
MOST_HOT_KEYS = 10_000


def broadcast_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str | None = None,
) -> DataFrame:
    """Inner equi-join with a small side, which Spark broadcasts if its bytes allow.

    The output keeps the large side's columns (its key once) followed by the
    small side's other columns. Null keys never match.
    """
    small_key = small_key or large_key
    right = small.withColumnRenamed(small_key, "_sk")
    joined = large.join(right, large[large_key] == right["_sk"], "inner")
    others = [c for c in small.columns if c != small_key]
    return joined.select(*[large[c] for c in large.columns], *others)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str | None = None,
    salt_factor: int = SALT_FACTOR,
    salt_columns: list[str] | None = None,
) -> DataFrame:
    """Inner equi-join that splits every key of ``large`` over ``salt_factor`` tasks.

    Each large row takes salt ``pmod(xxhash64(salt_columns), salt_factor)``
    (default: all of its columns, so identical rows get identical output); each
    small row is copied once per salt. The join key is (key, salt), so a key
    holding half the rows is spread over ``salt_factor`` reducers. One key
    column in the output, no salt column.
    """
    if salt_factor < 1:
        raise ValueError("salt_factor must be at least 1")
    small_key = small_key or large_key
    salt_cols = salt_columns or large.columns
    salted_large = large.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_factor)))
    salted_small = small.withColumnRenamed(small_key, "_sk").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt_factor - 1).cast("bigint")))
    )
    joined = salted_large.join(
        salted_small,
        (salted_large[large_key] == salted_small["_sk"]) & (salted_large["_salt"] == salted_small["_salt"]),
        "inner",
    )
    others = [c for c in small.columns if c != small_key]
    return joined.select(*[salted_large[c] for c in large.columns], *[salted_small[c] for c in others])


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Non-null values of ``key`` holding more than ``min_share`` of the rows.

    Counts are combined map-side before the shuffle; at most ``1 / min_share``
    values can qualify, so the list brought to the driver is bounded.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = F.broadcast(df.agg(F.count(F.lit(1)).alias("_total")))
    hot = counts.crossJoin(total).where(F.col("_n") > F.lit(min_share) * F.col("_total")).select(key)
    return [r[0] for r in hot.collect()]


def key_salts(rows: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more rows than one task should take, and over how many tasks to spread each.

    Counted over the key column alone and combined map-side. A key is listed only if it also
    holds more than one in MOST_HOT_KEYS of all rows, so the result has fewer rows than that.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    total = F.broadcast(counts.agg(F.sum("_n").alias("_total")))
    hot = counts.crossJoin(total).where((F.col("_n") > rows_per_task) & (F.col("_n") * MOST_HOT_KEYS > F.col("_total")))
    return hot.select("_hot", F.ceil(F.col("_n") / rows_per_task).alias("_salts"))


def hot_key_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str | None = None,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner or left equi-join where both sides may be large and a few keys are hot.

    Each key is spread over as many tasks as its rows in ``large`` need: cold keys have the
    one salt 0, and only rows of hot keys are copied on the other side. So one join reads each
    side once, and its largest task does not grow with the data. Output layout as
    :func:`broadcast_join`. Null keys never match.
    """
    small_key = small_key or large_key
    others = [c for c in small.columns if c != small_key]
    salts = F.broadcast(key_salts(large, large_key, rows_per_task))
    # Repeated rows get different salts where different tasks read them.
    chance = F.pmod(F.xxhash64(*large.columns, F.spark_partition_id()), F.coalesce("_salts", F.lit(1)))
    left = large.join(salts, large[large_key] == F.col("_hot"), "left").select(*large.columns, chance.alias("_salt"))
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_salts", F.lit(1)) - 1))
    right = small.join(salts, small[small_key] == F.col("_hot"), "left")
    right = right.select(F.col(small_key).alias("_sk"), copies.alias("_ss"), *(F.col(c).alias(f"_s_{c}") for c in others))
    joined = left.join(right, (F.col(large_key) == F.col("_sk")) & (F.col("_salt") == F.col("_ss")), how)
    return joined.select(*large.columns, *(F.col(f"_s_{c}").alias(c) for c in others))


def skewed_key_join(
    deltas: DataFrame,
    curated: DataFrame,
    key: str = "party_key",
    time_column: str = "source_updated_at",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Raw rows joined to current rows of the same key, with whether the raw version is newer.

    Both sides can be large, so neither is broadcast; keys with many raw rows are spread.
    """
    cur = curated.select(F.col(key), F.col(time_column).alias("curated_source_updated_at"))
    left = deltas.select(key, "batch_date", time_column)
    return hot_key_join(left, cur, key, rows_per_task=rows_per_task).select(
        key,
        "batch_date",
        time_column,
        "curated_source_updated_at",
        (F.col(time_column) > F.col("curated_source_updated_at")).alias("is_newer"),
    )


# Reference SQL over the stored tables, used by the tests.
COUNTRY_ENRICHMENT_SQL = """
SELECT d.*, c.country_name, c.region, c.allowed
FROM party_deltas d JOIN country_codes c ON d.country = c.code
"""

SKEWED_KEY_JOIN_SQL = """
SELECT d.party_key, d.batch_date, d.source_updated_at, c.source_updated_at AS curated_source_updated_at,
       d.source_updated_at > c.source_updated_at AS is_newer
FROM party_deltas d JOIN party_curated c ON d.party_key = c.party_key
"""
