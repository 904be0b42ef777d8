"""Laws of merging, joins, approximations and layouts, on the stored tables."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from feedcurator.operators import approx, dedup, joins
from feedcurator.operators.history import merge_current
from feedcurator.functions.rules import stamp_ingest_time
from feedcurator.sinks import layout
from feedcurator.sources.tables import read_table
from feedcurator.spec import DEFAULT_AS_OF, FEED_COLUMNS, PARTY_FEED


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return {t: read_table(spark, root, t) for t in ("party_deltas", "party_curated", "country_codes")}


def test_merge_is_idempotent_and_order_free(tables):
    deltas = stamp_ingest_time(tables["party_deltas"], DEFAULT_AS_OF, PARTY_FEED)
    hist = tables["party_curated"]
    early = deltas.where(F.col("batch_date") < "2025-02-15")
    late = deltas.where(F.col("batch_date") >= "2025-02-15")
    once = merge_current(hist, deltas)
    twice = merge_current(merge_current(hist, deltas), deltas)
    forward = merge_current(merge_current(hist, early), late)
    backward = merge_current(merge_current(hist, late), early)
    expected = bag(once)
    assert bag(twice) == expected and bag(forward) == expected and bag(backward) == expected
    assert once.count() == once.select("party_key").distinct().count()


def test_latest_per_key_matches_window_ranking(tables):
    from pyspark.sql import Window

    df = stamp_ingest_time(tables["party_deltas"], DEFAULT_AS_OF, PARTY_FEED)
    order = [F.col(c).desc_nulls_last() for c in PARTY_FEED.order_columns(df.columns)]
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy("party_key").orderBy(*order)))
    assert bag(dedup.latest_per_key(df)) == bag(ranked.where("_r = 1").drop("_r"))
    tie_order = [F.col(c).desc_nulls_last() for c in PARTY_FEED.version]
    dense = df.withColumn("_r", F.dense_rank().over(Window.partitionBy("party_key").orderBy(*tie_order)))
    assert bag(dedup.latest_per_key_ties(df)) == bag(dense.where("_r = 1").drop("_r"))


@pytest.mark.parametrize("op", [dedup.latest_per_key, dedup.latest_per_key_ties])
def test_newest_rows_are_limited_before_the_shuffle(tables, op):
    plan = op(tables["party_deltas"])._jdf.queryExecution().executedPlan().toString()
    below_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in below_shuffle and "Partial" in below_shuffle


@pytest.mark.parametrize("salts", [1, 3, 20])
def test_salted_and_broadcast_joins_equal_plain_join(tables, salts):
    raw, codes = tables["party_deltas"], tables["country_codes"]
    plain = raw.join(codes.withColumnRenamed("code", "country"), "country").select(
        *raw.columns, "country_name", "region", "allowed"
    )
    assert bag(joins.salted_join(raw, codes, "country", "code", salts)) == bag(plain)
    assert bag(joins.broadcast_join(raw, codes, "country", "code")) == bag(plain)


def test_small_side_is_broadcast_only_within_the_byte_threshold(spark, tables):
    raw, codes = tables["party_deltas"], tables["country_codes"]
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    small = joins.broadcast_join(raw, codes, "country", "code")
    assert "BroadcastHashJoin" in plan(small)
    rows, threshold = bag(small), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = joins.broadcast_join(raw, codes, "country", "code")
        assert "BroadcastHashJoin" not in plan(shuffled) and bag(shuffled) == rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_approximations_within_bounds(tables):
    raw = tables["party_deltas"]
    exact_keys = {r[0]: r[1] for r in raw.groupBy("batch_date").agg(F.count_distinct("party_key")).collect()}
    for r in approx.approx_batch_profile(raw).collect():
        assert abs(r["approx_unique_keys"] - exact_keys[r["batch_date"]]) <= 0.05 * exact_keys[r["batch_date"]]
    total = raw.count()
    shares = {r[0]: r[1] / total for r in raw.where("party_key is not null").groupBy("party_key").count().collect()}
    listed = {r["party_key"]: r["approx_share"] for r in approx.approx_hot_keys(raw).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(listed)
    assert all(shares[k] >= 0.005 and abs(s - shares[k]) <= 0.001 for k, s in listed.items())


def test_hot_keys_are_found_among_many_keys_without_a_shuffle_by_key(spark):
    # Keys 0 to 39 hold from 0.2% to 1.9% of the rows, null 5%, and all others one row each.
    rows = spark.range(400_000).select(F.explode(F.array_repeat("id", F.when(F.col("id") < 40, 1_000 + 200 * F.col("id")).otherwise(1).cast("int"))).alias("k"))
    rows = rows.withColumn("party_key", F.when(F.rand(1) > 0.05, F.col("k").cast("string"))).repartition(8)
    found = approx.approx_hot_keys(rows)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    listed, total = dict(found.collect()), rows.count()
    shares = {key: n / total for key, n in rows.where("k < 40 and party_key is not null").groupBy("party_key").count().collect()}
    assert {key for key, share in shares.items() if share >= 0.01} <= set(listed)
    assert all(shares[key] >= 0.005 and abs(share - shares[key]) <= min(0.001, 0.1 * shares[key]) for key, share in listed.items())


def test_lag_quantiles_within_rank_bound(tables):
    raw = tables["party_deltas"]
    lag = (F.unix_seconds("ingested_at") - F.unix_seconds("source_updated_at")) / 3600.0
    values = collections.defaultdict(list)
    for r in raw.where("ingested_at is not null and source_updated_at is not null").select("batch_date", lag).collect():
        values[r[0]].append(r[1])
    for r in approx.approx_ingest_lag_quantiles(raw).collect():
        v = sorted(values[r["batch_date"]])
        n = len(v)
        for q, got in ((0.5, r["p50_lag_hours"]), (0.95, r["p95_lag_hours"])):
            lo = v[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = v[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got <= hi


def test_compaction_keeps_rows_and_caps_files(spark, tables, scratch):
    raw = tables["party_deltas"]
    out = layout.compact_files(raw.repartition(30), f"{scratch}/compact", n_files=4, rows_per_file=1000)
    back = spark.read.schema(raw.schema).parquet(out)
    assert bag(back) == bag(raw)
    per_file = back.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r[1] for r in per_file) <= 1000
    assert len(per_file) <= 4 + math.ceil(raw.count() / 1000)


def test_repartition_by_size(spark, tables):
    assert layout.partitions_for_size(60) == 240 and layout.partitions_for_size(1) == 200
    raw = tables["party_deltas"]
    counts = layout.partition_row_counts(spark, layout.repartition_by_size(raw, 0.001, ["party_key"]), 200)
    rows = counts.collect()
    assert len(rows) == 200 and sum(r["rows"] for r in rows) == raw.count()
    spread = layout.repartition_by_size(raw, 0.001, ["party_key"]).select(
        "party_key", F.spark_partition_id().alias("p")
    )
    assert spread.groupBy("party_key").agg(F.count_distinct("p").alias("n")).where("n > 1").count() == 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_union_by_name_keeps_every_row(tables):
    u = dedup.union_by_name(tables["party_curated"], tables["party_deltas"])
    assert u.count() == tables["party_curated"].count() + tables["party_deltas"].count()
    assert u.columns == [*FEED_COLUMNS, "batch_date", "source_file"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_equals_plain_join(tables, how):
    raw = tables["party_deltas"]
    # The other side shares a column name.
    cur = tables["party_curated"].select("party_key", F.col("source_updated_at").alias("batch_date"))
    plain = raw.join(cur.withColumnRenamed("batch_date", "c"), "party_key", how).select(*raw.columns, "c")
    for rows_per_task in (1_000_000, 20):
        assert bag(joins.hot_key_join(raw, cur, "party_key", how=how, rows_per_task=rows_per_task)) == bag(plain)
    salts = dict(joins.key_salts(raw, "party_key", 20).collect())
    assert salts["PK000000000000"] == math.ceil(raw.where("party_key = 'PK000000000000'").count() / 20)


def test_no_task_of_a_hot_key_join_takes_more_than_its_share(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("k"), "id")
    other = spark.range(40_000).select(F.col("id").alias("k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = joins.hot_key_join(rows, other, "k", rows_per_task=500)
        sizes = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 40_000 and max(sizes) < 2 * 40_000 / len(sizes)


def test_incremental_merge_equals_full_merge(spark, tables, scratch):
    from feedcurator.operators.history import merge_touched
    from feedcurator.sinks.snapshots import SnapshotStore

    hist = dedup.latest_per_key(tables["party_curated"]).select(*FEED_COLUMNS)
    deltas = stamp_ingest_time(tables["party_deltas"], DEFAULT_AS_OF, PARTY_FEED)
    untouched, merged = merge_touched(hist, deltas)
    assert bag(untouched.unionByName(merged)) == bag(merge_current(hist, deltas))
    store = SnapshotStore(spark, f"{scratch}/inc")
    store.commit(hist)
    path = store.commit_merge(*merge_touched(store.read_latest(), deltas))
    assert bag(store.read(path)) == bag(merge_current(hist, deltas))


def test_hot_key_flagging_equals_plain_flagging(tables):
    from feedcurator.operators import validation

    rows = stamp_ingest_time(tables["party_deltas"], DEFAULT_AS_OF, PARTY_FEED)
    hot = joins.hot_keys(rows, "party_key")
    assert hot
    split = validation.classify_rows(rows, hot_keys=hot)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert bag(split.drop("_broken")) == bag(validation.classify_rows(rows).drop("_broken"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_rule_filters(spark, data_dir):
    from feedcurator import jobs

    root = f"{data_dir}/sf0.01"
    profile_plan = _plan(jobs.batch_profile(spark, root))
    assert "ReadSchema: struct<party_key:string,is_deleted:boolean,batch_date:string>" in profile_plan
    quarantine_plan = _plan(jobs.quarantine_rows(spark, root))
    assert "PushedFilters: [Or(" in quarantine_plan and "IsNull(party_key)" in quarantine_plan
    reconcile_plan = _plan(jobs.reconcile_counts(spark, root))
    assert "BroadcastNestedLoopJoin" in reconcile_plan or "BroadcastExchange" in reconcile_plan
