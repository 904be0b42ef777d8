"""Snapshots, staging, quarantine and the load ledger on real files."""

import collections
import datetime as dt
import os

import pytest
from feedcurator.sinks.snapshots import SnapshotStore
from feedcurator.sources.tables import read_table
from feedcurator.spec import FEED_COLUMNS


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def curated(spark, data_dir):
    return read_table(spark, f"{data_dir}/odd", "party_curated")


def test_snapshots_ignore_incomplete_and_round_trip(spark, curated, scratch):
    store = SnapshotStore(spark, f"{scratch}/snap")
    assert store.read_latest().count() == 0 and store.read_latest().columns == list(FEED_COLUMNS)
    first = store.commit(curated)
    assert bag(store.read_latest()) == bag(curated)
    os.makedirs(store.path_of(2)[len("file:"):] if store.path_of(2).startswith("file:") else store.path_of(2))
    assert store.latest_committed() == first
    second = store.commit(curated.limit(5))
    assert store.latest_committed() == second and store.read(first).count() == curated.count()


def test_unreadable_snapshot_raises(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/broken")
    path = store.path_of(1)
    os.makedirs(path)
    open(f"{path}/part-0.parquet", "w").write("not parquet")  # made up for the test: a corrupt data file
    open(f"{path}/_SUCCESS", "w").close()
    with pytest.raises(Exception):
        store.read_latest().collect()


def test_batch_date_is_bound_as_a_value(spark, data_dir):
    from feedcurator.sources.tables import scan_batch

    read_table(spark, f"{data_dir}/sf0.001", "party_deltas").createOrReplaceTempView("raw_feed")
    # Made-up hostile value: must match no row rather than change the query.
    assert scan_batch(spark, "raw_feed", "2025-01-01' OR '1'='1").count() == 0
    assert scan_batch(spark, "raw_feed", "2025-01-01").count() > 0


def test_duplicate_report_order(spark, data_dir):
    from feedcurator.operators.audit import duplicate_keys

    rows = duplicate_keys(read_table(spark, f"{data_dir}/odd", "party_deltas")).collect()
    order = [(-r["record_count"], r["party_key"] is not None, r["party_key"] or "") for r in rows]
    assert order == sorted(order)
