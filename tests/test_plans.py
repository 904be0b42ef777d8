"""The daily run, the backfill and the streams on landing files the tests build."""

import collections
import datetime as dt
import os
import time

import pyarrow.parquet as pq

from feedcurator.operators.history import merge_current
from feedcurator.plans import backfill
from feedcurator.sinks.snapshots import SnapshotStore
from feedcurator.sources.tables import read_table
from feedcurator.streaming import upsert

BATCHES = ("2025-01-01", "2025-01-02", "2025-02-20")


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def land(data_dir, root, batches):
    table = pq.read_table(f"{data_dir}/sf0.01/delta_lines.parquet").to_pandas()
    table = table[table["batch_date"].isin(batches)]
    for f, g in table.groupby("source_file"):
        batch, name = f.split("/")[-2:]
        os.makedirs(f"{root}/{batch}", exist_ok=True)
        with open(f"{root}/{batch}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(x + "\n" for x in g.sort_values("line_no")["line"]))


def test_backfill_writes_in_proportion_to_its_batches(spark, scratch):
    columns = "party_key string, source_updated_at timestamp, name string, dob date, country string, is_deleted boolean, ingested_at timestamp"
    at = lambda day: dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)
    hist = spark.createDataFrame([(f"p{i}", at(1), "n", None, "DE", False, at(1)) for i in range(2000)], columns)
    # The third day brings an older version of p1, and later days make the changes outgrow the table.
    keys = {2: ["p1"], 3: ["p1", "q"], 4: [f"r{i}" for i in range(4000)], 5: ["q"], 6: ["p1"]}
    rows = [(key, at(1 if (day, key) == (3, "p1") else day), f"n{day}", None, "", day == 6, at(day), f"2025-01-0{day}", "f") for day in keys for key in keys[day]]
    raw = spark.createDataFrame(rows, f"{columns}, batch_date string, source_file string")
    store = SnapshotStore(spark, f"{scratch}/small-steps")
    run = backfill.sequential_backfill(spark, raw, hist, store)
    assert bag(run.table) == bag(merge_current(hist, raw)) == bag(store.read_latest())
    stored = [spark.read.parquet(store.path_of(version)).count() for version in store.versions()]
    assert stored == [2000, 1, 2, 4000, 6001, 1]
    assert bag(store.read(store.path_of(3))) == bag(merge_current(hist, raw.where("batch_date <= '2025-01-03'")))
