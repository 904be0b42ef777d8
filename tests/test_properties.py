"""Generated small batches (made up for the test) against plain-Python versions of the rules."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedcurator.operators import dedup, validation
from feedcurator.operators.history import merge_current, merge_touched
from feedcurator.spec import STAGED_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 4, 1, tzinfo=UTC)
TIMES = [None, dt.datetime(1999, 12, 31, 23, 59, 59, tzinfo=UTC), dt.datetime(2000, 1, 1, tzinfo=UTC),
         dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2025, 1, 2, tzinfo=UTC), AS_OF,
         dt.datetime(2099, 1, 1, tzinfo=UTC)]

rows = st.lists(
    st.tuples(
        st.sampled_from([None, "", "A", "a", "A ", "B"]),
        st.sampled_from(TIMES),
        st.sampled_from([None, "n", "m"]),
        st.sampled_from([None, "SG", "sg"]),
        st.sampled_from([None, True, False]),
        st.sampled_from(TIMES[2:5]),
        st.sampled_from(["2025-01-01", "2025-01-02"]),
        st.sampled_from(["f1", "f2"]),
    ),
    min_size=0,
    max_size=25,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, data):
    return spark.createDataFrame([(k, t, n, None, c, d, i, b, f) for k, t, n, c, d, i, b, f in data], STAGED_SCHEMA)


def as_tuple(r):
    return tuple(r)


def sort_key(v):
    # Descending with nulls last: nulls rank below every value.
    return (v is not None, v)


def newest(rows_, cols):
    return max(rows_, key=lambda r: tuple(sort_key(r[c]) for c in cols))


ORDER = ["source_updated_at", "ingested_at", "is_deleted", "name", "dob", "country", "batch_date", "source_file"]


@SETTINGS
@given(rows)
def test_latest_per_key_brute_force(spark, data):
    df = frame(spark, data)
    groups = collections.defaultdict(list)
    for r in df.collect():
        groups[r["party_key"]].append(r)
    expected = collections.Counter(as_tuple(newest(g, ORDER)) for g in groups.values())
    assert collections.Counter(as_tuple(r) for r in dedup.latest_per_key(df).collect()) == expected
    ties = collections.Counter()
    for g in groups.values():
        top = newest(g, ORDER[:2])
        ties.update(as_tuple(r) for r in g if r["source_updated_at"] == top["source_updated_at"]
                    and r["ingested_at"] == top["ingested_at"])
    assert collections.Counter(as_tuple(r) for r in dedup.latest_per_key_ties(df).collect()) == ties


def broken(r):
    t = r["source_updated_at"]
    return (r["party_key"] is None or r["is_deleted"] is None or t is None
            or t < dt.datetime(2000, 1, 1) or t > dt.datetime(2025, 4, 1))


@SETTINGS
@given(rows)
def test_dispositions_brute_force(spark, data):
    df = frame(spark, data)
    collected = df.collect()
    bad = {(r["batch_date"], r["party_key"]) for r in collected if broken(r) and r["party_key"] is not None}
    expected = collections.Counter()
    for r in collected:
        d = "REJECTED" if broken(r) else "WITHHELD" if (r["batch_date"], r["party_key"]) in bad else "CLEAN"
        expected[as_tuple(r) + (d,)] += 1
    got = validation.classify_rows(df, as_of=AS_OF).drop("_broken")
    assert collections.Counter(as_tuple(r) for r in got.collect()) == expected
    stats = {r["batch_date"]: r for r in validation.gate_stats(df, as_of=AS_OF).collect()}
    for b in {r["batch_date"] for r in collected}:
        in_batch = [r for r in collected if r["batch_date"] == b]
        pairs = set()
        for r in in_batch:
            codes = []
            if r["party_key"] is None:
                codes.append("k")
            t = r["source_updated_at"]
            if t is None or t < dt.datetime(2000, 1, 1) or t > dt.datetime(2025, 4, 1):
                codes.append("t")
            if r["is_deleted"] is None:
                codes.append("d")
            pairs.update((as_tuple(r), c) for c in codes)
        assert stats[b]["input_rows"] == len(in_batch) and stats[b]["reject_pairs"] == len(pairs)


@SETTINGS
@given(rows, rows)
def test_merge_is_idempotent_order_free_and_incremental(spark, first, second):
    a, b = frame(spark, first), frame(spark, second)
    feed = ["party_key", "source_updated_at", "name", "dob", "country", "is_deleted", "ingested_at"]
    empty = a.limit(0).select(*feed)

    def bag(df):
        return collections.Counter(as_tuple(r) for r in df.collect())

    ab = merge_current(merge_current(empty, a), b)
    ba = merge_current(merge_current(empty, b), a)
    once = merge_current(empty, a.unionByName(b))
    assert bag(ab) == bag(ba) == bag(once) == bag(merge_current(ab, a.unionByName(b)))
    untouched, merged = merge_touched(merge_current(empty, a), b)
    assert bag(untouched.unionByName(merged)) == bag(once)
