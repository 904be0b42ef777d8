"""Version periods, daily counts and people held twice on small tables with odd rows."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from feedcurator.operators import versions
from feedcurator.spec import FEED_SCHEMA, STAGED_SCHEMA

UTC = dt.timezone.utc


def at(day, hour=8):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def deltas(spark):
    """Made-up versions of few keys, some of them on one day, with repeats and rows that break rules."""
    rng = random.Random(6)
    keys, names = ["A", "a", "", " A", None, "hot"], ["Ann", "ann ", None, "Bo"]
    rows = [
        (rng.choice(keys), rng.choice([at(rng.randint(1, 9), rng.randint(0, 5)), None]) if rng.random() < 0.1 else at(rng.randint(1, 9), rng.randint(0, 5)),
         rng.choice(names), rng.choice([None, dt.date(1980, 1, 2)]), rng.choice(["SG", "sg", None]), rng.choice([True, False, False, None]),
         rng.choice([None, at(9)]), f"2025-01-0{rng.randint(1, 9)}", "f")
        for _ in range(300)
    ]
    rows += rows[:30] + [("hot", at(3, hour), "Ann", None, "SG", False, None, "2025-01-03", "f") for hour in range(24)]
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def test_periods_have_no_gaps_and_one_current_row(spark, deltas):
    none = spark.createDataFrame([], FEED_SCHEMA)
    found = sorted(versions.version_history(none, deltas).collect(), key=lambda row: (row.party_key, row.valid_from))
    for _, own in itertools.groupby(found, key=lambda row: row.party_key):
        own = list(own)
        assert [row.valid_to for row in own] == [*(row.valid_from for row in own[1:]), None]
        assert [row.is_current for row in own] == [False] * (len(own) - 1) + [True]
        assert all(a[3:7] != b[3:7] for a, b in zip(own, own[1:]))
    again = versions.version_history(none, deltas.unionAll(deltas).orderBy(F.desc("batch_date")))
    assert sorted(again.collect(), key=lambda row: (row.party_key, row.valid_from)) == found
    assert versions.version_history(none, deltas.limit(0)).count() == 0


def test_names_match_in_any_unicode_form_and_case(spark):
    born = dt.date(1980, 1, 2)
    people = [
        ("k2", "Zoé ", born), ("k1", " ZOÉ", born), ("K3", "zoé", born), ("k4", "zoé", dt.date(1980, 1, 3)), ("k5", "zoe", born),
        ("k6", " ", born), ("k7", "", born), ("k8", None, born), ("k9", None, born), ("m1", "a  b", born), ("m2", "a b", born),
        ("n1", " x", born), ("n2", "x", born), ("", "same", born), ("o", "same", born),
    ]
    current = spark.createDataFrame([(key, at(1), name, day, "SG", False, at(1)) for key, name, day in people], FEED_SCHEMA)
    found = versions.same_people(current, spark.createDataFrame([], STAGED_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("", "", 2), ("K3", "K3", 3), ("k1", "K3", 3), ("k2", "K3", 3), ("o", "", 2)]
