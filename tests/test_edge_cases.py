"""A hand-built batch covering ties, nulls, bounds and withheld keys.

Run time for these rows is 2024-02-01 00:00:00 UTC. Names and keys are made up
for the test.
"""

import datetime as dt

import pytest

from feedcurator.operators import audit, dedup, validation
from feedcurator.operators.validation import BatchBlocked
from feedcurator.spec import STAGED_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 2, 1, tzinfo=UTC)


def d(day, month=1, year=2024):
    return dt.datetime(year, month, day, tzinfo=UTC)


# (label, key, source time, name, country, deleted, ingested)
ROWS = [
    (1, "A", d(1), "Ann", "SG", False, d(2)),
    (2, "A", d(3), "Ann", "MY", False, d(4)),
    (3, "A", d(2), "Ann", "SG", False, d(9)),
    (4, "B", d(1), "Bo", "TH", False, d(2)),
    (5, "B", d(1), "Bob", "TH", False, d(3)),
    (6, "C", d(1), "Cy", "PH", False, d(2)),
    (7, "C", d(1), "Cy", "PH", False, d(2)),
    (8, "D", d(1), "Di", "ID", False, d(2)),
    (9, "D", d(5), "Di", "ID", True, d(6)),
    (10, None, d(1), "Ed", "VN", False, d(2)),
    (11, "F", d(1, 1, 2099), "Fay", "SG", False, d(2)),
    (12, "F", d(1), "Fay", "SG", False, d(2)),
    (13, "G", d(31, 12, 1999), "Gus", "SG", None, d(2)),
    (14, "H", d(1, 1, 2000), None, "sg", False, None),
    (15, "I", d(1, 2), None, "BN", False, d(1, 2)),
    (16, "J", None, "Jo", None, False, d(2)),
]


@pytest.fixture
def batch(spark):
    data = [(k, t, n, None, c, dl, i, "2024-01-31", f"row-{label}") for label, k, t, n, c, dl, i in ROWS]
    return spark.createDataFrame(data, STAGED_SCHEMA)


def labels(df):
    return sorted(int(r["source_file"].split("-")[1]) for r in df.select("source_file").collect())


def test_latest_per_key_ties_and_single(batch):
    assert batch.count() == 16
    assert dedup.latest_per_key_ties(batch).count() == 11
    one = dedup.latest_per_key(batch)
    assert one.count() == 10
    assert set(labels(one)) >= {2, 5, 9}


def test_quarantine_rows_and_rate(batch):
    q = validation.quarantine_rows(batch, as_of=AS_OF)
    pairs = sorted((int(r["source_file"].split("-")[1]), r["reject_reason"]) for r in q.collect())
    assert pairs == [
        (10, "NULL_PARTY_KEY"),
        (11, "INVALID_SOURCE_UPDATED_AT"),
        (13, "INVALID_SOURCE_UPDATED_AT"),
        (13, "NULL_IS_DELETED"),
        (16, "INVALID_SOURCE_UPDATED_AT"),
    ]
    stats = validation.gate_stats(batch, as_of=AS_OF).first()
    assert stats["reject_pairs"] == 5 and stats["input_rows"] == 16 and stats["bad_rows"] == 4
    assert stats["reject_rate"] == pytest.approx(0.3125) and stats["blocked"]
    with pytest.raises(BatchBlocked):
        validation.hard_validation(batch, as_of=AS_OF)


def test_dispositions(batch):
    out = validation.classify_rows(batch, as_of=AS_OF)
    got = {int(r["source_file"].split("-")[1]): r["disposition"] for r in out.collect()}
    assert [k for k, v in got.items() if v == "WITHHELD"] == [12]
    assert sorted(k for k, v in got.items() if v == "REJECTED") == [10, 11, 13, 16]
    assert sorted(k for k, v in got.items() if v == "CLEAN") == [1, 2, 3, 4, 5, 6, 7, 8, 9, 14, 15]


def test_soft_flags_on_clean_rows(batch):
    clean = validation.hard_validation(batch, as_of=AS_OF, gate_on=False).clean
    flagged = validation.soft_validation(clean).flagged
    flags = {int(r["source_file"].split("-")[1]): r["quality_flag"] for r in flagged.collect()}
    assert flags[14] == "UNKNOWN_COUNTRY" and flags[15] == "MISSING_NAME"
    assert all(v is None for k, v in flags.items() if k not in (14, 15))


def test_duplicate_keys_and_shares(spark, batch):
    dup = {r["party_key"]: r["record_count"] for r in audit.duplicate_keys(batch).collect()}
    assert dup == {"A": 3, "B": 2, "C": 2, "D": 2, "F": 2}
    rejects = validation.quarantine_rows(batch, as_of=AS_OF).drop("source_file")
    share = {r["reject_reason"]: r["pct_of_total_rejections"] for r in audit.reject_reason_share(rejects).collect()}
    assert share == {"INVALID_SOURCE_UPDATED_AT": 60.0, "NULL_PARTY_KEY": 20.0, "NULL_IS_DELETED": 20.0}


def gate_rows(spark, bad, total):
    good = [("K%d" % i, d(1), "n", None, "SG", False, d(2), "b", "f") for i in range(total - bad)]
    broken = [("X%d" % i, d(1), "n", None, "SG", None, d(2), "b", "f") for i in range(bad)]
    return spark.createDataFrame(good + broken, STAGED_SCHEMA)


def test_gate_boundary(spark):
    passes = validation.gate_stats(gate_rows(spark, 5, 100), as_of=AS_OF).first()
    blocks = validation.gate_stats(gate_rows(spark, 6, 100), as_of=AS_OF).first()
    assert not passes["blocked"] and blocks["blocked"]
    empty = spark.createDataFrame([], STAGED_SCHEMA)
    assert validation.gate_stats(empty, as_of=AS_OF).count() == 0
    validation.hard_validation(empty, as_of=AS_OF)


def test_rates_count_each_rule(spark, batch):
    rates = {r["rule"]: (r["broken_rows"], r["total_rows"]) for r in validation.soft_rule_rates(batch).collect()}
    assert rates == {"UNKNOWN_COUNTRY": (2, 16), "MISSING_NAME": (2, 16)}
    alerts = {r["alert_code"] for r in validation.quality_alerts(validation.soft_rule_rates(batch)).collect()}
    assert alerts == {"SOFT_COUNTRY_ANOMALY", "SOFT_NAME_NULL_HIGH"}
    at_threshold = spark.createDataFrame(
        [("K%d" % i, d(1), None if i == 0 else "n", None, "SG", False, d(2), "b", "f") for i in range(10)],
        STAGED_SCHEMA,
    )
    assert validation.quality_alerts(validation.soft_rule_rates(at_threshold)).count() == 0
