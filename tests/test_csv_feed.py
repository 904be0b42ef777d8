"""The landed-file reader against a plain-Python reading of the same files."""

import collections
import os

import pyarrow.parquet as pq
import pytest

import csv_reference
from feedcurator.sources import csv_feed
from feedcurator.spec import FEED_COLUMNS


def land(rows_by_file, root):
    """Write files as <root>/<batch>/<name>, each line followed by a line feed."""
    for path, lines in rows_by_file.items():
        batch, name = path.split("/")[-2:]
        os.makedirs(f"{root}/{batch}", exist_ok=True)
        with open(f"{root}/{batch}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


@pytest.fixture(scope="module")
def landed(data_dir, tmp_path_factory):
    table = pq.read_table(f"{data_dir}/sf0.001/delta_lines.parquet").to_pandas()
    files = {f: list(g.sort_values("line_no")["line"]) for f, g in table.groupby("source_file")}
    root = str(tmp_path_factory.mktemp("landing"))
    land(files, root)
    return files, root


def expected(files):
    rows, bad = collections.Counter(), collections.Counter()
    for f, lines in files.items():
        for values, malformed, raw in csv_reference.read_file(lines):
            rows[tuple(values) + (f,)] += 1
            if malformed:
                bad[(f, raw)] += 1
    return rows, bad


def test_typed_rows_match_reference(spark, landed):
    files, root = landed
    typed = csv_feed.read_landed(spark, root, lineage_root="/data/landing/party")
    got = collections.Counter(tuple(r) for r in typed.select(*FEED_COLUMNS, "source_file").collect())
    rows, _ = expected(files)
    assert got == rows


def test_malformed_lines_match_reference(spark, landed):
    files, root = landed
    typed = csv_feed.read_landed(spark, root, lineage_root="/data/landing/party")
    got = collections.Counter(tuple(r) for r in csv_feed.malformed_lines(typed).collect())
    _, bad = expected(files)
    assert got == bad
    report = {r["source_file"]: (r["data_lines"], r["malformed_lines"]) for r in csv_feed.corrupt_line_report(typed).collect()}
    for f in files:
        data_lines = sum(1 for _ in csv_reference.read_file(files[f]))
        if data_lines:
            assert report[f] == (data_lines, sum(n for (ff, _), n in bad.items() if ff == f))


def test_malformed_examples(spark, scratch):
    # Made-up lines showing each kind of malformed value.
    lines = [
        "party_key,source_updated_at,name,dob,country,is_deleted,ingested_at",
        "a,2024-01-01T00:00:00,Ann,1990-01-01,SG,true,2024-01-01T00:00:00",
        "b,2024-01-01 00:00:00,Bo,1990-01-01,SG,TRUE,",
        "c,2024-01-01T00:00:00Z,Cy,1990-01-01,SG,1,",
        "d,2024-01-01T00:00:00.5,Di,01/02/1990,SG,false,",
        ",2024-01-01T00:00:00,\"\",1990-01-01,SG,false,",
        "e,2024-01-01T00:00:00,Ed,1990-01-01,SG,false",
        "f,2024-01-01T00:00:00,Fay,1990-01-01,SG,true,2024-01-01T00:00:00,x",
        "g,2024-01-01T00:00:00,\"Gus \"\"G\"\", Jr\",1990-01-01,SG,false,2024-01-01T00:00:00\r",
        "h,2024-01-01T00:00:00,\"Hal,1990-01-01,SG,false,2024-01-01T00:00:00",
        "",
    ]
    land({"/x/2024-01-01/part-00000.csv": lines}, scratch)
    typed = csv_feed.read_landed(spark, scratch)
    rows = {r["party_key"]: r for r in typed.collect()}
    assert rows["a"]["malformed_line"] is None
    assert rows["b"]["source_updated_at"] is None and rows["b"]["is_deleted"] is True and rows["b"]["malformed_line"]
    assert rows["c"]["is_deleted"] is None and rows["c"]["malformed_line"]
    assert rows["d"]["dob"] is None and rows["d"]["malformed_line"]
    assert rows[None]["name"] is None and rows[None]["malformed_line"] is None
    assert rows["e"]["ingested_at"] is None and rows["e"]["malformed_line"]
    assert rows["f"]["ingested_at"] is not None and rows["f"]["malformed_line"]
    assert rows["g"]["name"] == 'Gus "G", Jr' and rows["g"]["malformed_line"] is None
    assert rows["h"]["malformed_line"] and rows["h"]["dob"] is None
    assert len(rows) == 9 and all(r["batch_date"] == "2024-01-01" for r in rows.values())


def test_header_check(spark):
    # Made-up first lines of three files.
    lines = spark.createDataFrame(
        [
            ("f1", "b", 1, "party_key,source_updated_at,name,dob,country,is_deleted,ingested_at\r"),
            ("f1", "b", 2, "x"),
            ("f2", "b", 1, "party_key,source_updated_at,full_name,dob,country,is_deleted,ingested_at"),
            ("f3", "b", 2, "PK1,2024-01-01T00:00:00,a,,SG,false,"),
        ],
        "source_file string, batch_date string, line_no bigint, line string",
    )
    got = {r["source_file"]: r["status"] for r in csv_feed.header_check(lines).collect()}
    assert got == {"f2": "MISMATCH", "f3": "MISSING"}


def test_landing_manifest(spark, landed):
    files, root = landed
    got = {r["batch_date"]: r for r in csv_feed.landing_manifest(spark, root).collect()}
    sizes = collections.defaultdict(list)
    for f, lines in files.items():
        sizes[f.split("/")[-2]].append(sum(len(x.encode("utf-8")) + 1 for x in lines))
    assert set(got) == set(sizes)
    for b, s in sizes.items():
        r = got[b]
        assert (r["file_count"], r["total_bytes"], r["smallest_file_bytes"], r["largest_file_bytes"]) == (
            len(s), sum(s), min(s), max(s))


def test_every_landed_file_is_read_whatever_its_name(spark, scratch):
    header = "party_key,source_updated_at,name,dob,country,is_deleted,ingested_at"
    files = {f"2025-01-01/{name}": [header, f"{name},,,,,,"] for name in ("part-0.csv", "late.csv", "rerun-2.txt")}
    land(files, scratch)
    assert {row.party_key for row in csv_feed.read_landed(spark, scratch).collect()} == {"part-0.csv", "late.csv", "rerun-2.txt"}
    assert csv_feed.landing_manifest(spark, scratch).first()["file_count"] == 1


def test_first_lines_go_once_however_a_file_is_split(spark, scratch):
    files = {f"2025-01-01/{name}": ["key"] + [f"{name}{i},,,,,," for i in range(400)] for name in "abc"}
    land(files, scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        typed = csv_feed.read_landed(spark, scratch)
        assert typed.rdd.getNumPartitions() > 3
        assert sorted(row.party_key for row in typed.collect()) == sorted(f"{name}{i}" for name in "abc" for i in range(400))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
