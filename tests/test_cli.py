"""The command line runs a job and writes its result to a new path."""

import os

from feedcurator.__main__ import job_names, main


def test_cli_writes_job_result(spark, data_dir, scratch):
    assert "current_party_state" in job_names() and "first_batch" not in job_names()
    out = f"{scratch}/profile"
    main(["batch_profile", f"{data_dir}/sf0.001", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["batch_date", "raw_total", "raw_unique_keys", "raw_soft_deletes"]
    assert written.count() == spark.read.parquet(f"{data_dir}/sf0.001/party_deltas.parquet").select(
        "batch_date").distinct().count()
