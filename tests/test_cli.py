"""The command-line runner writes a job's result to a new folder."""

import os

from shoplake.__main__ import job_names, main


def test_runner_writes_a_job(spark, sf, tmp_path):
    assert "top_products_by_revenue" in job_names() and "_store" not in job_names()
    out = str(tmp_path / "top")
    main(["top_products_by_revenue", sf, "--out", out, "--master", "local[2]"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 5 and os.path.isdir(out)
