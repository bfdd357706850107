"""The command-line runner."""

from __future__ import annotations

from shelfcheck.__main__ import job_names, main


def test_lists_every_job_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(job_names())
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_runs_a_job_and_writes_parquet(spark, sf001, tmp_path):
    target = str(tmp_path / "summary")
    assert main(["sales_summary", sf001, "--out", target]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["store_id", "total_sales", "average_order_value", "total_orders", "total_customers"]
    assert written.count() > 0
