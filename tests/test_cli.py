"""The command-line runner."""

from __future__ import annotations

from clicktally.__main__ import main
from conftest import data_dir


def test_runs_a_job_and_writes_it(spark, scratch):
    out = f"{scratch}/daily"
    assert main(["daily_course_clicks", data_dir("sf0.001"), out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["day", "course_id", "click_count"]
    assert written.count() > 0
