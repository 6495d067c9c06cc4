"""Laws and accuracy of the count reports over the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicktally.operators import metrics as M
from clicktally.operators import parse as P
from clicktally.plans import clicks
from clicktally.sources.tables import read_table
from conftest import data_dir


def test_visitor_estimate_accuracy(spark):
    folder = data_dir("sf0.1")
    est = clicks.approx_distinct_visitors(spark, folder)
    exact = M.course_click_days(read_table(spark, folder, "access_log")).groupBy("day", "course_id").agg(
        F.countDistinct("ip").alias("exact"), F.count(F.lit(1)).alias("n"))
    joined = est.join(exact, ["day", "course_id"]).withColumn(
        "err", F.abs(F.col("visitors") - F.col("exact")) / F.col("exact"))
    stats = joined.agg(F.max("err"), F.avg("err"), F.count(F.lit(1)),
                       F.sum((F.col("click_count") != F.col("n")).cast("int")),
                       F.sum(((F.col("visitors") < 1) | (F.col("visitors") > F.col("click_count"))).cast("int"))
                       ).first()
    assert stats[2] == est.count()
    assert stats[0] <= 0.10 and stats[1] <= 0.03
    assert stats[3] == 0 and stats[4] == 0


def test_search_never_exceeds_course_counts(spark):
    folder = data_dir("sf0.01")
    share = clicks.search_share_per_course_day(spark, folder)
    assert share.where((F.col("share") < 0) | (F.col("share") > 1)).count() == 0
    daily = clicks.daily_course_clicks(spark, folder)
    search = clicks.daily_search_course_clicks(spark, folder).groupBy("day", "course_id").agg(
        F.sum("click_count").alias("referred"))
    over = daily.join(search, ["day", "course_id"]).where(F.col("referred") > F.col("click_count"))
    assert over.count() == 0


def test_status_split_sums_to_daily(spark):
    folder = data_dir("odd")
    by_status = clicks.daily_course_status_clicks(spark, folder).groupBy("day", "course_id").agg(
        F.sum("click_count").alias("click_count"))
    daily = clicks.daily_course_clicks(spark, folder)
    assert sorted(map(tuple, by_status.collect())) == sorted(map(tuple, daily.collect()))


def test_counts_do_not_depend_on_batching(spark):
    lines = read_table(spark, data_dir("sf0.01"), "access_log")
    whole = M.daily_course_clicks(M.course_click_days(lines))
    halves = [lines.where(F.col("line_no") % 2 == k) for k in (0, 1)]
    split = (
        M.daily_course_clicks(M.course_click_days(halves[0]))
        .unionByName(M.daily_course_clicks(M.course_click_days(halves[1])))
        .groupBy("day", "course_id").agg(F.sum("click_count").alias("click_count"))
    )
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_rejected_never_exceed_file_lines(spark):
    summary = clicks.rejected_line_summary(spark, data_dir("odd"))
    per_file = summary.groupBy("log_file", "total_lines").agg(F.sum("rejected_lines").alias("bad"))
    assert per_file.where(F.col("bad") > F.col("total_lines")).count() == 0
    assert per_file.groupBy("log_file").count().where(F.col("count") > 1).count() == 0


def test_late_landing_boundaries(spark):
    utc = dt.timezone.utc
    # Log lines made up for the test: the same click landing at different times.
    line = "1.1.1.1\t2034-05-09 23:00:00\t\"GET /class/5.html HTTP/1.1\"\t200\t-"
    landed = [dt.datetime(2034, 5, 9, 23, 59, 59, tzinfo=utc), dt.datetime(2034, 5, 10, 0, 0, tzinfo=utc),
              dt.datetime(2034, 5, 12, 5, 30, tzinfo=utc)]
    rows = [("f", i, t, line) for i, t in enumerate(landed)]
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, landed_at timestamp, value string")
    clicks = P.with_day_and_host(P.course_clicks(P.parse_click_log(lines, ("log_file", "line_no", "landed_at"))))
    got = [tuple(r) for r in M.late_landing_per_day(clicks).collect()]
    assert got == [("20340509", 3, 2, 53)]


def test_traffic_changes_across_a_year_end(spark):
    rows = [("20271230", 8, 7), ("20280102", 8, 14), ("20280108", 9, 1)]
    daily = spark.createDataFrame(rows, "day string, course_id int, click_count bigint")
    got = {(r.day, r.course_id): (r.click_count, r.usual_clicks, r.change) for r in M.course_traffic_changes(daily).collect()}
    assert got == {
        ("20271230", 8): (7, 0, 7), ("20271231", 8): (0, 1, -1), ("20280101", 8): (0, 1, -1), ("20280102", 8): (14, 1, 13),
        **{(f"2028010{d}", 8): (0, 3, -3) for d in (3, 4, 5, 6)}, ("20280107", 8): (0, 2, -2), ("20280108", 8): (0, 2, -2),
        ("20280108", 9): (1, 0, 1),
    }


def test_delivery_gaps(spark):
    files = {
        "s/access.log.2024022822": [1, 2, 2, 3],
        "s/access.log.2024022901": [1, 4],
        "s/access.log.2024022902": [2],
        "s/access.log.2024022903": [1],
        "t/access.log.2024022909": [1],
        "s/access.log.2024023001": [1, 3],
        "s/access.log.2024022924": [1],
    }
    rows = [(name, n) for name, numbers in files.items() for n in numbers]
    got = M.log_delivery_gaps(spark.createDataFrame(rows, "log_file string, line_no bigint"))
    assert {(r.log_file, r.server, r.missing_lines, r.missing_hours) for r in got.collect()} == {
        ("s/access.log.2024022901", "s", 2, 2),
        ("s/access.log.2024022902", "s", 1, 0),
        ("s/access.log.2024023001", None, 1, None),
    }


def test_delivery_gaps_take_each_file_name_apart_once(spark):
    lines = spark.createDataFrame([("s/access.log.2024022822", 2)], "log_file string, line_no bigint")
    plan = M.log_delivery_gaps(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1
