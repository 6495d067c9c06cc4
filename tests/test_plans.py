"""Physical plans: filters reach the scan, no Python in the hot path,
one exchange per count, and top-k limits applied before the shuffle."""

from __future__ import annotations

from clicktally.operators import counters as K
from clicktally.operators import metrics as M
from clicktally.operators import parse as P
from clicktally.plans import clicks, counters, topics
from clicktally.sources.tables import read_table
from conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    folder = data_dir("sf0.001")
    for job in (clicks.daily_course_clicks, clicks.daily_search_course_clicks, clicks.parse_click_log,
                clicks.approx_distinct_visitors, counters.lookup_course_counts, counters.put_cells):
        plan = plan_of(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_landed_after_filter_is_pushed_to_scan(spark):
    plan = plan_of(clicks.read_log_lines(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at" in plan


def test_topic_filter_is_pushed_to_scan(spark):
    plan = plan_of(topics.read_topics(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(topic, [app-weblog,edge-weblog])]" in plan


def test_counts_shuffle_once_with_partial_aggregation(spark):
    df = clicks.daily_course_clicks(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_top_k_limits_before_exchange(spark):
    df = clicks.top_courses_per_day(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def static_plan(spark, df) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_aggregates_only_probed_keys(spark):
    plan = static_plan(spark, counters.lookup_course_counts(spark, data_dir("sf0.001")))
    # Probed keys, the cells semi-joined with them, and the probes: the
    # aggregated totals reuse the cells' shuffle for the final join.
    nodes = [row.strip().lstrip(":+- ") for row in plan.splitlines()]
    assert sum(n.startswith("Exchange hashpartitioning") for n in nodes) == 3
    assert "LeftSemi" in plan
    assert "SortAggregate" not in plan


def test_drift_reads_the_log_once(spark):
    folder = data_dir("sf0.001")
    compared = K.compared_totals(read_table(spark, folder, "counter_cells"), M.course_click_days(read_table(spark, folder, "access_log")))
    plan = compared._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ReadSchema: struct<value") == 1


def test_increment_shuffles_each_side_once(spark):
    folder = data_dir("sf0.001")
    clicks = K.course_deltas(M.course_click_days(read_table(spark, folder, "access_log")))
    plan = static_plan(spark, K.clicks_added(read_table(spark, folder, "counter_cells"), clicks, 1))
    assert plan.count("Exchange ") <= 3


def test_one_pass_over_the_log_gives_clicks_and_quarantine(spark, scratch):
    lines = read_table(spark, data_dir("sf0.001"), "access_log")
    assert plan_of(P.clicks_and_rejects(lines)).count("FileScan") == 1
    clicks.run_parse(lines, f"{scratch}/parsed")
    written = spark.read.parquet(f"{scratch}/parsed")
    rejected = written.where("rejected = 'true'").select("log_file", "line_no", "value", "reason")
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, P.quarantine_bad_lines(lines).collect()))
    assert written.where("rejected = 'false'").count() == P.parse_click_log(lines).count()
