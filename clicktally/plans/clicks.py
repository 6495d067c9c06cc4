"""Named batch jobs over the landed access log.

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame; nothing is collected.  The result SQL next to a job states
its result independently, in DuckDB's dialect over views named after the
tables, and the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators import metrics as M
from clicktally.operators import parse as P
from clicktally.sources import logs as S
from clicktally.sources import topics as TP
from clicktally.session import new_work_dir
from clicktally.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def _course_click_days(spark: SparkSession, folder: str) -> DataFrame:
    return M.course_click_days(_lines(spark, folder))


def split_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The five tab-separated fields of every line and their count."""
    return P.split_log_fields(_lines(spark, folder)).select(
        "log_file", "line_no", "n_fields", "ip", "raw_time", "request", "status_text", "referer"
    )


def request_path(spark: SparkSession, folder: str) -> DataFrame:
    """The requested path of every line with at least three fields."""
    return P.request_paths(_lines(spark, folder))


def extract_course_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct requested path with its course id (0 other page, null malformed)."""
    return P.distinct_paths_with_course(_lines(spark, folder))


def log_time_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw log time with its 14-digit compact form."""
    return P.log_time_compact_table(_lines(spark, folder))


def log_time_millis(spark: SparkSession, folder: str, log_tz: str = "UTC") -> DataFrame:
    """Each distinct raw log time as epoch milliseconds in ``log_tz``."""
    return P.log_time_millis_table(_lines(spark, folder), log_tz)


def run_parse(lines: DataFrame, out_dir: str) -> None:
    """Parse the log once and write both outcomes: well-formed lines below
    ``<out_dir>/rejected=false``, the others below ``rejected=true``."""
    both = P.clicks_and_rejects(lines).withColumn("rejected", F.col("reason").isNotNull())
    both.write.partitionBy("rejected").parquet(out_dir)


def _parsed(spark: SparkSession, folder: str, job: str) -> DataFrame:
    path = new_work_dir(spark, job)
    run_parse(_lines(spark, folder), path)
    schema = P.clicks_and_rejects(_lines(spark, folder)).schema.add("rejected", "boolean")
    return spark.read.schema(schema).parquet(path)


def parse_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed click table of every well-formed line; the others stand in the
    quarantine that the same pass writes, with their reason."""
    return _parsed(spark, folder, "parse_click_log").where("NOT rejected").select("log_file", "line_no", *P.CLICK_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine, as written: every line that cannot be parsed, with the
    first reason it fails."""
    path = f"{new_work_dir(spark, 'quarantine_bad_lines')}/quarantine"
    P.quarantine_bad_lines(_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks on course pages (course id not 0)."""
    return P.course_clicks(P.parse_click_log(_lines(spark, folder)))


def referer_host(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct referer of the click table with its referring host."""
    return P.referer_host_table(_lines(spark, folder))


def referred_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks that came from a referring host, with the host."""
    return P.referred_clicks(P.course_clicks(P.parse_click_log(_lines(spark, folder))))


def day_course_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (day, course) of course clicks with their counter row key."""
    return M.day_course_keys(_course_click_days(spark, folder))


def day_search_course_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (day, host, course) of referred clicks with their row key."""
    return M.day_search_course_keys(_course_click_days(spark, folder))


def daily_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks per day and course."""
    return M.daily_course_clicks(_course_click_days(spark, folder))


def daily_search_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Referred course clicks per day, host and course."""
    return M.daily_search_course_clicks(_course_click_days(spark, folder))


def daily_course_status_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks per day, course and HTTP status."""
    return M.daily_course_status_clicks(_course_click_days(spark, folder))


def search_share_per_course_day(spark: SparkSession, folder: str) -> DataFrame:
    """Total and referred clicks per day and course, and the referred share."""
    return M.search_share_per_course_day(_course_click_days(spark, folder))


def approx_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct client ips per day and course, with exact clicks."""
    return M.approx_distinct_visitors(_course_click_days(spark, folder))


def top_courses_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most clicked courses of each day."""
    return M.top_courses_per_day(M.daily_course_clicks(_course_click_days(spark, folder)))


def top_search_hosts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Three referring hosts with the most course clicks each day."""
    return M.top_search_hosts_per_day(M.daily_host_clicks(_course_click_days(spark, folder)))


def preview_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """First ten course clicks in a fixed order."""
    return M.preview_clicks(P.course_clicks(P.parse_click_log(_lines(spark, folder))))


def rejected_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per log file and reason, next to the file's line count."""
    return M.rejected_line_summary(P.classify_lines(_lines(spark, folder)))


def render_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines rendered back into the five-field log format."""
    return M.render_access_log(P.classify_lines(_lines(spark, folder)))


def late_landing_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per log day: course clicks, how many landed after the day ended, and
    the longest such lag in hours."""
    lines = _lines(spark, folder)
    clicks = P.with_day_and_host(
        P.course_clicks(P.parse_click_log(lines, ("log_file", "line_no", "landed_at")))
    )
    return M.late_landing_per_day(clicks)


def course_traffic_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each course's clicks of a day against its average over the week before."""
    daily = M.daily_course_clicks(_course_click_days(spark, folder))
    # Read twice below, so the log is not parsed twice.
    path = new_work_dir(spark, "course_traffic_changes")
    daily.write.parquet(path)
    return M.course_traffic_changes(spark.read.schema(daily.schema).parquet(path))


def log_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Log files with lines that never landed, or hourly files missing before them."""
    return M.log_delivery_gaps(_lines(spark, folder))


def read_log_lines(
    spark: SparkSession, folder: str, since: dt.datetime = S.DEFAULT_SINCE
) -> DataFrame:
    """Lines of files that landed after ``since``."""
    return S.read_log_lines(_lines(spark, folder), since)


def publish_lines(
    spark: SparkSession, folder: str, topic: str = TP.DEFAULT_PUBLISH_TOPIC
) -> DataFrame:
    """Every raw line as a topic record on ``topic``."""
    return TP.publish_lines(_lines(spark, folder), topic)


# Result SQL (DuckDB) -------------------------------------------------------
#
# PARSED_LINES_SQL is a chain of CTEs ending in ``classified``: one row per
# access_log row with the parsed fields and the first failing reason.  It
# mirrors the parsing rules with DuckDB's own string functions.

PARSED_LINES_SQL = r"""
pieces AS (
  SELECT log_file, line_no, landed_at, value,
         CASE WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
  FROM access_log
),
fields AS (
  SELECT log_file, line_no, landed_at, value, len(f) AS n_fields,
         f[1] AS ip, f[2] AS raw_time, f[3] AS request, f[4] AS status_text, f[5] AS referer
  FROM pieces
),
request_pieces AS (
  SELECT *,
         CASE WHEN request IS NULL OR rtrim(request, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(request, ' '), ' ') END AS rp
  FROM fields
),
with_path AS (
  SELECT * EXCLUDE (rp), CASE WHEN len(rp) >= 2 THEN rp[2] END AS path
  FROM request_pieces
),
path_pieces AS (
  SELECT *,
         CASE WHEN path IS NULL OR rtrim(path, '/') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(path, '/'), '/') END AS pp
  FROM with_path
),
with_course AS (
  SELECT * EXCLUDE (pp),
         CASE WHEN path IS NULL THEN NULL
              WHEN NOT starts_with(path, '/class') THEN 0
              WHEN len(pp) < 3 THEN NULL
              WHEN position('.' IN pp[3]) = 0 THEN NULL
              WHEN NOT regexp_full_match(split_part(pp[3], '.', 1), '[+-]?[0-9]+') THEN NULL
              ELSE TRY_CAST(split_part(pp[3], '.', 1) AS INTEGER) END AS course_id,
         CASE WHEN raw_time IS NOT NULL
               AND regexp_full_match(raw_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND TRY_CAST(substr(raw_time, 1, 10) AS DATE) IS NOT NULL
               AND CAST(substr(raw_time, 12, 2) AS INTEGER) <= 23
               AND CAST(substr(raw_time, 15, 2) AS INTEGER) <= 59
               AND CAST(substr(raw_time, 18, 2) AS INTEGER) <= 59
              THEN replace(replace(replace(raw_time, '-', ''), ':', ''), ' ', '') END AS "time",
         CASE WHEN status_text IS NOT NULL AND regexp_full_match(status_text, '[+-]?[0-9]+')
              THEN TRY_CAST(status_text AS INTEGER) END AS status_code
  FROM path_pieces
),
classified AS (
  SELECT *,
         CASE WHEN n_fields < 5 THEN 'too_few_fields'
              WHEN path IS NULL THEN 'bad_request'
              WHEN course_id IS NULL THEN 'bad_course_id'
              WHEN "time" IS NULL THEN 'bad_time'
              WHEN status_code IS NULL THEN 'bad_status' END AS reason
  FROM with_course
),
clicks AS (
  SELECT log_file, line_no, landed_at, ip, "time", course_id, status_code, referer,
         CASE WHEN rtrim(replace(referer, '//', '/'), '/') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(replace(referer, '//', '/'), '/'), '/') END AS hp
  FROM classified WHERE reason IS NULL
),
course_clicks AS (
  SELECT * EXCLUDE (hp), substr("time", 1, 8) AS day,
         CASE WHEN len(hp) >= 3 THEN hp[2] ELSE '' END AS host
  FROM clicks WHERE course_id <> 0
)
"""


def _with_parsed(tail: str) -> str:
    return "WITH " + PARSED_LINES_SQL.strip() + "\n" + tail.strip() + "\n"


SPLIT_LOG_FIELDS_SQL = _with_parsed(
    "SELECT log_file, line_no, CAST(n_fields AS INTEGER) AS n_fields, ip, raw_time, request, "
    "status_text, referer FROM fields"
)
REQUEST_PATH_SQL = _with_parsed(
    "SELECT log_file, line_no, request, path FROM with_path WHERE n_fields >= 3"
)
EXTRACT_COURSE_ID_SQL = _with_parsed(
    "SELECT DISTINCT path, course_id FROM with_course WHERE n_fields >= 3 AND path IS NOT NULL"
)
LOG_TIME_COMPACT_SQL = _with_parsed(
    "SELECT DISTINCT raw_time, \"time\" AS compact FROM with_course WHERE raw_time IS NOT NULL"
)
LOG_TIME_MILLIS_SQL = _with_parsed(
    "SELECT DISTINCT raw_time, CASE WHEN \"time\" IS NOT NULL THEN epoch_ms(strptime(\"time\", '%Y%m%d%H%M%S')) "
    "END AS epoch_millis FROM with_course WHERE raw_time IS NOT NULL"
)
PARSE_CLICK_LOG_SQL = _with_parsed(
    'SELECT log_file, line_no, ip, "time", course_id, status_code, referer FROM clicks'
)
QUARANTINE_BAD_LINES_SQL = _with_parsed(
    "SELECT log_file, line_no, value, reason FROM classified WHERE reason IS NOT NULL"
)
COURSE_CLICKS_SQL = _with_parsed(
    "SELECT log_file, line_no, ip, \"time\", course_id, status_code, referer FROM course_clicks"
)
REFERER_HOST_SQL = _with_parsed(
    "SELECT DISTINCT referer, CASE WHEN len(hp) >= 3 THEN hp[2] ELSE '' END AS host FROM clicks"
)
REFERRED_CLICKS_SQL = _with_parsed(
    "SELECT log_file, line_no, \"time\", host, course_id FROM course_clicks WHERE host <> ''"
)
DAY_COURSE_KEY_SQL = _with_parsed(
    "SELECT DISTINCT day, course_id, day || '_' || CAST(course_id AS VARCHAR) AS row_key "
    "FROM course_clicks"
)
DAY_SEARCH_COURSE_KEY_SQL = _with_parsed(
    "SELECT DISTINCT day, host, course_id, day || '_' || host || '_' || CAST(course_id AS VARCHAR) "
    "AS row_key FROM course_clicks WHERE host <> ''"
)
DAILY_COURSE_CLICKS_SQL = _with_parsed(
    "SELECT day, course_id, count(*) AS click_count FROM course_clicks GROUP BY day, course_id"
)
DAILY_SEARCH_COURSE_CLICKS_SQL = _with_parsed(
    "SELECT day, host, course_id, count(*) AS click_count FROM course_clicks WHERE host <> '' "
    "GROUP BY day, host, course_id"
)
DAILY_COURSE_STATUS_CLICKS_SQL = _with_parsed(
    "SELECT day, course_id, status_code, count(*) AS click_count FROM course_clicks "
    "GROUP BY day, course_id, status_code"
)
SEARCH_SHARE_PER_COURSE_DAY_SQL = _with_parsed(
    """
, totals AS (SELECT day, course_id, count(*) AS clicks FROM course_clicks GROUP BY ALL),
referred AS (SELECT day, course_id, count(*) AS n FROM course_clicks WHERE host <> '' GROUP BY ALL)
SELECT t.day, t.course_id, t.clicks, coalesce(r.n, 0) AS referred_clicks,
       CAST(coalesce(r.n, 0) AS DOUBLE) / t.clicks AS share
FROM totals t LEFT JOIN referred r USING (day, course_id)
"""
)
TOP_COURSES_PER_DAY_SQL = _with_parsed(
    """
, daily AS (SELECT day, course_id, count(*) AS click_count FROM course_clicks GROUP BY ALL),
ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, course_id)
                  AS INTEGER) AS rank, course_id, click_count FROM daily)
SELECT * FROM ranked WHERE rank <= 10
"""
)
TOP_SEARCH_HOSTS_PER_DAY_SQL = _with_parsed(
    """
, per_host AS (SELECT day, host, count(*) AS click_count FROM course_clicks WHERE host <> '' GROUP BY ALL),
ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, host)
                  AS INTEGER) AS rank, host, click_count FROM per_host)
SELECT * FROM ranked WHERE rank <= 3
"""
)
PREVIEW_CLICKS_SQL = _with_parsed(
    """
SELECT log_file, line_no, ip, "time", course_id, status_code, referer FROM course_clicks
ORDER BY "time", course_id, ip, status_code, referer, log_file, line_no
LIMIT 10
"""
)
REJECTED_LINE_SUMMARY_SQL = _with_parsed(
    """
, totals AS (SELECT log_file, count(*) AS total_lines FROM access_log GROUP BY ALL),
bad AS (SELECT log_file, reason, count(*) AS rejected_lines FROM classified
        WHERE reason IS NOT NULL GROUP BY ALL)
SELECT b.log_file, b.reason, b.rejected_lines, t.total_lines FROM bad b JOIN totals t USING (log_file)
"""
)
RENDER_ACCESS_LOG_SQL = _with_parsed(
    """
SELECT log_file, line_no,
       ip || chr(9) || substr("time", 1, 4) || '-' || substr("time", 5, 2) || '-' || substr("time", 7, 2) || ' '
       || substr("time", 9, 2) || ':' || substr("time", 11, 2) || ':' || substr("time", 13, 2) || chr(9)
       || '"GET ' || path || ' HTTP/1.1"' || chr(9) || CAST(status_code AS VARCHAR) || chr(9)
       || CASE WHEN referer = '' THEN '-' ELSE referer END AS line
FROM classified WHERE reason IS NULL
"""
)
READ_LOG_LINES_SQL = """
SELECT log_file, line_no, value FROM access_log
WHERE landed_at > TIMESTAMPTZ '2026-03-15 00:00:00+00'
"""
PUBLISH_LINES_SQL = """
SELECT 'edge-weblog' AS topic, CAST(NULL AS BLOB) AS msg_key, encode(value) AS msg_value FROM access_log
"""
LATE_LANDING_PER_DAY_SQL = _with_parsed(
    """
, landed AS (
  SELECT substr("time", 1, 8) AS day,
         epoch_us(landed_at) - (epoch_us(strptime(substr("time", 1, 8), '%Y%m%d')) + 86400000000) AS lag
  FROM classified WHERE reason IS NULL AND course_id <> 0
)
SELECT day, count(*) AS click_count, count(*) FILTER (WHERE lag >= 0) AS late_clicks,
       CAST(max(CASE WHEN lag >= 0 THEN floor(lag / 3600000000) END) AS BIGINT) AS max_lag_hours
FROM landed GROUP BY day
"""
)
COURSE_TRAFFIC_CHANGES_SQL = _with_parsed(
    """
, daily AS (
  SELECT strptime(day, '%Y%m%d')::DATE AS date, course_id, count(*) AS clicks FROM course_clicks GROUP BY ALL
),
wanted AS (
  SELECT DISTINCT date + CAST(after AS INTEGER) AS date, course_id FROM daily, range(8) AS r(after)
  WHERE date + CAST(after AS INTEGER) <= (SELECT max(date) FROM daily)
),
compared AS (
  SELECT w.date, w.course_id, coalesce(sum(d.clicks) FILTER (WHERE d.date = w.date), 0) AS today,
         coalesce(sum(d.clicks) FILTER (WHERE d.date < w.date), 0) AS before
  FROM wanted w JOIN daily d ON d.course_id = w.course_id AND d.date BETWEEN w.date - 7 AND w.date GROUP BY ALL
)
SELECT strftime(date, '%Y%m%d') AS day, course_id, CAST(today AS BIGINT) AS click_count,
       before / 7 AS usual_clicks, today - before / 7 AS change
FROM compared
"""
)
LOG_DELIVERY_GAPS_SQL = r"""
WITH files AS (
  SELECT log_file, greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS missing_lines,
         CASE WHEN regexp_full_match(log_file, '.*/access[.]log[.][0-9]{10}', 's')
              THEN try_strptime(right(log_file, 10), '%Y%m%d%H') END AS hour
  FROM access_log GROUP BY log_file
),
named AS (
  SELECT *, CASE WHEN hour IS NOT NULL THEN left(log_file, length(log_file) - 22) END AS server FROM files
),
gaps AS (
  SELECT log_file, server, missing_lines,
         CASE WHEN server IS NOT NULL THEN coalesce(
           date_diff('hour', lag(hour) OVER (PARTITION BY server ORDER BY hour), hour) - 1, 0) END AS missing_hours
  FROM named
)
SELECT * FROM gaps WHERE missing_lines > 0 OR missing_hours > 0
"""
