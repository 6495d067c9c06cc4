"""Named jobs on what visitors do, over the landed access log.

As in :mod:`clicktally.plans.clicks`, the SQL next to a job states its result
independently, in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators import metrics as M
from clicktally.operators import parse as P
from clicktally.operators import visitors as V
from clicktally.plans.clicks import PARSED_LINES_SQL
from clicktally.sources.tables import read_table


def visits_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every client ip with the site that brought each of them."""
    return V.visits_by_source(P.parse_click_log(read_table(spark, folder, "access_log")))


def courses_clicked_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten other courses that most visitors of each course clicked too."""
    return V.courses_clicked_together(P.course_clicks(P.parse_click_log(read_table(spark, folder, "access_log"))))


def search_words_per_course(spark: SparkSession, folder: str) -> DataFrame:
    """Search words that brought clicks to each course on each day."""
    return V.search_words_per_course(M.course_click_days(read_table(spark, folder, "access_log")))


def returning_visitors_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors, those who came back on a later day, and their course clicks,
    by the site that brought each visitor first."""
    return V.returning_visitors_by_source(P.course_clicks(P.parse_click_log(read_table(spark, folder, "access_log"))))


def real_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clicks of each course without redelivered lines and robots."""
    return V.real_course_clicks(P.parse_click_log(read_table(spark, folder, "access_log")))


VISITS_BY_SOURCE_SQL = f"""
WITH {PARSED_LINES_SQL.strip()},
timed AS (
  SELECT ip, "time", course_id, CASE WHEN len(hp) >= 3 THEN hp[2] ELSE '' END AS host,
         epoch(strptime("time", '%Y%m%d%H%M%S')) AS clock
  FROM clicks
),
marked AS (
  SELECT *, coalesce(clock - lag(clock) OVER (PARTITION BY ip ORDER BY clock) > 1800, true) AS begins FROM timed
),
numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY ip ORDER BY clock) AS visit FROM marked
),
started AS (
  SELECT *, min("time") OVER (PARTITION BY ip, visit) AS visit_start FROM numbered
)
SELECT ip, visit_start, max("time") AS visit_end,
       coalesce(min(host) FILTER (WHERE host <> '' AND "time" = visit_start), '') AS source_host,
       count(*) AS requests, count(*) FILTER (WHERE course_id <> 0) AS course_clicks,
       count(DISTINCT course_id) FILTER (WHERE course_id <> 0) AS courses
FROM started GROUP BY ip, visit_start
"""

COURSES_CLICKED_TOGETHER_SQL = f"""
WITH {PARSED_LINES_SQL.strip()},
seen AS (SELECT DISTINCT ip, course_id FROM course_clicks),
shared AS (
  SELECT a.course_id, b.course_id AS other_course_id, count(*) AS shared_visitors
  FROM seen a JOIN seen b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY ALL
),
ranked AS (
  SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id
         ORDER BY shared_visitors DESC, other_course_id) AS INTEGER) AS rank, other_course_id, shared_visitors
  FROM shared
)
SELECT * FROM ranked WHERE rank <= 10
"""

SEARCH_WORDS_PER_COURSE_SQL = f"""
WITH {PARSED_LINES_SQL.strip()},
parameters AS (
  SELECT day, course_id,
         [p FOR p IN string_split(substr(referer, position('?' IN referer) + 1), '&')
          IF split_part(p, '=', 1) IN ('wd', 'query', 'q', 'p', 'kw') AND contains(p, '=')] AS found
  FROM course_clicks WHERE host <> '' AND contains(referer, '?')
),
words AS (
  SELECT day, course_id, trim(substr(found[1], position('=' IN found[1]) + 1), ' ' || chr(13)) AS search_words
  FROM parameters
)
SELECT day, course_id, search_words, count(*) AS click_count FROM words WHERE search_words <> '' GROUP BY ALL
"""

RETURNING_VISITORS_BY_SOURCE_SQL = f"""
WITH {PARSED_LINES_SQL.strip()},
ordered AS (
  SELECT ip, day, host, min("time") OVER (PARTITION BY ip) = "time" AS earliest,
         min(day) OVER (PARTITION BY ip) AS first_day
  FROM course_clicks
),
seen AS (
  SELECT ip, coalesce(min(host) FILTER (WHERE earliest AND host <> ''), '') AS source_host,
         bool_or(day > first_day) AS came_back, count(*) AS clicks
  FROM ordered GROUP BY ip
)
SELECT source_host, count(*) AS visitors, count(*) FILTER (WHERE came_back) AS returning_visitors,
       CAST(sum(clicks) AS BIGINT) AS course_clicks
FROM seen GROUP BY source_host
"""

REAL_COURSE_CLICKS_SQL = f"""
WITH {PARSED_LINES_SQL.strip()},
robots AS (
  SELECT ip, substr("time", 1, 8) AS day FROM clicks WHERE ip NOT IN ('-', '')
  GROUP BY ALL HAVING count(DISTINCT (log_file, line_no)) > 100
),
marked AS (
  SELECT day, course_id, (ip, day) IN (SELECT (ip, day) FROM robots) AS robot,
         row_number() OVER (PARTITION BY log_file, line_no) > 1 AS again
  FROM course_clicks
)
SELECT day, course_id, count(*) AS click_count, count(*) FILTER (WHERE again) AS redelivered_clicks,
       count(*) FILTER (WHERE robot AND NOT again) AS robot_clicks,
       count(*) FILTER (WHERE NOT robot AND NOT again) AS real_clicks
FROM marked GROUP BY day, course_id
"""
