"""What single visitors do: visits, their sources, and courses seen together.

A visitor is a client ip.  Some ips stand for very many people, so requests
are combined per ip and stretch of time, or per ip and course, before the
rows of an ip meet; what one ip can bring then follows the days in the log
and the number of courses, not its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions import logline as L


def visits_by_source(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: requests of an ip with no pause above ``gap_minutes``.

    ``source_host`` is the referring host of the visit's first request; if
    several share that second, the first non-empty host in byte order.

    Requests within one stretch of ``gap_minutes`` on the clock always belong
    to the same visit, so they are combined first and only the stretches of an
    ip are put in order.

    Times are numbers until the visits are known, and each is kept once, as
    these rows are shuffled twice.
    """
    gap = gap_minutes * 60
    host = L.referer_host(F.col("referer"))
    course = F.when(F.col("course_id") != 0, F.col("course_id"))
    stretches = (
        clicks.select("ip", course.alias("course"), host.alias("host"), L.clock_seconds(F.col("time")).alias("at"))
        .groupBy("ip", F.floor(F.col("at") / gap).alias("stretch"))
        .agg(
            F.min(F.struct("at", (F.col("host") == "").alias("no_host"), "host")).alias("start"),
            F.max("at").alias("last"),
            F.count(F.lit(1)).alias("requests"),
            F.count("course").alias("course_clicks"),
            F.collect_set("course").alias("courses"),
        )
        .select("ip", F.col("start.at").alias("first"), "last", "start.host", "requests", "course_clicks", "courses")
    )
    in_order = Window.partitionBy("ip").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    visits = stretches.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    # One row per course of a stretch; the first of them carries its counts.
    per_course = visits.select(
        "ip", "visit", "first", "last", "host", "requests", "course_clicks", F.posexplode_outer("courses").alias("nth", "course")
    )
    once = lambda name: F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, F.col(name)))
    return (
        per_course.groupBy("ip", "visit")
        .agg(
            F.min(F.struct("first", "host")).alias("start"),
            F.max("last").alias("last"),
            once("requests").alias("requests"),
            once("course_clicks").alias("course_clicks"),
            F.count_distinct("course").alias("courses"),
        )
        .select(
            "ip", L.compact_time(F.col("start.first")).alias("visit_start"), L.compact_time(F.col("last")).alias("visit_end"),
            F.col("start.host").alias("source_host"), "requests", "course_clicks", "courses",
        )
    )


def courses_clicked_together(course_clicks: DataFrame, k: int = 10) -> DataFrame:
    """For each course the ``k`` others that most of its visitors clicked too,
    ties to the smaller id.

    Visitors who clicked the same set of courses are counted as one set, and
    each pair of a set is listed once, with the smaller id first.
    """
    sets = (
        course_clicks.groupBy("ip")
        .agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
        .where(F.size("courses") > 1)
        .groupBy("courses")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    pairs = (
        sets.select("visitors", "courses", F.posexplode("courses").alias("nth", "a"))
        .select("visitors", "a", F.explode(F.slice("courses", F.col("nth") + 2, F.size("courses"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("visitors").alias("shared_visitors"))
    )
    both_ways = F.inline(
        F.array(
            F.struct(F.col("a").alias("course_id"), F.col("b").alias("other_course_id")),
            F.struct(F.col("b").alias("course_id"), F.col("a").alias("other_course_id")),
        )
    )
    ranking = Window.partitionBy("course_id").orderBy(F.col("shared_visitors").desc(), "other_course_id")
    return (
        pairs.select("shared_visitors", both_ways)
        .withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("course_id", "rank", "other_course_id", "shared_visitors")
    )


def search_words_per_course(course_click_days: DataFrame, names: tuple[str, ...] = ("wd", "query", "q", "p", "kw")) -> DataFrame:
    """Clicks per day, course and the words searched for on the referring site.

    The words are the value of the first address parameter with one of the
    ``names``, without spaces and carriage returns at its ends and otherwise as
    written.  Clicks without search words are left out.
    """
    any_name = "|".join(rf"\Q{name}\E" for name in names)
    value = F.regexp_extract("referer", rf"(?s)^[^?]*\?(?:.*?&)??(?:{any_name})=([^&]*)", 1)
    return (
        course_click_days.where(F.col("host") != "")
        .select("day", "course_id", F.btrim(value, F.lit(" \r")).alias("search_words"))
        .where(F.col("search_words") != "")
        .groupBy("day", "course_id", "search_words")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def returning_visitors_by_source(course_clicks: DataFrame) -> DataFrame:
    """Visitors by the site that brought them first, how many of them came back
    on a later day, and all course clicks they made.

    A visitor's source is the referring host of its first course click; if
    several share that second, the first non-empty host in byte order.
    """
    host = L.referer_host(F.col("referer"))
    visitors = (
        course_clicks.select("ip", "time", host.alias("host"))
        .groupBy("ip")
        .agg(
            F.min(F.struct("time", (F.col("host") == "").alias("no_host"), "host")).alias("start"),
            F.max("time").alias("end"),
            F.count(F.lit(1)).alias("clicks"),
        )
    )
    came_back = L.day_of(F.col("end")) > L.day_of(F.col("start.time"))
    return visitors.groupBy(F.col("start.host").alias("source_host")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(came_back).alias("returning_visitors"),
        F.sum("clicks").alias("course_clicks"),
    )


def real_course_clicks(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """Each course's daily clicks, split into redelivered lines, clicks of
    robots and real ones.

    ``clicks`` is the whole click table, other pages included.  Rows with the
    same ``log_file`` and ``line_no`` are deliveries of one request.  An ip with
    more than ``limit`` requests on a day is a robot on that day; ``-`` and the
    empty ip stand for unknown clients and never are.

    Requests are counted per day, ip and course before the rows of an ip meet,
    so a busy ip brings at most a row for each course.
    """
    requests = clicks.groupBy("log_file", "line_no", L.day_of(F.col("time")).alias("day"), "ip", "course_id").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    per_course = requests.groupBy("day", "ip", "course_id").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("deliveries").alias("deliveries")
    )
    of_the_day = F.sum("requests").over(Window.partitionBy("day", "ip"))
    robot = (of_the_day > limit) & ~F.col("ip").isin("-", "")
    return (
        per_course.withColumn("robot", robot)
        .where(F.col("course_id") != 0)
        .groupBy("day", "course_id")
        .agg(
            F.sum("deliveries").alias("click_count"),
            F.sum(F.col("deliveries") - F.col("requests")).alias("redelivered_clicks"),
            F.sum(F.when(F.col("robot"), F.col("requests")).otherwise(0)).alias("robot_clicks"),
            F.sum(F.when(F.col("robot"), 0).otherwise(F.col("requests"))).alias("real_clicks"),
        )
    )
