"""Health of the raw feeds: how much is delivered, delivered again and rejected each day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import DECIMAL_NUMBER, utc_date
from tidepool.operators.records import numbers_of
from tidepool.plans import courses, measures, numbers, posts, signups, specialties
from tidepool.sources.feeds import read_feed


def _judged(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, Column]]:
    """Rows of each feed and whether they are valid."""
    raw = lambda feed: read_feed(spark, data_dir, feed)
    ok = F.col("reason").isNull()
    return {
        "signup_log": (signups.parse_signup_lines(raw("signup_log")), ok),
        "course_log": (courses.parse_course_lines(raw("course_log")), ok),
        "specialty_log": (specialties.split_profiles(raw("specialty_log")), F.expr(specialties.IS_PROFILE)),
        "measure_feed": (measures.parse_measure_lines(raw("measure_feed")), ok),
        "number_feed": (raw("number_feed"), numbers_of("line", DECIMAL_NUMBER).isNotNull()),
        "post_feed": (posts.parse_posts(raw("post_feed")), F.col("valid")),
        "quote_feed": (
            raw("quote_feed").withColumnRenamed("fetched_at", "arrived_at"),
            (F.col("status") == "ok") & F.col("price").isNotNull(),
        ),
    }


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, replays and rejected deliveries per feed and UTC day of arrival.

    A delivery is one ``seq``; its further rows are replays, and copies of it, so that rows are
    reduced to one a delivery inside each task before anything is shuffled.
    """
    rows = [
        df.select(
            F.lit(feed).alias("feed"), "seq", utc_date("arrived_at").alias("day"),
            (~F.coalesce(valid, F.lit(False))).cast("int").alias("rejected"),
        )
        for feed, (df, valid) in _judged(spark, data_dir).items()
    ]
    each = reduce(DataFrame.unionByName, rows).groupBy("feed", "seq", "day", "rejected").agg(F.count(F.lit(1)).alias("rows"))
    return each.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(F.col("rows") - 1).alias("replays"), F.sum("rejected").alias("rejected")
    )


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
_REJECTED = {
    "signup_log": signups.SIGNUP_REJECTS_SQL,
    "course_log": courses.COURSE_REJECTS_SQL,
    "specialty_log": specialties.SPECIALTY_SPLIT_CTE + "SELECT seq FROM s WHERE person = '' OR list IS NULL",
    "measure_feed": measures.MEASURE_REJECTS_SQL,
    "number_feed": f"SELECT seq FROM number_feed WHERE seq NOT IN (SELECT seq FROM ({numbers.NUMBER_SUM_PRODUCT_UNION_SQL}))",
    "post_feed": f"SELECT seq FROM post_feed WHERE seq NOT IN (SELECT seq FROM ({posts.POST_JSON_PARSE_SQL}))",
    "quote_feed": "SELECT seq FROM quote_feed WHERE status <> 'ok' OR price IS NULL",
}

FEED_QUALITY_DAILY_SQL = "UNION ALL".join(
    f"""
SELECT '{feed}' AS feed, CAST({'fetched_at' if feed == 'quote_feed' else 'arrived_at'} AS DATE) AS day,
  count(DISTINCT seq) AS deliveries, count(*) - count(DISTINCT seq) AS replays,
  count(DISTINCT seq) FILTER (seq IN (SELECT seq FROM ({rejected}))) AS rejected
FROM {feed} GROUP BY ALL
"""
    for feed, rejected in _REJECTED.items()
)
