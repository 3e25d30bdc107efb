"""Course feed: record validation, the course catalog and per-category statistics.

A course line is ``course, length_hours, category``. Records are revised over
time, so the catalog keeps the valid record with the highest ``seq`` per course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import PLAIN_DECIMAL, field, first_failure, matches, split_fields, trim_ctl
from tidepool.operators.aggregates import group_mean, group_sum_by_token
from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET, running
from tidepool.sources.feeds import deliveries, read_feed
from tidepool.session import work_dir
from tidepool.sources.upsert import KeyedTable, latest_per_key, quarantine

COURSE_COLUMNS = ["seq", "arrived_at", "course", "length_hours", "category"]


def parse_course_lines(raw: DataFrame) -> DataFrame:
    """Parse ``course, length, category`` lines; ``reason`` is null for valid records.

    Fields are trimmed; later fields are ignored. Length must be a plain
    non-negative decimal (no exponent, suffix or NaN).
    """
    parts = split_fields("line", ",")
    course = trim_ctl(field(parts, 0))
    length = trim_ctl(field(parts, 1))
    category = trim_ctl(field(parts, 2))
    length_value = length.try_cast("double")
    reason = first_failure(
        [
            ("fields", F.size(parts) < 3),
            ("empty_key", (course == "") | (category == "")),
            ("bad_length", ~matches(length, PLAIN_DECIMAL)),
            ("negative_length", length_value < 0),
        ]
    )
    return raw.select(
        "seq",
        "arrived_at",
        "line",
        course.alias("course"),
        length_value.alias("length_hours"),
        category.alias("category"),
        reason.alias("reason"),
    )


def course_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid course record, one per delivery."""
    parsed = parse_course_lines(read_feed(spark, data_dir, "course_log"))
    return deliveries(parsed.where(F.col("reason").isNull()).select(*COURSE_COLUMNS))


def course_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Quarantine: course deliveries that fail validation, with the first failed check."""
    parsed = parse_course_lines(read_feed(spark, data_dir, "course_log"))
    rejected = deliveries(parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason"))
    return quarantine(rejected, table_path or work_dir(spark, "course_rejects"))


def course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid record per course (highest seq wins).

    Columns: course, length_hours, category, seq, arrived_at.
    """
    latest = latest_per_key(course_records(spark, data_dir), keys=["course"], order="seq")
    return latest.select("course", "length_hours", "category", "seq", "arrived_at")


def course_group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean course length per category over every valid record.

    Columns: category, total_length, n, avg_length.
    """
    return group_mean(course_records(spark, data_dir), key="category", value="length_hours").select(
        "category", F.col("total").alias("total_length"), "n", F.col("mean").alias("avg_length")
    )


def course_running_avg_length(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running mean length per category in seq order, one row per record.

    Columns: seq, category, length_hours, avg_length.
    """
    records = course_records(spark, data_dir).select("seq", "category", "length_hours")
    scanned = running(
        records,
        keys=["category"],
        order=["seq"],
        aggregates={"__sum": ("sum", "length_hours"), "__n": ("count", "length_hours")},
        rows_per_bucket=rows_per_bucket,
    )
    return scanned.select("seq", "category", "length_hours", F.try_divide("__sum", "__n").alias("avg_length"))


def course_length_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of length per category (exact n).

    ``percentile_approx`` keeps a mergeable quantile summary per category, so
    the shuffle carries summaries, not rows. Its rank error is at most
    ``n / accuracy``.
    """
    return (
        course_records(spark, data_dir)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("length_hours", [0.5, 0.9], accuracy).alias("__q"),
        )
        .select("category", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


def course_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case each course line, split on non-word runs, sum token 1 per token 2.

    Columns: key, total.
    """
    lines = deliveries(read_feed(spark, data_dir, "course_log")).select("line")
    return group_sum_by_token(lines, "line")


def course_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every re-filing of a course: valid records whose category differs from the course's previous one.

    A course's first record counts as a change from a null category. Columns:
    course, seq, arrived_at, old_category, new_category. Course records are
    few per course, so the ordered window per course stays small.
    """
    records = course_records(spark, data_dir)
    w = Window.partitionBy("course").orderBy("seq")
    with_prev = records.withColumn("old_category", F.lag("category").over(w))
    return with_prev.where(~F.col("old_category").eqNullSafe(F.col("category"))).select(
        "course", "seq", "arrived_at", "old_category", F.col("category").alias("new_category")
    )


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
VALID_COURSES_CTE = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, arrived_at, line FROM course_log),
f AS (SELECT seq, arrived_at, line, string_split(line, ',') AS p FROM d),
t AS (
  SELECT seq, arrived_at, len(p) AS nf,
    regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS course,
    regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS len_txt,
    regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
  FROM f
),
courses AS (
  SELECT seq, arrived_at, course, CAST(len_txt AS DOUBLE) AS length_hours, category
  FROM t
  WHERE nf >= 3 AND course <> '' AND category <> ''
    AND regexp_full_match(len_txt, '[+-]?[0-9]+(\.[0-9]+)?')
    AND CAST(len_txt AS DOUBLE) >= 0
)
"""

COURSE_CATALOG_SQL = VALID_COURSES_CTE + """
SELECT course, arg_max(length_hours, seq) AS length_hours, arg_max(category, seq) AS category,
       max(seq) AS seq, arg_max(arrived_at, seq) AS arrived_at
FROM courses GROUP BY course
"""

COURSE_GROUP_AVG_SQL = VALID_COURSES_CTE + """
SELECT category, sum(length_hours) AS total_length, count(*) AS n, sum(length_hours) / count(*) AS avg_length
FROM courses GROUP BY category
"""

COURSE_RUNNING_AVG_SQL = VALID_COURSES_CTE + """
SELECT seq, category, length_hours,
  sum(length_hours) OVER w / count(*) OVER w AS avg_length
FROM courses
WINDOW w AS (PARTITION BY category ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COURSE_WORD_SUM_SQL = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, line FROM course_log),
s AS (SELECT regexp_replace(lower(line), '[^a-z0-9_]+$', '') AS l FROM d),
t AS (SELECT regexp_split_to_array(l, '[^a-z0-9_]+') AS tok FROM s WHERE l <> '')
SELECT tok[3] AS key, sum(CAST(tok[2] AS BIGINT)) AS total
FROM t
WHERE len(tok) >= 3 AND regexp_full_match(tok[2], '[0-9]{1,9}')
GROUP BY tok[3]
"""


def course_catalog_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert every valid course record into a catalog table keyed by course and read it back.

    A record replaces the held one only when its seq is higher, so merging the
    same feed again changes nothing. Invalid lines are quarantined beside the
    table under ``_rejects``.
    """
    path = table_path or work_dir(spark, "course_catalog")
    table = KeyedTable(spark, path, keys=["course"], order="seq", keep="latest")
    table.merge(course_records(spark, data_dir).select("course", "length_hours", "category", "seq", "arrived_at"))
    course_rejects(spark, data_dir, f"{path}_rejects")
    return table.read()

COURSE_REJECTS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, line FROM course_log),
f AS (SELECT seq, line, string_split(line, ',') AS p FROM d),
t AS (
  SELECT seq, line, len(p) AS nf,
    regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS course,
    regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS len_txt,
    regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
  FROM f
),
r AS (
  SELECT seq, line, CASE
    WHEN nf < 3 THEN 'fields'
    WHEN course = '' OR category = '' THEN 'empty_key'
    WHEN NOT regexp_full_match(len_txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_length'
    WHEN CAST(len_txt AS DOUBLE) < 0 THEN 'negative_length'
  END AS reason FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

COURSE_CATEGORY_HISTORY_SQL = VALID_COURSES_CTE + """
, h AS (SELECT course, seq, arrived_at, lag(category) OVER (PARTITION BY course ORDER BY seq) AS old_category,
          category AS new_category FROM courses)
SELECT * FROM h WHERE old_category IS DISTINCT FROM new_category
"""
