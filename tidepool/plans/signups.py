"""Sign-up feed: validation, quarantine and every analysis of valid sign-ups.

A sign-up line is ``course, country, epoch_seconds``. A replayed delivery
repeats its ``seq`` and counts once. Courses and countries are compared as
exact text (case and Unicode as given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import BASE10_INT, field, first_failure, matches, split_fields, trim_ctl, utc_date
from tidepool.operators.aggregates import running_count
from tidepool.operators.joins import as_of_join
from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from tidepool.operators.windows import (
    count_window_histogram,
    count_windows,
    mark_late,
    session_counts,
    watermarks,
    window_counts,
)
from tidepool.plans.courses import VALID_COURSES_CTE, course_catalog, course_records
from tidepool.session import work_dir
from tidepool.sources.feeds import deliveries, read_feed
from tidepool.sources.sinks import read_csv, write_csv
from tidepool.sources.upsert import insert_once, quarantine

# Epoch seconds accepted as sign-up times: 2000-01-01 up to (not including) 2100-01-01.
# Millisecond stamps fall outside and are rejected.
MIN_EPOCH_S = 946_684_800
MAX_EPOCH_S = 4_102_444_800

SIGNUP_COLUMNS = ["seq", "arrived_at", "course", "country", "event_time"]


def parse_signup_lines(raw: DataFrame) -> DataFrame:
    """Parse sign-up lines; ``reason`` names the first failed check or is null.

    Checks, in order: ``fields`` (fewer than three comma fields), ``empty_key``
    (trimmed course or country empty), ``bad_time`` (third field not a base-10
    integer), ``time_range`` (outside the accepted epoch-second range).
    """
    # Each step names what the next ones use several times, so that Spark works it out once per line.
    split = raw.select("seq", "arrived_at", "line", split_fields("line", ",").alias("parts"))
    trimmed = split.select("*", *[trim_ctl(field(F.col("parts"), i)).alias(c) for i, c in enumerate(["course", "country", "time_txt"])])
    course, country, time_txt = F.col("course"), F.col("country"), F.col("time_txt")
    seconds = time_txt.try_cast("long")
    reason = first_failure(
        [
            ("fields", F.size("parts") < 3),
            ("empty_key", (course == "") | (country == "")),
            ("bad_time", ~matches(time_txt, BASE10_INT)),
            ("time_range", seconds.isNull() | (seconds < MIN_EPOCH_S) | (seconds >= MAX_EPOCH_S)),
        ]
    )
    return trimmed.select("*", reason.alias("reason")).select(
        "seq",
        "arrived_at",
        "line",
        "course",
        "country",
        # A rejected time may be too large for a timestamp.
        F.when(F.col("reason").isNull(), F.timestamp_seconds(seconds)).alias("event_time"),
        "reason",
    )


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_signup_lines(read_feed(spark, data_dir, "signup_log"))


def valid_signups(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One typed row per valid delivery, limited to ``columns`` (``seq`` is always kept).

    Replays are exact copies, so parsing first and dropping duplicates on just
    the columns a job needs gives the same rows as deduplicating raw lines,
    while the shuffle carries only those columns and only valid rows.
    """
    wanted = ["seq", *[c for c in (columns or SIGNUP_COLUMNS) if c != "seq"]]
    return deliveries(_parsed(spark, data_dir).where(F.col("reason").isNull()).select(*wanted))


def signup_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per valid sign-up delivery: seq, arrived_at, course, country, event_time.

    Validation rules are those of :func:`parse_signup_lines`.
    """
    return valid_signups(spark, data_dir)


def signup_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Put rejected deliveries into a quarantine table and return it: seq, the line as received, first failed check."""
    rejected = _parsed(spark, data_dir).where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    return quarantine(deliveries(rejected), table_path or work_dir(spark, "signup_rejects"))


def signup_sliding_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per country over 30-second arrival windows sliding every 10 seconds.

    Each sign-up falls in three windows; Spark expands rows per window and
    aggregates partially before the shuffle on (country, window).
    """
    counts = window_counts(
        valid_signups(spark, data_dir, ["arrived_at", "country"]), "arrived_at", 30, slide=10, keys=["country"], name="signups"
    )
    return counts.select("country", "window_start", "window_end", "signups")


def signup_tumbling_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sign-ups per 10-second arrival window (unkeyed, partial aggregation per task)."""
    return window_counts(valid_signups(spark, data_dir, ["arrived_at"]), "arrived_at", 10, name="signups")


def country_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per country per burst; a burst ends after more than 10 seconds of silence."""
    return session_counts(valid_signups(spark, data_dir, ["arrived_at", "country"]), "arrived_at", 10, keys=["country"], name="signups")


def signup_daily_course_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per UTC event date, course and country."""
    return (
        valid_signups(spark, data_dir, ["event_time", "course", "country"])
        .groupBy(utc_date("event_time").alias("day"), "course", "country")
        .agg(F.count(F.lit(1)).alias("signups"))
    )


def signup_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sign-ups per course category, by the latest catalog record of each course.

    Sign-ups are first reduced to counts per (day, course), so the join with the
    catalog handles one row per course and day instead of every sign-up, and a
    hot course does not skew it. Courses absent from the catalog count under a
    null category.
    """
    per_course = (
        valid_signups(spark, data_dir, ["event_time", "course"])
        .groupBy(utc_date("event_time").alias("day"), "course")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    catalog = course_catalog(spark, data_dir).select("course", "category")
    return (
        per_course.join(catalog, "course", "left")
        .groupBy("day", "category")
        .agg(F.sum("n").alias("signups"))
    )


def signup_course_as_of(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each sign-up with its course's category and length as the catalog stood when the sign-up arrived.

    Columns: seq, course, category, length_hours, course_seq (the record's seq);
    the last three are null if no record of the course had arrived by then. A
    later record changes no earlier sign-up.
    """
    matched = as_of_join(
        valid_signups(spark, data_dir, ["arrived_at", "course"]),
        course_records(spark, data_dir),
        keys=["course"],
        time_col="arrived_at",
        order="seq",
        rows_per_bucket=rows_per_bucket,
    )
    return matched.select("seq", "course", "category", "length_hours", F.col("seq_matched").alias("course_seq"))


def signup_top_courses_per_country(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Top ``top`` courses per country by sign-ups; ties go to the smaller course name.

    Counting first leaves one row per (country, course), so the ranking window
    sorts course counts, not sign-ups.
    """
    counts = valid_signups(spark, data_dir, ["country", "course"]).groupBy("country", "course").agg(F.count(F.lit(1)).alias("signups"))
    w = Window.partitionBy("country").orderBy(F.col("signups").desc(), F.col("course").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("country", "rank", "course", "signups")
    )


def signup_running_count(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running sign-up count per course in delivery order, one row per sign-up."""
    rows = valid_signups(spark, data_dir, ["course"])
    return running_count(rows, keys=["course"], order=["seq"], rows_per_bucket=rows_per_bucket).select(
        "seq", "course", "running_count"
    )


def course_count_window(
    spark: SparkSession, data_dir: str, size: int = 5, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per course, each complete run of ``size`` consecutive sign-ups (by seq) is one row."""
    runs = count_windows(
        valid_signups(spark, data_dir, ["course"]),
        keys=["course"],
        order="seq",
        size=size,
        rows_per_bucket=rows_per_bucket,
    )
    return runs.select("course", "run_no", "first_seq", "last_seq", F.col("rows").alias("signups"))


def us_course_histogram(
    spark: SparkSession, data_dir: str, size: int = 5, country: str = "US",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """For each block of ``size`` consecutive sign-ups of the whole feed, sign-ups per course from ``country``."""
    blocks = count_window_histogram(
        valid_signups(spark, data_dir, ["course", "country"]),
        order="seq",
        size=size,
        item="course",
        condition=F.col("country") == F.lit(country),
        rows_per_bucket=rows_per_bucket,
    )
    return blocks.select("window_no", "first_seq", "last_seq", F.col("counts").alias("us_counts"))


def signup_watermarks(spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per-row zero-delay event-time watermark in seq order (never moves back)."""
    rows = valid_signups(spark, data_dir, ["event_time"])
    return watermarks(rows, order="seq", event_time="event_time", rows_per_bucket=rows_per_bucket)


def _late_marked(spark: SparkSession, data_dir: str, rows_per_bucket: int) -> DataFrame:
    return mark_late(
        valid_signups(spark, data_dir, ["course", "country", "event_time"]),
        order="seq",
        event_time="event_time",
        size=10,
        rows_per_bucket=rows_per_bucket,
    )


def signup_late_rows(spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Sign-ups whose 10-second event-time window had closed before they arrived."""
    return (
        _late_marked(spark, data_dir, rows_per_bucket)
        .where("late")
        .select("seq", "course", "country", "event_time", "watermark_before", "window_end")
    )


def signup_event_time_by_country(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Sign-ups per country per 10-second event-time window, late rows dropped."""
    on_time = _late_marked(spark, data_dir, rows_per_bucket).where(~F.col("late"))
    return window_counts(on_time, "event_time", 10, keys=["country"], name="signups")


def signup_distinct_countries_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct countries per course (HyperLogLog++; mergeable sketches per task).

    Replayed deliveries cannot add a country, so this job skips the
    deduplication shuffle and sketches the parsed rows directly.
    """
    return (
        _parsed(spark, data_dir)
        .where(F.col("reason").isNull())
        .groupBy("course")
        .agg(F.approx_count_distinct("country", rsd).cast("double").alias("est_countries"))
    )


def signup_heavy_courses_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Courses holding at least ``share`` of all valid sign-ups, with their counts.

    Counts are combined map-side, so the shuffle carries one partial count per
    course and task; the total is a scalar subquery over the same input.
    """
    signups = valid_signups(spark, data_dir, ["course"]).select("course")
    total = signups.agg(F.count(F.lit(1))).scalar()
    counts = signups.groupBy("course").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "course", F.col("n").cast("double").alias("est_signups")
    )


def signup_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write valid sign-ups as headerless comma-separated lines (overwrite) and read the folder back.

    Fields: course, country, event time in epoch seconds. Values are written
    exactly (no trimming; quoted only when they hold the delimiter or a quote).
    """
    path = output_dir or work_dir(spark, "signup_csv")
    rows = valid_signups(spark, data_dir, ["course", "country", "event_time"]).select(
        "course", "country", F.unix_seconds("event_time").alias("epoch_s")
    )
    write_csv(rows, path)
    return read_csv(spark, path, "course string, country string, epoch_s bigint")


def signup_merge_into_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the sign-up deliveries of ``data_dir`` into a clean table keyed by seq and read it back.

    A seq already in the table is left unchanged and a new one is inserted, so
    running the job again on the same or overlapping input adds nothing.
    Rejects are merged into a quarantine table beside it (``<table>_rejects``).
    """
    path = table_path or work_dir(spark, "signups")
    table = insert_once(spark, path)
    table.merge(valid_signups(spark, data_dir), unique_keys=True)
    signup_rejects(spark, data_dir, f"{path}_rejects")
    return table.read().select(*SIGNUP_COLUMNS)


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
VALID_SIGNUPS_CTE = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, arrived_at, line FROM signup_log),
f AS (SELECT seq, arrived_at, line, string_split(line, ',') AS p FROM d),
t AS (
  SELECT seq, arrived_at, line, len(p) AS nf,
    regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS course,
    regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
    regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_txt
  FROM f
),
r AS (
  SELECT *, CASE
    WHEN nf < 3 THEN 'fields'
    WHEN course = '' OR country = '' THEN 'empty_key'
    WHEN NOT regexp_full_match(t_txt, '[+-]?[0-9]+') THEN 'bad_time'
    WHEN TRY_CAST(t_txt AS BIGINT) IS NULL OR TRY_CAST(t_txt AS BIGINT) < 946684800
      OR TRY_CAST(t_txt AS BIGINT) >= 4102444800 THEN 'time_range'
  END AS reason
  FROM t
),
s AS (
  SELECT seq, arrived_at, course, country, to_timestamp(CAST(t_txt AS BIGINT)) AS event_time
  FROM r WHERE reason IS NULL
)
"""

SIGNUP_PARSE_SQL = VALID_SIGNUPS_CTE + "SELECT * FROM s"

SIGNUP_REJECTS_SQL = VALID_SIGNUPS_CTE + "SELECT seq, line, reason FROM r WHERE reason IS NOT NULL"

SIGNUP_SLIDING_BY_COUNTRY_SQL = VALID_SIGNUPS_CTE + """
, w AS (
  SELECT country, make_timestamp((epoch_us(arrived_at) // 10000000 - k) * 10000000) AS window_start
  FROM s, range(3) AS g(k)
)
SELECT country, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS signups
FROM w GROUP BY ALL
"""

SIGNUP_TUMBLING_TOTAL_SQL = VALID_SIGNUPS_CTE + """
SELECT make_timestamp(epoch_us(arrived_at) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(arrived_at) // 10000000 * 10000000 + 10000000) AS window_end,
       count(*) AS signups
FROM s GROUP BY ALL
"""

COUNTRY_SESSIONS_SQL = VALID_SIGNUPS_CTE + """
, g AS (
  SELECT country, arrived_at,
    CASE WHEN arrived_at - lag(arrived_at) OVER (PARTITION BY country ORDER BY arrived_at, seq)
              <= INTERVAL 10 SECOND THEN 0 ELSE 1 END AS starts
  FROM s
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY country ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT country, min(arrived_at) AS session_start, max(arrived_at) + INTERVAL 10 SECOND AS session_end,
       count(*) AS signups
FROM n GROUP BY country, sid
"""

SIGNUP_DAILY_COURSE_COUNTRY_SQL = VALID_SIGNUPS_CTE + """
SELECT CAST(make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS DATE) AS day,
       course, country, count(*) AS signups
FROM s GROUP BY ALL
"""

SIGNUP_TOP_COURSES_SQL = VALID_SIGNUPS_CTE + """
, c AS (SELECT country, course, count(*) AS signups FROM s GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY signups DESC, course COLLATE "C" ASC) AS rank FROM c)
SELECT country, CAST(rank AS INTEGER) AS rank, course, signups FROM k WHERE rank <= 3
"""

SIGNUP_RUNNING_COUNT_SQL = VALID_SIGNUPS_CTE + """
SELECT seq, course, count(*) OVER (PARTITION BY course ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count FROM s
"""

COURSE_COUNT_WINDOW_SQL = VALID_SIGNUPS_CTE + """
, o AS (SELECT seq, course, row_number() OVER (PARTITION BY course ORDER BY seq) AS rn FROM s)
SELECT course, (rn - 1) // 5 + 1 AS run_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS signups
FROM o GROUP BY course, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""

SIGNUP_WATERMARKS_SQL = VALID_SIGNUPS_CTE + """
SELECT seq, event_time, max(event_time) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS watermark FROM s
"""

LATE_CTE = """
, l AS (
  SELECT seq, course, country, event_time,
    max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_before,
    make_timestamp(epoch_us(event_time) // 10000000 * 10000000 + 10000000) AS window_end
  FROM s
)
"""

SIGNUP_LATE_ROWS_SQL = VALID_SIGNUPS_CTE + LATE_CTE + """
SELECT seq, course, country, event_time, watermark_before, window_end FROM l WHERE window_end <= watermark_before
"""

SIGNUP_EVENT_TIME_BY_COUNTRY_SQL = VALID_SIGNUPS_CTE + LATE_CTE + """
SELECT country, window_end - INTERVAL 10 SECOND AS window_start, window_end, count(*) AS signups
FROM l WHERE watermark_before IS NULL OR window_end > watermark_before GROUP BY ALL
"""

US_COURSE_HISTOGRAM_SQL = VALID_SIGNUPS_CTE + """
, o AS (SELECT seq, course, country, (row_number() OVER (ORDER BY seq) - 1) // 5 + 1 AS window_no FROM s),
blk AS (SELECT window_no, min(seq) AS first_seq, max(seq) AS last_seq FROM o GROUP BY window_no HAVING count(*) = 5),
us AS (SELECT window_no, course, count(*) AS c FROM o WHERE country = 'US' GROUP BY ALL),
m AS (SELECT window_no, map_from_entries(list({'k': course, 'v': c})) AS us_counts FROM us GROUP BY window_no)
SELECT blk.window_no, first_seq, last_seq, coalesce(m.us_counts, map_from_entries([]::STRUCT(k VARCHAR, v BIGINT)[])) AS us_counts
FROM blk LEFT JOIN m USING (window_no)
"""

SIGNUP_BY_CATEGORY_SQL = VALID_SIGNUPS_CTE + r"""
, cd AS (SELECT DISTINCT ON (seq) seq, line FROM course_log),
cp AS (SELECT seq, string_split(line, ',') AS p FROM cd),
ct AS (
  SELECT seq, len(p) AS nf,
    regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS course,
    regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS len_txt,
    regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
  FROM cp
),
cat AS (
  SELECT course, arg_max(category, seq) AS category FROM ct
  WHERE nf >= 3 AND course <> '' AND category <> '' AND regexp_full_match(len_txt, '[+-]?[0-9]+(\.[0-9]+)?')
    AND CAST(len_txt AS DOUBLE) >= 0
  GROUP BY course
)
SELECT CAST(make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS DATE) AS day, cat.category,
  count(*) AS signups
FROM s LEFT JOIN cat USING (course) GROUP BY ALL
"""

SIGNUP_COURSE_AS_OF_SQL = VALID_SIGNUPS_CTE + f"""
, c AS ({VALID_COURSES_CTE} SELECT * FROM courses),
best AS (
  SELECT s.seq, arg_max({{'category': category, 'length_hours': length_hours, 'seq': c.seq}}, (c.arrived_at, c.seq)) AS r
  FROM s JOIN c ON c.course = s.course AND c.arrived_at <= s.arrived_at GROUP BY s.seq
)
SELECT s.seq, s.course, r.category, r.length_hours, r.seq AS course_seq FROM s LEFT JOIN best USING (seq)
"""
