"""Measure feeds: ``name value`` lines from the hours, produced and laps feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import PLAIN_DECIMAL, field, first_failure, matches, trim_ctl
from tidepool.operators.aggregates import running_min
from tidepool.operators.joins import window_side_sums
from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from tidepool.session import work_dir
from tidepool.sources.feeds import deliveries, read_feed
from tidepool.sources.upsert import quarantine


def parse_measure_lines(raw: DataFrame) -> DataFrame:
    """Split on single spaces (no trimming first) and validate ``name value``.

    Adds ``name``, ``value``, ``fields`` (number of pieces) and ``reason`` (null
    when valid): ``fields`` (fewer than two), ``empty_name``, ``bad_value``
    (field 1 trimmed is not a plain decimal; comma decimals, words, NaN).
    """
    parts = F.split(F.col("line"), " ", -1)
    name = trim_ctl(field(parts, 0))
    value_txt = trim_ctl(field(parts, 1))
    reason = first_failure(
        [
            ("fields", F.size(parts) < 2),
            ("empty_name", name == ""),
            ("bad_value", ~matches(value_txt, PLAIN_DECIMAL)),
        ]
    )
    return raw.select(
        "*",
        name.alias("name"),
        value_txt.try_cast("double").alias("value"),
        F.size(parts).alias("fields"),
        reason.alias("reason"),
    )


def valid_measures(raw: DataFrame) -> DataFrame:
    """Valid lines of the raw feed: seq, arrived_at, feed, name, value."""
    valid = parse_measure_lines(raw).where(F.col("reason").isNull())
    return valid.select("seq", "arrived_at", "feed", "name", "value")


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_measure_lines(read_feed(spark, data_dir, "measure_feed"))


def measure_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid measures of all feeds: seq, arrived_at, feed, name, value (replays dropped after parsing)."""
    return deliveries(valid_measures(read_feed(spark, data_dir, "measure_feed")))


def measure_rejects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Quarantine of measure deliveries that fail validation."""
    rejected = _measures(spark, data_dir).where(F.col("reason").isNotNull())
    kept = deliveries(rejected.select("seq", "feed", "line", "reason"))
    return quarantine(kept, table_path or work_dir(spark, "measure_rejects"))


def lap_times(raw: DataFrame) -> DataFrame:
    """The valid laps of the raw feed, whose lines have exactly two fields: seq, name, value."""
    laps = F.col("reason").isNull() & (F.col("feed") == "laps") & (F.col("fields") == 2)
    return parse_measure_lines(raw).where(laps).select("seq", "name", "value")


def lap_best_time(spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running best (minimum) lap time per name in seq order; lap lines must have exactly two fields."""
    laps = deliveries(lap_times(read_feed(spark, data_dir, "measure_feed")))
    return running_min(laps, keys=["name"], order=["seq"], value="value", name="best", rows_per_bucket=rows_per_bucket)


def measure_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours and produced feeds, each mapped by its own parser, as one stream of name-value rows."""
    both = measure_parse(spark, data_dir).where(F.col("feed").isin("hours", "produced"))
    return both.select("seq", "feed", "name", "value")


def productivity_cogroup(spark: SparkSession, data_dir: str, size: int = 30) -> DataFrame:
    """Per name and 30-second arrival window: units produced / hours worked.

    hours and produced are the sums of each side (0.0 when absent); ratio is null
    when hours is 0, and 0.0 for a window with hours but no output.
    """
    return productivity(measure_parse(spark, data_dir), size)


def productivity(measures: DataFrame, size: int = 30) -> DataFrame:
    """The same from typed measures, both feeds in one pass."""
    both = measures.where(F.col("feed").isin("hours", "produced"))
    sides = {feed: F.when(F.col("feed") == feed, F.col("value")) for feed in ("hours", "produced")}
    sums = window_side_sums(both, keys=["name"], time_col="arrived_at", size=size, sides=sides)
    ratio = F.when(F.col("hours") == 0, F.lit(None).cast("double")).otherwise(F.col("produced") / F.col("hours"))
    return sums.withColumn("ratio", ratio)


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
VALID_MEASURES_CTE = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, arrived_at, feed, line FROM measure_feed),
p AS (SELECT *, string_split(line, ' ') AS f FROM d),
v AS (
  SELECT seq, arrived_at, feed, len(f) AS nf,
    regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vtxt
  FROM p
),
m AS (
  SELECT seq, arrived_at, feed, nf, name, CAST(vtxt AS DOUBLE) AS value FROM v
  WHERE nf >= 2 AND name <> '' AND regexp_full_match(vtxt, '[+-]?[0-9]+(\.[0-9]+)?')
)
"""

MEASURE_PARSE_SQL = VALID_MEASURES_CTE + "SELECT seq, arrived_at, feed, name, value FROM m"

LAP_BEST_TIME_SQL = VALID_MEASURES_CTE + """
SELECT seq, name, value, min(value) OVER (PARTITION BY name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
FROM m WHERE feed = 'laps' AND nf = 2
"""

MEASURE_CO_MAP_SQL = VALID_MEASURES_CTE + "SELECT seq, feed, name, value FROM m WHERE feed IN ('hours', 'produced')"

PRODUCTIVITY_COGROUP_SQL = VALID_MEASURES_CTE + """
, w AS (SELECT name, make_timestamp(epoch_us(arrived_at) // 30000000 * 30000000) AS window_start,
          CASE WHEN feed = 'hours' THEN value END AS h, CASE WHEN feed = 'produced' THEN value END AS p
        FROM m WHERE feed IN ('hours', 'produced'))
SELECT name, window_start, window_start + INTERVAL 30 SECOND AS window_end,
  coalesce(sum(h), 0.0) AS hours, coalesce(sum(p), 0.0) AS produced,
  CASE WHEN coalesce(sum(h), 0.0) = 0 THEN NULL ELSE coalesce(sum(p), 0.0) / sum(h) END AS ratio
FROM w GROUP BY name, window_start
"""

MEASURE_REJECTS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, feed, line FROM measure_feed),
p AS (SELECT *, string_split(line, ' ') AS f FROM d),
v AS (
  SELECT seq, feed, line, len(f) AS nf,
    regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vtxt
  FROM p
),
r AS (
  SELECT seq, feed, line, CASE
    WHEN nf < 2 THEN 'fields'
    WHEN name = '' THEN 'empty_name'
    WHEN NOT regexp_full_match(vtxt, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_value'
  END AS reason FROM v
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
