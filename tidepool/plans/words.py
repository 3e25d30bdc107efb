"""Typed-word feed: filtering, cleaning, routing and marker-flushed counts per channel.

Each row is a line typed into a live connection (``channel``). The word
``print`` is a marker that flushes the channel's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from tidepool.operators.records import filter_text, normalize_text, split_routes
from tidepool.operators.state import flush_counts, flush_distinct, flush_total
from tidepool.session import work_dir
from tidepool.sources.feeds import deliveries, read_feed
from tidepool.sources.sinks import write_text_routes

MARKER = "print"


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries(read_feed(spark, data_dir, "word_feed")).select("seq", "channel", "line")


def word_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose trimmed line is not a number and whose line is longer than 3 code points."""
    return filter_text(_words(spark, data_dir), "line")


def word_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines trimmed and lower-cased: seq, channel, word."""
    return word_filter(spark, data_dir).select("seq", "channel", normalize_text("line").alias("word"))


def routed_words(df: DataFrame) -> DataFrame:
    """Route lines starting with lower-case ``a`` (as received) to ``Awords``, others to ``Others``."""
    return split_routes(df, {"Awords": F.col("line").startswith("a")}, "Others")


def word_route_split(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Route every delivery and write each route's lines as its own text folder (overwrite).

    The folders are ``route=Awords`` and ``route=Others`` under ``output_dir``,
    written in one pass. Returns seq, route, line.
    """
    routed = routed_words(_words(spark, data_dir)).select("seq", "route", "line")
    write_text_routes(routed, output_dir or work_dir(spark, "word_routes"), route="route", text="line")
    return routed


def _flush_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, F.Column]:
    rows = _words(spark, data_dir).select("seq", "channel", normalize_text("line").alias("word"))
    return rows, F.col("word") == F.lit(MARKER)


def word_flush_total(spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per channel, at each marker: words since the previous marker."""
    rows, marker = _flush_input(spark, data_dir)
    return flush_total(rows, keys=["channel"], order="seq", is_marker=marker, rows_per_bucket=rows_per_bucket)


def word_flush_counts(spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per channel, at each marker: map of word to count since the previous marker."""
    rows, marker = _flush_input(spark, data_dir)
    return flush_counts(
        rows, keys=["channel"], order="seq", is_marker=marker, item="word", rows_per_bucket=rows_per_bucket
    )


def word_flush_distinct(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per channel, at each marker: distinct words since the previous marker, first-seen order."""
    rows, marker = _flush_input(spark, data_dir)
    out = flush_distinct(
        rows, keys=["channel"], order="seq", is_marker=marker, item="word", rows_per_bucket=rows_per_bucket
    )
    return out.withColumnRenamed("items", "words")


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
WORD_FILTER_SQL = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, channel, line FROM word_feed)
SELECT seq, channel, line FROM d
WHERE length(line) > 3 AND NOT regexp_full_match(
  regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
  '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|0[xX]([0-9a-fA-F]+(\.[0-9a-fA-F]*)?|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)')
"""

WORD_CLEAN_SQL = r"""
SELECT seq, channel, lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM (
""" + WORD_FILTER_SQL + ")"

WORD_ROUTE_SPLIT_SQL = """
SELECT DISTINCT ON (seq) seq, CASE WHEN starts_with(line, 'a') THEN 'Awords' ELSE 'Others' END AS route, line
FROM word_feed
"""

WORD_SEGMENTS_CTE = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, channel,
             lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM word_feed),
m AS (SELECT *, word = 'print' AS marker FROM d),
g AS (SELECT *, coalesce(sum(CASE WHEN marker THEN 1 ELSE 0 END) OVER (PARTITION BY channel ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment FROM m),
mk AS (SELECT channel, segment, seq AS marker_seq FROM g WHERE marker)
"""

WORD_FLUSH_TOTAL_SQL = WORD_SEGMENTS_CTE + """
SELECT mk.channel, mk.marker_seq, count(g.seq) AS words
FROM mk LEFT JOIN g ON g.channel = mk.channel AND g.segment = mk.segment AND NOT g.marker
GROUP BY mk.channel, mk.marker_seq
"""

WORD_FLUSH_COUNTS_SQL = WORD_SEGMENTS_CTE + """
, wc AS (SELECT channel, segment, word, count(*) AS c FROM g WHERE NOT marker GROUP BY ALL),
agg AS (SELECT channel, segment, map_from_entries(list({'k': word, 'v': c})) AS m FROM wc GROUP BY ALL)
SELECT mk.channel, mk.marker_seq, coalesce(agg.m, map_from_entries([]::STRUCT(k VARCHAR, v BIGINT)[])) AS counts
FROM mk LEFT JOIN agg USING (channel, segment)
"""

WORD_FLUSH_DISTINCT_SQL = WORD_SEGMENTS_CTE + """
, fs AS (SELECT channel, segment, word, min(seq) AS f FROM g WHERE NOT marker GROUP BY ALL),
agg AS (SELECT channel, segment, list(word ORDER BY f) AS ws FROM fs GROUP BY ALL)
SELECT mk.channel, mk.marker_seq, coalesce(agg.ws, []::VARCHAR[]) AS words
FROM mk LEFT JOIN agg USING (channel, segment)
"""

WORD_COUNTS_SQL = "SELECT word, count(*) AS n FROM (" + WORD_CLEAN_SQL + ") GROUP BY word"
