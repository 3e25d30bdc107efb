"""Sinks: delimited text, per-route text folders and headed reports.

Writers replace earlier output in their target folder (overwrite mode), as
each job publishes a complete result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources.text import scan_text

# Options that make the CSV writer and reader round-trip values exactly: no
# trimming, RFC 4180 quoting (a quote inside a value is doubled) and quoting only
# when a value holds the delimiter, a quote or a line break.
EXACT_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}


def write_csv(
    df: DataFrame, path: str, *, sep: str = ",", header: bool = False, line_sep: str = "\n", quote_all: bool = False
) -> None:
    """Write delimited rows, replacing earlier output; values are written exactly."""
    (
        df.write.mode("overwrite")
        .options(**EXACT_CSV)
        .option("quoteAll", str(quote_all).lower())
        .option("sep", sep)
        .option("lineSep", line_sep)
        .option("header", str(header).lower())
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str, *, sep: str = ",", header: bool = False,
    line_sep: str = "\n", mode: str = "FAILFAST",
) -> DataFrame:
    """Read delimited rows with an explicit schema; ``FAILFAST`` makes a bad line fail the job."""
    return (
        spark.read.schema(schema)
        .options(**EXACT_CSV)
        .option("sep", sep)
        .option("lineSep", line_sep)
        .option("header", str(header).lower())
        .option("mode", mode)
        .csv(path)
    )


def write_text(df: DataFrame, path: str, text: str) -> None:
    """Write one line per row from the string column ``text``, replacing earlier output."""
    df.select(text).write.mode("overwrite").text(path)


def text_to_csv(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write each line of a folder of text files as one delimited field, replacing earlier output, and read it back.

    Every field is quoted: a reader skips a row that is nothing but spaces. It
    also takes an empty text for null, which no line is.
    """
    write_csv(scan_text(spark, folder), path, quote_all=True)
    return read_csv(spark, path, "line string").select(F.coalesce("line", F.lit("")).alias("line"))


def write_text_routes(df: DataFrame, path: str, *, route: str, text: str) -> None:
    """Write each route's lines under ``<path>/<route>=<name>`` in one pass, replacing earlier output."""
    df.select(route, text).write.mode("overwrite").partitionBy(route).text(path)


def read_text_routes(spark: SparkSession, path: str, routes: list[str]) -> DataFrame:
    """Read the lines of ``routes`` back from one output folder: route, line."""
    rows = spark.read.schema("value string, route string").option("lineSep", "\n").text(path)
    return rows.where(F.col("route").isin(routes)).select("route", F.col("value").alias("line"))


def write_report(
    df: DataFrame,
    path: str,
    *,
    headings: dict[str, str],
    group_by: str,
    groups: int,
    sort_by: list[str],
) -> None:
    """Write a headed delimited report, one file per group of ``group_by`` values.

    Rows are hash-partitioned into ``groups`` groups of keys, sorted inside each
    file, and every file starts with the heading line.
    """
    named = df.select(*[df[c].alias(h) for c, h in headings.items()])
    key = headings[group_by]
    order = [headings[c] for c in sort_by]
    (
        named.repartition(groups, key)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(**EXACT_CSV)
        .option("header", "true")
        .csv(path)
    )
