"""Explicit-schema readers for the landed feeds.

Every feed is read with a declared schema (never inferred) so that column
pruning and filter push-down reach the Parquet scan, and a feed that changes
shape fails loudly instead of silently re-typing columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "signup_log": LINE_FEED,
    "course_log": LINE_FEED,
    "specialty_log": LINE_FEED,
    "number_feed": LINE_FEED,
    "word_feed": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("channel", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "measure_feed": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("feed", T.StringType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "post_feed": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "quote_feed": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("price", T.DecimalType(12, 4)),
            T.StructField("prev_close", T.DecimalType(12, 4)),
            T.StructField("status", T.StringType()),
        ]
    ),
    "vertex_lines": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]),
    "edge_lines": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]),
    "play_log": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]),
    "pair_requests": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]),
}


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one landed feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(data_dir, name))


def deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery.

    Rows repeating a ``seq`` are exact replays, so dropping duplicate rows is
    the same as keeping one row per ``seq``. ``distinct`` runs as a hash
    aggregate with a map-side pass (no sort), so only one copy per task is
    shuffled.
    """
    return df.distinct()


def read_feed_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming scan of a landing folder of Parquet files of feed ``name``.

    ``max_files_per_trigger`` bounds the work of one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)
