"""Build small feed folders for tests."""

from __future__ import annotations

import datetime as dt

from tidepool.sources.feeds import SCHEMAS, feed_path

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def write_feed(spark, folder: str, name: str, rows: list[tuple]) -> str:
    """Write ``rows`` (in schema column order) as ``<folder>/<name>.parquet``; returns ``folder``."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(feed_path(folder, name))
    return folder


def line_rows(lines: list[str], step: float = 1.0, start_seq: int = 1) -> list[tuple]:
    """(seq, arrived_at, line) rows, one second apart."""
    return [(start_seq + i, at(i * step), line) for i, line in enumerate(lines)]
