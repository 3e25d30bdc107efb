"""Running and grouped aggregates.

Running aggregates give one output per input row (the value so far for the
row's key in ``order``); they are thin names over the distributed prefix scan.
Grouped aggregates give one row per key and rely on Spark's partial
(map-side) aggregation, so a hot key never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET, running


def running_sum(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[str], value: Column | str, name: str = "running_sum",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Running total of ``value`` per key, one output per row."""
    return running(df, keys=keys, order=order, aggregates={name: ("sum", value)}, rows_per_bucket=rows_per_bucket)


def running_count(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[str], name: str = "running_count",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Number of rows of the same key at or before each row."""
    return running(df, keys=keys, order=order, aggregates={name: ("count", F.lit(1))}, rows_per_bucket=rows_per_bucket)


def running_min(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[str], value: Column | str, name: str = "running_min",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Smallest ``value`` of the key so far, one output per row."""
    return running(df, keys=keys, order=order, aggregates={name: ("min", value)}, rows_per_bucket=rows_per_bucket)


def running_mean(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[str], value: str, name: str = "running_mean",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Mean of ``value`` of the key so far: a running (sum, count) pair, then their ratio."""
    out = running(
        df, keys=keys, order=order,
        aggregates={"__s": ("sum", value), "__n": ("count", value)},
        rows_per_bucket=rows_per_bucket,
    )
    return out.withColumn(name, F.try_divide("__s", "__n")).drop("__s", "__n")


def group_mean(df: DataFrame, *, key: str, value: str) -> DataFrame:
    """Per key: ``total`` (sum), ``n`` (non-null values) and ``mean`` (total / n)."""
    return df.groupBy(key).agg(F.sum(value).alias("total"), F.count(value).alias("n")).withColumn(
        "mean", F.try_divide("total", "n")
    )


def group_sum_by_token(df: DataFrame, line: str, *, value_token: int = 1, key_token: int = 2) -> DataFrame:
    """Lower-case lines, split on runs of non-word characters, sum one token keyed by another.

    Word characters are ``a-z``, ``0-9`` and ``_`` after lower-casing; a leading
    separator gives an empty first token and trailing separators give none. A
    line counts when the value token is a base-10 integer of at most 9 digits
    and the key token exists. Output: ``key``, ``total``.
    """
    lowered = F.regexp_replace(F.lower(F.col(line)), r"[^a-z0-9_]+\z", "")
    tokens = F.split(lowered, r"[^a-z0-9_]+", -1)
    val = F.get(tokens, value_token)
    key = F.get(tokens, key_token)
    counted = df.select(key.alias("key"), val.alias("__v")).where(
        F.col("key").isNotNull() & F.coalesce(F.col("__v").rlike(r"^[0-9]{1,9}\z"), F.lit(False))
    )
    return counted.groupBy("key").agg(F.sum(F.col("__v").cast("long")).alias("total"))
