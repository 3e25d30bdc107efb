"""Marker-flushed keyed state, batch form.

Per key, rows are taken in ``order``. A marker row emits a result for the
segment since the previous marker of its key (or since the key's start),
clears the state and is not itself counted; rows after a key's last marker
never appear. In batch the segment of a row is the number of markers strictly
before it, a running count from the distributed prefix scan, so a hot key is
spread over many tasks. The streaming form lives in
:mod:`tidepool.streaming.flush`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET, running


def with_segments(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: str,
    is_marker: Column,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``__marker`` and ``segment`` (markers of the key strictly before the row)."""
    flagged = df.withColumn("__marker", F.coalesce(is_marker, F.lit(False)))
    scanned = running(
        flagged,
        keys=keys,
        order=[order],
        aggregates={"segment": ("count", F.when(F.col("__marker"), F.lit(1)))},
        inclusive=False,
        rows_per_bucket=rows_per_bucket,
    )
    return scanned


def _markers(seg: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    return seg.where("__marker").select(*keys, "segment", F.col(order).alias(f"marker_{order}"))


def flush_total(
    df: DataFrame, *, keys: Sequence[str], order: str, is_marker: Column,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """At each marker: number of non-marker rows since the previous marker (0 for an empty segment)."""
    seg = with_segments(df, keys=keys, order=order, is_marker=is_marker, rows_per_bucket=rows_per_bucket)
    per_segment = seg.groupBy(*keys, "segment").agg(
        F.max(F.when(F.col("__marker"), F.col(order))).alias(f"marker_{order}"),
        F.count_if(~F.col("__marker")).alias("words"),
    )
    return per_segment.where(F.col(f"marker_{order}").isNotNull()).select(*keys, f"marker_{order}", "words")


def flush_counts(
    df: DataFrame, *, keys: Sequence[str], order: str, is_marker: Column, item: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """At each marker: map of each item since the previous marker to its number of rows."""
    seg = with_segments(df, keys=keys, order=order, is_marker=is_marker, rows_per_bucket=rows_per_bucket)
    counts = (
        seg.where(~F.col("__marker"))
        .groupBy(*keys, "segment", item)
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy(*keys, "segment")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col(item), F.col("__n")))).alias("counts"))
    )
    out = _markers(seg, keys, order).join(counts, [*keys, "segment"], "left")
    empty = F.create_map().cast("map<string,bigint>")
    return out.select(*keys, f"marker_{order}", F.coalesce(F.col("counts"), empty).alias("counts"))


def flush_distinct(
    df: DataFrame, *, keys: Sequence[str], order: str, is_marker: Column, item: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """At each marker: distinct items since the previous marker, in first-seen order."""
    seg = with_segments(df, keys=keys, order=order, is_marker=is_marker, rows_per_bucket=rows_per_bucket)
    firsts = (
        seg.where(~F.col("__marker"))
        .groupBy(*keys, "segment", item)
        .agg(F.min(order).alias("__first"))
        .groupBy(*keys, "segment")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("__first"), F.col(item).alias("__item")))).alias("__seen"))
    )
    out = _markers(seg, keys, order).join(firsts, [*keys, "segment"], "left")
    items = F.when(F.col("__seen").isNull(), F.array().cast("array<string>")).otherwise(
        F.transform(F.col("__seen"), lambda s: s["__item"])
    )
    return out.select(*keys, f"marker_{order}", items.alias("items"))
