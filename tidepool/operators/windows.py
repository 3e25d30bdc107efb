"""Time windows, count windows, watermarks and late rows.

Time windows are half-open ``[start, end)`` and aligned to the Unix epoch, as
``F.window`` computes them; they are independent of the session time zone.
Count windows and watermarks depend on row order and use the distributed
prefix scan of :mod:`tidepool.operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET, ordinal, running


def _seconds(size: str | int) -> int:
    if isinstance(size, int):
        return size
    n, unit = size.split()
    mult = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}
    return int(n) * mult[unit]


def to_interval(size: str | int) -> str:
    """Spark interval text for a window size given as seconds or as text such as "1 minute"."""
    return f"{_seconds(size)} seconds"


def window_aggregate(
    df: DataFrame,
    time_col: str,
    size: str | int,
    aggregates: Sequence[Column],
    *,
    keys: Sequence[str] = (),
    slide: str | int | None = None,
) -> DataFrame:
    """Aggregate per key and tumbling (or sliding, when ``slide`` is given) window.

    Output: ``keys``, ``window_start``, ``window_end`` and the aggregates. Empty
    windows produce no row; with a slide every row falls in ``size / slide``
    windows.
    """
    win = F.window(time_col, to_interval(size), to_interval(slide)) if slide else F.window(time_col, to_interval(size))
    out = df.groupBy(*keys, win.alias("__w")).agg(*aggregates)
    rest = [c for c in out.columns if c not in (*keys, "__w")]
    return out.select(
        *keys, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *rest
    )


def window_counts(
    df: DataFrame, time_col: str, size: str | int, *, keys: Sequence[str] = (), slide: str | int | None = None,
    name: str = "count",
) -> DataFrame:
    """Rows per key and window (``F.window`` semantics)."""
    return window_aggregate(df, time_col, size, [F.count(F.lit(1)).alias(name)], keys=keys, slide=slide)


def session_counts(df: DataFrame, time_col: str, gap: str | int, *, keys: Sequence[str] = (), name: str = "count") -> DataFrame:
    """Rows per key and session; a session closes after ``gap`` without rows.

    Rows exactly ``gap`` apart stay in one session. ``session_end`` is the last
    row's time plus the gap.

    Rows in one cell of a time grid as fine as the gap always share a session,
    so they are first counted per key and cell, with map-side partial sums.
    What is then put in order per key is one row per cell: its number depends
    on the time covered, not on how many rows a hot key has.
    """
    micros = F.unix_micros(time_col)
    width = F.lit(_seconds(gap) * 1_000_000)
    cells = df.groupBy(*keys, F.floor(micros / width).alias("__cell")).agg(
        F.min(micros).alias("__first"), F.max(micros).alias("__last"), F.count(F.lit(1)).alias("__rows")
    ).where(F.col("__cell").isNotNull())
    in_order = Window.partitionBy(*keys).orderBy("__cell")
    silence = F.col("__first") - F.lag("__last").over(in_order)
    opens = cells.withColumn("__opens", F.when(silence <= width, 0).otherwise(1))
    return (
        opens.withColumn("__session", F.sum("__opens").over(in_order))
        .groupBy(*keys, "__session")
        .agg(
            F.timestamp_micros(F.min("__first")).alias("session_start"),
            F.timestamp_micros(F.max("__last") + width).alias("session_end"),
            F.sum("__rows").alias(name),
        )
        .drop("__session")
    )


def tumbling_end(ts: Column | str, size: str | int) -> Column:
    """End of the epoch-aligned tumbling window of ``size`` that holds ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = _seconds(size) * 1_000_000
    micros = F.unix_micros(ts)
    start = micros - F.pmod(micros, F.lit(width))
    return F.timestamp_micros(start + F.lit(width))


def count_windows(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: str,
    size: int,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per key, every complete run of ``size`` consecutive rows in ``order`` becomes one row.

    Output: ``keys``, ``run_no`` (1-based), ``first_<order>``, ``last_<order>``,
    ``rows`` (always ``size``). An unfinished last run gives no row.
    """
    numbered = ordinal(df, keys=keys, order=[order], name="__ord", rows_per_bucket=rows_per_bucket)
    return complete_runs(numbered, ordinal_col="__ord", keys=keys, order=order, size=size)


def complete_runs(numbered: DataFrame, *, ordinal_col: str, keys: Sequence[str], order: str, size: int) -> DataFrame:
    """The complete runs of ``size`` rows given each row's 1-based ``ordinal_col`` within its key."""
    run_no = F.floor((F.col(ordinal_col) - 1) / F.lit(size)).cast("long") + 1
    return (
        numbered.groupBy(*keys, run_no.alias("run_no"))
        .agg(
            F.min(order).alias(f"first_{order}"),
            F.max(order).alias(f"last_{order}"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("rows") == size)
    )


def count_window_histogram(
    df: DataFrame,
    *,
    order: str,
    size: int,
    item: str,
    condition: Column,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """For each block of ``size`` consecutive rows of the whole input, count matching rows per item.

    Every row fills the block; only rows where ``condition`` holds are counted.
    Output: ``window_no``, ``first_<order>``, ``last_<order>``, ``counts``
    (map of item to count; empty when no row matches). Incomplete blocks give no row.
    """
    numbered = ordinal(df, keys=[], order=[order], name="__ord", rows_per_bucket=rows_per_bucket)
    return block_histogram(numbered, ordinal_col="__ord", order=order, size=size, item=item, condition=condition)


def block_histogram(
    numbered: DataFrame, *, ordinal_col: str, order: str, size: int, item: str, condition: Column
) -> DataFrame:
    """Histogram of complete blocks of ``size`` rows given each row's 1-based global ``ordinal_col``."""
    block = (F.floor((F.col(ordinal_col) - 1) / F.lit(size)).cast("long") + 1).alias("window_no")
    per_item = numbered.groupBy(block, F.col(item).alias("__item")).agg(
        F.min(order).alias("__first"),
        F.max(order).alias("__last"),
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(condition).alias("__hits"),
    )
    return (
        per_item.groupBy("window_no")
        .agg(
            F.min("__first").alias(f"first_{order}"),
            F.max("__last").alias(f"last_{order}"),
            F.sum("__rows").alias("__rows"),
            F.map_from_entries(
                F.collect_list(F.when(F.col("__hits") > 0, F.struct(F.col("__item"), F.col("__hits"))))
            ).alias("counts"),
        )
        .where(F.col("__rows") == size)
        .drop("__rows")
    )


def watermarks(
    df: DataFrame,
    *,
    order: str,
    event_time: str,
    keys: Sequence[str] = (),
    inclusive: bool = True,
    name: str = "watermark",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Zero-delay punctuated watermark: the largest event time up to each row in ``order``.

    With ``inclusive=False`` the value is the watermark *before* the row (null
    for the first row, i.e. minus infinity). It never moves back.
    """
    return running(
        df,
        keys=keys,
        order=[order],
        aggregates={name: ("max", event_time)},
        inclusive=inclusive,
        rows_per_bucket=rows_per_bucket,
    )


def mark_late(
    df: DataFrame,
    *,
    order: str,
    event_time: str,
    size: str | int,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Flag rows whose event-time window had closed before they arrived.

    Adds ``watermark_before``, ``window_end`` and ``late``: a row is late when
    its window end is at or before the watermark left by all earlier rows.
    """
    marked = watermarks(
        df, order=order, event_time=event_time, inclusive=False, name="watermark_before", rows_per_bucket=rows_per_bucket
    )
    return marked.withColumn("window_end", tumbling_end(event_time, size)).withColumn(
        "late", F.coalesce(F.col("window_end") <= F.col("watermark_before"), F.lit(False))
    )
