"""Windowed joins and co-groups.

Both sides get the epoch-aligned tumbling window of their time column; the
window becomes part of the key, so rows only meet inside one window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import DEFAULT_ROWS_PER_BUCKET, running
from tidepool.operators.windows import to_interval, window_aggregate


def window_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    time_col: str,
    size: str | int,
) -> DataFrame:
    """Inner equi-join of rows that share ``keys`` and a tumbling window of ``time_col``.

    Every pair of matching rows inside one window is emitted (m x n pairs).
    Output: ``window_start``, ``window_end``, ``keys``, then the remaining
    left and right columns (names must not clash).
    """
    win = F.window(time_col, to_interval(size))
    lw = left.withColumn("__w", win).drop(time_col)
    rw = right.withColumn("__w", win).drop(time_col)
    joined = lw.join(rw, [*keys, "__w"], "inner")
    rest = [c for c in joined.columns if c not in (*keys, "__w")]
    return joined.select(
        F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *keys, *rest
    )


def window_cogroup_sums(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    time_col: str,
    size: str | int,
    value: str,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """Per key and tumbling window, the sum of ``value`` on each side.

    A key and window seen on one side only still gives a row, with 0.0 for the
    missing side. The sides are tagged and unioned, then aggregated once:
    joining raw rows first would multiply the sums.
    """
    tagged = left.select(*keys, time_col, F.col(value).alias("__l"), F.lit(None).cast("double").alias("__r")).unionByName(
        right.select(*keys, time_col, F.lit(None).cast("double").alias("__l"), F.col(value).alias("__r"))
    )
    sides = {left_name: F.col("__l"), right_name: F.col("__r")}
    return window_side_sums(tagged, keys=keys, time_col=time_col, size=size, sides=sides)


def window_side_sums(
    rows: DataFrame, *, keys: Sequence[str], time_col: str, size: str | int, sides: Mapping[str, Column]
) -> DataFrame:
    """Co-group of sides that share one table: per key and tumbling window, the sum of each side's value (0.0 if none)."""
    sums = [F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in sides.items()]
    return window_aggregate(rows, time_col, size, sums, keys=keys)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    time_col: str,
    order: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Each left row with the latest right row of its ``keys`` at or before its own ``time_col``.

    Both sides have ``keys``, ``time_col`` and ``order``, a number that is unique on its
    side; of right rows with one time the highest ``order`` counts. Output: the
    left columns, then the other right columns and ``<order>_matched``, all
    null where no right row is early enough.

    The match is a running maximum over both sides in order of time, so a key
    with very many rows is spread over tasks by ranges of time. The other right columns have to be
    of types that can be compared.
    """
    carried = [c for c in right.columns if c not in (*keys, time_col, order)]
    found = F.struct(time_col, F.col(order).alias(f"{order}_matched"), *carried)
    micros = F.unix_micros(time_col).alias("__at")
    # Left columns travel flat and once: the key and the order column are those that the running maximum needs anyway.
    flat = [c for c in left.columns if c not in (*keys, order)]
    records = right.select(*keys, micros, F.lit(0).alias("__side"), F.col(order).alias("__order"), found.alias("__record"))
    asked = left.select(*keys, micros, F.lit(1).alias("__side"), F.col(order).alias("__order"), *flat)
    matched = running(
        records.unionByName(asked, allowMissingColumns=True),
        keys=keys,
        order=["__at", "__side", "__order"],
        aggregates={"__match": ("max", "__record")},
        rows_per_bucket=rows_per_bucket,
    ).where("__side = 1")
    own = [F.col("__order").cast(left.schema[order].dataType).alias(order) if c == order else F.col(c) for c in left.columns]
    return matched.select(*own, *[f"__match.{c}" for c in (*carried, f"{order}_matched")])
