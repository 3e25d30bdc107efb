"""Distributed prefix scan: running aggregates in a given row order.

Running totals, running minima, ordinals, watermarks and marker segments all
ask for an aggregate over "every earlier row" in an explicit order column
(``seq``). A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a
key in one task, and an unkeyed window puts the whole table in one task; with a
hot key holding a third of the rows that does not scale.

The scan here works in two levels:

1. Rows are cut into contiguous ranges of the leading order column
   (``bucket``), placed by its quantiles so that a bucket holds about
   ``rows_per_bucket`` rows however unevenly the values lie.
2. Each (key, bucket) is aggregated (partial aggregation, a small table), and
   an exclusive prefix over the buckets of each key is taken on that small
   table.
3. Rows get a local running aggregate inside their (key, bucket) and are
   joined with the prefix of their bucket, both on the same partitioning.

No task ever holds more than one bucket of one key, whatever the skew, and the
result does not depend on how the input is split into files or partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000

# Quantiles that describe how the leading order column is spread (a power of two).
_QUANTILES = 64

_BUCKET = "__bucket"
_KEY = "__scan_key"

_AGG = {
    "sum": F.sum,
    "count": F.count,
    "min": F.min,
    "max": F.max,
}
# How bucket-level partial results fold into a prefix.
_FOLD = {
    "sum": F.sum,
    "count": F.sum,
    "min": F.min,
    "max": F.max,
}


def _combine(kind: str, prefix: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(prefix.isNull(), local).when(local.isNull(), prefix).otherwise(prefix + local)
    if kind == "min":
        return F.least(prefix, local)
    return F.greatest(prefix, local)


def with_buckets(
    df: DataFrame, lead: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, min_buckets: int | None = None
) -> DataFrame:
    """Add ``__bucket``: contiguous ranges of the integral column ``lead`` with about equally many rows.

    There are about ``max(rows / rows_per_bucket, min_buckets)`` buckets;
    ``min_buckets`` (default: the session's shuffle partitions) keeps every task
    busy when the input is small. A row's bucket is its estimated share of rows
    before it, times that number: the share is read off approximate quantiles,
    in a straight line between two of them. Count and quantiles are one scalar
    subquery over the same input, so the plan stays lazy and Spark reuses the
    input's exchanges for it.
    """
    if min_buckets is None:
        min_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.col(lead)
    fractions = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    stats = df.agg(
        F.struct(F.percentile_approx(lead, fractions, 1000).alias("cuts"), F.count(F.lit(1)).alias("rows"))
    ).scalar()
    cuts = F.col("__stats.cuts")
    n_buckets = F.greatest(F.lit(max(1, min_buckets)), F.ceil(F.col("__stats.rows") / F.lit(rows_per_bucket)))
    # Binary search for the last quantile at or below the value.
    rows = df.select("*", stats.alias("__stats"), F.lit(0).alias("__below"))
    for step in (_QUANTILES >> i for i in range(_QUANTILES.bit_length())):
        further = F.when(F.get(cuts, F.col("__below") + step) <= at, step).otherwise(0)
        rows = rows.withColumn("__below", F.col("__below") + further)
    low, high = F.get(cuts, F.col("__below")), F.get(cuts, F.col("__below") + 1)
    # Values outside the quantiles belong to the first or last bucket.
    within = F.coalesce(F.greatest(F.lit(0.0), F.try_divide(at - low, high - low)), F.lit(0.0))
    bucket = F.floor((F.col("__below") + within) / F.lit(_QUANTILES) * n_buckets).cast("long")
    return rows.withColumn(_BUCKET, bucket).drop("__below", "__stats")


def running(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column | str]],
    inclusive: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Append running aggregates per ``keys`` in ``order``.

    ``aggregates`` maps an output column to ``(kind, value)`` with kind one of
    ``sum``, ``count``, ``min``, ``max``. With ``inclusive`` the current row is
    part of its own frame (``ROWS UNBOUNDED PRECEDING``); without it the frame
    ends at the previous row. The first order column must be integral; the
    order columns together must be unique.
    """
    if not order:
        raise ValueError("running aggregates need at least one order column")
    for name, (kind, _) in aggregates.items():
        if kind not in _AGG:
            raise ValueError(f"unknown running aggregate {kind!r} for {name}")

    rows = with_buckets(df, order[0], rows_per_bucket)
    part = [_BUCKET]
    if keys:
        rows = rows.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
        part = [_KEY, _BUCKET]

    values = {name: (kind, F.col(v) if isinstance(v, str) else v) for name, (kind, v) in aggregates.items()}

    partial = partial_totals(rows, part, values)
    scanned = scan_buckets(rows, partial, keyed=bool(keys), order=order, aggregates=values, inclusive=inclusive)
    # Keys are read back from the struct that rows are dealt by, so that the shuffle carries each of them once.
    columns = [F.col(_KEY).getField(c).alias(c) if c in keys else F.col(c) for c in df.columns]
    return scanned.select(*columns, *aggregates)


def partial_totals(rows: DataFrame, part: Sequence[str], aggregates: Mapping[str, tuple[str, Column | str]]) -> DataFrame:
    """The value of every aggregate, and the number of rows as ``__rows``, for each ``part`` of the rows."""
    # The row count keeps the optimizer from dropping an earlier deduplication in this branch alone (a
    # minimum or maximum needs none); with the same input, both branches share one scan and shuffle.
    return (
        rows.groupBy(*part)
        .agg(F.count(F.lit(1)).alias("__rows"), *[_AGG[kind](v).alias(name) for name, (kind, v) in aggregates.items()])
        .where(F.col("__rows") > 0)
    )


def scan_buckets(
    rows: DataFrame,
    partial: DataFrame,
    *,
    keyed: bool,
    order: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column | str]],
    inclusive: bool = True,
) -> DataFrame:
    """Append running aggregates to rows whose buckets have been aggregated.

    Both inputs have ``__bucket`` and, if ``keyed``, ``__scan_key``; ``partial``
    has one row for each of these with the bucket's value of every aggregate.
    """
    part = [_KEY, _BUCKET] if keyed else [_BUCKET]
    over_buckets = (Window.partitionBy(_KEY) if keyed else Window.partitionBy()).orderBy(_BUCKET)
    over_buckets = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    prefix = partial.select(
        *part, *[_FOLD[kind](F.col(name)).over(over_buckets).alias(f"__p_{name}") for name, (kind, _) in aggregates.items()]
    )

    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = rows.select("*", *[_AGG[kind](v).over(local_w).alias(f"__l_{name}") for name, (kind, v) in aggregates.items()])

    joined = local.join(prefix, on=part, how="left")
    return joined.select(
        *rows.columns,
        *[_combine(kind, F.col(f"__p_{name}"), F.col(f"__l_{name}")).alias(name) for name, (kind, _) in aggregates.items()],
    )


def ordinal(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[str], name: str = "ordinal",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """1-based position of each row within its key in ``order`` (a scalable row_number)."""
    return running(
        df, keys=keys, order=order, aggregates={name: ("count", F.lit(1))}, rows_per_bucket=rows_per_bucket
    )
