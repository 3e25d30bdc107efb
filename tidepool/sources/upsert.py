"""Keyed tables kept up to date by merges, on plain Parquet.

A keyed table is a folder of Parquet files, each written by one merge as one
atomic Spark job. Reading the table resolves every key to its winning row
(merge-on-read), so a merge never rewrites old files:

* ``keep="latest"``: per key, the row with the highest ``order`` value wins
  (a catalog or profile updated by upserts).
* ``keep="first"``: a key already present is left unchanged and only new keys
  are inserted (an idempotent ingest keyed by delivery id).

A merge first drops the incoming rows that cannot change the result (older
than or equal to what the table holds for their key), then appends the rest.
Running the same merge again therefore appends nothing, and a merge retried
after a failure only adds what the failed attempt did not commit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: str, agg) -> DataFrame:
    others = [c for c in df.columns if c not in keys and c != order]
    carried = others if order in keys else [order, *others]
    best = agg(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in carried])).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in carried]).select(*df.columns)


def latest_per_key(df: DataFrame, *, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the highest ``order`` value.

    Uses ``max`` over a struct led by ``order`` so Spark aggregates partially
    before the shuffle; a hot key sends one candidate per task, not its rows.
    """
    return _pick_per_key(df, keys, order, F.max)


def first_per_key(df: DataFrame, *, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value (partial aggregation as above)."""
    return _pick_per_key(df, keys, order, F.min)


# Most separate ranges of keys that a merge reads, and the parts in which it looks for gaps between them.
_MOST_RANGES = 16
_PARTS = 1024


def touched_ranges(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """A few ranges that together hold every value of the whole-number column ``key``, without its widest gaps.

    Rows that lie close together are one range after a single pass. Only if a
    few lie far from the rest, as late deliveries do, a second pass looks for
    the gaps.
    """
    value = F.col(key)
    low, high, middle = rows.agg(F.min(value), F.max(value), F.percentile_approx(value, [0.01, 0.99])).first()
    if low is None:
        return []
    if high - low <= 2 * (middle[1] - middle[0]):
        return [(low, high)]
    width = (high - low) // _PARTS + 1
    parts = rows.where(value.isNotNull()).groupBy(F.floor((value - low) / width)).agg(F.min(value), F.max(value)).collect()
    spans = sorted((a, b) for _, a, b in parts)
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])
    cuts = [0, *sorted(i for i in gaps[: _MOST_RANGES - 1] if spans[i][0] - spans[i - 1][1] > width), len(spans)]
    return [(spans[a][0], spans[b - 1][1]) for a, b in zip(cuts, cuts[1:])]


class KeyedTable:
    """A merge-on-read keyed table stored as Parquet under ``path``.

    With ``range_key`` (a whole-number key column such as a delivery ``seq``) each
    merge writes files that hold one range of it each, and reads back only the
    ranges of keys that it brings: Parquet's statistics skip the other files. An
    ingest that appends roughly in key order then compares each batch with a few
    files instead of the whole table, also if some of its rows come very late.
    The number of files follows the amount of data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        keys: Sequence[str],
        order: str,
        keep: str = "latest",
        range_key: str | None = None,
    ):
        if keep not in ("latest", "first"):
            raise ValueError("keep must be 'latest' or 'first'")
        if range_key is not None and range_key not in keys:
            raise ValueError("range_key must be one of the keys")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = order
        self.keep = keep
        self.range_key = range_key
        self._merged: StructType | None = None

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            # No merge so far, or none with any row. Any other failure must not pass for an empty table.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read(self) -> DataFrame | None:
        """Current table: one row per key; empty if nothing merged had a row, None before the first merge."""
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], self._merged) if self._merged else None
        if self.keep == "first":
            # A merge never inserts a key the table already holds, so the stored
            # rows are one per key (merges into one table run one at a time).
            return stored
        return latest_per_key(stored, keys=self.keys, order=self.order)

    def merge(self, updates: DataFrame, *, unique_keys: bool = False) -> None:
        """Merge ``updates`` into the table as one appended Parquet write.

        ``unique_keys`` states that ``updates`` holds at most one row per key
        (for example deliveries already reduced to one per seq), which skips
        the per-key reduction and its shuffle.
        """
        self._merged = updates.schema
        if unique_keys:
            incoming = updates
        elif self.keep == "latest":
            incoming = latest_per_key(updates, keys=self.keys, order=self.order)
        else:
            incoming = first_per_key(updates, keys=self.keys, order=self.order)
        stored = self._stored()
        if stored is not None and self.range_key is not None:
            ranges = touched_ranges(updates, self.range_key)
            if not ranges:
                return
            stored = stored.where(reduce(or_, [F.col(self.range_key).between(a, b) for a, b in ranges]))
        if stored is not None and self.keep == "first":
            incoming = incoming.join(stored.select(*self.keys), self.keys, "left_anti")
        elif stored is not None:
            # Append a row only if it is newer than what its key holds.
            held = stored.groupBy(*self.keys).agg(F.max(self.order).alias("__held"))
            newer = F.col("__held").isNull() | (F.col(self.order) > F.col("__held"))
            incoming = incoming.join(held, self.keys, "left").where(newer)
        if self.range_key is not None:
            incoming = incoming.repartitionByRange(self.range_key)
        incoming.select(*updates.columns).write.mode("append").parquet(self.path)

    def compact_to(self, path: str) -> KeyedTable:
        """Write the resolved table (one row per key) to a new folder and return it as a table.

        Reads then touch one file set instead of every merge's files; the old
        folder is left in place for the caller to retire.
        """
        current = self.read()
        target = KeyedTable(
            self.spark, path, keys=self.keys, order=self.order, keep=self.keep,
            range_key=self.range_key,
        )
        if current is not None:
            target.merge(current, unique_keys=True)
        return target


def insert_once(spark: SparkSession, path: str, keys: Sequence[str] = ("seq",)) -> KeyedTable:
    """A table that takes each key once and never changes it; ``keys`` start with the delivery number."""
    return KeyedTable(spark, path, keys=keys, order=keys[0], keep="first", range_key=keys[0])


def quarantine(rejects: DataFrame, path: str, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep rejected deliveries in the table at ``path`` and return it; running again adds nothing."""
    table = insert_once(rejects.sparkSession, path, keys)
    table.merge(rejects, unique_keys=True)
    return table.read()
