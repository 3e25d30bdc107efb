"""Running aggregates over a feed that are kept up to date while deliveries come in any order.

A :class:`RunningTable` stores the rows of a feed once each, and beside them the
total of every key in every range of delivery numbers. New rows change the
totals of their own ranges only, however late they come; what a row's running
value owes to earlier ranges is added up from the totals when it is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.operators.ordering import partial_totals, scan_buckets
from tidepool.sources.upsert import KeyedTable, insert_once, touched_ranges

#: Delivery numbers in one range. A task reads at most one range of one key.
RANGE_WIDTH = 1_000_000


class RunningTable:
    """Rows with running ``aggregates`` per ``keys`` in ``order``, stored below ``path``.

    ``schema`` is that of the rows. ``order`` starts with a whole-number delivery
    number, and its columns together are unique. ``aggregates`` maps output
    columns to ``(kind, value)`` as for
    :func:`tidepool.operators.ordering.running`; without keys they run over the
    whole feed. Merges into one table run one at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        keys: Sequence[str],
        aggregates: Mapping[str, tuple[str, Column | str]],
        order: Sequence[str] = ("seq",),
        width: int = RANGE_WIDTH,
    ):
        self.spark, self.schema, self.width = spark, schema, width
        self.keys, self.order, self.aggregates = list(keys), list(order), dict(aggregates)
        self.rows = insert_once(spark, f"{path}/rows", self.order)
        # Rows are only ever added to a range, so its fullest total is the latest.
        self.totals = KeyedTable(
            spark, f"{path}/totals", keys=["__bucket", *self.keys], order="__rows", range_key="__bucket"
        )

    def _range_of(self, number: int) -> int:
        return number // self.width

    def _with_range(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("__bucket", F.floor(F.col(self.order[0]) / F.lit(self.width)).cast("long"))

    def _with_key(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("__scan_key", F.struct(*self.keys)) if self.keys else rows

    def merge(self, rows: DataFrame) -> None:
        """Add ``rows``, each at most once, and bring the totals of their ranges up to date.

        The totals are taken anew from the stored rows of those ranges, so a merge
        that failed half-way is put right by running it again.
        """
        self.rows.merge(rows, unique_keys=True)
        spans = [(self._range_of(a), self._range_of(b)) for a, b in touched_ranges(rows, self.order[0])]
        if not spans:
            return
        number = F.col(self.order[0])
        touched = reduce(or_, [(number >= a * self.width) & (number < (b + 1) * self.width) for a, b in spans])
        stored = self._with_range(self.rows.read().where(touched))
        self.totals.merge(partial_totals(stored, ["__bucket", *self.keys], self.aggregates), unique_keys=True)

    def read(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """The rows with their running values, as they stand after the merges so far.

        With ``first`` or ``last`` only rows with delivery numbers from and up to
        these are returned, and only their ranges are read.
        """
        rows, totals = self.rows.read(), self.totals.read()
        if rows is None or totals is None:
            rows = self.spark.createDataFrame([], self.schema)
            totals = partial_totals(self._with_range(rows), ["__bucket", *self.keys], self.aggregates)
        number = F.col(self.order[0])
        if first is not None:
            rows = rows.where(number >= self._range_of(first) * self.width)
        if last is not None:
            rows = rows.where(number <= last)
            totals = totals.where(F.col("__bucket") <= self._range_of(last))
        scanned = scan_buckets(
            self._with_key(self._with_range(rows)), self._with_key(totals), keyed=bool(self.keys), order=self.order,
            aggregates=self.aggregates,
        )
        wanted = scanned if first is None else scanned.where(number >= first)
        return wanted.select(*self.schema.names, *self.aggregates)
