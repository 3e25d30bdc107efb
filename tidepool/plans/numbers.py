"""Number-line feed: per-line sums and products, their windowed join, and iteration seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import DECIMAL_NUMBER, matches, trim_ctl
from tidepool.operators.iterate import iterate_until
from tidepool.operators.joins import window_join
from tidepool.operators.records import numbers_of, row_product, row_sum
from tidepool.sources.feeds import deliveries, read_feed


def parse_number_lines(raw: DataFrame) -> DataFrame:
    """Valid lines with their numbers: seq, arrived_at, line, sum, product.

    A line is valid when, after removing trailing spaces, every single-space
    piece is a decimal number (empty pieces, words and NaN are not).
    """
    with_nums = raw.select("seq", "arrived_at", "line", numbers_of("line", DECIMAL_NUMBER).alias("__nums"))
    return with_nums.where(F.col("__nums").isNotNull()).select(
        "seq", "arrived_at", "line", row_sum(F.col("__nums")).alias("sum"), row_product(F.col("__nums")).alias("product")
    )


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid lines of the feed, each delivery once."""
    return parse_number_lines(deliveries(read_feed(spark, data_dir, "number_feed")))


def number_sum_product_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two labelled rows per valid line, ``Sum`` and ``Product``, in one output.

    Both rows come from one scan through ``explode`` instead of a union of two scans.
    """
    lines = number_lines(spark, data_dir)
    both = F.array(
        F.struct(F.lit("Sum").alias("op"), F.col("sum").alias("value")),
        F.struct(F.lit("Product").alias("op"), F.col("product").alias("value")),
    )
    return lines.select("seq", "line", F.explode(both).alias("__r")).select("seq", "line", "__r.op", "__r.value")


def number_window_join(spark: SparkSession, data_dir: str, size: int = 30) -> DataFrame:
    """Join each line's sum to its product on the exact line text inside 30-second arrival windows.

    A line delivered k times in one window gives k*k rows.
    """
    lines = number_lines(spark, data_dir)
    sums = lines.select("line", "arrived_at", "sum")
    products = lines.select("line", "arrived_at", "product")
    return join_in_windows(sums, products, size)


def join_in_windows(sums: DataFrame, products: DataFrame, size: int = 30) -> DataFrame:
    """Join sums to products of the same line text that arrived in the same window."""
    joined = window_join(sums, products, keys=["line"], time_col="arrived_at", size=size)
    return joined.select("window_start", "line", "sum", "product")


def iterate_to_multiple_of_four(spark: SparkSession, data_dir: str, max_rounds: int = 8) -> DataFrame:
    """Subtract one from each integer seed until it divides by four, counting the steps.

    Seeds are deliveries whose trimmed line is one base-10 integer. The loop is
    bounded by ``max_rounds`` and fails if any row is unfinished.
    """
    rows = deliveries(read_feed(spark, data_dir, "number_feed"))
    text = trim_ctl("line")
    seeds = rows.select("seq", text.alias("__t")).where(matches(F.col("__t"), r"^-?[0-9]+\z"))
    seeds = seeds.select("seq", F.col("__t").try_cast("long").alias("seed")).where(F.col("seed").isNotNull())
    start = seeds.withColumn("value", F.col("seed"))
    done = iterate_until(
        start,
        step={"value": F.col("value") - 1},
        until=(F.col("value") % 4) == 0,
        max_rounds=max_rounds,
        counter="steps",
    )
    return done.select("seq", "seed", "value", F.col("steps").cast("int").alias("steps"))


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
VALID_NUMBERS_CTE = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, arrived_at, line FROM number_feed),
p AS (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS pieces FROM d),
v AS (
  SELECT seq, arrived_at, line, list_transform(pieces, lambda x: CAST(x AS DOUBLE)) AS nums FROM p
  WHERE list_bool_and(list_transform(pieces, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
),
n AS (
  SELECT seq, arrived_at, line,
    list_reduce(list_prepend(0.0::DOUBLE, nums), lambda a, x: a + x) AS sum,
    list_reduce(list_prepend(1.0::DOUBLE, nums), lambda a, x: a * x) AS product
  FROM v
)
"""

NUMBER_SUM_PRODUCT_UNION_SQL = VALID_NUMBERS_CTE + """
SELECT seq, line, 'Sum' AS op, sum AS value FROM n
UNION ALL
SELECT seq, line, 'Product' AS op, product AS value FROM n
"""

NUMBER_WINDOW_JOIN_SQL = VALID_NUMBERS_CTE + """
, w AS (SELECT *, make_timestamp(epoch_us(arrived_at) // 30000000 * 30000000) AS window_start FROM n)
SELECT a.window_start, a.line, a.sum, b.product FROM w a JOIN w b ON a.line = b.line AND a.window_start = b.window_start
"""

ITERATE_TO_MULTIPLE_OF_FOUR_SQL = r"""
WITH d AS (SELECT DISTINCT ON (seq) seq, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM number_feed),
s AS (SELECT seq, TRY_CAST(t AS BIGINT) AS seed FROM d WHERE regexp_full_match(t, '-?[0-9]+'))
SELECT seq, seed, 4 * floor(seed / 4)::BIGINT AS value, CAST(seed - 4 * floor(seed / 4)::BIGINT AS INTEGER) AS steps
FROM s WHERE seed IS NOT NULL
"""
