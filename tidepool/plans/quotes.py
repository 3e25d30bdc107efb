"""Quote feed: stock quote fetches, typed, with failed fetches skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import utc_date
from tidepool.session import work_dir
from tidepool.sources.feeds import deliveries, read_feed
from tidepool.sources.sinks import write_report
from tidepool.sources.upsert import KeyedTable

# Headings of the exported quote report, in column order.
REPORT_HEADINGS = {"ticker": "Ticker", "close": "Close", "prev_close": "Prev Close"}


def successful_quotes(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None, *, dedupe: bool = True
) -> DataFrame:
    """Deliveries with status ``ok`` and a price, limited to ``columns`` (``seq`` always kept).

    The status filter reaches the Parquet scan. Jobs whose result cannot change
    under exact replays (a latest-by-seq pick) pass ``dedupe=False`` and skip
    the deduplication shuffle.
    """
    quotes = read_feed(spark, data_dir, "quote_feed").where((F.col("status") == "ok") & F.col("price").isNotNull())
    if columns:
        quotes = quotes.select("seq", *[c for c in columns if c != "seq"])
    return deliveries(quotes) if dedupe else quotes


def quote_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: last successful price (highest seq) against its previous close, in percent."""
    last = (
        successful_quotes(spark, data_dir, ["symbol", "fetched_at", "price", "prev_close"], dedupe=False)
        .groupBy("symbol", utc_date("fetched_at").alias("day"))
        .agg(F.max_by(F.struct("price", "prev_close"), "seq").alias("__q"))
    )
    price = F.col("__q.price").cast("double")
    prev = F.col("__q.prev_close").cast("double")
    change = F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise((price - prev) / prev * 100)
    return last.select(
        "symbol", "day", price.alias("price"), prev.alias("prev_close"), change.alias("change_pct")
    )


def quote_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute open/high/low/close bars per symbol (open and close by seq), exact decimals."""
    bars = successful_quotes(spark, data_dir, ["symbol", "fetched_at", "price"]).groupBy("symbol", F.window("fetched_at", "1 minute").alias("__w")).agg(
        F.min_by("price", "seq").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "seq").alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )
    return bars.select("symbol", F.col("__w.start").alias("minute_start"), "open", "high", "low", "close", "quotes")


def first_quotes(df: DataFrame, n: int, salt_buckets: int = 64) -> DataFrame:
    """The first ``n`` rows per symbol by seq, as a two-stage top-n.

    Stage one ranks inside (symbol, seq hash bucket), so a hot symbol is spread
    over ``salt_buckets`` tasks; stage two ranks the at most
    ``n * salt_buckets`` survivors per symbol.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64("seq"), F.lit(salt_buckets)))
    w1 = Window.partitionBy("symbol", "__salt").orderBy("seq")
    stage1 = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n).drop("__r", "__salt")
    w2 = Window.partitionBy("symbol").orderBy("seq")
    return stage1.withColumn("__r", F.row_number().over(w2)).where(F.col("__r") <= n).drop("__r")


def quote_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, per_symbol: int = 10, groups: int = 8
) -> DataFrame:
    """First ten complete quotes (price and previous close present) per symbol, exported as a headed report.

    The report is written as delimited text with headings Ticker, Close,
    Prev Close, one file per group of symbols, replacing earlier output.
    Returns seq, ticker, close, prev_close.
    """
    complete = successful_quotes(spark, data_dir, ["symbol", "price", "prev_close"]).where(F.col("prev_close").isNotNull())
    kept = first_quotes(complete.select("seq", "symbol", "price", "prev_close"), per_symbol)
    rows = kept.select(
        "seq",
        F.col("symbol").alias("ticker"),
        F.col("price").cast("double").alias("close"),
        F.col("prev_close").cast("double").alias("prev_close"),
    )
    write_report(
        rows.select("ticker", "close", "prev_close", "seq"),
        output_dir or work_dir(spark, "quote_report"),
        headings=REPORT_HEADINGS,
        group_by="ticker",
        groups=groups,
        sort_by=["ticker"],
    )
    return rows


def quote_latest_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge successful quotes into a table keyed by symbol (higher seq wins) and read it back."""
    table = KeyedTable(spark, table_path or work_dir(spark, "latest_quotes"), keys=["symbol"], order="seq")
    latest = successful_quotes(spark, data_dir, ["symbol", "fetched_at", "price", "prev_close"], dedupe=False)
    table.merge(latest.select("symbol", "seq", "fetched_at", "price", "prev_close"))
    return table.read()


# Reference SQL (DuckDB) over the raw feeds, used by the tests.
OK_QUOTES_CTE = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM quote_feed),
ok AS (SELECT * FROM d WHERE status = 'ok' AND price IS NOT NULL)
"""

QUOTE_CHANGE_PCT_SQL = OK_QUOTES_CTE + """
, l AS (
  SELECT symbol, CAST(make_timestamp(epoch_us(fetched_at) // 86400000000 * 86400000000) AS DATE) AS day,
    CAST(arg_max(price, seq) AS DOUBLE) AS price, CAST(arg_max_null(prev_close, seq) AS DOUBLE) AS prev_close
  FROM ok GROUP BY ALL
)
SELECT *, CASE WHEN prev_close IS NULL OR prev_close = 0 THEN NULL ELSE (price - prev_close) / prev_close * 100 END AS change_pct
FROM l
"""

QUOTE_MINUTE_BARS_SQL = OK_QUOTES_CTE + """
SELECT symbol, make_timestamp(epoch_us(fetched_at) // 60000000 * 60000000) AS minute_start,
  arg_min(price, seq) AS open, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close, count(*) AS quotes
FROM ok GROUP BY ALL
"""

QUOTE_REPORT_SQL = OK_QUOTES_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS rn FROM ok WHERE prev_close IS NOT NULL)
SELECT seq, symbol AS ticker, CAST(price AS DOUBLE) AS close, CAST(prev_close AS DOUBLE) AS prev_close FROM r WHERE rn <= 10
"""

QUOTE_LATEST_SQL = OK_QUOTES_CTE + """
SELECT symbol, max(seq) AS seq, arg_max(fetched_at, seq) AS fetched_at, arg_max(price, seq) AS price,
  arg_max_null(prev_close, seq) AS prev_close
FROM ok GROUP BY symbol
"""
