"""Streaming jobs over landing folders of feed files.

Deliveries may come in any order, any number of times and as late as they
like. These ways of working keep every one of them:

* **Tables of deliveries** (:func:`start_landing`, :func:`start_inserts`): each
  micro-batch inserts the rows it brings into a table keyed by ``seq``, over
  which batch jobs can be asked for at any time.
* **Running results** (:func:`start_running`): beside the deliveries, the totals
  of each key and range of ``seq`` are kept up to date, so that running counts,
  means and minima, count windows and watermarks need no pass over the history.
* **Tables of counts** (:func:`start_counts`): counts live in the query's state
  and every micro-batch upserts the groups it changed.
* **Append-only results**, where a row is written once and never revised:
  :func:`start_number_join` keeps both sides in state and takes rows of any age;
  :func:`start_flush_totals` and :func:`start_flush_words` need files in ``seq``
  order and stop when one is not; :func:`start_signup_event_time` drops what
  comes after its window closed.

Each ``start_*`` function starts a query and returns the handle; each job
function runs a finite replay (``availableNow``) to completion and returns the
resulting table. Re-running a job with the same folders resumes where it
stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tidepool.operators.records import filter_text, normalize_text
from tidepool.operators.windows import block_histogram, complete_runs, window_counts
from tidepool.plans import courses, measures, numbers, posts, signups, specialties, words
from tidepool.plans.posts import parse_posts
from tidepool.plans.signups import SIGNUP_COLUMNS, parse_signup_lines
from tidepool.session import work_dir
from tidepool.sources.feeds import feed_path, read_feed_stream
from tidepool.sources.running import RunningTable
from tidepool.sources.sinks import read_text_routes
from tidepool.sources.text import stream_json, stream_text
from tidepool.sources.upsert import KeyedTable, insert_once
from tidepool.streaming.flush import OUTPUT_SCHEMA, WORDS_SCHEMA, FlushTotalProcessor, FlushWordsProcessor

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output table and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamPaths:
        base = work_dir(spark, name)
        return cls(output=f"{base}/table", checkpoint=f"{base}/checkpoint")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start streaming queries inside this block with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions (from
    ``spark.sql.shuffle.partitions``) when it first starts and keeps it in its
    checkpoint; batch-sized settings such as 200 make every micro-batch of a
    small stream open that many state stores. The default is the cluster's
    default parallelism. The session setting is restored on exit.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_to_end(start: Callable[..., StreamingQuery], spark: SparkSession, *args, **options) -> None:
    """Start a query over what has landed and wait until it has read it all."""
    with state_partitions(spark):
        query = start(*args, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, checkpoint: str, available_now: bool, interval: str = "10 seconds") -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _source(data_dir: str, feed: str) -> str:
    """A feed as a stream source; the pattern lets it be one file as well as a folder."""
    return f"{data_dir}/{feed}*.parquet"


# --- tables of deliveries ----------------------------------------------------------


def start_inserts(
    rows: DataFrame, table: KeyedTable, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Insert streamed ``rows`` into ``table``; replays and retried micro-batches add nothing."""
    writer = rows.writeStream.foreachBatch(lambda batch, _: table.merge(batch.distinct(), unique_keys=True))
    return _start(writer, checkpoint, available_now)


def start_landing(
    spark: SparkSession, source: str, feed: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every delivery of ``feed`` once, as a table that the batch jobs read with ``paths.output`` as data folder."""
    rows = read_feed_stream(spark, source, feed, max_files_per_trigger=max_files_per_trigger)
    return start_inserts(rows, insert_once(spark, feed_path(paths.output, feed)), paths.checkpoint, available_now=available_now)


def _landed(spark: SparkSession, data_dir: str, feed: str, job, paths: StreamPaths | None) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, feed)
    run_to_end(start_landing, spark, spark, _source(data_dir, feed), feed, paths)
    return job(spark, paths.output)


def country_sessions_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the sign-up feed and return the sign-ups per country and burst of activity."""
    return _landed(spark, data_dir, "signup_log", signups.country_sessions, paths)


def iterate_to_multiple_of_four_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the number feed and count each integer's steps down to a multiple of four."""
    return _landed(spark, data_dir, "number_feed", numbers.iterate_to_multiple_of_four, paths)


def start_signups_to_table(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Insert valid sign-ups into a table keyed by seq, and rejected lines into ``<output>_rejects``."""
    table, rejects = insert_once(spark, paths.output), insert_once(spark, f"{paths.output}_rejects")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_signup_lines(batch.distinct()).persist()
        table.merge(parsed.where(F.col("reason").isNull()).select(*SIGNUP_COLUMNS), unique_keys=True)
        rejects.merge(parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason"), unique_keys=True)
        parsed.unpersist()

    stream = read_feed_stream(spark, source, "signup_log", max_files_per_trigger=max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(merge_batch), paths.checkpoint, available_now)


def signup_stream_to_table(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the sign-up feed into a clean table and return the table."""
    paths = paths or StreamPaths.fresh(spark, "signup_stream")
    run_to_end(start_signups_to_table, spark, spark, _source(data_dir, "signup_log"), paths)
    return insert_once(spark, paths.output).read()


# --- running results ----------------------------------------------------------------


def start_running(
    rows: DataFrame, table: RunningTable, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep the running results of streamed ``rows`` up to date; a late row changes its own range and what follows."""
    writer = rows.writeStream.foreachBatch(lambda batch, _: table.merge(batch.distinct()))
    return _start(writer, checkpoint, available_now)


def _running(
    spark: SparkSession, data_dir: str, feed: str, parse: Callable[[DataFrame], DataFrame], paths: StreamPaths | None,
    keys: Sequence[str], aggregates: dict[str, tuple[str, str | Column]], order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Stream the rows that ``parse`` finds in a feed into a running table and return all of them with their results."""
    paths = paths or StreamPaths.fresh(spark, feed)
    rows = parse(read_feed_stream(spark, _source(data_dir, feed), feed))
    table = RunningTable(spark, paths.output, rows.schema, keys=keys, aggregates=aggregates, order=order)
    run_to_end(start_running, spark, rows, table, paths.checkpoint)
    return table.read()


def _signups(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda raw: parse_signup_lines(raw).where(F.col("reason").isNull()).select("seq", *columns)


def signup_running_count_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the sign-up feed and return the running count per course of every sign-up."""
    count = {"running_count": ("count", F.lit(1))}
    return _running(spark, data_dir, "signup_log", _signups("course"), paths, ["course"], count)


def course_count_window_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the sign-up feed and return every complete run of five sign-ups per course."""
    numbered = _running(spark, data_dir, "signup_log", _signups("course"), paths, ["course"], {"nth": ("count", F.lit(1))})
    runs = complete_runs(numbered, ordinal_col="nth", keys=["course"], order="seq", size=5)
    return runs.withColumnRenamed("rows", "signups")


def us_course_histogram_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the sign-up feed and return the US sign-ups per course of every complete block of five."""
    nth = {"nth": ("count", F.lit(1))}
    numbered = _running(spark, data_dir, "signup_log", _signups("course", "country"), paths, [], nth)
    in_us = F.col("country") == "US"
    blocks = block_histogram(numbered, ordinal_col="nth", order="seq", size=5, item="course", condition=in_us)
    return blocks.withColumnRenamed("counts", "us_counts")


def signup_watermarks_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the sign-up feed and return every valid sign-up with its watermark."""
    latest = {"watermark": ("max", "event_time")}
    return _running(spark, data_dir, "signup_log", _signups("event_time"), paths, [], latest)


def course_running_avg_length_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the course feed and return the running mean length per category of every record."""
    sums = {"total": ("sum", "length_hours"), "n": ("count", "length_hours")}
    records = lambda raw: courses.parse_course_lines(raw).where("reason IS NULL").select("seq", "category", "length_hours")
    scanned = _running(spark, data_dir, "course_log", records, paths, ["category"], sums)
    return scanned.select("seq", "category", "length_hours", F.try_divide("total", "n").alias("avg_length"))


def specialty_running_count_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the specialty feed and return the running count of every token."""
    count = {"running_count": ("count", F.lit(1))}
    return _running(spark, data_dir, "specialty_log", specialties.split_tokens, paths, ["token"], count, ["seq", "pos"])


def lap_best_time_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the measure feed and return the best lap time so far of every lap row."""
    return _running(spark, data_dir, "measure_feed", measures.lap_times, paths, ["name"], {"best": ("min", "value")})


# --- a table that takes deletions --------------------------------------------------

#: A landed JSON line: the delivery number and the post as JSON text.
POST_LINE = T.StructType([T.StructField("seq", T.LongType()), T.StructField("body", T.StringType())])
POST_FIELDS = ["post_id", "seq", "user_id", "created_at", "lang", "text"]


def _post_tables(spark: SparkSession, output: str) -> tuple[KeyedTable, KeyedTable, KeyedTable]:
    return (
        KeyedTable(spark, f"{output}/posts", keys=["post_id"], order="seq"),
        KeyedTable(spark, f"{output}/deleted", keys=["post_id"], order="post_id", keep="first"),
        insert_once(spark, f"{output}/rejects", ["seq", "line"]),
    )


def start_post_table(
    spark: SparkSession, folder: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep posts and deletion notices that land as JSON lines in tables below ``paths.output``.

    Notices are kept for good, so a post that comes after its own deletion stays
    away too. Lines that are not JSON, and bodies that are not one valid JSON
    object, go to ``rejects`` (with seq -1 where a line has none).
    """
    posts_table, deleted, rejects = _post_tables(spark, paths.output)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(
            F.coalesce("seq", F.lit(-1)).alias("seq"), F.coalesce("_corrupt_record", "body", F.lit("")).alias("line"),
            F.when(F.col("_corrupt_record").isNull() & F.col("seq").isNotNull(), F.col("body")).alias("body"),
        )
        events = posts.parse_post_events(lines).persist()
        posts_table.merge(events.where("post_id IS NOT NULL").select(*POST_FIELDS))
        deleted.merge(events.where("deleted_id IS NOT NULL").select(F.col("deleted_id").alias("post_id")))
        rejects.merge(events.where("NOT valid").select("seq", "line").distinct(), unique_keys=True)
        events.unpersist()

    stream = stream_json(spark, folder, POST_LINE, max_files_per_trigger=max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(merge_batch), paths.checkpoint, available_now)


def read_live_posts(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of each post that no notice has deleted."""
    posts_table, deleted, _ = _post_tables(spark, output)
    kept, gone = posts_table.read(), deleted.read()
    if kept is None:
        return spark.createDataFrame([], "post_id long, seq long, user_id long, created_at timestamp, lang string, text string")
    return kept if gone is None else kept.join(gone, "post_id", "left_anti")


def live_posts(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream a folder of JSON lines into the post tables and return the live posts."""
    paths = paths or StreamPaths.fresh(spark, "posts")
    run_to_end(start_post_table, spark, spark, folder, paths)
    return read_live_posts(spark, paths.output).select(*POST_FIELDS)


# --- two streams into one ----------------------------------------------------------


def _two_measure_feeds(spark: SparkSession, data_dir: str, paths: StreamPaths | None) -> DataFrame:
    """The hours and the produced feed, streamed each on its own and kept in one table."""
    paths = paths or StreamPaths.fresh(spark, "measures")

    def side(feed: str) -> DataFrame:
        stream = read_feed_stream(spark, _source(data_dir, "measure_feed"), "measure_feed")
        return measures.valid_measures(stream.where(F.col("feed") == feed))

    table = insert_once(spark, paths.output)
    run_to_end(start_inserts, spark, side("hours").unionByName(side("produced")), table, paths.checkpoint)
    return table.read()


def measure_co_map_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Two live feeds, hours and produced, as one stream of name-value rows."""
    return _two_measure_feeds(spark, data_dir, paths).select("seq", "feed", "name", "value")


def productivity_cogroup_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Units produced per hour worked, per name and 30-second window, from two live feeds."""
    return measures.productivity(_two_measure_feeds(spark, data_dir, paths))


def _sums_and_products(spark: SparkSession, data_dir: str, paths: StreamPaths | None) -> DataFrame:
    """A stream of line sums and a stream of line products, kept in one labelled table."""
    paths = paths or StreamPaths.fresh(spark, "numbers")

    def side(op: str, value: str) -> DataFrame:
        lines = numbers.parse_number_lines(read_feed_stream(spark, _source(data_dir, "number_feed"), "number_feed"))
        return lines.select("seq", "arrived_at", "line", F.lit(op).alias("op"), F.col(value).alias("value"))

    table = insert_once(spark, paths.output, ["seq", "op"])
    both = side("Sum", "sum").unionByName(side("Product", "product"))
    run_to_end(start_inserts, spark, both, table, paths.checkpoint)
    return table.read()


def number_sum_product_union_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Merge a stream of line sums and a stream of line products into one labelled stream."""
    return _sums_and_products(spark, data_dir, paths).select("seq", "line", "op", "value")


def start_number_join(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Join a stream of line sums to a stream of line products, and write each pair once, when its second side comes.

    Both sides stay in state for good, so that a line of any age still finds its
    partners; the state (on disk) grows with the feed.
    """
    _use_rocksdb(spark)

    def side(value: str) -> DataFrame:
        stream = read_feed_stream(spark, source, "number_feed", max_files_per_trigger=max_files_per_trigger)
        return numbers.parse_number_lines(stream).dropDuplicates(["seq"]).select("line", "arrived_at", value)

    return _append(numbers.join_in_windows(side("sum"), side("product")), paths, available_now)


def number_window_join_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Join a stream of line sums to a stream of line products within 30-second arrival windows."""
    paths = paths or StreamPaths.fresh(spark, "number_join")
    run_to_end(start_number_join, spark, spark, _source(data_dir, "number_feed"), paths)
    return spark.read.schema("window_start timestamp, line string, sum double, product double").parquet(paths.output)


# --- tables of counts --------------------------------------------------------------


def start_counts(
    counts: DataFrame, keys: Sequence[str], paths: StreamPaths, *, available_now: bool = True
) -> StreamingQuery:
    """Keep streaming ``counts`` in a table with one row per ``keys``; each micro-batch upserts what it changed.

    Rows are to be counted once per seq however late they come, so the state
    holds every seq seen and every group (on disk with the RocksDB state store).
    """
    _use_rocksdb(counts.sparkSession)
    table = KeyedTable(counts.sparkSession, paths.output, keys=keys, order="batch")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch", F.lit(batch_id).cast("long")), unique_keys=True)

    return _start(counts.writeStream.outputMode("update").foreachBatch(upsert), paths.checkpoint, available_now)


def read_counts(spark: SparkSession, keys: Sequence[str], paths: StreamPaths) -> DataFrame:
    """The table that :func:`start_counts` keeps."""
    return KeyedTable(spark, paths.output, keys=keys, order="batch").read().drop("batch")


def start_word_counts(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of cleaned words."""
    stream = read_feed_stream(spark, source, "word_feed", max_files_per_trigger=max_files_per_trigger)
    typed = filter_text(stream.select("seq", "line").dropDuplicates(["seq"]), "line")
    counts = typed.groupBy(normalize_text("line").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return start_counts(counts, ["word"], paths, available_now=available_now)


def word_counts_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the typed-word feed and return the final count per cleaned word."""
    paths = paths or StreamPaths.fresh(spark, "word_counts")
    run_to_end(start_word_counts, spark, spark, _source(data_dir, "word_feed"), paths)
    return read_counts(spark, ["word"], paths)


def _signup_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = read_feed_stream(spark, source, "signup_log", max_files_per_trigger=max_files_per_trigger)
    valid = parse_signup_lines(stream).where(F.col("reason").isNull())
    return valid.select("seq", "arrived_at", "country").dropDuplicates(["seq"])


def start_signup_sliding(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Sign-ups per country over 30-second arrival windows sliding every 10 seconds."""
    rows = _signup_arrivals(spark, source, max_files_per_trigger)
    counts = window_counts(rows, "arrived_at", 30, slide=10, keys=["country"], name="signups")
    return start_counts(counts, ["country", "window_start", "window_end"], paths, available_now=available_now)


def signup_sliding_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the sign-up feed and return the sliding per-country counts."""
    paths = paths or StreamPaths.fresh(spark, "signup_sliding")
    run_to_end(start_signup_sliding, spark, spark, _source(data_dir, "signup_log"), paths)
    return read_counts(spark, ["country", "window_start", "window_end"], paths)


def start_signup_totals(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Total sign-ups per 10-second arrival window."""
    counts = window_counts(_signup_arrivals(spark, source, max_files_per_trigger), "arrived_at", 10, name="signups")
    return start_counts(counts, ["window_start", "window_end"], paths, available_now=available_now)


def signup_tumbling_total_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the sign-up feed and return the total per 10-second arrival window."""
    paths = paths or StreamPaths.fresh(spark, "signup_totals")
    run_to_end(start_signup_totals, spark, spark, _source(data_dir, "signup_log"), paths)
    return read_counts(spark, ["window_start", "window_end"], paths)


def start_post_locations(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Posts per location per 10-second arrival window (invalid JSON bodies are skipped)."""
    stream = read_feed_stream(spark, source, "post_feed", max_files_per_trigger=max_files_per_trigger)
    valid = parse_posts(stream).where("valid").select("seq", "arrived_at", "location").dropDuplicates(["seq"])
    counts = window_counts(valid, "arrived_at", 10, keys=["location"], name="posts")
    return start_counts(counts, ["location", "window_start", "window_end"], paths, available_now=available_now)


def post_location_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the post feed and return the posts per location and window."""
    paths = paths or StreamPaths.fresh(spark, "post_locations")
    run_to_end(start_post_locations, spark, spark, _source(data_dir, "post_feed"), paths)
    return read_counts(spark, ["location", "window_start", "window_end"], paths)


# --- append-only results -----------------------------------------------------------


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _append(rows: DataFrame, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    """Write each row once, to a Parquet folder (exactly-once file sink)."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", paths.output)
    return _start(writer, paths.checkpoint, available_now)


def start_signup_event_time(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    delay: str = "0 seconds", available_now: bool = True,
) -> StreamingQuery:
    """Sign-ups per country per 10-second event-time window, each window written once, when it closes.

    A window closes when an event ``delay`` after its end has been seen; sign-ups
    that come later than that are dropped.
    """
    stream = read_feed_stream(spark, source, "signup_log", max_files_per_trigger=max_files_per_trigger)
    valid = parse_signup_lines(stream).where(F.col("reason").isNull()).select("seq", "event_time", "country")
    once = valid.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["seq"])
    return _append(window_counts(once, "event_time", 10, keys=["country"], name="signups"), paths, available_now)


def _start_flush(
    spark: SparkSession, source: str, paths: StreamPaths, processor: StatefulProcessor, output: T.StructType,
    columns: Sequence[str], max_files_per_trigger: int | None, available_now: bool, marker: str,
) -> StreamingQuery:
    _use_rocksdb(spark)
    stream = read_feed_stream(spark, source, "word_feed", max_files_per_trigger=max_files_per_trigger)
    typed = stream.select("channel", "seq", normalize_text("line").alias("word"))
    typed = typed.withColumn("marker", F.coalesce(F.col("word") == marker, F.lit(False))).select("channel", *columns)
    flushed = typed.dropDuplicates(["seq"]).groupBy("channel").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output, outputMode="Append", timeMode="None"
    )
    return _append(flushed, paths, available_now)


def start_flush_totals(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True, marker: str = words.MARKER,
) -> StreamingQuery:
    """Per channel, at every marker word write the number of words since the previous marker.

    Keyed state holds each channel's open segment across micro-batches and
    restarts. Files have to land in seq order (their rows may be in any order);
    the query fails on a delivery that is neither a replay nor in order.
    """
    return _start_flush(
        spark, source, paths, FlushTotalProcessor(), OUTPUT_SCHEMA, ["seq", "marker"], max_files_per_trigger, available_now, marker
    )


def start_flush_words(
    spark: SparkSession, source: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True, marker: str = words.MARKER,
) -> StreamingQuery:
    """Per channel, at every marker word write the distinct words since the previous marker and how often each came.

    Each channel's open segment is a map in keyed state; files have to land in
    seq order, as for :func:`start_flush_totals`.
    """
    return _start_flush(
        spark, source, paths, FlushWordsProcessor(), WORDS_SCHEMA, ["seq", "word", "marker"], max_files_per_trigger,
        available_now, marker,
    )


def _flushed_words(spark: SparkSession, data_dir: str, paths: StreamPaths | None) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "word_flush")
    run_to_end(start_flush_words, spark, spark, _source(data_dir, "word_feed"), paths)
    return spark.read.schema(WORDS_SCHEMA).parquet(paths.output)


def word_flush_counts_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the typed-word feed and return the word counts of every marker."""
    flushed = _flushed_words(spark, data_dir, paths)
    return flushed.select("channel", "marker_seq", F.map_from_arrays("words", "counts").alias("counts"))


def word_flush_distinct_stream(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the typed-word feed and return the distinct words (first-seen order) of every marker."""
    return _flushed_words(spark, data_dir, paths).select("channel", "marker_seq", "words")


def word_flush_total_resumable(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the typed-word feed and return the word total of every marker."""
    paths = paths or StreamPaths.fresh(spark, "word_flush")
    run_to_end(start_flush_totals, spark, spark, _source(data_dir, "word_feed"), paths)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(paths.output)


def start_word_routes(
    spark: SparkSession, folder: str, paths: StreamPaths, *, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Send each line of a landing folder of text files to the text output of its route."""
    routed = words.routed_words(stream_text(spark, folder, max_files_per_trigger=max_files_per_trigger))
    writer = routed.select("route", "line").writeStream.format("text").partitionBy("route").option("path", paths.output)
    return _start(writer, paths.checkpoint, available_now)


def route_words(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """Route all lines of a folder of text files and read every route's output back: route, line."""
    run_to_end(start_word_routes, spark, spark, folder, paths)
    return read_text_routes(spark, paths.output, ["Awords", "Others"])
