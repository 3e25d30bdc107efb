"""Streaming jobs: restarts and replays neither lose nor repeat output."""

import os

from compare import assert_same, spark_rows
from feeds import at, line_rows
from pyspark.sql import functions as F

from tidepool.plans import numbers, signups, words
from tidepool.sources.feeds import SCHEMAS
from tidepool.sources.upsert import KeyedTable
from tidepool.streaming import jobs


def _land(spark, landing, name, part, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(landing, f"part={part:03d}"))


def _batch_folder(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _done(query):
    query.awaitTermination()
    assert query.exception() is None


def test_signup_ingest_survives_restart_and_replays(spark, scratch):
    rows = line_rows([f"C{i % 4}, {'US' if i % 2 else 'UK'}, {1772409600 + i}" for i in range(20)] + ["bad", ", US, 1"])
    landing, paths = scratch + "/landing", jobs.StreamPaths(scratch + "/table", scratch + "/ckpt")
    _land(spark, landing, "signup_log", 1, rows[:12] + rows[:3])
    _done(jobs.start_signups_to_table(spark, landing, paths, max_files_per_trigger=1))
    _land(spark, landing, "signup_log", 2, rows[8:])
    _land(spark, landing, "signup_log", 3, rows[5:9])
    _done(jobs.start_signups_to_table(spark, landing, paths, max_files_per_trigger=1))
    table = KeyedTable(spark, paths.output, keys=["seq"], order="seq", keep="first", range_key="seq").read()
    batch = signups.valid_signups(spark, _batch_folder(spark, scratch + "/batch", "signup_log", rows))
    assert_same(spark_rows(table), spark_rows(batch))
    assert spark.read.parquet(paths.output).count() == 20


def test_flushes_resume_mid_segment(spark, scratch):
    items = ["b", "a", "print", "d", "c", "d", "PRINT ", "f", "print", "print", "g", "h", "g", "i", "h", "print"]
    rows = [(i + 1, at(i), 1 + (i % 2 if i < 10 else 0), w) for i, w in enumerate(items)]
    landing = scratch + "/landing"
    # Loads overlap: replayed rows are skipped. The last segment runs through three loads.
    for part, load in enumerate([rows[:4], rows[2:7], rows[7:12], rows[12:14], rows[14:]]):
        _land(spark, landing, "word_feed", part, load)
        for start in (jobs.start_flush_totals, jobs.start_flush_words):
            paths = jobs.StreamPaths(f"{scratch}/{start.__name__}", f"{scratch}/{start.__name__}_state")
            _done(start(spark, landing, paths, max_files_per_trigger=1))
    batch = _batch_folder(spark, scratch + "/batch", "word_feed", rows)
    got = spark.read.parquet(f"{scratch}/start_flush_totals")
    assert_same(spark_rows(got), spark_rows(words.word_flush_total(spark, batch)))
    got = spark.read.parquet(f"{scratch}/start_flush_words")
    counts = got.select("channel", "marker_seq", F.map_from_arrays("words", "counts").alias("counts"))
    assert_same(spark_rows(counts), spark_rows(words.word_flush_counts(spark, batch)))
    distinct = got.select("channel", "marker_seq", "words")
    assert_same(spark_rows(distinct), spark_rows(words.word_flush_distinct(spark, batch)))


def test_live_join_pairs_lines_of_all_loads(spark, scratch):
    """Three deliveries of a line in one window give nine pairs, also when loads are far apart, late and repeated."""
    rows = [(1, at(1), "2 3"), (2, at(2), "2 3"), (3, at(29), "2 3"), (4, at(31), "2 3"), (5, at(3), "4"), (6, at(90), "x")]
    landing, paths = scratch + "/landing", jobs.StreamPaths(scratch + "/out", scratch + "/ckpt")
    for part, load in enumerate([[rows[3], rows[5], rows[0]], [rows[0], rows[2]], [rows[4], rows[1], rows[3]]]):
        _land(spark, landing, "number_feed", part, load)
        _done(jobs.start_number_join(spark, landing, paths, max_files_per_trigger=1))
    got = spark.read.parquet(paths.output)
    assert got.where("line = '2 3' AND second(window_start) = 0").count() == 9
    assert_same(spark_rows(got), spark_rows(numbers.number_window_join(spark, _batch_folder(spark, scratch + "/b", "number_feed", rows))))


def test_word_counts_stream_equals_batch(spark, scratch):
    rows = [(i + 1, at(i), 1, w) for i, w in enumerate(["Cat", "cat ", "dog", "12.50", "ab", "Print", "bird", "cat"])]
    landing, paths = scratch + "/landing", jobs.StreamPaths(scratch + "/table", scratch + "/ckpt")
    _land(spark, landing, "word_feed", 1, rows[:4])
    _done(jobs.start_word_counts(spark, landing, paths))
    _land(spark, landing, "word_feed", 2, rows[4:] + rows[:1])
    _done(jobs.start_word_counts(spark, landing, paths))
    got = KeyedTable(spark, paths.output, keys=["word"], order="batch").read().select("word", "n")
    folder = _batch_folder(spark, scratch + "/batch", "word_feed", rows)
    batch = words.word_clean(spark, folder).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    assert_same(spark_rows(got), spark_rows(batch))
