"""Streams keep every delivery, whatever order files land in, and equal the batch jobs."""

import pytest
from compare import assert_same, data_dir, spark_rows
from feeds import at, line_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tidepool.operators.ordering import with_buckets
from tidepool.operators.windows import session_counts
from tidepool.plans import courses, measures, numbers, posts, signups, specialties, words
from tidepool.session import work_dir
from tidepool.sources.feeds import SCHEMAS, read_feed
from tidepool.sources.sinks import text_to_csv
from tidepool.sources.text import scan_text
from tidepool.streaming import jobs

TWINS = [
    (jobs.signup_running_count_stream, signups.signup_running_count),
    (jobs.signup_watermarks_stream, signups.signup_watermarks),
    (jobs.us_course_histogram_stream, signups.us_course_histogram),
    (jobs.course_count_window_stream, signups.course_count_window),
    (jobs.course_running_avg_length_stream, courses.course_running_avg_length),
    (jobs.specialty_running_count_stream, specialties.specialty_running_count),
    (jobs.lap_best_time_stream, measures.lap_best_time),
    (jobs.productivity_cogroup_stream, measures.productivity_cogroup),
    (jobs.number_window_join_stream, numbers.number_window_join),
    (jobs.word_flush_total_resumable, words.word_flush_total),
    (jobs.word_flush_counts_stream, words.word_flush_counts),
    (jobs.post_location_stream, posts.post_location_counts),
]


@pytest.fixture(scope="module")
def folder(spark):
    """Feeds as folders of several part files, rows not in seq order."""
    target = work_dir(spark, "shuffled_feeds")
    for name in ("signup_log", "course_log", "specialty_log", "measure_feed", "number_feed", "word_feed", "post_feed"):
        read_feed(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("stream,batch", TWINS, ids=[s.__name__ for s, _ in TWINS])
def test_stream_of_part_files_equals_batch(spark, folder, stream, batch):
    assert_same(spark_rows(stream(spark, folder)), spark_rows(batch(spark, folder)))


@pytest.mark.parametrize("start", [jobs.start_landing, jobs.start_signup_sliding], ids=["deliveries", "counts"])
def test_late_files_and_restarts_lose_nothing(spark, folder, start):
    """One file per micro-batch, the latest deliveries first, with the query started anew half-way."""
    rows = read_feed(spark, folder, "signup_log")
    landing, paths = work_dir(spark, "late"), jobs.StreamPaths.fresh(spark, "late_out")
    extra = ["signup_log"] if start is jobs.start_landing else []
    for part in (3, 2, 1, 0):
        load = rows.where(F.floor(F.col("seq") / 700) == part) if part < 3 else rows.where("seq >= 2100")
        load.coalesce(1).write.parquet(f"{landing}/load={9 - part}")
        if part % 2 == 0:
            jobs.run_to_end(start, spark, spark, landing, *extra, paths, max_files_per_trigger=1)
    if extra:
        got, want = signups.signup_running_count(spark, paths.output), signups.signup_running_count(spark, folder)
    else:
        got = jobs.read_counts(spark, ["country", "window_start", "window_end"], paths)
        want = signups.signup_sliding_by_country(spark, folder)
    assert_same(spark_rows(got), spark_rows(want))


def test_flush_totals_stop_at_a_delivery_out_of_order(spark, scratch):
    landing, paths = f"{scratch}/landing", jobs.StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    for i, rows in enumerate([[(5, at(5), 1, "a")], [(5, at(5), 1, "a"), (6, at(6), 1, "b")], [(4, at(4), 1, "late")]]):
        spark.createDataFrame(rows, SCHEMAS["word_feed"]).write.parquet(f"{landing}/load={i}")
        if i < 2:
            jobs.run_to_end(jobs.start_flush_totals, spark, spark, landing, paths)
    with pytest.raises(StreamingQueryException, match="seq order"):
        jobs.run_to_end(jobs.start_flush_totals, spark, spark, landing, paths)


def test_event_time_windows_drop_what_comes_after_they_closed(spark, scratch):
    landing, paths = f"{scratch}/landing", jobs.StreamPaths(f"{scratch}/out", f"{scratch}/ckpt")
    for i, second in enumerate([5, 100, 7, 105, 300]):  # 7 belongs to a window that closed at 100
        rows = line_rows([f"C, US, {1772409600 + second}"], start_seq=i + 1)
        spark.createDataFrame(rows, SCHEMAS["signup_log"]).write.parquet(f"{landing}/load={i}")
        jobs.run_to_end(jobs.start_signup_event_time, spark, spark, landing, paths)
    got = spark.read.parquet(paths.output).select(F.unix_seconds("window_start") - 1772409600, "signups")
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1), (100, 2)]


def test_buckets_hold_equally_many_rows_beside_an_outlier(spark):
    rows = spark.range(20_000).select(F.col("id").alias("seq")).unionByName(spark.range(1).select(F.lit(10**15).alias("seq")))
    sizes = [r["count"] for r in with_buckets(rows, "seq", min_buckets=10).groupBy("__bucket").count().collect()]
    assert max(sizes) < 2500 and len(sizes) >= 10


def test_sessions_of_a_hot_key_cross_grid_cells(spark):
    times = [("hot", s / 2) for s in range(100)] + [("hot", 59.5), ("hot", 70.0), ("cold", 3.0)]
    df = spark.createDataFrame([(k, at(s)) for k, s in times], "k string, t timestamp")
    got = sorted((r["k"], r["session_end"], r["count"]) for r in session_counts(df, "t", 10, keys=["k"]).collect())
    assert got == [("cold", at(13), 1), ("hot", at(69.5), 101), ("hot", at(80), 1)]


def test_rejects_are_kept_once(spark, folder):
    table = work_dir(spark, "rejects")
    first, again = (signups.signup_rejects(spark, folder, table).count() for _ in range(2))
    assert first == again == spark.read.parquet(table).count() > 0


@pytest.mark.parametrize(
    "job", [signups.signup_watermarks, measures.measure_co_map, measures.productivity_cogroup], ids=lambda j: j.__name__
)
def test_a_feed_is_scanned_once(spark, job):
    df = job(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") - plan.count("ReusedExchange") <= 1


def test_text_routes_keep_lines_exact(spark, scratch):
    lines = ["ant", " ant", "", "  ", "\t", "a\rb", "B\r", "a,\"x\"\\"]
    with open(f"{scratch}/typed.txt", "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{line}\r\n" for line in lines))
    assert sorted(r["line"] for r in scan_text(spark, f"{scratch}/typed.txt").collect()) == sorted(lines)
    copied = text_to_csv(spark, f"{scratch}/*.txt", f"{scratch}/csv")
    assert sorted(r["line"] for r in copied.collect()) == sorted(lines)
    got = jobs.route_words(spark, f"{scratch}/*.txt", jobs.StreamPaths.fresh(spark, "routes"))
    assert sorted((r["route"], r["line"]) for r in got.collect()) == sorted(
        ("Awords" if line.startswith("a") else "Others", line) for line in lines
    )
