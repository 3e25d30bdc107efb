"""The distributed prefix scan equals a plain ordered window, whatever the bucket size or partitioning."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.aggregates import running_count, running_mean, running_min
from tidepool.operators.ordering import running
from tidepool.operators.windows import count_window_histogram, count_windows, mark_late, watermarks


def _frame(spark, rows, partitions):
    return spark.createDataFrame(rows, "seq long, k string, v double").repartition(partitions)


def _plain(df, inclusive=True):
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, end)
    return df.select(
        "seq", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("c"),
        F.min("v").over(w).alias("lo"), F.max("v").over(w).alias("hi"),
    )


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.integers(1, 9), parts=st.integers(1, 5), inclusive=st.booleans())
def test_prefix_scan_matches_window(spark, rows, bucket, parts, inclusive):
    seqs = random.Random(len(rows)).sample(range(1, 10_000), len(rows))
    data = [(s, k, None if v is None else float(v)) for s, (k, v) in zip(seqs, rows)]
    df = _frame(spark, data, parts)
    got = running(
        df, keys=["k"], order=["seq"], inclusive=inclusive, rows_per_bucket=bucket,
        aggregates={"s": ("sum", "v"), "c": ("count", "v"), "lo": ("min", "v"), "hi": ("max", "v")},
    ).select("seq", "s", "c", "lo", "hi")
    assert sorted(got.collect()) == sorted(_plain(df, inclusive).collect())


def test_hot_key_spreads_over_buckets(spark):
    data = [(i, "hot" if i % 3 else "cold", float(i % 7)) for i in range(1, 400)]
    df = _frame(spark, data, 3)
    got = running_count(df, keys=["k"], order=["seq"], rows_per_bucket=10)
    last = {r["k"]: r["m"] for r in got.groupBy("k").agg(F.max("running_count").alias("m")).collect()}
    assert last == {"hot": 266, "cold": 133}
    mins = running_min(df, keys=["k"], order=["seq"], value="v", rows_per_bucket=7)
    assert sorted(mins.select("seq", "running_min").collect()) == sorted(_plain(df).select("seq", F.col("lo").alias("running_min")).collect())
    means = running_mean(df, keys=["k"], order=["seq"], value="v", rows_per_bucket=13)
    plain = _plain(df).select("seq", (F.col("s") / F.col("c")).alias("running_mean"))
    assert sorted(means.select("seq", "running_mean").collect()) == sorted(plain.collect())


def test_count_windows_emit_only_complete_runs(spark):
    data = [(i, "a", 0.0) for i in range(1, 5)] + [(i, "b", 0.0) for i in range(10, 15)] + [(i, "c", 0.0) for i in range(20, 26)]
    df = _frame(spark, data, 2)
    got = sorted(tuple(r) for r in count_windows(df, keys=["k"], order="seq", size=5, rows_per_bucket=3).collect())
    assert got == [("b", 1, 10, 14, 5), ("c", 1, 20, 24, 5)]


def test_histogram_counts_only_matching_rows_and_keeps_empty_blocks(spark):
    # Rows of a sample shape: course and country, numbered in seq order.
    rows = [
        (1, "Rec", "US"), (2, "Rec", "US"), (3, "React", "UK"), (4, "Rec", "US"), (5, "Java", "us"),
        (6, "React", "India"), (7, "Java", "UK"), (8, "Java", "UK"), (9, "Java", "UK"), (10, "Java", "UK"),
        (11, "React", "US"),
    ]
    df = spark.createDataFrame(rows, "seq long, course string, country string")
    got = count_window_histogram(df, order="seq", size=5, item="course", condition=F.col("country") == "US", rows_per_bucket=2)
    out = {r["window_no"]: dict(r["counts"]) for r in got.collect()}
    assert out == {1: {"Rec": 3}, 2: {}}


def test_watermark_and_late_rows(spark):
    ts = F.timestamp_seconds
    rows = [(1, 100), (2, 95), (3, 121), (4, 109), (5, 119), (6, 130)]
    df = spark.createDataFrame(rows, "seq long, t long").select("seq", ts("t").alias("event_time"))
    wm = {r["seq"]: r["watermark"] for r in watermarks(df, order="seq", event_time="event_time", rows_per_bucket=2).collect()}
    assert [wm[i].timestamp() for i in range(1, 7)] == [100, 100, 121, 121, 121, 130]
    late = mark_late(df, order="seq", event_time="event_time", size=10, rows_per_bucket=2)
    flags = {r["seq"]: r["late"] for r in late.collect()}
    # Row 2 (window [90,100)) comes after 100 was seen; rows 4 and 5 come after 121: all late.
    assert flags == {1: False, 2: True, 3: False, 4: True, 5: True, 6: False}


def test_jobs_do_not_depend_on_bucket_size(spark):
    from compare import data_dir

    from tidepool.plans import signups, words

    folder = data_dir("sf0.001")
    for job in (signups.signup_running_count, signups.signup_late_rows, signups.us_course_histogram, words.word_flush_total):
        small = job(spark, folder, rows_per_bucket=37)
        default = job(spark, folder)
        assert sorted(small.collect()) == sorted(default.collect()), job.__name__
