"""Marker-flushed state, time windows and windowed joins on small rows."""

from feeds import at, line_rows, write_feed
from pyspark.sql import functions as F

from tidepool.operators.joins import window_cogroup_sums, window_join
from tidepool.operators.state import flush_counts, flush_distinct, flush_total
from tidepool.operators.windows import session_counts, window_counts
from tidepool.plans import measures, signups, words


def _words(spark, items):
    rows = [(i + 1, 7, w.strip().lower()) for i, w in enumerate(items)]
    return spark.createDataFrame(rows, "seq long, channel long, word string")


def test_flush_protocol(spark):
    df = _words(spark, ["b", "a", "B", "PRINT", "print", "c"])
    marker = F.col("word") == "print"
    totals = sorted((r["marker_seq"], r["words"]) for r in flush_total(df, keys=["channel"], order="seq", is_marker=marker, rows_per_bucket=2).collect())
    assert totals == [(4, 3), (5, 0)]
    counts = {r["marker_seq"]: dict(r["counts"]) for r in flush_counts(df, keys=["channel"], order="seq", is_marker=marker, item="word").collect()}
    assert counts == {4: {"a": 1, "b": 2}, 5: {}}
    distinct = {r["marker_seq"]: list(r["items"]) for r in flush_distinct(df, keys=["channel"], order="seq", is_marker=marker, item="word").collect()}
    assert distinct == {4: ["b", "a"], 5: []}


def test_flush_marker_first_and_no_marker(spark):
    df = _words(spark, ["print", "x", "print", "print"]).unionByName(
        spark.createDataFrame([(10, 8, "y"), (11, 8, "z")], "seq long, channel long, word string")
    )
    out = sorted(tuple(r) for r in flush_total(df, keys=["channel"], order="seq", is_marker=F.col("word") == "print").collect())
    assert out == [(7, 1, 0), (7, 3, 1), (7, 4, 0)]


def test_word_flush_jobs_count_replays_once(spark, scratch):
    rows = [(1, at(0), 1, "Cat "), (2, at(1), 1, "cat"), (3, at(2), 1, "\tPrint "), (2, at(1), 1, "cat"), (4, at(3), 2, "print")]
    folder = write_feed(spark, scratch, "word_feed", rows)
    assert sorted(tuple(r) for r in words.word_flush_total(spark, folder).collect()) == [(1, 3, 2), (2, 4, 0)]
    routed = {r["seq"]: r["route"] for r in words.word_route_split(spark, folder, output_dir=scratch + "/routes").collect()}
    assert routed == {1: "Others", 2: "Others", 3: "Others", 4: "Others"}


def test_routes_are_case_sensitive_and_written(spark, scratch):
    rows = [(1, at(0), 1, "ant"), (2, at(1), 1, "Ant"), (3, at(2), 1, " ant"), (4, at(3), 1, "")]
    folder = write_feed(spark, scratch, "word_feed", rows)
    out = scratch + "/routes"
    routed = {r["seq"]: r["route"] for r in words.word_route_split(spark, folder, output_dir=out).collect()}
    assert routed == {1: "Awords", 2: "Others", 3: "Others", 4: "Others"}
    assert [r[0] for r in spark.read.text(out + "/route=Awords").collect()] == ["ant"]
    assert sorted(r[0] for r in spark.read.text(out + "/route=Others").collect()) == ["", " ant", "Ant"]


def test_window_boundaries_and_sessions(spark):
    df = spark.createDataFrame([(at(s),) for s in [0, 9.999, 10, 25, 35, 45.5]], "t timestamp")
    tumbling = sorted((r["window_start"], r["count"]) for r in window_counts(df, "t", 10).collect())
    assert [c for _, c in tumbling] == [2, 1, 1, 1, 1]
    sliding = window_counts(df, "t", 30, slide=10).agg(F.sum("count")).scalar()
    assert spark.range(1).select(sliding).first()[0] == 18
    sessions = sorted((r["session_start"], r["count"]) for r in session_counts(df, "t", 10).collect())
    # 0, 9.999, 10 join; 25 and 35 are exactly 10 s apart and join; 45.5 is 10.5 s after 35.
    assert [c for _, c in sessions] == [3, 2, 1]


def test_window_join_pairs_and_cogroup_sums(spark):
    left = spark.createDataFrame([("2 3 4", at(1), 9.0), ("2 3 4", at(2), 9.0), ("5", at(40), 5.0)], "line string, t timestamp, sum double")
    right = spark.createDataFrame([("2 3 4", at(1), 24.0), ("2 3 4", at(2), 24.0)], "line string, t timestamp, product double")
    assert window_join(left, right, keys=["line"], time_col="t", size=30).count() == 4
    hours = spark.createDataFrame([("a", at(1), 2.0), ("a", at(2), 3.0), ("b", at(3), 4.0)], "name string, t timestamp, value double")
    made = spark.createDataFrame([("a", at(4), 20.0), ("c", at(5), 6.0)], "name string, t timestamp, value double")
    sums = window_cogroup_sums(hours, made, keys=["name"], time_col="t", size=30, value="value", left_name="h", right_name="p")
    assert {r["name"]: (r["h"], r["p"]) for r in sums.collect()} == {"a": (5.0, 20.0), "b": (4.0, 0.0), "c": (0.0, 6.0)}


def test_productivity_ratio_rules(spark, scratch):
    rows = [(1, at(1), "hours", "a 2"), (2, at(2), "hours", "a 3"), (3, at(3), "hours", "b 4"),
            (4, at(4), "produced", "a 20"), (5, at(5), "produced", "c 6")]
    folder = write_feed(spark, scratch, "measure_feed", rows)
    got = {r["name"]: r["ratio"] for r in measures.productivity_cogroup(spark, folder).collect()}
    assert got == {"a": 4.0, "b": 0.0, "c": None}


def test_event_time_counts_drop_late_rows(spark, scratch):
    lines = ["A, US, 1772409600", "A, US, 1772409625", "A, US, 1772409605", "A, UK, 1772409626"]
    folder = write_feed(spark, scratch, "signup_log", line_rows(lines))
    late = [r["seq"] for r in signups.signup_late_rows(spark, folder).collect()]
    assert late == [3]
    counts = sorted((r["country"], r["signups"]) for r in signups.signup_event_time_by_country(spark, folder).collect())
    assert counts == [("UK", 1), ("US", 1), ("US", 1)]
