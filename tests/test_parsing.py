"""Validation rules of every feed parser, including dirty lines."""

from compare import assert_same, duck, duck_rows
from feeds import line_rows, write_feed

from tidepool.functions import is_java_number, trim_ctl
from tidepool.plans import courses, measures, numbers, plays, posts, signups, specialties
from tidepool.sources.feeds import SCHEMAS


def test_trim_removes_tabs_and_controls(spark):
    df = spark.createDataFrame([(" \tab c\t\n",), (" x ",)], "s string")
    assert [r[0] for r in df.select(trim_ctl("s")).collect()] == ["ab c", " x "]


def test_java_number_grammar(spark):
    # Values and expectations follow Double.parseDouble on the trimmed text.
    cases = {
        "12.50": True, "1e3": True, "0x1p3": True, "1d": True, "NaN": True, " 42 ": True, "-Infinity": True,
        "5.": True, ".5": True, "infinity": False, "nan": False, "cat": False, "": False, "1e": False, "0x1": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["n"] for r in df.select("s", is_java_number("s").alias("n")).collect()}
    assert got == cases


def test_signup_validation_reasons(spark, scratch):
    # Lines made up for the test, several deliberately malformed.
    lines = [
        "Spark, US, 1772409640",            # valid
        " Spark ,\tus\t, 1772409641\t",     # valid, trimmed, case kept
        "Spark, US, 1772409642, promo",     # extra field ignored
        "Spark; US; 1772409643",            # fields
        "",                                 # fields
        ", US, 1772409644",                 # empty_key
        "Spark, US, 17x2409645",            # bad_time
        "Spark, US, ",                      # bad_time
        "Spark, US, 1772409646000",         # time_range (milliseconds)
        "Spark, US, 99999999999999999999",  # time_range (overflow)
        "Spark, US, +1772409647",           # valid with sign
    ]
    rows = line_rows(lines)
    rows.append(rows[0])  # an exact replay counts once
    folder = write_feed(spark, scratch, "signup_log", rows)
    valid = {r["seq"]: (r["course"], r["country"]) for r in signups.signup_parse(spark, folder).collect()}
    assert valid == {1: ("Spark", "US"), 2: ("Spark", "us"), 3: ("Spark", "US"), 11: ("Spark", "US")}
    reasons = {r["seq"]: r["reason"] for r in signups.signup_rejects(spark, folder).collect()}
    assert reasons == {4: "fields", 5: "fields", 6: "empty_key", 7: "bad_time", 8: "bad_time", 9: "time_range", 10: "time_range"}


def test_a_signup_line_is_split_once(spark):
    # Lines made up for the test; null and empty ones are rejected like other malformed lines.
    lines = [(1, None, "A, US, 1772409600"), (2, None, None), (3, None, ""), (4, None, "A, US, 1,,")]
    parsed = signups.parse_signup_lines(spark.createDataFrame(lines, SCHEMAS["signup_log"]))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1
    got = {r["seq"]: (r["course"], r["country"], r["reason"], r["event_time"] is None) for r in parsed.collect()}
    assert got == {
        1: ("A", "US", None, False), 2: (None, None, "bad_time", True), 3: ("", None, "fields", True), 4: ("A", "US", "time_range", True)
    }


def test_course_length_rules(spark, scratch):
    # Lines made up for the test, several deliberately malformed.
    lines = ["A, 2, X", "B, 7.5, Y\t", "C, 1d, X", "D, NaN, X", "E, -1, X", "F, , X", "G, 3", "H, 1e2, X", "I, -0, X"]
    folder = write_feed(spark, scratch, "course_log", line_rows(lines))
    got = {r["course"]: r["length_hours"] for r in courses.course_records(spark, folder).collect()}
    assert got == {"A": 2.0, "B": 7.5, "I": 0.0}


def test_specialty_tokens_keep_inner_empties(spark, scratch):
    lines = ["Ann, a\t\tb ", "Bo, x|y|z", "Cy", "Di, \t", "Ed, p\tq, extra", "Flo,", "Gus,,", "Hal,,x"]
    folder = write_feed(spark, scratch, "specialty_log", line_rows(lines))
    got = sorted((r["seq"], r["pos"], r["token"]) for r in specialties.specialty_tokens(spark, folder).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, "x|y|z"), (4, 0, ""), (5, 0, "p"), (5, 1, "q"), (8, 0, "")]
    assert_same(got, duck_rows(duck(folder), specialties.SPECIALTY_TOKENS_SQL))
    profiles = {r["person"]: list(r["specialties"]) for r in specialties.specialty_profile_upsert(spark, folder).collect()}
    assert profiles == {"Ann": ["a", "b"], "Bo": ["x|y|z"], "Di": [], "Ed": ["p", "q"], "Flo": [], "Gus": [], "Hal": []}


def test_measure_rules(spark, scratch):
    # Lines made up for the test, several deliberately malformed.
    rows = [
        (1, line_rows(["x"])[0][1], "laps", "ann 5"),
        (2, line_rows(["x"])[0][1], "laps", "ann 7"),
        (3, line_rows(["x"])[0][1], "laps", "ann 3"),
        (4, line_rows(["x"])[0][1], "laps", "ann 1 extra"),
        (5, line_rows(["x"])[0][1], "laps", "ann  2"),
        (6, line_rows(["x"])[0][1], "laps", "ann 2,5"),
        (7, line_rows(["x"])[0][1], "laps", " ann 2"),
        (8, line_rows(["x"])[0][1], "hours", "bob NaN"),
        (9, line_rows(["x"])[0][1], "hours", "bob -0"),
    ]
    folder = write_feed(spark, scratch, "measure_feed", rows)
    valid = {r["seq"]: r["value"] for r in measures.measure_parse(spark, folder).collect()}
    assert valid == {1: 5.0, 2: 7.0, 3: 3.0, 4: 1.0, 9: -0.0}
    best = sorted((r["seq"], r["best"]) for r in measures.lap_best_time(spark, folder).collect())
    assert best == [(1, 5.0), (2, 5.0), (3, 3.0)]


def test_number_lines_sum_and_product(spark, scratch):
    lines = ["2 3 4", "2 3 4 ", "2  3", "1 x", "NaN", "1e300 1e300", "-5", ""]
    folder = write_feed(spark, scratch, "number_feed", line_rows(lines))
    got = {(r["seq"], r["op"]): r["value"] for r in numbers.number_sum_product_union(spark, folder).collect()}
    assert got[(1, "Sum")] == 9.0 and got[(1, "Product")] == 24.0
    assert got[(2, "Product")] == 24.0
    assert got[(6, "Product")] == float("inf")
    assert {k[0] for k in got} == {1, 2, 6, 7}


def test_iteration_seeds(spark, scratch):
    lines = ["32", "17", "30", "27", "-5", " 8 ", "1 2", "x"]
    folder = write_feed(spark, scratch, "number_feed", line_rows(lines))
    got = sorted((r["seed"], r["value"], r["steps"]) for r in numbers.iterate_to_multiple_of_four(spark, folder).collect())
    assert got == [(-5, -8, 3), (8, 8, 0), (17, 16, 1), (27, 24, 3), (30, 28, 2), (32, 32, 0)]


def test_posts_default_location_and_reject_invalid_json(spark, scratch):
    # Made-up posts for the test.
    bodies = [
        '{"id": 1, "user": {"id": 5, "location": "Oslo"}}',
        '{"id": 2, "user": {"id": 6, "location": null}}',
        '{"id": 3, "user": {"id": 7}}',
        '{"id": 4}',
        '{"delete": {"status": {"id": 9}}}',
        '{"id": 5, "user": {"id": 8, "location": " oslo "}}',
        '{"id": 6, "user": {"id": 9, "loc',
        '{"id": 7.5, "user": {"id": "x", "location": ""}}',
        '{"id": 1}]x',
        '{"id": 1, "x": NaN}',
        '{"id": 1}, {"id": 2}',
        '[{"id": 1}]',
    ]
    folder = write_feed(spark, scratch, "post_feed", line_rows(bodies))
    got = {r["seq"]: (r["post_id"], r["user_id"], r["location"]) for r in posts.post_json_parse(spark, folder).collect()}
    assert got == {
        1: (1, 5, "Oslo"), 2: (2, 6, "unknown"), 3: (3, 7, "unknown"), 4: (4, None, "unknown"),
        5: (None, None, "unknown"), 6: (5, 8, " oslo "), 8: (None, None, ""),
    }
    assert sorted(r["seq"] for r in posts.post_rejects(spark, folder).collect()) == [7, 9, 10, 11, 12]


def test_play_lines_strict_and_lenient(spark, scratch):
    # Lines made up for the test, several deliberately malformed.
    rows = [(1, "1 2 3"), (2, "1  2 3"), (3, "1 2 many"), (4, "1 2"), (5, "3000000000 2 1"), (6, "4 5 2.5")]
    folder = write_feed(spark, scratch, "play_log", rows)
    got = sorted((r["line_id"], r["rating"]) for r in plays.play_parse(spark, folder).collect())
    assert got == [(1, 3.0), (6, 2.5)]
    assert sorted(r["line_id"] for r in plays.play_rejects(spark, folder).collect()) == [2, 3, 4, 5]
    strict = plays.play_parse(spark, folder, strict=True)
    try:
        strict.collect()
    except Exception as err:
        assert "invalid play line" in str(err)
    else:
        raise AssertionError("strict parsing accepted an invalid line")


def test_valid_rows_and_rejects_partition_the_deliveries(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pairs = [
        ("signup_log", signups.signup_parse, signups.signup_rejects, "seq"),
        ("course_log", courses.course_records, courses.course_rejects, "seq"),
        ("measure_feed", measures.measure_parse, measures.measure_rejects, "seq"),
        ("post_feed", posts.post_json_parse, posts.post_rejects, "seq"),
        ("play_log", plays.play_parse, plays.play_rejects, "line_id"),
    ]
    for feed, good, bad, key in pairs:
        ids = [r[0] for r in spark.read.parquet(f"{folder}/{feed}.parquet").select(key).distinct().collect()]
        kept = [r[0] for r in good(spark, folder).select(key).collect()]
        dropped = [r[0] for r in bad(spark, folder).select(key).collect()]
        assert sorted(kept + dropped) == sorted(ids), feed
