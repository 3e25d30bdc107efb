"""Text sources and lenient delimited parsing."""

from pyspark.sql import types as T

from tidepool.sources.text import parse_delimited, scan_text, stream_json, stream_text


def test_scan_text_one_row_per_line(spark, scratch):
    path = scratch + "/lines"
    with open(path + ".txt", "w", encoding="utf-8") as fh:
        fh.write("a\n\nb c\t\nd")
    assert [r["line"] for r in scan_text(spark, path + ".txt").collect()] == ["a", "", "b c\t", "d"]


def test_parse_delimited_keeps_rejects(spark):
    schema = T.StructType([T.StructField("user", T.IntegerType()), T.StructField("item", T.IntegerType()),
                           T.StructField("rating", T.DoubleType())])
    lines = spark.createDataFrame([("1 2 3.5",), ("1  2 3",), ("1 2",), ("1 2 x",), ("9999999999 1 1",), ("1 2 3 4",)], "line string")
    got = [(r["line"], r["valid"]) for r in parse_delimited(lines, schema, sep=" ").collect()]
    assert got == [("1 2 3.5", True), ("1  2 3", False), ("1 2", False), ("1 2 x", False), ("9999999999 1 1", False), ("1 2 3 4", False)]
    loose = parse_delimited(lines, schema, sep=" ", exact_fields=False)
    assert [r["valid"] for r in loose.collect()][-1] is True


def test_stream_sources_read_landing_folders(spark, scratch):
    text_dir, json_dir = scratch + "/text", scratch + "/json"
    spark.createDataFrame([("x",), ("y",)], "value string").write.text(text_dir)
    # Made-up posts for the test.
    spark.createDataFrame([('{"id": 1}',), ('{"id": ',)], "value string").write.text(json_dir)
    q1 = stream_text(spark, text_dir).writeStream.format("memory").queryName("lines_seen").trigger(availableNow=True).start()
    q1.awaitTermination()
    assert sorted(r["line"] for r in spark.table("lines_seen").collect()) == ["x", "y"]
    schema = T.StructType([T.StructField("id", T.LongType())])
    q2 = stream_json(spark, json_dir, schema).writeStream.format("memory").queryName("posts_seen").trigger(availableNow=True).start()
    q2.awaitTermination()
    rows = spark.table("posts_seen").collect()
    assert sorted((r["id"] or 0, r["_corrupt_record"] is not None) for r in rows) == [(0, True), (1, False)]
