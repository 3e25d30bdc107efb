"""Jobs on feeds that are folders of part files, in stored order, and on input that once stopped them."""

import pytest
from compare import assert_same, spark_rows
from pyspark.sql import functions as F

from tidepool.operators.records import normalize_text
from tidepool.plans import posts, signups, words
from tidepool.session import work_dir
from tidepool.sources.feeds import read_feed
from tidepool.streaming import jobs


def test_lower_case_is_character_by_character(spark):
    rows = spark.createDataFrame([(" ΟΔΟΣ ",), ("İX",), ("ÄB",)], "line string").select(normalize_text("line").alias("w"))
    assert [r["w"] for r in rows.collect()] == ["οδοσ", "ix", "äb"]


@pytest.mark.parametrize(
    "body,valid",
    [
        ('{"id": 1}', True), (' {"id": 1, "user": {"location": "x"}} ', True), ("{}", True), ('{"id": 1} trailing', False),
        ('{"id": 1}{"id": 2}', False), ('{"id": 1},{"id": 2}', False), ("{'id': 3}", False), ("5", False), ("[]", False), ("", False), ("null", False),
    ],
)
def test_a_post_is_exactly_one_json_object(spark, body, valid):
    row = posts.parse_posts(spark.createDataFrame([(body,)], "body string")).first()
    assert row["valid"] == valid


def test_time_beyond_all_timestamps_is_rejected(spark):
    raw = spark.createDataFrame([(1, "B, US, 1772409600000000")], "seq long, line string").withColumn("arrived_at", F.now())
    parsed = signups.parse_signup_lines(raw).persist()
    assert parsed.select("reason", "event_time").first() == ("time_range", None)
    parsed.unpersist()


@pytest.fixture(scope="module")
def folder(spark, request):
    """Feeds as folders of several part files, rows not in seq order."""
    import os

    source, target = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), work_dir(spark, "folder_feeds")
    for name in ("word_feed", "signup_log"):
        rows = read_feed(spark, source, name)
        for part in range(3):
            rows.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == part).write.mode("append").parquet(f"{target}/{name}.parquet")
    return target


def test_word_counts_keep_late_rows(spark, folder):
    paths = jobs.StreamPaths.fresh(spark, "late_words")
    with jobs.state_partitions(spark):
        query = jobs.start_word_counts(spark, f"{folder}/word_feed.parquet", paths, max_files_per_trigger=1)
        query.awaitTermination()
    got = jobs.KeyedTable(spark, paths.output, keys=["word"], order="batch", keep="latest").read().select("word", "n")
    want = words.word_clean(spark, folder).groupBy("word").agg(F.count("*").alias("n"))
    assert_same(spark_rows(got), spark_rows(want))


def test_table_ingest_reads_folders(spark, folder):
    assert_same(spark_rows(jobs.signup_stream_to_table(spark, folder)), spark_rows(signups.signup_parse(spark, folder)))


def test_merge_of_a_feed_without_valid_lines(spark):
    """Nothing to insert leaves an empty table and one reject, also when the job runs again."""
    source = work_dir(spark, "invalid_feed")
    raw = spark.createDataFrame([(1, "no fields")], "seq long, line string").withColumn("arrived_at", F.now())
    raw.select("seq", "arrived_at", "line").write.parquet(f"{source}/signup_log.parquet")
    table = work_dir(spark, "invalid_table")
    for _ in range(2):
        assert signups.signup_merge_into_table(spark, source, table).count() == 0
    assert spark.read.parquet(f"{table}_rejects").count() == 1


def test_streams_read_a_feed_that_is_one_file(spark, data_root):
    source = f"{data_root}/sf0.001"
    want = words.word_clean(spark, source).groupBy("word").agg(F.count("*").alias("n"))
    assert_same(spark_rows(jobs.word_counts_stream(spark, source)), spark_rows(want))
