"""Posts and deletion notices as a stream of JSON lines. All posts are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from compare import assert_same, data_dir, duck, duck_rows, spark_rows

from tidepool.plans import posts
from tidepool.streaming import jobs

BODIES = [
    '{"id": 1, "text": "one", "lang": "en", "user": {"id": 5}, "created_at": "Thu Mar 19 11:24:25 +0000 2026"}',
    '{"id": 2, "text": "gone later"}',
    '{"delete": {"status": {"id": 2}}}',
    '{"delete": {"status": {"id": 3}}, "id": 4}',
    '{"id": 3, "text": "gone before it came"}',
    '{"id": 1, "text": "newer", "lang": 7, "user": {"id": "x"}, "created_at": "Thu Mar 19 13:24:25 +0200 2026"}',
    '{"id": 5, "text": 12, "lang": null, "created_at": "2026-03-19"}',
    '{"id": "6"}',
    '{"id": 7',
    '{"id": 7}]',
    '{"delete": {"status": {"id": "5"}}, "id": 8, "text": " \\u00e9 "}',
]
NOON = dt.datetime(2026, 3, 19, 11, 24, 25)
LIVE = {(1, 6, None, NOON, None, "newer"), (5, 7, None, None, None, None), (8, 11, None, None, None, " é ")}


@pytest.mark.parametrize("seed", range(3))
def test_any_order_and_restarts_give_the_same_table(spark, tmp_path, seed):
    lines = [json.dumps({"seq": i + 1, "body": body}) for i, body in enumerate(BODIES)]
    lines += [*lines[:4], "not json", "not json"]
    random.Random(seed).shuffle(lines)
    folder = tmp_path / "landing"
    folder.mkdir()
    paths = jobs.StreamPaths(output=f"{tmp_path}/tables", checkpoint=f"{tmp_path}/checkpoint")
    for part in range(3):
        (folder / f"{part}.json").write_text("\n".join(lines[part::3]) + "\n")
        live = jobs.live_posts(spark, str(folder), paths)
    assert {tuple(r) for r in live.collect()} == LIVE
    assert live.count() == len(LIVE)
    rejects = spark.read.parquet(f"{paths.output}/rejects")
    assert sorted(map(tuple, rejects.collect())) == [(-1, "not json"), (9, '{"id": 7'), (10, '{"id": 7}]')]


def test_feed_equals_reference_sql(spark, scratch):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/post_feed.parquet")
    feed.select("seq", "body").write.json(f"{scratch}/lines")
    want = duck_rows(duck(data_dir("sf0.001")), posts.LIVE_POSTS_SQL)
    assert_same(spark_rows(jobs.live_posts(spark, f"{scratch}/lines")), want)
