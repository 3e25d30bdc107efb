"""As-of joins against a brute-force search."""

import random

import pytest
from feeds import at

from tidepool.operators.joins import as_of_join


@pytest.mark.parametrize("rows_per_bucket", [5, 1_000_000])
def test_latest_record_at_or_before(spark, rows_per_bucket):
    """Equal times, keys without records and one key with most of the rows."""
    rng = random.Random(2)
    key = lambda: rng.choice(["hot"] * 6 + ["a", "b", "É"])
    asked = [(i, key(), at(rng.randint(0, 40)), "x") for i in range(300)] + [(900, "unknown", at(50), "x"), (901, None, at(5), "x")]
    records = [(i, key(), at(rng.randint(3, 40)), rng.choice([None, 1.5, 2.5])) for i in range(60)]
    left = spark.createDataFrame(asked, "n long, key string, time timestamp, note string")
    right = spark.createDataFrame(records, "n long, key string, time timestamp, size double")
    got = as_of_join(left, right, keys=["key"], time_col="time", order="n", rows_per_bucket=rows_per_bucket)
    assert got.columns == ["n", "key", "time", "note", "size", "n_matched"]
    want = {}
    for n, k, time, _ in asked:
        best = max(((t, m, size) for m, other, t, size in records if other == k and t <= time), key=lambda r: r[:2], default=None)
        want[n] = best and (best[2], best[1])
    rows = got.collect()
    assert len(rows) == len(asked)
    assert {r["n"]: None if r["n_matched"] is None else (r["size"], r["n_matched"]) for r in rows} == want


def _as_of(spark, asked, records):
    left = spark.createDataFrame(asked, "n int, key string, time timestamp, note string")
    right = spark.createDataFrame(records, "n long, key string, time timestamp, size double")
    return left, as_of_join(left, right, keys=["key"], time_col="time", order="n")


def test_left_columns_come_back_as_they_were(spark):
    """Their types and nulls stay, also where both sides number their rows with different types."""
    rows = [(1, "a", at(5), None), (2, None, at(5), "x"), (3, "a", None, "y")]
    left, got = _as_of(spark, rows, [(2**40, "a", at(4), 1.5), (7, None, at(1), 2.5)])
    assert [(f.name, f.dataType) for f in got.schema[:4]] == [(f.name, f.dataType) for f in left.schema]
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "a", at(5), None, 1.5, 2**40), (2, None, at(5), "x", 2.5, 7), (3, "a", None, "y", None, None)
    ]


def test_rows_are_dealt_with_one_copy_of_each_column(spark):
    _, got = _as_of(spark, [(1, "a", at(5), "x")], [(1, "a", at(4), 1.5)])
    node = got.select("n", "key", "note", "size")._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.children().apply(0)
    output = node.children().apply(0).output()
    dealt = ", ".join(f"{output.apply(i).name()}:{output.apply(i).dataType().simpleString()}" for i in range(output.size()))
    assert dealt.count("key:string") == dealt.count("note:string") == 1
    assert "time:timestamp" not in dealt.replace("__record:struct<time:timestamp", "")
