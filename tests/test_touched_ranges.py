"""Merges read the ranges of keys that they bring, also when a few rows come late."""

import random

import pytest

from tidepool.sources.upsert import insert_once, touched_ranges


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "seq long")


@pytest.mark.parametrize(
    ("values", "ranges"),
    [
        ([], 0), ([None], 0), ([7], 1), (range(1000, 90_000, 100), 1),
        ([5, *range(1_000_000, 1_010_000, 10)], 2), ([-5, 3_000, *range(1_000_000, 1_010_000, 10), 10**12], 2),
    ],
)
def test_ranges_hold_every_key(spark, values, ranges):
    found = touched_ranges(keys(spark, values), "seq")
    assert len(found) == ranges
    assert all(any(a <= v <= b for a, b in found) for v in values if v is not None)


def test_scattered_keys_stay_few_ranges(spark):
    values = [random.Random(3).randint(0, 10**15) for _ in range(3)] + [10**9 * 2**i for i in range(20)] + list(range(2000))
    found = touched_ranges(keys(spark, values), "seq")
    assert len(found) <= 16
    assert all(any(a <= v <= b for a, b in found) for v in values)


def test_one_late_row_leaves_most_files_unread(spark, tmp_path):
    table = insert_once(spark, str(tmp_path / "table"))
    for start in range(0, 50_000, 5_000):
        table.merge(keys(spark, range(start, start + 5_000)), unique_keys=True)
    batch = keys(spark, [3, *range(49_000, 52_000)])
    (first, last) = touched_ranges(batch, "seq")
    assert first == (3, 3) and last == (49_000, 51_999)
    table.merge(batch, unique_keys=True)
    assert sorted(r["seq"] for r in table.read().collect()) == list(range(52_000))
