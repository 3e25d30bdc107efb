"""Overlaps of groups against sets, also with a member of every group."""

import random

import pytest

from tidepool.operators.similar import most_similar


@pytest.mark.parametrize(("many_groups", "block_groups"), [(256, 2048), (4, 2048), (4, 7), (0, 10)])
def test_most_similar_equals_plain_sets(spark, many_groups, block_groups):
    rng = random.Random(5)
    rows = [(u, rng.randint(-3, 25)) for u in range(80) for _ in range(rng.randint(1, 7))]
    rows += [(500, g) for g in range(-3, 40)] + [(600, 99), (None, 3), (7, None)]
    rows += rows[:20]
    sets = {}
    for user, item in rows:
        if user is not None and item is not None:
            sets.setdefault(item, set()).add(user)
    want = []
    for a, users in sets.items():
        found = [(-len(users & o) / len(users | o), -len(users & o), b) for b, o in sets.items() if a != b and users & o]
        want += [(a, i + 1, b, -n, -s) for i, (s, n, b) in enumerate(sorted(found)[:5])]
    plays = spark.createDataFrame(rows, "user int, item int")
    got = most_similar(plays, member="user", group="item", k=5, many_groups=many_groups, block_groups=block_groups)
    assert sorted(map(tuple, got.collect())) == sorted(want)
