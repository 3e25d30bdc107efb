"""Association rules against counting every set of items."""

import itertools
import random
from fractions import Fraction

import pytest

from tidepool.operators.rules import association_rules


def plain_rules(baskets, support, confidence):
    count = lambda items: sum(items <= b for b in baskets)
    items = sorted(set().union(*baskets))
    found = []
    for size in range(2, 6):
        for chosen in itertools.combinations(items, size):
            together = count(set(chosen))
            if together == 0 or together < support * len(baskets):
                continue
            for last in chosen:
                rest = [c for c in chosen if c != last]
                share = Fraction(together, count(set(rest)))
                if share >= confidence:
                    found.append((rest, last, together, float(share), float(share / Fraction(count({last}), len(baskets)))))
    return sorted(found)


def test_rules_of_any_size_with_inclusive_limits(spark):
    """700 baskets make 0.01 times their number more than 7 in floating point."""
    rng = random.Random(1)
    baskets = [set(rng.sample("abcdefgh", rng.randint(0, 5))) for _ in range(600)]
    baskets += [{"x", "y"}] * 7 + [{"É", "z", "y", "a", "b"}] * 7 + [set()] * 66 + [{"p", "q"}] * 6 + [{"r", "s"}] * 3 * 2 + [{"r"}] * 8
    limits = Fraction("0.01"), Fraction("0.3")
    df = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>").repartition(4)
    got = sorted(tuple(r) for r in association_rules(df, *limits).collect())
    want = plain_rules(baskets, *limits)
    assert len(baskets) == 700 and max(len(r[0]) for r in want) >= 3
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for a, b in zip(got, want):
        assert a[3:] == pytest.approx(b[3:])


def test_no_baskets(spark):
    none = spark.createDataFrame([], "items array<string>")
    assert association_rules(none, Fraction(1, 100), Fraction(3, 10)).count() == 0
