"""Randomised checks of order-dependent operators against plain Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.records import row_product, row_sum
from tidepool.operators.state import flush_counts, flush_distinct, flush_total
from tidepool.operators.windows import count_windows

words = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "c", "print", ""])), min_size=0, max_size=40)


def _brute_flush(rows):
    out_total, out_counts, out_distinct = {}, {}, {}
    open_words: dict[int, list[str]] = {}
    for seq, (channel, word) in enumerate(rows, start=1):
        seg = open_words.setdefault(channel, [])
        if word == "print":
            out_total[(channel, seq)] = len(seg)
            out_counts[(channel, seq)] = dict(Counter(seg))
            out_distinct[(channel, seq)] = list(dict.fromkeys(seg))
            open_words[channel] = []
        else:
            seg.append(word)
    return out_total, out_counts, out_distinct


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=words, bucket=st.integers(1, 7))
def test_flush_matches_python(spark, rows, bucket):
    df = spark.createDataFrame(
        [(i + 1, c, w) for i, (c, w) in enumerate(rows)], "seq long, channel long, word string"
    ).repartition(3)
    marker = F.col("word") == "print"
    total, counts, distinct = _brute_flush(rows)
    got_total = {(r[0], r[1]): r[2] for r in flush_total(df, keys=["channel"], order="seq", is_marker=marker, rows_per_bucket=bucket).collect()}
    assert got_total == total
    got_counts = {(r[0], r[1]): dict(r[2]) for r in flush_counts(df, keys=["channel"], order="seq", is_marker=marker, item="word", rows_per_bucket=bucket).collect()}
    assert got_counts == counts
    got_distinct = {(r[0], r[1]): list(r[2]) for r in flush_distinct(df, keys=["channel"], order="seq", is_marker=marker, item="word", rows_per_bucket=bucket).collect()}
    assert got_distinct == distinct


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.sampled_from(["x", "y", "z"]), min_size=0, max_size=40), size=st.integers(1, 6))
def test_count_windows_match_python(spark, keys, size):
    df = spark.createDataFrame([(i * 3 + 1, k) for i, k in enumerate(keys)], "seq long, k string")
    expected = []
    seen: dict[str, list[int]] = {}
    for i, k in enumerate(keys):
        seen.setdefault(k, []).append(i * 3 + 1)
        run = seen[k]
        if len(run) % size == 0:
            expected.append((k, len(run) // size, run[-size], run[-1], size))
    got = count_windows(df, keys=["k"], order="seq", size=size, rows_per_bucket=4).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_fold_seeds(spark):
    df = spark.createDataFrame([([2.0, 3.0, 4.0],), ([],)], "nums array<double>")
    got = df.select(row_sum(F.col("nums")), row_product(F.col("nums")), row_product(F.col("nums"), initial=0.0)).collect()
    assert [tuple(r) for r in got] == [(9.0, 24.0, 0.0), (0.0, 1.0, 0.0)]


@settings(max_examples=60, deadline=None)
@given(
    markers=st.lists(st.booleans(), min_size=0, max_size=30),
    cuts=st.lists(st.integers(0, 30), max_size=4),
)
def test_stream_segments_fold_across_any_batch_split(markers, cuts):
    import numpy as np

    from tidepool.streaming.flush import flush_segments

    seqs = np.arange(1, len(markers) + 1)
    flags = np.array(markers, dtype=bool)
    expected, open_count = [], 0
    for s, m in zip(seqs, flags):
        if m:
            expected.append((int(s), open_count))
            open_count = 0
        else:
            open_count += 1
    got, carried = [], 0
    bounds = sorted({0, len(markers), *[c for c in cuts if c <= len(markers)]})
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        at, totals, carried = flush_segments(seqs[lo:hi], flags[lo:hi], carried)
        got += [(int(a), int(t)) for a, t in zip(at, totals)]
    assert got == expected and carried == open_count


def test_iteration_that_never_finishes_fails(spark):
    import pytest

    from tidepool.operators.iterate import IterationNotConverged, iterate_until

    df = spark.createDataFrame([(1, 5), (2, 7)], "id long, value long")
    with pytest.raises(IterationNotConverged):
        iterate_until(df, step={"value": F.col("value") + 2}, until=F.col("value") % 2 == 0, max_rounds=5)
    done = iterate_until(df, step={"value": F.col("value") - 1}, until=F.col("value") % 4 == 0, max_rounds=5)
    assert sorted((r["id"], r["value"], r["steps"]) for r in done.collect()) == [(1, 4, 1), (2, 4, 3)]
