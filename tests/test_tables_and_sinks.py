"""Writers, round trips and keyed tables."""

import glob
import os
from decimal import Decimal as D

from feeds import at, line_rows, write_feed

from tidepool.plans import quotes, signups
from tidepool.sources.sinks import read_csv, write_csv
from tidepool.sources.upsert import KeyedTable


def test_csv_round_trip_keeps_values_exact(spark, scratch):
    rows = [(" lead", "trail ", 1), ('say "hi"', "a,b", 2), ("Ñandú", "\ttab", 3)]
    df = spark.createDataFrame(rows, "course string, country string, epoch_s bigint")
    path = scratch + "/csv"
    write_csv(df, path)
    write_csv(df, path)  # a second run replaces the first
    back = read_csv(spark, path, "course string, country string, epoch_s bigint")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(path + "/*.csv"))
    assert ' lead,trail ,1' in text and '"say ""hi""","a,b",2' in text


def test_signup_csv_export_reads_back_every_sign_up(spark, scratch):
    lines = ["A, US, 1772409600", "A, US, 1772409600", "B, UK, 1772409601", "bad"]
    folder = write_feed(spark, scratch, "signup_log", line_rows(lines))
    got = sorted(tuple(r) for r in signups.signup_csv_export(spark, folder, output_dir=scratch + "/export").collect())
    assert got == [("A", "US", 1772409600), ("A", "US", 1772409600), ("B", "UK", 1772409601)]


def test_keyed_table_latest_wins_and_rerun_is_idempotent(spark, scratch):
    path = scratch + "/table"
    table = KeyedTable(spark, path, keys=["k"], order="seq")
    table.merge(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, seq long, v string"))
    table.merge(spark.createDataFrame([("a", 3, "z"), ("b", 1, "old")], "k string, seq long, v string"))
    before = len(glob.glob(path + "/*.parquet"))
    table.merge(spark.createDataFrame([("a", 3, "z"), ("b", 1, "old")], "k string, seq long, v string"))
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 3, "z"), ("b", 2, "y")]
    after = spark.read.parquet(path).count()
    assert after == 3 and before >= 1
    compacted = table.compact_to(scratch + "/compacted")
    assert spark.read.parquet(scratch + "/compacted").count() == 2
    assert sorted(tuple(r) for r in compacted.read().collect()) == [("a", 3, "z"), ("b", 2, "y")]


def test_merge_in_overlapping_loads_equals_parse(spark, scratch):
    lines = [f"C{i % 3}, US, {1772409600 + i}" for i in range(30)] + ["bad line"]
    rows = line_rows(lines)
    folder = write_feed(spark, scratch, "signup_log", rows)
    table = KeyedTable(spark, scratch + "/signups", keys=["seq"], order="seq", keep="first", range_key="seq")
    parsed = signups.valid_signups(spark, folder)
    table.merge(parsed.where("seq <= 20"))
    table.merge(parsed.where("seq >= 10"))
    table.merge(parsed)
    assert sorted(table.read().collect()) == sorted(parsed.collect())
    stored = spark.read.parquet(scratch + "/signups")
    assert stored.count() == 30 and len(stored.inputFiles()) <= 16


def test_quote_report_first_ten_per_symbol_with_headings(spark, scratch):
    rows = []
    seq = 0
    for i in range(12):
        seq += 1
        rows.append((seq, "AAA", at(i), D(10 + i), D(9 + i), "ok"))
    rows += [(100, "AAA", at(0), None, None, "error"), (101, "BBB", at(1), D(5), None, "ok"), (102, "BBB", at(2), D(6), D(5), "ok")]
    folder = write_feed(spark, scratch, "quote_feed", rows)
    out = scratch + "/report"
    got = quotes.quote_report(spark, folder, output_dir=out)
    kept = sorted((r["ticker"], r["seq"]) for r in got.collect())
    assert kept == [("AAA", s) for s in range(1, 11)] + [("BBB", 102)]
    files = [f for f in glob.glob(out + "/*.csv") if os.path.getsize(f) > 0]
    assert files and all(open(f).readline().strip() == "Ticker,Close,Prev Close" for f in files)
