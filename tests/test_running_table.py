"""Running results stay right while rows come late, twice and out of order."""

import random

import pytest
from compare import assert_same, spark_rows
from pyspark.sql import functions as F

from tidepool.operators.ordering import running
from tidepool.sources.running import RunningTable

SCHEMA = "seq long, k string, v double"


def _table(spark, path, keys):
    schema = spark.createDataFrame([], SCHEMA).schema
    aggregates = {"n": ("count", F.lit(1)), "total": ("sum", "v"), "low": ("min", "v"), "high": ("max", "v")}
    return RunningTable(spark, str(path), schema, keys=keys, aggregates=aggregates, width=100)


@pytest.mark.parametrize("keys", [["k"], []], ids=["per key", "whole feed"])
def test_late_and_repeated_rows_give_the_batch_result(spark, tmp_path, keys):
    chance = random.Random(5)
    rows = [(i, chance.choice(["a", "a", "b", None]), chance.choice([None, 1.0, 2.5, -4.0])) for i in range(-20, 480, 2)]
    late, rest = rows[3:200:40], [r for r in rows if r not in rows[3:200:40]]
    table = _table(spark, tmp_path, keys)
    assert table.read().count() == 0
    for load in (rest[150:], rest[:170], [], late + rest[:5]):
        table.merge(spark.createDataFrame(load, SCHEMA))
    whole = spark.createDataFrame(rows, SCHEMA)
    want = running(whole, keys=keys, order=["seq"], aggregates=table.aggregates)
    assert_same(spark_rows(table.read()), spark_rows(want))
    assert_same(spark_rows(table.read(130, 320)), spark_rows(want.where("seq BETWEEN 130 AND 320")))


def test_a_late_row_changes_the_totals_of_its_own_range_only(spark, tmp_path):
    table = _table(spark, tmp_path, ["k"])
    table.merge(spark.createDataFrame([(i, "a", 1.0) for i in range(0, 1000, 2)], SCHEMA))
    before = spark.read.parquet(f"{tmp_path}/totals").count()
    batch = spark.createDataFrame([(301, "a", 1.0)], SCHEMA)
    table.merge(batch)
    table.merge(batch)  # the same load again, as after a failure
    added = spark.read.parquet(f"{tmp_path}/totals").where("__rows = 51").select("__bucket", "n").collect()
    assert [tuple(r) for r in added] == [(3, 51)]
    assert spark.read.parquet(f"{tmp_path}/totals").count() == before + 1
    assert table.read(998).first()["n"] == 501
