"""Approximate jobs stay within their error bounds of the exact answers."""

from pyspark.sql import functions as F
from compare import data_dir

from tidepool.plans import courses, posts, signups


def test_distinct_countries_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {r["course"]: r["est_countries"] for r in signups.signup_distinct_countries_approx(spark, folder).collect()}
    exact = {r["course"]: r["n"] for r in signups.valid_signups(spark, folder).groupBy("course").agg(F.count_distinct("country").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_distinct_users_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {r["location"]: r["est_users"] for r in posts.post_location_users_approx(spark, folder).collect()}
    valid = posts.post_json_parse(spark, folder).where(F.col("user_id").isNotNull())
    exact = {r["location"]: r["n"] for r in valid.groupBy("location").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_courses_bounds(spark):
    folder = data_dir("sf0.01")
    rows = signups.valid_signups(spark, folder)
    total = rows.count()
    exact = {r["course"]: r["n"] for r in rows.groupBy("course").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["course"]: r["est_signups"] for r in signups.signup_heavy_courses_approx(spark, folder).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.005 * total and abs(got[c] - exact[c]) <= 0.01 * exact[c] for c in got)


def test_length_quantile_ranks(spark):
    folder = data_dir("sf0.01")
    got = {r["category"]: r for r in courses.course_length_quantiles_approx(spark, folder).collect()}
    values = {}
    for r in courses.course_records(spark, folder).select("category", "length_hours").collect():
        values.setdefault(r["category"], []).append(r["length_hours"])
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1)
