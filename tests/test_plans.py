"""Plan checks: batch jobs stay in the JVM, filters reach the scan, order-sensitive jobs use the prefix scan."""

import pytest
from compare import data_dir

from tidepool.plans import courses, graphs, measures, numbers, posts, quotes, signups, specialties, words

BATCH_JOBS = [
    signups.signup_parse, signups.signup_sliding_by_country, signups.signup_by_category,
    signups.signup_top_courses_per_country, signups.signup_running_count, signups.course_count_window,
    signups.us_course_histogram, signups.signup_watermarks, signups.signup_late_rows,
    signups.signup_event_time_by_country, signups.country_sessions, signups.signup_heavy_courses_approx,
    courses.course_group_avg, courses.course_running_avg_length, courses.course_word_sum,
    specialties.specialty_running_count, specialties.specialty_cooccurrence, words.word_clean,
    words.word_flush_counts, words.word_flush_distinct, measures.lap_best_time, measures.productivity_cogroup,
    numbers.number_sum_product_union, numbers.number_window_join, posts.post_location_counts,
    quotes.quote_minute_bars, quotes.quote_change_pct, graphs.graph_vertex_degrees, graphs.graph_load_counts,
]

ORDERED_JOBS = [
    signups.signup_running_count, signups.course_count_window, signups.us_course_histogram,
    signups.signup_watermarks, signups.signup_late_rows, courses.course_running_avg_length,
    specialties.specialty_running_count, words.word_flush_counts, measures.lap_best_time,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert marker not in plan


@pytest.mark.parametrize("job", ORDERED_JOBS, ids=[j.__name__ for j in ORDERED_JOBS])
def test_ordered_jobs_use_the_prefix_scan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "__bucket" in plan


def test_quote_filters_reach_the_scan(spark):
    df = quotes.quote_minute_bars(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,ok), IsNotNull(price)" in scan
    assert "ReadSchema: struct<seq:bigint,symbol:string,fetched_at:timestamp,price:decimal(12,4),status:string>" in scan
