"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest
from compare import assert_same, data_dir, duck, duck_rows, spark_rows

from tidepool.plans import courses, feed_health, graphs, measures, numbers, plays, posts, quotes, signups, specialties, words

CASES = [
    (signups.signup_parse, signups.SIGNUP_PARSE_SQL),
    (signups.signup_rejects, signups.SIGNUP_REJECTS_SQL),
    (signups.signup_sliding_by_country, signups.SIGNUP_SLIDING_BY_COUNTRY_SQL),
    (signups.signup_daily_course_country, signups.SIGNUP_DAILY_COURSE_COUNTRY_SQL),
    (signups.signup_by_category, signups.SIGNUP_BY_CATEGORY_SQL),
    (signups.signup_top_courses_per_country, signups.SIGNUP_TOP_COURSES_SQL),
    (signups.signup_running_count, signups.SIGNUP_RUNNING_COUNT_SQL),
    (signups.course_count_window, signups.COURSE_COUNT_WINDOW_SQL),
    (signups.us_course_histogram, signups.US_COURSE_HISTOGRAM_SQL),
    (signups.signup_tumbling_total, signups.SIGNUP_TUMBLING_TOTAL_SQL),
    (signups.country_sessions, signups.COUNTRY_SESSIONS_SQL),
    (signups.signup_watermarks, signups.SIGNUP_WATERMARKS_SQL),
    (signups.signup_late_rows, signups.SIGNUP_LATE_ROWS_SQL),
    (signups.signup_event_time_by_country, signups.SIGNUP_EVENT_TIME_BY_COUNTRY_SQL),
    (signups.signup_course_as_of, signups.SIGNUP_COURSE_AS_OF_SQL),
    (signups.signup_merge_into_table, signups.SIGNUP_PARSE_SQL),
    (courses.course_catalog_upsert, courses.COURSE_CATALOG_SQL),
    (courses.course_group_avg, courses.COURSE_GROUP_AVG_SQL),
    (courses.course_rejects, courses.COURSE_REJECTS_SQL),
    (courses.course_category_history, courses.COURSE_CATEGORY_HISTORY_SQL),
    (measures.measure_rejects, measures.MEASURE_REJECTS_SQL),
    (courses.course_running_avg_length, courses.COURSE_RUNNING_AVG_SQL),
    (courses.course_word_sum, courses.COURSE_WORD_SUM_SQL),
    (specialties.specialty_tokens, specialties.SPECIALTY_TOKENS_SQL),
    (specialties.specialty_running_count, specialties.SPECIALTY_RUNNING_COUNT_SQL),
    (specialties.specialty_profile_upsert, specialties.SPECIALTY_PROFILE_SQL),
    (specialties.specialty_cooccurrence, specialties.SPECIALTY_COOCCURRENCE_SQL),
    (words.word_filter, words.WORD_FILTER_SQL),
    (words.word_clean, words.WORD_CLEAN_SQL),
    (words.word_route_split, words.WORD_ROUTE_SPLIT_SQL),
    (words.word_flush_total, words.WORD_FLUSH_TOTAL_SQL),
    (words.word_flush_counts, words.WORD_FLUSH_COUNTS_SQL),
    (words.word_flush_distinct, words.WORD_FLUSH_DISTINCT_SQL),
    (measures.measure_parse, measures.MEASURE_PARSE_SQL),
    (measures.lap_best_time, measures.LAP_BEST_TIME_SQL),
    (measures.measure_co_map, measures.MEASURE_CO_MAP_SQL),
    (measures.productivity_cogroup, measures.PRODUCTIVITY_COGROUP_SQL),
    (numbers.number_sum_product_union, numbers.NUMBER_SUM_PRODUCT_UNION_SQL),
    (numbers.number_window_join, numbers.NUMBER_WINDOW_JOIN_SQL),
    (numbers.iterate_to_multiple_of_four, numbers.ITERATE_TO_MULTIPLE_OF_FOUR_SQL),
    (posts.post_json_parse, posts.POST_JSON_PARSE_SQL),
    (posts.post_location_counts, posts.POST_LOCATION_COUNTS_SQL),
    (quotes.quote_change_pct, quotes.QUOTE_CHANGE_PCT_SQL),
    (quotes.quote_minute_bars, quotes.QUOTE_MINUTE_BARS_SQL),
    (quotes.quote_report, quotes.QUOTE_REPORT_SQL),
    (quotes.quote_latest_upsert, quotes.QUOTE_LATEST_SQL),
    (feed_health.feed_quality_daily, feed_health.FEED_QUALITY_DAILY_SQL),
    (plays.play_similar_items, plays.PLAY_SIMILAR_ITEMS_SQL),
    (graphs.graph_load_counts, graphs.GRAPH_LOAD_COUNTS_SQL),
    (graphs.graph_vertices, graphs.GRAPH_VERTICES_SQL),
    (graphs.graph_edges_parsed, graphs.GRAPH_EDGES_PARSED_SQL),
    (graphs.graph_vertex_degrees, graphs.GRAPH_VERTEX_DEGREES_SQL),
    (graphs.graph_connected_components, graphs.GRAPH_CONNECTED_COMPONENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "signup_parse", "signup_rejects", "signup_running_count", "us_course_histogram", "word_flush_counts",
    "specialty_tokens", "post_json_parse", "signup_course_as_of", "feed_quality_daily", "quote_change_pct", "graph_load_counts", "course_catalog_upsert",
}]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables_match_reference_sql(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    assert_same(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))
