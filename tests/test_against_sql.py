"""Every job with a SQL statement of its result, checked on two table sets: the regular
tables and a small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tidemark.plans import (change_history, corrections, ingest_jobs, shop_jobs, text_jobs, user_jobs, visit_jobs,
                            window_jobs)

from comparing import assert_same_rows

CASES = [
    (window_jobs.top_urls_sliding_job, window_jobs.TOP_URLS_SLIDING_SQL),
    (window_jobs.url_view_count_tumbling_job, window_jobs.URL_VIEW_COUNT_TUMBLING_SQL),
    (window_jobs.url_view_count_sliding_job, window_jobs.URL_VIEW_COUNT_SLIDING_SQL),
    (window_jobs.uv_pv_tumbling_job, window_jobs.UV_PV_TUMBLING_SQL),
    (window_jobs.pv_per_uv_sliding_job, window_jobs.PV_PER_UV_SLIDING_SQL),
    (window_jobs.user_mean_event_time_job, window_jobs.USER_MEAN_EVENT_TIME_SQL),
    (window_jobs.url_histogram_job, window_jobs.URL_HISTOGRAM_SQL),
    (window_jobs.window_report_text_job, window_jobs.WINDOW_REPORT_TEXT_SQL),
    (window_jobs.event_time_text_job, window_jobs.EVENT_TIME_TEXT_SQL),
    (user_jobs.user_pv_running_job, user_jobs.USER_PV_RUNNING_SQL),
    (user_jobs.most_active_user_job, user_jobs.MOST_ACTIVE_USER_SQL),
    (user_jobs.previous_event_job, user_jobs.PREVIOUS_EVENT_SQL),
    (user_jobs.periodic_user_pv_job, user_jobs.PERIODIC_USER_PV_SQL),
    (user_jobs.user_follow_ups_job, user_jobs.USER_FOLLOW_UPS_SQL),
    (user_jobs.two_stream_join_job, user_jobs.TWO_STREAM_JOIN_SQL),
    (visit_jobs.user_sessions_job, visit_jobs.USER_SESSIONS_SQL),
    (visit_jobs.purchase_last_view_job, visit_jobs.PURCHASE_LAST_VIEW_SQL),
    (shop_jobs.page_flow_job, shop_jobs.PAGE_FLOW_SQL),
    (shop_jobs.purchase_funnel_job, shop_jobs.PURCHASE_FUNNEL_SQL),
    (change_history.user_table_history_job, change_history.USER_TABLE_HISTORY_SQL),
    (change_history.change_feed_breaks_job, change_history.CHANGE_FEED_BREAKS_SQL),
    (corrections.url_views_backfill_job, corrections.URL_VIEWS_BACKFILL_SQL),
    (user_jobs.lateness_audit_job, user_jobs.LATENESS_AUDIT_SQL),
    (user_jobs.url_views_with_lateness_job, user_jobs.URL_VIEWS_WITH_LATENESS_SQL),
    (user_jobs.too_late_events_job, user_jobs.TOO_LATE_EVENTS_SQL),
    (text_jobs.parse_click_lines_job, text_jobs.PARSE_CLICK_LINES_SQL),
    (text_jobs.late_data_job, text_jobs.LATE_DATA_JOB_SQL),
    (text_jobs.click_log_top_urls_report_job, text_jobs.CLICK_LOG_TOP_URLS_REPORT_SQL),
    (text_jobs.tokenize_lines_job, text_jobs.TOKENIZE_LINES_SQL),
    (text_jobs.batch_word_count_job, text_jobs.BATCH_WORD_COUNT_SQL),
    (text_jobs.bounded_word_count_running_job, text_jobs.BOUNDED_WORD_COUNT_RUNNING_SQL),
    (ingest_jobs.kafka_records_dedup_job, ingest_jobs.KAFKA_RECORDS_DEDUP_SQL),
    (ingest_jobs.kafka_relay_job, ingest_jobs.KAFKA_RELAY_SQL),
    (ingest_jobs.kafka_publish_greetings_job, ingest_jobs.KAFKA_PUBLISH_GREETINGS_SQL),
    (ingest_jobs.cdc_change_feed_job, ingest_jobs.CDC_CHANGE_FEED_SQL),
    (ingest_jobs.cdc_current_state_job, ingest_jobs.CDC_CURRENT_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_regular_tables(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
