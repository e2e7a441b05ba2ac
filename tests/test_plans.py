"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from tidemark.plans import approx_jobs, text_jobs, user_jobs, window_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [window_jobs.top_urls_sliding_job, window_jobs.uv_pv_tumbling_job,
              window_jobs.pv_per_uv_sliding_job, window_jobs.user_mean_event_time_job,
              window_jobs.url_histogram_job, user_jobs.user_pv_running_job,
              user_jobs.most_active_user_job, user_jobs.previous_event_job,
              user_jobs.url_views_with_lateness_job, user_jobs.user_follow_ups_job,
              text_jobs.batch_word_count_job, text_jobs.parse_click_lines_job,
              approx_jobs.approx_top_urls_job]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_top_urls_limits_each_window_before_the_shuffle(spark, sf001):
    df = window_jobs.top_urls_sliding_job(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_only_bucket_summaries_meet_in_a_single_partition(spark, sf001):
    for job in (window_jobs.top_urls_sliding_job, user_jobs.most_active_user_job,
                user_jobs.user_pv_running_job, user_jobs.url_views_with_lateness_job):
        lines = plan_text(job(spark, sf001)).splitlines()
        singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
        for i in singles:
            assert "Aggregate(key" in lines[i + 1]
            assert "_order_bucket" in lines[i + 1] or "_span" in lines[i + 1]


@pytest.mark.parametrize("job", [window_jobs.top_urls_sliding_job, window_jobs.uv_pv_tumbling_job,
                                 window_jobs.user_mean_event_time_job, window_jobs.url_histogram_job])
def test_window_jobs_do_not_sort_views_by_arrival(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "ShuffledHashJoin" in text and "_order_bucket" not in text
    assert not [line for line in text.splitlines() if " Sort [" in line and "seq#" in line]


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(window_jobs.uv_pv_tumbling_job(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,user_name:string,ts_ms:bigint>" in text
