"""Ready-made window jobs over the ``page_views`` table of a tables folder.

Each ``*_job(spark, tables_dir)`` reads what it needs and returns the result DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables (DuckDB dialect);
the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import window_metrics as wm
from tidemark.sources.tables import page_views

# Shared SQL prelude: every page view with the largest event time of the rows before it.
SEEN_MAX_CTE = """
seen AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM page_views)"""


def _sliding_sql(size: int, slide: int, hops: int) -> str:
    return f"""
win AS (
  SELECT seen.*, (ts_ms - ((ts_ms % {slide}) + {slide}) % {slide}) - h.i * {slide} AS start_ms
  FROM seen, range({hops}) AS h(i)),
counted AS (
  SELECT *, start_ms + {size} AS end_ms FROM win
  WHERE m IS NULL OR m < start_ms + {size})"""


TOP_URLS_SLIDING_SQL = f"""
WITH {SEEN_MAX_CTE},{_sliding_sql(10000, 5000, 2)},
counts AS (
  SELECT start_ms, end_ms, url, count(*) AS pv FROM counted
  WHERE url IS NOT NULL GROUP BY ALL)
SELECT start_ms, end_ms, url, pv,
       CAST(row_number() OVER (PARTITION BY start_ms ORDER BY pv DESC, url) AS BIGINT) AS rnk
FROM counts QUALIFY rnk <= 2
"""

URL_VIEW_COUNT_TUMBLING_SQL = f"""
WITH {SEEN_MAX_CTE},{_sliding_sql(1000, 1000, 1)}
SELECT url, count(*) AS pv, start_ms, end_ms FROM counted
WHERE url IS NOT NULL GROUP BY url, start_ms, end_ms
"""

URL_VIEW_COUNT_SLIDING_SQL = f"""
WITH {SEEN_MAX_CTE},{_sliding_sql(10000, 5000, 2)}
SELECT url, count(*) AS pv, start_ms, end_ms FROM counted
WHERE url IS NOT NULL GROUP BY url, start_ms, end_ms
"""

UV_PV_TUMBLING_SQL = f"""
WITH {SEEN_MAX_CTE},{_sliding_sql(10000, 10000, 1)}
SELECT start_ms, end_ms, count(DISTINCT user_name) AS uv, count(*) AS pv
FROM counted GROUP BY start_ms, end_ms
"""

PV_PER_UV_SLIDING_SQL = f"""
WITH {SEEN_MAX_CTE},{_sliding_sql(10000, 2000, 5)},
agg AS (
  SELECT start_ms, end_ms, count(*) AS pv, count(DISTINCT user_name) AS uv
  FROM counted GROUP BY start_ms, end_ms)
SELECT start_ms, end_ms, pv, uv, printf('%.2f', CAST(CAST(pv / uv AS FLOAT) AS DOUBLE)) AS ratio
FROM agg
"""

# Milliseconds as 'yyyy-MM-dd HH:mm:ss.f' in UTC, trailing zeros of the fraction dropped.
_MS_TEXT = ("regexp_replace(strftime(make_timestamp(({x}) * 1000), '%Y-%m-%d %H:%M:%S.%g'), "
            "'0{{1,2}}$', '')")

USER_MEAN_EVENT_TIME_SQL = f"""
WITH {SEEN_MAX_CTE},
counted AS (
  SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS start_ms FROM seen
  WHERE m IS NULL OR m < ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 + 2000),
agg AS (
  SELECT user_name, start_ms, start_ms + 10000 AS end_ms,
         sum(CAST(ts_ms AS HUGEINT)) AS s, count(*) AS n
  FROM counted GROUP BY user_name, start_ms),
means AS (
  SELECT *, CAST((s - (((s % n) + n) % n)) // n AS BIGINT) AS mean_ms FROM agg)
SELECT user_name, start_ms, end_ms, mean_ms, {_MS_TEXT.format(x='mean_ms')} AS mean_text FROM means
"""

URL_HISTOGRAM_SQL = f"""
WITH {SEEN_MAX_CTE},{_sliding_sql(10000, 10000, 1)},
counts AS (
  SELECT start_ms, end_ms, url, count(*) AS pv FROM counted
  WHERE url IS NOT NULL GROUP BY ALL)
SELECT start_ms, end_ms, list({{'url': url, 'pv': pv}} ORDER BY pv DESC, url) AS urls
FROM counts GROUP BY start_ms, end_ms
"""

WINDOW_REPORT_TEXT_SQL = f"""
WITH {SEEN_MAX_CTE},{_sliding_sql(10000, 5000, 2)},
counts AS (
  SELECT start_ms, end_ms, url, count(*) AS pv FROM counted
  WHERE url IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY pv DESC, url) AS rnk
  FROM counts QUALIFY rnk <= 2)
SELECT start_ms, end_ms,
       'window ' || {_MS_TEXT.format(x='start_ms')} || ' to ' || {_MS_TEXT.format(x='end_ms')}
       || ': ' || string_agg('No.' || rnk || ' url=' || url || ' pv=' || pv, '; ' ORDER BY rnk)
       AS report
FROM ranked GROUP BY start_ms, end_ms
"""

EVENT_TIME_TEXT_SQL = f"""
SELECT seq, ts_ms, {_MS_TEXT.format(x='ts_ms')} AS ts_text,
       strftime(make_timestamp(ts_ms * 1000), '%a %b %d %H:%M:%S UTC %Y') AS date_text
FROM page_views
"""


def top_urls_sliding_job(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The n most viewed URLs of every 10 s window sliding by 5 s."""
    return wm.top_urls(page_views(spark, tables_dir), n=n, size_ms=10_000, slide_ms=5_000)


def url_view_count_tumbling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per URL in 1 s tumbling windows."""
    return wm.url_views(page_views(spark, tables_dir), size_ms=1_000)


def url_view_count_sliding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per URL in 10 s windows sliding by 5 s."""
    return wm.url_views(page_views(spark, tables_dir), size_ms=10_000, slide_ms=5_000)


def uv_pv_tumbling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact unique visitors and views per 10 s window."""
    return wm.uv_pv(page_views(spark, tables_dir), size_ms=10_000)


def pv_per_uv_sliding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per unique visitor in 10 s windows sliding by 2 s."""
    return wm.views_per_visitor(page_views(spark, tables_dir), size_ms=10_000, slide_ms=2_000)


def user_mean_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean event time per user and 10 s window, tolerating 2 s of disorder."""
    return wm.mean_event_time(page_views(spark, tables_dir), size_ms=10_000, delay_ms=2_000)


def url_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL with its count per 10 s window, most viewed first."""
    return wm.url_histogram(page_views(spark, tables_dir), size_ms=10_000)


def window_report_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable line per sliding window naming its two most viewed URLs."""
    return wm.window_report(top_urls_sliding_job(spark, tables_dir))


def event_time_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page view's event time in both display styles."""
    return wm.event_times_as_text(page_views(spark, tables_dir))
