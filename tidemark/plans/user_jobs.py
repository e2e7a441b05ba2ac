"""Ready-made per-user and late-data jobs over ``page_views`` (and ``purchases``).

``*_SQL`` constants state each result in plain SQL over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import lateness, running, timers
from tidemark.operators.joins import views_with_purchases
from tidemark.plans.late_data import persisted, write_labelled
from tidemark.plans.window_jobs import SEEN_MAX_CTE
from tidemark.session import output_dir
from tidemark.sources.tables import page_views, purchases

USER_PV_RUNNING_SQL = """
SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS pv
FROM page_views
"""

MOST_ACTIVE_USER_SQL = """
WITH r AS (
  SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS pv
  FROM page_views),
lead AS (
  SELECT seq, max({'pv': pv, 'at': seq, 'who': user_name})
         OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l
  FROM r)
SELECT seq, l.who AS user_name, l.pv AS pv FROM lead
"""

PREVIOUS_EVENT_SQL = """
SELECT seq, user_name, url, ts_ms,
       lag(url) OVER (PARTITION BY user_name ORDER BY seq) AS prev_url,
       lag(ts_ms) OVER (PARTITION BY user_name ORDER BY seq) AS prev_ts_ms
FROM page_views
"""

PERIODIC_USER_PV_SQL = """
WITH RECURSIVE due(user_name, fire_ms) AS (
  SELECT user_name, min(ts_ms) + 10000 FROM page_views GROUP BY user_name
  UNION ALL
  SELECT d.user_name, min(c.ts_ms) + 10000
  FROM due d JOIN page_views c ON c.user_name = d.user_name AND c.ts_ms > d.fire_ms
  GROUP BY d.user_name)
SELECT d.user_name, d.fire_ms, count(*) AS pv
FROM due d JOIN page_views c ON c.user_name = d.user_name AND c.ts_ms <= d.fire_ms
GROUP BY d.user_name, d.fire_ms
"""

USER_FOLLOW_UPS_SQL = f"""
WITH {SEEN_MAX_CTE}
SELECT DISTINCT user_name, m - 1 + 10000 AS fire_ms FROM seen WHERE m IS NOT NULL
"""

TWO_STREAM_JOIN_SQL = """
SELECT v.user_name, v.seq, v.url, v.ts_ms AS view_ts_ms, p.purchase_id,
       p.ts_ms AS purchase_ts_ms, p.amount
FROM page_views v JOIN purchases p ON v.user_name = p.user_name
"""

_STATUS_CTE = f"""
WITH {SEEN_MAX_CTE},
ends AS (SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS e FROM seen),
st AS (
  SELECT *, CASE WHEN m IS NULL OR m < e + 2000 THEN 'on_time'
                 WHEN m < e + 2000 + 60000 THEN 'late_update' ELSE 'too_late' END AS status
  FROM ends)"""

LATENESS_AUDIT_SQL = f"""{_STATUS_CTE}
SELECT seq, ts_ms, e AS window_end_ms, m - 2000 - 1 AS watermark_ms, status FROM st
"""

URL_VIEWS_WITH_LATENESS_SQL = f"""{_STATUS_CTE},
kept AS (SELECT * FROM st WHERE url IS NOT NULL AND status <> 'too_late'),
ontime AS (
  SELECT url, e, count(*) FILTER (WHERE status = 'on_time') AS c0 FROM kept GROUP BY url, e),
late AS (
  SELECT url, e, row_number() OVER (PARTITION BY url, e ORDER BY seq) AS k
  FROM kept WHERE status = 'late_update')
SELECT url, e - 10000 AS start_ms, e AS end_ms, CAST(0 AS BIGINT) AS revision, c0 AS pv
FROM ontime WHERE c0 > 0
UNION ALL
SELECT l.url, l.e - 10000, l.e, l.k, o.c0 + l.k FROM late l JOIN ontime o USING (url, e)
"""

TOO_LATE_EVENTS_SQL = f"""{_STATUS_CTE}
SELECT seq, user_name, url, ts_ms FROM st WHERE url IS NOT NULL AND status = 'too_late'
"""


def user_pv_running_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's cumulative view count after every view, in arrival order."""
    return running.user_pv_running(page_views(spark, tables_dir))


def most_active_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every view, the user with the most views so far (newer rows win ties)."""
    return running.most_active_user(page_views(spark, tables_dir))


def previous_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view with the same user's previous view in arrival order."""
    return running.previous_event(page_views(spark, tables_dir))


def periodic_user_pv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttled cumulative view counts per user on a 10 s event-time timer."""
    return timers.periodic_user_pv(page_views(spark, tables_dir), period_ms=10_000)


def user_follow_ups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up notices 10 s after the watermark each view met."""
    return timers.user_follow_ups(page_views(spark, tables_dir), after_ms=10_000)


def two_stream_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (view, purchase) pair of the same user."""
    return views_with_purchases(page_views(spark, tables_dir), purchases(spark, tables_dir))


def _statused(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.with_lateness(page_views(spark, tables_dir), 10_000, 2_000, 60_000)


def lateness_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view: window end, watermark met and on-time / late-update / too-late status."""
    return lateness.lateness_audit(page_views(spark, tables_dir), 10_000, 2_000, 60_000)


def url_views_with_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-URL 10 s window counts: an on-time result, then one correction per late row."""
    return lateness.url_views_with_lateness(_statused(spark, tables_dir), 10_000)


def too_late_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The views that arrived too late to be counted, unchanged."""
    return lateness.too_late_rows(_statused(spark, tables_dir))


LABELLED_OUTPUTS_WRITE_SQL = f"""
SELECT 'input' AS label, count(*) AS "rows" FROM page_views
UNION ALL SELECT 'result', count(*) FROM ({URL_VIEWS_WITH_LATENESS_SQL})
UNION ALL SELECT 'late', count(*) FROM ({TOO_LATE_EVENTS_SQL})
"""


def labelled_outputs_write_job(spark: SparkSession, tables_dir: str, batch_id: int = 0) -> DataFrame:
    """One late-data run writing its input, result and late rows to their own folders."""
    views = page_views(spark, tables_dir)
    statused = persisted(lateness.with_lateness(views, 10_000, 2_000, 60_000))
    counts = write_labelled({"input": views,
                             "result": lateness.url_views_with_lateness(statused, 10_000),
                             "late": lateness.too_late_rows(statused)},
                            output_dir(spark, "labelled_outputs_write", tables_dir), batch_id)
    statused.unpersist()
    return counts
