"""Window metrics over a click stream: URL views, unique visitors, top URLs, mean event time.

Input is a click table ``user_name, url, ts_ms`` plus an arrival-order key (``seq`` by
default).  Each metric leaves out the rows that arrived after their window had closed (see
:mod:`tidemark.operators.windows`), so the results are the ones a streaming job that advances
its watermark after every row would emit, computed in one parallel batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ratio import float_ratio_text
from tidemark.functions.timefmt import date_text, event_time_text
from tidemark.operators.ranking import sorted_url_list, top_urls_per_window
from tidemark.operators.windows import counted_window_rows, site_uv_pv, url_window_counts


def url_views(clicks: DataFrame, size_ms: int = 1000, slide_ms: int | None = None,
              delay_ms: int = 0, order_cols="seq") -> DataFrame:
    """``url, pv, start_ms, end_ms``: views per URL and window (tumbling unless ``slide_ms``)."""
    return url_window_counts(clicks, size_ms, slide_ms, delay_ms, order_cols)


def top_urls(clicks: DataFrame, n: int = 2, size_ms: int = 10_000, slide_ms: int = 5_000,
             delay_ms: int = 0, order_cols="seq") -> DataFrame:
    """``start_ms, end_ms, url, pv, rnk``: the ``n`` most viewed URLs of every sliding window."""
    counts = url_views(clicks, size_ms, slide_ms, delay_ms, order_cols)
    return top_urls_per_window(counts, n)


def uv_pv(clicks: DataFrame, size_ms: int = 10_000, slide_ms: int | None = None,
          delay_ms: int = 0, order_cols="seq") -> DataFrame:
    """``start_ms, end_ms, uv, pv``: exact distinct users and views per window, all URLs."""
    result = site_uv_pv(clicks, size_ms, slide_ms, delay_ms, order_cols)
    return result.select("start_ms", "end_ms", "uv", "pv")


def views_per_visitor(clicks: DataFrame, size_ms: int = 10_000, slide_ms: int = 2_000,
                      delay_ms: int = 0, order_cols="seq") -> DataFrame:
    """``start_ms, end_ms, pv, uv, ratio``: views per unique visitor, ratio as float text."""
    result = site_uv_pv(clicks, size_ms, slide_ms, delay_ms, order_cols)
    return result.select("start_ms", "end_ms", "pv", "uv",
                         float_ratio_text("pv", "uv").alias("ratio"))


def mean_event_time(clicks: DataFrame, size_ms: int = 10_000, delay_ms: int = 2_000,
                    order_cols="seq") -> DataFrame:
    """``user_name, start_ms, end_ms, mean_ms, mean_text`` per user and tumbling window.

    ``mean_ms`` is the floor of the mean, exact: the sum is a 38-digit decimal, so no group
    size can overflow it, and floor division is done on integers.
    """
    counted = counted_window_rows(clicks, size_ms, None, delay_ms, order_cols)
    sums = counted.groupBy("user_name", "start_ms", "end_ms").agg(
        F.sum(F.col("ts_ms").cast("decimal(38,0)")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
    floor_div = F.expr("(_sum - pmod(_sum, _n)) div _n")
    return (sums.withColumn("mean_ms", floor_div.cast("long"))
                .select("user_name", "start_ms", "end_ms", "mean_ms",
                        event_time_text("mean_ms").alias("mean_text")))


def url_histogram(clicks: DataFrame, size_ms: int = 10_000, delay_ms: int = 0,
                  order_cols="seq") -> DataFrame:
    """``start_ms, end_ms, urls``: per tumbling window every URL with its true count, sorted
    from most to least viewed, ties by URL."""
    return sorted_url_list(url_views(clicks, size_ms, None, delay_ms, order_cols))


def window_report(ranked: DataFrame) -> DataFrame:
    """``start_ms, end_ms, report``: one readable line per window of top-URL rows.

    ``window <start> to <end>: No.1 url=<url> pv=<pv>; No.2 ...`` with times rendered by
    :func:`tidemark.functions.timefmt.event_time_text`.  Each window holds at most n ranked
    rows, so the per-window list is small by construction.
    """
    entry = F.struct("rnk", F.format_string("No.%d url=%s pv=%d", "rnk", "url", "pv").alias("text"))
    grouped = ranked.groupBy("start_ms", "end_ms").agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    body = F.array_join(F.transform("_e", lambda e: e["text"]), "; ")
    report = F.concat(F.lit("window "), event_time_text("start_ms"), F.lit(" to "),
                      event_time_text("end_ms"), F.lit(": "), body)
    return grouped.select("start_ms", "end_ms", report.alias("report"))


def event_times_as_text(clicks: DataFrame) -> DataFrame:
    """``seq, ts_ms, ts_text, date_text``: both display styles of every row's event time."""
    return clicks.select("seq", "ts_ms", event_time_text("ts_ms").alias("ts_text"),
                         date_text("ts_ms").alias("date_text"))
