"""Throttled periodic counts against a direct model of the timer, on both the whole-user and
the chunk-by-chunk path."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.timers import periodic_user_pv


def model(rows, period):
    """A view with no timer pending sets one at its time + period; firing reports the user's
    views up to that time."""
    out = set()
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        fire = None
        for t in times:
            if fire is None or t > fire:
                fire = t + period
                out.add((user, fire, sum(1 for x in times if x <= fire)))
    return out


views = st.lists(st.tuples(st.sampled_from(["a", "b", "crawler"]),
                           st.one_of(st.integers(-60, 60), st.integers(0, 400))),
                 min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=views, period=st.sampled_from([7, 10, 25]), chunk=st.integers(1, 4))
def test_chunked_and_whole_user_paths_match_the_model(spark, rows, period, chunk):
    df = spark.createDataFrame(rows, "user_name string, ts_ms bigint")
    want = model(rows, period)
    whole = {tuple(r) for r in periodic_user_pv(df, period).collect()}
    chunked = {tuple(r) for r in periodic_user_pv(df, period, chunk_periods=chunk,
                                                  heavy_times=0).collect()}
    assert whole == want
    assert chunked == want


def test_dense_regular_views_on_the_chunked_path(spark):
    # One view every 3 ms: every bucket is busy and chains never reset between chunks.
    rows = [("crawler", t) for t in range(0, 3000, 3)] + [("crawler", 17), ("other", 5)]
    df = spark.createDataFrame(rows, "user_name string, ts_ms bigint")
    got = {tuple(r) for r in periodic_user_pv(df, 100, chunk_periods=2, heavy_times=0).collect()}
    assert got == model(rows, 100)
