"""The bucketed arrival-order operators against plain Python models, with buckets forced
small so that every carry between buckets is exercised."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import ordering, running
from tidemark.operators.windows import with_seen_max

USERS = ["Mary", "Alice", "Bob", "Cary", "crawler"]
SMALL = dict(rows_per_bucket=3, min_buckets=5)

clicks_strategy = st.lists(
    st.tuples(st.sampled_from(USERS), st.integers(min_value=-5000, max_value=60000)),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, data, gap=3):
    rows = [(i * gap + (i % 2), u, f"./p{t % 3}", t) for i, (u, t) in enumerate(data)]
    return rows, spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts_ms bigint")


@SETTINGS
@given(data=clicks_strategy)
def test_seen_max_matches_a_running_maximum(spark, data):
    rows, df = frame(spark, data)
    got = {r.seq: r.seen_max_ms for r in with_seen_max(df, "seq", **SMALL).collect()}
    best, want = None, {}
    for seq, _, _, ts in rows:
        want[seq] = best
        best = ts if best is None else max(best, ts)
    assert got == want


@SETTINGS
@given(data=clicks_strategy, copies=st.lists(st.integers(0, 2), min_size=40, max_size=40))
def test_seen_max_ignores_copies_sharing_a_place(spark, data, copies):
    lines = []
    for i, (u, t) in enumerate(data):
        for _ in range(1 + copies[i]):
            lines.append((f"f{i // 4:03d}", i % 4 + 1, u, t))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, user_name string, ts_ms bigint")
    got = {(r.file_name, r.line_no, r.seen_max_ms)
           for r in with_seen_max(df, ["file_name", "line_no"], **SMALL).collect()}
    want = set()
    for f, n, _, _ in lines:
        earlier = [t for (f2, n2, _, t) in lines if (f2, n2) < (f, n)]
        want.add((f, n, max(earlier) if earlier else None))
    assert got == want


@SETTINGS
@given(data=clicks_strategy)
def test_keyed_running_count_previous_and_leader(spark, data):
    rows, df = frame(spark, data)
    counts, last, leader = {}, {}, None
    want_pv, want_prev, want_lead = {}, {}, {}
    for seq, user, url, ts in rows:
        counts[user] = counts.get(user, 0) + 1
        want_pv[seq] = counts[user]
        want_prev[seq] = last.get(user, (None, None))
        last[user] = (url, ts)
        if leader is None or counts[user] >= leader[0]:
            leader = (counts[user], user)
        want_lead[seq] = (leader[1], leader[0])
    got_pv = {r.seq: r.pv for r in running.user_pv_running(df, **SMALL).collect()}
    got_prev = {r.seq: (r.prev_url, r.prev_ts_ms)
                for r in running.previous_event(df, **SMALL).collect()}
    got_lead = {r.seq: (r.user_name, r.pv) for r in running.most_active_user(df, **SMALL).collect()}
    assert got_pv == want_pv
    assert got_prev == want_prev
    assert got_lead == want_lead


def test_order_buckets_stay_balanced_with_uneven_gaps(spark):
    # Made-up arrival numbers: a dense run, then a few values spread over a huge range.
    seqs = list(range(3000)) + [10 ** 12 + i * 10 ** 9 for i in range(1000)]
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    sizes = {}
    for r in ordering.with_order_buckets(df, "seq", rows_per_bucket=500, min_buckets=1).collect():
        sizes[r._order_bucket] = sizes.get(r._order_bucket, 0) + 1
    assert len(sizes) >= 6
    assert max(sizes.values()) <= 2 * 500
    by_bucket = sorted(sizes)
    bounds = {}
    for r in ordering.with_order_buckets(df, "seq", rows_per_bucket=500, min_buckets=1).collect():
        lo, hi = bounds.get(r._order_bucket, (r.seq, r.seq))
        bounds[r._order_bucket] = (min(lo, r.seq), max(hi, r.seq))
    assert all(bounds[a][1] < bounds[b][0] for a, b in zip(by_bucket, by_bucket[1:]))


def test_a_large_file_is_cut_into_buckets_by_line(spark):
    # Made-up log lines: one file holds most of them, some twice.
    lines = [("b", n // 2) for n in range(2000)] + [(name, n) for name in ("a", "c", None) for n in range(10)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint")
    rows = ordering.with_order_buckets(df, ["file_name", "line_no"], rows_per_bucket=100, min_buckets=2).collect()
    ordered = sorted((row["file_name"] or "", row["line_no"], row["_order_bucket"]) for row in rows)
    buckets = [bucket for _, _, bucket in ordered]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) >= 20 and max(buckets.count(bucket) for bucket in set(buckets)) <= 130
    assert len(set(ordered)) == len(set(lines))
