"""Streams against their batch forms, on small generated click streams cut into several
micro-batches, including a stop and a restart from the checkpoint with more input."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_click_lines, parsed_only
from tidemark.operators import joins, lateness, running, timers, window_metrics as wm, windows
from tidemark.sources.tables import CLICK_LOG_SCHEMA, PAGE_VIEWS_SCHEMA, PURCHASES_SCHEMA
from tidemark.session import path_exists
from tidemark.streaming import ingest, late_data, notices, per_user, runner, tables, windowed

from arrivals import Arrivals
from comparing import multiset


def generated_clicks(n=400, seed=7):
    """Made-up page views: five users, a few URLs (some null), mostly rising event times with
    rows seconds to minutes late."""
    rnd = random.Random(seed)
    rows, clock = [], 1_000_000
    for i in range(n):
        clock += rnd.randint(0, 900)
        ts = clock - (rnd.choice([0, 0, 0, 3_000, 15_000, 90_000]) if i % 7 == 0 else 0)
        url = rnd.choice(["./home", "./cart", "./Home", "./prod?id=1", None])
        rows.append((i * 2 + 1, rnd.choice(["Mary", "Alice", "Bob", "Cary", "crawler"]), url, ts))
    return rows


@pytest.fixture()
def clicks():
    return generated_clicks()


def run(query):
    runner.finish(query)


@pytest.mark.parametrize("metric_name", ["top", "uv", "mean"])
def test_window_streams_survive_a_restart(spark, clicks, metric_name):
    metric, batch = {
        "top": (windowed.top_urls(2, 10_000, 5_000), lambda df: wm.top_urls(df, 2, 10_000, 5_000)),
        "uv": (windowed.uv_pv(10_000), lambda df: wm.uv_pv(df, 10_000)),
        "mean": (windowed.mean_event_time(10_000, 2_000), lambda df: wm.mean_event_time(df, 10_000, 2_000)),
    }[metric_name]
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    box.add_chunks(clicks[:200], 3)
    args = (metric, box.path("out"), box.path("state"), box.path("ckpt"))
    run(windowed.start(box.stream(), *args, available_now=True))
    box.add_chunks(clicks[200:], 2)
    run(windowed.start(box.stream(), *args, available_now=True))
    windowed.flush(spark, metric, box.path("out"), box.path("state"))
    got = windowed.results(spark, metric, box.path("out"))
    want = batch(spark.createDataFrame(clicks, PAGE_VIEWS_SCHEMA))
    assert multiset(got.select(*want.columns).collect()) == multiset(want.collect())


def test_late_data_stream_matches_batch(spark, clicks):
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    box.add_chunks(clicks[:250], 4)
    args = (box.path("rev"), box.path("late"), box.path("state"), box.path("ckpt"))
    run(late_data.start(box.stream(), *args, available_now=True))
    box.add_chunks(clicks[250:], 2)
    run(late_data.start(box.stream(), *args, available_now=True))
    late_data.flush(spark, box.path("rev"), box.path("state"))
    statused = lateness.with_lateness(spark.createDataFrame(clicks, PAGE_VIEWS_SCHEMA))
    want = lateness.url_views_with_lateness(statused)
    assert multiset(late_data.revisions(spark, box.path("rev")).collect()) == multiset(want.collect())
    got_late = tables.read_batches(spark, box.path("late"), PAGE_VIEWS_SCHEMA)
    assert multiset(got_late.collect()) == multiset(lateness.too_late_rows(statused).collect())


@pytest.mark.parametrize("broadcast_slots", [windows.BROADCAST_SLOTS, 0])
def test_status_is_told_by_first_arrivals_alone(spark, monkeypatch, clicks, broadcast_slots):
    monkeypatch.setattr(windows, "BROADCAST_SLOTS", broadcast_slots)
    views = spark.createDataFrame(clicks, PAGE_VIEWS_SCHEMA)
    want = lateness.with_lateness(views).select("seq", "window_end_ms", "status").collect()
    # The second half is judged after the largest event time of the first.
    got, halves = [], [(clicks[:200], None), (clicks[200:], max(ts for *_, ts in clicks[:200]))]
    for part, m_before in halves:
        rows = spark.createDataFrame(part, PAGE_VIEWS_SCHEMA)
        slots = windows.first_arrivals(rows, lateness.slot_length(10_000, 2_000, 60_000), "seq")
        ends = lateness.window_ends(slots, 10_000, 2_000, 60_000)
        judged = lateness.with_status(rows, ends, m_before)
        got += judged.select("seq", "window_end_ms", "status").collect()
    assert {row["status"] for row in got} == {lateness.ON_TIME, lateness.LATE_UPDATE, lateness.TOO_LATE}
    assert multiset(got) == multiset(want)


def test_per_user_streams_match_batch(spark, clicks):
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    box.add_chunks(clicks, 5)
    batch = spark.createDataFrame(clicks, PAGE_VIEWS_SCHEMA)

    run(per_user.start_follow_ups(box.stream(), box.path("fu"), box.path("fu_state"),
                                  box.path("fu_ckpt"), 10_000, True))
    got = tables.read_batches(spark, box.path("fu"), per_user.FOLLOW_UP_SCHEMA)
    assert multiset(got.collect()) == multiset(timers.user_follow_ups(batch).collect())

    prev = per_user.previous_event_stream(box.stream())
    run(runner.start_files(prev, box.path("prev"), box.path("prev_ckpt"), True))
    got = spark.read.schema(per_user.PREVIOUS_SCHEMA).parquet(box.path("prev"))
    assert multiset(got.collect()) == multiset(running.previous_event(batch).collect())

    run(per_user.start_most_active(box.stream(), box.path("lead"), box.path("lead_ckpt"), True))
    last = running.most_active_user(batch).orderBy(F.col("seq").desc()).first()
    leader = per_user.current_leader(spark, box.path("lead")).first()
    assert (leader.user_name, leader.pv) == (last.user_name, last.pv)

    run(per_user.start_periodic_user_pv(box.stream(), box.path("per"), box.path("per_state"),
                                        box.path("per_ckpt"), 10_000, 120_000, True))
    per_user.flush_periodic_user_pv(spark, box.path("per"), box.path("per_state"), 10_000, 120_000)
    got = tables.read_batches(spark, box.path("per"), "user_name string, fire_ms bigint, pv bigint")
    assert multiset(got.collect()) == multiset(timers.periodic_user_pv(batch).collect())


def test_click_ingest_restart_loses_and_repeats_nothing(spark):
    # Made-up log lines, some malformed, one line delivered twice.
    lines = [("f1", 1, "a, ./x, 1000"), ("f1", 2, "bad line"), ("f1", 3, "b,./y,+2000"),
             ("f2", 1, "c, ./z, 3000"), ("f2", 1, "c, ./z, 3000"), ("f2", 2, "d,./q,1.5"),
             ("f3", 1, "e,,4000,extra"), ("f3", 2, "")]
    box = Arrivals(spark, CLICK_LOG_SCHEMA)
    box.add(lines[:3])
    args = (box.path("clicks"), box.path("quarantine"), box.path("ckpt"))
    run(ingest.start_click_ingest(box.stream(), *args, available_now=True))
    box.add(lines[3:6])
    box.add(lines[6:])
    run(ingest.start_click_ingest(box.stream(), *args, available_now=True))
    run(ingest.start_click_ingest(box.stream(), *args, available_now=True))
    parsed = parse_click_lines(spark.createDataFrame(lines, CLICK_LOG_SCHEMA))
    got = tables.read_batches(spark, box.path("clicks"), ingest.CLICK_TABLE_SCHEMA)
    assert multiset(got.collect()) == multiset(parsed_only(parsed).drop("reject_reason").collect())
    rejected = tables.read_batches(spark, box.path("quarantine"), ingest.QUARANTINE_SCHEMA)
    assert sorted(r.reject_reason for r in rejected.collect()) == [
        "bad_number", "missing_field", "missing_field"]


def test_native_watermark_counts_match_when_every_batch_is_in_order(spark):
    # Made-up views in event-time order: Spark's per-batch watermark then drops nothing.
    rows = [(i, "u", f"./p{i % 3}", 1000 + 400 * i) for i in range(60)]
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    box.add_chunks(rows, 3)
    counts = windowed.native_url_counts(box.stream(), "1 second")
    run(runner.start_files(counts, box.path("out"), box.path("ckpt"), True))
    got = multiset(spark.read.parquet(box.path("out"))
                   .select("url", "pv", "start_ms", "end_ms").collect())
    want = multiset(wm.url_views(spark.createDataFrame(rows, PAGE_VIEWS_SCHEMA), 1000).collect())
    # Everything emitted is final and right; every window ending by the watermark that the
    # first two files set (their largest event time) has been emitted.
    assert not got - want
    settled = max(ts for _, _, _, ts in rows[:40])
    assert {k for k in want if k[3] <= settled} <= set(got)


def test_closing_view_lets_native_counts_emit_every_window(spark):
    # Made-up views in event-time order, the last ones at the very end of a window.
    rows = [(i, "u", f"./p{i % 3}", 999 + 500 * i) for i in range(61)]
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    box.add_chunks(rows, 3)
    views = spark.createDataFrame(rows, PAGE_VIEWS_SCHEMA)
    box.add([tuple(r) for r in windowed.closing_view(views, 1000, 2000).collect()])
    counts = windowed.native_url_counts(box.stream(), "1 second", delay="2 seconds")
    run(runner.start_files(counts, box.path("out"), box.path("ckpt"), True))
    got = spark.read.parquet(box.path("out")).select("url", "pv", "start_ms", "end_ms").collect()
    assert multiset(got) == multiset(wm.url_views(views, 1000).collect())
    assert windowed.closing_view(views.limit(0), 1000, 2000).count() == 0


def test_counted_relay_reports_its_records(spark, sf001):
    from tidemark.sources import kafka
    from tidemark.sources.tables import topic_messages
    relayed = kafka.counted_relay(topic_messages(spark, sf001), "click-events", "relay")
    relayed.write.format("noop").mode("overwrite").save()
    assert relayed.count() == len({(r.partition, r.offset) for r in topic_messages(spark, sf001)
                                   .where("topic = 'click-events' AND value IS NOT NULL").collect()})


def test_notices_are_sent_when_due_and_survive_a_restart(spark):
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    views = [(n, user, "./x", 1000 + n) for n, user in enumerate(["Mary", "Bob", "Mary", "crawler"] * 5)]

    def run_until(count):
        query = notices.start_follow_up_notices(box.stream(), box.path("out"), box.path("ckpt"), after_ms=4_000)
        deadline = time.time() + 120
        while time.time() < deadline and query.exception() is None:
            if count(query):
                break
            time.sleep(0.5)
        query.stop()
        assert query.exception() is None

    box.add(views)
    run_until(lambda query: any(batch.numInputRows for batch in query.recentProgress))
    run_until(lambda query: path_exists(spark, box.path("out/_spark_metadata"))
              and spark.read.schema(notices.NOTICE_SCHEMA).parquet(box.path("out")).count() >= len(views))
    sent = spark.read.schema(notices.NOTICE_SCHEMA).parquet(box.path("out")).collect()
    assert sorted((row["seq"], row["user_name"]) for row in sent) == [(n, user) for n, user, _, _ in views]
    assert all(row["sent_ms"] >= row["due_ms"] == row["processed_ms"] + 4_000 for row in sent)


def test_notices_come_due_after_a_stop_between_batches(spark):
    # Made-up views; none arrives after the restart.
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    box.add([(0, "Mary", "./x", 1000), (1, "Bob", "./y", 2000)])

    def run_until(done):
        query = notices.start_follow_up_notices(box.stream(), box.path("out"), box.path("ckpt"), after_ms=12_000)
        deadline = time.time() + 60
        while time.time() < deadline and query.exception() is None and not done(query):
            time.sleep(0.2)
        query.stop()
        assert query.exception() is None

    def sent():
        return spark.read.schema(notices.NOTICE_SCHEMA).parquet(box.path("out"))

    run_until(lambda query: query.recentProgress and not query.status["isTriggerActive"])
    run_until(lambda query: sent().count() == 2)
    assert sorted((row["seq"], row["user_name"]) for row in sent().collect()) == [(0, "Mary"), (1, "Bob")]


def test_joined_streams_spread_a_user_and_pair_everything_once(spark):
    # Made-up views and purchases, one purchase delivered twice; the second run starts from the checkpoint.
    views = [(n, "crawler" if n % 3 else "Bob", "./x", 1000 + n) for n in range(60)]
    bought = [(1, "crawler", 5, 2.5, "EUR"), (1, "crawler", 5, 2.5, "EUR"), (2, "Bob", 9, None, "EUR"), (3, "Ann", 9, 1.0, "EUR")]
    seen, paid = Arrivals(spark, PAGE_VIEWS_SCHEMA), Arrivals(spark, PURCHASES_SCHEMA)
    for first in (0, 1):
        seen.add(views[first * 30:first * 30 + 30])
        paid.add(bought[first * 2:first * 2 + 2])
        run(per_user.start_join(seen.stream(), paid.stream(), seen.path("out"), seen.path("ckpt"), True))
    got = spark.read.schema(per_user.JOIN_SCHEMA).parquet(seen.path("out"))
    want = joins.views_with_purchases(spark.createDataFrame(views, PAGE_VIEWS_SCHEMA),
                                      spark.createDataFrame(bought, PURCHASES_SCHEMA))
    assert got.count() == 40 * 2 + 20
    assert multiset(got.collect()) == multiset(want.collect())


def test_joined_streams_keep_the_views_of_a_user_together(spark):
    # Made-up views without any purchase, so that the state holds nothing but views.
    seen, paid = Arrivals(spark, PAGE_VIEWS_SCHEMA), Arrivals(spark, PURCHASES_SCHEMA)
    seen.add([(n, "Mary" if n % 2 else None, "./x", 1000 + n) for n in range(200)])
    paid.add([])
    query = per_user.start_join(seen.stream(), paid.stream(), seen.path("out"), seen.path("ckpt"), True)
    run(query)
    kept = [op["numRowsTotal"] for batch in query.recentProgress for op in batch["stateOperators"]]
    assert kept and max(kept) < 10


def test_packed_views_hold_every_view_once_in_short_lists():
    # Made-up views; both bounds cut a user's views into several lists.
    views = [(["Mary", "Bob"][n % 3 == 0], n, None if n % 5 == 0 else f"./{n}") for n in range(100)]
    rows = pa.table(dict(zip(("user_name", "seq", "url"), zip(*views)))).to_batches(max_chunksize=20)
    packed = [row for batch in joins.make_packer("user_name", 2 * rows[0].nbytes, 7)(iter(rows)) for row in batch.to_pylist()]
    assert len(packed) < 40 and max(len(row["views"]) for row in packed) == 7
    assert sorted((row["user_name"], v["seq"], v["url"] or "") for row in packed for v in row["views"]) == sorted(
        (user, seq, url or "") for user, seq, url in views)


def test_users_sharing_a_state_keep_their_own_previous_views(spark, clicks):
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    box.add_chunks(clicks, 3)
    run(runner.start_files(per_user.previous_event_stream(box.stream(), groups=2), box.path("out"), box.path("ckpt"), True))
    got = spark.read.schema(per_user.PREVIOUS_SCHEMA).parquet(box.path("out"))
    assert multiset(got.collect()) == multiset(running.previous_event(spark.createDataFrame(clicks, PAGE_VIEWS_SCHEMA)).collect())


def test_periodic_counts_that_wait_for_the_end_store_each_view_once(spark, clicks):
    box = Arrivals(spark, PAGE_VIEWS_SCHEMA)
    for half in (clicks[:200], clicks[200:]):
        box.add_chunks(half, 2)
        run(per_user.start_periodic_user_pv(box.stream(), box.path("out"), box.path("state"), box.path("ckpt"), 10_000,
                                            None, True))
    kept = tables.read_batches(spark, box.path("state/arrived"), per_user.TIMES_SCHEMA)
    assert kept.agg(F.sum("n")).first()[0] == len(clicks)
    per_user.flush_periodic_user_pv(spark, box.path("out"), box.path("state"), 10_000)
    got = tables.read_batches(spark, box.path("out"), timers.PERIODIC_SCHEMA)
    assert multiset(got.collect()) == multiset(timers.periodic_user_pv(spark.createDataFrame(clicks, PAGE_VIEWS_SCHEMA)).collect())
