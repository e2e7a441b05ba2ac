"""Queries without an exact SQL statement: sketches within their stated error of the exact
results, redistribution laws, and message-queue transforms against a plain Python model."""

from __future__ import annotations

import collections
import datetime
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark.operators import windows
from tidemark.plans import approx_jobs, ingest_jobs, partition_jobs, text_jobs, window_jobs

from comparing import duck, multiset


def test_approx_uv_within_ten_percent_or_one(spark, sf001):
    exact = {r[0]: (r[2], r[3]) for r in duck(window_jobs.UV_PV_TUMBLING_SQL, sf001)}
    got = approx_jobs.approx_uv_tumbling_job(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        uv, pv = exact[r.start_ms]
        assert r.pv == pv
        assert abs(r.uv_est - uv) <= (1 if uv < 10 else 0.1 * uv)


def test_approx_ratio_within_ten_percent(spark, sf001):
    exact = {r[0]: (r[2], r[3]) for r in duck(window_jobs.PV_PER_UV_SLIDING_SQL, sf001)}
    got = approx_jobs.approx_pv_per_uv_sliding_job(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        pv, uv = exact[r.start_ms]
        assert r.pv == pv and abs(r.ratio_est - pv / uv) <= 0.1 * pv / uv


def test_approx_top_urls_error_bounds(spark, sf001):
    counts = collections.defaultdict(dict)
    for url, pv, start, _ in duck(window_jobs.URL_VIEW_COUNT_SLIDING_SQL, sf001):
        counts[start][url] = pv
    got = collections.defaultdict(list)
    for r in approx_jobs.approx_top_urls_job(spark, sf001).collect():
        got[r.start_ms].append(r)
    assert set(got) == set(counts)
    for start, per_url in counts.items():
        total = sum(per_url.values())
        nth = sorted(per_url.values(), reverse=True)[min(2, len(per_url)) - 1]
        rows = got[start]
        assert len(rows) == min(2, len(per_url))
        assert sorted(r.rnk for r in rows) == list(range(1, len(rows) + 1))
        for r in rows:
            assert abs(r.pv_est - per_url[r.url]) <= 0.001 * total
            assert per_url[r.url] >= nth - 0.002 * total


def test_approx_distinct_words_within_five_percent(spark, sf001):
    exact = len(duck(text_jobs.BATCH_WORD_COUNT_SQL, sf001))
    est = text_jobs.approx_distinct_words_job(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("job", [partition_jobs.rebalance_round_robin_job,
                                 partition_jobs.random_redistribute_job,
                                 partition_jobs.partition_by_key_job])
def test_redistribution_keeps_every_row_once(spark, sf001, job):
    df = job(spark, sf001)
    rows = df.collect()
    views = duck("SELECT seq, user_name, url, ts_ms FROM page_views", sf001)
    assert collections.Counter(tuple(r)[:4] for r in rows) == collections.Counter(views)
    sizes = collections.Counter(r.part_id for r in rows)
    assert set(sizes) <= set(range(4))
    # part_id is where the row physically is.
    physical = df.rdd.mapPartitionsWithIndex(
        lambda i, it: [all(r.part_id == i for r in it)]).collect()
    assert all(physical)
    if job is partition_jobs.rebalance_round_robin_job:
        assert max(sizes.values()) - min(sizes.values()) <= 1
    if job is partition_jobs.random_redistribute_job:
        assert all(abs(n - len(rows) / 4) <= 0.05 * len(rows) / 4 for n in sizes.values())
        again = {r.seq: r.part_id for r in job(spark, sf001).collect()}
        assert again == {r.seq: r.part_id for r in rows}
    if job is partition_jobs.partition_by_key_job:
        per_user = collections.defaultdict(set)
        for r in rows:
            per_user[r.user_name].add(r.part_id)
        assert all(len(parts) == 1 for parts in per_user.values())


def records(tables_dir):
    con = duckdb.connect()
    return con.execute(f"""SELECT topic, "partition", "offset", "timestamp", key, value
                           FROM read_parquet('{tables_dir}/topic_messages.parquet')""").fetchall()


def unique_records(tables_dir, topic):
    once = {}
    for t, p, o, ts, k, v in records(tables_dir):
        if t == topic:
            once[(p, o)] = (ts, k, v)
    return once


def test_values_read_and_sink_records(spark, sf001):
    once = unique_records(sf001, "click-events")
    want = {(p, o, v.decode("utf-8", "replace")) for (p, o), (_, _, v) in once.items()
            if v is not None}
    got = {tuple(r) for r in ingest_jobs.kafka_values_read_job(spark, sf001).collect()}
    assert got == want
    sink = ingest_jobs.kafka_sink_write_job(spark, sf001).collect()
    assert len(sink) == len(want)
    assert collections.Counter((bytes(r.key), bytes(r.value)) for r in sink) == collections.Counter(
        (v.encode(), v.encode()) for _, _, v in want)
    assert {r.topic for r in sink} == {"click-events-out"}


def test_consumer_scan(spark, sf001):
    once = unique_records(sf001, "greetings")
    got = {(r.partition, r.offset): r for r in ingest_jobs.kafka_consumer_scan_job(spark, sf001).collect()}
    assert set(got) == set(once)
    for key, (ts, _, value) in once.items():
        r = got[key]
        assert r.value == (None if value is None else value.decode("utf-8", "replace"))
        utc = ts.astimezone(datetime.timezone.utc)
        assert r.ts_text == utc.strftime("%a %b %d %H:%M:%S UTC %Y")


def parse_line(line):
    """Plain-Python statement of the click-line rules."""
    fields = line.rstrip(",").split(",") if line.rstrip(",") else [""]
    if len(fields) < 3:
        return None
    strip = "".join(chr(c) for c in range(0x21))
    user, url, number = (f.strip(strip) for f in fields[:3])
    body = number[1:] if number[:1] in "+-" and number else number
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(number)
    if not -(1 << 63) <= value < (1 << 63):
        return None
    return user, url, value


def test_click_top_urls_from_records(spark, sf001):
    once = unique_records(sf001, "click-events")
    counts = collections.Counter()
    for (_, _, v) in once.values():
        if v is None:
            continue
        parsed = parse_line(v.decode("utf-8", "replace"))
        if parsed is None:
            continue
        _, url, ts = parsed
        last = ts - ts % 5000
        for start in (last, last - 5000):
            counts[(start, url)] += 1
    windows = collections.defaultdict(list)
    for (start, url), pv in counts.items():
        windows[start].append((-pv, url))
    want = set()
    for start, entries in windows.items():
        for rank, (neg, url) in enumerate(sorted(entries)[:2], 1):
            want.add((start, start + 10000, url, -neg, rank))
    got = {tuple(r) for r in ingest_jobs.kafka_click_top_urls_job(spark, sf001).collect()}
    assert got == want


def test_landing_records_twice_adds_nothing(spark, sf001):
    import tempfile
    from tidemark.plans.ingest_jobs import land_records
    from tidemark.sources.tables import topic_messages
    path = tempfile.mkdtemp(prefix="landed-") + "/records"
    first = land_records(topic_messages(spark, sf001), path).count()
    again = land_records(topic_messages(spark, sf001), path).count()
    distinct = duck('SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" '
                    'FROM topic_messages)', sf001)[0][0]
    assert first == again == distinct


def test_jdbc_statement_keeps_column_order_and_predicate():
    from tidemark.sources.jdbc import select_statement
    assert select_statement("user_info", ["name", "id"]) == "SELECT name, id FROM user_info"
    assert (select_statement("user_info", ["id", "name"], "id > 10 AND name IS NOT NULL")
            == "SELECT id, name FROM user_info WHERE id > 10 AND name IS NOT NULL")
    assert select_statement("t", ["id"], "   ") == "SELECT id FROM t"


@pytest.mark.parametrize("size, slide, delay", [(10_000, 3_000, 0), (7_000, 2_000, 2_500), (5_000, 5_000, 1_000), (3_000, 4_000, 0)])
def test_visitors_by_ranges_match_expanded_rows(spark, monkeypatch, size, slide, delay):
    """Made-up views of few users, so that their windows overlap, in spans of few windows."""
    monkeypatch.setattr(windows, "WINDOWS_PER_SPAN", 2)
    rng = random.Random(size)
    views = [(n, rng.choice(["a", "b", "c", None]), "./x", -20_000 + 300 * n - rng.choice([0, 0, 900, 20_000]))
             for n in range(400)]
    rows = spark.createDataFrame(views, "seq bigint, user_name string, url string, ts_ms bigint")
    expanded = windows.counted_window_rows(rows, size, slide, delay).groupBy("start_ms", "end_ms").agg(
        F.count_distinct("user_name").alias("uv"), F.count("*").alias("pv"))
    for views in (rows, windows.with_seen_max(rows)):
        assert multiset(windows.site_uv_pv(views, size, slide, delay).collect()) == multiset(expanded.collect())
