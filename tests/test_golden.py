"""Small hand-built inputs with known results: ties, millisecond boundaries, bad lines."""

from __future__ import annotations

import pytest

from tidemark.functions.parse import parse_click_lines
from tidemark.functions.ratio import float_ratio_text
from tidemark.functions.timefmt import date_text, event_time_text
from tidemark.functions.tokens import tokenize_lines
from tidemark.functions.utf8 import decode_utf8_lenient
from tidemark.operators import lateness, running, timers, window_metrics as wm, wordcount
from tidemark.operators.joins import views_with_purchases
from tidemark.sources import cdc

CLICKS = [(0, "Mary", "./home", 1000), (1, "Alice", "./cart", 2000),
          (2, "Bob", "./prod?id=100", 3000), (3, "Bob", "./cart", 4000),
          (4, "Bob", "./home", 5000), (5, "Mary", "./cart", 6000)]
CLICK_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.createDataFrame(CLICKS, CLICK_SCHEMA)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_running_metrics(clicks):
    assert rows(running.user_pv_running(clicks), "seq", "pv") == [
        (0, 1), (1, 1), (2, 1), (3, 2), (4, 3), (5, 2)]
    assert rows(running.most_active_user(clicks), "seq", "user_name", "pv") == [
        (0, "Mary", 1), (1, "Alice", 1), (2, "Bob", 1), (3, "Bob", 2), (4, "Bob", 3),
        (5, "Bob", 3)]
    assert rows(running.previous_event(clicks), "seq", "prev_url", "prev_ts_ms") == [
        (0, None, None), (1, None, None), (2, None, None), (3, "./prod?id=100", 3000),
        (4, "./cart", 4000), (5, "./home", 1000)]


def test_follow_ups_and_periodic(clicks):
    assert rows(timers.user_follow_ups(clicks), "user_name", "fire_ms") == [
        ("Alice", 10999), ("Bob", 11999), ("Bob", 12999), ("Bob", 13999), ("Mary", 14999)]
    assert rows(timers.periodic_user_pv(clicks), "user_name", "fire_ms", "pv") == [
        ("Alice", 12000, 1), ("Bob", 13000, 3), ("Mary", 11000, 2)]


def test_periodic_counts_clicks_up_to_each_firing(spark):
    df = spark.createDataFrame([(0, "a", "u", 1000), (1, "b", "u", 2000), (2, "a", "u", 11000),
                                (3, "a", "u", 11001), (4, "b", "u", 12001),
                                (5, "a", "u", 40000)], CLICK_SCHEMA)
    assert rows(timers.periodic_user_pv(df), "user_name", "fire_ms", "pv") == [
        ("a", 11000, 2), ("a", 21001, 3), ("a", 50000, 4), ("b", 12000, 1), ("b", 22001, 2)]


def test_windows(clicks):
    assert rows(wm.url_views(clicks, 1000), "pv") == [(1,)] * 6
    assert rows(wm.uv_pv(clicks, 10_000), "start_ms", "uv", "pv") == [(0, 3, 6)]
    assert rows(wm.views_per_visitor(clicks, 10_000, 2_000), "start_ms", "ratio") == [
        (-8000, "1.00"), (-6000, "1.00"), (-4000, "1.67"), (-2000, "2.00"), (0, "2.00"),
        (2000, "1.67"), (4000, "1.50"), (6000, "1.00")]
    assert rows(wm.mean_event_time(clicks, 10_000, 2_000), "user_name", "mean_ms") == [
        ("Alice", 2000), ("Bob", 4000), ("Mary", 3500)]


def test_top_urls_ties_and_negative_starts(clicks):
    got = rows(wm.top_urls(clicks, 2, 10_000, 5_000), "start_ms", "rnk", "url", "pv")
    assert got == [(-5000, 1, "./cart", 2), (-5000, 2, "./home", 1),
                   (0, 1, "./cart", 3), (0, 2, "./home", 2),
                   (5000, 1, "./cart", 1), (5000, 2, "./home", 1)]
    hist = {r.start_ms: [(e.url, e.pv) for e in r.urls]
            for r in wm.url_histogram(clicks, 10_000).collect()}
    assert hist == {0: [("./cart", 3), ("./home", 2), ("./prod?id=100", 1)]}
    report = wm.window_report(wm.top_urls(clicks, 2, 10_000, 5_000)).where("start_ms = 0")
    assert report.first().report == ("window 1970-01-01 00:00:00.0 to 1970-01-01 00:00:10.0: "
                                     "No.1 url=./cart pv=3; No.2 url=./home pv=2")


def test_window_with_fewer_urls_than_n(spark):
    df = spark.createDataFrame([(0, "u", "./a", 1000), (1, "u", None, 1500)], CLICK_SCHEMA)
    assert rows(wm.top_urls(df, 2, 10_000, 5_000), "start_ms", "rnk", "url") == [
        (-5000, 1, "./a"), (0, 1, "./a")]


def test_late_rows_leave_only_their_closed_windows(spark):
    # seq 2 arrives after a row at exactly the end of its first window.
    df = spark.createDataFrame([(0, "u", "./a", 1000), (1, "u", "./b", 5000),
                                (2, "u", "./a", 4999)], CLICK_SCHEMA)
    got = rows(wm.url_views(df, 5000, 5000), "url", "start_ms", "pv")
    assert got == [("./a", 0, 1), ("./b", 5000, 1)]
    got = rows(wm.url_views(df, 10_000, 5_000), "url", "start_ms", "pv")
    assert got == [("./a", -5000, 1), ("./a", 0, 2), ("./b", 0, 1), ("./b", 5000, 1)]


LATE = [(0, 1000), (1, 11999), (2, 9999), (3, 12000), (4, 5000), (5, 71999), (6, 6000),
        (7, 72000), (8, 7000), (9, 25000)]


def test_late_data_statuses_and_revisions(spark):
    df = spark.createDataFrame([(s, "u", "./a", t) for s, t in LATE], CLICK_SCHEMA)
    audit = rows(lateness.lateness_audit(df), "seq", "status")
    assert [s for _, s in audit] == ["on_time"] * 4 + ["late_update", "on_time", "late_update",
                                                        "on_time", "too_late", "late_update"]
    statused = lateness.with_lateness(df)
    assert rows(lateness.url_views_with_lateness(statused), "start_ms", "revision", "pv") == [
        (0, 0, 2), (0, 1, 3), (0, 2, 4), (10000, 0, 2), (20000, 1, 1), (70000, 0, 2)]
    assert rows(lateness.too_late_rows(statused), "seq") == [(8,)]
    first = lateness.lateness_audit(df).where("seq = 0").first()
    assert first.watermark_ms is None and first.window_end_ms == 10000


def test_words(spark):
    lines = spark.createDataFrame([("d", 1, "hello world"), ("d", 2, "hello flink"),
                                   ("d", 3, "hello java")], "doc_name string, line_no bigint, value string")
    assert rows(wordcount.word_count(lines), "word", "n") == [
        ("flink", 1), ("hello", 3), ("java", 1), ("world", 1)]
    assert rows(wordcount.word_count_running(lines), "word", "n") == [
        ("flink", 1), ("hello", 1), ("hello", 2), ("hello", 3), ("java", 1), ("world", 1)]


def test_running_trace_spans_several_chunks(spark):
    lines = spark.createDataFrame([("d", i, "x x x") for i in range(5)],
                                  "doc_name string, line_no bigint, value string")
    got = rows(wordcount.word_count_running(lines, chunk=4), "n")
    assert got == [(i,) for i in range(1, 16)]


@pytest.mark.parametrize("line,tokens", [
    ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), (" ", []),
    ("   ", []), ("a\tb", ["a\tb"]), ("a b 　", ["a b", "　"]),
])
def test_tokenizer_edges(spark, line, tokens):
    df = spark.createDataFrame([("d", 1, line)], "doc_name string, line_no bigint, value string")
    got = [(r.pos, r.word) for r in tokenize_lines(df).orderBy("pos").collect()]
    assert got == list(enumerate(tokens))


def test_join_is_inner_and_multiplies(spark):
    views = spark.createDataFrame([(1, "a", "./x", 1000), (2, "b", "./y", 2000),
                                   (3, "a", "./z", 3000), (4, "lonely", "./q", 1)], CLICK_SCHEMA)
    buys = spark.createDataFrame([(10, "a", 3000, 1.0, "EUR"), (11, "b", 4000, None, "EUR"),
                                  (12, "b", 5000, -2.0, "usd"), (13, "a", 6000, 3.0, "EUR"),
                                  (14, "nobody", 7000, 1.0, "EUR")],
                                 "purchase_id bigint, user_name string, ts_ms bigint, amount double, currency string")
    got = rows(views_with_purchases(views, buys), "user_name", "seq", "purchase_id", "amount")
    assert got == [("a", 1, 10, 1.0), ("a", 1, 13, 3.0), ("a", 3, 10, 1.0), ("a", 3, 13, 3.0),
                   ("b", 2, 11, None), ("b", 2, 12, -2.0)]


# Log lines made up for the test, most of them deliberately malformed.
@pytest.mark.parametrize("line,expected", [
    ("u, ./a, 1000", ("u", "./a", 1000, None)),
    ("u,a,5,extra", ("u", "a", 5, None)),
    (",,+7", ("", "", 7, None)),
    ("u,a", (None, None, None, "missing_field")),
    ("u,a,x", (None, None, None, "bad_number")),
    ("u,a,1.5", (None, None, None, "bad_number")),
    ("u,a,5\r", ("u", "a", 5, None)),
    ("u,a,\r", (None, None, None, "bad_number")),
    ("u,a,,,", (None, None, None, "missing_field")),
    ("", (None, None, None, "missing_field")),
    ("  u \t, ./b ,  -12  ", ("u", "./b", -12, None)),
    ("﻿u,a,5", ("﻿u", "a", 5, None)),
    ("u,a,9223372036854775807", ("u", "a", 9223372036854775807, None)),
    ("u,a,9223372036854775808", (None, None, None, "bad_number")),
    ("u,a,１２", (None, None, None, "bad_number")),
    ("user_name, url, ts_ms", (None, None, None, "bad_number")),
])
def test_parse_click_lines(spark, line, expected):
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, value string")
    r = parse_click_lines(df).first()
    assert (r.user_name, r.url, r.ts_ms, r.reject_reason) == expected


def test_time_text_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1000,), (1050,), (1234,), (1655194440070,)], "ms bigint")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [(r.t, r.d) for r in df.select(event_time_text("ms").alias("t"),
                                             date_text("ms").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [t for t, _ in got] == ["1970-01-01 00:00:01.0", "1970-01-01 00:00:01.05",
                                   "1970-01-01 00:00:01.234", "2022-06-14 08:14:00.07"]
    assert got[3][1] == "Tue Jun 14 08:14:00 UTC 2022"


def test_float_ratio_rounds_half_even_on_the_float(spark):
    df = spark.createDataFrame([(9, 8), (11, 8), (41, 40), (43, 40), (5, 3)], "p bigint, u bigint")
    got = [r.r for r in df.select(float_ratio_text("p", "u").alias("r")).collect()]
    assert got == ["1.12", "1.38", "1.02", "1.08", "1.67"]


def test_lenient_utf8(spark):
    # Byte strings made up for the test, with truncated and invalid sequences.
    samples = [b"ok\xe4\xbd", "你好".encode(), b"a\xff\xfeb", b"\xf0\x9f\x98", b"x\xed\xa0\x80y", None]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    got = [r.s for r in df.select(decode_utf8_lenient("v").alias("s")).collect()]
    assert got == [None if s is None else s.decode("utf-8", "replace") for s in samples]


def test_change_feed_current_state(spark):
    image = "struct<id:bigint,name:string>"
    schema = f"db string, tbl string, op string, pos bigint, ts_ms bigint, before {image}, after {image}"
    snapshot = spark.createDataFrame([(1, "ann"), (2, "ben")], "id bigint, name string")
    changes = [("test", "user_info", "u", 1, 10, (1, "ann"), (1, "anna")),
               ("test", "user_info", "d", 2, 20, (2, "ben"), None),
               ("test", "user_info", "c", 3, 30, None, (3, "cy")),
               ("test", "user_orders", "c", 4, 40, None, (9, "other table")),
               ("test_shadow", "user_info", "c", 5, 50, None, (8, "other db"))]
    feed = cdc.change_feed(snapshot, spark.createDataFrame(changes, schema), ["test"],
                           ["test.user_info"])
    assert feed.count() == 5
    assert rows(cdc.current_state(feed), "id", "name") == [(1, "anna"), (3, "cy")]
    # Repeated and reordered deliveries change nothing.
    noisy = spark.createDataFrame(list(reversed(changes)) * 2, schema)
    feed2 = cdc.change_feed(snapshot, noisy, ["test"], ["test.user_info"])
    assert rows(cdc.current_state(feed2), "id", "name") == [(1, "anna"), (3, "cy")]
