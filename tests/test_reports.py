"""Reports and corrections on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import os

import pytest

from tidemark.operators.wordcount import word_count
from tidemark.plans import change_history, corrections, daily_report, late_data, shop_jobs
from tidemark.sources.tables import (CLICK_LOG_SCHEMA, PAGE_VIEWS_SCHEMA, PURCHASES_SCHEMA, TOPIC_MESSAGES_SCHEMA,
                                     USER_CHANGES_SCHEMA)
from tidemark.sources.text import read_lines

from comparing import assert_same_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_late_views_correct_only_the_days_they_fall_on(spark, tmp_path):
    day = corrections.DAY_MS
    views = spark.createDataFrame([(1, "a", "./x", 1000), (2, "a", "./x", day + 1000), (3, "a", "./y", 2 * day),
                                   (4, "a", "./x", 2000), (5, "a", "./z", 3000), (6, "a", None, 4000)], PAGE_VIEWS_SCHEMA)
    table, wrong = str(tmp_path / "views"), str(tmp_path / "wrong")
    corrections.publish_url_views(views, table)
    days = [f"{table}/day_ms={n * day}" for n in range(3)]
    before = [sorted(os.listdir(folder)) for folder in days]
    found = corrections.correct_url_views(views, table, wrong)
    assert rows(found) == [("./x", 0, 10_000, 1, 2), ("./z", 0, 10_000, 0, 1)]
    after = [sorted(os.listdir(folder)) for folder in days]
    assert after[0] != before[0] and after[1:] == before[1:]
    assert rows(spark.read.parquet(table).where("day_ms = 0").select("url", "pv")) == [("./x", 2), ("./z", 1)]
    assert corrections.correct_url_views(views, table, wrong).count() == 0


def test_daily_report_counts_each_line_and_record_once(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "ann, ./x, 1000"), ("f", 1, "ann, ./x, 1000"), ("f", 2, "ann, ./x, 1000"),
                                   ("f", 3, "bad"), ("g", 1, ",,-5")], CLICK_LOG_SCHEMA)
    record = ("click-events", 0, 7, None, 0, None, bytearray(b"bob, ./x, 2000"))
    records = spark.createDataFrame([record, record, (*record[:2], 8, *record[3:6], None), ("other", *record[1:])],
                                    TOPIC_MESSAGES_SCHEMA)
    report = daily_report.run_daily_report(lines, records, str(tmp_path))
    assert rows(report) == [(-corrections.DAY_MS, "", 1, 1), (0, "./x", 3, 2)]
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(rejected) == [("f", 3, None, None, "missing_field")]


def test_daily_report_of_log_files_matches_sql(spark, odd, tmp_path):
    none = spark.createDataFrame([], TOPIC_MESSAGES_SCHEMA)
    lines = spark.read.parquet(os.path.join(odd, "click_log.parquet"))
    assert_same_rows(daily_report.run_daily_report(lines, none, str(tmp_path)), daily_report.DAILY_LOG_REPORT_SQL, odd)


def test_one_impossible_time_neither_stops_the_job_nor_makes_others_late(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "b,./y,9223372036854775807"), ("f", 2, "b,./y,-9223372036854775808"),
                                   ("f", 3, "a,./x,1000")], CLICK_LOG_SCHEMA)
    assert rows(late_data.run_late_data_job(lines, str(tmp_path))) == [("./x", 0, 10_000, 0, 1)]
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {row["reject_reason"] for row in rejected.collect()} == {"time_out_of_range"} and rejected.count() == 2


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "a.txt").write_bytes("﻿one two\r\n﻿one\rtwo\r\r\n\n".encode())
    (tmp_path / "sub" / "b.txt").write_bytes(b"two  one ")
    found = {row["word"]: row["n"] for row in word_count(read_lines(spark, str(tmp_path))).collect()}
    assert found == {"one": 2, "two": 2, "﻿one\rtwo\r": 1, "": 2}


def test_large_text_files_are_split(spark, tmp_path):
    (tmp_path / "large.txt").write_bytes(b"\xef\xbb\xbf" + b"some words\r\n" * 40_000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines = read_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 4
        assert rows(word_count(lines)) == [("some", 40_000), ("words", 40_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.fixture(scope="module")
def feed(spark):
    def event(op, pos, before, after):
        return "test", "user_info", op, pos, pos, before and (1, before), after and (1, after)
    return spark.createDataFrame([event("r", 0, None, "ann"), event("u", 10, "bob", "anna"), event("d", 20, "anna", None),
                                  event("d", 25, "anna", None), event("c", 30, None, "eve"), event("c", 35, None, "eve"),
                                  event("c", 35, None, "eve"), event("u", 40, "eve", None)], USER_CHANGES_SCHEMA)


def test_row_versions_and_feed_breaks(feed):
    assert rows(change_history.row_versions(feed)) == sorted(
        [(1, 0, "ann", 0, 10), (1, 10, "anna", 10, 20), (1, 30, "eve", 30, 35), (1, 35, "eve", 35, None)], key=str)
    assert rows(change_history.feed_breaks(feed)) == [
        (10, 1, "u", "differs"), (25, 1, "d", "missing"), (35, 1, "c", "exists")]


def test_page_flow_and_funnel(spark):
    views = spark.createDataFrame([(1, "u", "a", 0), (2, "u", "b", 10), (3, "u", "a", 40), (4, "u", "b", 60), (9, "u", "b", 60),
                                   (5, "u", "c", 3_600_000)], PAGE_VIEWS_SCHEMA)
    assert rows(shop_jobs.page_flow(views)) == [("a", "b", 2, 10), ("b", "a", 1, 30)]
    views = spark.createDataFrame([(1, "u", "./cart", 1), (2, "u", "./prod?id=1", 2), (3, "v", "./prod?id=1", 2),
                                   (4, "v", "./cart", 2)], PAGE_VIEWS_SCHEMA)
    bought = spark.createDataFrame([(1, "u", 3, 1.0, "EUR"), (2, "v", 2, None, "EUR"), (3, "v", 9, -1.0, "EUR")],
                                   PURCHASES_SCHEMA)
    assert rows(shop_jobs.purchase_funnel(views, bought)) == [(0, 2, 1, 1)]
