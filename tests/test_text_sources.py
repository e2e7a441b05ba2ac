"""Reading log files as numbered lines, in batch and as a stream of arriving files."""

from __future__ import annotations

import os
import tempfile

from tidemark.sources.text import read_numbered_lines
from tidemark.streaming import runner, sources

# Log file contents made up for the test: a trailing line break, a carriage return, a
# byte-order mark, an empty line and a file without a final line break.
FILES = {
    "edge-00.log": "﻿user_name, url, ts_ms\na, ./x, 1000\r\n\nb, ./y, 2000\n",
    "edge-01.log": "c, ./z, 3000",
}
EXPECTED = {
    ("edge-00.log", 1, "﻿user_name, url, ts_ms"), ("edge-00.log", 2, "a, ./x, 1000\r"),
    ("edge-00.log", 3, ""), ("edge-00.log", 4, "b, ./y, 2000"), ("edge-01.log", 1, "c, ./z, 3000"),
}


def write_files(folder):
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)


def test_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    write_files(folder)
    got = {(os.path.basename(r.file_name), r.line_no, r.value)
           for r in read_numbered_lines(spark, folder).collect()}
    assert got == EXPECTED


def test_numbered_line_stream(spark):
    root = tempfile.mkdtemp(prefix="log-stream-")
    inbox = os.path.join(root, "in")
    os.makedirs(inbox)
    write_files(inbox)
    stream = sources.numbered_line_stream(spark, inbox)
    runner.finish(runner.start_files(stream, os.path.join(root, "out"),
                                     os.path.join(root, "ckpt"), available_now=True))
    got = {(os.path.basename(r.file_name), r.line_no, r.value)
           for r in spark.read.parquet(os.path.join(root, "out")).collect()}
    assert got == EXPECTED
