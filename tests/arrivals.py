"""A folder that files arrive in, for tests of streams."""

from __future__ import annotations

import os
import tempfile
import time

from tidemark.streaming import sources


class Arrivals:
    """A folder that receives Parquet files one at a time, oldest first."""

    def __init__(self, spark, schema):
        self.spark, self.schema = spark, schema
        self.root = tempfile.mkdtemp(prefix="arrivals-")
        self.inbox = os.path.join(self.root, "in")
        self.count = 0

    def add(self, rows):
        staging = os.path.join(self.root, f"staging-{self.count}")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.makedirs(self.inbox, exist_ok=True)
        target = os.path.join(self.inbox, f"arrival-{self.count:04d}.parquet")
        os.link(os.path.join(staging, part), target)
        stamp = time.time() - 1000 + self.count
        os.utime(target, (stamp, stamp))
        self.count += 1

    def add_chunks(self, rows, chunks):
        size = -(-len(rows) // chunks)
        for i in range(0, len(rows), size):
            self.add(rows[i:i + size])

    def stream(self):
        return sources.parquet_stream(self.spark, self.inbox, self.schema)

    def path(self, name):
        return os.path.join(self.root, name)
