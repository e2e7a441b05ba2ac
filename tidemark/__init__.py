"""tidemark: event-time clickstream analytics on Spark DataFrames and Structured Streaming.

Page views and unique visitors per event-time window, top-N URL rankings, running per-user
metrics, event-time timers, late-data auditing and correction, stream joins and word counts,
with ingestion from log files, message-queue records and change feeds.

Every operator is a plain ``DataFrame -> DataFrame`` function whose column names and durations
are parameters.  Arrival order is always an explicit column (``seq`` for page views), never the
physical order of rows.
"""

__version__ = "0.1.0"
