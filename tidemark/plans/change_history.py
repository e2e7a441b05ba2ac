"""What a table's change feed tells about the past: every version of each row, and where events were lost.

Both jobs look at each event beside the one before it for the same row.  A row with very many changes is
spread over order buckets of log positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordering import keyed_previous
from tidemark.plans.ingest_jobs import FEED_SQL, cdc_change_feed_job
from tidemark.sources import cdc

_EVENTS_SQL = f"""WITH {FEED_SQL},
events AS (
  SELECT DISTINCT CASE WHEN "after" IS NULL THEN "before".id ELSE "after".id END AS id, pos, op, ts_ms,
         "after".name AS name, "before" IS NOT NULL AS known, "before".name AS old_name
  FROM feed WHERE op = 'd' OR "after" IS NOT NULL)"""

USER_TABLE_HISTORY_SQL = f"""{_EVENTS_SQL},
followed AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY pos) AS valid_to_ms FROM events WHERE id IS NOT NULL)
SELECT id, pos, name, ts_ms AS valid_from_ms, valid_to_ms FROM followed WHERE op <> 'd'
"""

CHANGE_FEED_BREAKS_SQL = f"""{_EVENTS_SQL},
beside AS (
  SELECT *, coalesce(lag(op) OVER w <> 'd', false) AS there, lag(name) OVER w AS row_name
  FROM events WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY pos)),
judged AS (
  SELECT pos, id, op, CASE WHEN op = 'c' THEN CASE WHEN there THEN 'exists' END
                           WHEN NOT there THEN 'missing'
                           WHEN known AND old_name IS DISTINCT FROM row_name THEN 'differs' END AS problem
  FROM beside WHERE op <> 'r')
SELECT * FROM judged WHERE problem IS NOT NULL
"""


def _beside_previous(events: DataFrame) -> DataFrame:
    """Each telling event once, as ``id, pos, op, ts_ms, name, before``, with its row's previous event (``prev_``)."""
    once = cdc.telling_events(events).dropDuplicates(["_key", "pos"])
    flat = once.select(F.col("_key").alias("id"), "pos", "op", "ts_ms", F.col("after.name").alias("name"), "before")
    return keyed_previous(flat, "id", "pos", ["op", "ts_ms", "name"])


def row_versions(events: DataFrame) -> DataFrame:
    """``id, pos, name, valid_from_ms, valid_to_ms``: every version of each row.

    An event other than a delete starts a version, and the row's next event ends it.  Versions that still
    hold have no end, those of the snapshot no start.
    """
    ended = _beside_previous(events).where("prev_pos is not null and prev_op <> 'd'").select(
        "id", F.col("prev_pos").alias("pos"), F.col("prev_name").alias("name"),
        F.col("prev_ts_ms").alias("valid_from_ms"), F.col("ts_ms").alias("valid_to_ms"))
    last = F.max_by(F.struct("pos", "op", F.col("after.name").alias("name"), "ts_ms"), "pos").alias("last")
    current = cdc.telling_events(events).groupBy("_key").agg(last).where("last.op <> 'd'").select(
        F.col("_key").alias("id"), "last.pos", "last.name", F.col("last.ts_ms").alias("valid_from_ms"),
        F.lit(None).cast("long").alias("valid_to_ms"))
    return ended.unionByName(current)


def feed_breaks(events: DataFrame) -> DataFrame:
    """``pos, id, op, problem``: changes that don't fit the row that earlier events left.

    ``exists``: an insert of a row that is there; ``missing``: another change of one that isn't;
    ``differs``: the image before the change has another name than the row.
    """
    there = F.coalesce(F.col("prev_op") != "d", F.lit(False))
    other = F.col("before").isNotNull() & ~F.col("before.name").eqNullSafe(F.col("prev_name"))
    problem = (F.when(F.col("op") == "c", F.when(there, "exists")).when(~there, "missing").when(other, "differs"))
    return (_beside_previous(events).where("op <> 'r'").select("pos", "id", "op", problem.alias("problem"))
            .where("problem is not null"))


def user_table_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each row of the user table."""
    return row_versions(cdc_change_feed_job(spark, tables_dir))


def change_feed_breaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the user table's change feed lost events."""
    return feed_breaks(cdc_change_feed_job(spark, tables_dir))
