"""Change data capture: a table's snapshot plus its logged changes, and the table they describe.

Events have the envelope ``db, tbl, op, pos, ts_ms, before, after`` where ``op`` is ``r``
(snapshot read), ``c``, ``u`` or ``d``, ``pos`` is the log position (total order of changes)
and ``before`` / ``after`` are row images.  Snapshot rows come first, at position 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["db", "tbl", "op", "pos", "ts_ms", "before", "after"]


def snapshot_events(snapshot: DataFrame, db: str, tbl: str,
                    columns: Sequence[str] = ("id", "name")) -> DataFrame:
    """Snapshot rows as ``op = 'r'`` events at position 0 with no commit time."""
    image = F.struct(*[F.col(c) for c in columns])
    return snapshot.select(F.lit(db).alias("db"), F.lit(tbl).alias("tbl"),
                           F.lit("r").alias("op"), F.lit(0).cast("long").alias("pos"),
                           F.lit(None).cast("long").alias("ts_ms"),
                           F.lit(None).cast(image_type(snapshot, columns)).alias("before"),
                           image.alias("after"))


def image_type(snapshot: DataFrame, columns: Sequence[str]) -> str:
    fields = ",".join(f"{c}:{snapshot.schema[c].dataType.simpleString()}" for c in columns)
    return f"struct<{fields}>"


def listed(databases: Sequence[str], tables: Sequence[str]) -> Column:
    """Events of the listed databases and ``db.table`` names (exact comparison)."""
    qualified = F.concat_ws(".", F.col("db"), F.col("tbl"))
    return F.col("db").isin(list(databases)) & qualified.isin(list(tables))


def snapshot_table(tables: Sequence[str]) -> tuple[str, str]:
    """Database and name of the one listed table; a list of several is refused, since a single
    snapshot would leave the others without their first rows."""
    if len(tables) != 1:
        raise ValueError(f"a snapshot belongs to one table, but {len(tables)} are listed; "
                         "read each as a feed of its own")
    db, tbl = tables[0].split(".", 1)
    return db, tbl


def change_feed(snapshot: DataFrame, changes: DataFrame, databases: Sequence[str],
                tables: Sequence[str]) -> DataFrame:
    """The snapshot of the (single) listed table as events, then every logged change of the
    listed databases and tables, unchanged, repeated deliveries included."""
    snap = snapshot_events(snapshot, *snapshot_table(tables))
    return snap.unionByName(changes.where(listed(databases, tables)).select(*EVENT_COLUMNS))


def event_key(key: str = "id") -> Column:
    """An event's row key: from the after image, or from the before image where there is none."""
    return F.when(F.col("after").isNotNull(), F.col(f"after.{key}")).otherwise(F.col(f"before.{key}"))


def latest(events: DataFrame, *keys: str) -> DataFrame:
    """``keys, pos, op, after``: the event with the largest position per key.

    ``max_by`` is aggregated partially on the map side, so a row with many updates never
    gathers its history in one task.  Repeated deliveries have equal positions and equal
    content, so either copy may win.
    """
    event = F.max_by(F.struct("pos", "op", "after"), F.col("pos"))
    return events.groupBy(*keys).agg(event.alias("_e")).select(*keys, "_e.pos", "_e.op", "_e.after")


def telling_events(events: DataFrame, key: str = "id") -> DataFrame:
    """The events that say something about a row, with the row's ``_key``.

    Those without a key, and those other than deletes without an after image, are passed over.
    """
    return events.withColumn("_key", event_key(key)).where(
        F.col("_key").isNotNull() & ((F.col("op") == "d") | F.col("after").isNotNull()))


def latest_per_key(events: DataFrame, key: str = "id", within: Sequence[str] = ()) -> DataFrame:
    """``within, _key, pos, op, after``: the event that decides on each row, of each table if ``within``
    names the table's columns."""
    return latest(telling_events(events, key), *within, "_key")


def current_state(events: DataFrame, key: str = "id",
                  columns: Sequence[str] = ("id", "name")) -> DataFrame:
    """The table the events describe: per key the latest event decides; a delete leaves no
    row, otherwise its after image is the row (nulls kept)."""
    decided = latest_per_key(events, key)
    return decided.where(F.col("op") != "d").select(*[F.col(f"after.{c}").alias(c) for c in columns])
