"""Tables described by a change feed: as a batch job, and as copies kept current by a stream."""

from __future__ import annotations

import os
import random

import pytest

from tidemark.sources import cdc
from tidemark.sources.tables import USER_CHANGES_SCHEMA
from tidemark.streaming import ingest, keyed_copy, runner

from arrivals import Arrivals

USERS = "test.user_info"


def test_one_listed_table_names_its_snapshot():
    assert cdc.snapshot_table([USERS]) == ("test", "user_info")


@pytest.mark.parametrize("tables", [[], [USERS, "test.orders"]])
def test_tables_without_a_snapshot_are_refused(tables):
    with pytest.raises(ValueError, match="one table"):
        cdc.snapshot_table(tables)


def change(op, pos, before, after, tbl="user_info"):
    return "test", tbl, op, pos, pos, before, after


def test_current_state_passes_over_events_that_tell_nothing(spark):
    snapshot = spark.createDataFrame([(1, "ann"), (2, "ben")], "id bigint, name string")
    changes = [change("u", 10, (1, "ann"), (1, "anna")), change("d", 20, (2, "ben"), None),
               change("c", 30, None, (3, "cy")), change("u", 40, (1, "anna"), None),
               change("u", 50, (3, "cy"), (None, "lost")), change("d", 60, None, None)]
    feed = cdc.change_feed(snapshot, spark.createDataFrame(changes, USER_CHANGES_SCHEMA), ["test"], [USERS])
    assert sorted(tuple(row) for row in cdc.current_state(feed).collect()) == [(1, "anna"), (3, "cy")]


def plain_copies(snapshots, changes):
    """Each table's rows after its changes, applied in the order of their positions."""
    rows = {(name, row[0]): row[1] for name, table in snapshots.items() for row in table}
    for db, tbl, op, _, _, before, after in sorted(changes, key=lambda event: event[3]):
        key = f"{db}.{tbl}", (after or before or (None,))[0]
        if key[0] in snapshots and key[1] is not None and (op == "d" or after):
            rows.pop(key, None)
            if op != "d":
                rows[key] = after[1]
    return sorted((*name.split("."), row_id, value) for (name, row_id), value in rows.items())


def test_copies_of_several_tables_survive_a_restart(spark, monkeypatch):
    """Changes made up at random, delivered out of order and partly twice."""
    monkeypatch.setattr(keyed_copy, "PART_ROWS", 10)
    rng = random.Random(3)
    snapshots = {USERS: [(n, f"u{n}") for n in range(40)] + [(7, "u7")], "test.orders": [(n, f"o{n}") for n in range(9)],
                 "test.empty": []}
    changes = []
    for pos in range(1, 200):
        row = rng.randrange(60), rng.choice(["x", "y", None])
        tbl = rng.choice(["user_info", "orders", "empty", "unlisted"])
        changes.append(change(*rng.choice([("c", pos, None, row), ("u", pos, row, row), ("d", pos, row, None),
                                           ("u", pos, row, None)]), tbl))
    delivered = changes + rng.sample(changes, 20)
    rng.shuffle(delivered)
    frames = {name: spark.createDataFrame(rows, "id bigint, name string") for name, rows in snapshots.items()}
    box = Arrivals(spark, USER_CHANGES_SCHEMA)
    for part in (delivered[:90], delivered[90:]):
        box.add_chunks(part, 3)
        runner.finish(ingest.start_table_copies(spark, frames, box.stream(), box.path("copies"), box.path("ckpt"), True))
    copies = ingest.copied_tables(spark, box.path("copies"), list(snapshots))
    assert sorted(tuple(row) for row in copies.collect()) == plain_copies(snapshots, changes)
    # A run removes the versions it made and replaced, but for those of its last batches.
    index = os.listdir(box.path(f"copies/{USERS}/index"))
    assert sorted(index) == [f"version={n}" for n in (0, 2, 3, 5, 6)]


def test_a_batch_rewrites_only_what_it_touches_and_can_be_replayed(spark, tmp_path):
    root = str(tmp_path)
    state = "_key bigint, pos bigint, op string, after struct<id:bigint,name:string>"
    keyed_copy.load_once(spark.createDataFrame([(n, 0, "r", (n, "old")) for n in range(100)], state), root, parts=8)
    keyed_copy.load_once(spark.createDataFrame([(1, 0, "r", (1, "ignored"))], state), root)
    changes = spark.createDataFrame([(5, 9, "u", (5, "new")), (6, 9, "d", None)], state)
    for _ in range(2):
        keyed_copy.Merger(root).merge(changes, 0)
        rows = {row["id"]: row["name"] for row in keyed_copy.read_current(spark, root, "after.*").collect()}
        assert rows == {n: "new" if n == 5 else "old" for n in range(100) if n != 6}
    assert 1 <= len([name for name in os.listdir(f"{root}/rows/version=1") if name.startswith("part=")]) <= 2
    # A change older than the one applied stays without effect.
    keyed_copy.Merger(root).merge(spark.createDataFrame([(6, 3, "u", (6, "late"))], state), 1)
    assert keyed_copy.read_current(spark, root, "after.id").count() == 99
