"""Joining the page-view and purchase streams by user over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of views that are packed together in a stream, and the most views that one list holds.
PACKED_BYTES = 128 << 20
LONGEST_LIST = 10_000


def views_with_purchases(views: DataFrame, purchases: DataFrame,
                         key: str = "user_name", spread: int = 1) -> DataFrame:
    """``user_name, seq, url, view_ts_ms, purchase_id, purchase_ts_ms, amount``: one row per
    (view, purchase) pair with an equal key, whatever their times; nothing expires.

    A plain inner equi-join: Spark picks the strategy at run time (a broadcast only when the
    purchase side is measured small), and adaptive skew handling splits the partition of a hot
    user instead of giving all its pairs to one task.

    Streams have no such handling, and keep every row of both sides as state.  There a ``spread`` above 1
    packs the views that a user has in one micro-batch into lists, deals the lists over so many places
    and copies the user's purchases, which are far fewer, to all of them; every pair still meets once.
    """
    v = views.select(F.col(key), "seq", "url", F.col("ts_ms").alias("view_ts_ms"))
    p = purchases.select(F.col(key), "purchase_id", F.col("ts_ms").alias("purchase_ts_ms"),
                         "amount")
    if spread == 1:
        return v.join(p, key, "inner").select(key, "seq", "url", "view_ts_ms", "purchase_id", "purchase_ts_ms",
                                              "amount")
    place = F.pmod(F.xxhash64(F.col("views")[0]["seq"]), F.lit(spread)).cast("int")
    v = packed_views(v, key).withColumn("_place", place)
    p = p.withColumn("_place", F.explode(F.array(*map(F.lit, range(spread)))))
    return v.join(p, [key, "_place"], "inner").select(key, F.inline("views"), "purchase_id", "purchase_ts_ms", "amount")


def packed_views(views: DataFrame, key: str) -> DataFrame:
    """``key, views``: the rows of each key as a few lists of their other columns; rows without a key are
    left out.  A stream can't group rows without keeping the groups as state, so tasks do it."""
    rows = views.where(F.col(key).isNotNull()).repartition(key)
    others = ", ".join(f"{field.name}: {field.dataType.simpleString()}" for field in views.schema if field.name != key)
    key_type = views.schema[key].dataType.simpleString()
    return rows.mapInArrow(make_packer(key, PACKED_BYTES, LONGEST_LIST),
                           f"{key} {key_type}, views array<struct<{others}>>")


def make_packer(key: str, together_bytes: int, longest: int):
    """The function that packs the rows of one task, built as a closure so that it ships to executors by
    value and needs only pyarrow there."""
    def packed(rows):
        import numpy as np
        import pyarrow as pa

        table = pa.Table.from_batches(rows).combine_chunks()
        codes = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        codes, table = codes[order], table.take(order)
        first = np.r_[True, codes[1:] != codes[:-1]]
        first[::longest] = True
        starts = np.flatnonzero(first)
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        keys = columns.pop(key).take(pa.array(starts))
        offsets = pa.array(np.r_[starts, len(codes)], pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns)))
        return pa.table({key: keys, "views": lists}).to_batches(max_chunksize=longest)

    def pack(batches):
        waiting, size = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                size += batch.nbytes
            if size >= together_bytes:
                yield from packed(waiting)
                waiting, size = [], 0
        if waiting:
            yield from packed(waiting)
    return pack
