"""Arrival-order building blocks that stay parallel at any scale.

Many clickstream results depend on arrival order: the largest event time seen before a row
(its watermark), a user's running view count, a user's previous view.  Written naively as
``Window.orderBy(seq)`` these put every row into one task, and ``Window.partitionBy(user)``
puts a hot user (a crawler can hold a third of all rows) into one task.

Instead rows are cut into *order buckets*: contiguous, non-overlapping ranges of the order key.
Work inside a bucket (or inside a (key, bucket) pair) is an ordinary partitioned window; the
carry from earlier buckets comes from a small per-bucket (or per key and bucket) summary whose
prefix is computed separately and joined back.  The number of buckets is capped, so the
per-bucket summary has a proven size bound and may be broadcast.

Two bucketings exist:

* a single integral order column (``seq``) is cut at quantiles of a sample, so buckets hold
  about equal numbers of rows whatever the gaps in the column; a row's bucket is a binary
  search over the bounds, so no extra shuffle is needed;
* any other order key (for example ``file_name, line_no``) is bucketed by its first column:
  the distinct values of that column are range-partitioned once, and the resulting value ->
  bucket map is checkpointed and joined back.  A value with many rows, such as one large log file, is
  cut further by the second column.  Rows with equal keys always share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_order_bucket"

DEFAULT_ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1 << 20
# Values of a numeric order column that are sampled for each bucket to find the bounds.
SAMPLED_PER_BUCKET = 64
# Largest value -> bucket map (distinct values of a composite key's first column) that is
# broadcast rather than joined by a shuffle.
BROADCAST_MAP_LIMIT = 1_000_000

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def bucket_count(rows: int, rows_per_bucket: int, min_buckets: int) -> int:
    wanted = math.ceil(rows / max(1, rows_per_bucket))
    return int(min(MAX_BUCKETS, max(1, min_buckets, wanted)))


def with_order_buckets(df: DataFrame, order_cols: str | Sequence[str],
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       min_buckets: int | None = None) -> DataFrame:
    """Add column ``_order_bucket``: non-decreasing along the order key, equal for equal keys.

    Runs small jobs over the order key first (its row count and bucket bounds reach the
    driver, at most ``MAX_BUCKETS`` numbers).
    """
    order = _as_list(order_cols)
    spark = df.sparkSession
    if min_buckets is None:
        min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    field = df.schema[order[0]] if len(order) == 1 else None
    if field is not None and isinstance(field.dataType, _INTEGRAL):
        return _buckets_by_quantiles(df, order[0], rows_per_bucket, min_buckets)
    second = order[1] if len(order) > 1 and isinstance(df.schema[order[1]].dataType, _INTEGRAL) else None
    return _buckets_by_first_key(df, order[0], second, rows_per_bucket, min_buckets)


def _buckets_by_quantiles(df: DataFrame, col: str, rows_per_bucket: int,
                          min_buckets: int) -> DataFrame:
    """Buckets for a single integral order column, holding about equal numbers of rows
    whatever the gaps in the column.

    Bounds are quantiles of a sample of the column, ``SAMPLED_PER_BUCKET`` values for each
    bucket, so what meets in one task follows the number of buckets and not the rows.  Each
    row's bucket is found by binary search over the bounds (Spark ML's ``Bucketizer``,
    evaluated in the JVM).  The sample is taken by hash and the bucket is a function of the
    value, so equal values share a bucket and reruns agree.
    """
    value = F.col(col).cast("double")
    n = df.select(col).count()
    buckets = bucket_count(n, rows_per_bucket, min_buckets)
    if n == 0 or buckets == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    one_in = max(1, n // (SAMPLED_PER_BUCKET * buckets))
    sample = df.where(F.pmod(F.xxhash64(col), F.lit(one_in)) == 0)
    probes = [i / buckets for i in range(1, buckets)]
    bounds = sample.agg(F.percentile_approx(value, probes, 4 * buckets).alias("q")).first()["q"] or []
    splits = [float("-inf"), *sorted(set(float(b) for b in bounds)), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_bucket_value_in", outputCol=BUCKET,
                            handleInvalid="keep")
    placed = bucketizer.transform(df.withColumn("_bucket_value_in", value))
    return placed.withColumn(BUCKET, F.col(BUCKET).cast("long")).drop("_bucket_value_in")


def _buckets_by_first_key(df: DataFrame, first: str, second: str | None, rows_per_bucket: int,
                          min_buckets: int) -> DataFrame:
    """Buckets for a composite order key, from its first column and, for values with many rows, the second.

    The distinct values of the first column are range-partitioned and each value's partition
    index becomes its bucket.  Range bounds are sampled with a seed that differs between
    executions, so the small value -> bucket map is checkpointed (reliably, to the shared
    checkpoint folder) before use: every later read, retry included, sees the same buckets.
    A value with more than ``rows_per_bucket`` rows is cut into ranges of equal width of the second
    column.  The map is broadcast only when it is known to be small; beyond that it is joined by a
    shuffle.
    """
    place = F.col(second) if second else F.lit(0)
    # One pass over the input: every distinct first-column value with its row count.  The
    # result is small (one row per value) and checkpointed, so later steps read it, not the
    # input.
    values = reliable(df.groupBy(first).agg(F.count(F.lit(1)).alias("_rows"), F.min(place).alias("_low"),
                                            F.max(place).alias("_high")))
    totals = values.agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct")).first()
    rows, distinct_values = int(totals["rows"] or 0), int(totals["distinct"])
    buckets = max(1, min(bucket_count(rows, rows_per_bucket, min_buckets), distinct_values))
    cuts = F.ceil(F.col("_rows") / rows_per_bucket) if second else F.lit(1).cast("long")
    mapping = reliable(values.withColumn("_cuts", cuts)
                             .repartitionByRange(buckets, F.col(first).asc_nulls_first())
                             .withColumn("_range", F.spark_partition_id().cast("long")))
    # Values of a range share its buckets in their order; each cut starts another one.
    earlier = (Window.partitionBy("_range").orderBy(F.col(first).asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    mapping = mapping.select(F.col(first).alias("_first"), "_cuts", "_low", (F.col("_high") - F.col("_low") + 1).alias("_width"), (
        F.col("_range") * MAX_BUCKETS + F.coalesce(F.sum(F.col("_cuts") - 1).over(earlier), F.lit(0))).alias("_from"))
    if distinct_values <= BROADCAST_MAP_LIMIT:
        mapping = F.broadcast(mapping)
    cut = F.floor((place - F.col("_low")) / F.col("_width") * F.col("_cuts"))
    bucket = F.col("_from") + F.coalesce(F.least(cut, F.col("_cuts") - 1), F.lit(0))
    joined = df.join(mapping, df[first].eqNullSafe(F.col("_first")), "inner")
    return joined.withColumn(BUCKET, bucket.cast("long")).drop("_first", "_cuts", "_low", "_width", "_from")


def reliable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, cutting its lineage.

    The rows are persisted while the checkpoint is written, so they are computed once (a
    checkpoint of an unpersisted frame computes it twice)."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    done = kept.checkpoint(eager=True)
    kept.unpersist()
    return done


def _ensure_buckets(df: DataFrame, order: list[str], **kw) -> DataFrame:
    return df if BUCKET in df.columns else with_order_buckets(df, order, **kw)


def _order_exprs(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def prior_bucket_summary(bucketed: DataFrame, agg: Column, out: str) -> DataFrame:
    """Per bucket, ``agg`` over all *earlier* buckets (null for the first).

    The result has at most ``MAX_BUCKETS`` rows, so broadcasting it is safe.
    """
    per_bucket = bucketed.groupBy(BUCKET).agg(agg.alias("_bucket_value"))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(BUCKET, F.max("_bucket_value").over(earlier).alias(out))


def prefix_max(df: DataFrame, order_cols: str | Sequence[str], value: str | Column, out: str,
               inclusive: bool = False, unique_order: bool = False,
               bucket_values: DataFrame | None = None, **bucket_kw) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows earlier in order.

    With ``inclusive=False`` (the watermark case) only rows with a strictly smaller order key
    count, so rows sharing a key never see each other; ``value`` must then be numeric.  With
    ``inclusive=True`` the row itself and everything before it count; ``value`` may be any
    orderable type, structs included.  Pass ``unique_order=True`` when no two rows share an
    order key to skip the tie handling.  ``bucket_values`` (``_order_bucket, _bucket_value``)
    may supply each bucket's maximum when it is cheaper to derive from smaller tables than
    from the rows.
    """
    order = _as_list(order_cols)
    value_col = F.col(value) if isinstance(value, str) else value
    b = _ensure_buckets(df, order, **bucket_kw).withColumn("_pm_value", value_col)
    within = Window.partitionBy(BUCKET).orderBy(*_order_exprs(order))
    if inclusive:
        local = F.max("_pm_value").over(within.rowsBetween(Window.unboundedPreceding, 0))
        b = b.withColumn("_pm_local", local)
    elif unique_order:
        local = F.max("_pm_value").over(within.rowsBetween(Window.unboundedPreceding, -1))
        b = b.withColumn("_pm_local", local)
    else:
        raw = F.max("_pm_value").over(within.rowsBetween(Window.unboundedPreceding, -1))
        b = b.withColumn("_pm_raw", raw)
        # Rows sharing an order key: the first of them saw only strictly earlier rows, and
        # the running maximum only grows, so the smallest value in the tie group is the right
        # one.  A sentinel keeps "nothing earlier" (null) smaller than every real value.
        sentinel = F.lit(None).cast(b.schema["_pm_raw"].dataType)
        low = _lowest_literal(b.schema["_pm_raw"].dataType)
        ties = Window.partitionBy(BUCKET, *order)
        fixed = F.min(F.coalesce(F.col("_pm_raw"), low)).over(ties)
        b = b.withColumn("_pm_local", F.when(fixed == low, sentinel).otherwise(fixed))
    if bucket_values is None:
        prior = prior_bucket_summary(b, F.max("_pm_value"), "_pm_prior")
    else:
        earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        prior = bucket_values.select(BUCKET, F.max("_bucket_value").over(earlier).alias("_pm_prior"))
    joined = b.join(F.broadcast(prior), BUCKET, "left")
    cleanup = ["_pm_value", "_pm_local", "_pm_prior", "_pm_raw"]
    result = joined.withColumn(out, F.greatest(F.col("_pm_prior"), F.col("_pm_local")))
    return result.drop(*[c for c in cleanup if c in result.columns])


def _lowest_literal(data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return F.lit(-(1 << 63)).cast("long")
    if isinstance(data_type, T.IntegerType):
        return F.lit(-(1 << 31)).cast("int")
    if isinstance(data_type, T.DoubleType):
        return F.lit(float("-inf")).cast("double")
    raise TypeError(f"exclusive prefix maximum needs a numeric value, got {data_type}")


def _with_carry_rows(b: DataFrame, keys: list[str], carry: DataFrame,
                     carry_cols: list[str]) -> DataFrame:
    """Rows plus one carry row per (key, bucket), partitioned by bucket only.

    Buckets are bounded in size, so partitioning by the bucket is skew-safe however hot a key
    is, and later windows over (key, bucket) or over the bucket alone reuse the partitioning
    instead of shuffling again.  The carry rows travel with the data, so no join is needed.
    """
    rows = b.withColumn("_is_carry", F.lit(False))
    for c in carry_cols:
        rows = rows.withColumn(c, F.lit(None).cast(carry.schema[c].dataType))
    marked = carry.withColumn("_is_carry", F.lit(True))
    return rows.unionByName(marked, allowMissingColumns=True).repartition(F.col(BUCKET))


def keyed_running_count(df: DataFrame, key_cols: str | Sequence[str],
                        order_cols: str | Sequence[str], out: str, **bucket_kw) -> DataFrame:
    """Add ``out``: the 1-based place of each row among rows with the same key, in order.

    Key columns must not be null.  Rows with equal keys and equal order values get distinct,
    consecutive places in an unspecified order among themselves.  Hot keys are spread over all
    order buckets.  The carry - a key's rows in earlier buckets - comes from counts per
    (key, bucket), bounded by keys x buckets, and rides along as one extra row per
    (key, bucket) in the bucket's partition.
    """
    keys = _as_list(key_cols)
    order = _as_list(order_cols)
    b = _ensure_buckets(df, order, **bucket_kw)
    per = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_krc_n"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, BUCKET,
                       F.coalesce(F.sum("_krc_n").over(earlier), F.lit(0)).alias("_krc_before"))
    both = _with_carry_rows(b, keys, carry, ["_krc_before"])
    group = Window.partitionBy(*keys, BUCKET).orderBy(F.col("_is_carry").desc(),
                                                        *_order_exprs(order))
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (both.withColumn("_krc_local", F.row_number().over(group) - 1)
                  .withColumn("_krc_before", F.max("_krc_before").over(whole)))
    return (ranked.where(~F.col("_is_carry"))
                  .withColumn(out, (F.col("_krc_before") + F.col("_krc_local")).cast("long"))
                  .drop("_krc_before", "_krc_local", "_is_carry"))


def keyed_previous(df: DataFrame, key_cols: str | Sequence[str], order_col: str,
                   value_cols: Sequence[str], prefix: str = "prev_", **bucket_kw) -> DataFrame:
    """Add ``<prefix><col>`` for each value column, taken from the previous row of the same key.

    "Previous" is the row with the largest smaller order value; the order column must be unique
    and the key columns must not be null.
    ``<prefix><order_col>`` is added as well and is null exactly when there is no previous row,
    which tells a missing predecessor apart from a predecessor holding nulls.
    """
    keys = _as_list(key_cols)
    b = _ensure_buckets(df, [order_col], **bucket_kw)
    carried = [order_col, *value_cols]
    last_in_bucket = b.groupBy(*keys, BUCKET).agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order_col)).alias("_kp_last"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = last_in_bucket.select(*keys, BUCKET,
                                  F.lag("_kp_last").over(earlier).alias("_kp_carry"))
    within = Window.partitionBy(*keys, BUCKET).orderBy(F.col(order_col).asc())
    local = F.lag(F.struct(*[F.col(c) for c in carried])).over(within)
    ranked = b.withColumn("_kp_local", local)
    joined = ranked.join(carry, [*keys, BUCKET], "inner")
    pick = F.coalesce(F.col("_kp_local"), F.col("_kp_carry"))
    out = joined.withColumn("_kp_pick", pick)
    for c in carried:
        out = out.withColumn(prefix + c, F.col("_kp_pick")[c])
    return out.drop("_kp_local", "_kp_carry", "_kp_pick")


def global_row_number(df: DataFrame, order_col: str, out: str, **bucket_kw) -> DataFrame:
    """Add ``out``: the 1-based place of every row in the whole table along a unique order
    column.  Rows before each bucket are counted in a per-bucket summary (at most
    ``MAX_BUCKETS`` rows, broadcast); the rest is a window inside the bucket."""
    b = _ensure_buckets(df, [order_col], **bucket_kw)
    per_bucket = b.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_grn_n"))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(BUCKET, F.coalesce(F.sum("_grn_n").over(earlier),
                                                   F.lit(0)).alias("_grn_before"))
    local = F.row_number().over(Window.partitionBy(BUCKET).orderBy(F.col(order_col).asc()))
    joined = b.withColumn("_grn_local", local).join(F.broadcast(offsets), BUCKET, "left")
    return (joined.withColumn(out, (F.col("_grn_before") + F.col("_grn_local")).cast("long"))
                  .drop("_grn_before", "_grn_local"))
