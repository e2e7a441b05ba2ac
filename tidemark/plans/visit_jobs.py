"""Jobs on a user's views along event time: visits, and the view before each purchase.

Both need the row before a row in event time.  A user's rows are cut at hours, so that the hours of
one very active user are handled side by side; what an hour needs from the hours before
comes from one summary row per (user, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import page_views, purchases

HOUR_MS = 3_600_000
GAP_MS = 30 * 60_000

USER_SESSIONS_SQL = """
WITH marked AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w < 1800000 THEN 0 ELSE 1 END AS opens
                FROM page_views WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)),
visits AS (SELECT *, sum(opens) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS visit FROM marked)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS pv,
       arg_min_null(url, (ts_ms, seq)) AS entry_url, arg_max_null(url, (ts_ms, seq)) AS exit_url
FROM visits GROUP BY user_name, visit
"""

PURCHASE_LAST_VIEW_SQL = """
WITH bought AS (SELECT DISTINCT * FROM purchases),
viewed AS (SELECT b.purchase_id, arg_max_null(v, (v.ts_ms, v.seq)) AS v
           FROM bought b JOIN page_views v ON v.user_name = b.user_name AND v.ts_ms <= b.ts_ms
           GROUP BY b.purchase_id)
SELECT b.purchase_id, b.user_name, b.ts_ms AS purchase_ts_ms, b.amount, v.seq, v.url, v.ts_ms AS view_ts_ms
FROM bought b LEFT JOIN viewed USING (purchase_id)
"""


def user_sessions(views: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Visits of each user: runs of views less than ``gap_ms`` apart, with first and last page."""
    hour = F.floor(F.col("ts_ms") / HOUR_MS).alias("_hour")
    views = views.select("user_name", "url", "ts_ms", "seq", hour)
    in_hour = Window.partitionBy("user_name", "_hour").orderBy("ts_ms", "seq")
    opens = F.col("ts_ms") - F.lag("ts_ms").over(in_hour) >= gap_ms
    # stretches within an hour, then stretches of different hours joined where no gap parts them
    at, page = F.struct("ts_ms", "seq"), F.struct("url")
    stretches = (views.withColumn("_opens", opens).withColumn("_stretch", F.count(F.when(F.col("_opens"), 1)).over(in_hour))
                 .groupBy("user_name", "_hour", "_stretch")
                 .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count("*").alias("pv"),
                      F.min_by(page, at).alias("entry"), F.max_by(page, at).alias("exit")))
    along = Window.partitionBy("user_name").orderBy("start_ms")
    before = F.lag("end_ms").over(along)
    visits = (stretches.withColumn("_opens", (before.isNull() | (F.col("start_ms") - before >= gap_ms)).cast("int"))
              .withColumn("_visit", F.sum("_opens").over(along)))
    return (visits.groupBy("user_name", "_visit")
            .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("pv").alias("pv"),
                 F.min_by("entry", "start_ms")["url"].alias("entry_url"),
                 F.max_by("exit", "start_ms")["url"].alias("exit_url")).drop("_visit"))


def purchase_last_view(bought: DataFrame, views: DataFrame) -> DataFrame:
    """Each purchase with its buyer's last view up to then, in event time.

    Purchases and views are laid out together, so each purchase looks back to the nearest view of its
    hour, or else to the last view of the nearest hour before.
    """
    view = F.struct("seq", "url", F.col("ts_ms").alias("view_ts_ms"))
    rows = (views.select("user_name", "ts_ms", F.col("seq").alias("_order"), view.alias("_view"),
                         F.lit(None).cast("struct<purchase_id:bigint,amount:double>").alias("_purchase"))
            .unionByName(bought.dropDuplicates(["purchase_id"]).select(
                "user_name", "ts_ms", F.lit(2 ** 63 - 1).alias("_order"),
                F.lit(None).cast("struct<seq:bigint,url:string,view_ts_ms:bigint>").alias("_view"),
                F.struct("purchase_id", "amount").alias("_purchase")))
            .withColumn("_hour", F.floor(F.col("ts_ms") / HOUR_MS)))
    so_far = Window.partitionBy("user_name", "_hour").orderBy("ts_ms", "_order")
    earlier = Window.partitionBy("user_name").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("user_name", "_hour")
             .agg(F.max_by("_view", F.when(F.col("_view").isNotNull(), F.struct("ts_ms", "_order"))).alias("_last"))
             .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).drop("_last"))
    seen = rows.withColumn("_seen", F.last("_view", ignorenulls=True).over(so_far)).where("_purchase is not null")
    last = F.coalesce("_seen", "_carried")
    return seen.join(hours, ["user_name", "_hour"]).select(
        "_purchase.purchase_id", "user_name", F.col("ts_ms").alias("purchase_ts_ms"), "_purchase.amount",
        last["seq"].alias("seq"), last["url"].alias("url"), last["view_ts_ms"].alias("view_ts_ms"))


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's visits, parted by half an hour without a view."""
    return user_sessions(page_views(spark, tables_dir))


def purchase_last_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page each buyer had viewed last before each purchase."""
    return purchase_last_view(purchases(spark, tables_dir), page_views(spark, tables_dir))
