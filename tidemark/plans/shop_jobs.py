"""How visitors move through the shop: from page to page, and from product to purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import floor_to
from tidemark.plans.corrections import DAY_MS
from tidemark.plans.visit_jobs import GAP_MS, HOUR_MS
from tidemark.sources.tables import page_views, purchases

PRODUCT_PAGE = "./prod?id="
CART_PAGE = "./cart"

PAGE_FLOW_SQL = """
WITH views AS (SELECT user_name, url, ts_ms, min(seq) AS seq FROM page_views WHERE url IS NOT NULL GROUP BY ALL),
moves AS (SELECT url, lead(url) OVER w AS next_url, lead(ts_ms) OVER w - ts_ms AS stay
          FROM views WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq))
SELECT url, next_url, count(*) AS moves, quantile_disc(stay, 0.5) AS median_stay_ms
FROM moves WHERE stay < 1800000 GROUP BY url, next_url
"""

PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT *, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day FROM page_views),
b AS (SELECT *, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day FROM purchases WHERE amount IS NULL OR amount >= 0),
products AS (SELECT user_name, day, min(ts_ms) AS at FROM v WHERE starts_with(url, './prod?id=') GROUP BY ALL),
carts AS (SELECT user_name, day, min(v.ts_ms) AS at FROM v JOIN products p USING (user_name, day)
          WHERE url = './cart' AND v.ts_ms >= p.at GROUP BY ALL),
bought AS (SELECT DISTINCT user_name, day FROM b JOIN carts c USING (user_name, day) WHERE b.ts_ms >= c.at)
SELECT day AS start_ms, count(*) AS product_visitors, count(c.at) AS cart_visitors,
       count(*) FILTER (WHERE (user_name, day) IN (SELECT (user_name, day) FROM bought)) AS buyers
FROM products LEFT JOIN carts c USING (user_name, day) GROUP BY day
"""


def page_flow(views: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """``url, next_url, moves, median_stay_ms``: moves from page to page less than ``gap_ms`` apart.

    Views sent again are one.  A user's views are cut at hours, so that the hours of a very active user
    are handled side by side; the last view of an hour looks at the first one of the user's next hour.
    """
    once = (views.where(F.col("url").isNotNull()).groupBy("user_name", "url", "ts_ms").agg(F.min("seq").alias("seq"))
            .withColumn("_hour", F.floor(F.col("ts_ms") / HOUR_MS)))
    view, at = F.struct("url", "ts_ms"), F.struct("ts_ms", "seq")
    in_hour = Window.partitionBy("user_name", "_hour").orderBy("ts_ms", "seq")
    hours = once.groupBy("user_name", "_hour").agg(F.min_by(view, at).alias("_first"))
    following = F.lead("_first").over(Window.partitionBy("user_name").orderBy("_hour")).alias("_later")
    moves = (once.withColumn("_next", F.lead(view).over(in_hour))
             .join(hours.select("user_name", "_hour", following), ["user_name", "_hour"])
             .withColumn("_next", F.coalesce("_next", "_later")))
    stay = F.col("_next.ts_ms") - F.col("ts_ms")
    return (moves.select("url", F.col("_next.url").alias("next_url"), stay.alias("stay")).where(F.col("stay") < gap_ms)
            .groupBy("url", "next_url").agg(F.count(F.lit(1)).alias("moves"), F.expr(
                "percentile_disc(0.5) within group (order by stay)").cast("long").alias("median_stay_ms")))


def first_of_day(rows: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """``user_name, start_ms, at_ms``: each user's first row of each day, at or after theirs in ``after``."""
    at = rows.select("user_name", floor_to(F.col("ts_ms"), DAY_MS).alias("start_ms"), "ts_ms")
    if after is not None:
        at = at.join(after, ["user_name", "start_ms"]).where("ts_ms >= at_ms")
    return at.groupBy("user_name", "start_ms").agg(F.min("ts_ms").alias("at_ms"))


def purchase_funnel(views: DataFrame, bought: DataFrame) -> DataFrame:
    """``start_ms, product_visitors, cart_visitors, buyers``: how far each day's visitors came, in order."""
    products = first_of_day(views.where(F.col("url").startswith(PRODUCT_PAGE)))
    carts = first_of_day(views.where(F.col("url") == CART_PAGE), products)
    buyers = first_of_day(bought.where("amount is null or amount >= 0"), carts)

    def reached(steps: DataFrame, step: int) -> DataFrame:
        return steps.select("start_ms", F.lit(step).alias("step"))

    def number(step: int, name: str) -> Column:
        return F.count(F.when(F.col("step") == step, 1)).alias(name)
    steps = reached(products, 0).unionByName(reached(carts, 1)).unionByName(reached(buyers, 2))
    return steps.groupBy("start_ms").agg(number(0, "product_visitors"), number(1, "cart_visitors"), number(2, "buyers"))


def page_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors go next from each page, and how long they stay before."""
    return page_flow(page_views(spark, tables_dir))


def purchase_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's visitors who saw a product, then the cart, then bought."""
    return purchase_funnel(page_views(spark, tables_dir), purchases(spark, tables_dir))
