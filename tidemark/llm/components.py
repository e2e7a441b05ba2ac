"""Connected components of a graph given by its links, in a number of steps that grows slowly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component``: every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``.  Each step gives a node the least label among its
    neighbours' and then follows that label once more, so labels travel twice as far each time.
    Links that have become loops are dropped.  Labels are aggregated before they are shuffled; a node with
    very many links is never gathered in one place.
    """
    forest = materialize(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b")
        .groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        # follow labels until every label is its own
        followed = (forest.alias("n").join(forest.alias("l"), F.col("n.component") == F.col("l.node"), "left")
                    .select("n.node", F.coalesce("l.component", "n.component").alias("component"),
                            (F.col("l.component") < F.col("n.component")).alias("_moved")))
        followed = materialize(followed, "components")
        if not followed.where("_moved").isEmpty():
            forest = followed.drop("_moved")
            continue
        forest = followed.drop("_moved")
        # links between different labels join them
        ends = (links.join(forest.withColumnRenamed("component", "la"), F.col("a") == F.col("node")).drop("node")
                .join(forest.withColumnRenamed("component", "lb"), F.col("b") == F.col("node"))
                .where("la <> lb").select(F.greatest("la", "lb").alias("high"), F.least("la", "lb").alias("low")))
        joined = materialize(ends.groupBy("high").agg(F.min("low").alias("low")), "components")
        if joined.isEmpty():
            return forest
        forest = materialize(
            forest.join(joined, F.col("component") == F.col("high"), "left")
            .select("node", F.coalesce("low", "component").alias("component")), "components")
