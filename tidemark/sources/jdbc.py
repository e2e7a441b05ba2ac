"""Reading database tables over JDBC with a column list and a predicate.

Every (URL, table) pair is read with a query the database itself evaluates, so the column list
and the predicate never leave the database; the pieces are combined with ``unionByName``
(repeats kept).  Hosts and credentials are arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def select_statement(table: str, columns: Sequence[str], where: str = "") -> str:
    """``SELECT <columns> FROM <table> [WHERE <where>]`` (SQL truth: unknown excludes)."""
    sql = f"SELECT {', '.join(columns)} FROM {table}"
    return f"{sql} WHERE {where}" if where.strip() else sql


def jdbc_scan(spark: SparkSession, urls: Sequence[str], tables: Sequence[str],
              columns: Sequence[str], where: str = "", user: str | None = None,
              password: str | None = None, driver: str | None = None,
              fetch_size: int = 10_000, extra: dict[str, str] | None = None) -> DataFrame:
    """The union of every listed table's matching rows on every URL, projected on ``columns``
    in list order."""
    parts = []
    for url in urls:
        for table in tables:
            reader = (spark.read.format("jdbc").option("url", url)
                      .option("query", select_statement(table, columns, where))
                      .option("fetchsize", str(fetch_size)))
            for key, value in {"user": user, "password": password, "driver": driver,
                               **(extra or {})}.items():
                if value is not None:
                    reader = reader.option(key, value)
            parts.append(reader.load())
    if not parts:
        raise ValueError("jdbc_scan needs at least one URL and one table")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
