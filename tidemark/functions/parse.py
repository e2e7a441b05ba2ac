"""Parsing raw click log lines ``user_name, url, ts_ms`` into typed clicks.

Rules, applied with built-in column expressions only:

* the line is split at every comma, and empty fields at the end are dropped;
* fewer than three fields -> rejected as ``missing_field``;
* the first three fields lose characters U+0000..U+0020 (tab, CR, space, ...) at both ends;
  anything else, a byte-order mark for instance, stays;
* the third field must be an optional sign and ASCII digits within signed 64 bits, else the
  line is rejected as ``bad_number``;
* further fields are ignored.

Rejected lines keep their place and get null ``user_name``, ``url`` and ``ts_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
TIME_OUT_OF_RANGE = "time_out_of_range"
# Event times further from the epoch, in milliseconds, leave no room for the ends of windows.
FURTHEST_TIME = 1 << 62

# U+0000..U+0020: the characters stripped from both ends of a field.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))
_INTEGER = r"^[+-]?[0-9]+\z"


def strip_control(c: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends (plain ``trim`` removes only spaces)."""
    return F.trim(c, F.lit(CONTROL_AND_SPACE))


def parse_click_lines(lines: DataFrame, value_col: str = "value",
                      keep: tuple[str, ...] = ("file_name", "line_no"), for_windows: bool = False) -> DataFrame:
    """One row per line: the ``keep`` columns, then ``user_name, url, ts_ms, reject_reason``.

    ``for_windows`` also rejects lines whose time no window can hold.  One broken clock would otherwise
    stop a windowed job, or make all later clicks late.

    The work is staged in successive projections (fields, stripped fields, number, reason), so
    that each split and pattern runs once per line; nested inside conditional expressions they
    would be evaluated again for every output column.
    """
    value = F.col(value_col)
    fields = F.split(F.rtrim(value, F.lit(",")), ",", -1)
    staged = lines.select(*keep, value.isNull().alias("_null"), fields.alias("_f"))
    staged = staged.select(*keep, "_null", (F.size("_f") >= 3).alias("_enough"),
                           strip_control(F.get(F.col("_f"), 0)).alias("_user"),
                           strip_control(F.get(F.col("_f"), 1)).alias("_url"),
                           strip_control(F.get(F.col("_f"), 2)).alias("_number"))
    # The pattern guarantees sign and digits only; try_cast turns overflow into null.
    number = F.col("_number")
    staged = staged.withColumn("_ts", F.when(number.rlike(_INTEGER), number.try_cast("bigint")))
    reason = (F.when(F.col("_null") | ~F.col("_enough"), F.lit(MISSING_FIELD))
               .when(F.col("_ts").isNull(), F.lit(BAD_NUMBER)))
    if for_windows:
        reason = reason.when(~F.col("_ts").between(-FURTHEST_TIME, FURTHEST_TIME), F.lit(TIME_OUT_OF_RANGE))
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.select(*keep, F.when(ok, F.col("_user")).alias("user_name"),
                         F.when(ok, F.col("_url")).alias("url"),
                         F.when(ok, F.col("_ts")).alias("ts_ms"), "reject_reason")


def parsed_only(parsed: DataFrame) -> DataFrame:
    """The lines that parsed."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected_only(parsed: DataFrame) -> DataFrame:
    """The quarantined lines with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull())
