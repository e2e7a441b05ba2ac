"""The late-data job over click log lines, and the top-URL report job.

Lines are parsed (rejected lines quarantined with a reason), then every parsed line gets the
watermark it met in arrival order (file name, then line number; exact copies of a line share a
place and do not precede each other).  Results and side outputs are written as Parquet tables
under an output folder, each replaced as a whole when the job is rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_click_lines, parsed_only, rejected_only
from tidemark.operators import lateness
from tidemark.operators.window_metrics import top_urls, window_report
from tidemark.operators.windows import with_seen_max

ARRIVAL_ORDER = ("file_name", "line_no")


@dataclass
class LateDataOutputs:
    """The three results of one late-data run."""
    revisions: DataFrame
    too_late: DataFrame
    rejected: DataFrame
    statused: DataFrame


def late_data_outputs(lines: DataFrame, size_ms: int = 10_000, delay_ms: int = 2_000,
                      lateness_ms: int = 60_000,
                      order_cols: tuple[str, ...] = ARRIVAL_ORDER,
                      keep_statused: bool = False) -> LateDataOutputs:
    """Plan the late-data job over ``file_name, line_no, value`` lines.

    With ``keep_statused`` the parsed, watermarked lines, which feed two outputs, are
    persisted; a lost executor's blocks are then recomputed from lineage.
    """
    parsed = parse_click_lines(lines, keep=order_cols, for_windows=True)
    clicks = parsed_only(parsed).drop("reject_reason")
    seen = with_seen_max(clicks, list(order_cols), unique_order=False)
    statused = lateness.with_lateness(seen, size_ms, delay_ms, lateness_ms, list(order_cols))
    if keep_statused:
        statused = persisted(statused)
    return LateDataOutputs(
        revisions=lateness.url_views_with_lateness(statused, size_ms, list(order_cols)),
        too_late=lateness.too_late_rows(statused, (*order_cols, "user_name", "url", "ts_ms")),
        rejected=rejected_only(parsed).select(*order_cols, "reject_reason"),
        statused=statused,
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what was there) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_late_data_job(lines: DataFrame, out_dir: str, size_ms: int = 10_000,
                      delay_ms: int = 2_000, lateness_ms: int = 60_000) -> DataFrame:
    """Run the job: write ``revisions``, ``too_late`` and ``quarantine`` under ``out_dir`` and
    return the written revisions."""
    outputs = late_data_outputs(lines, size_ms, delay_ms, lateness_ms, keep_statused=True)
    write_table(outputs.rejected, f"{out_dir}/quarantine")
    write_table(outputs.too_late, f"{out_dir}/too_late")
    result = write_table(outputs.revisions, f"{out_dir}/revisions")
    outputs.statused.unpersist()
    return result


def top_urls_report(lines: DataFrame, n: int = 2, size_ms: int = 10_000,
                    slide_ms: int = 5_000) -> tuple[DataFrame, DataFrame]:
    """Plan ``(report, rejected)`` for click log lines: one readable top-URL line per window."""
    parsed = parse_click_lines(lines, keep=ARRIVAL_ORDER, for_windows=True)
    clicks = parsed_only(parsed).drop("reject_reason")
    seen = with_seen_max(clicks, list(ARRIVAL_ORDER), unique_order=False)
    ranked = top_urls(seen, n=n, size_ms=size_ms, slide_ms=slide_ms,
                      order_cols=list(ARRIVAL_ORDER))
    rejected = rejected_only(parsed).select(*ARRIVAL_ORDER, "reject_reason")
    return window_report(ranked), rejected


def run_top_urls_report(lines: DataFrame, out_dir: str, n: int = 2) -> DataFrame:
    """Write ``quarantine`` and ``report`` under ``out_dir``; return the written report."""
    report, rejected = top_urls_report(lines, n)
    write_table(rejected, f"{out_dir}/quarantine")
    return write_table(report, f"{out_dir}/report")


def persisted(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory and on local disk while several outputs read it."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def write_labelled(outputs: dict[str, DataFrame], root: str, batch_id: int | str) -> DataFrame:
    """Write each labelled result of one run to ``<root>/<label>/batch=<id>`` and return
    ``label, rows``: the rows written under each label, read back from what was written.
    Writing the same batch again replaces its folders, so a rerun never adds rows."""
    spark = next(iter(outputs.values())).sparkSession
    counts = None
    for label, df in outputs.items():
        path = f"{root}/{label}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        written = written.select(F.lit(label).alias("label"), "rows")
        counts = written if counts is None else counts.unionByName(written)
    return counts
