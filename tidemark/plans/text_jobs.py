"""Ready-made jobs over ``click_log`` and ``word_lines``: parsing, the late-data job, the
top-URL report, tokens and word counts.

``*_SQL`` constants state each result in plain SQL over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.parse import parse_click_lines
from tidemark.functions.tokens import tokenize_lines
from tidemark.operators import wordcount
from tidemark.plans import late_data
from tidemark.plans.window_jobs import _MS_TEXT, _sliding_sql
from tidemark.session import output_dir
from tidemark.sources.tables import click_log, word_lines
from tidemark.sources.text import read_lines

PARSE_CTE = r"""
WITH f AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM click_log),
g AS (
  SELECT file_name, line_no, len(parts) >= 3 AS enough,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM f),
h AS (
  SELECT *, CASE WHEN enough AND regexp_full_match(t, '[+-]?[0-9]+')
                 THEN TRY_CAST(t AS BIGINT) END AS ts
  FROM g),
parsed AS (
  SELECT file_name, line_no,
         CASE WHEN NOT enough THEN 'missing_field' WHEN ts IS NULL THEN 'bad_number' END
           AS reject_reason, u, l, ts
  FROM h)
"""

_PARSED_SELECT = """
SELECT file_name, line_no,
       CASE WHEN reject_reason IS NULL THEN u END AS user_name,
       CASE WHEN reject_reason IS NULL THEN l END AS url,
       CASE WHEN reject_reason IS NULL THEN ts END AS ts_ms, reject_reason
FROM parsed
"""

PARSE_CLICK_LINES_SQL = PARSE_CTE + _PARSED_SELECT

# Parsed click lines with the largest event time of the lines that arrived before them
# (file name, then line number; copies of a line share a place).
_LINES_SEEN = PARSE_CTE.rstrip() + """,
p AS (
  SELECT file_name, line_no, u AS user_name, l AS url, ts AS ts_ms FROM parsed
  WHERE reject_reason IS NULL),
places AS (SELECT file_name, line_no, max(ts_ms) AS t FROM p GROUP BY file_name, line_no),
pm AS (
  SELECT file_name, line_no,
         max(t) OVER (ORDER BY file_name, line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM places),
seen AS (SELECT p.*, pm.m FROM p JOIN pm USING (file_name, line_no))"""



LATE_DATA_JOB_SQL = _LINES_SEEN + """,
ends AS (SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS e FROM seen),
st AS (
  SELECT *, CASE WHEN m IS NULL OR m < e + 2000 THEN 'on_time'
                 WHEN m < e + 2000 + 60000 THEN 'late_update' ELSE 'too_late' END AS status
  FROM ends),
kept AS (SELECT * FROM st WHERE url IS NOT NULL AND status <> 'too_late'),
ontime AS (
  SELECT url, e, count(*) FILTER (WHERE status = 'on_time') AS c0 FROM kept GROUP BY url, e),
late AS (
  SELECT url, e, row_number() OVER (PARTITION BY url, e ORDER BY file_name, line_no) AS k
  FROM kept WHERE status = 'late_update')
SELECT url, e - 10000 AS start_ms, e AS end_ms, CAST(0 AS BIGINT) AS revision, c0 AS pv
FROM ontime WHERE c0 > 0
UNION ALL
SELECT l.url, l.e - 10000, l.e, l.k, o.c0 + l.k FROM late l JOIN ontime o USING (url, e)
"""

CLICK_LOG_TOP_URLS_REPORT_SQL = _LINES_SEEN + "," + _sliding_sql(10000, 5000, 2) + f""",
counts AS (
  SELECT start_ms, end_ms, url, count(*) AS pv FROM counted GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY pv DESC, url) AS rnk
  FROM counts QUALIFY rnk <= 2)
SELECT start_ms, end_ms,
       'window ' || {_MS_TEXT.format(x='start_ms')} || ' to ' || {_MS_TEXT.format(x='end_ms')}
       || ': ' || string_agg('No.' || rnk || ' url=' || url || ' pv=' || pv, '; ' ORDER BY rnk)
       AS report
FROM ranked GROUP BY start_ms, end_ms
"""

_TOKENS_CTE = r"""
WITH t AS (
  SELECT doc_name, line_no,
         CASE WHEN value <> '' AND regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
  FROM word_lines),
tokens AS (
  SELECT doc_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
         unnest(toks) AS word
  FROM t)"""

TOKENIZE_LINES_SQL = _TOKENS_CTE + "\nSELECT doc_name, line_no, pos, word FROM tokens\n"

BATCH_WORD_COUNT_SQL = _TOKENS_CTE + "\nSELECT word, count(*) AS n FROM tokens GROUP BY word\n"

BOUNDED_WORD_COUNT_RUNNING_SQL = _TOKENS_CTE + """,
totals AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT word, unnest(generate_series(1, n)) AS n FROM totals
"""


def parse_click_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click log line as a typed click, or rejected with its reason."""
    return parse_click_lines(click_log(spark, tables_dir))


def late_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late-data job over the click log; side outputs go under the shared folder."""
    out_dir = output_dir(spark, "late_data_job", tables_dir)
    return late_data.run_late_data_job(click_log(spark, tables_dir), out_dir)


def click_log_top_urls_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable top-URL line per sliding window, from raw click log lines."""
    out_dir = output_dir(spark, "click_log_top_urls_report", tables_dir)
    return late_data.run_top_urls_report(click_log(spark, tables_dir), out_dir)


def tokenize_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every text line with its place."""
    return tokenize_lines(word_lines(spark, tables_dir))


def batch_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word across all lines."""
    return wordcount.word_count(word_lines(spark, tables_dir))


def count_file_words(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every word in the text files under ``path``."""
    return wordcount.word_count(read_lines(spark, path))


def bounded_word_count_running_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running count trace (w, 1) .. (w, N) of every word."""
    return wordcount.word_count_running(word_lines(spark, tables_dir))


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (within a few percent)."""
    return wordcount.approx_distinct_words(word_lines(spark, tables_dir))
