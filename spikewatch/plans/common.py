"""Table access and the shared SQL fragments of the job statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.session import use_utc


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def session(spark: SparkSession) -> SparkSession:
    """The session in the zone the jobs render instants in (UTC)."""
    return use_utc(spark)


# The line pattern in RE2 syntax (DuckDB): the same groups as the Spark parser.
LINE_RE2 = (
    r'(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "((?:[^"\\]|\\.)*)" (\d{3}) (\d+|-)'
    r'(?:( )"((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")?[ \t\r\n]*\z'
)
DATE_SHAPE_RE2 = r'^\d{2}/[^/]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z'


def parsed_sql(source: str, value: str = "value", keep: str = "") -> str:
    """A DuckDB query parsing ``value`` of ``source`` into the request fields.

    ``keep`` lists extra source columns to carry (a comma-separated prefix).
    """
    k = f"{keep}, " if keep else ""
    return f"""
SELECT {k}{value} AS value,
  CASE WHEN __t IS NOT NULL THEN __g.g1 END AS ip,
  CASE WHEN __t IS NOT NULL THEN __g.g4 END AS date,
  timezone('UTC', __t) AS ts,
  CASE WHEN __t IS NOT NULL THEN __g.g5 END AS http,
  CASE WHEN __t IS NOT NULL THEN TRY_CAST(__g.g6 AS INTEGER) END AS status,
  CASE WHEN __t IS NOT NULL AND __g.g7 <> '-' THEN TRY_CAST(__g.g7 AS BIGINT) END AS bytes,
  CASE WHEN __t IS NOT NULL AND __g.g8 = ' ' THEN __g.g9 END AS referrer,
  CASE WHEN __t IS NOT NULL AND __g.g8 = ' ' THEN __g.g10 END AS user_agent,
  __t IS NOT NULL AS is_valid,
  coalesce(__layout, false) AS layout_ok
FROM (
  SELECT *,
    CASE WHEN __layout AND regexp_matches(__g.g4, '{DATE_SHAPE_RE2}')
         THEN try_strptime(__g.g4, '%d/%b/%Y:%H:%M:%S %z') END AS __t
  FROM (
    SELECT *, regexp_matches({value}, '{LINE_RE2}') AS __layout,
      regexp_extract({value}, '{LINE_RE2}', ['g1','g2','g3','g4','g5','g6','g7','g8','g9','g10']) AS __g
    FROM {source}
  )
)"""


# Distinct stored lines, each position once.
DISTINCT_LINES_SQL = "(SELECT DISTINCT file_name, line_no, value FROM access_lines)"

# Every distinct stored line with its parsed fields.
PARSED_LINES_SQL = f"({parsed_sql(DISTINCT_LINES_SQL, keep='file_name, line_no')})"

# Valid requests of the stored lines.
REQUESTS_SQL = f"(SELECT * FROM {PARSED_LINES_SQL} WHERE is_valid)"


def quote_reserved(sql: str) -> str:
    """Quote the broker-schema columns ``offset`` and ``partition``, reserved words in SQL."""
    import re

    return re.sub(r'(?<![\w"])(offset|partition)(?![\w"])', r'"\1"', sql)
