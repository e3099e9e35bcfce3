"""Validation reports and quarantines over the log lines and the topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.parse import with_parsed_request
from spikewatch.plans.common import PARSED_LINES_SQL, quote_reserved
from spikewatch.plans.logs import lines
from spikewatch.plans.topic import messages
from spikewatch.session import scratch_path
from spikewatch.sources import topic as topic_io
from spikewatch.sources.logs import distinct_positions


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored positions delivered more than once, with their number of copies."""
    return (lines(spark, folder).groupBy("file_name", "line_no").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_LINES_SQL = """SELECT file_name, line_no, count(*)::BIGINT AS copies FROM access_lines
GROUP BY file_name, line_no HAVING count(*) > 1"""


def split_lines(lines_df: DataFrame, path: str) -> None:
    """Write the distinct parsed lines to one table, partitioned by ``is_valid``.

    The log is parsed and written once.  ``reason`` says why a line is invalid:
    ``time`` when only its date fails, else ``format``.
    """
    parsed = distinct_positions(with_parsed_request(lines_df, "value", keep_layout=True))
    reason = F.when(~F.col("is_valid"), F.when(F.col("layout_ok"), "time").otherwise("format"))
    parsed.withColumn("reason", reason).drop("layout_ok").write.partitionBy("is_valid").parquet(path)


def invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined (invalid) lines with their reason, read back from the quarantine part of the table."""
    path = scratch_path(spark, "log-split")
    split_lines(lines(spark, folder), path)
    return spark.read.parquet(path).where(~F.col("is_valid")).select("file_name", "line_no", "value", "reason")


INVALID_LINES_SQL = f"""SELECT file_name, line_no, value, CASE WHEN layout_ok THEN 'time' ELSE 'format' END AS reason
FROM {PARSED_LINES_SQL} WHERE NOT is_valid"""


def period_start(file_name: F.Column) -> F.Column:
    """UTC start of a log file's period, from the ``YYYYMMDDTHH`` suffix of its name."""
    stamp = F.regexp_extract(file_name, r"(\d{8}T\d{2})$", 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd'T'HH"))


def parse_quality_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: distinct lines, repeated rows, valid, invalid and late lines.

    Lines are parsed and cut to ``file_name, line_no, is_valid, ts`` before the
    one shuffle that counts copies per position; the per-file totals are then
    a second, small aggregation.
    """
    parsed = with_parsed_request(lines(spark, folder), "value").select("file_name", "line_no", "is_valid", "ts")
    per_line = parsed.groupBy("file_name", "line_no").agg(
        F.count("*").alias("rows"), F.max("is_valid").alias("is_valid"), F.max("ts").alias("ts"))
    late = F.col("is_valid") & (F.col("ts") < period_start(F.col("file_name")))
    return per_line.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        (F.sum("rows") - F.count("*")).cast("bigint").alias("repeated"),
        F.sum(F.col("is_valid").cast("bigint")).alias("valid"),
        F.sum((~F.col("is_valid")).cast("bigint")).alias("invalid"),
        F.sum(F.coalesce(late, F.lit(False)).cast("bigint")).alias("late"),
    )


PARSE_QUALITY_PER_FILE_SQL = f"""WITH r AS (SELECT file_name, count(*) AS rows FROM access_lines GROUP BY file_name),
p AS (SELECT * FROM {PARSED_LINES_SQL})
SELECT p.file_name, count(*)::BIGINT AS lines, (any_value(r.rows) - count(*))::BIGINT AS repeated,
  sum(is_valid::BIGINT)::BIGINT AS valid, sum((NOT is_valid)::BIGINT)::BIGINT AS invalid,
  coalesce(sum((is_valid AND ts < strptime(regexp_extract(p.file_name, '(\\d{{8}}T\\d{{2}})$', 1), '%Y%m%dT%H')
    AT TIME ZONE 'UTC')::BIGINT), 0)::BIGINT AS late
FROM p JOIN r USING (file_name) GROUP BY p.file_name"""


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message as a text line, with ``ok`` false for missing or non-UTF-8 payloads."""
    return topic_io.decode_messages(messages(spark, folder))


DECODE_MESSAGES_SQL = quote_reserved("""SELECT topic, partition, offset,
  CASE WHEN value IS NOT NULL THEN regexp_replace(try(decode(value)), '\\n\\z', '') END AS line,
  value IS NOT NULL AND try(decode(value)) IS NOT NULL AS ok FROM log_messages""")


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload is missing (``null``) or not valid UTF-8 (``utf8``)."""
    m = messages(spark, folder)
    return topic_io.undecodable(m)


UNDECODABLE_MESSAGES_SQL = quote_reserved("""SELECT topic, partition, offset, value,
  CASE WHEN value IS NULL THEN 'null' ELSE 'utf8' END AS reason
FROM log_messages WHERE value IS NULL OR try(decode(value)) IS NULL""")


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages repeating, byte for byte, the payload of the previous offset of their partition."""
    return topic_io.producer_retries(messages(spark, folder))


REDELIVERED_MESSAGES_SQL = quote_reserved("""SELECT m.topic, m.partition, m.offset FROM log_messages m
JOIN log_messages p ON p.topic = m.topic AND p.partition = m.partition AND p.offset = m.offset - 1
WHERE m.value IS NOT NULL AND m.value = p.value""")


def publish_log_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each distinct stored line as one unkeyed message to a fresh topic; return its messages."""
    path = scratch_path(spark, "topic")
    topic_io.publish_lines(distinct_positions(lines(spark, folder)), topic_io.TopicTable(spark, path, "edge-access"))
    return topic_io.read_topic_table(spark, path).select("key", "value")


PUBLISH_LOG_TO_TOPIC_SQL = """SELECT NULL::BLOB AS key, encode(value || chr(10)) AS value
FROM (SELECT DISTINCT file_name, line_no, value FROM access_lines)"""


def topic_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored lines to a fresh topic and read every message back as a line."""
    path = scratch_path(spark, "topic")
    topic_io.publish_lines(distinct_positions(lines(spark, folder)), topic_io.TopicTable(spark, path, "edge-access"))
    return topic_io.decode_messages(topic_io.read_topic_table(spark, path)).select("line", "ok")


TOPIC_ROUNDTRIP_SQL = "SELECT value AS line, true AS ok FROM (SELECT DISTINCT file_name, line_no, value FROM access_lines)"

