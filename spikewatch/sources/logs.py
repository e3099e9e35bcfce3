"""Access-log sources: stored line tables and plain text log folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spikewatch.functions.parse import valid_rows, with_parsed_request
from spikewatch.session import scratch_path

LINE_COLUMNS = ("file_name", "line_no", "value")


def read_access_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw log lines: ``file_name STRING, line_no BIGINT, value STRING``.

    Rows are returned as stored, repeated deliveries included.
    """
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def positioned_lines(reader: DataFrameReader | DataStreamReader, path: str, line_sep: str = "\n") -> DataFrame:
    """The lines of text files with the block they were read from: ``file_name, block, value``."""
    return (reader.option("lineSep", line_sep).option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of :func:`positioned_lines` from 1 in each file: ``file_name, line_no, value``.

    Spark reads a large file in blocks, each in the order of the file.  The
    lines are stored once with their place in their task.  A line's number is
    its place in its block plus the lines of the blocks before, so only one row
    per block is ever put in order.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "text-lines")
    lines.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (stored.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return stored.join(blocks, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def read_log_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Plain-text log files as lines: ``file_name, line_no, value``.

    Lines are split on ``line_sep`` only, so a carriage return stays part of
    its line.  ``line_no`` numbers the lines of each file from 1, whatever its size.
    """
    return number_lines(positioned_lines(spark.read, path, line_sep))


def distinct_positions(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: repeated deliveries of a line collapse.

    Rows that share a position are copies of one delivered line, so a hash
    distinct over the row (which keeps the aggregation map-side combinable)
    keeps exactly one row per position.
    """
    return lines.distinct()


def parsed_lines(lines: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Every distinct stored line with its parsed request fields and ``is_valid``.

    Repeated deliveries are dropped before parsing, so the shuffle carries the
    raw lines once and each distinct line is parsed once.
    """
    return with_parsed_request(distinct_positions(lines), "value", keep_layout=keep_layout)


def valid_requests(lines: DataFrame, columns: tuple[str, ...] = ("ip", "ts")) -> DataFrame:
    """Valid requests of a line table, each distinct position once.

    Returns ``file_name, line_no`` plus ``columns`` of the parsed fields.  Lines
    are parsed where they are read and only the requested fields travel
    through the deduplicating shuffle, not the raw text.  Valid rows are kept
    with :func:`spikewatch.functions.parse.valid_rows`, so the line regex runs
    once per line whatever filters later joins imply.
    """
    parsed = with_parsed_request(lines, "value")
    fields = [c for c in dict.fromkeys(columns) if c not in ("file_name", "line_no")]
    return distinct_positions(valid_rows(parsed, fields, keep=("file_name", "line_no")))
