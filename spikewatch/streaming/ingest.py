"""Jobs that take in a stream once and keep it as tables.

Each micro-batch writes to partitions that carry its number.  A micro-batch that
Spark repeats after a failure replaces them, and the checkpoint remembers what
has been read, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.sources.logs import number_lines, positioned_lines
from spikewatch.sources.topic import message_requests
from spikewatch.streaming.service import start

REQUEST_FIELDS = ("ip", "ts", "http", "status", "bytes", "referrer", "user_agent")
POSITION = ("topic", "partition", "offset")


def write_batch(rows: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Store a micro-batch's rows, partitioned by ``by`` and the micro-batch, in place of an earlier attempt."""
    rows = rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
    if by:
        rows = rows.hint("rebalance", *by)
    (rows.write.partitionBy(*by, "batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))


def archive_topic(stream: DataFrame, requests_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Split a stream of messages into a table of requests by UTC day, and a quarantine of all other messages.

    Requests have ``topic, partition, offset, day`` and the parsed fields.  A
    late line belongs to the day of its own time.  The quarantine keeps
    ``topic, partition, offset, value, reason``: ``null`` for a missing payload,
    ``utf8`` for one that is not text, ``line`` for text that is no request.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = message_requests(batch, keep=("value",)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).alias("day")
            write_batch(parsed.where("is_valid").select(*POSITION, day, *REQUEST_FIELDS), requests_path, batch_id, ("day",))
            reason = F.when(F.col("value").isNull(), "null").when(~F.col("ok"), "utf8").otherwise("line").alias("reason")
            write_batch(parsed.where("not is_valid").select(*POSITION, "value", reason), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return start(stream, split, checkpoint, trigger)


def import_log_folder(spark: SparkSession, folder: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the lines of a folder's new text files to the table at ``path``: ``file_name, line_no, value``.

    Files are found in subfolders, too.  ``line_no`` is the line's position in
    its file, from 1, and ``file_name`` the file's path.  Files may be of any
    size: each is read by as many tasks as it has blocks.  A file must be
    complete when it appears.
    """
    def number(batch: DataFrame, batch_id: int) -> None:
        write_batch(number_lines(batch), path, batch_id)

    return start(positioned_lines(spark.readStream, folder), number, checkpoint, trigger)
