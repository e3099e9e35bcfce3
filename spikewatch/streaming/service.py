"""Blocklist services over a stream, one detection per micro-batch.

A micro-batch (one trigger of the stream) is analysed on its own, with fresh
statistics, exactly as a poll-and-detect service analyses each poll.  The
handlers below are ``foreachBatch`` functions:

* the requests of the micro-batch are reduced once to the compact
  ``(ts, ip, hits)`` table, which is persisted for the micro-batch and
  released afterwards, so every statistic and join reads it instead of
  re-parsing the input;
* the listed clients go to the configured sinks.  Both sinks are idempotent
  per ``batch_id``: the keyed sink adds only keys it does not hold, the text
  sink replaces the ``batch=<id>`` folder of that micro-batch.  A micro-batch
  that Spark replays after a failure therefore changes nothing;
* one metrics row per micro-batch is written under ``batch_id=<id>``,
  replaced on replay.

Stream progress lives in the query's checkpoint location, which must be on
storage every node sees; a restart with the same checkpoint resumes after the
last committed micro-batch and processes no input twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.parse import with_parsed_request
from spikewatch.operators.detect import Profile, Traffic
from spikewatch.operators.sinks import KeyedBlocklist, TextBlocklist
from spikewatch.sources.topic import message_requests

# What each micro-batch records about itself.
METRIC_COLUMNS = ("batch_id", "messages", "valid", "invalid", "listed")


def message_batch_requests(batch: DataFrame) -> DataFrame:
    """Decode and parse a micro-batch of topic messages; every message keeps a row."""
    return message_requests(batch.select("topic", "partition", "offset", "value"))


def line_batch_requests(batch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Parse a micro-batch of text lines (column ``value``); every line keeps a row."""
    return with_parsed_request(batch.select(*by, "value"), "value")


class BlocklistService:
    """A ``foreachBatch`` handler that lists each micro-batch's flooding clients.

    ``requests`` turns the micro-batch into parsed rows with ``is_valid``,
    ``ts`` and ``ip`` (:func:`message_batch_requests` for a topic,
    :func:`line_batch_requests` for text lines).  ``by`` names columns of those
    rows that split one micro-batch into groups with their own thresholds
    (for example the source file).  ``keyed``, ``text`` and ``listed_path``
    are the sinks; ``metrics_path`` receives one metrics row per micro-batch.
    """

    def __init__(self, requests: Callable[[DataFrame], DataFrame] = message_batch_requests,
                 profile: Profile | str = Profile.SERVICE, by: Sequence[str] = (),
                 keyed: KeyedBlocklist | None = None, text: TextBlocklist | None = None,
                 listed_path: str | None = None, metrics_path: str | None = None,
                 origin: str | None = "service"):
        self.requests = requests
        self.profile = Profile(profile)
        self.by = list(by)
        self.keyed = keyed
        self.text = text
        self.listed_path = listed_path
        self.metrics_path = metrics_path
        self.origin = origin

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation(f"batch-{batch_id}")
        parsed = self.requests(batch).observe(
            seen, F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.col("is_valid").cast("bigint")), F.lit(0)).alias("valid"))
        traffic = Traffic(parsed, by=self.by, valid="is_valid")
        cells = traffic.cells.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            cells.count()
            listed = traffic.blacklist(self.profile).persist(StorageLevel.MEMORY_AND_DISK)
            n_listed = listed.count()
            if self.listed_path:
                (listed.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                 .write.mode("overwrite").parquet(f"{self.listed_path}/batch_id={batch_id}"))
            if self.text is not None:
                self.text.append(listed, batch_id=batch_id)
            if self.keyed is not None:
                self.keyed.upsert(listed, self.origin)
            listed.unpersist()
        finally:
            cells.unpersist()
        if self.metrics_path:
            m = seen.get
            row = (batch_id, int(m["messages"]), int(m["valid"]), int(m["messages"]) - int(m["valid"]), n_listed)
            (spark.createDataFrame([row], "batch_id BIGINT, messages BIGINT, valid BIGINT, invalid BIGINT, "
                                          "listed BIGINT")
             .write.mode("overwrite").parquet(f"{self.metrics_path}/batch_id={batch_id}"))


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of ``stream``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every
    five seconds, the pause the poll loop keeps between polls).  Use
    ``{"availableNow": True}`` to drain what is there and stop.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def run_topic_service(stream: DataFrame, checkpoint: str, keyed: KeyedBlocklist | None = None,
                      text: TextBlocklist | None = None, metrics_path: str | None = None,
                      listed_path: str | None = None, profile: Profile | str = Profile.SERVICE,
                      trigger: dict | None = None) -> StreamingQuery:
    """The topic service: each micro-batch of messages (every partition together) is one detection.

    ``stream`` is a streaming DataFrame in the broker's message schema, from
    :func:`spikewatch.sources.topic.read_kafka` or
    :func:`spikewatch.sources.topic.read_topic_stream`.
    """
    handler = BlocklistService(message_batch_requests, profile, keyed=keyed, text=text,
                               listed_path=listed_path, metrics_path=metrics_path)
    return start(stream, handler, checkpoint, trigger)


def read_log_folder_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """New text files of a log folder as a stream of ``file_name, value`` lines.

    Files are taken oldest first, ``files_per_trigger`` per micro-batch, and
    split on newline only.  ``file_name`` is the file's path.
    """
    return (spark.readStream.option("maxFilesPerTrigger", str(files_per_trigger))
            .option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), "value"))


def run_folder_service(spark: SparkSession, log_dir: str, checkpoint: str, listed_path: str,
                       text: TextBlocklist | None = None, profile: Profile | str = Profile.SERVICE,
                       files_per_trigger: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """The log-folder service: every new file is analysed with its own thresholds.

    Each file is its own group, so the result does not depend on how many
    files one trigger takes.  Listed clients are written to ``listed_path``
    (``file_name, ip, hits, batch_id``) and appended to ``text``.
    """
    stream = read_log_folder_stream(spark, log_dir, files_per_trigger)
    handler = BlocklistService(lambda b: line_batch_requests(b, ("file_name",)), profile,
                               by=("file_name",), text=text, listed_path=listed_path)
    return start(stream, handler, checkpoint, trigger)
