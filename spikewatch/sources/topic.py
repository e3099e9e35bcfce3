"""Topic messages in a message broker's source schema, and the consumer's polls.

A topic is either a live Kafka topic (``format("kafka")``) or a table with the
same columns: ``key BINARY, value BINARY, topic STRING, partition INT,
offset BIGINT, timestamp TIMESTAMP, timestampType INT``.  A poll table lists
which offset ranges each micro-batch delivered:
``batch_id, topic, partition, from_offset, until_offset, polled_at``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.functions.parse import decode_payload, valid_rows, with_parsed_request

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

# Width of the offset buckets used to join messages with poll ranges.
OFFSET_BUCKET = 1 << 16


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic in broker schema."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               max_offsets_per_trigger: int | None = None,
               max_partition_fetch_bytes: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset.

    Needs the Spark Kafka connector on the classpath.  ``max_offsets_per_trigger``
    and ``max_partition_fetch_bytes`` cap how much one micro-batch takes.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if max_partition_fetch_bytes:
        reader = reader.option("kafka.max.partition.fetch.bytes", str(max_partition_fetch_bytes))
    return reader.load()


MESSAGE_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                  "timestamp TIMESTAMP, timestampType INT")


def read_topic_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of stored topic files (broker schema) read as a stream, oldest file first.

    The file-backed counterpart of :func:`read_kafka`: each new Parquet file
    is new messages.  ``path`` may be a pattern.  ``files_per_trigger`` caps the files of one micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """The consumer's poll ranges, one row per poll, topic and partition."""
    return spark.read.parquet(path).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset", "polled_at"
    ).dropDuplicates(["batch_id", "topic", "partition"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, line, ok`` for every message.

    ``line`` is the payload as UTF-8 text without its one trailing newline;
    NULL and non-UTF-8 payloads give ``ok = false`` and a NULL line instead of
    failing the job.
    """
    line, ok = decode_payload(F.col("value"))
    return messages.select("topic", "partition", "offset", line.alias("line"), ok.alias("ok"))


def _bucketed_ranges(ranges: DataFrame, lo: str, hi: str, width: int) -> DataFrame:
    """Explode each ``[lo, hi)`` range into the offset buckets it overlaps."""
    first = F.floor(F.col(lo) / width)
    last = F.floor((F.col(hi) - 1) / width)
    return ranges.where(F.col(hi) > F.col(lo)).withColumn(
        "__bucket", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint")))
    )


def join_offset_ranges(messages: DataFrame, ranges: DataFrame, lo: str = "from_offset",
                       hi: str = "until_offset", how: str = "inner",
                       width: int = OFFSET_BUCKET) -> DataFrame:
    """Join messages to the ``[lo, hi)`` ranges of the same topic and partition.

    A range join done as an equi-join: ranges are exploded into fixed-width
    offset buckets (a small table, one row per bucket a range touches) and
    every message carries its own bucket, so each message meets only the
    ranges near its offset instead of every range of its partition.
    """
    rb = _bucketed_ranges(ranges, lo, hi, width).alias("r")
    mb = messages.withColumn("__bucket", F.floor(F.col("offset") / width).cast("bigint")).alias("m")
    cond = [F.col(f"m.{c}") == F.col(f"r.{c}") for c in ("topic", "partition", "__bucket")]
    cond += [F.col("m.offset") >= F.col(f"r.{lo}"), F.col("m.offset") < F.col(f"r.{hi}")]
    other = [c for c in ranges.columns if c not in ("topic", "partition")]
    return mb.join(rb, cond, how).select(*[F.col(f"m.{c}") for c in messages.columns], *[F.col(f"r.{c}") for c in other])


def poll_messages(messages: DataFrame, polls: DataFrame) -> DataFrame:
    """Messages as each poll delivered them: one row per (poll, message).

    A message re-delivered by a later poll (a replay after a restart) appears
    once for each poll that delivered it.
    """
    return join_offset_ranges(messages, polls.select(
        "batch_id", "topic", "partition", "from_offset", "until_offset"))


def offset_segments(polls: DataFrame) -> DataFrame:
    """Split each partition's offsets into segments that every poll covers whole.

    Output per ``topic, partition``: ``seg_from, seg_until`` (a half-open
    offset range), ``owner`` (the lowest ``batch_id`` covering it) and
    ``cover`` (how many distinct polls cover it).  Segments no poll covers are
    left out.  Works on the poll table only, whose size grows with the number
    of polls and partitions, not with the messages.
    """
    ranges = polls.where(F.col("until_offset") > F.col("from_offset"))
    points = (
        ranges.select("topic", "partition", F.col("from_offset").alias("p"))
        .union(ranges.select("topic", "partition", F.col("until_offset").alias("p")))
        .distinct()
    )
    w = Window.partitionBy("topic", "partition").orderBy("p")
    segs = points.select("topic", "partition", F.col("p").alias("seg_from"),
                         F.lead("p").over(w).alias("seg_until")).where(F.col("seg_until").isNotNull())
    r = ranges.select("topic", "partition", "batch_id", "from_offset", "until_offset")
    return (join_offset_ranges(segs.withColumnRenamed("seg_from", "offset"), r)  # a poll that covers the start covers all
            .groupBy("topic", "partition", F.col("offset").alias("seg_from"), "seg_until")
            .agg(F.min("batch_id").alias("owner"), F.countDistinct("batch_id").alias("cover")))


def owned_messages(messages: DataFrame, polls: DataFrame) -> DataFrame:
    """Each message once, in the lowest poll that delivered it (``batch_id``).

    This is what a checkpointed stream processes: a replayed range adds
    nothing.  Messages no poll delivered are left out.
    """
    segs = offset_segments(polls).select(
        "topic", "partition", "seg_from", "seg_until", F.col("owner").alias("batch_id"))
    return join_offset_ranges(messages, segs, lo="seg_from", hi="seg_until").drop("seg_from", "seg_until")


def message_requests(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and parse messages: adds ``line, ok`` and the parsed request fields."""
    line, ok = decode_payload(F.col("value"))
    decoded = messages.select(*keep, "topic", "partition", "offset", line.alias("line"), ok.alias("ok"))
    return with_parsed_request(decoded, "line")


def poll_requests(messages: DataFrame, polls: DataFrame, exactly_once: bool = False,
                  columns: tuple[str, ...] = ("ip", "ts")) -> DataFrame:
    """Valid requests of each poll: ``batch_id, topic, partition, offset`` plus ``columns``.

    With ``exactly_once`` every message counts only in the lowest poll that
    delivered it; otherwise every delivery counts, replays included.  Each
    message is parsed once, before it meets the polls, so the range join
    carries the parsed fields rather than the payload and a replayed message
    is not parsed again.
    """
    parsed = valid_rows(message_requests(messages.select("topic", "partition", "offset", "value")),
                        list(columns), keep=("topic", "partition", "offset"))
    delivered = owned_messages(parsed, polls) if exactly_once else poll_messages(parsed, polls)
    return delivered.select("batch_id", "topic", "partition", "offset", *columns)


def undecodable(messages: DataFrame) -> DataFrame:
    """Messages whose payload is missing (``reason = 'null'``) or not UTF-8 (``'utf8'``)."""
    valid = F.is_valid_utf8(F.col("value").cast("string"))
    reason = F.when(F.col("value").isNull(), F.lit("null")).when(~valid, F.lit("utf8"))
    return (messages.select("topic", "partition", "offset", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def producer_retries(messages: DataFrame) -> DataFrame:
    """Messages whose payload equals, byte for byte, that of the previous offset of their partition.

    The previous message is found by an equi-join on ``offset - 1`` rather
    than a window over the partition, so a busy partition spreads over many
    tasks instead of one.
    """
    digest = F.struct(F.sha2("value", 256), F.octet_length("value")).alias("digest")  # payloads stay in the scan
    cur = messages.where(F.col("value").isNotNull()).select("topic", "partition", "offset", digest)
    prev = cur.select("topic", "partition", (F.col("offset") + 1).alias("offset"), F.col("digest").alias("before"))
    return (cur.join(prev, ["topic", "partition", "offset"], "inner")
            .where(F.col("digest") == F.col("before")).select("topic", "partition", "offset"))


def line_messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """One unkeyed message per line: ``key`` NULL and ``value`` the UTF-8 line plus a newline."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.concat(F.col(value), F.lit("\n")), "UTF-8").alias("value"),
    )


class TopicTable:
    """A topic of ``partitions`` partitions, kept as a Parquet table in the broker's message schema.

    Stands in for a broker where none is reachable.  Each write spreads over at
    most ``partitions`` tasks, one for each partition, and continues after the
    partition's last offset.  One writer at a time, as positions are read first.
    """

    def __init__(self, spark: SparkSession, path: str, topic: str, partitions: int = 16):
        self.spark = spark
        self.path = path
        self.topic = topic
        self.partitions = partitions

    def next_offsets(self) -> dict[int, int]:
        """The first free offset of each partition that has messages."""
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        return {r.partition: r.next for r in stored.groupBy("partition")
                .agg((F.max("offset") + 1).alias("next")).collect()}

    def send(self, msgs: DataFrame) -> None:
        msgs = msgs.coalesce(self.partitions)
        row = F.monotonically_increasing_id()  # the task in the upper bits, the row's place in the lower 33
        partition = F.shiftright(row, 33).cast("int")
        first = F.lit(0).cast("bigint")
        for k, offset in self.next_offsets().items():
            first = F.when(partition == k, F.lit(offset)).otherwise(first)
        msgs.select(
            "key", "value", F.lit(self.topic).alias("topic"), partition.alias("partition"),
            (first + row.bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(self.path)


class KafkaTopic:
    """A live Kafka topic (needs the Spark Kafka connector on the classpath)."""

    def __init__(self, servers: str, topic: str):
        self.servers = servers
        self.topic = topic

    def send(self, msgs: DataFrame) -> None:
        (msgs.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.servers).option("topic", self.topic).save())


def publish_lines(lines: DataFrame, target: TopicTable | KafkaTopic, value: str = "value") -> None:
    """Send every row of ``lines`` as one unkeyed message to ``target``.

    A rerun after a failure may send some lines again (at-least-once, as a
    producer does).
    """
    target.send(line_messages(lines, value))
