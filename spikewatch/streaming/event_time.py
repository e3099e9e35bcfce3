"""Event-time counts over a request stream.

Unlike the per-micro-batch services, these jobs keep state across
micro-batches in Spark's state store, so each second and each client is
counted over the whole stream:

* :func:`hits_per_second_watermarked` - hits per one-second event-time
  window; a watermark trails the latest request time by ``delay``, requests
  whose window has already closed are dropped, and each window is emitted
  once, when the watermark passes it (append mode).  Spark advances the
  watermark between micro-batches and judges lateness against the watermark
  of the micro-batch before, so a request is dropped once the stream has
  moved more than ``delay`` past its second at least one trigger earlier;
* :func:`ip_running_totals` - requests per client since the stream began,
  updated every micro-batch (update mode).  Its state holds one row per
  client, so it grows with the client population, not with traffic; on a
  cluster use the RocksDB state store provider for large populations.

Both take a streaming DataFrame of valid requests with ``ts`` and ``ip``
(see :func:`valid_message_requests`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.parse import valid_rows
from spikewatch.sources.topic import message_requests

# How far behind the latest request time a request may arrive and still count.
DEFAULT_DELAY = "10 minutes"


def valid_message_requests(messages: DataFrame) -> DataFrame:
    """Valid requests of a message stream: ``topic, partition, offset, ts, ip``."""
    parsed = message_requests(messages.select("topic", "partition", "offset", "value"))
    return valid_rows(parsed, ["ts", "ip"], keep=("topic", "partition", "offset"))


def hits_per_second_watermarked(requests: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Hits per event-time second, late requests dropped: ``ts, hits`` (append mode)."""
    return (requests.withWatermark("ts", delay)
            .groupBy(F.window("ts", "1 second").alias("w"))
            .agg(F.count(F.lit(1)).alias("hits"))
            .select(F.col("w.start").alias("ts"), "hits"))


def ip_running_totals(requests: DataFrame) -> DataFrame:
    """Requests per client over the whole stream: ``ip, hits, first_ts, last_ts`` (update mode)."""
    return requests.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def write_stream(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                 trigger: dict | None = None):
    """Write a stateful result to Parquet (append mode) or through ``foreachBatch`` (update mode).

    In update mode every micro-batch writes the rows it changed under
    ``batch_id=<id>``; the latest row per key is the current value.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    if mode == "append":
        return writer.format("parquet").option("path", path).start()

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))

    return writer.foreachBatch(write_changes).start()
