"""The topic service over stored polls: detect in each poll, write every output, and remember what is done.

A poll is a micro-batch that a consumer took.  :func:`take_in_polls` handles all
polls that a :class:`~spikewatch.operators.ledger.Ledger` does not know yet and
stores, for each:

* ``listed`` - the clients to block, under the poll's own thresholds
* ``delivered`` - messages of each partition
* ``quarantine`` - messages without a payload or not in UTF-8
* ``metrics`` - one row with the poll's counts
* ``clients`` - requests of each client

:func:`keep_totals` folds an output into running totals per client.  They live in
Spark's state store, so each poll's rows are read once, also after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators.detect import Profile, Traffic
from spikewatch.operators.ledger import Ledger
from spikewatch.operators.sinks import KeyedBlocklist, TextBlocklist
from spikewatch.sources.topic import owned_messages, poll_messages, poll_requests, undecodable
from spikewatch.streaming.event_time import write_stream

SCHEMAS = {
    "listed": "ip STRING, hits BIGINT, batch_id BIGINT",
    "clients": "ip STRING, hits BIGINT, batch_id BIGINT",
    "delivered": "topic STRING, partition INT, messages BIGINT, batch_id BIGINT",
    "quarantine": "topic STRING, partition INT, offset BIGINT, value BINARY, reason STRING, batch_id BIGINT",
    "metrics": "polled_at TIMESTAMP, messages BIGINT, valid BIGINT, invalid BIGINT, listed BIGINT, batch_id BIGINT",
}


def poll_metrics(polls: DataFrame, delivered: DataFrame, clients: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per poll: time, messages, valid and invalid requests, and listed clients.

    Every input is already counted per poll and partition or client, so no message is parsed or moved for it.
    """
    counts = (delivered.groupBy("batch_id").agg(F.sum("messages").alias("messages"))
              .join(clients.groupBy("batch_id").agg(F.sum("hits").alias("valid")), "batch_id", "left")
              .join(listed.groupBy("batch_id").agg(F.count("*").alias("listed")), "batch_id", "left"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (polls.groupBy("batch_id").agg(F.min("polled_at").alias("polled_at")).join(counts, "batch_id", "left")
            .select("batch_id", "polled_at", number("messages").alias("messages"), number("valid").alias("valid"),
                    (number("messages") - number("valid")).alias("invalid"), number("listed").alias("listed")))


def take_in_polls(ledger: Ledger, messages: DataFrame, polls: DataFrame, profile: Profile | str = Profile.SERVICE,
                  exactly_once: bool = False, keyed: KeyedBlocklist | None = None, text: TextBlocklist | None = None) -> int:
    """Detect in every poll that is not finished, and write all outputs; returns the number of polls taken in.

    Every delivery of a message counts, as in a poll loop; with ``exactly_once``
    a message counts only in the first poll that delivered it, as in a
    checkpointed stream.  The blocklists are brought up to date before the
    polls count as finished, and neither changes when a poll is repeated.
    """
    todo = ledger.pending(polls)
    n = todo.count()
    if not n:
        return 0
    mine = polls.join(todo, "batch_id", "left_semi")
    ranges = polls if exactly_once else mine
    requests = poll_requests(messages, ranges, exactly_once=exactly_once)
    places = messages.select("topic", "partition", "offset")
    deliver = owned_messages if exactly_once else poll_messages
    if exactly_once:
        requests = requests.join(todo, "batch_id", "left_semi")
    traffic = Traffic(requests, by=("batch_id",)).materialized()
    ledger.write("clients", traffic.per_ip)
    ledger.write("listed", traffic.blacklist(profile))
    ledger.write("delivered", deliver(places, ranges).join(todo, "batch_id", "left_semi")
                 .groupBy("batch_id", "topic", "partition").agg(F.count("*").alias("messages")))
    ledger.write("quarantine", deliver(undecodable(messages), ranges).join(todo, "batch_id", "left_semi"))

    stored = {name: ledger.spark.read.schema(SCHEMAS[name]).parquet(ledger.output(name)).join(todo, "batch_id", "left_semi")
              for name in ("delivered", "clients", "listed")}
    ledger.write("metrics", poll_metrics(mine, **stored))
    if text is not None:
        text.append_batches(stored["listed"])
    if keyed is not None:
        keyed.upsert(stored["listed"], "service")
    ledger.commit(todo)
    return n


def keep_totals(ledger: Ledger, output: str, total: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """Fold the new rows of an output into totals per ``ip``, and return the totals so far.

    ``total`` groups a stream of the output's rows by ``ip``.  Call it after
    :func:`take_in_polls` has returned, since only finished polls stay as they are.
    """
    spark: SparkSession = ledger.spark
    stream = spark.readStream.schema(SCHEMAS[output]).parquet(ledger.output(output))
    path = ledger.output(name)
    write_stream(total(stream), path, f"{path}-checkpoint", mode="update", trigger={"availableNow": True}).awaitTermination()
    changes = spark.read.parquet(path)
    columns = [c for c in changes.columns if c not in ("ip", "batch_id")]
    return (changes.groupBy("ip").agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
            .select("ip", *[F.col("last")[c].alias(c) for c in columns]))


def listing_totals(listed: DataFrame) -> DataFrame:
    """For each listed client, the first poll that listed it and the number of polls that did."""
    return listed.groupBy("ip").agg(F.min("batch_id").alias("first_batch_id"), F.count("*").alias("batches"))


def client_totals(clients: DataFrame) -> DataFrame:
    """For each client, its requests and the first and last poll with one."""
    return clients.groupBy("ip").agg(F.sum("hits").alias("hits"), F.min("batch_id").alias("first_batch_id"),
                                     F.max("batch_id").alias("last_batch_id"))
