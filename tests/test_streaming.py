"""Streaming services and event-time jobs on small file-backed streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from request_logs import BASE, golden_lines, lines_df, log_line
from spikewatch.operators.detect import Traffic
from spikewatch.operators.sinks import KEYED_SCHEMA, KeyedBlocklist, TextBlocklist
from spikewatch.sources.logs import valid_requests
from spikewatch.sources.topic import read_topic_stream
from spikewatch.streaming.event_time import hits_per_second_watermarked, ip_running_totals, valid_message_requests
from spikewatch.streaming.service import BlocklistService, run_folder_service, run_topic_service

DRAIN = {"availableNow": True}


def message_rows(lines: list[str], partitions: int = 3, extra: list | None = None) -> list[tuple]:
    """Lines as unkeyed messages spread over ``partitions`` partitions with dense offsets."""
    rows, next_offset = [], [0] * partitions
    payloads = [(line + "\n").encode() for line in lines] + (extra or [])
    for i, value in enumerate(payloads):
        p = i % partitions
        rows.append((None, value, "edge-access", p, next_offset[p], dt.datetime(2024, 3, 4), 0))
        next_offset[p] += 1
    return rows


def write_batches(spark, folder: str, batches: list[list[tuple]], schema: str) -> None:
    """One Parquet file per batch, each written later than the one before."""
    for i, rows in enumerate(batches):
        path = f"{folder}/part-{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(f"{path}/{f}", (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


MSG_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
              "timestamp TIMESTAMP, timestampType INT")


@pytest.fixture()
def topic_run(spark, tmp_path):
    # Made-up payloads beside the golden log: one invalid UTF-8 and one NULL.
    extra = [b"\xff\xfe not text\n", None]
    first = message_rows(golden_lines(), extra=extra)
    second = message_rows(golden_lines())
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    write_batches(spark, topic, [first, second], MSG_SCHEMA)
    keyed = KeyedBlocklist(spark, str(tmp_path / "keyed")).create(spark.createDataFrame([], KEYED_SCHEMA))
    text = TextBlocklist(spark, str(tmp_path / "text"))
    paths = {"metrics": str(tmp_path / "metrics"), "listed": str(tmp_path / "listed"),
             "ckpt": str(tmp_path / "ckpt"), "topic": topic}

    def run():
        stream = read_topic_stream(spark, topic + "/*", files_per_trigger=1)
        q = run_topic_service(stream, paths["ckpt"], keyed=keyed, text=text, metrics_path=paths["metrics"],
                              listed_path=paths["listed"], trigger=DRAIN)
        q.awaitTermination(300)
        assert q.exception() is None
    return run, keyed, text, paths


def test_topic_service_two_batches(spark, topic_run):
    run, keyed, text, paths = topic_run
    run()
    metrics = sorted(tuple(r) for r in spark.read.parquet(paths["metrics"]).select(
        "batch_id", "messages", "valid", "invalid", "listed").collect())
    assert metrics == [(0, 88, 86, 2, 3), (1, 86, 86, 0, 3)]
    listed = {(r.batch_id, r.ip, r.hits) for r in spark.read.parquet(paths["listed"]).collect()}
    assert listed == {(b, ip, h) for b in (0, 1) for ip, h in
                      (("203.0.113.1", 24), ("203.0.113.2", 6), ("203.0.113.3", 8))}
    assert text.read().count() == 6
    assert keyed.read().count() == 3
    assert {r.origin for r in keyed.read().collect()} == {"service"}


def test_topic_service_restart_processes_nothing(spark, topic_run):
    run, keyed, text, paths = topic_run
    run()
    run()
    assert spark.read.parquet(paths["metrics"]).count() == 2
    assert text.read().count() == 6
    assert keyed.read().count() == 3


def test_replayed_batch_changes_no_sink(spark, tmp_path):
    keyed = KeyedBlocklist(spark, str(tmp_path / "keyed")).create(spark.createDataFrame([], KEYED_SCHEMA))
    text = TextBlocklist(spark, str(tmp_path / "text"))
    handler = BlocklistService(keyed=keyed, text=text, metrics_path=str(tmp_path / "metrics"))
    batch = spark.createDataFrame(message_rows(golden_lines()), MSG_SCHEMA)
    handler(batch, 7)
    before = (sorted(r.ip for r in keyed.read().collect()), sorted(r.value for r in text.read().collect()))
    handler(batch, 7)
    after = (sorted(r.ip for r in keyed.read().collect()), sorted(r.value for r in text.read().collect()))
    assert before == after and len(before[0]) == 3 and len(before[1]) == 3
    assert spark.read.parquet(str(tmp_path / "metrics")).count() == 1


def test_folder_service_matches_grouped_batch(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    quiet = [log_line(f"192.0.2.{i % 5}", i) for i in range(30)]
    files = {"a.log": golden_lines(), "b.log": quiet + ["not a log line", ""], "c.log": ["junk only"]}
    for i, (name, lines) in enumerate(files.items()):
        p = logs / name
        p.write_text("\n".join(lines) + "\n", encoding="utf-8")
        os.utime(p, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    text = TextBlocklist(spark, str(tmp_path / "text"))
    listed_path = str(tmp_path / "listed")
    q = run_folder_service(spark, str(logs), str(tmp_path / "ckpt"), listed_path, text=text, trigger=DRAIN)
    q.awaitTermination(300)
    assert q.exception() is None
    got = {(os.path.basename(r.file_name), r.ip, r.hits, r.batch_id)
           for r in spark.read.parquet(listed_path).collect()}
    by_file = {}
    for name, lines in files.items():
        reqs = valid_requests(lines_df(spark, lines, name)) if lines else None
        by_file[name] = {(r.ip, r.hits) for r in Traffic(reqs).blacklist("service").collect()}
    assert {(f, ip, h) for f, ip, h, _ in got} == {(f, ip, h) for f, s in by_file.items() for ip, h in s}
    assert {b for *_, b in got} == {0}
    assert text.read().count() == len(by_file["a.log"]) + len(by_file["b.log"])


def test_watermark_drops_late_requests(spark, tmp_path):
    batches = [[log_line("192.0.2.1", t) for t in (0, 1, 1)], [log_line("192.0.2.1", 3600)],
               [log_line("192.0.2.1", 3601)], [log_line("192.0.2.2", 2), log_line("192.0.2.3", 3590)]]
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    write_batches(spark, topic, [message_rows(b) for b in batches], MSG_SCHEMA)
    counts = hits_per_second_watermarked(
        valid_message_requests(read_topic_stream(spark, topic + "/*", files_per_trigger=1)), "10 minutes")
    q = (counts.writeStream.format("memory").queryName("wm_test").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(**DRAIN).start())
    q.awaitTermination(300)
    base = BASE.replace(tzinfo=None)
    got = {int((r.ts - base).total_seconds()): r.hits for r in spark.table("wm_test").collect()}
    # Seconds 0 and 1 are emitted once the watermark passes them; the request
    # at second 2 comes after the watermark moved an hour ahead and is dropped.
    assert got == {0: 1, 1: 2}
    dropped = sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in q.recentProgress)
    assert dropped == 1


def test_running_totals(spark, tmp_path):
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    b1 = [log_line("192.0.2.1", 0), log_line("192.0.2.2", 1)]
    b2 = [log_line("192.0.2.1", 5), log_line("192.0.2.1", 6)]
    write_batches(spark, topic, [message_rows(b1), message_rows(b2)], MSG_SCHEMA)
    totals = ip_running_totals(valid_message_requests(read_topic_stream(spark, topic + "/*", files_per_trigger=1)))
    q = (totals.writeStream.format("memory").queryName("ip_totals_test").outputMode("complete")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(**DRAIN).start())
    q.awaitTermination(300)
    got = {r.ip: r.hits for r in spark.table("ip_totals_test").collect()}
    assert got == {"192.0.2.1": 3, "192.0.2.2": 1}
