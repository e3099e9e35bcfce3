"""Readers, offset-range joins, deduplication and blocklist sinks, checked against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from request_logs import golden_lines, lines_df, log_line
from spikewatch import Profile
from spikewatch.operators.detect import Traffic
from spikewatch.operators.sinks import KEYED_SCHEMA, KeyedBlocklist, TextBlocklist, put_items
from spikewatch.plans import logs, quality
from spikewatch.session import shared_dir
from spikewatch.sources.logs import read_log_text, valid_requests
from spikewatch.sources.topic import TopicTable, join_offset_ranges, owned_messages, producer_retries, publish_lines


def test_repeated_deliveries_count_once(spark):
    lines = [log_line("192.0.2.1", 0), log_line("192.0.2.1", 0), log_line("192.0.2.2", 1), "not a request"]
    rows = [("f", 1, lines[0]), ("f", 1, lines[0]), ("f", 2, lines[1]), ("f", 3, lines[2]),
            ("f", 4, lines[3]), ("f", 4, lines[3]), ("g", 1, lines[0])]
    df = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")
    got = sorted((r.file_name, r.line_no, r.ip) for r in valid_requests(df).collect())
    assert got == [("f", 1, "192.0.2.1"), ("f", 2, "192.0.2.1"), ("f", 3, "192.0.2.2"), ("g", 1, "192.0.2.1")]


def test_counted_validity_equals_filtering(spark):
    from spikewatch.functions.parse import with_parsed_request

    lines = golden_lines() + ["", "garbage", '192.0.2.9 - - [99/Foo/2015:00:00:00 +0000] "GET / HTTP/1.0" 200 1']
    parsed = with_parsed_request(lines_df(spark, lines))
    counted = Traffic(parsed, valid="is_valid")
    filtered = Traffic(parsed.where("is_valid"))
    for attr in ("cells", "per_second", "per_ip"):
        assert sorted(map(tuple, getattr(counted, attr).collect())) == \
            sorted(map(tuple, getattr(filtered, attr).collect()))
    assert sorted(map(tuple, counted.blacklist().collect())) == sorted(map(tuple, filtered.blacklist().collect()))


def test_materialized_traffic_gives_the_same_blocklist(spark):
    df = valid_requests(lines_df(spark, golden_lines()))
    for profile in Profile:
        plain = sorted(map(tuple, Traffic(df).blacklist(profile).collect()))
        kept = sorted(map(tuple, Traffic(df).materialized().blacklist(profile).collect()))
        assert plain == kept


def test_plan_does_not_depend_on_file_count(spark, tmp_path):
    df = lines_df(spark, golden_lines())
    shapes = []
    for files in (1, 16):
        path = str(tmp_path / str(files))
        df.repartition(files).write.parquet(f"{path}/access_lines.parquet")
        plan = logs.hits_per_second(spark, path)._jdf.queryExecution().executedPlan().toString()
        shapes.append(re.findall(r"\b(Exchange|HashAggregate|FileScan|Sort|Generate)\b", plan))
        assert "Exchange" not in logs.scan_log_lines(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert shapes[0] == shapes[1]


def test_two_sends_give_unique_positions(spark, tmp_path):
    # Made-up payloads for the test.
    topic = TopicTable(spark, str(tmp_path / "topic"), "t", partitions=2)
    for lines in (["a", "b", "c"], ["d", "e"]):
        publish_lines(spark.createDataFrame([(x,) for x in lines], "value string"), topic)
    rows = spark.read.parquet(topic.path).select("partition", "offset").collect()
    assert len(rows) == len(set(rows)) == 5
    for p in {r.partition for r in rows}:
        offsets = sorted(r.offset for r in rows if r.partition == p)
        assert offsets == list(range(len(offsets)))


def test_invalid_lines_have_reasons(spark, tmp_path):
    # Deliberately corrupted lines, made up for the test.
    good = golden_lines()[0]
    bad_day = re.sub(r"\[\d\d/", "[32/", good)
    lines_df(spark, [good, bad_day, "not a log line"]).write.parquet(f"{tmp_path}/access_lines.parquet")
    got = {r.line_no: r.reason for r in quality.invalid_lines(spark, str(tmp_path)).collect()}
    assert got == {2: "time", 3: "format"}


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context()
        conf: dict = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_read_log_text_numbers_lines(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    # Made-up log files for the test; the second ends without a newline and has a CR line.
    (folder / "a.log").write_text("one\ntwo\nthree\n")
    (folder / "b.log").write_text("x\r\ny")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value)
                 for r in read_log_text(spark, str(folder)).collect())
    assert got == [("a.log", 1, "one"), ("a.log", 2, "two"), ("a.log", 3, "three"),
                   ("b.log", 1, "x\r"), ("b.log", 2, "y")]


def _messages(spark, rng, partitions=3, per_partition=40):
    rows = [("t", p, o, f"m{p}-{o}".encode()) for p in range(partitions) for o in range(per_partition)]
    return spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, value BINARY"), rows


def _ranges(rng, partitions=3, n=12, top=45):
    out = []
    for b in range(n):
        p = rng.randrange(partitions)
        lo = rng.randrange(top)
        hi = lo + rng.randrange(0, 15)
        out.append((b, "t", p, lo, hi))
    return out


def test_offset_range_join_matches_brute_force(spark):
    rng = random.Random(7)
    msgs, mrows = _messages(spark, rng)
    ranges = _ranges(rng)
    rdf = spark.createDataFrame(ranges, "batch_id INT, topic STRING, partition INT, from_offset BIGINT, "
                                        "until_offset BIGINT")
    got = sorted((r.batch_id, r.partition, r.offset)
                 for r in join_offset_ranges(msgs, rdf, width=4).collect())
    want = sorted((b, p, o) for (_, p, o, _) in mrows for (b, _, rp, lo, hi) in ranges
                  if rp == p and lo <= o < hi)
    assert got == want


def test_owned_messages_take_the_lowest_poll(spark):
    rng = random.Random(11)
    msgs, mrows = _messages(spark, rng)
    ranges = _ranges(rng)
    polls = spark.createDataFrame(ranges, "batch_id INT, topic STRING, partition INT, from_offset BIGINT, "
                                          "until_offset BIGINT")
    got = sorted((r.batch_id, r.partition, r.offset) for r in owned_messages(msgs, polls).collect())
    want = []
    for (_, p, o, _) in mrows:
        owners = [b for (b, _, rp, lo, hi) in ranges if rp == p and lo <= o < hi]
        if owners:
            want.append((min(owners), p, o))
    assert got == sorted(want)


def test_producer_retries(spark):
    rows = [("t", 0, 0, b"a"), ("t", 0, 1, b"a"), ("t", 0, 2, b"b"), ("t", 0, 4, b"b"),
            ("t", 1, 0, b"a"), ("t", 1, 1, None), ("t", 1, 2, None), ("t", 1, 3, b"c"), ("t", 1, 4, b"c")]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, value BINARY")
    got = sorted((r.partition, r.offset) for r in producer_retries(df).collect())
    assert got == [(0, 1), (1, 4)]


def test_keyed_blocklist_only_adds(spark, tmp_path):
    at = dt.datetime(2015, 5, 1, tzinfo=dt.timezone.utc)
    store = KeyedBlocklist(spark, str(tmp_path / "keyed")).create(
        spark.createDataFrame([("192.0.2.1", at, "seed")], KEYED_SCHEMA))
    ips = spark.createDataFrame([("192.0.2.1",), ("192.0.2.2",), ("192.0.2.2",), (None,)], "ip STRING")
    assert store.upsert(ips, "run") == 1
    assert store.upsert(ips, "run") == 0
    rows = {r.ip: r.origin for r in store.read().collect()}
    assert rows == {"192.0.2.1": "seed", "192.0.2.2": "run"}


def test_text_blocklist_append_and_replay(spark, tmp_path):
    text = TextBlocklist(spark, str(tmp_path / "text")).create(spark.createDataFrame([("192.0.2.7",)], "value STRING"))
    ips = spark.createDataFrame([("192.0.2.1",), ("192.0.2.1",), ("192.0.2.2",)], "ip STRING")
    text.append(ips, batch_id=3)
    text.append(ips, batch_id=3)
    text.append(ips.limit(1))
    values = sorted(r.value for r in text.read().collect())
    assert values == ["192.0.2.1", "192.0.2.1", "192.0.2.2", "192.0.2.7"]


def test_put_items_once_per_address(spark, tmp_path):
    out = str(tmp_path / "puts.tsv")

    class FileClient:
        """A stand-in key-value client that appends each put to a local file."""

        def put_item(self, TableName: str, Item: dict) -> None:
            with open(out, "a") as fh:
                fh.write(f"{TableName}\t{Item['ip']}\n")

    ips = spark.createDataFrame([("192.0.2.1",), ("192.0.2.1",), ("192.0.2.2",), (None,)], "ip STRING")
    put_items(ips.repartition(4), FileClient, "blocklist")
    with open(out) as fh:
        assert sorted(fh.read().splitlines()) == ["blocklist\t192.0.2.1", "blocklist\t192.0.2.2"]
