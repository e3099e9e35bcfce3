"""Jobs that take in polls, messages and files once: reruns, interruptions and restarts on small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from request_logs import golden_lines, lines_df, log_line
from spikewatch.operators.detect import Profile, Traffic
from spikewatch.operators.ledger import Ledger
from spikewatch.operators.sinks import KEYED_SCHEMA, KeyedBlocklist, TextBlocklist
from spikewatch.operators.sweep import threshold_sweep
from spikewatch.plans.logs import take_in_files
from spikewatch.sources.logs import read_log_text, valid_requests
from spikewatch.sources.topic import MESSAGE_SCHEMA, read_topic_stream
from spikewatch.streaming.ingest import archive_topic, import_log_folder
from spikewatch.streaming.polls import SCHEMAS, client_totals, keep_totals, listing_totals, take_in_polls

NOW = {"availableNow": True}
POLLS = "batch_id BIGINT, topic STRING, partition INT, from_offset BIGINT, until_offset BIGINT, polled_at TIMESTAMP"


def topic_rows(lines: list[str]) -> list[tuple]:
    """Messages of one partition, with a missing payload and one that is not text (both made up) at the end."""
    payloads = [(line + "\n").encode() for line in lines] + [None, b"\xff\xfe\n"]
    return [(None, p, "edge", 0, k, dt.datetime(2024, 3, 4), 0) for k, p in enumerate(payloads)]


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(topic_rows(golden_lines() * 2 + ["no request"]), MESSAGE_SCHEMA).cache()


@pytest.fixture(scope="module")
def polls(spark):
    """Two polls with one golden log each, the second one again after a restart, the rest, and an empty poll."""
    n = len(golden_lines())
    ranges = [(1, 0, n), (2, n, 2 * n), (3, n, 2 * n), (4, 2 * n, 2 * n + 3), (5, 2 * n + 3, 2 * n + 3)]
    return spark.createDataFrame([(b, "edge", 0, a, z, dt.datetime(2024, 3, 4, b)) for b, a, z in ranges], POLLS)


def service(spark, path):
    ledger = Ledger(spark, f"{path}/service")
    keyed = KeyedBlocklist(spark, f"{path}/keyed").create(spark.createDataFrame([("203.0.113.1", None, "manual")], KEYED_SCHEMA))
    return ledger, keyed, TextBlocklist(spark, f"{path}/text")


def state(ledger, keyed, text) -> dict:
    """Everything that a service run leaves behind, as rows."""
    out = {name: sorted(map(str, ledger.read(name, schema).collect())) for name, schema in SCHEMAS.items()}
    return out | {"keyed": sorted(map(str, keyed.read().collect())), "text": sorted(r.value for r in text.read().collect())}


def test_polls_are_taken_in_once(spark, tmp_path, messages, polls, monkeypatch):
    ledger, keyed, text = service(spark, tmp_path)
    assert take_in_polls(ledger, messages, polls.where("batch_id < 3"), keyed=keyed, text=text) == 2
    first = state(ledger, keyed, text)
    assert first["text"].count("203.0.113.1") == 2

    def stop(self, batches):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as stopped:
        stopped.setattr(Ledger, "commit", stop)
        with pytest.raises(RuntimeError):
            take_in_polls(ledger, messages, polls, keyed=keyed, text=text)
    assert ledger.read("listed", SCHEMAS["listed"]).where("batch_id = 3").count() == 0
    assert take_in_polls(ledger, messages, polls, keyed=keyed, text=text) == 3
    after = state(ledger, keyed, text)
    assert take_in_polls(ledger, messages, polls, keyed=keyed, text=text) == 0 and state(ledger, keyed, text) == after

    metrics = {r.batch_id: (r.messages, r.valid, r.invalid) for r in ledger.read("metrics", SCHEMAS["metrics"]).collect()}
    n = len(golden_lines())
    assert metrics == {1: (n, n, 0), 2: (n, n, 0), 3: (n, n, 0), 4: (3, 0, 3), 5: (0, 0, 0)}
    assert sorted(r.reason for r in ledger.read("quarantine", SCHEMAS["quarantine"]).collect()) == ["null", "utf8"]
    want = {(r.ip, r.hits) for r in Traffic(valid_requests(lines_df(spark, golden_lines()))).blacklist(Profile.SERVICE).collect()}
    listed = ledger.read("listed", SCHEMAS["listed"]).collect()
    assert want and {(r.batch_id, r.ip, r.hits) for r in listed} == {(b, *w) for b in (1, 2, 3) for w in want}
    stored = [(r.ip, r.origin) for r in keyed.read().collect()]
    assert sorted(stored) == sorted([("203.0.113.1", "manual")] + [(ip, "service") for ip, _ in want if ip != "203.0.113.1"])


def test_totals_survive_a_restart(spark, tmp_path, messages, polls):
    ledger, keyed, text = service(spark, tmp_path)
    for ready in (polls.where("batch_id < 2"), polls):
        take_in_polls(ledger, messages, ready, exactly_once=True)
        listings = keep_totals(ledger, "listed", listing_totals, "listings")
        clients = keep_totals(ledger, "clients", client_totals, "totals")
    assert {(r.first_batch_id, r.batches) for r in listings.collect()} == {(1, 2)}  # the third poll brought nothing new
    hits = {r.ip: (r.hits, r.first_batch_id, r.last_batch_id) for r in clients.collect()}
    assert hits["203.0.113.1"] == (48, 1, 2) and sum(h for h, _, _ in hits.values()) == 2 * len(golden_lines())


def test_files_are_taken_in_once(spark, tmp_path):
    ledger, text = Ledger(spark, str(tmp_path / "files"), "file_name", "STRING"), TextBlocklist(spark, str(tmp_path / "text"))
    one, two = (lines_df(spark, golden_lines(), f"edge-{k}/access.log") for k in (1, 2))
    assert [take_in_files(ledger, lines, text) for lines in (one, one.unionAll(two), two)] == [1, 1, 0]
    listed = ledger.read("listed", "ip STRING, hits BIGINT, file_name STRING").collect()
    assert {r.file_name for r in listed} == {"edge-1/access.log", "edge-2/access.log"}
    assert len(listed) == len({(r.file_name, r.ip) for r in listed}) == text.read().count()


def test_archive_splits_the_topic_once(spark, tmp_path, messages):
    messages.where("offset < 100").write.parquet(str(tmp_path / "topic"))
    requests, bad = str(tmp_path / "requests"), str(tmp_path / "bad")
    for more in (None, messages.where("offset >= 100"), None):
        if more is not None:
            more.write.mode("append").parquet(str(tmp_path / "topic"))
        archive_topic(read_topic_stream(spark, str(tmp_path / "topic")), requests, bad, str(tmp_path / "ckpt"), NOW).awaitTermination()
    kept, rest = spark.read.parquet(requests), spark.read.parquet(bad)
    offsets = [r.offset for r in kept.select("offset").unionAll(rest.select("offset")).collect()]
    assert sorted(offsets) == sorted(r.offset for r in messages.collect())
    assert {str(r.day) for r in kept.select("day").distinct().collect()} == {"2015-05-25"}
    assert sorted(r.reason for r in rest.collect()) == ["line", "null", "utf8"]


def test_large_files_are_numbered_in_blocks(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    texts = {"a": [f"line {k} " + "x" * (k % 50) for k in range(3000)], "b": ["", "only\r", ""]}
    for name, lines in texts.items():
        (folder / name).write_text("".join(line + "\n" for line in lines), newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_log_text(spark, str(folder)).collect()
        run = lambda: import_log_folder(spark, str(folder), str(tmp_path / "table"), str(tmp_path / "ckpt"), NOW).awaitTermination()
        run()
        run()
        (folder / "c").write_text("new\n")
        run()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted((name, k + 1, line) for name, lines in texts.items() for k, line in enumerate(lines))
    assert sorted((r.file_name[-1], r.line_no, r.value) for r in got) == want
    table = spark.read.parquet(str(tmp_path / "table")).collect()
    assert sorted((r.file_name[-1], r.line_no, r.value) for r in table) == [*want, ("c", 1, "new")]


def test_sweep_agrees_with_the_rules(spark):
    traffic = Traffic(valid_requests(lines_df(spark, golden_lines())))
    rows = {(r.spike_k, r.ip_k): (r.spike_seconds, r.listed, r.hits) for r in threshold_sweep(traffic).collect()}
    assert len(rows) == 16
    for profile, key in ((Profile.SERVICE, (0, 1)), (Profile.TWO_SIGMA, (2, 1))):
        listed = traffic.blacklist(profile).collect()
        assert rows[key] == (traffic.spike_seconds(profile).count(), len(listed), sum(r.hits for r in listed))
    for (s, i), counts in rows.items():
        assert all(a <= b for lower in ((s - 1, i), (s, i - 1)) if lower in rows for a, b in zip(counts, rows[lower]))
    empty = threshold_sweep(Traffic(valid_requests(lines_df(spark, ["no request"])))).collect()
    assert len(empty) == 16 and {(r.spike_seconds, r.listed, r.hits) for r in empty} == {(0, 0, 0)}


def test_profiles_equal_three_blocklists(spark):
    traffic = Traffic(valid_requests(lines_df(spark, golden_lines() + [log_line("203.0.113.9", 40)] * 30)))
    rows = traffic.profiles().collect()
    for profile in Profile:
        assert {(r.ip, r.hits) for r in rows if r[profile.value]} == {(r.ip, r.hits) for r in traffic.blacklist(profile).collect()}
