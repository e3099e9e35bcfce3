"""Totals and summaries of a growing log, against the same rules over all lines at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from request_logs import golden_lines, lines_df, log_line
from spikewatch.operators.detect import Traffic
from spikewatch.operators.growing import LISTED, take_in_periods
from spikewatch.operators.ledger import Ledger
from spikewatch.operators.summaries import SUMMARY, heavy_clients, summarise, take_in_summaries
from spikewatch.sources.logs import valid_requests


@pytest.fixture(scope="module")
def periods(spark):
    """Four made-up periods: the golden log, late lines into its seconds, a file without requests, and a flood."""
    late = [log_line(f"192.0.2.{k % 9}", 7) for k in range(30)] + [log_line("203.0.113.4", 40)] * 3
    flood = [log_line("192.0.2.200", 50 + k % 2) for k in range(90)] + [log_line("192.0.2.1", 51)]
    parts = {"00": golden_lines(), "06": late, "12": ["no request", ""], "18": flood}
    frames = [lines_df(spark, rows, f"edge-{site}/access.log-20150525T{hour}") for hour, rows in parts.items() for site in (1, 2)]
    log = frames[0]
    for frame in frames[1:]:
        log = log.unionAll(frame)
    return log.unionAll(frames[0].limit(5)).cache()


def listed(ledger) -> set[tuple]:
    return {(r.period[-2:], r.ip, r.hits, round(r.second_mean, 6), round(r.ip_limit, 6)) for r in ledger.read("listed", LISTED).collect()}


def expected(log) -> set[tuple]:
    rows = set()
    for hour in ("00", "06", "12", "18"):
        traffic = Traffic(valid_requests(log.where(F.right("file_name", F.lit(2)) <= hour)))
        mean = traffic.second_stats.first()["mean"]
        clients = traffic.ip_stats.first()
        rows |= {(hour, r.ip, r.hits, round(mean, 6), round(clients["mean"] + clients["sd"], 6)) for r in traffic.blacklist().collect()}
    return rows


def test_each_period_lists_as_a_full_run_would(spark, tmp_path, periods, monkeypatch):
    want = expected(periods)
    assert {hour for hour, *_ in want} == {"00", "06", "12", "18"}
    ledger = Ledger(spark, str(tmp_path), "period", "STRING")
    assert take_in_periods(ledger, periods.where("file_name < 'a'")) == 0 and listed(ledger) == set()
    assert take_in_periods(ledger, periods.where("right(file_name, 2) = '00'")) == 1

    commit, done = Ledger.commit, []

    def stop_at_the_third(self, batches):
        if len(done) == 1:
            raise RuntimeError("stopped before the commit")
        done.append(commit(self, batches))

    with monkeypatch.context() as stopped:
        stopped.setattr(Ledger, "commit", stop_at_the_third)
        with pytest.raises(RuntimeError):
            take_in_periods(ledger, periods)
    assert listed(ledger) == {row for row in want if row[0] < "12"}
    assert take_in_periods(ledger, periods) == 2 and listed(ledger) == want
    assert take_in_periods(ledger, periods) == 0 and listed(ledger) == want


def test_an_earlier_period_is_refused(spark, tmp_path, periods):
    ledger = Ledger(spark, str(tmp_path), "period", "STRING")
    take_in_periods(ledger, periods.where("right(file_name, 2) = '06'"))
    with pytest.raises(ValueError, match="20150525T00"):
        take_in_periods(ledger, periods)


def test_heavy_clients_of_merged_summaries(spark, tmp_path):
    """Few tracked clients, many more in the files: shares stay within the stated error."""
    tracked, n = 300, 12000
    client = F.when(F.col("id") % 10 == 0, "203.0.113.66").when(F.col("id") % 25 == 1, "198.51.100.23") \
        .otherwise(F.concat(F.lit("10.0."), F.floor(F.col("id") % 5000 / 250), F.lit("."), F.col("id") % 250))
    line = F.concat(client, F.lit(' - - [25/May/2015:23:11:00 +0000] "GET / HTTP/1.0" 200 1 "-" "UA"'))
    log = spark.range(n).select(F.concat(F.lit("edge-1/access.log-20150525T0"), F.col("id") % 3).alias("file_name"),
                                F.col("id").alias("line_no"), line.alias("value"))
    ledger = Ledger(spark, str(tmp_path), "file_name", "STRING")
    assert take_in_summaries(ledger, log.where("id % 3 = 0"), tracked) == 1
    assert take_in_summaries(ledger, log, tracked) == 2 and take_in_summaries(ledger, log, tracked) == 0
    found = {r.ip: r for r in heavy_clients(ledger.read("summaries", SUMMARY), share=0.03, tracked=tracked).collect()}
    assert set(found) == {"203.0.113.66", "198.51.100.23"} and all(r.requests == n for r in found.values())
    for ip, hits in (("203.0.113.66", n / 10), ("198.51.100.23", n / 25)):
        assert hits <= found[ip].est_hits <= hits + 2.7 / tracked * n


def test_no_requests_have_no_heavy_clients(spark):
    none = spark.createDataFrame([], "ip string")
    assert heavy_clients(summarise(none)).collect() == []
