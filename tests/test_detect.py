"""Detection rules on the golden log and on boundary cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from request_logs import BASE, golden_lines, lines_df
from spikewatch.functions.histogram import equal_width_histogram
from spikewatch.operators.detect import Profile, Traffic
from spikewatch.operators.episodes import clipped_spikes, flood_episodes
from spikewatch.sources.logs import valid_requests

A, B, C, D = "203.0.113.1", "203.0.113.2", "203.0.113.3", "203.0.113.4"


def second(t: int) -> dt.datetime:
    return (BASE + dt.timedelta(seconds=t)).replace(tzinfo=None)


@pytest.fixture(scope="module")
def golden(spark):
    return Traffic(valid_requests(lines_df(spark, golden_lines())))


def test_golden_statistics(golden):
    s = golden.second_stats.first()
    i = golden.ip_stats.first()
    assert (s.seconds, i.ips) == (20, 44)
    assert math.isclose(s.mean, 4.3) and math.isclose(s.sd, 4.394315, rel_tol=1e-6)
    assert math.isclose(i.mean, 1.954545, rel_tol=1e-6) and math.isclose(i.sd, 3.729212, rel_tol=1e-6)


@pytest.mark.parametrize("profile, spikes, listed", [
    ("service", {5, 6, 10, 11}, {A, B, C}),
    ("two_sigma", {5, 6}, {A, B}),
    ("notebook", {5, 6}, {A}),
])
def test_golden_profiles(golden, profile, spikes, listed):
    got_spikes = {r.ts for r in golden.spike_seconds(profile).collect()}
    assert got_spikes == {second(t) for t in spikes}
    got = {r.ip: r.hits for r in golden.blacklist(profile).collect()}
    assert set(got) == listed
    assert got[A] == 24


def test_two_sigma_is_subset_of_service(golden):
    service = {r.ip for r in golden.blacklist("service").collect()}
    assert {r.ip for r in golden.blacklist("two_sigma").collect()} <= service


def test_golden_joins(golden):
    # Requests in service spike seconds (one row per request), and evidence.
    spike_requests = golden.spike_cells("service").agg(F.sum("hits")).first()[0]
    assert spike_requests == 46
    ev = golden.evidence("service").where(F.col("hits") > 5.683758).collect()
    assert len(ev) == 4
    assert sorted(r.ip for r in ev).count(A) == 2
    spike_hits = {r.ip: r.spike_hits for r in golden.spike_hits_per_ip("service").collect()}
    assert spike_hits[A] == 24 and spike_hits[B] == 6 and spike_hits[C] == 8


def test_golden_normal_band(golden):
    assert golden.normal_seconds("second").count() == 18
    assert golden.normal_seconds("ip").count() == 18


def test_golden_histogram(golden):
    rows = equal_width_histogram(golden.per_second, "hits", 4).orderBy("bin").collect()
    assert [r.lo for r in rows] == [2.0, 6.0, 10.0, 14.0]
    assert rows[-1].hi == 18.0
    assert [r.n for r in rows] == [16, 2, 0, 2]


def test_histogram_flat_and_empty(spark):
    flat = spark.createDataFrame([(3,), (3,)], "hits BIGINT")
    rows = equal_width_histogram(flat, "hits", 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [0, 0, 2, 0]
    assert rows[0].lo == 2.5 and rows[-1].hi == 3.5
    empty = spark.createDataFrame([], "hits BIGINT")
    assert equal_width_histogram(empty, "hits", 4).count() == 0


def test_episodes_and_clipping(golden):
    eps = flood_episodes(golden.spike_seconds("two_sigma"), golden.cells).collect()
    assert len(eps) == 1
    e = eps[0]
    assert (e.first_ts, e.last_ts, e.seconds, e.hits, e.top_ip) == (second(5), second(6), 2, 34, A)
    clipped = {r.ts for r in clipped_spikes(golden.per_second).collect()}
    assert {second(5), second(6)} <= clipped


def per_second_traffic(spark, counts: list[int]) -> Traffic:
    """Requests from distinct clients so that second ``t`` has ``counts[t]`` hits."""
    rows = [(f"10.0.{t}.{j}", second(t)) for t, c in enumerate(counts) for j in range(c)]
    return Traffic(spark.createDataFrame(rows, "ip STRING, ts TIMESTAMP"))


def test_empty_input(spark):
    t = Traffic(spark.createDataFrame([], "ip STRING, ts TIMESTAMP"))
    s = t.second_stats.first()
    assert s.seconds == 0 and s.mean is None and s.sd is None
    for p in Profile:
        assert t.blacklist(p).count() == 0


@pytest.mark.parametrize("counts", [[7], [3, 3, 3, 3]])
def test_no_spike_without_variation(spark, counts):
    t = per_second_traffic(spark, counts)
    assert t.spike_seconds("service").count() == 0
    assert t.spike_seconds("two_sigma").count() == 0
    assert t.normal_seconds("second").count() == 0


def test_two_sigma_needs_strict_excess(spark):
    assert per_second_traffic(spark, [1, 1, 1, 1, 1, 7]).spike_seconds("two_sigma").count() == 1


def test_strict_tolerance_with_literal_statistics(spark):
    # Hits per client 1 and 9: mean 5, population deviation 4, so 9 is not above 9.
    df = spark.createDataFrame([("a", 1), ("b", 9)], "ip STRING, hits BIGINT")
    assert df.where(F.col("hits") > F.lit(5.0) + F.lit(4.0)).count() == 0
    t = Traffic(spark.createDataFrame([("a", second(0))] + [("b", second(1))] * 9, "ip STRING, ts TIMESTAMP"))
    st = t.ip_stats.first()
    assert (st.mean, st.sd) == (5.0, 4.0)


def test_population_deviation_lists_one_of_three(spark):
    rows = [("a", second(0)), ("b", second(0)), ("b", second(1)), ("c", second(0)),
            ("c", second(1)), ("c", second(2))]
    t = Traffic(spark.createDataFrame(rows, "ip STRING, ts TIMESTAMP"))
    assert [r.ip for r in t.heavy_ips("service").collect()] == ["c"]


def test_grouped_detection_equals_separate_runs(spark):
    reqs = valid_requests(lines_df(spark, golden_lines()))
    doubled = reqs.withColumn("g", F.lit(1)).unionByName(reqs.withColumn("g", F.lit(2)))
    grouped = Traffic(doubled, by=("g",)).blacklist("service")
    got = {(r.g, r.ip, r.hits) for r in grouped.collect()}
    alone = {(r.ip, r.hits) for r in Traffic(reqs).blacklist("service").collect()}
    assert got == {(g, ip, h) for g in (1, 2) for ip, h in alone}


def test_result_ignores_partitioning(spark):
    reqs = valid_requests(lines_df(spark, golden_lines()))
    a = {tuple(r) for r in Traffic(reqs).blacklist("service").collect()}
    b = {tuple(r) for r in Traffic(reqs.repartition(7)).blacklist("service").collect()}
    assert a == b


def test_counts_sum_to_valid_rows(golden):
    assert golden.per_second.agg(F.sum("hits")).first()[0] == 86
    assert golden.per_ip.agg(F.sum("hits")).first()[0] == 86
