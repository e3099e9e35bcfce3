"""What each combination of thresholds would list, from one pass over the compact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.detect import Traffic
from spikewatch.operators.traffic import attach


def passed(prefix: str, factors: Sequence[float]) -> Column:
    """How many of the ascending ``factors`` times the deviation the hits lie above the mean."""
    above = F.col("hits") - F.col(f"{prefix}mean")
    return sum(F.when(above > k * F.col(f"{prefix}sd"), 1).otherwise(0) for k in factors)


def threshold_sweep(traffic: Traffic, spike_factors: Sequence[int] = (0, 1, 2, 3),
                    ip_factors: Sequence[int] = (0, 1, 2, 3)) -> DataFrame:
    """For every pair of factors, the spike seconds, the listed clients and all their requests.

    A second is a spike when its hits exceed the mean by more than ``spike_k``
    deviations, and a client is heavy when its total does by more than
    ``ip_k``.  Whoever passes a threshold passes all lower ones.  So each client
    is reduced to the highest threshold that any of its seconds passes and the
    highest that its total passes, and clients are counted by these two numbers
    before the pairs are added up.  Returns ``spike_k, ip_k, spike_seconds,
    listed, hits``, one row per pair, also without any request.
    """
    spike_factors, ip_factors = sorted(spike_factors), sorted(ip_factors)
    seconds = attach(traffic.per_second, traffic.second_stats, [], "s_").select("ts", passed("s_", spike_factors).alias("spike"))
    seconds = seconds.where("spike > 0")
    clients = attach(traffic.per_ip, traffic.ip_stats, [], "i_").select("ip", "hits", passed("i_", ip_factors).alias("heavy"))
    highest = traffic.cells.select("ts", "ip").join(seconds, "ts").groupBy("ip").agg(F.max("spike").alias("spike"))
    tally = (clients.where("heavy > 0").join(highest, "ip").groupBy("spike", "heavy")
             .agg(F.count("*").alias("listed"), F.sum("hits").alias("hits")))
    none = F.lit(0).cast("bigint")
    spikes = seconds.groupBy("spike").agg(F.count("*").alias("spike_seconds"))
    rows = (tally.select("spike", "heavy", none.alias("spike_seconds"), "listed", "hits")
            .unionAll(spikes.select("spike", F.lit(len(ip_factors)), "spike_seconds", none, none)))
    below = rows.withColumn("s", F.explode(F.expr("sequence(1, spike)"))).withColumn("i", F.explode(F.expr("sequence(1, heavy)")))
    spark = traffic.requests.sparkSession
    grid = spark.createDataFrame([(s + 1, i + 1, k, j) for s, k in enumerate(spike_factors) for i, j in enumerate(ip_factors)],
                                 "s INT, i INT, spike_k INT, ip_k INT")
    sums = below.groupBy("s", "i").agg(*[F.sum(c).alias(c) for c in ("spike_seconds", "listed", "hits")])
    return grid.join(sums, ["s", "i"], "left").select(
        "spike_k", "ip_k", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("spike_seconds", "listed", "hits")])
