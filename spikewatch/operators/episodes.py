"""Flood episodes and iterative sigma clipping over per-second traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.traffic import time_positions


def flood_episodes(spikes: DataFrame, cells: DataFrame) -> DataFrame:
    """Group consecutive spike seconds into episodes.

    ``spikes`` is ``ts, hits`` (one row per spike second) and ``cells`` the
    compact ``ts, ip, hits`` table.  An episode is a maximal run of seconds each
    exactly one second after the previous.  Output: ``first_ts, last_ts,
    seconds, hits, top_ip`` where ``top_ip`` has the most requests within the
    episode (ties to the smaller ip).

    Runs are found as islands: a second's position in time order subtracted
    from its epoch second is constant along a run.  Positions come from
    :func:`time_positions`, which numbers rows without a single-task sort.
    """
    numbered = time_positions(spikes.select("ts", "hits"), "ts", "__pos")
    islands = numbered.withColumn("episode", F.unix_seconds("ts") - F.col("__pos"))
    summary = islands.groupBy("episode").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count("*").alias("seconds"), F.sum("hits").cast("bigint").alias("hits"),
    )
    per_ip = (
        cells.join(islands.select("ts", "episode"), "ts")
        .groupBy("episode", "ip").agg(F.sum("hits").alias("ip_hits"))
    )
    top = per_ip.groupBy("episode").agg(
        F.min_by("ip", F.struct((-F.col("ip_hits")).alias("neg"), F.col("ip"))).alias("top_ip")
    )
    return summary.join(top, "episode", "left").select(
        "first_ts", "last_ts", F.col("seconds").cast("bigint"), "hits", "top_ip")


def clipped_spikes(per_second: DataFrame, k: float = 2.0) -> DataFrame:
    """Spike seconds by repeated ``k``-sigma clipping: ``ts, hits, round``.

    Round ``r`` takes the mean and population deviation of the seconds still
    kept and removes those more than ``k`` deviations above the mean; it stops
    after a round that removes nothing.  Each round removes the largest
    values, so the kept set is always "hits below some level".  The rounds
    therefore run on the table of distinct hit levels and their
    multiplicities, which has one row per distinct per-second count however
    large the log is; each round is one small aggregation.  The removed
    seconds are then labelled with a single expression over the round bounds.
    """
    levels = per_second.groupBy("hits").agg(F.count("*").cast("double").alias("m")).checkpoint()
    h = F.col("hits").cast("double")
    bounds: list[int] = []
    kept = levels
    while True:
        mean = kept.agg((F.sum(F.col("m") * h) / F.sum("m")).alias("mean")).first()["mean"]
        if mean is None:
            break
        row = kept.agg(
            F.sqrt(F.sum(F.col("m") * (h - F.lit(mean)) ** 2) / F.sum("m")).alias("sd")
        ).first()
        sd = row["sd"]
        lowest = kept.where((h - F.lit(mean)) > F.lit(k) * F.lit(sd)).agg(F.min("hits")).first()[0]
        if lowest is None:
            break
        bounds.append(int(lowest))
        kept = levels.where(F.col("hits") < F.lit(int(lowest)))
    if not bounds:
        return per_second.where(F.lit(False)).select("ts", "hits", F.lit(1).alias("round"))
    label = None
    for r, lo in enumerate(bounds, start=1):
        label = F.when(F.col("hits") >= lo, F.lit(r)) if label is None else label.when(F.col("hits") >= lo, F.lit(r))
    return (per_second.where(F.col("hits") >= bounds[-1])
            .select("ts", "hits", label.cast("int").alias("round")))
