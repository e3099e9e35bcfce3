"""Traffic counts and their statistics.

All counts derive from one compact table, ``(group..., ts, ip, hits)``: the
requests of each client in each second.  Aggregating to it first collapses a
flood (one client, many requests in one second) to a single row before any
join, so the hot client never becomes a hot join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ip_second_counts(requests: DataFrame, by: Sequence[str] = (), ts: str = "ts", ip: str = "ip") -> DataFrame:
    """Requests per client and second: ``by..., ts, ip, hits``."""
    return requests.groupBy(*by, ts, ip).agg(F.count("*").alias("hits"))


def per_key(cells: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum the ``hits`` of the compact table per ``key`` (``ts`` or ``ip``)."""
    return cells.groupBy(*by, key).agg(F.sum("hits").cast("bigint").alias("hits"))


def describe(counts: DataFrame, by: Sequence[str] = (), n_name: str = "n", value: str = "hits") -> DataFrame:
    """Count, mean and population standard deviation of ``value``.

    Population deviation (divide by the count) is what the thresholds use.
    Without ``by`` the result is one row even for empty input (count 0, NULL
    mean and deviation).
    """
    x = F.col(value).cast("double")
    aggs = [F.count("*").alias(n_name), F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd")]
    return counts.groupBy(*by).agg(*aggs)


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str], prefix: str,
           fields: Sequence[str] = ("mean", "sd"), salts: int = 16) -> DataFrame:
    """Add ``prefix + field`` columns from per-group ``stats`` to every row of ``df``.

    Without groups the statistics are one scalar subquery, computed once and
    read as a constant.  With groups they join on the group keys.  A few groups
    may hold all rows, so each group is dealt over ``salts`` parts and its
    statistics are repeated for each.
    """
    if not by:
        packed = stats.select(F.struct(*fields).alias("s")).scalar()
        return df.select("*", *[packed.getField(f).alias(prefix + f) for f in fields])
    renamed = stats.select(*by, *[F.col(f).alias(prefix + f) for f in fields])
    renamed = renamed.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = df.withColumn("__salt", F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int"))
    return dealt.join(renamed, [*by, "__salt"], "inner").drop("__salt")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                salt_key: str, salts: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered ``1..k``.

    Two rounds keep a large group from landing in one task: rows are first
    ranked inside ``salts`` hash buckets of ``salt_key`` and cut to ``k`` per
    bucket, then the survivors (at most ``k * salts`` per group) are ranked.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts))
    inner = Window.partitionBy(*by, salt).orderBy(*order)
    pre = df.withColumn("__r", F.row_number().over(inner)).where(F.col("__r") <= k).drop("__r")
    outer = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return pre.withColumn(rank, F.row_number().over(outer)).where(F.col(rank) <= k)


def top_k(counts: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Global top ``k``: a per-partition top-k then one merge of ``k`` rows per partition."""
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def time_positions(df: DataFrame, ts: str = "ts", pos: str = "pos", bucket_seconds: int = 3600) -> DataFrame:
    """Number rows ``1..N`` by ascending ``ts`` (unique per row) without a global sort task.

    Rows are numbered inside hour buckets in parallel; each bucket's offset is
    a running sum over the per-bucket counts, a table with one row per hour
    of the log's span.
    """
    sec = F.unix_seconds(F.col(ts))
    keyed = df.withColumn("__b", F.floor(sec / bucket_seconds))
    sizes = keyed.groupBy("__b").agg(F.count("*").alias("__n"))
    offsets = sizes.select(
        "__b",
        (F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n"))
        .alias("__off"),
    )
    local = keyed.withColumn("__i", F.row_number().over(Window.partitionBy("__b").orderBy(ts)))
    return (
        local.join(offsets, "__b")
        .withColumn(pos, (F.col("__off") + F.col("__i")).cast("bigint"))
        .drop("__b", "__i", "__off")
    )
