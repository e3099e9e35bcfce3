"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def with_running_total(rows: DataFrame, by: list[str], key: str, spread: int, value: str | None = None,
                       name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` (or the count) over the group's earlier rows.

    The order within a group is arbitrary but fixed by ``key``.  Each group is
    dealt over ``spread`` buckets of ``key``.  Rows are summed within their
    bucket, then shifted by the totals of the buckets before, so a group that
    holds a third of all rows is still handled by many tasks.
    """
    amount = F.col(value) if value else F.lit(1)
    rows = rows.withColumn("__bucket", F.pmod(F.xxhash64(F.lit("bucket"), key), F.lit(spread)).cast("int"))
    totals = rows.groupBy(*by, "__bucket").agg(F.sum(amount).alias("__sum"))
    earlier = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*by, "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__first"))
    own = Window.partitionBy(*by, "__bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("__own", F.coalesce(F.sum(amount).over(own), F.lit(0)))
    return (inner.join(totals, [*by, "__bucket"])
            .withColumn(name, (F.col("__first") + F.col("__own")).cast("long")).drop("__bucket", "__first", "__own"))
