"""Equal-width histograms computed as Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Histogram of ``values[col]`` in ``bins`` equal-width bins over ``[min, max]``.

    Value ``x`` goes to bin ``min(bins - 1, floor((x - lo) * bins / (hi - lo)))``,
    so the maximum lands in the closed last bin.  When every value is equal the
    range is widened to ``[lo - 0.5, hi + 0.5]`` and all values go to bin
    ``bins div 2``.  Every bin appears, empty ones with ``n = 0``; no values give
    no rows.  Output: ``bin INT, lo DOUBLE, hi DOUBLE, n BIGINT``.

    The range is a one-row aggregate read back as scalar subqueries, so the
    values are scanned twice (range, then counts) and never leave the
    executors; only ``bins`` rows are produced.
    """
    x = F.col(col).cast("double")
    vals = values.select(x.alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("*").alias("n"))
    lo_raw = rng.select("lo").scalar()
    hi_raw = rng.select("hi").scalar()
    n_vals = rng.select("n").scalar()
    flat = lo_raw == hi_raw
    lo = F.when(flat, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(flat, hi_raw + 0.5).otherwise(hi_raw)

    idx = F.when(
        flat, F.lit(bins // 2)
    ).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("x") - lo_raw) * bins / (hi_raw - lo_raw)).cast("int"))
    ).cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count("*").alias("n"))

    width = (hi - lo) / bins
    frame = (
        values.sparkSession.range(bins)
        .where(n_vals > 0)
        .select(F.col("id").cast("int").alias("bin"))
    )
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lo"),
            (lo + (F.col("bin") + 1) * width).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )
