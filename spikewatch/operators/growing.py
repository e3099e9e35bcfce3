"""Flood detection over a log that keeps growing, without reading old lines again.

Log files arrive in periods.  :func:`take_in_periods` adds each new period to
stored totals and lists the clients to block under the service rule, over
everything received so far.  It keeps these outputs in a
:class:`~spikewatch.operators.ledger.Ledger`, each with one partition per period:

* ``cells`` - the period's own requests per client and second
* ``seconds`` - hits of every second so far
* ``clients`` - hits of every client so far, and its ``peak``: the hits of the
  busiest second in which it made a request
* ``listed`` - the clients to block after the period, with both thresholds

A client was seen in a spike second exactly if its peak exceeds the mean hits per
second, so a changed mean needs no second look at any request.  Hits of a second
only ever grow.  Late lines can raise a second of an earlier period, and then the
peaks of all clients seen in it are raised, from the stored cells of that time.

Only the last period's ``seconds`` and ``clients`` are read again.  Those of
earlier periods may be expired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.ledger import Ledger
from spikewatch.operators.traffic import describe, ip_second_counts
from spikewatch.sources.logs import valid_requests

CELLS = "ts TIMESTAMP, ip STRING, hits BIGINT, period STRING"
SECONDS = "ts TIMESTAMP, hits BIGINT, period STRING"
CLIENTS = "ip STRING, hits BIGINT, peak BIGINT, period STRING"
LISTED = "ip STRING, hits BIGINT, second_mean DOUBLE, ip_limit DOUBLE, period STRING"


def period_of(file_name: Column) -> Column:
    """The period that ends a log file's name, as in ``edge-1/access.log-20240304T06``."""
    return F.right(file_name, F.lit(11)).alias("period")


def take_in_periods(ledger: Ledger, lines: DataFrame) -> int:
    """Take in all periods of a line table that are not finished, in text order; returns their number.

    All files of a period must be complete when the first appears, and no
    period may appear after a later one has been finished.
    """
    dated = lines.withColumn("period", period_of(F.col("file_name")))
    todo = ledger.pending(dated)
    periods = [r.period for r in todo.sort("period").collect()]
    if not periods:
        return 0
    last = ledger.finished().agg(F.max("period")).first()[0]
    if last is not None and periods[0] < last:
        raise ValueError(f"period {periods[0]} came after {last} was finished")
    requests = valid_requests(dated.join(todo, "period", "left_semi")).select(period_of(F.col("file_name")), "ts", "ip")
    ledger.write("cells", ip_second_counts(requests, ("period",)))
    for period in periods:
        add_period(ledger, last, period)
        ledger.commit(todo.where(F.col("period") == period))
        last = period
    return len(periods)


def add_period(ledger: Ledger, last: str | None, period: str) -> None:
    """Add the stored cells of ``period`` to the totals after ``last``, and list clients."""
    def totals(name: str, schema: str, after: str | None) -> DataFrame:
        return ledger.stored(name, schema).where(F.col("period") == F.lit(after)).drop("period")

    this = F.lit(period).alias("period")
    known = ledger.stored("cells", CELLS).where(F.col("period") <= period)
    new = known.where(F.col("period") == period)
    ledger.write("seconds", totals("seconds", SECONDS, last).unionByName(new.select("ts", "hits"))
                 .groupBy("ts").agg(F.sum("hits").alias("hits")).select("*", this))
    seconds = totals("seconds", SECONDS, period)

    raised = seconds.join(new.select("ts").distinct(), "ts", "left_semi").withColumnRenamed("hits", "peak")
    span = new.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    seen = (known.where(F.col("ts").between(span.select("first").scalar(), span.select("last").scalar())).join(raised, "ts")
            .select("ip", F.when(F.col("period") == period, F.col("hits")).otherwise(0).alias("hits"), "peak"))
    ledger.write("clients", totals("clients", CLIENTS, last).unionByName(seen)
                 .groupBy("ip").agg(F.sum("hits").alias("hits"), F.max("peak").alias("peak")).select("*", this))
    clients = totals("clients", CLIENTS, period)

    limits = clients.select("*", describe(seconds).select("mean").scalar().alias("second_mean"),
                            describe(clients).select(F.col("mean") + F.col("sd")).scalar().alias("ip_limit"))
    ledger.write("listed", limits.where("peak > second_mean and hits > ip_limit")
                 .select("ip", "hits", "second_mean", "ip_limit", this))
