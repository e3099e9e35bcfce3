"""Heavy clients from small summaries of log files.

A summary holds a file's number of requests and a frequent-items sketch of its
clients.  Sketches are limited in size however many clients a file has, and the
sketches of several files merge into that of all their requests.  So any group of
files can be asked for its heavy clients without reading a log line.

A sketch that tracks ``m`` clients estimates the hits of a client at most
``2.7 / m`` of all requests too high and never too low.  With the 6000 used
here, that is below 0.05 % of the requests: a client with 1 % of them is always
found, and its estimate is at most 5 % too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.ledger import Ledger
from spikewatch.sources.logs import valid_requests

TRACKED = 6000
SUMMARY = ("requests BIGINT, clients STRUCT<sketch: BINARY, maxItemsTracked: INT, itemDataType: STRING, "
           "itemDataTypeDDL: STRING>, file_name STRING")


def summarise(requests: DataFrame, *by: str, tracked: int = TRACKED) -> DataFrame:
    """One summary per group of ``by``: its keys, ``requests`` and the sketch ``clients``; none without requests."""
    return requests.groupBy(*by or [F.lit("")]).agg(
        F.count("*").alias("requests"), F.expr(f"approx_top_k_accumulate(ip, {tracked})").alias("clients")).select(*by, "requests", "clients")


def heavy_clients(summaries: DataFrame, *by: str, share: float = 0.01, tracked: int = TRACKED) -> DataFrame:
    """Clients with at least ``share`` of the requests of a group of summaries: ``by..., ip, requests, est_hits``.

    ``requests`` is the group's exact number.  Clients slightly below the share may be returned, too.
    """
    merged = summaries.groupBy(*by or [F.lit("")]).agg(F.sum("requests").alias("requests"),
                                                        F.expr(f"approx_top_k_combine(clients, {tracked})").alias("clients"))
    most = min(tracked, int(2 / share))  # no more clients than that can have such a share
    return (merged.select(*by, "requests", F.inline(F.expr(f"approx_top_k_estimate(clients, {most})")))
            .select(*by, F.col("item").alias("ip"), "requests", F.col("count").cast("double").alias("est_hits"))
            .where(F.col("est_hits") >= share * F.col("requests")))


def take_in_summaries(ledger: Ledger, lines: DataFrame, tracked: int = TRACKED) -> int:
    """Store the summary of every log file that is not on the ledger yet; returns their number.

    A file without any valid request has no summary.
    """
    todo = ledger.pending(lines)
    n = todo.count()
    if n:
        requests = valid_requests(lines.join(todo, "file_name", "left_semi"), ("ip",))
        ledger.write("summaries", summarise(requests, "file_name", tracked=tracked))
        ledger.commit(todo)
    return n


def scopes(file_name: Column) -> Column:
    """The groups a log file belongs to, as an array of ``scope, name``: its server, its day and the whole log."""
    def group(scope: str, name: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), name.alias("name"))

    return F.array(group("server", F.substring_index(file_name, "/", 1)),
                   group("day", F.left(F.right(file_name, F.lit(11)), F.lit(8))), group("log", F.lit("")))
