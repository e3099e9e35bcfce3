"""Jobs over a log that grows file by file: each file is read once, and all answers come from stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators.growing import LISTED, take_in_periods
from spikewatch.operators.ledger import Ledger
from spikewatch.operators.summaries import SUMMARY, heavy_clients, scopes, take_in_summaries
from spikewatch.plans.common import REQUESTS_SQL
from spikewatch.plans.detect_sql import spikes_cte, traffic_ctes
from spikewatch.plans.logs import lines
from spikewatch.session import scratch_path


def incremental_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """The clients to block after each period of log files, over all files received so far."""
    ledger = Ledger(spark, scratch_path(spark, "growing-log"), "period", "STRING")
    take_in_periods(ledger, lines(spark, folder))
    return ledger.read("listed", LISTED).select("period", "ip", "hits", "second_mean", "ip_limit")


INCREMENTAL_BLOCKLIST_SQL = f"""{traffic_ctes(f'''(SELECT p.period, q.ts, q.ip FROM {REQUESTS_SQL} q
  JOIN (SELECT DISTINCT right(file_name, 11) AS period FROM access_lines) p ON right(q.file_name, 11) <= p.period)''', ("period",))},
{spikes_cte("service", ("period",))},
sus AS (SELECT DISTINCT period, ip FROM r JOIN sp USING (period, ts))
SELECT period, ip, pi.hits, ss.mean AS second_mean, si.mean + si.sd AS ip_limit
FROM pi JOIN sus USING (period, ip) JOIN ss USING (period) JOIN si USING (period) WHERE pi.hits > si.mean + si.sd"""


def heavy_clients_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with at least 1 % of the requests of a server, of a day or of the whole log, from one summary per file."""
    ledger = Ledger(spark, scratch_path(spark, "file-summaries"), "file_name", "STRING")
    take_in_summaries(ledger, lines(spark, folder))
    grouped = ledger.read("summaries", SUMMARY).select("requests", "clients", F.inline(scopes(F.col("file_name"))))
    return heavy_clients(grouped, "scope", "name")
