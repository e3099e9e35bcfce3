"""Jobs over the keyed blocklist (``blocklist``) and the text blocklist (``blocklist_text``).

The writing jobs never touch the given tables: they copy them once into a new
folder under the session's shared checkpoint folder, write into that copy and
return it as it stands after the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.operators.sinks import KeyedBlocklist, TextBlocklist, normalise_ip, trim_space
from spikewatch.plans.common import REQUESTS_SQL, session, table
from spikewatch.plans.logs import BLACKLIST_SERVICE_SQL, blacklist_service, traffic
from spikewatch.session import scratch_path


def stored(spark: SparkSession, folder: str) -> DataFrame:
    return table(session(spark), folder, "blocklist").select("ip", "listed_at", "origin")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(session(spark), folder, "blocklist_text").select("value")


def keyed_copy(spark: SparkSession, folder: str) -> KeyedBlocklist:
    """A writable copy of the keyed blocklist in a new shared folder."""
    return KeyedBlocklist(spark, scratch_path(spark, "keyed-blocklist")).create(stored(spark, folder))


def text_copy(spark: SparkSession, folder: str) -> TextBlocklist:
    """A writable copy of the text blocklist in a new shared folder."""
    return TextBlocklist(spark, scratch_path(spark, "text-blocklist")).create(text_lines(spark, folder))


def new_blocklist_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Clients the service rule lists that the keyed blocklist does not hold (exact key text)."""
    return blacklist_service(spark, folder).join(stored(spark, folder).select("ip"), "ip", "left_anti")


NEW_BLOCKLIST_IPS_SQL = f"SELECT ip, hits FROM ({BLACKLIST_SERVICE_SQL}) WHERE ip NOT IN (SELECT ip FROM blocklist)"


def keyed_blocklist_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed blocklist after writing the log's listed clients with origin ``service``."""
    store = keyed_copy(spark, folder)
    store.upsert(blacklist_service(spark, folder), "service")
    return store.read()


def text_blocklist_append(spark: SparkSession, folder: str) -> DataFrame:
    """The text blocklist after appending one line per listed client."""
    text = text_copy(spark, folder)
    text.append(blacklist_service(spark, folder))
    return text.read()


TEXT_BLOCKLIST_APPEND_SQL = f"""SELECT value FROM blocklist_text
UNION ALL SELECT DISTINCT ip AS value FROM ({BLACKLIST_SERVICE_SQL})"""


def blocklist_text_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed blocklist after adding every trimmed text line it does not hold yet."""
    store = keyed_copy(spark, folder)
    addresses = text_lines(spark, folder).select(trim_space(F.col("value")).alias("ip")).where(F.col("ip") != "")
    store.upsert(addresses, None)
    return store.read()


def text_blocklist_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trimmed address of the text blocklist, with how many lines name it."""
    t = text_lines(spark, folder).select(trim_space(F.col("value")).alias("ip")).where(F.col("ip") != "")
    return t.groupBy("ip").agg(F.count("*").alias("lines"))


TEXT_BLOCKLIST_DISTINCT_SQL = r"""SELECT ip, count(*)::BIGINT AS lines FROM (
  SELECT regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS ip FROM blocklist_text) WHERE ip <> '' GROUP BY ip"""


def blocklist_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised addresses on exactly one of the two blocklists."""
    t = (text_lines(spark, folder).select(normalise_ip(F.col("value")).alias("ip"))
         .where(F.col("ip") != "").distinct().withColumn("in_text", F.lit(True)))
    s = (stored(spark, folder).select(normalise_ip(F.col("ip")).alias("ip"))
         .where(F.col("ip") != "").distinct().withColumn("in_store", F.lit(True)))
    both = t.join(s, "ip", "full")
    return both.select(
        "ip", F.coalesce("in_text", F.lit(False)).alias("in_text"),
        F.coalesce("in_store", F.lit(False)).alias("in_store"),
    ).where(F.col("in_text") != F.col("in_store"))


_NORM = r"lower(regexp_replace({}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'))"

BLOCKLIST_RECONCILE_SQL = f"""WITH t AS (SELECT DISTINCT {_NORM.format('value')} AS ip FROM blocklist_text),
s AS (SELECT DISTINCT {_NORM.format('ip')} AS ip FROM blocklist)
SELECT coalesce(t.ip, s.ip) AS ip, t.ip IS NOT NULL AS in_text, s.ip IS NOT NULL AS in_store
FROM (SELECT * FROM t WHERE ip <> '') t FULL JOIN (SELECT * FROM s WHERE ip <> '') s ON t.ip = s.ip
WHERE t.ip IS NULL OR s.ip IS NULL"""


def traffic_from_blocked_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of clients already on the keyed blocklist: hits, first and last second.

    The requests are first reduced to one row per client and second, then to
    one row per normalised client, before meeting the blocklist; the join
    therefore sees each client once however much it sends.
    """
    cells = traffic(spark, folder, materialize=False).cells
    per_client = cells.groupBy(normalise_ip(F.col("ip")).alias("ip")).agg(
        F.sum("hits").cast("bigint").alias("hits"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    blocked = stored(spark, folder).select(normalise_ip(F.col("ip")).alias("ip")).distinct()
    return per_client.join(blocked, "ip", "left_semi")


TRAFFIC_FROM_BLOCKED_IPS_SQL = f"""SELECT {_NORM.format('ip')} AS ip, count(*)::BIGINT AS hits, min(ts) AS first_ts, max(ts) AS last_ts
FROM {REQUESTS_SQL} WHERE {_NORM.format('ip')} IN (SELECT {_NORM.format('ip')} FROM blocklist) GROUP BY {_NORM.format('ip')}"""
