"""Jobs over the log topic (``log_messages``) and the consumer's polls (``poll_batches``).

A poll is one micro-batch of the topic service.  The per-poll jobs here run
every poll at once as one grouped batch job (``by=["batch_id"]``): each poll
keeps its own statistics and thresholds, exactly as the streaming service in
:mod:`spikewatch.streaming.service` computes them one micro-batch at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.operators.detect import Profile, Traffic
from spikewatch.operators.traffic import describe, rank_within
from spikewatch.plans.common import parsed_sql, quote_reserved, session, table
from spikewatch.functions.parse import valid_rows
from spikewatch.plans.detect_sql import blacklist_sql, traffic_ctes
from spikewatch.operators.ledger import Ledger
from spikewatch.operators.sinks import KeyedBlocklist, TextBlocklist
from spikewatch.session import scratch_path
from spikewatch.streaming.ingest import REQUEST_FIELDS, archive_topic
from spikewatch.streaming.polls import SCHEMAS, client_totals, keep_totals, listing_totals, take_in_polls
from spikewatch.sources.topic import (
    MESSAGE_COLUMNS,
    join_offset_ranges,
    message_requests,
    offset_segments,
    poll_messages,
    poll_requests,
    read_topic_stream,
)

WATERMARK_DELAY = "10 minutes"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return table(session(spark), folder, "log_messages").select(*MESSAGE_COLUMNS)


def polls(spark: SparkSession, folder: str) -> DataFrame:
    return (table(session(spark), folder, "poll_batches")
            .select("batch_id", "topic", "partition", "from_offset", "until_offset", "polled_at")
            .dropDuplicates(["batch_id", "topic", "partition"]))


def poll_traffic(spark: SparkSession, folder: str, exactly_once: bool = False,
                 materialize: bool = True) -> Traffic:
    """Traffic of every poll, each poll a group of its own.

    Jobs that read the compact table more than once get it checkpointed
    (:meth:`Traffic.materialized`); single-pass jobs pass ``materialize=False``.
    """
    req = poll_requests(messages(spark, folder), polls(spark, folder), exactly_once=exactly_once)
    t = Traffic(req, by=("batch_id",))
    return t.materialized() if materialize else t


# DuckDB statements: messages as each poll delivered them, decoded and parsed.
POLL_MESSAGES_SQL = """(SELECT p.batch_id, m.topic, m.partition, m.offset, m.value
  FROM log_messages m JOIN (SELECT DISTINCT batch_id, topic, partition, from_offset, until_offset FROM poll_batches) p
  ON m.topic = p.topic AND m.partition = p.partition AND m.offset >= p.from_offset AND m.offset < p.until_offset)"""

OWNED_MESSAGES_SQL = f"""(SELECT min(batch_id) AS batch_id, topic, partition, offset, any_value(value) AS value
  FROM {POLL_MESSAGES_SQL} GROUP BY topic, partition, offset)"""


def decoded_sql(source: str, keep: str) -> str:
    return f"""(SELECT {keep}, CASE WHEN value IS NOT NULL THEN regexp_replace(try(decode(value)), '\\n\\z', '') END AS line,
  value IS NOT NULL AND try(decode(value)) IS NOT NULL AS ok FROM {source})"""


POLL_REQUESTS_SQL = (f"(SELECT * FROM ({parsed_sql(decoded_sql(POLL_MESSAGES_SQL, 'batch_id, topic, partition, offset'), 'line', 'batch_id, topic, partition, offset')}) "
                     "WHERE is_valid)")
OWNED_REQUESTS_SQL = (f"(SELECT * FROM ({parsed_sql(decoded_sql(OWNED_MESSAGES_SQL, 'batch_id, topic, partition, offset'), 'line', 'batch_id, topic, partition, offset')}) "
                      "WHERE is_valid)")
ALL_REQUESTS_SQL = (f"(SELECT * FROM ({parsed_sql(decoded_sql('log_messages', 'topic, partition, offset'), 'line', 'topic, partition, offset')}) "
                    "WHERE is_valid)")


# ---------------------------------------------------------------- per-poll detection

def poll_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the clients the service rule lists with the poll's own thresholds."""
    return poll_traffic(spark, folder).blacklist(Profile.SERVICE)


def _service(spark: SparkSession, folder: str, **options) -> Ledger:
    """A new run of the topic service over all polls, with its outputs in the shared folder."""
    ledger = Ledger(spark, scratch_path(spark, "topic-service"))
    take_in_polls(ledger, messages(spark, folder), polls(spark, folder), **options)
    return ledger


def _stored_blocklist(spark: SparkSession, folder: str) -> KeyedBlocklist:
    """A copy of the keyed blocklist, to which a service run may add."""
    return KeyedBlocklist(spark, scratch_path(spark, "keyed-blocklist")).create(table(spark, folder, "blocklist"))


def topic_blocklist_service(spark: SparkSession, folder: str) -> DataFrame:
    """Run the service over all polls: clients to block per poll, added to the keyed blocklist.

    Bad payloads go to quarantine, and each poll's messages are counted per partition.
    """
    ledger = _service(spark, folder, keyed=_stored_blocklist(spark, folder))
    return ledger.read("listed", SCHEMAS["listed"]).select("batch_id", "ip", "hits")


TOPIC_BLOCKLIST_SERVICE_SQL = blacklist_sql(POLL_REQUESTS_SQL, "service", ("batch_id",))


def topic_blocklist_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run the service with a text blocklist, and return the lines that each poll appended to it."""
    text = TextBlocklist(spark, scratch_path(spark, "text-blocklist"))
    _service(spark, folder, text=text)
    return text.read_batches().select(F.col("batch").alias("batch_id"), F.col("value").alias("ip"))


TOPIC_BLOCKLIST_TEXT_SQL = f"SELECT batch_id, ip FROM ({TOPIC_BLOCKLIST_SERVICE_SQL})"


def topic_blocklist_two_sigma(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the clients the two-sigma rule lists."""
    return poll_traffic(spark, folder).blacklist(Profile.TWO_SIGMA)


TOPIC_BLOCKLIST_TWO_SIGMA_SQL = blacklist_sql(POLL_REQUESTS_SQL, "two_sigma", ("batch_id",))


def stream_blacklist_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Run the service with each message counted in its first delivery only: clients to block per poll."""
    ledger = _service(spark, folder, exactly_once=True)
    return ledger.read("listed", SCHEMAS["listed"]).select("batch_id", "ip", "hits")


STREAM_BLACKLIST_EXACTLY_ONCE_SQL = blacklist_sql(OWNED_REQUESTS_SQL, "service", ("batch_id",))


def backfill_topic_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """The service rule over the whole topic read as one batch."""
    req = valid_rows(message_requests(messages(spark, folder)), ["ts", "ip"])
    return Traffic(req).materialized().blacklist(Profile.SERVICE)


BACKFILL_TOPIC_BLACKLIST_SQL = blacklist_sql(ALL_REQUESTS_SQL, "service")


def second_stats_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, number, mean and population deviation of hits per observed second."""
    return poll_traffic(spark, folder, materialize=False).second_stats


SECOND_STATS_PER_POLL_SQL = f"""{traffic_ctes(POLL_REQUESTS_SQL, ('batch_id',))}
SELECT batch_id, seconds, mean, sd FROM ss"""


def ip_stats_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, clients, requests, mean and population deviation of hits per client."""
    per_ip = poll_traffic(spark, folder, materialize=False).per_ip
    x = F.col("hits").cast("double")
    return per_ip.groupBy("batch_id").agg(
        F.count("*").alias("ips"), F.sum("hits").cast("bigint").alias("requests"),
        F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"))


IP_STATS_PER_POLL_SQL = f"""{traffic_ctes(POLL_REQUESTS_SQL, ('batch_id',))}
SELECT batch_id, count(*)::BIGINT AS ips, sum(hits)::BIGINT AS requests, avg(hits) AS mean,
  stddev_pop(hits) AS sd FROM pi GROUP BY batch_id"""


def merged_mean(spark: SparkSession, folder: str) -> DataFrame:
    """One mean hits per client from the per-poll means, each weighted by its poll's clients."""
    s = ip_stats_per_poll(spark, folder)
    n = F.coalesce(F.sum("ips"), F.lit(0)).cast("bigint")
    return s.agg(F.try_divide(F.sum(F.col("mean") * F.col("ips")), n).alias("mean"), n.alias("n"))


MERGED_MEAN_SQL = f"""SELECT sum(mean * ips) / nullif(sum(ips), 0) AS mean, coalesce(sum(ips), 0)::BIGINT AS n
FROM ({IP_STATS_PER_POLL_SQL})"""


def spike_seconds_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the seconds above the poll's mean hits per second, with that mean."""
    t = poll_traffic(spark, folder)
    from spikewatch.operators.traffic import attach

    df = attach(t.per_second, t.second_stats, ["batch_id"], "s_")
    return df.where(F.col("hits") > F.col("s_mean")).select(
        "batch_id", "ts", "hits", F.col("s_mean").alias("mean"))


SPIKE_SECONDS_PER_POLL_SQL = f"""{traffic_ctes(POLL_REQUESTS_SQL, ('batch_id',))}
SELECT ps.batch_id, ps.ts, ps.hits, ss.mean FROM ps JOIN ss USING (batch_id) WHERE ps.hits > ss.mean"""


def top_ips_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest clients of each poll."""
    ranked = rank_within(poll_traffic(spark, folder, materialize=False).per_ip, ["batch_id"],
                         [F.desc("hits"), F.asc("ip")], 10, salt_key="ip")
    return ranked.select("batch_id", F.col("rank").cast("int"), "ip", "hits")


TOP_IPS_PER_POLL_SQL = f"""{traffic_ctes(POLL_REQUESTS_SQL, ('batch_id',))}
SELECT batch_id, rank::INTEGER AS rank, ip, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY hits DESC, ip) AS rank FROM pi)
WHERE rank <= 10"""


def stream_hits_per_second_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per second as each poll saw them (a second split over polls gives a row per poll)."""
    return poll_traffic(spark, folder, materialize=False).per_second


STREAM_HITS_PER_SECOND_PER_POLL_SQL = f"""{traffic_ctes(POLL_REQUESTS_SQL, ('batch_id',))}
SELECT batch_id, ts, hits FROM ps"""


def seconds_split_across_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds delivered by more than one poll, with the parts each poll saw."""
    ps = poll_traffic(spark, folder, materialize=False).per_second
    return (ps.groupBy("ts").agg(F.countDistinct("batch_id").alias("polls"),
                                 F.sum("hits").cast("bigint").alias("hits"), F.max("hits").alias("max_part"))
            .where(F.col("polls") >= 2))


SECONDS_SPLIT_ACROSS_POLLS_SQL = f"""SELECT ts, count(DISTINCT batch_id)::BIGINT AS polls, sum(hits)::BIGINT AS hits,
  max(hits)::BIGINT AS max_part FROM ({STREAM_HITS_PER_SECOND_PER_POLL_SQL}) GROUP BY ts HAVING count(DISTINCT batch_id) >= 2"""


def approx_distinct_ips_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, a HyperLogLog++ estimate of its distinct clients (1% relative deviation)."""
    req = poll_requests(messages(spark, folder), polls(spark, folder))
    return req.groupBy("batch_id").agg(
        F.approx_count_distinct("ip", rsd=0.01).cast("double").alias("ips_estimate"))


def replayed_poll_effect(spark: SparkSession, folder: str) -> DataFrame:
    """For each poll that re-delivered an earlier poll's ranges, what each of them listed.

    A replay is a poll whose non-empty ranges all lie inside ranges of one
    earlier poll (the lowest such is the original).  Found on the poll table
    alone; the listed clients come from the per-poll service rule.
    """
    p = polls(spark, folder).where(F.col("until_offset") > F.col("from_offset"))
    later = p.select("topic", "partition", F.col("from_offset").alias("offset"), F.col("until_offset").alias("end"),
                     F.col("batch_id").alias("replay_id"))
    inside = (join_offset_ranges(later, p.select("topic", "partition", "from_offset", "until_offset", F.col("batch_id").alias("original_id")))
              .where("original_id < replay_id and end <= until_offset").select("replay_id", "original_id"))
    need = p.groupBy(F.col("batch_id").alias("replay_id")).agg(F.count("*").alias("need"))
    pairs = (inside.groupBy("replay_id", "original_id").agg(F.count("*").alias("got"))
             .join(need, "replay_id").where(F.col("got") == F.col("need"))
             .groupBy("replay_id").agg(F.min("original_id").alias("original_id")))
    listed = poll_listings(spark, folder).select("batch_id", "ip")
    in_r = pairs.join(listed.withColumnRenamed("batch_id", "replay_id"), "replay_id").select(
        "replay_id", "original_id", "ip", F.lit(True).alias("in_replay"))
    in_e = pairs.join(listed.withColumnRenamed("batch_id", "original_id"), "original_id").select(
        "replay_id", "original_id", "ip", F.lit(True).alias("in_original"))
    return in_r.join(in_e, ["replay_id", "original_id", "ip"], "full").select(
        "replay_id", "original_id", "ip",
        F.coalesce("in_replay", F.lit(False)).alias("in_replay"),
        F.coalesce("in_original", F.lit(False)).alias("in_original"))


REPLAYED_POLL_EFFECT_SQL = f"""WITH p AS (SELECT DISTINCT batch_id, topic, partition, from_offset, until_offset
  FROM poll_batches WHERE until_offset > from_offset),
need AS (SELECT batch_id, count(*) AS need FROM p GROUP BY batch_id),
ins AS (SELECT r.batch_id AS replay_id, e.batch_id AS original_id, count(*) AS got FROM p r JOIN p e
  ON r.topic = e.topic AND r.partition = e.partition AND e.batch_id < r.batch_id
  AND e.from_offset <= r.from_offset AND r.until_offset <= e.until_offset GROUP BY ALL),
pairs AS (SELECT replay_id, min(original_id) AS original_id FROM ins JOIN need ON need.batch_id = ins.replay_id
  WHERE got = need GROUP BY replay_id),
l AS ({TOPIC_BLOCKLIST_SERVICE_SQL}),
a AS (SELECT pairs.*, l.ip FROM pairs JOIN l ON l.batch_id = pairs.replay_id
  UNION SELECT pairs.*, l.ip FROM pairs JOIN l ON l.batch_id = pairs.original_id)
SELECT replay_id, original_id, ip,
  EXISTS (SELECT 1 FROM l WHERE l.batch_id = a.replay_id AND l.ip = a.ip) AS in_replay,
  EXISTS (SELECT 1 FROM l WHERE l.batch_id = a.original_id AND l.ip = a.ip) AS in_original
FROM a"""


def topic_request_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the topic as a stream and keep its requests as a table by UTC day; other messages go to quarantine."""
    spark = session(spark)
    path = scratch_path(spark, "request-archive")
    archive_topic(read_topic_stream(spark, f"{folder.rstrip('/')}/log_messages.parquet*"), f"{path}/requests", f"{path}/quarantine",
                  f"{path}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{path}/requests").select(
        "topic", "partition", "offset", "day", *REQUEST_FIELDS)


ARCHIVE_SCHEMA = ("topic STRING, partition INT, offset BIGINT, day DATE, ip STRING, ts TIMESTAMP, http STRING, status INT, "
                  "bytes BIGINT, referrer STRING, user_agent STRING")

TOPIC_REQUEST_ARCHIVE_SQL = f"""SELECT topic, partition, offset, CAST(ts AS DATE) AS day, ip, ts, http, status, bytes, referrer, user_agent
FROM {ALL_REQUESTS_SQL}"""


# ---------------------------------------------------------------- exactly-once stream views

def stream_ip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per client across the whole stream, each message once, kept in Spark's state store."""
    ledger = _service(spark, folder, exactly_once=True)
    return keep_totals(ledger, "clients", client_totals, "client-totals").select("ip", "hits", "first_batch_id", "last_batch_id")


STREAM_IP_TOTALS_SQL = f"""SELECT ip, count(*)::BIGINT AS hits, min(batch_id) AS first_batch_id,
  max(batch_id) AS last_batch_id FROM {OWNED_REQUESTS_SQL} GROUP BY ip"""


def _watermarked(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Owned requests with their poll's watermark, and the polls owning any message.

    The watermark of poll ``k`` is the latest request time of all earlier
    polls minus the delay, as Structured Streaming advances it between
    micro-batches.  It is a running maximum over the per-poll maxima, a table
    with one row per poll.
    """
    from spikewatch.sources.topic import owned_messages

    owned = owned_messages(messages(spark, folder).select("topic", "partition", "offset"), polls(spark, folder))
    req = poll_requests(messages(spark, folder), polls(spark, folder), exactly_once=True,
                        columns=("ts",)).select("batch_id", "ts")
    owners = owned.select("batch_id").distinct()
    latest = owners.join(req.groupBy("batch_id").agg(F.max("ts").alias("mx")), "batch_id", "left")
    prior = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("batch_id", (F.max("mx").over(prior) - F.expr(f"INTERVAL {WATERMARK_DELAY}")).alias("wm"))
    late = F.coalesce((F.col("ts") + F.expr("INTERVAL 1 SECOND")) <= F.col("wm"), F.lit(False))
    return req.join(marks, "batch_id").withColumn("dropped", late), marks


def stream_hits_per_second_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time hits per second over the stream, lines over ten minutes late dropped."""
    req, _ = _watermarked(spark, folder)
    return req.where(~F.col("dropped")).groupBy("ts").agg(F.count("*").alias("hits"))


def stream_late_drops_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, how many valid requests the watermark dropped, and the oldest of them."""
    req, marks = _watermarked(spark, folder)
    per = req.groupBy("batch_id").agg(
        F.count("*").alias("requests"),
        F.sum(F.col("dropped").cast("bigint")).alias("dropped"),
        F.min(F.when(F.col("dropped"), F.col("ts"))).alias("oldest_dropped"))
    return marks.select("batch_id").join(per, "batch_id", "left").select(
        "batch_id", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"), "oldest_dropped")


_WATERMARK_CTES = f"""WITH o AS (SELECT DISTINCT batch_id FROM {OWNED_MESSAGES_SQL}),
q AS (SELECT batch_id, ts FROM {OWNED_REQUESTS_SQL}),
mx AS (SELECT o.batch_id, max(q.ts) AS mx FROM o LEFT JOIN q USING (batch_id) GROUP BY o.batch_id),
wm AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  - INTERVAL 10 MINUTE AS wm FROM mx),
d AS (SELECT q.*, coalesce(q.ts + INTERVAL 1 SECOND <= wm.wm, false) AS dropped FROM q JOIN wm USING (batch_id))"""

STREAM_HITS_PER_SECOND_WATERMARKED_SQL = f"""{_WATERMARK_CTES}
SELECT ts, count(*)::BIGINT AS hits FROM d WHERE NOT dropped GROUP BY ts"""

STREAM_LATE_DROPS_PER_POLL_SQL = f"""{_WATERMARK_CTES}
SELECT wm.batch_id, count(d.ts)::BIGINT AS requests, coalesce(sum(d.dropped::BIGINT), 0)::BIGINT AS dropped,
  min(CASE WHEN d.dropped THEN d.ts END) AS oldest_dropped
FROM wm LEFT JOIN d USING (batch_id) GROUP BY wm.batch_id"""


# ---------------------------------------------------------------- delivery metrics

def messages_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Messages each poll delivered from each partition (empty ranges give 0)."""
    p = polls(spark, folder)
    counts = poll_messages(messages(spark, folder).select("topic", "partition", "offset"), p) \
        .groupBy("batch_id", "topic", "partition").agg(F.count("*").alias("messages"))
    return p.select("batch_id", "topic", "partition").join(counts, ["batch_id", "topic", "partition"], "left") \
        .select("batch_id", "topic", "partition", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))


MESSAGES_PER_PARTITION_SQL = f"""SELECT p.batch_id, p.topic, p.partition, count(m.batch_id)::BIGINT AS messages
FROM (SELECT DISTINCT batch_id, topic, partition FROM poll_batches) p
LEFT JOIN {POLL_MESSAGES_SQL} m USING (batch_id, topic, partition) GROUP BY ALL"""


def stream_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics row that the service stores for each poll: messages, valid and invalid requests, and listed clients."""
    return _service(spark, folder).read("metrics", SCHEMAS["metrics"]).select(
        "batch_id", "polled_at", "messages", "valid", "invalid", "listed")


STREAM_BATCH_METRICS_SQL = f"""WITH base AS (SELECT batch_id, min(polled_at) AS polled_at FROM poll_batches GROUP BY batch_id),
msg AS (SELECT batch_id, count(*) AS messages FROM {POLL_MESSAGES_SQL} GROUP BY batch_id),
val AS (SELECT batch_id, count(*) AS valid FROM {POLL_REQUESTS_SQL} GROUP BY batch_id),
lst AS (SELECT batch_id, count(*) AS listed FROM ({TOPIC_BLOCKLIST_SERVICE_SQL}) GROUP BY batch_id)
SELECT base.batch_id, base.polled_at, coalesce(messages, 0)::BIGINT AS messages, coalesce(valid, 0)::BIGINT AS valid,
  (coalesce(messages, 0) - coalesce(valid, 0))::BIGINT AS invalid, coalesce(listed, 0)::BIGINT AS listed
FROM base LEFT JOIN msg USING (batch_id) LEFT JOIN val USING (batch_id) LEFT JOIN lst USING (batch_id)"""


def stream_cumulative_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Every client any poll listed: first poll, number of polls, already stored or not.

    The totals are kept in Spark's state store, and every new client is added to the keyed blocklist.
    """
    ledger = _service(spark, folder, keyed=_stored_blocklist(spark, folder))
    totals = keep_totals(ledger, "listed", listing_totals, "listing-totals")
    stored = table(spark, folder, "blocklist").select("ip").distinct().withColumn("stored_before", F.lit(True))
    return totals.join(stored, "ip", "left").select(
        "ip", "first_batch_id", "batches", F.coalesce("stored_before", F.lit(False)).alias("stored_before"))


STREAM_CUMULATIVE_BLOCKLIST_SQL = f"""SELECT ip, min(batch_id) AS first_batch_id, count(DISTINCT batch_id)::BIGINT AS batches,
  ip IN (SELECT ip FROM blocklist WHERE ip IS NOT NULL) AS stored_before
FROM ({TOPIC_BLOCKLIST_SERVICE_SQL}) GROUP BY ip"""


def poll_offset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages no poll delivered, delivered once, or more often.

    Coverage is worked out on the poll table as offset segments with a cover
    count, then each message is matched to its segment; messages are never
    grouped by offset.
    """
    segs = offset_segments(polls(spark, folder)).select("topic", "partition", "seg_from", "seg_until", "cover")
    m = messages(spark, folder).select("topic", "partition", "offset")
    c = join_offset_ranges(m, segs, lo="seg_from", hi="seg_until", how="left")
    cover = F.coalesce("cover", F.lit(0))
    return c.groupBy("topic", "partition").agg(
        F.count("*").alias("messages"),
        F.sum((cover == 0).cast("bigint")).alias("uncovered"),
        F.sum((cover == 1).cast("bigint")).alias("once"),
        F.sum((cover >= 2).cast("bigint")).alias("repeated"),
        F.sum(F.when(cover > 1, cover - 1).otherwise(0)).cast("bigint").alias("extra"))


POLL_OFFSET_COVERAGE_SQL = f"""WITH c AS (SELECT m.topic, m.partition, m.offset, count(DISTINCT p.batch_id) AS c
  FROM log_messages m LEFT JOIN (SELECT DISTINCT batch_id, topic, partition, from_offset, until_offset FROM poll_batches) p
  ON m.topic = p.topic AND m.partition = p.partition AND m.offset >= p.from_offset AND m.offset < p.until_offset
  GROUP BY ALL)
SELECT topic, partition, count(*)::BIGINT AS messages, sum((c = 0)::BIGINT)::BIGINT AS uncovered,
  sum((c = 1)::BIGINT)::BIGINT AS once, sum((c >= 2)::BIGINT)::BIGINT AS repeated,
  sum(CASE WHEN c > 1 THEN c - 1 ELSE 0 END)::BIGINT AS extra
FROM c GROUP BY topic, partition"""


for _name in [n for n in list(globals()) if n.endswith("_SQL")]:
    globals()[_name] = quote_reserved(globals()[_name])
