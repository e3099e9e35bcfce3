"""Jobs over the stored access-log lines (table ``access_lines``).

Every job parses lines with :func:`spikewatch.functions.parse.with_parsed_request`
and counts each stored position ``(file_name, line_no)`` once, since a line
can be delivered twice.  Detection jobs work from the compact
``(ts, ip, hits)`` table of :class:`spikewatch.operators.detect.Traffic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.functions.histogram import equal_width_histogram
from spikewatch.functions.parse import LEGACY_FIELDS, legacy_keys, with_legacy_fields
from spikewatch.operators import sweep
from spikewatch.operators.detect import Profile, Traffic
from spikewatch.operators.episodes import clipped_spikes, flood_episodes
from spikewatch.operators.ledger import Ledger
from spikewatch.operators.sinks import TextBlocklist
from spikewatch.operators.summaries import heavy_clients, summarise
from spikewatch.operators.traffic import time_positions, top_k
from spikewatch.plans.common import PARSED_LINES_SQL, REQUESTS_SQL, session, table
from spikewatch.plans.detect_sql import blacklist_sql, spike_seconds_sql, spikes_cte, traffic_ctes
from spikewatch.session import scratch_path
from spikewatch.sources.logs import distinct_positions, parsed_lines, valid_requests

PARSED_COLUMNS = ("file_name", "line_no", "ip", "date", "ts", "http", "status", "bytes",
                  "referrer", "user_agent", "is_valid")

SECOND_SALTS = 16


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(session(spark), folder, "access_lines").select("file_name", "line_no", "value")


def traffic(spark: SparkSession, folder: str, materialize: bool = True) -> Traffic:
    """Traffic of the whole log as one batch.

    Jobs that read the compact table more than once get it checkpointed
    (:meth:`Traffic.materialized`); single-pass jobs pass ``materialize=False``.
    """
    t = Traffic(valid_requests(lines(spark, folder)))
    return t.materialized() if materialize else t


# ---------------------------------------------------------------- scanning and parsing

def scan_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored lines exactly as stored, repeated deliveries included."""
    return lines(spark, folder)


SCAN_LOG_LINES_SQL = "SELECT file_name, line_no, value FROM access_lines"


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line with its typed request fields; invalid lines are kept and marked."""
    return parsed_lines(lines(spark, folder)).select(*PARSED_COLUMNS)


PARSE_ACCESS_LOG_SQL = f"SELECT {', '.join(PARSED_COLUMNS)} FROM {PARSED_LINES_SQL}"


def legacy_parse_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The original positional slicer's ``ip, date, http, response, os`` per distinct line."""
    return with_legacy_fields(distinct_positions(lines(spark, folder))).select(
        "file_name", "line_no", *LEGACY_FIELDS)


def time_ip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Second and client of every valid request, duplicates kept."""
    return valid_requests(lines(spark, folder)).select("file_name", "line_no", "ts", "ip")


TIME_IP_PAIRS_SQL = f"SELECT file_name, line_no, ts, ip FROM {REQUESTS_SQL}"


def request_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines, valid requests and invalid lines, as one row."""
    p = parsed_lines(lines(spark, folder)).select("is_valid")
    return p.agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum(F.col("is_valid").cast("bigint")), F.lit(0)).alias("valid"),
        F.coalesce(F.sum((~F.col("is_valid")).cast("bigint")), F.lit(0)).alias("invalid"),
    )


REQUEST_COUNT_SQL = f"""SELECT count(*)::BIGINT AS lines,
  coalesce(sum(is_valid::BIGINT), 0)::BIGINT AS valid,
  coalesce(sum((NOT is_valid)::BIGINT), 0)::BIGINT AS invalid
FROM {PARSED_LINES_SQL}"""


# ---------------------------------------------------------------- counts and statistics

def hits_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests per observed second (UTC instant)."""
    return traffic(spark, folder, materialize=False).per_second


HITS_PER_SECOND_SQL = f"SELECT ts, count(*)::BIGINT AS hits FROM {REQUESTS_SQL} GROUP BY ts"


def hits_per_second_raw_date(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests per verbatim time text, offsets kept apart."""
    req = valid_requests(lines(spark, folder), ("date",))
    return req.groupBy("date").agg(F.count("*").alias("hits"))


HITS_PER_SECOND_RAW_DATE_SQL = f"SELECT date, count(*)::BIGINT AS hits FROM {REQUESTS_SQL} GROUP BY date"


def hits_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests per client IP text."""
    return traffic(spark, folder, materialize=False).per_ip


HITS_PER_IP_SQL = f"SELECT ip, count(*)::BIGINT AS hits FROM {REQUESTS_SQL} GROUP BY ip"


def ip_second_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid requests per client and second: the compact form detection works from."""
    return traffic(spark, folder, materialize=False).cells


IP_SECOND_COUNTS_SQL = f"SELECT ts, ip, count(*)::BIGINT AS hits FROM {REQUESTS_SQL} GROUP BY ts, ip"


def top_ten_ips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest clients, ranked by hits then ip."""
    ranked = top_k(traffic(spark, folder, materialize=False).per_ip, 10, [F.desc("hits"), F.asc("ip")])
    return ranked.select(F.col("rank").cast("int"), "ip", "hits")


TOP_TEN_IPS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS rank, ip, hits
FROM ({HITS_PER_IP_SQL}) ORDER BY hits DESC, ip LIMIT 10"""


def traffic_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per second in time order with each row's position."""
    return time_positions(traffic(spark, folder).per_second).select("pos", "ts", "hits")


TRAFFIC_SERIES_SQL = f"""SELECT row_number() OVER (ORDER BY ts)::BIGINT AS pos, ts, hits
FROM ({HITS_PER_SECOND_SQL})"""


def second_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Number, mean and population deviation of hits per observed second."""
    return traffic(spark, folder, materialize=False).second_stats


SECOND_STATS_SQL = f"""{traffic_ctes(REQUESTS_SQL)}
SELECT seconds, mean, sd FROM ss"""


def ip_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Number, mean and population deviation of hits per client."""
    return traffic(spark, folder, materialize=False).ip_stats


IP_STATS_SQL = f"""{traffic_ctes(REQUESTS_SQL)}
SELECT ips, mean, sd FROM si"""


# ---------------------------------------------------------------- spike seconds

def spike_seconds_service(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds above the mean hits per second."""
    return traffic(spark, folder).spike_seconds(Profile.SERVICE)


SPIKE_SECONDS_SERVICE_SQL = spike_seconds_sql(REQUESTS_SQL, "service")


def spike_seconds_two_sigma(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds more than two population deviations above the mean."""
    return traffic(spark, folder).spike_seconds(Profile.TWO_SIGMA)


SPIKE_SECONDS_TWO_SIGMA_SQL = spike_seconds_sql(REQUESTS_SQL, "two_sigma")


def spike_seconds_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds more than two per-second deviations above the mean hits per client."""
    return traffic(spark, folder).spike_seconds(Profile.NOTEBOOK)


SPIKE_SECONDS_NOTEBOOK_SQL = spike_seconds_sql(REQUESTS_SQL, "notebook")


def normal_seconds_second_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds strictly within one deviation of the mean hits per second."""
    return traffic(spark, folder).normal_seconds("second")


NORMAL_SECONDS_SECOND_MEAN_SQL = f"""{traffic_ctes(REQUESTS_SQL)}
SELECT ps.ts, ps.hits FROM ps, ss WHERE abs(ps.hits - ss.mean) < ss.sd"""


def normal_seconds_ip_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds strictly within one per-second deviation of the mean hits per client."""
    return traffic(spark, folder).normal_seconds("ip")


NORMAL_SECONDS_IP_MEAN_SQL = f"""{traffic_ctes(REQUESTS_SQL)}
SELECT ps.ts, ps.hits FROM ps, ss, si WHERE abs(ps.hits - si.mean) < ss.sd"""


def spike_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request in a service spike second, with that second's hits.

    A flood puts many requests into one second, so each second's requests are
    dealt over ``SECOND_SALTS`` parts and each spike second is repeated for each.
    """
    t = traffic(spark, folder)
    spikes = t.spike_seconds(Profile.SERVICE).withColumnRenamed("hits", "second_hits")
    spikes = spikes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SECOND_SALTS - 1))))
    salt = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(SECOND_SALTS)).cast("int")
    req = valid_requests(lines(spark, folder)).withColumn("salt", salt)
    return req.join(spikes, ["ts", "salt"]).select("file_name", "line_no", "ts", "ip", "second_hits")


SPIKE_REQUESTS_SQL = f"""{traffic_ctes(REQUESTS_SQL)}
SELECT q.file_name, q.line_no, q.ts, q.ip, ps.hits AS second_hits
FROM {REQUESTS_SQL} q JOIN ps USING (ts), ss WHERE ps.hits > ss.mean"""


def spike_hits_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Requests each client made during service spike seconds."""
    return traffic(spark, folder).spike_hits_per_ip(Profile.SERVICE)


SPIKE_HITS_PER_IP_SQL = f"""SELECT ip, count(*)::BIGINT AS spike_hits FROM ({SPIKE_REQUESTS_SQL}) GROUP BY ip"""


def suspect_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Each client seen in a spike second, per distinct spike height, with its total hits."""
    return traffic(spark, folder).evidence(Profile.SERVICE)


SUSPECT_EVIDENCE_SQL = f"""SELECT DISTINCT s.ip, s.second_hits, h.hits
FROM ({SPIKE_REQUESTS_SQL}) s JOIN ({HITS_PER_IP_SQL}) h USING (ip)"""


def spike_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Status codes of valid requests inside and outside service spike seconds.

    ``in_spike, status, requests``: whether the floods were served, refused or
    broke the site.  Requests are first counted per second and status (a
    compact table), which then meets the spike seconds on ``ts``.
    """
    t = traffic(spark, folder)
    spikes = t.spike_seconds(Profile.SERVICE).select("ts", F.lit(True).alias("in_spike"))
    per = (valid_requests(lines(spark, folder), ("ts", "status"))
           .groupBy("ts", "status").agg(F.count("*").alias("n")))
    return (per.join(spikes, "ts", "left")
            .groupBy(F.coalesce("in_spike", F.lit(False)).alias("in_spike"), "status")
            .agg(F.sum("n").cast("bigint").alias("requests")))


SPIKE_STATUS_MIX_SQL = f"""{traffic_ctes(REQUESTS_SQL)},
{spikes_cte("service")}
SELECT (sp.ts IS NOT NULL) AS in_spike, q.status, count(*)::BIGINT AS requests
FROM {REQUESTS_SQL} q LEFT JOIN sp ON q.ts = sp.ts GROUP BY ALL"""



def heavy_ips_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Clients above mean plus one population deviation of hits per client."""
    return traffic(spark, folder).heavy_ips(Profile.SERVICE)


HEAVY_IPS_ADDITIVE_SQL = f"""{traffic_ctes(REQUESTS_SQL)}
SELECT pi.ip, pi.hits FROM pi, si WHERE pi.hits > si.mean + si.sd"""


def heavy_ips_multiplicative(spark: SparkSession, folder: str) -> DataFrame:
    """Clients above mean times population deviation of hits per client."""
    return traffic(spark, folder).heavy_ips(Profile.NOTEBOOK)


HEAVY_IPS_MULTIPLICATIVE_SQL = f"""{traffic_ctes(REQUESTS_SQL)}
SELECT pi.ip, pi.hits FROM pi, si WHERE pi.hits > si.mean * si.sd"""


# ---------------------------------------------------------------- blocklists

def blacklist_service(spark: SparkSession, folder: str) -> DataFrame:
    """Clients to block under the service rule, the whole log as one batch."""
    return traffic(spark, folder).blacklist(Profile.SERVICE)


BLACKLIST_SERVICE_SQL = blacklist_sql(REQUESTS_SQL, "service")


def listed_ip_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """For every client the service rule lists, each user agent it sent and how often.

    ``ip, user_agent, requests`` (``user_agent`` is NULL for common-format
    lines): evidence for reviewing a listing, since one agent string repeated
    at a high rate points to a script.  Requests are counted per client and
    agent before they meet the listed clients, so a flooding client arrives
    as a few rows.
    """
    listed = traffic(spark, folder).blacklist(Profile.SERVICE).select("ip")
    per = (valid_requests(lines(spark, folder), ("ip", "ts", "user_agent"))
           .groupBy("ip", "user_agent").agg(F.count("*").alias("requests")))
    return per.join(listed, "ip", "left_semi").select("ip", "user_agent", "requests")


LISTED_IP_USER_AGENTS_SQL = f"""SELECT q.ip, q.user_agent, count(*)::BIGINT AS requests FROM {REQUESTS_SQL} q
WHERE q.ip IN (SELECT ip FROM ({BLACKLIST_SERVICE_SQL})) GROUP BY ALL"""


def blacklist_two_sigma(spark: SparkSession, folder: str) -> DataFrame:
    """Clients to block under the corrected two-sigma rule."""
    return traffic(spark, folder).blacklist(Profile.TWO_SIGMA)


BLACKLIST_TWO_SIGMA_SQL = blacklist_sql(REQUESTS_SQL, "two_sigma")


def logfile_blocklist_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """List clients under the notebook rule, all log files as one batch, and append them to a text blocklist."""
    path = scratch_path(spark, "notebook-blocklist")
    traffic(spark, folder).blacklist(Profile.NOTEBOOK).write.parquet(f"{path}/listed")
    listed = spark.read.parquet(f"{path}/listed")
    TextBlocklist(spark, f"{path}/text").append(listed)
    return listed


LOGFILE_BLOCKLIST_NOTEBOOK_SQL = blacklist_sql(REQUESTS_SQL, "notebook")


def blacklist_legacy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The service rule on the old positional keys, valid or not, for parity."""
    ip, date = legacy_keys(F.col("value"))
    keyed = (distinct_positions(lines(spark, folder)).where(F.length("value") > 0)
             .select(ip.alias("ip"), date.alias("ts")))
    return Traffic(keyed).materialized().blacklist(Profile.SERVICE)


BLACKLIST_LEGACY_KEYS_SQL = blacklist_sql(
    """(SELECT CASE WHEN strpos(value, ' ') > 0 THEN substr(value, 1, strpos(value, ' ') - 1) ELSE value END AS ip,
        CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 6, 26) ELSE '' END AS ts
      FROM (SELECT DISTINCT file_name, line_no, value FROM access_lines) WHERE length(value) > 0)""",
    "service",
)


def profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """For every client any profile lists, which profiles list it."""
    return traffic(spark, folder).profiles()


PROFILE_COMPARISON_SQL = f"""WITH s AS ({BLACKLIST_SERVICE_SQL}),
t AS ({BLACKLIST_TWO_SIGMA_SQL}),
n AS ({LOGFILE_BLOCKLIST_NOTEBOOK_SQL}),
a AS (SELECT ip FROM s UNION SELECT ip FROM t UNION SELECT ip FROM n)
SELECT a.ip, h.hits, a.ip IN (SELECT ip FROM s) AS service, a.ip IN (SELECT ip FROM t) AS two_sigma,
  a.ip IN (SELECT ip FROM n) AS notebook
FROM a JOIN ({HITS_PER_IP_SQL}) h USING (ip)"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Spike seconds, listed clients and their requests for each pair of spike and client thresholds."""
    return sweep.threshold_sweep(traffic(spark, folder))


THRESHOLD_SWEEP_SQL = f"""{traffic_ctes(REQUESTS_SQL)},
grid AS (SELECT s.k AS spike_k, i.k AS ip_k FROM (VALUES (0), (1), (2), (3)) s(k), (VALUES (0), (1), (2), (3)) i(k)),
sp AS (SELECT k AS spike_k, ps.ts FROM ps, ss, (VALUES (0), (1), (2), (3)) f(k) WHERE ps.hits - ss.mean > k * ss.sd),
sus AS (SELECT DISTINCT sp.spike_k, r.ip FROM r JOIN sp USING (ts)),
li AS (SELECT sus.spike_k, k AS ip_k, pi.hits FROM sus JOIN pi USING (ip), si, (VALUES (0), (1), (2), (3)) f(k)
  WHERE pi.hits - si.mean > k * si.sd),
n AS (SELECT spike_k, count(*) AS spike_seconds FROM sp GROUP BY spike_k),
l AS (SELECT spike_k, ip_k, count(*) AS listed, sum(hits) AS hits FROM li GROUP BY ALL)
SELECT spike_k, ip_k, coalesce(spike_seconds, 0)::BIGINT AS spike_seconds, coalesce(listed, 0)::BIGINT AS listed,
  coalesce(hits, 0)::BIGINT AS hits FROM grid LEFT JOIN n USING (spike_k) LEFT JOIN l USING (spike_k, ip_k)"""


def blacklist_per_server(spark: SparkSession, folder: str) -> DataFrame:
    """The service rule per edge server, each with its own thresholds."""
    req = valid_requests(lines(spark, folder)).withColumn(
        "server", F.substring_index("file_name", "/", 1))
    return Traffic(req, by=("server",)).materialized().blacklist(Profile.SERVICE)


BLACKLIST_PER_SERVER_SQL = blacklist_sql(
    f"(SELECT split_part(file_name, '/', 1) AS server, ts, ip FROM {REQUESTS_SQL})", "service", ("server",))


def blacklist_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The service rule per UTC day of the request's own time."""
    req = valid_requests(lines(spark, folder)).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")))
    return Traffic(req, by=("day",)).materialized().blacklist(Profile.SERVICE)


BLACKLIST_PER_DAY_SQL = blacklist_sql(
    f"(SELECT CAST(ts AS DATE) AS day, ts, ip FROM {REQUESTS_SQL})", "service", ("day",))


def take_in_files(ledger: Ledger, lines: DataFrame, text: TextBlocklist, profile: Profile = Profile.SERVICE) -> int:
    """Detect in every log file that is not on the ledger yet, each with its own thresholds; returns their number.

    A file's listed clients are stored as the output ``listed`` and appended to ``text``.
    """
    todo = ledger.pending(lines)
    n = todo.count()
    if n:
        req = valid_requests(lines.join(todo, "file_name", "left_semi"))
        ledger.write("listed", Traffic(req, by=("file_name",)).materialized().blacklist(profile))
        listed = ledger.spark.read.schema(FILE_LISTED).parquet(ledger.output("listed")).join(todo, "file_name", "left_semi")
        text.append_batches(listed, "file_name")
        ledger.commit(todo)
    return n


FILE_LISTED = "ip STRING, hits BIGINT, file_name STRING"


def logfile_stream_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the log folder file by file: the clients to block per file, appended to a text blocklist."""
    path = scratch_path(spark, "file-blocklist")
    ledger = Ledger(spark, path, "file_name", "STRING")
    take_in_files(ledger, lines(spark, folder), TextBlocklist(spark, f"{path}/text"))
    return ledger.read("listed", FILE_LISTED).select("file_name", "ip", "hits")


LOGFILE_STREAM_BLOCKLIST_SQL = blacklist_sql(
    f"(SELECT file_name, ts, ip FROM {REQUESTS_SQL})", "service", ("file_name",))


# ---------------------------------------------------------------- episodes and clipping

def flood_episodes_two_sigma(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive two-sigma spike seconds with length, traffic and top client."""
    t = traffic(spark, folder)
    return flood_episodes(t.spike_seconds(Profile.TWO_SIGMA), t.cells)


FLOOD_EPISODES_SQL = f"""{traffic_ctes(REQUESTS_SQL)},
{spikes_cte('two_sigma')},
isl AS (SELECT ts, hits, epoch(ts)::BIGINT - row_number() OVER (ORDER BY ts) AS e FROM sp),
ep AS (SELECT e, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS seconds,
  sum(hits)::BIGINT AS hits FROM isl GROUP BY e),
ipc AS (SELECT isl.e, r.ip, count(*) AS c FROM r JOIN isl USING (ts) GROUP BY ALL),
top AS (SELECT e, arg_min(ip, (-c, ip)) AS top_ip FROM ipc GROUP BY e)
SELECT first_ts, last_ts, seconds, hits, top_ip FROM ep LEFT JOIN top USING (e)"""


def spike_seconds_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Spike seconds by repeated two-sigma clipping, with the removing round."""
    return clipped_spikes(traffic(spark, folder).per_second)


# ---------------------------------------------------------------- histograms

def hist_hits_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per observed second in 200 equal-width bins."""
    return equal_width_histogram(traffic(spark, folder).per_second, "hits", 200)


def hist_spike_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the notebook's spike seconds in 100 equal-width bins."""
    return equal_width_histogram(traffic(spark, folder).spike_seconds(Profile.NOTEBOOK), "hits", 100)


def hist_normal_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the notebook's normal-band seconds in 100 equal-width bins."""
    return equal_width_histogram(traffic(spark, folder).normal_seconds("ip"), "hits", 100)


def hist_hits_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per client in 10 equal-width bins."""
    return equal_width_histogram(traffic(spark, folder).per_ip, "hits", 10)


def hist_spike_hits_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Spike-second requests per client in 10 equal-width bins."""
    return equal_width_histogram(traffic(spark, folder).spike_hits_per_ip(Profile.SERVICE), "spike_hits", 10)


def histogram_sql(values: str, bins: int) -> str:
    """DuckDB statement of :func:`equal_width_histogram` over a query with column ``x``."""
    return f"""WITH v AS (SELECT x::DOUBLE AS x FROM ({values}) WHERE x IS NOT NULL),
g AS (SELECT min(x) AS lo0, max(x) AS hi0, count(*) AS n FROM v),
e AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
  CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM g),
c AS (SELECT CASE WHEN lo0 = hi0 THEN {bins // 2}
  ELSE least({bins - 1}, floor((x - lo0) * {bins} / (hi0 - lo0)))::INTEGER END AS bin, count(*) AS n
  FROM v, e GROUP BY ALL),
b AS (SELECT range::INTEGER AS bin FROM range({bins}), e WHERE e.n > 0)
SELECT b.bin, e.lo + b.bin * (e.hi - e.lo) / {bins} AS lo, e.lo + (b.bin + 1) * (e.hi - e.lo) / {bins} AS hi,
  coalesce(c.n, 0)::BIGINT AS n
FROM b CROSS JOIN e LEFT JOIN c USING (bin)"""


HIST_HITS_PER_SECOND_SQL = histogram_sql(f"SELECT hits AS x FROM ({HITS_PER_SECOND_SQL})", 200)
HIST_SPIKE_SECONDS_SQL = histogram_sql(f"SELECT hits AS x FROM ({SPIKE_SECONDS_NOTEBOOK_SQL})", 100)
HIST_NORMAL_SECONDS_SQL = histogram_sql(f"SELECT hits AS x FROM ({NORMAL_SECONDS_IP_MEAN_SQL})", 100)
HIST_HITS_PER_IP_SQL = histogram_sql(f"SELECT hits AS x FROM ({HITS_PER_IP_SQL})", 10)
HIST_SPIKE_HITS_PER_IP_SQL = histogram_sql(f"SELECT spike_hits AS x FROM ({SPIKE_HITS_PER_IP_SQL})", 10)


# ---------------------------------------------------------------- other reports

def raw_date_split_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Instants whose requests carry several time texts (different UTC offsets)."""
    req = valid_requests(lines(spark, folder), ("ts", "date"))
    per_text = req.groupBy("ts", "date").agg(F.count("*").alias("n"))
    return (per_text.groupBy("ts").agg(
        F.sum("n").cast("bigint").alias("hits"), F.count("*").alias("texts"),
        F.max("n").alias("max_text_hits"))
        .where(F.col("texts") > 1))


RAW_DATE_SPLIT_SECONDS_SQL = f"""SELECT ts, sum(n)::BIGINT AS hits, count(*)::BIGINT AS texts,
  max(n)::BIGINT AS max_text_hits
FROM (SELECT ts, date, count(*) AS n FROM {REQUESTS_SQL} GROUP BY ts, date) GROUP BY ts HAVING count(*) > 1"""


def approx_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Clients sending at least ``share`` of all valid requests, with their estimated share.

    Every task keeps a frequent-items sketch of limited size, and only the
    sketches travel, however many clients the log has.
    """
    summary = summarise(valid_requests(lines(spark, folder), ("ip",)))
    return heavy_clients(summary, share=share).select("ip", (F.col("est_hits") / F.col("requests")).alias("est_share"))


APPROX_HEAVY_HITTERS_SQL = f"""SELECT ip, hits / sum(hits) OVER () AS est_share FROM ({HITS_PER_IP_SQL})
QUALIFY hits >= 0.01 * sum(hits) OVER ()"""
