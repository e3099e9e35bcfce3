"""Jobs with no exact statement: blocklist writes and the distinct-client estimate, on sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from request_logs import DATA_DIR
from spikewatch.plans import blocklists, topic

FOLDER = os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("access_lines", "log_messages", "poll_batches", "blocklist", "blocklist_text"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{FOLDER}/{t}.parquet')")
    return con


def _stored(duck) -> dict:
    return {ip: (at, origin) for ip, at, origin in duck.sql("SELECT ip, listed_at, origin FROM blocklist").fetchall()}


def test_keyed_upsert_adds_new_keys_and_keeps_the_rest(spark, duck):
    before = _stored(duck)
    after = {r.ip: r for r in blocklists.keyed_blocklist_upsert(spark, FOLDER).collect()}
    new = {ip for (ip, _) in duck.sql(blocklists.NEW_BLOCKLIST_IPS_SQL).fetchall()}
    assert set(after) == set(before) | new
    for ip, (_, origin) in before.items():
        assert after[ip].origin == origin
    assert all(after[ip].origin == "service" for ip in new)


def test_text_to_store_adds_every_trimmed_address(spark, duck):
    before = _stored(duck)
    after = {r.ip: r for r in blocklists.blocklist_text_to_store(spark, FOLDER).collect()}
    text = {ip for (ip,) in duck.sql(
        r"SELECT DISTINCT regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') FROM blocklist_text").fetchall()}
    text.discard("")
    assert set(after) == set(before) | text
    assert all(after[ip].origin is None for ip in text - set(before))


def test_distinct_client_estimate_is_close(spark, duck):
    exact = dict(duck.sql(f"SELECT batch_id, count(DISTINCT ip) FROM {topic.POLL_REQUESTS_SQL} GROUP BY batch_id")
                 .fetchall())
    est = {r.batch_id: r.ips_estimate for r in topic.approx_distinct_ips_per_poll(spark, FOLDER).collect()}
    assert set(est) == set(exact)
    for b, n in exact.items():
        assert abs(est[b] - n) <= 0.05 * n + 1
