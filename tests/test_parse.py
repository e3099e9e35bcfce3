"""The line parser on valid and malformed lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spikewatch.functions.parse import LEGACY_FIELDS, decode_payload, with_legacy_fields, with_parsed_request

# A made-up base line; every case below changes one part of it.
BASE_LINE = '192.0.2.1 - - [25/May/2015:23:11:15 +0000] "GET / HTTP/1.0" 200 3557 "-" "UA"'
BASE_TS = dt.datetime(2015, 5, 25, 23, 11, 15)


def parse(spark, line):
    df = spark.createDataFrame([(line,)], "value STRING")
    return with_parsed_request(df, "value").collect()[0]


def test_base_line(spark):
    r = parse(spark, BASE_LINE)
    assert r.is_valid
    assert (r.ip, r.date, r.ts, r.http, r.status, r.bytes, r.referrer, r.user_agent) == (
        "192.0.2.1", "25/May/2015:23:11:15 +0000", BASE_TS, "GET / HTTP/1.0", 200, 3557, "-", "UA")


@pytest.mark.parametrize("line, check", [
    (BASE_LINE + "\n", lambda r: r.user_agent == "UA" and r.bytes == 3557),
    (BASE_LINE + "\r", lambda r: r.user_agent == "UA"),
    (BASE_LINE.replace("200 3557", "304 -"), lambda r: r.status == 304 and r.bytes is None),
    (BASE_LINE.replace('"-"', '"http://example.com/"'), lambda r: r.referrer == "http://example.com/"),
    (BASE_LINE.replace("- - [", "- frank ["), lambda r: r.date == "25/May/2015:23:11:15 +0000"),
    (BASE_LINE.replace("GET / HTTP/1.0", 'GET /a\\"b HTTP/1.0'), lambda r: r.http == 'GET /a\\"b HTTP/1.0'),
    (BASE_LINE.replace(' "-" "UA"', ""), lambda r: r.referrer is None and r.user_agent is None),
    (BASE_LINE.replace("192.0.2.1", "2001:db8::1"), lambda r: r.ip == "2001:db8::1"),
    (BASE_LINE.replace("23:11:15 +0000", "16:11:15 -0700"), lambda r: r.ts == BASE_TS),
    (BASE_LINE.replace('"UA"', '"Mozilla/5.0 (Linux; Ünïcode) ✓"'),
     lambda r: r.user_agent == "Mozilla/5.0 (Linux; Ünïcode) ✓"),
    (BASE_LINE.replace("GET / HTTP/1.0", "GET /" + "x" * 20000 + " HTTP/1.0"), lambda r: len(r.http) == 20014),
])
def test_valid_variants(spark, line, check):
    r = parse(spark, line)
    assert r.is_valid and check(r)


@pytest.mark.parametrize("line", [
    BASE_LINE.replace("25/May", "31/Feb"),
    BASE_LINE.replace("25/May/2015:23", "25/May/2015:24"),
    BASE_LINE.replace("May", "Mai").replace("25/Mai", "25/Mär"),
    BASE_LINE.replace(" +0000]", "]"),
    "garbage",
    "",
    "   ",
    "<html><body>502 Bad Gateway</body></html>",
    BASE_LINE[:40],
    BASE_LINE + BASE_LINE,
    None,
])
def test_invalid_lines(spark, line):
    df = spark.createDataFrame([(line,)], "value STRING")
    r = with_parsed_request(df, "value").collect()[0]
    assert not r.is_valid
    assert r.ip is None and r.ts is None


def test_separator_in_line_still_parses(spark):
    r = parse(spark, BASE_LINE.replace('"UA"', '"U\u0001A"'))
    assert r.is_valid and r.user_agent == "U\u0001A"


def test_legacy_slicer_on_sample_line(spark):
    df = spark.createDataFrame([(BASE_LINE,)], "value STRING")
    r = with_legacy_fields(df).select(*LEGACY_FIELDS).collect()[0]
    assert r.ip == "192.0.2.1"
    assert r.date == "25/May/2015:23:11:15 +0000"
    assert r.http == "GET / HTTP/1.0"
    assert r.response == "200 3557"
    assert r.os == 'UA"'


def test_decode_payload(spark):
    # Made-up payloads: a normal line, one without newline, invalid UTF-8 and NULL.
    rows = [(b"a b\n",), (b"x",), (b"\xff\xfe bad",), (None,)]
    df = spark.createDataFrame(rows, "value BINARY")
    line, ok = decode_payload(F.col("value"))
    got = [tuple(r) for r in df.select(line.alias("l"), ok.alias("ok")).collect()]
    assert got == [("a b", True), ("x", True), (None, False), (None, False)]
