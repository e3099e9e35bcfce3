"""Builders for small made-up request logs, shared by the tests."""

from __future__ import annotations

import datetime as dt
import os

DATA_DIR = os.environ["TEST_DATA_DIR"]

BASE = dt.datetime(2015, 5, 25, 23, 11, 0, tzinfo=dt.timezone.utc)


def log_line(ip: str, second: int, request: str = "GET / HTTP/1.0", status: int = 200, size: str = "100",
             agent: str = "UA") -> str:
    """One combined-format line at ``BASE + second`` (made-up traffic for the tests)."""
    t = BASE + dt.timedelta(seconds=second)
    return f'{ip} - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "{request}" {status} {size} "-" "{agent}"'


def golden_requests() -> list[tuple[str, int]]:
    """The 86-request golden log as ``(ip, second)`` pairs.

    Background clients make one request each; A floods at seconds 5-6, B joins
    the flood, C bursts mildly at 10-11 and D calls steadily at 12-19.
    """
    reqs: list[tuple[str, int]] = []
    for t in range(20):
        reqs.append((f"198.51.100.{2 * t + 1}", t))
        reqs.append((f"198.51.100.{2 * t + 2}", t))
    reqs += [("203.0.113.1", 5)] * 10 + [("203.0.113.1", 6)] * 14
    reqs += [("203.0.113.2", 5)] * 6
    reqs += [("203.0.113.3", 10)] * 4 + [("203.0.113.3", 11)] * 4
    reqs += [("203.0.113.4", t) for t in range(12, 20)]
    return reqs


def golden_lines() -> list[str]:
    return [log_line(ip, t) for ip, t in golden_requests()]


def lines_df(spark, lines: list[str], file_name: str = "edge-1/access.log-20150525T18"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")
