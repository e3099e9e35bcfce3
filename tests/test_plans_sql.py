"""Every ready-made job against the DuckDB statement kept beside it, on the sf0.01 tables.

A job ``name`` in a plans module is paired with the module's ``NAME_SQL``
constant; both must return the same rows (order ignored, floats to 1e-6).
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from request_logs import DATA_DIR
from spikewatch.plans import blocklists, growing, logs, quality, topic

TABLES = ("access_lines", "log_messages", "poll_batches", "blocklist", "blocklist_text")
FOLDER = os.path.join(DATA_DIR, "sf0.01")

# Jobs whose statement constant is named for what it computes rather than for the function.
RENAMED = {"flood_episodes": "flood_episodes_two_sigma"}


def _pairs():
    out = []
    for mod in (logs, topic, blocklists, quality, growing):
        for const in sorted(vars(mod)):
            if not const.endswith("_SQL") or not isinstance(getattr(mod, const), str):
                continue
            name = const[:-4].lower()
            fn = getattr(mod, RENAMED.get(name, name), None)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                out.append(pytest.param(mod, fn.__name__, const, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{FOLDER}/{t}.parquet')")
    return con


def test_every_job_with_a_statement_is_paired():
    assert len(_pairs()) >= 70


@pytest.mark.parametrize("mod,fn,const", _pairs())
def test_job_matches_statement(spark, duck, mod, fn, const):
    df = getattr(mod, fn)(spark, FOLDER)
    rel = duck.sql(getattr(mod, const))
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    got, want = _rows(tuple(r) for r in df.collect()), _rows(rel.fetchall())
    assert len(got) == len(want)
    for x, y in zip(got, want):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), (x, y)
