"""DuckDB statements of the detection rules, for checking the Spark jobs.

Each builder takes a SQL source of requests with columns ``ts, ip`` (plus any
group columns) and returns a statement with the rule's result.
"""

from __future__ import annotations

from collections.abc import Sequence


def _on(by: Sequence[str], a: str, b: str) -> str:
    return " AND ".join([f"{a}.{c} = {b}.{c}" for c in by]) or "TRUE"


def _g(by: Sequence[str], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return "".join(f"{p}{c}, " for c in by)


def traffic_ctes(requests: str, by: Sequence[str] = ()) -> str:
    """CTEs ``r, ps, pi, ss, si``: requests, per-second and per-IP hits and their statistics."""
    g = _g(by)
    gb = ", ".join(by)
    grp = f"GROUP BY {gb}" if by else ""
    return f"""WITH r AS (SELECT {g}ts, ip FROM {requests}),
ps AS (SELECT {g}ts, count(*)::BIGINT AS hits FROM r GROUP BY ALL),
pi AS (SELECT {g}ip, count(*)::BIGINT AS hits FROM r GROUP BY ALL),
ss AS (SELECT {g}count(*)::BIGINT AS seconds, avg(hits) AS mean, stddev_pop(hits) AS sd FROM ps {grp}),
si AS (SELECT {g}count(*)::BIGINT AS ips, avg(hits) AS mean, stddev_pop(hits) AS sd FROM pi {grp})"""


def spike_condition(profile: str) -> str:
    return {
        "service": "ps.hits > ss.mean",
        "two_sigma": "ps.hits - ss.mean > 2 * ss.sd",
        "notebook": "ps.hits - si.mean > 2 * ss.sd",
    }[profile]


def heavy_condition(profile: str) -> str:
    return "pi.hits > si.mean * si.sd" if profile == "notebook" else "pi.hits > si.mean + si.sd"


def spikes_cte(profile: str, by: Sequence[str] = ()) -> str:
    return f"""sp AS (SELECT {_g(by, 'ps')}ps.ts, ps.hits FROM ps JOIN ss ON {_on(by, 'ps', 'ss')}
  JOIN si ON {_on(by, 'ps', 'si')} WHERE {spike_condition(profile)})"""


def blacklist_sql(requests: str, profile: str = "service", by: Sequence[str] = ()) -> str:
    """Listed IPs: ``by..., ip, hits``."""
    using = ", ".join([*by, "ts"])
    return f"""{traffic_ctes(requests, by)},
{spikes_cte(profile, by)},
sus AS (SELECT DISTINCT {_g(by, 'r')}r.ip FROM r JOIN sp USING ({using}))
SELECT {_g(by, 'pi')}pi.ip, pi.hits FROM pi JOIN si ON {_on(by, 'pi', 'si')}
WHERE {heavy_condition(profile)}
  AND EXISTS (SELECT 1 FROM sus WHERE sus.ip = pi.ip AND {_on(by, 'sus', 'pi')})"""


def spike_seconds_sql(requests: str, profile: str = "service", by: Sequence[str] = ()) -> str:
    return f"""{traffic_ctes(requests, by)},
{spikes_cte(profile, by)}
SELECT * FROM sp"""
