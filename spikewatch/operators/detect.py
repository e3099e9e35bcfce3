"""Spike seconds, heavy clients and the blocklist they produce.

For one batch of requests (or each group of a batch) with ``n`` the hits of
an observed second and ``h`` a client's hits, and ``mu_s, sigma_s`` /
``mu_i, sigma_i`` their means and population deviations:

======================  ========================  =====================
profile                 spike second              heavy client
======================  ========================  =====================
``service`` (default)   ``n > mu_s``              ``h > mu_i + sigma_i``
``two_sigma``           ``n - mu_s > 2 sigma_s``  ``h > mu_i + sigma_i``
``notebook``            ``n - mu_i > 2 sigma_s``  ``h > mu_i * sigma_i``
======================  ========================  =====================

A client is listed when it made at least one request in a spike second and is
heavy over the whole batch.  Every comparison is strict.  Idle seconds are
not counted as zeros.  ``service`` is the rule the running service applies;
``two_sigma`` is the corrected rule (always a subset of ``service``);
``notebook`` is the exploratory variant, centred on the per-client mean.
"""

from __future__ import annotations

import enum
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.traffic import attach, describe, ip_second_counts, per_key
from spikewatch.session import shared_dir


class Profile(str, enum.Enum):
    SERVICE = "service"
    TWO_SIGMA = "two_sigma"
    NOTEBOOK = "notebook"


class Traffic:
    """Counts, statistics and detection over a table of requests.

    ``requests`` needs a time column and a client column (``ts`` and ``ip`` by
    default; any comparable types work, e.g. raw time text), and may name a
    boolean ``valid`` column, in which case only its true rows count.  ``by`` names
    group columns: each group gets its own statistics and thresholds, which is
    how one batch job reproduces per-poll, per-server or per-day detection.
    Everything is lazy; nothing runs until an output is used.
    """

    def __init__(self, requests: DataFrame, by: Sequence[str] = (), ts: str = "ts", ip: str = "ip",
                 valid: str | None = None):
        self.by = list(by)
        self.valid = valid is not None
        extra = [F.col(valid).alias("__valid")] if valid is not None else []
        self.requests = requests.select(*self.by, F.col(ts).alias("ts"), F.col(ip).alias("ip"), *extra)

    def materialized(self) -> "Traffic":
        """This traffic with its compact table computed once and checkpointed.

        Detection reads the compact table several times (per second, per
        client, both statistics, the suspects); checkpointing it to the shared
        checkpoint folder runs the scan, parse and count once and cuts the
        lineage, so a lost executor recomputes from the checkpoint rather than
        from the raw log.  The compact table is far smaller than the log.
        """
        shared_dir(self.requests.sparkSession)
        self.__dict__["cells"] = self.cells.checkpoint()
        return self

    @cached_property
    def cells(self) -> DataFrame:
        """Requests per client and second: ``by..., ts, ip, hits``.

        With a ``valid`` column only valid rows count.  Validity is summed
        inside the aggregation and cells without a valid request are dropped
        after it; a filter on the parsed validity before the aggregation would
        be pushed into the parse and evaluate the line regex a second time.
        """
        if not self.valid:
            return ip_second_counts(self.requests, self.by)
        return (self.requests.groupBy(*self.by, "ts", "ip")
                .agg(F.sum(F.col("__valid").cast("bigint")).alias("hits"))
                .where(F.col("hits") > 0))

    @cached_property
    def per_second(self) -> DataFrame:
        """Hits per observed second: ``by..., ts, hits``."""
        return per_key(self.cells, "ts", self.by)

    @cached_property
    def per_ip(self) -> DataFrame:
        """Hits per client: ``by..., ip, hits``."""
        return per_key(self.cells, "ip", self.by)

    @cached_property
    def second_stats(self) -> DataFrame:
        """``by..., seconds, mean, sd`` of hits per observed second."""
        return describe(self.per_second, self.by, "seconds")

    @cached_property
    def ip_stats(self) -> DataFrame:
        """``by..., ips, mean, sd`` of hits per client."""
        return describe(self.per_ip, self.by, "ips")

    def _seconds_with_stats(self, need_ip_mean: bool) -> DataFrame:
        df = attach(self.per_second, self.second_stats, self.by, "s_")
        if need_ip_mean:
            df = attach(df, self.ip_stats, self.by, "i_", fields=("mean",))
        return df

    def spike_seconds(self, profile: Profile | str = Profile.SERVICE, k: float = 2.0) -> DataFrame:
        """Spike seconds of ``profile``: ``by..., ts, hits``."""
        profile = Profile(profile)
        df = self._seconds_with_stats(profile is Profile.NOTEBOOK)
        n = F.col("hits")
        if profile is Profile.SERVICE:
            cond = n > F.col("s_mean")
        elif profile is Profile.TWO_SIGMA:
            cond = (n - F.col("s_mean")) > k * F.col("s_sd")
        else:
            cond = (n - F.col("i_mean")) > k * F.col("s_sd")
        return df.where(cond).select(*self.by, "ts", "hits")

    def normal_seconds(self, centre: str = "second", k: float = 1.0) -> DataFrame:
        """Seconds strictly within ``k`` per-second deviations of the centre.

        ``centre`` is ``"second"`` (mean hits per second) or ``"ip"`` (mean
        hits per client, as the exploratory notebook computed it).
        """
        use_ip = centre == "ip"
        df = self._seconds_with_stats(use_ip)
        c = F.col("i_mean") if use_ip else F.col("s_mean")
        return df.where(F.abs(F.col("hits") - c) < k * F.col("s_sd")).select(*self.by, "ts", "hits")

    def heavy_ips(self, profile: Profile | str = Profile.SERVICE) -> DataFrame:
        """Clients above the profile's tolerance: ``by..., ip, hits``."""
        profile = Profile(profile)
        df = attach(self.per_ip, self.ip_stats, self.by, "i_")
        h = F.col("hits")
        if profile is Profile.NOTEBOOK:
            cond = h > F.col("i_mean") * F.col("i_sd")
        else:
            cond = h > F.col("i_mean") + F.col("i_sd")
        return df.where(cond).select(*self.by, "ip", "hits")

    def spike_cells(self, profile: Profile | str = Profile.SERVICE) -> DataFrame:
        """Compact rows in spike seconds: ``by..., ts, ip, hits, second_hits``."""
        spikes = self.spike_seconds(profile).withColumnRenamed("hits", "second_hits")
        return self.cells.join(spikes, [*self.by, "ts"], "inner")

    def suspects(self, profile: Profile | str = Profile.SERVICE) -> DataFrame:
        """Clients seen in at least one spike second: ``by..., ip``."""
        spikes = self.spike_seconds(profile).select(*self.by, "ts")
        return self.cells.join(spikes, [*self.by, "ts"], "left_semi").select(*self.by, "ip").distinct()

    def blacklist(self, profile: Profile | str = Profile.SERVICE) -> DataFrame:
        """Listed clients, one row per group and client: ``by..., ip, hits``."""
        return self.heavy_ips(profile).join(self.suspects(profile), [*self.by, "ip"], "left_semi")

    def evidence(self, profile: Profile | str = Profile.SERVICE) -> DataFrame:
        """Each suspect with each distinct spike height and its total hits.

        ``by..., ip, second_hits, hits``: one row per distinct
        ``(ip, second_hits)``.
        """
        pairs = self.spike_cells(profile).select(*self.by, "ip", "second_hits").distinct()
        return pairs.join(self.per_ip, [*self.by, "ip"], "inner").select(*self.by, "ip", "second_hits", "hits")

    def spike_hits_per_ip(self, profile: Profile | str = Profile.SERVICE) -> DataFrame:
        """Requests each client made in spike seconds: ``by..., ip, spike_hits``."""
        return (self.spike_cells(profile).groupBy(*self.by, "ip")
                .agg(F.sum("hits").cast("bigint").alias("spike_hits")))

    def profiles(self) -> DataFrame:
        """Every client that any profile lists, and which ones do: ``by..., ip, hits`` and a flag for each profile.

        Each second and each client is marked once with all three rules, so the
        compact table meets the spike seconds a single time.
        """
        names = [p.value for p in Profile]
        n, mean, sd = F.col("hits"), F.col("s_mean"), F.col("s_sd")
        spikes = self._seconds_with_stats(need_ip_mean=True).select(
            *self.by, "ts", (n > mean).alias("service"), (n - mean > 2 * sd).alias("two_sigma"),
            (n - F.col("i_mean") > 2 * sd).alias("notebook")).where("service or two_sigma or notebook")
        seen = (self.cells.select(*self.by, "ts", "ip").join(spikes, [*self.by, "ts"]).groupBy(*self.by, "ip")
                .agg(*[F.bool_or(p).alias(f"in_{p}") for p in names]))
        additive = n > F.col("i_mean") + F.col("i_sd")
        heavy = {"service": additive, "two_sigma": additive, "notebook": n > F.col("i_mean") * F.col("i_sd")}
        clients = attach(self.per_ip, self.ip_stats, self.by, "i_").select(
            *self.by, "ip", "hits", *[heavy[p].alias(f"heavy_{p}") for p in names])
        return (clients.where(" or ".join(f"heavy_{p}" for p in names)).join(seen, [*self.by, "ip"])
                .select(*self.by, "ip", "hits", *[(F.col(f"heavy_{p}") & F.col(f"in_{p}")).alias(p) for p in names])
                .where(" or ".join(names)))
