"""spikewatch: request-flood detection for web access logs on Apache Spark.

The package turns raw access-log lines (from files or a message topic) into
per-second and per-client traffic counts, finds spike seconds with
statistical thresholds, and lists the heavy clients seen in those spikes in a
blocklist.  Every step is a lazy ``DataFrame -> DataFrame`` function, so batch
jobs and Structured Streaming micro-batches share one implementation.

Subpackages:

* :mod:`spikewatch.functions` - column expressions (line parser, payload decoding, histograms)
* :mod:`spikewatch.sources` - readers for log tables, text logs and topic messages
* :mod:`spikewatch.operators` - traffic counts, statistics, detection rules, sinks, reports
* :mod:`spikewatch.streaming` - micro-batch services and event-time jobs
* :mod:`spikewatch.plans` - ready-made jobs over a folder of tables
"""

from spikewatch.operators.detect import Profile

__all__ = ["Profile"]
