"""Structured Streaming jobs.

* :mod:`spikewatch.streaming.service` - the blocklist services: each
  micro-batch of a topic or of a log folder is analysed alone, with its own
  statistics, and its listed clients are written to a blocklist sink.
* :mod:`spikewatch.streaming.event_time` - event-time counts with a watermark
  and running per-client totals kept in the state store.
"""
