"""Ready-made jobs over a folder of tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` (``<folder>/<table>.parquet``) and returns its result
lazily.  Modules:

* :mod:`spikewatch.plans.logs` - parsing, traffic counts, statistics, detection over the stored log lines
* :mod:`spikewatch.plans.topic` - the topic service: per-poll detection, delivery checks, event-time counts
* :mod:`spikewatch.plans.blocklists` - keyed and text blocklists: upserts, appends, merges, reconciliation
* :mod:`spikewatch.plans.quality` - validation reports and quarantines

Most jobs also carry a DuckDB statement (a ``*_SQL`` constant next to the job)
that states the same result over the same tables; the tests compare the two.
"""
