"""logsift: HTTP access-log analytics as composable Spark DataFrame jobs.

The package turns raw access-log lines into a typed request table, summarises
traffic, flags suspicious client addresses, tracks traffic over time, joins
analyst labels, and generates repeatable synthetic traffic -- all as lazy
DataFrame transformations built from Spark SQL built-ins.

Layout:

* ``sources``   -- readers for the raw tables and text logs, text sinks.
* ``functions`` -- column expressions: the line grammar, time helpers, cleaners.
* ``operators`` -- DataFrame -> DataFrame building blocks (ingest, summaries,
  detectors, time series, sessions, labels, sketches, synthetic traffic).
* ``plans``     -- jobs that read tables, write results and keep state between
  runs (incremental ingest, merges, registries).
* ``streaming`` -- Structured Streaming versions of ingest and detection.
"""

__version__ = "0.1.0"
