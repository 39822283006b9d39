"""Spark-native analytics for vehicle telemetry, feature stores and host monitoring.

The package is organised by role:

* ``functions``  - ``Column`` builders (time parsing, JSON helpers, risk rules, labels, words).
* ``sources``    - readers and writers: raw tables, event decoding, media documents,
  archives and versioned stores.
* ``operators``  - ``DataFrame -> DataFrame`` operators (features, as-of join, spines,
  time series, metrics, alerts, relational nesting, text).
* ``streaming``  - Structured Streaming forms of the ingest, routing and alert jobs.
* ``plans``      - end-to-end jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
