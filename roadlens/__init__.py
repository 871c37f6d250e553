"""roadlens: road-traffic analytics on Spark.

Turns raw road-traffic exports (accident exports, speed-limit registers, per-lane
hourly workbook rows, nested hourly-volume API responses and typed-JSON seed
documents) into typed tables, and answers questions about how speed, volume,
weather and accidents relate, with DataFrame plans that run for all stations at
once.

Layout:
  functions/  Column -> Column helpers (text parsing, time zones, projection, JSON)
  operators/  reusable DataFrame -> DataFrame building blocks (interval lookup,
              nearest site on a line, latest-per-key, runs, quantiles)
  sources/    declared-schema readers, workbook and JSON-file readers, sinks
  plans/      the pipelines and analytic queries
  streaming/  incremental and Structured Streaming versions of the loads
  jobs.py     one function per named job, taking (spark, inputs_dir)
"""

__version__ = "0.1.0"
