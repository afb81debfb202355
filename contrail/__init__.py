"""contrail: flight-tracking analytics as composable Spark DataFrame jobs.

The package keeps a store of routes, flight legs and aircraft positions up to
date from polls of a position feed, weather lookups and schedule pages; rebuilds
flight timestamps across midnight to compute delays; answers queries on current
and past flights; trains, promotes and applies an arrival-delay model with MLlib;
and computes time-series metrics and alert states for the pipeline.

Layout:
  sources/    typed scans of stored tables and parsers of landed raw payloads
  functions/  column expressions (clock parsing, text cleaning, status mapping)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs over a folder of tables, one per published query
  streaming/  Structured Streaming versions of the recurring jobs
"""

__version__ = "0.1.0"
