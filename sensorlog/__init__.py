"""sensorlog: ingest and analyse weather-station telemetry with PySpark.

Stations write one JSON object per reading into dated NDJSON log files. This
package turns directory listings and downloaded files into a landing zone of
raw lines, parses and validates those lines into a typed ``readings`` table,
merges them idempotently by ``(station, dt)`` and serves trailing-window
roll-ups, extremes and data-quality reports over that table.

Layout:

* ``sensorlog.functions`` - column expressions (strict JSON, wall-clock
  timestamps, lenient numeric casts, white-space handling).
* ``sensorlog.sources`` - table readers, listing/manifest extraction, HTTP
  fetching, the landing zone and file sinks.
* ``sensorlog.operators`` - DataFrame-to-DataFrame operators.
* ``sensorlog.plans`` - end-to-end jobs that read the stored tables from a
  folder and return a DataFrame; each job is one registered query.
* ``sensorlog.streaming`` - Structured Streaming forms of ingest and gating.
"""

__version__ = "0.1.0"
