"""Streaming jobs over a tables folder: its recorded landing zone is laid out as landing
chunks by day under the session's shared folder and streamed through
the jobs with an ``availableNow`` trigger; each job returns its final result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources import landing, store
from ..sources.tables import read_table
from ..streaming import gate, ingest
from . import load as load_plans

def _landing(spark: SparkSession, tables_dir: str) -> str:
    landing_dir = scratch_path(spark, "landing-stream")
    ingest.stage_recorded_landing(landing.seed_landing(spark, tables_dir), landing_dir)
    return landing_dir


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing zone into (a copy of) the stored table; the final table."""
    landing_dir = _landing(spark, tables_dir)
    table = load_plans.based_on_readings(spark, tables_dir)
    ingest.ingest_stream(
        spark, landing_dir, table, scratch_path(spark, "quarantine"), scratch_path(spark, "ckpt")
    )
    return store.read_store(spark, table)


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine bad lines continuously; the quarantine table at the end."""
    landing_dir = _landing(spark, tables_dir)
    out = scratch_path(spark, "quarantine")
    ingest.stream_rejects(spark, landing_dir, out, scratch_path(spark, "ckpt"))
    return spark.read.schema("path string, line_no int, line string, reason string").parquet(out)


def stream_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running newest reading time per station over the landing stream."""
    landing_dir = _landing(spark, tables_dir)
    out = scratch_path(spark, "stream-watermarks")
    ingest.stream_watermarks(spark, landing_dir, out, scratch_path(spark, "ckpt"))
    return spark.read.parquet(out).select("station", "last_ts")


def stream_rollup_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute roll-ups over all time, maintained from the landing stream."""
    landing_dir = _landing(spark, tables_dir)
    rollup = scratch_path(spark, "minute-rollup")
    ingest.stream_rollup_minute(
        spark, landing_dir, scratch_path(spark, "versions"), rollup, scratch_path(spark, "ckpt")
    )
    return store.DayTable(spark, rollup, ingest.MINUTE_SCHEMA, "timestamp").read().select(*ingest.ROLLUP_COLUMNS)


def late_gate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming landing gate; the rows it passed."""
    landing_dir = _landing(spark, tables_dir)
    out = scratch_path(spark, "gate")
    gate.late_gate_stream(spark, landing_dir, read_table(spark, tables_dir, "readings"), out, scratch_path(spark, "ckpt"))
    return spark.read.schema(gate.PASSED_SCHEMA).parquet(out).select(*gate.GATE_COLUMNS)


def _minute_rollup_sql() -> str:
    from . import ingest as ingest_plans

    return f"""
SELECT date_trunc('minute', dt) AS timestamp, station,
       avg(temps_avg_f) AS temperature, avg(vel_avg_mph) AS wind_speed,
       avg(dir_avg_deg) AS wind_direction, avg(lux_avg_lx) AS lux, sum(rain_inc_in) AS rain_inches
FROM ({ingest_plans.DEDUP_LATEST_SQL}) WHERE station IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
"""


def _stream_watermarks_sql() -> str:
    from . import ingest as ingest_plans

    return f"""
SELECT station, max(dt) AS last_ts FROM ({ingest_plans.PARSE_READINGS_SQL})
WHERE station IS NOT NULL AND dt IS NOT NULL GROUP BY station
"""


MINUTE_ROLLUP_SQL = _minute_rollup_sql()
STREAM_WATERMARKS_SQL = _stream_watermarks_sql()
