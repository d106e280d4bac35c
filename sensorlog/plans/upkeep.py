"""Upkeep jobs: station health, lost readings, and repair of the stored table's key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parse, sync, upkeep
from ..schema import TABLE_COLUMNS, VALUE_COLUMNS
from ..session import scratch_path
from ..sources import store
from ..sources.tables import read_table
from .climate import SENSOR_DROPOUTS_SQL
from .collect import SPLIT_LOG_LINES_SQL
from .ingest import PARSE_READINGS_SQL
from .load import based_on_readings
from .reports import DEVICE_REBOOTS_SQL, REPORTING_GAPS_SQL, STUCK_SENSOR_RUNS_SQL

RANKED_COLUMNS = ["millis", "server_svr_dt", *[c for c in VALUE_COLUMNS if c not in ("millis", "server_svr_dt")]]


def station_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily time offline, restarts and sensor faults of every station."""
    return upkeep.station_health(read_table(spark, tables_dir, "readings"))


STATION_HEALTH_SQL = f"""
WITH r AS (SELECT station, dt, CAST(dt AS DATE) AS day,
                  coalesce(bool_or(temps_avg_f < -40 OR temps_avg_f > 140 OR vel_avg_mph > 60 OR lux_avg_lx > 3000 OR rain_inc_in > 3), false) AS bad
           FROM readings WHERE station IS NOT NULL AND dt IS NOT NULL GROUP BY station, dt),
c AS (SELECT station, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY station),
g AS ({REPORTING_GAPS_SQL}), b AS ({DEVICE_REBOOTS_SQL}), s AS ({STUCK_SENSOR_RUNS_SQL}), d AS ({SENSOR_DROPOUTS_SQL}),
n AS (SELECT r.station, r.day, count(*) AS readings, count(*) FILTER (bad) AS faulty,
             count(*) FILTER (EXISTS (SELECT 1 FROM s WHERE s.station = r.station AND r.dt BETWEEN run_start AND run_end)) AS stuck,
             count(*) FILTER (EXISTS (SELECT 1 FROM d WHERE d.station = r.station AND sensor_group = 'lux' AND r.dt BETWEEN span_start AND span_end)) AS no_lux,
             count(*) FILTER (EXISTS (SELECT 1 FROM d WHERE d.station = r.station AND sensor_group = 'board' AND r.dt BETWEEN span_start AND span_end)) AS no_board
      FROM r GROUP BY r.station, r.day),
o AS (SELECT c.station, c.day, sum(epoch(least(gap_end, c.day + INTERVAL 1 DAY)) - epoch(greatest(gap_start, CAST(c.day AS TIMESTAMP)))) AS offline_s
      FROM c JOIN g ON g.station = c.station AND gap_start < c.day + INTERVAL 1 DAY AND gap_end > c.day GROUP BY ALL),
t AS (SELECT station, CAST(dt AS DATE) AS day, count(*) AS reboots FROM b GROUP BY ALL)
SELECT station, day, coalesce(readings, 0) AS readings, coalesce(offline_s, 0) AS offline_s, coalesce(reboots, 0) AS reboots,
       coalesce(stuck, 0) AS stuck, coalesce(faulty, 0) AS faulty, coalesce(no_lux, 0) AS no_lux, coalesce(no_board, 0) AS no_board
FROM c LEFT JOIN n USING (station, day) LEFT JOIN o USING (station, day) LEFT JOIN t USING (station, day)
"""


def reconcile_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, what the feeds served, what landed and what is stored."""
    served = sync.split_log_lines(read_table(spark, tables_dir, "fetches")).select(F.col("file_url").alias("path"), "line_no", "line")
    landed = parse.scan_ndjson(read_table(spark, tables_dir, "landed_lines"))
    return upkeep.reconcile(parse.loadable_readings(served), parse.loadable_readings(landed), read_table(spark, tables_dir, "readings"))


_SERVED_SQL = PARSE_READINGS_SQL.replace(
    "FROM landed_lines", f"FROM (SELECT '/landing/wx_feed/' || row_number() OVER () || '.txt' AS path, line_no, line FROM ({SPLIT_LOG_LINES_SQL}))"
)
RECONCILE_SQL = f"""
WITH a AS (SELECT 'served' AS kind, station, dt, millis FROM ({_SERVED_SQL}) UNION ALL
           SELECT 'landed', station, dt, millis FROM ({PARSE_READINGS_SQL}) UNION ALL SELECT 'stored', station, dt, millis FROM readings),
k AS (SELECT station, dt, bool_or(kind = 'served') AS served, bool_or(kind = 'landed') AS landed, bool_or(kind = 'stored') AS stored,
             coalesce(max(millis) FILTER (kind <> 'stored'), -9e18) > coalesce(max(millis) FILTER (kind = 'stored'), -9e18) AS newer
      FROM a WHERE station IS NOT NULL AND dt IS NOT NULL GROUP BY station, dt)
SELECT station, CAST(dt AS DATE) AS day, count(*) FILTER (served) AS served, count(*) FILTER (landed) AS landed,
       count(*) FILTER (stored) AS stored, count(*) FILTER (served AND NOT landed) AS not_landed,
       count(*) FILTER (NOT stored) AS not_stored, count(*) FILTER (stored AND newer) AS outdated
FROM k GROUP BY ALL
"""


def repair_store(spark: SparkSession, path: str, quarantine: str) -> list:
    """Make (``station``, ``dt``) a key of the table at ``path`` again; returns the days rewritten.

    Of the rows that share a key the one with the greatest ``millis`` stays, then the latest
    ``server_svr_dt``, then the greatest values of the other columns in order; NULL ranks lowest.
    Rows without a key are first written to ``quarantine``, a new folder, with their ``reason``.
    Only days with something to repair are rewritten, in one commit: an interrupted repair
    leaves the table as it was, and is repeated with another folder.
    """
    table = store.DayTable(spark, path)
    keyed = F.col("station").isNotNull() & F.col("dt").isNotNull()
    own_day = F.struct(F.to_date("dt").alias("day"))
    keys = table.read().groupBy("station", "dt").agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.struct("day")).alias("days"))
    misfiled = F.exists("days", lambda d: ~d["day"].eqNullSafe(F.to_date("dt")))
    wrong = keys.where(~keyed | (F.col("n") > 1) | misfiled).select(F.explode(F.array_union("days", F.array(own_day))).alias("d"))
    days = [r["day"] for r in wrong.select("d.day").distinct().collect()]
    rows = table.read([p for p in table.index() if p["day"] in days])
    reason = F.when(F.col("station").isNull(), "null_station").otherwise("null_dt")
    rows.where(~keyed).withColumn("reason", reason).write.parquet(quarantine)
    if days:
        best = rows.where(keyed).groupBy("station", "dt").agg(F.max(F.struct(*RANKED_COLUMNS)).alias("row"))
        table.commit(best.select("station", "dt", "row.*", F.to_date("dt").alias("day")), days)
    return days


def repair_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored readings after a repair of their key."""
    path = based_on_readings(spark, tables_dir)
    repair_store(spark, path, scratch_path(spark, "rows-without-key"))
    return store.read_store(spark, path)


REPAIRED_READINGS_SQL = f"""
SELECT {", ".join(c for c in TABLE_COLUMNS if c != "day")}, CAST(dt AS DATE) AS day FROM readings WHERE station IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, dt ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in RANKED_COLUMNS)}) = 1
"""
