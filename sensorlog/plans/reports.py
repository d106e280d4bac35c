"""Report jobs: outages, reboots, clock skew, stuck sensors, rain, daily summaries,
fleet activity, version conflicts, hostname audit, statistics and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import models, parse, quality, stats
from ..sources.tables import read_table


def _r(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches over 15 minutes in which a station stored no reading."""
    return quality.reporting_gaps(_r(spark, tables_dir))


REPORTING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT station, dt FROM readings WHERE station IS NOT NULL AND dt IS NOT NULL),
l AS (SELECT station, lag(dt) OVER (PARTITION BY station ORDER BY dt) AS gap_start, dt AS gap_end FROM t)
SELECT station, gap_start, gap_end, CAST(floor(epoch(gap_end) - epoch(gap_start)) AS BIGINT) AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 15 MINUTE
"""


def device_reboots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restarts seen as uptime counters going backwards."""
    return quality.device_reboots(_r(spark, tables_dir))


DEVICE_REBOOTS_SQL = """
WITH t AS (SELECT station, dt, max(uptime_seconds) AS uptime_seconds FROM readings
           WHERE station IS NOT NULL AND dt IS NOT NULL AND uptime_seconds IS NOT NULL GROUP BY station, dt),
l AS (SELECT *, lag(dt) OVER w AS prev_dt, lag(uptime_seconds) OVER w AS prev_uptime_seconds
      FROM t WINDOW w AS (PARTITION BY station ORDER BY dt))
SELECT station, dt, uptime_seconds, prev_dt, prev_uptime_seconds, dt - to_seconds(uptime_seconds) AS boot_time
FROM l WHERE uptime_seconds < prev_uptime_seconds
"""


def clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the server-minus-station clock difference in seconds."""
    return quality.clock_skew(_r(spark, tables_dir))


CLOCK_SKEW_SQL = """
WITH t AS (SELECT station, epoch(server_svr_dt) - epoch(dt) AS s FROM readings
           WHERE station IS NOT NULL AND dt IS NOT NULL AND server_svr_dt IS NOT NULL)
SELECT station, count(*) AS readings, CAST(min(s) AS DOUBLE) AS min_skew_s, CAST(max(s) AS DOUBLE) AS max_skew_s,
       CAST(avg(s) AS DOUBLE) AS avg_skew_s FROM t GROUP BY station
"""


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least 30 readings with exactly the same temperature."""
    return quality.stuck_sensor_runs(_r(spark, tables_dir))


STUCK_SENSOR_RUNS_SQL = """
WITH t AS (SELECT station, dt, max(temps_avg_f) AS v FROM readings
           WHERE station IS NOT NULL AND dt IS NOT NULL GROUP BY station, dt),
f AS (SELECT *, CASE WHEN v IS NOT NULL AND (lag(v) OVER w IS NULL OR v <> lag(v) OVER w) THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY station ORDER BY dt)),
g AS (SELECT *, sum(s) OVER (PARTITION BY station ORDER BY dt ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT station, min(dt) AS run_start, max(dt) AS run_end, count(*) AS readings, any_value(v) AS value
FROM g WHERE v IS NOT NULL GROUP BY station, run HAVING count(*) >= 30
"""


def rain_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain episodes separated by dry spells of at least an hour."""
    return quality.rain_episodes(_r(spark, tables_dir))


RAIN_EPISODES_SQL = """
WITH t AS (SELECT station, dt, max(rain_inc_in) AS r FROM readings
           WHERE station IS NOT NULL AND dt IS NOT NULL AND rain_inc_in > 0 GROUP BY station, dt),
f AS (SELECT *, CASE WHEN lag(dt) OVER w IS NULL OR dt - lag(dt) OVER w >= INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY station ORDER BY dt)),
g AS (SELECT *, sum(s) OVER (PARTITION BY station ORDER BY dt ROWS UNBOUNDED PRECEDING) AS e FROM f)
SELECT station, min(dt) AS episode_start, max(dt) AS episode_end, count(*) AS readings, sum(r) AS rain_in
FROM g GROUP BY station, e
"""


def daily_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: count, temperature range and mean, rain and peak gust."""
    return quality.daily_station_summary(_r(spark, tables_dir))


DAILY_STATION_SUMMARY_SQL = """
SELECT station, CAST(dt AS DATE) AS day, count(*) AS readings, min(temps_avg_f) AS min_temp_f,
       max(temps_avg_f) AS max_temp_f, avg(temps_avg_f) AS avg_temp_f, sum(rain_inc_in) AS rain_in,
       max(vel_max_mph) AS max_gust_mph
FROM readings WHERE station IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
"""


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: first and last reading, counts, reporting days, registration."""
    return quality.station_activity(_r(spark, tables_dir), read_table(spark, tables_dir, "stations"))


STATION_ACTIVITY_SQL = """
SELECT r.station, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS readings,
       count(DISTINCT CAST(dt AS DATE)) AS days,
       r.station IN (SELECT station FROM stations) AS registered
FROM readings r WHERE r.station IS NOT NULL GROUP BY r.station
"""


def _loadable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.loadable_readings(parse.scan_ndjson(read_table(spark, tables_dir, "landed_lines")))


def conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once in the landing zone, and whether copies differ."""
    return quality.conflicting_versions(_loadable(spark, tables_dir))


def feed_hostname_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the hostnames its landed lines carry and whether they match its name."""
    parsed = parse.parse_readings(parse.scan_ndjson(read_table(spark, tables_dir, "landed_lines")))
    return quality.feed_hostname_audit(parsed, read_table(spark, tables_dir, "stations"))


def sigma_clip_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A robust per-station temperature baseline by iterated three-sigma clipping."""
    return stats.sigma_clip(_r(spark, tables_dir))


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per station."""
    return stats.approx_quantiles(_r(spark, tables_dir))


def approx_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct device addresses per station."""
    return stats.approx_distinct_ips(_r(spark, tables_dir))


def sensor_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line from the main to the board temperature sensor per station."""
    return stats.sensor_calibration(_r(spark, tables_dir))


SENSOR_CALIBRATION_SQL = """
WITH t AS (SELECT * FROM readings WHERE station IS NOT NULL AND temps_avg_f IS NOT NULL
           AND tempb_avg_f IS NOT NULL AND temps_avg_f BETWEEN -40 AND 140)
SELECT station, count(*) AS n,
       CASE WHEN var_pop(temps_avg_f) > 0 THEN regr_slope(tempb_avg_f, temps_avg_f) END AS slope,
       CASE WHEN var_pop(temps_avg_f) > 0 THEN regr_intercept(tempb_avg_f, temps_avg_f) END AS intercept,
       CASE WHEN var_pop(temps_avg_f) > 0 AND var_pop(tempb_avg_f) > 0 THEN regr_r2(tempb_avg_f, temps_avg_f) END AS r2
FROM t GROUP BY station
"""


def forecast_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day hourly temperature forecast per station from its diurnal profile."""
    return models.forecast_temperature(_r(spark, tables_dir))


def anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust per-station, per-hour anomaly score of every stored temperature."""
    return models.anomaly_scores(_r(spark, tables_dir))


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the delay from a reading's own time to its landing, and late lines."""
    lines = read_table(spark, tables_dir, "landed_lines")
    rows = parse.loadable_readings(parse.scan_ndjson(lines, keep=["landed_at"]))
    return quality.ingest_lag(rows)
