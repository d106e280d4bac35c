"""Climate jobs over the stored readings, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import climate
from ..sources.tables import read_table
from .load import HOURLY_HISTORY_SQL, hourly_rollup


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of readings per compass sector and speed, for every station and trailing range."""
    return climate.wind_rose(read_table(spark, tables_dir, "readings"))


WIND_ROSE_SQL = """
WITH r(range_name, days) AS (VALUES ('day', 1), ('week', 7), ('month', 30), ('year', 365)),
a AS (SELECT max(dt) AS latest FROM readings),
t AS (SELECT range_name, station, vel_avg_mph AS v, CAST(floor((((dir_avg_deg % 360) + 360) % 360 + 11.25) / 22.5) AS INTEGER) % 16 AS s
      FROM readings, r, a WHERE station IS NOT NULL AND dir_avg_deg IS NOT NULL AND vel_avg_mph BETWEEN 0 AND 60
      AND dt BETWEEN latest - to_days(days) AND latest)
SELECT range_name, station,
       (['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW'])[s + 1] AS sector,
       CAST(floor(v / 5) * 5 AS INTEGER) AS speed_from, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY range_name, station) AS share
FROM t GROUP BY range_name, station, s, speed_from
"""


def monthly_climate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily highs and lows, records and rain of every station and month."""
    return climate.monthly_climate(read_table(spark, tables_dir, "readings"))


MONTHLY_CLIMATE_SQL = """
WITH t AS (SELECT station, CAST(dt AS DATE) AS day, CASE WHEN temps_avg_f BETWEEN -40 AND 140 THEN temps_avg_f END AS f,
                  CASE WHEN rain_inc_in BETWEEN 0 AND 3 THEN rain_inc_in END AS rain
           FROM readings WHERE station IS NOT NULL AND dt IS NOT NULL),
d AS (SELECT station, day, max(f) AS high, min(f) AS low, sum(rain) AS rain FROM t GROUP BY ALL),
m AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM d),
x AS (SELECT *, max(high) OVER w AS top, min(low) OVER w AS bottom FROM m WINDOW w AS (PARTITION BY station, month))
SELECT station, month, count(high) AS temp_days, avg(high) AS mean_high_f, avg(low) AS mean_low_f,
       max(high) AS record_high_f, min(day) FILTER (high = top) AS record_high_day,
       min(low) AS record_low_f, min(day) FILTER (low = bottom) AS record_low_day,
       sum(rain) AS rain_in, count(*) FILTER (rain > 0) AS rain_days
FROM x GROUP BY station, month
"""


def peak_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heaviest rain of every station in 15 minutes, an hour, six hours and a day."""
    return climate.peak_rainfall(read_table(spark, tables_dir, "readings"))


# Without window_end: several stretches can have the same total.
PEAK_RAIN_TOTALS_SQL = """
WITH t AS (SELECT station, dt, max(rain_inc_in) AS rain FROM readings
           WHERE station IS NOT NULL AND dt IS NOT NULL AND rain_inc_in BETWEEN 0 AND 3 GROUP BY station, dt),
m(duration_min) AS (VALUES (15), (60), (360), (1440)),
s AS (SELECT b.station, b.dt, duration_min, sum(a.rain) AS total FROM m, t b JOIN t a
      ON a.station = b.station AND a.dt <= b.dt AND a.rain > 0 AND b.rain > 0
      WHERE a.dt > b.dt - to_minutes(duration_min) GROUP BY ALL)
SELECT station, duration_min, coalesce(max(total), 0) AS rain_in
FROM (SELECT DISTINCT station, duration_min FROM t, m) LEFT JOIN s USING (station, duration_min) GROUP BY ALL
"""


def sensor_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in which the light sensor or the board's sensors of a station reported nothing."""
    return climate.sensor_dropouts(read_table(spark, tables_dir, "readings")).select("station", "sensor_group", "span_start", "span_end", "readings")


SENSOR_DROPOUTS_SQL = """
WITH t AS (SELECT station, dt, count(lux_avg_lx) + count(lux_min_lx) + count(lux_max_lx) AS lux,
                  count(hum_avg_pct) + count(hum_min_pct) + count(hum_max_pct) + count(pres_avg_pa) + count(pres_min_pa)
                  + count(pres_max_pa) + count(tempb_avg_f) + count(tempb_min_f) + count(tempb_max_f) AS board
           FROM readings WHERE station IS NOT NULL AND dt IS NOT NULL GROUP BY station, dt),
g AS (SELECT station, dt, 'lux' AS sensor_group, lux AS n FROM t UNION ALL SELECT station, dt, 'board', board FROM t),
f AS (SELECT *, count(*) FILTER (n > 0) OVER (PARTITION BY station, sensor_group ORDER BY dt ROWS UNBOUNDED PRECEDING) AS before FROM g)
SELECT station, sensor_group, min(dt) AS span_start, max(dt) AS span_end, count(*) AS readings
FROM f WHERE n = 0 GROUP BY station, sensor_group, before
"""


def gap_filled_history(spark: SparkSession, tables_dir: str, max_gap: int = 6) -> DataFrame:
    """Regular hourly history of every station, with gaps of up to ``max_gap`` hours filled."""
    return climate.fill_gaps(hourly_rollup(read_table(spark, tables_dir, "readings")), max_gap)


GAP_FILLED_HISTORY_SQL = f"""
WITH h AS (SELECT timestamp, station, CASE WHEN temperature BETWEEN -40 AND 140 THEN temperature END AS temperature,
                  CASE WHEN wind_speed <= 60 THEN wind_speed END AS wind_speed, wind_direction,
                  CASE WHEN lux <= 3000 THEN lux END AS lux, CASE WHEN rain_inches <= 3 THEN rain_inches END AS rain_inches, readings
           FROM ({HOURLY_HISTORY_SQL}) WHERE station IS NOT NULL),
n AS (SELECT station, timestamp, lead(timestamp) OVER (PARTITION BY station ORDER BY timestamp) AS next FROM h),
k AS (SELECT station, timestamp FROM n UNION ALL
      SELECT station, unnest(generate_series(timestamp + INTERVAL 1 HOUR, next - INTERVAL 1 HOUR, INTERVAL 1 HOUR))
      FROM n WHERE next - timestamp <= INTERVAL 6 HOUR),
v AS (SELECT k.timestamp, k.station, h.* EXCLUDE (timestamp, station) FROM k LEFT JOIN h ON h.station = k.station AND h.timestamp = k.timestamp),
c AS (SELECT *, {", ".join(
    f"last_value(CASE WHEN {m} IS NOT NULL THEN timestamp END IGNORE NULLS) OVER p AS {m}_t0, last_value({m} IGNORE NULLS) OVER p AS {m}_v0, "
    f"first_value(CASE WHEN {m} IS NOT NULL THEN timestamp END IGNORE NULLS) OVER q AS {m}_t1, first_value({m} IGNORE NULLS) OVER q AS {m}_v1"
    for m in climate.FILLED_METRICS)}
      FROM v WINDOW p AS (PARTITION BY station ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    q AS (PARTITION BY station ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
d AS (SELECT *, {", ".join(
    f"CASE WHEN {m} IS NOT NULL THEN {m} WHEN {m}_t1 - {m}_t0 <= INTERVAL 6 HOUR THEN {m}_v0 + ({m}_v1 - {m}_v0) "
    f"* (epoch(timestamp) - epoch({m}_t0)) / (epoch({m}_t1) - epoch({m}_t0)) END AS {m}_f" for m in climate.FILLED_METRICS)} FROM c)
SELECT timestamp, station, temperature_f AS temperature, wind_speed_f AS wind_speed, wind_direction, lux_f AS lux, rain_inches,
       coalesce(readings, 0) AS readings,
       CAST({" + ".join(f"({m} IS NULL AND {m}_f IS NOT NULL)::INT" for m in climate.FILLED_METRICS)} AS INTEGER) AS filled
FROM d
"""
