"""Dashboard jobs: trailing windows, bucket roll-ups, masked charts, gauges and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import floor_minutes, wall_clock_literal
from ..operators import reshape, timeseries
from ..schema import METRIC_NAMES, METRICS, RANGES, metric, time_range
from ..session import configure, scratch_path
from ..sources.tables import read_table

DEFAULT_METRIC = "temperature"
DEFAULT_RANGE = "week"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


# ---------------------------------------------------------------- anchors and windows


def station_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored reading time per station value, NULL station included."""
    return timeseries.station_watermarks(_readings(spark, tables_dir))


STATION_WATERMARKS_SQL = "SELECT station, max(dt) AS last_ts FROM readings GROUP BY station"


def latest_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest reading time over all stations: the anchor of every range."""
    return timeseries.latest_timestamp(_readings(spark, tables_dir))


LATEST_TIMESTAMP_SQL = "SELECT max(dt) AS latest FROM readings"


def window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of the four trailing ranges, anchored on the newest reading."""
    return timeseries.window_bounds(_readings(spark, tables_dir))


WINDOW_BOUNDS_SQL = """
WITH a AS (SELECT max(dt) AS latest FROM readings),
r(range_name, lookback_days) AS (VALUES ('day', 1), ('week', 7), ('month', 30), ('year', 365))
SELECT range_name, CAST(lookback_days AS INTEGER) AS lookback_days,
       latest - to_days(lookback_days) AS window_start, latest AS window_end
FROM r, a WHERE latest IS NOT NULL
"""


def trailing_window(spark: SparkSession, tables_dir: str, range_name: str = DEFAULT_RANGE) -> DataFrame:
    """Stored readings inside one trailing range, both ends inclusive."""
    return timeseries.trailing_window(_readings(spark, tables_dir), range_name)


def _window_sql(days: int) -> str:
    return f"""
SELECT r.* FROM readings r, (SELECT max(dt) AS latest FROM readings) a
WHERE r.dt BETWEEN a.latest - INTERVAL {days} DAY AND a.latest
"""


WEEK_WINDOW_SQL = _window_sql(7)


# ---------------------------------------------------------------- roll-ups


def _bucket_sql(minutes: int) -> str:
    if minutes == 60:
        return "date_trunc('hour', dt)"
    if minutes == 1:
        return "date_trunc('minute', dt)"
    return f"date_trunc('minute', dt) - to_minutes(CAST(minute(dt) % {minutes} AS BIGINT))"


def _rollup_sql(days: int, minutes: int) -> str:
    return f"""
SELECT {_bucket_sql(minutes)} AS timestamp, station,
       avg(temps_avg_f) AS temperature, avg(vel_avg_mph) AS wind_speed,
       avg(dir_avg_deg) AS wind_direction, avg(lux_avg_lx) AS lux,
       sum(rain_inc_in) AS rain_inches
FROM readings, (SELECT max(dt) AS latest FROM readings) a
WHERE dt BETWEEN a.latest - INTERVAL {days} DAY AND a.latest
GROUP BY ALL
ORDER BY timestamp, station NULLS LAST
"""


DAY_ROLLUP_SQL = _rollup_sql(1, 1)
WEEK_ROLLUP_SQL = _rollup_sql(7, 5)
MONTH_ROLLUP_SQL = _rollup_sql(30, 15)
YEAR_ROLLUP_SQL = _rollup_sql(365, 60)


def rollup_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and minute over the last day: four means and the rain sum."""
    return timeseries.range_rollup(_readings(spark, tables_dir), "day")


def rollup_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and 5-minute bucket over the last 7 days."""
    return timeseries.range_rollup(_readings(spark, tables_dir), "week")


def rollup_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and 15-minute bucket over the last 30 days."""
    return timeseries.range_rollup(_readings(spark, tables_dir), "month")


def rollup_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hour over the last 365 days."""
    return timeseries.range_rollup(_readings(spark, tables_dir), "year")


def mask_outliers(spark: SparkSession, tables_dir: str, range_name: str = DEFAULT_RANGE) -> DataFrame:
    """The roll-up of one range with implausible values blanked; rows kept."""
    return timeseries.mask_outliers(timeseries.range_rollup(_readings(spark, tables_dir), range_name))


def _mask_sql(name: str, expr: str) -> str:
    m = METRICS[name]
    conds = []
    if m.low is not None:
        conds.append(f"{expr} < {m.low}")
    if m.high is not None:
        conds.append(f"{expr} > {m.high}")
    if not conds:
        return expr
    return f"CASE WHEN {' OR '.join(conds)} THEN NULL ELSE {expr} END"


WEEK_MASKED_ROLLUP_SQL = f"""
SELECT timestamp, station, {', '.join(f'{_mask_sql(m, m)} AS {m}' for m in METRIC_NAMES)}
FROM ({WEEK_ROLLUP_SQL})
"""


def station_extremes(spark: SparkSession, tables_dir: str, metric_name: str = DEFAULT_METRIC) -> DataFrame:
    """All-time min and max of one dashboard metric per station, unmasked."""
    return timeseries.station_extremes(_readings(spark, tables_dir), metric_name)


TEMPERATURE_EXTREMES_SQL = """
SELECT station, CAST(min(temps_avg_f) AS DOUBLE) AS min_val, CAST(max(temps_avg_f) AS DOUBLE) AS max_val
FROM readings WHERE temps_avg_f IS NOT NULL GROUP BY station
"""


# ---------------------------------------------------------------- charts


def dashboard_series(
    spark: SparkSession, tables_dir: str, metric_name: str = DEFAULT_METRIC, range_name: str = DEFAULT_RANGE
) -> DataFrame:
    """The chart of one metric and range as long rows ``(timestamp, station, value)``.

    The anchor is collected first, so both window bounds reach the scan as literals.
    Buckets with no value in any metric are dropped; values are masked.
    """
    metric(metric_name)
    time_range(range_name)
    readings = _readings(spark, tables_dir)
    rolled = timeseries.range_rollup(readings, range_name)
    return reshape.metric_series(rolled, metric_name).orderBy("timestamp", "station")


def _series_sql(rollup_sql: str, metric_name: str) -> str:
    present = " OR ".join(f"{m} IS NOT NULL" for m in METRIC_NAMES)
    return f"""
WITH r AS (SELECT * FROM ({rollup_sql}) WHERE station IS NOT NULL),
t AS (SELECT timestamp FROM r GROUP BY timestamp HAVING bool_or({present}))
SELECT r.timestamp, r.station, CAST({_mask_sql(metric_name, 'r.' + metric_name)} AS DOUBLE) AS value
FROM r JOIN t USING (timestamp)
ORDER BY r.timestamp, r.station
"""


WEEK_TEMPERATURE_SERIES_SQL = _series_sql(WEEK_ROLLUP_SQL, "temperature")


def dashboard_wide(
    spark: SparkSession, tables_dir: str, metric_name: str = DEFAULT_METRIC, range_name: str = DEFAULT_RANGE
) -> DataFrame:
    """The chart as served: one row per kept bucket, one masked column per station."""
    series = dashboard_series(spark, tables_dir, metric_name, range_name)
    configure(spark)
    return reshape.wide_series(series, metric_name)


def pivot_stations(spark: SparkSession, tables_dir: str, range_name: str = DEFAULT_RANGE) -> DataFrame:
    """A range's roll-up pivoted to one ``{station}_{metric}`` column per pair."""
    rolled = timeseries.range_rollup(_readings(spark, tables_dir), range_name)
    configure(spark)
    return reshape.pivot_stations(rolled)


def select_metric(
    spark: SparkSession, tables_dir: str, metric_name: str = DEFAULT_METRIC, range_name: str = DEFAULT_RANGE
) -> DataFrame:
    """From the pivoted roll-up, the timestamp and the columns of one metric."""
    return reshape.select_metric(pivot_stations(spark, tables_dir, range_name), metric_name)


def series_arrays(spark: SparkSession, tables_dir: str, range_name: str = DEFAULT_RANGE) -> DataFrame:
    """Per station and metric: the shared bucket axis ``x`` and the masked values ``y``."""
    rolled = timeseries.range_rollup(_readings(spark, tables_dir), range_name)
    return reshape.series_arrays(rolled)


def export_records(
    spark: SparkSession, tables_dir: str, range_name: str = DEFAULT_RANGE, out: str | None = None
) -> DataFrame:
    """Write a range's unmasked roll-up as JSON lines, one record per bucket and station.

    The records are written as text files under ``out`` (a new scratch folder by
    default) and the result is read back from those files.
    """
    out = out or scratch_path(spark, "export-records")
    rolled = timeseries.range_rollup(_readings(spark, tables_dir), range_name)
    records = reshape.json_records(rolled.where(F.col("station").isNotNull()))
    records.select("record").write.mode("errorifexists").text(out)
    back = spark.read.text(out).select(F.col("value").alias("record"))
    head = F.from_json("record", "timestamp string, station string")
    return back.select(
        head["timestamp"].try_cast("timestamp_ntz").alias("timestamp"),
        head["station"].alias("station"),
        "record",
    )


def label_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A display label for every non-NULL station in the stored readings."""
    seen = _readings(spark, tables_dir).where(F.col("station").isNotNull()).select("station").distinct()
    return reshape.station_labels(seen, read_table(spark, tables_dir, "stations"))


LABEL_STATIONS_SQL = """
WITH s AS (SELECT DISTINCT station FROM readings WHERE station IS NOT NULL),
f AS (SELECT station, any_value(display_name) AS display_name FROM stations
      WHERE display_name IS NOT NULL GROUP BY station)
SELECT s.station, coalesce(f.display_name, s.station) AS label
FROM s LEFT JOIN f ON s.station = f.station
"""


def station_gauges(spark: SparkSession, tables_dir: str, metric_name: str = DEFAULT_METRIC) -> DataFrame:
    """Gauge panel rows: per station its label, all-time extremes, unit label and range."""
    m = metric(metric_name)
    extremes = timeseries.station_extremes(_readings(spark, tables_dir), metric_name).where(
        F.col("station").isNotNull()
    )
    labels = reshape.station_labels(extremes.select("station"), read_table(spark, tables_dir, "stations"))
    return extremes.join(labels, "station").select(
        "station",
        "label",
        "min_val",
        "max_val",
        F.lit(m.label).alias("gauge_label"),
        F.lit(m.gauge_min).alias("gauge_min"),
        F.lit(m.gauge_max).alias("gauge_max"),
    )


TEMPERATURE_GAUGES_SQL = f"""
WITH e AS ({TEMPERATURE_EXTREMES_SQL}),
f AS (SELECT station, any_value(display_name) AS display_name FROM stations
      WHERE display_name IS NOT NULL GROUP BY station)
SELECT e.station, coalesce(f.display_name, e.station) AS label, e.min_val, e.max_val,
       'Temperature (°F)' AS gauge_label, CAST(-20 AS DOUBLE) AS gauge_min, CAST(120 AS DOUBLE) AS gauge_max
FROM e LEFT JOIN f ON e.station = f.station WHERE e.station IS NOT NULL
"""


# ---------------------------------------------------------------- all charts in one job


def all_range_series(readings: DataFrame) -> DataFrame:
    """Every chart (five metrics x four ranges) from one scan and one aggregation.

    One anchor serves all ranges. Each reading of the widest window is tagged with the
    bucket of every range whose window holds it (at most four), then a single
    aggregation by (range, bucket, station) builds all roll-ups at once.
    """
    latest = timeseries.anchor(readings)
    spark = readings.sparkSession
    schema = "range_name string, metric string, timestamp timestamp_ntz, station string, value double"
    if latest is None:
        return spark.createDataFrame([], schema)
    widest = max(RANGES.values(), key=lambda r: r.lookback_days)
    start, end = timeseries.bounds_for(widest.name, latest)
    base = readings.where(timeseries.in_window(start, end))
    tags = []
    for r in RANGES.values():
        lo, _ = timeseries.bounds_for(r.name, latest)
        tags.append(
            F.when(
                F.col("dt") >= wall_clock_literal(lo),
                F.struct(F.lit(r.name).alias("range_name"), floor_minutes(F.col("dt"), r.bucket_minutes).alias("timestamp")),
            )
        )
    tagged = base.select(
        "station",
        *[F.col(m.column) for m in METRICS.values()],
        F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())).alias("tag"),
    ).select("tag.range_name", "tag.timestamp", "station", *[m.column for m in METRICS.values()])
    rolled = tagged.groupBy("range_name", "timestamp", "station").agg(*timeseries.metric_aggregates())
    kept = reshape.keep_reported_buckets(rolled, ["range_name"])
    stacked = kept.select(
        "range_name",
        "timestamp",
        "station",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), timeseries.mask_value(m, F.col(m)).alias("value")) for m in METRIC_NAMES])
        ).alias("mv"),
    )
    return stacked.select("range_name", F.col("mv.metric").alias("metric"), "timestamp", "station", F.col("mv.value").alias("value"))


def dashboard_all_ranges_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty charts as one lazy DataFrame (what ``dashboard_all_ranges`` writes)."""
    return all_range_series(_readings(spark, tables_dir))


def dashboard_all_ranges(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Precompute all twenty charts and write them partitioned by range and metric."""
    out = out or scratch_path(spark, "dashboard-all-ranges")
    charts = all_range_series(_readings(spark, tables_dir))
    charts.repartition("range_name", "metric").write.partitionBy("range_name", "metric").mode("errorifexists").parquet(out)
    schema = "timestamp timestamp_ntz, station string, value double, range_name string, metric string"
    return spark.read.schema(schema).parquet(out).select("range_name", "metric", "timestamp", "station", "value")


ALL_RANGES_SERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS range_name, '{m}' AS metric, * FROM ({_series_sql(_rollup_sql(RANGES[r].lookback_days, RANGES[r].bucket_minutes), m)})"
    for r in RANGES
    for m in METRIC_NAMES
)


def _series_arrays_sql(rollup_sql: str) -> str:
    present = " OR ".join(f"{m} IS NOT NULL" for m in METRIC_NAMES)
    values = "\n  UNION ALL\n".join(
        f"  SELECT station, '{m}' AS metric, timestamp, CAST({_mask_sql(m, m)} AS DOUBLE) AS value FROM k"
        for m in METRIC_NAMES
    )
    names = ", ".join(f"('{m}')" for m in METRIC_NAMES)
    return f"""
WITH r AS (SELECT * FROM ({rollup_sql}) WHERE station IS NOT NULL),
t AS (SELECT timestamp FROM r GROUP BY timestamp HAVING bool_or({present})),
k AS (SELECT r.* FROM r JOIN t USING (timestamp)),
v AS (
{values}
),
mt(metric) AS (VALUES {names}),
grid AS (SELECT s.station, mt.metric, t.timestamp FROM (SELECT DISTINCT station FROM r) s, mt, t)
SELECT g.station, g.metric, g.station || '_' || g.metric AS series,
       list(g.timestamp ORDER BY g.timestamp) AS x, list(v.value ORDER BY g.timestamp) AS y
FROM grid g LEFT JOIN v USING (station, metric, timestamp)
GROUP BY g.station, g.metric
"""


WEEK_SERIES_ARRAYS_SQL = _series_arrays_sql(WEEK_ROLLUP_SQL)
