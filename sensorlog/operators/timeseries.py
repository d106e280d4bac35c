"""Watermarks, trailing windows, bucket roll-ups, masks and extremes over readings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import floor_minutes, wall_clock_literal
from ..schema import METRIC_NAMES, METRICS, RANGES, metric, time_range

ROLLUP_COLUMNS = ["timestamp", "station", *METRIC_NAMES]


def station_watermarks(readings: DataFrame) -> DataFrame:
    """Newest non-NULL ``dt`` per distinct station value (NULL station included).

    Stations compare exactly, so an upper-cased hostname is its own station.
    """
    return readings.groupBy("station").agg(F.max("dt").alias("last_ts"))


def latest_timestamp(readings: DataFrame) -> DataFrame:
    """One row: the newest non-NULL ``dt`` over all rows (NULL when there is none)."""
    return readings.agg(F.max("dt").alias("latest"))


def anchor(readings: DataFrame) -> _dt.datetime | None:
    """The newest reading time, collected as a literal.

    Every dashboard range is anchored on the data, not the clock. Collecting the one
    value first lets both window bounds reach the Parquet scan as literal filters.
    """
    return latest_timestamp(readings).first()["latest"]


def window_bounds(readings: DataFrame, latest: _dt.datetime | None = None) -> DataFrame:
    """Start and end of every trailing range, anchored on ``latest`` (default: the data's).

    Look-backs are whole 24-hour days. Empty when the table has no ``dt``.
    """
    spark = readings.sparkSession
    if latest is None:
        latest = anchor(readings)
    schema = "range_name string, lookback_days int, window_start timestamp_ntz, window_end timestamp_ntz"
    rows = []
    if latest is not None:
        rows = [
            (r.name, r.lookback_days, latest - _dt.timedelta(days=r.lookback_days), latest)
            for r in RANGES.values()
        ]
    return spark.createDataFrame(rows, schema)


def bounds_for(range_name: str, latest: _dt.datetime) -> tuple[_dt.datetime, _dt.datetime]:
    """``(start, end)`` of one range ending at ``latest``; both ends inclusive."""
    r = time_range(range_name)
    return latest - _dt.timedelta(days=r.lookback_days), latest


def in_window(start: _dt.datetime, end: _dt.datetime, ts: str = "dt", day: str | None = None) -> Column:
    """``start <= ts <= end``; with a ``day`` partition column, the same bounds on it too,
    so that only the partitions of the window (and the NULL-day partition) are read.

    Give ``day`` only for tables that this package wrote, in which it is the date of
    ``dt``. Rows whose ``day`` is NULL are always read.
    """
    cond = F.col(ts).between(wall_clock_literal(start), wall_clock_literal(end))
    if day is not None:
        cond = cond & (F.col(day).isNull() | F.col(day).between(F.lit(start.date()), F.lit(end.date())))
    return cond


def trailing_window(readings: DataFrame, range_name: str, latest: _dt.datetime | None = None, day: str | None = None) -> DataFrame:
    """Readings with ``window_start <= dt <= window_end`` for one range; rows unchanged."""
    time_range(range_name)
    if latest is None:
        latest = anchor(readings)
    if latest is None:
        return readings.where(F.lit(False))
    start, end = bounds_for(range_name, latest)
    return readings.where(in_window(start, end, day=day))


def metric_aggregates() -> list[Column]:
    """The five dashboard aggregates: means of four measures and the rain sum.

    Wind direction is a plain arithmetic mean (350 and 10 give 180). An aggregate over
    no non-NULL value is NULL.
    """
    out = []
    for m in METRICS.values():
        fn = F.sum if m.aggregate == "sum" else F.avg
        out.append(fn(F.col(m.column).cast("double")).alias(m.name))
    return out


def rollup(readings: DataFrame, bucket_minutes: int) -> DataFrame:
    """Per (bucket, station): the five dashboard aggregates. NULL station is its own group.

    Empty buckets give no row. Partial aggregation runs before the shuffle, so the
    shuffle carries at most one row per bucket, station and input partition.
    """
    return (
        readings.where(F.col("dt").isNotNull())
        .groupBy(floor_minutes(F.col("dt"), bucket_minutes).alias("timestamp"), F.col("station"))
        .agg(*metric_aggregates())
    )


def ordered(rollup_df: DataFrame) -> DataFrame:
    """Order a roll-up by bucket, then station, NULL station last."""
    return rollup_df.orderBy(F.col("timestamp").asc(), F.col("station").asc_nulls_last())


def range_rollup(readings: DataFrame, range_name: str, latest: _dt.datetime | None = None) -> DataFrame:
    """The unmasked roll-up of one dashboard range, in bucket and station order."""
    r = time_range(range_name)
    return ordered(rollup(trailing_window(readings, range_name, latest), r.bucket_minutes))


def mask_value(name: str, value: Column) -> Column:
    """NULL when ``value`` lies outside the limits of metric ``name``; limits pass."""
    m = metric(name)
    bad = None
    if m.low is not None:
        bad = value < F.lit(m.low)
    if m.high is not None:
        high = value > F.lit(m.high)
        bad = high if bad is None else (bad | high)
    if bad is None:
        return value
    return F.when(~bad, value)


def mask_outliers(rollup_df: DataFrame) -> DataFrame:
    """Blank rolled-up values outside their metric's limits; rows are never dropped.

    Masking applies after aggregation, with one rain limit for every bucket width.
    """
    cols = [mask_value(c, F.col(c)).alias(c) if c in METRICS else F.col(c) for c in rollup_df.columns]
    return rollup_df.select(*cols)


def station_extremes(readings: DataFrame, metric_name: str) -> DataFrame:
    """All-time min and max of one metric's raw column per station, as doubles.

    No window, bucket or mask. Rows with a NULL value are ignored, so a station with
    only NULLs is absent; NULL station forms its own group.
    """
    column = metric(metric_name).column
    value = F.col(column).cast("double")
    return (
        readings.where(F.col(column).isNotNull())
        .groupBy("station")
        .agg(F.min(value).alias("min_val"), F.max(value).alias("max_val"))
    )
