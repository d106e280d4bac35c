"""Fleet and data-quality reports over stored readings and landed lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import seconds_between
from .sequence import running_count, with_previous


def reporting_gaps(readings: DataFrame, min_gap: _dt.timedelta = _dt.timedelta(minutes=15)) -> DataFrame:
    """Outages: consecutive distinct reading times of a station more than ``min_gap`` apart."""
    times = readings.where(F.col("station").isNotNull() & F.col("dt").isNotNull()).select("station", "dt").distinct()
    seq = with_previous(times, [])
    gap = seconds_between(F.col("dt"), F.col("prev_dt"))
    return seq.where(F.col("prev_dt").isNotNull() & (F.col("dt") - F.col("prev_dt") > F.lit(min_gap))).select(
        "station",
        F.col("prev_dt").alias("gap_start"),
        F.col("dt").alias("gap_end"),
        F.floor(gap).cast("bigint").alias("gap_seconds"),
    )


def device_reboots(readings: DataFrame) -> DataFrame:
    """Readings whose uptime counter is below the station's previous reading's."""
    rows = (
        readings.where(F.col("station").isNotNull() & F.col("dt").isNotNull() & F.col("uptime_seconds").isNotNull())
        .groupBy("station", "dt")
        .agg(F.max("uptime_seconds").alias("uptime_seconds"))
    )
    seq = with_previous(rows, ["uptime_seconds"])
    return seq.where(F.col("uptime_seconds") < F.col("prev_uptime_seconds")).select(
        "station",
        "dt",
        "uptime_seconds",
        "prev_dt",
        "prev_uptime_seconds",
        (F.col("dt") - F.make_dt_interval(secs=F.col("uptime_seconds"))).alias("boot_time"),
    )


def clock_skew(readings: DataFrame) -> DataFrame:
    """Per station: how far the receiving server's clock is from the station's, in seconds."""
    rows = readings.where(F.col("station").isNotNull() & F.col("dt").isNotNull() & F.col("server_svr_dt").isNotNull())
    skew = seconds_between(F.col("server_svr_dt"), F.col("dt"))
    return rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(skew).alias("min_skew_s"),
        F.max(skew).alias("max_skew_s"),
        F.avg(skew).alias("avg_skew_s"),
    )


def stuck_sensor_runs(readings: DataFrame, min_run: int = 30) -> DataFrame:
    """Runs of at least ``min_run`` consecutive readings with the same temperature.

    Repeated times count once with their greatest value; a NULL value ends a run.
    """
    rows = (
        readings.where(F.col("station").isNotNull() & F.col("dt").isNotNull())
        .groupBy("station", "dt")
        .agg(F.max("temps_avg_f").alias("value"))
    )
    seq = with_previous(rows, ["value"])
    starts = seq.withColumn(
        "_start", F.col("value").isNotNull() & (F.col("prev_value").isNull() | (F.col("value") != F.col("prev_value")))
    )
    numbered = running_count(starts, "_start", name="_run")
    runs = numbered.where(F.col("value").isNotNull()).groupBy("station", "_run").agg(
        F.min("dt").alias("run_start"),
        F.max("dt").alias("run_end"),
        F.count(F.lit(1)).alias("readings"),
        F.first("value").alias("value"),
    )
    return runs.where(F.col("readings") >= min_run).select("station", "run_start", "run_end", "readings", "value")


def rain_episodes(readings: DataFrame, dry_spell: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Rainy readings grouped into episodes split by dry spells of at least ``dry_spell``."""
    rows = (
        readings.where(F.col("station").isNotNull() & F.col("dt").isNotNull() & (F.col("rain_inc_in") > 0))
        .groupBy("station", "dt")
        .agg(F.max("rain_inc_in").alias("rain"))
    )
    seq = with_previous(rows, [])
    starts = seq.withColumn(
        "_start", F.col("prev_dt").isNull() | (F.col("dt") - F.col("prev_dt") >= F.lit(dry_spell))
    )
    numbered = running_count(starts, "_start", name="_episode")
    return numbered.groupBy("station", "_episode").agg(
        F.min("dt").alias("episode_start"),
        F.max("dt").alias("episode_end"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("rain").alias("rain_in"),
    ).drop("_episode")


def daily_station_summary(readings: DataFrame) -> DataFrame:
    """Per station and calendar day: count, temperature range and mean, rain, peak gust."""
    rows = readings.where(F.col("station").isNotNull() & F.col("dt").isNotNull())
    return rows.groupBy("station", F.to_date("dt").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temps_avg_f").alias("min_temp_f"),
        F.max("temps_avg_f").alias("max_temp_f"),
        F.avg("temps_avg_f").alias("avg_temp_f"),
        F.sum("rain_inc_in").alias("rain_in"),
        F.max("vel_max_mph").alias("max_gust_mph"),
    )


def station_activity(readings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per station: first and last reading, count, reporting days and registration."""
    rows = readings.where(F.col("station").isNotNull())
    per_day = rows.groupBy("station", F.to_date("dt").alias("_d")).agg(
        F.min("dt").alias("_first"), F.max("dt").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    act = per_day.groupBy("station").agg(
        F.min("_first").alias("first_dt"),
        F.max("_last").alias("last_dt"),
        F.sum("_n").cast("bigint").alias("readings"),
        F.count("_d").alias("days"),
    )
    reg = feeds.select("station").distinct().withColumn("_reg", F.lit(True))
    return act.join(reg, "station", "left").select(
        "station", "first_dt", "last_dt", "readings", "days", F.coalesce("_reg", F.lit(False)).alias("registered")
    )


def conflicting_versions(loadable: DataFrame) -> DataFrame:
    """Keys delivered more than once among parsed landed lines, and how the copies differ."""
    return (
        loadable.groupBy("station", "dt")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("line").alias("distinct_lines"),
            F.countDistinct("millis").alias("distinct_millis"),
            F.min("millis").alias("min_millis"),
            F.max("millis").alias("max_millis"),
        )
        .where(F.col("copies") > 1)
    )


def feed_hostname_audit(parsed: DataFrame, feeds: DataFrame, root: str = "/landing/") -> DataFrame:
    """Per feed and hostname among its landed lines: line count and whether it matches."""
    prefix = root.rstrip("/") + "/"
    folder = F.regexp_extract(F.col("path"), "^" + prefix.replace("/", "\\/") + "([^/]+)/", 1)
    rows = parsed.where(F.col("hostname").isNotNull()).withColumn("_feed", folder)
    names = feeds.select(F.col("station").alias("_feed")).distinct()
    return (
        rows.join(names, "_feed")
        .groupBy(F.col("_feed").alias("station"), "hostname")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("matches", F.col("hostname") == F.col("station"))
    )


def ingest_lag(loadable: DataFrame, late_after: _dt.timedelta = _dt.timedelta(hours=1), accuracy: int = 10000) -> DataFrame:
    """Per station, how long readings took from their own time to the landing zone.

    ``loadable`` holds parsed landed lines with ``station``, ``dt`` and ``landed_at``.
    lag = ``landed_at - dt`` in seconds (negative when a station clock runs ahead).
    Columns: ``station, lines, min_lag_s, p50_lag_s, p95_lag_s, max_lag_s, late_lines``
    (lines landed more than ``late_after`` after their time). Quantiles come from a
    bounded per-station sketch.
    """
    lag = seconds_between(F.col("landed_at"), F.col("dt"))
    rows = loadable.where(F.col("station").isNotNull() & F.col("dt").isNotNull()).select("station", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("lag").alias("min_lag_s"),
        q.alias("_q"),
        F.max("lag").alias("max_lag_s"),
        F.sum(F.when(F.col("lag") > F.lit(late_after.total_seconds()), 1).otherwise(0)).cast("bigint").alias("late_lines"),
    ).select("station", "lines", "min_lag_s", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"), "max_lag_s", "late_lines")
