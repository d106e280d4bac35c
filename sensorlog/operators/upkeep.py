"""Upkeep of a station fleet: daily health records, and an account of readings on their way to the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import seconds_between
from ..schema import METRICS
from .climate import SENSOR_GROUPS, timed
from .quality import device_reboots, reporting_gaps, stuck_sensor_runs
from .timeseries import mask_value

HEALTH_COUNTS = ["readings", "offline_s", "reboots", "stuck", "faulty", *[f"no_{g}" for g in SENSOR_GROUPS]]


def each_day(start: str, end: str) -> Column:
    """One row for each day from ``start`` to ``end``."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def station_health(readings: DataFrame) -> DataFrame:
    """One row per station and calendar day from its first to its last reading, silent days included.

    Rows of one station and time are one reading. Every measure is counted by station and day
    on its own, and the counts are added up. ``offline_s`` are the day's seconds inside
    outages, ``stuck`` its readings inside runs of one unchanged temperature, ``faulty`` those with a
    value outside its limits, ``no_lux`` and ``no_board`` those without any value of a sensor group.
    """
    faults = [F.col(m.column).isNotNull() & mask_value(m.name, F.col(m.column)).isNull() for m in METRICS.values()]
    has = {g: F.coalesce(*[F.col(c).cast("double") for c in columns]).isNotNull() for g, columns in SENSOR_GROUPS.items()}
    rows = timed(readings).groupBy("station", "dt").agg(F.max(F.greatest(*faults)).alias("fault"), *[F.max(h).alias(g) for g, h in has.items()])
    rows = rows.withColumn("day", F.to_date("dt"))
    days = rows.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("fault").alias("faulty"), *[F.count_if(~F.col(g)).alias(f"no_{g}") for g in SENSOR_GROUPS]
    )
    calendar = days.groupBy("station").agg(F.min("day").alias("first"), F.max("day").alias("last")).select("station", each_day("first", "last").alias("day"))
    gaps = reporting_gaps(readings).select("station", "gap_start", "gap_end", each_day("gap_start", "gap_end").alias("day"))
    midnight = lambda day: day.cast("timestamp_ntz")
    inside = seconds_between(F.least("gap_end", midnight(F.date_add("day", 1))), F.greatest("gap_start", midnight(F.col("day"))))
    offline = gaps.groupBy("station", "day").agg(F.sum(inside).alias("offline_s"))
    reboots = device_reboots(readings).groupBy("station", F.to_date("dt").alias("day")).agg(F.count(F.lit(1)).alias("reboots"))
    runs = stuck_sensor_runs(readings).select("station", "run_start", "run_end", each_day("run_start", "run_end").alias("day"))
    stuck = rows.select("station", "day", "dt").join(runs, ["station", "day"]).where("dt BETWEEN run_start AND run_end")
    stuck = stuck.groupBy("station", "day").agg(F.count(F.lit(1)).alias("stuck"))
    parts = calendar
    for part in (days, offline, reboots, stuck):
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy("station", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in HEALTH_COUNTS])


def reconcile(served: DataFrame, landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per station and day, how many readings were served, landed and stored, and what got lost.

    Each input has ``station, dt, millis``; rows of one station and time are one reading.
    ``outdated`` are stored readings of which a version with greater ``millis`` had arrived.
    """
    inputs = {"served": served, "landed": landed, "stored": stored}
    rows = None
    for name, df in inputs.items():
        part = timed(df).select("station", "dt", "millis", *[F.lit(n == name).alias(n) for n in inputs])
        rows = part if rows is None else rows.union(part)
    in_store = F.col("stored")
    keys = rows.groupBy("station", "dt").agg(
        F.max(F.when(~in_store, F.col("millis"))).alias("arrived"), F.max(F.when(in_store, F.col("millis"))).alias("held"), *[F.max(n).alias(n) for n in inputs]
    )
    newer = F.col("arrived").isNotNull() & (F.col("held").isNull() | (F.col("held") < F.col("arrived")))
    return keys.groupBy("station", F.to_date("dt").alias("day")).agg(
        *[F.count_if(n).alias(n) for n in inputs], F.count_if(F.col("served") & ~F.col("landed")).alias("not_landed"),
        F.count_if(~in_store).alias("not_stored"), F.count_if(in_store & newer).alias("outdated"),
    )
