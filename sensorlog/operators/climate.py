"""Climate statistics over stored readings: wind roses, monthly records, peak rain, regular hours."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import seconds_between, wall_clock_literal
from ..schema import RANGES
from .sequence import running_count
from .timeseries import anchor, bounds_for, in_window, mask_outliers, mask_value

SECTORS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
SPEED_BAND = 5  # mph
RAIN_MINUTES = [15, 60, 360, 1440]
SENSOR_GROUPS = {
    "lux": ["lux_avg_lx", "lux_min_lx", "lux_max_lx"],
    "board": [f"{sensor}_{kind}_{unit}" for sensor, unit in (("hum", "pct"), ("pres", "pa"), ("tempb", "f")) for kind in ("avg", "min", "max")],
}
FILLED_METRICS = ["temperature", "wind_speed", "lux"]


def timed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("station").isNotNull() & F.col("dt").isNotNull())


def plausible(name: str, column: str) -> Column:
    """The value of a metric's raw column as a double, NULL outside its limits or below 0 for amounts."""
    value = mask_value(name, F.col(column).cast("double"))
    return value if name == "temperature" else F.when(value >= 0, value)


def wind_rose(readings: DataFrame) -> DataFrame:
    """How often the wind of each station blew from each compass sector at each speed, by range.

    The ranges end together, so a reading is counted once, in the shortest range that holds
    it, and the counts are then added up for the longer ones. Columns: ``range_name,
    station, sector, speed_from, readings, share`` (of all readings of the station and range).
    """
    latest = anchor(readings) or _dt.datetime(1970, 1, 1)
    ranges = sorted(RANGES.values(), key=lambda r: r.lookback_days)
    starts = [bounds_for(r.name, latest)[0] for r in ranges]
    speed = plausible("wind_speed", "vel_avg_mph")
    rows = readings.where(in_window(starts[-1], latest) & F.col("station").isNotNull() & F.col("dir_avg_deg").isNotNull() & speed.isNotNull())
    shortest = F.coalesce(*[F.when(F.col("dt") >= wall_clock_literal(s), i) for i, s in enumerate(starts)])
    sector = F.floor(F.pmod(F.col("dir_avg_deg") + 11.25, F.lit(360.0)) / 22.5).cast("int")
    counted = rows.groupBy(
        "station", sector.alias("sector"), (F.floor(speed / SPEED_BAND) * SPEED_BAND).cast("int").alias("speed_from"), shortest.alias("shortest")
    ).agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.lit(r.name) for r in ranges])
    held = counted.withColumn("range_name", F.explode(F.slice(names, F.col("shortest") + 1, len(ranges))))
    cells = held.groupBy("range_name", "station", "sector", "speed_from").agg(F.sum("n").alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("range_name", "station"))
    return cells.select(
        "range_name", "station", F.array(*[F.lit(s) for s in SECTORS])[F.col("sector")].alias("sector"), "speed_from",
        "readings", (F.col("readings") / total).alias("share"),
    )


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Mean daily highs and lows, records with their earliest days, and rain, per station and month.

    Implausible temperatures and rain amounts are ignored; a month with only such values has a row too.
    """
    temperature, rain = plausible("temperature", "temps_avg_f"), plausible("rain_inches", "rain_inc_in")
    days = timed(readings).groupBy("station", F.to_date("dt").alias("day")).agg(
        F.max(temperature).alias("high"), F.min(temperature).alias("low"), F.sum(rain).alias("rain")
    )
    earliest = lambda value: F.min_by("day", F.when(value.isNotNull(), F.struct(value, "day")))
    return days.groupBy("station", F.trunc("day", "month").alias("month")).agg(
        F.count("high").alias("temp_days"), F.avg("high").alias("mean_high_f"), F.avg("low").alias("mean_low_f"),
        F.max("high").alias("record_high_f"), earliest(-F.col("high")).alias("record_high_day"),
        F.min("low").alias("record_low_f"), earliest(F.col("low")).alias("record_low_day"),
        F.sum("rain").alias("rain_in"), F.count_if(F.col("rain") > 0).alias("rain_days"),
    )


def peak_rainfall(readings: DataFrame) -> DataFrame:
    """The heaviest rain of each station in any stretch of 15 minutes, an hour, six hours and a day.

    The heaviest stretch ends with a rainy reading, so only these are looked at. Each is also
    given to the next day, so that a day's stretches are complete within its own group and
    no task orders the whole history of a station. ``window_end`` is NULL without rain.
    """
    rain = plausible("rain_inches", "rain_inc_in")
    rows = timed(readings).where(rain.isNotNull()).groupBy("station", "dt").agg(F.max(rain).alias("rain"))
    day = F.to_date("dt")
    near = rows.where("rain > 0").select("station", "dt", "rain", F.explode(F.array(day, F.date_add(day, 1))).alias("day"))

    def total(minutes: int) -> Column:
        # The start of a stretch does not belong to it.
        reach = f"INTERVAL '{minutes * 60 - 1}.999999' SECOND"
        return F.expr(f"sum(rain) OVER (PARTITION BY station, day ORDER BY dt RANGE BETWEEN {reach} PRECEDING AND CURRENT ROW)")

    sums = near.select("station", "dt", "day", *[total(m).alias(f"rain_{m}") for m in RAIN_MINUTES]).where(F.col("day") == day)
    ends = [F.max(F.struct(F.col(f"rain_{m}").alias("rain"), "dt")).alias(f"peak_{m}") for m in RAIN_MINUTES]
    peaks = rows.select("station").distinct().join(sums.groupBy("station").agg(*ends), "station", "left")
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("minutes"), F.col(f"peak_{m}").alias("peak")) for m in RAIN_MINUTES]))
    return peaks.select("station", each.alias("p")).select(
        "station", F.col("p.minutes").alias("duration_min"), F.coalesce("p.peak.rain", F.lit(0.0)).alias("rain_in"), F.col("p.peak.dt").alias("window_end")
    )


def sensor_dropouts(readings: DataFrame) -> DataFrame:
    """Spans of consecutive readings in which a whole sensor group of a station has no value.

    Rows of one station and time are one reading. A pause in reporting does not end a span.
    """
    has = [F.max(F.coalesce(*[F.col(c).cast("double") for c in columns]).isNotNull()).alias(name) for name, columns in SENSOR_GROUPS.items()]
    rows = timed(readings).groupBy("station", "dt").agg(*has)
    for name in SENSOR_GROUPS:
        rows = running_count(rows, name, name=f"{name}_before")
    lacking = F.array_compact(F.array(*[
        F.when(~F.col(name), F.struct(F.lit(name).alias("sensor_group"), F.col(f"{name}_before").alias("before"))) for name in SENSOR_GROUPS
    ]))
    spans = rows.select("station", "dt", F.explode(lacking).alias("g")).groupBy("station", "g.sensor_group", "g.before").agg(
        F.min("dt").alias("span_start"), F.max("dt").alias("span_end"), F.count(F.lit(1)).alias("readings")
    )
    return spans.drop("before")


def fill_gaps(hourly: DataFrame, max_gap: int = 6) -> DataFrame:
    """A regular hourly history from hourly roll-ups: faults blanked, short gaps filled.

    Hours missing between two others at most ``max_gap`` hours apart are added. Temperature,
    wind speed and light are drawn on a straight line between the nearest hours that have
    them, if these are at most ``max_gap`` apart; ``filled`` counts such values. One task
    orders the hours of a station, whose number does not grow with that of its readings.
    """
    by_time = Window.partitionBy("station").orderBy("timestamp")
    hours = lambda later, earlier: seconds_between(later, earlier) / 3600
    hour = F.lit(_dt.timedelta(hours=1))
    found = mask_outliers(hourly.where(F.col("station").isNotNull())).withColumn("next", F.lead("timestamp").over(by_time))
    short = hours(F.col("next"), F.col("timestamp")) <= max_gap
    at = F.when(short, F.sequence("timestamp", F.col("next") - hour, hour)).otherwise(F.array("timestamp"))
    rows = found.withColumn("at", F.explode(at))
    own = F.col("at") == F.col("timestamp")
    metrics = [c for c in hourly.columns if c not in ("timestamp", "station", "readings")]
    rows = rows.select(
        F.col("at").alias("timestamp"), "station", *[F.when(own, F.col(c)).alias(c) for c in metrics],
        F.when(own, F.col("readings")).otherwise(0).alias("readings"),
    )
    for c in FILLED_METRICS:
        known = F.when(F.col(c).isNotNull(), F.struct("timestamp", F.col(c).alias("value")))
        rows = rows.withColumn(f"{c}_before", F.last(known, ignorenulls=True).over(by_time.rowsBetween(-max_gap, 0)))
        rows = rows.withColumn(f"{c}_after", F.first(known, ignorenulls=True).over(by_time.rowsBetween(0, max_gap)))

    def drawn(c: str) -> Column:
        a, b = F.col(f"{c}_before"), F.col(f"{c}_after")
        apart = hours(b["timestamp"], a["timestamp"])
        line = a["value"] + (b["value"] - a["value"]) * hours(F.col("timestamp"), a["timestamp"]) / apart
        return F.when(F.col(c).isNotNull(), F.col(c)).when(apart <= max_gap, line)

    filled = sum((F.when(F.col(c).isNull() & drawn(c).isNotNull(), 1).otherwise(0) for c in FILLED_METRICS), F.lit(0))
    return rows.select(
        "timestamp", "station", *[drawn(c).alias(c) if c in FILLED_METRICS else F.col(c) for c in metrics], "readings", filled.alias("filled")
    )
