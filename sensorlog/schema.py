"""Declared schema of the stored readings table and the dashboard catalogues."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 30 reading columns in table order: (column, Spark type, JSON path in a raw line).
READING_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("station", T.StringType(), "node.hostname"),
    ("dt", T.TimestampNTZType(), "dt"),
    ("vel_avg_mph", T.DoubleType(), "vel_avg_mph"),
    ("vel_min_mph", T.DoubleType(), "vel_min_mph"),
    ("vel_max_mph", T.DoubleType(), "vel_max_mph"),
    ("dir_avg_deg", T.IntegerType(), "dir_avg_deg"),
    ("temps_avg_f", T.DoubleType(), "temps_avg_f"),
    ("temps_min_f", T.DoubleType(), "temps_min_f"),
    ("temps_max_f", T.DoubleType(), "temps_max_f"),
    ("tempb_avg_f", T.DoubleType(), "tempb_avg_f"),
    ("tempb_min_f", T.DoubleType(), "tempb_min_f"),
    ("tempb_max_f", T.DoubleType(), "tempb_max_f"),
    ("hum_avg_pct", T.DoubleType(), "hum_avg_pct"),
    ("hum_min_pct", T.DoubleType(), "hum_min_pct"),
    ("hum_max_pct", T.DoubleType(), "hum_max_pct"),
    ("pres_avg_pa", T.IntegerType(), "pres_avg_pa"),
    ("pres_min_pa", T.IntegerType(), "pres_min_pa"),
    ("pres_max_pa", T.IntegerType(), "pres_max_pa"),
    ("lux_avg_lx", T.IntegerType(), "lux_avg_lx"),
    ("lux_min_lx", T.IntegerType(), "lux_min_lx"),
    ("lux_max_lx", T.IntegerType(), "lux_max_lx"),
    ("rain_inc_count", T.IntegerType(), "rain_inc_count"),
    ("rain_inc_in", T.DoubleType(), "rain_inc_in"),
    ("uptime_seconds", T.IntegerType(), "node.uptime_seconds"),
    ("millis", T.LongType(), "node.millis"),
    ("node_ip", T.StringType(), "node.ip"),
    ("wifi_ssid", T.StringType(), "node.wifi_ssid"),
    ("hostname", T.StringType(), "node.hostname"),
    ("server_rmt_ip", T.StringType(), "server.rmt_ip"),
    ("server_svr_dt", T.TimestampNTZType(), "server.svr_dt"),
]

READING_COLUMNS: list[str] = [name for name, _, _ in READING_FIELDS]
KEY_COLUMNS: list[str] = ["station", "dt"]
VALUE_COLUMNS: list[str] = [c for c in READING_COLUMNS if c not in KEY_COLUMNS]
VERSION_COLUMN = "millis"
PARTITION_COLUMN = "day"

READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in READING_FIELDS])
TABLE_SCHEMA = T.StructType(READING_SCHEMA.fields + [T.StructField("day", T.DateType(), True)])
TABLE_COLUMNS: list[str] = READING_COLUMNS + [PARTITION_COLUMN]

# Landed raw lines: one row per physical line of a landed log file.
LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
])


@dataclass(frozen=True)
class Metric:
    """One dashboard metric: its source column, roll-up aggregate and display data."""

    name: str
    column: str
    aggregate: str  # "avg" or "sum"
    low: float | None  # values below are masked; None = no lower limit
    high: float | None  # values above are masked; None = no upper limit
    label: str
    gauge_min: float
    gauge_max: float


# Dashboard metrics: source column, aggregate, outlier limits (limits themselves pass),
# axis/gauge label and gauge range.
METRICS: dict[str, Metric] = {
    "temperature": Metric("temperature", "temps_avg_f", "avg", -40.0, 140.0, "Temperature (°F)", -20.0, 120.0),
    "wind_speed": Metric("wind_speed", "vel_avg_mph", "avg", None, 60.0, "Wind Speed (mph)", 0.0, 50.0),
    "wind_direction": Metric("wind_direction", "dir_avg_deg", "avg", None, None, "Wind Direction (°)", 0.0, 360.0),
    "lux": Metric("lux", "lux_avg_lx", "avg", None, 3000.0, "Light Level (lx)", 0.0, 2000.0),
    "rain_inches": Metric("rain_inches", "rain_inc_in", "sum", None, 3.0, "Rainfall (in)", 0.0, 5.0),
}
METRIC_NAMES: list[str] = list(METRICS)

# Fallbacks for a metric outside the catalogue.
DEFAULT_AXIS_LABEL = "Value"
DEFAULT_GAUGE_RANGE = (0.0, 100.0)


@dataclass(frozen=True)
class TimeRange:
    """A trailing dashboard range: look-back in whole 24-hour days and bucket width in minutes."""

    name: str
    lookback_days: int
    bucket_minutes: int

    @property
    def bucket(self) -> str:
        return f"{self.bucket_minutes} minutes"


# Dashboard ranges: 1 day by minute, 7 days by 5 minutes, 30 days by 15 minutes,
# 365 days by hour. Months and years are fixed day counts, not calendar units.
RANGES: dict[str, TimeRange] = {
    "day": TimeRange("day", 1, 1),
    "week": TimeRange("week", 7, 5),
    "month": TimeRange("month", 30, 15),
    "year": TimeRange("year", 365, 60),
}
RANGE_NAMES: list[str] = list(RANGES)


def metric(name: str) -> Metric:
    """Look up a dashboard metric; unknown names raise ``ValueError``."""
    try:
        return METRICS[name]
    except KeyError:
        raise ValueError(f"unknown metric {name!r}; expected one of {METRIC_NAMES}") from None


def time_range(name: str) -> TimeRange:
    """Look up a dashboard range; unknown names raise ``ValueError``."""
    try:
        return RANGES[name]
    except KeyError:
        raise ValueError(f"unknown range {name!r}; expected one of {RANGE_NAMES}") from None


def rollup_schema(*extra: T.StructField) -> T.StructType:
    """Columns of a stored roll-up table: bucket, station, the metrics, ``extra`` and ``day``."""
    metrics = [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]
    return T.StructType([
        T.StructField("timestamp", T.TimestampNTZType()), T.StructField("station", T.StringType()),
        *metrics, *extra, T.StructField("day", T.DateType()),
    ])
