"""Chart-shaped results: kept buckets, long and wide series, arrays and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import METRIC_NAMES, metric
from .timeseries import mask_value


def any_metric_present() -> Column:
    """True when at least one of the five rolled-up metrics is non-NULL."""
    present = F.lit(False)
    for name in METRIC_NAMES:
        present = present | F.col(name).isNotNull()
    return present


def keep_reported_buckets(rollup_df: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Drop NULL-station rows, then keep the buckets where some remaining row has a value.

    A bucket stays when at least one station has at least one non-NULL metric there
    before masking; every station row of a kept bucket stays, even if all NULL.
    ``partition`` adds grouping columns (such as a range name) to the bucket.
    """
    keys = [*(partition or []), "timestamp"]
    w = Window.partitionBy(*keys)
    return (
        rollup_df.where(F.col("station").isNotNull())
        .withColumn("_present", F.max(any_metric_present()).over(w))
        .where(F.col("_present"))
        .drop("_present")
    )


def metric_series(rollup_df: DataFrame, metric_name: str) -> DataFrame:
    """Long chart rows ``(timestamp, station, value)`` of one masked metric."""
    metric(metric_name)
    kept = keep_reported_buckets(rollup_df)
    return kept.select(
        "timestamp", "station", mask_value(metric_name, F.col(metric_name)).alias("value")
    )


def pivot_stations(rollup_df: DataFrame, stations: list[str] | None = None) -> DataFrame:
    """Long roll-up to one row per bucket and one ``{station}_{metric}`` column per pair.

    Repeated cells are averaged. Columns are ordered by metric, then station; all-NULL
    columns are kept for a stable schema, and a bucket is dropped only when every cell
    is NULL. ``stations`` fixes the column set; by default it is the distinct non-NULL
    stations (a bounded list, collected once).
    """
    long_df = rollup_df.where(F.col("station").isNotNull())
    metrics = [c for c in METRIC_NAMES if c in long_df.columns]
    # Rows without a value fill no cell, so leaving them out drops exactly the all-NULL buckets.
    filled = long_df.where(F.coalesce(*metrics).isNotNull())
    if stations is None:
        stations = sorted(r["station"] for r in long_df.select("station").distinct().collect())
    else:
        filled = filled.where(F.col("station").isin(stations))
    wide = filled.groupBy("timestamp").pivot("station", stations).agg(*[F.avg(c).alias(c) for c in metrics])
    by_station = [f"{s}_{m}" for s in stations for m in metrics]
    by_metric = [f"`{s}_{m}`" for m in metrics for s in stations]
    return wide.toDF("timestamp", *by_station).select("timestamp", *by_metric).orderBy("timestamp")


def select_metric(wide_df: DataFrame, metric_name: str) -> DataFrame:
    """Keep ``timestamp`` and the columns whose names end with ``_{metric_name}``.

    A plain suffix match on the column name; no row is dropped.
    """
    suffix = f"_{metric_name}"
    cols = [c for c in wide_df.columns if c != "timestamp" and c.endswith(suffix)]
    return wide_df.select("timestamp", *[f"`{c}`" for c in cols])


def wide_series(series_df: DataFrame, metric_name: str, stations: list[str] | None = None) -> DataFrame:
    """Long ``(timestamp, station, value)`` chart rows to one row per bucket and one
    ``{station}_{metric}`` column per station, ordered by bucket."""
    if stations is None:
        stations = sorted(r["station"] for r in series_df.select("station").distinct().collect())
    wide = series_df.groupBy("timestamp").pivot("station", stations).agg(F.first("value"))
    return wide.select(
        "timestamp", *[F.col(f"`{s}`").alias(f"{s}_{metric_name}") for s in stations]
    ).orderBy("timestamp")


def series_arrays(rollup_df: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One chart series per station and metric, aligned on the shared bucket axis.

    Takes the unmasked roll-up: buckets are kept as in ``keep_reported_buckets`` (before
    masking), then values are masked. ``x`` holds every kept bucket in ascending order
    (the same array for all series of a group) and ``y`` the station's masked value at
    each, NULL where it has no bucket there or the value is NULL or masked. A station
    without any value has its series too.
    The axis length is bounded by look-back / bucket width, so the per-series arrays
    have a size bound that does not grow with the data. Buckets are numbered once, and values
    are placed by number. ``group`` names extra columns (such as a range name) that partition
    the axis.
    """
    group = group or []
    order = Window.partitionBy(*group, F.lit(0)).orderBy("timestamp")
    stations = rollup_df.where(F.col("station").isNotNull())
    reported = stations.groupBy(*group, "timestamp").agg(F.max(any_metric_present()).alias("_any")).where("_any")
    axis = reported.select(*group, "timestamp", F.row_number().over(order).alias("at"))
    masked = [mask_value(m, F.col(m)).cast("double").alias(m) for m in METRIC_NAMES]
    point = F.when(F.col("at").isNotNull(), F.struct("at", *masked))
    points = stations.join(axis, [*group, "timestamp"], "left").groupBy(*group, "station").agg(
        F.array_sort(F.collect_list(point)).alias("points")
    )
    times = axis.groupBy(*group).agg(F.array_sort(F.collect_list("timestamp")).alias("x"))
    placed = points.join(times, group, "left") if group else points.withColumn("x", times.scalar())
    none = F.lit(None).cast("double")

    def spread(name: str) -> Column:
        """The metric's values with a NULL for every bucket that the station lacks."""
        def with_gap(p: Column, i: Column) -> Column:
            before = F.when(i == 0, F.lit(0)).otherwise(F.get("points", i - 1)["at"])
            return F.concat(F.array_repeat(none, p["at"] - before - 1), F.array(p[name]))

        last = F.coalesce(F.get("points", F.size("points") - 1)["at"], F.lit(0))
        return F.concat(F.flatten(F.transform("points", with_gap)), F.array_repeat(none, F.size("x") - last))

    series = F.array(*[F.struct(F.lit(m).alias("metric"), spread(m).alias("y")) for m in METRIC_NAMES])
    return placed.withColumn("x", F.coalesce("x", F.array().cast("array<timestamp_ntz>"))).select(
        *group, "station", "x", F.inline(series)
    ).select(*group, "station", "metric", F.concat_ws("_", "station", "metric").alias("series"), "x", "y")


def json_records(rollup_df: DataFrame) -> DataFrame:
    """``(timestamp, station, record)``: each roll-up row as one JSON object text.

    NULL metrics are written as JSON null, never omitted; NaN becomes null so the text
    stays valid JSON. The timestamp is written as ``yyyy-MM-ddTHH:mm:ss``.
    """
    metrics = [F.when(~F.isnan(F.col(m)), F.col(m)).alias(m) for m in METRIC_NAMES]
    record = F.to_json(
        F.struct(
            F.translate(F.substring(F.col("timestamp").cast("string"), 1, 19), " ", "T").alias("timestamp"),
            F.col("station"),
            *metrics,
        ),
        {"ignoreNullFields": "false"},
    )
    return rollup_df.select("timestamp", "station", record.alias("record"))


def station_labels(stations_seen: DataFrame, feeds: DataFrame) -> DataFrame:
    """Display label per station: the feed's ``display_name`` when set, else the id.

    Matching is exact and case-sensitive.
    """
    names = feeds.where(F.col("display_name").isNotNull()).select(
        F.col("station").alias("_feed"), F.col("display_name")
    ).dropDuplicates(["_feed"])
    return (
        stations_seen.join(names, stations_seen["station"] == names["_feed"], "left")
        .select("station", F.coalesce("display_name", "station").alias("label"))
    )


def chart_title(range_name: Column, metric_name: Column) -> Column:
    """Chart title such as ``Week — Wind Speed`` from a range and a metric name."""
    words = F.initcap(F.regexp_replace(metric_name, "_", " "))
    return F.concat(F.initcap(range_name), F.lit(" — "), words)


def metric_catalogue(spark) -> "DataFrame":
    """The dashboard metrics as a small table: source column, aggregate, mask limits,
    axis label and gauge range (five rows, safe to broadcast)."""
    from ..schema import METRICS

    rows = [
        (m.name, m.column, m.aggregate, m.low, m.high, m.label, m.gauge_min, m.gauge_max)
        for m in METRICS.values()
    ]
    schema = (
        "metric string, column string, aggregate string, mask_low double, mask_high double, "
        "label string, gauge_min double, gauge_max double"
    )
    return spark.createDataFrame(rows, schema)


def label_metrics(df: DataFrame, metric_col: str = "metric") -> DataFrame:
    """Attach each row's metric label and gauge range; a metric outside the catalogue
    gets the axis label ``Value``, its own name as gauge label and the range 0 to 100."""
    from ..schema import DEFAULT_AXIS_LABEL, DEFAULT_GAUGE_RANGE

    cat = F.broadcast(metric_catalogue(df.sparkSession).select(
        F.col("metric").alias("_m"), "label", "gauge_min", "gauge_max"
    ))
    j = df.join(cat, df[metric_col] == cat["_m"], "left")
    return j.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.coalesce("label", F.lit(DEFAULT_AXIS_LABEL)).alias("axis_label"),
        F.coalesce("label", F.col(metric_col)).alias("gauge_label"),
        F.coalesce("gauge_min", F.lit(DEFAULT_GAUGE_RANGE[0])).alias("gauge_min"),
        F.coalesce("gauge_max", F.lit(DEFAULT_GAUGE_RANGE[1])).alias("gauge_max"),
    )
