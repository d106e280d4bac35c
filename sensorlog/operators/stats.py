"""Per-station statistics: robust baselines, approximate quantiles and distinct counts,
and sensor calibration."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import METRICS

ROUNDING = 1e-12  # relative error of a mean; equal values would else lie outside a band of no width


def sigma_clip(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per station, drop temperatures more than ``sigmas`` population standard
    deviations from the mean, again and again, until a round drops nothing.

    A value is kept while it lies within every round's band, so the state between
    rounds is one list of ``(mean, std)`` bands per station. Each round is one
    aggregation over the values (kept in memory and on disk), and the small
    per-station state is checkpointed so the plan does not grow with the rounds.
    Returns ``station, kept, removed, mean_f, std_f``.
    """
    values = (
        readings.where(F.col("station").isNotNull() & F.col("temps_avg_f").isNotNull())
        .select("station", F.col("temps_avg_f").alias("x"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        state = values.groupBy("station").agg(F.count(F.lit(1)).alias("total")).withColumn(
            "bands", F.array().cast("array<struct<m:double,s:double>>")
        ).withColumn("kept", F.col("total"))
        state = state.checkpoint()
        while True:
            within = F.forall("bands", lambda b: F.abs(F.col("x") - b["m"]) <= F.lit(sigmas) * b["s"] + ROUNDING * F.abs(b["m"]))
            stats = (
                values.join(state.select("station", "bands"), "station")
                .where(within)
                .groupBy("station")
                .agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"), F.count(F.lit(1)).alias("n"))
            )
            band_ok = F.forall("bands", lambda b: F.abs(F.col("x") - b["m"]) <= F.lit(sigmas) * b["s"] + ROUNDING * F.abs(b["m"]))
            nxt_band = F.struct(F.col("m").alias("m"), F.col("s").alias("s"))
            counted = (
                values.join(state.select("station", "bands"), "station")
                .join(stats, "station")
                .where(band_ok & (F.abs(F.col("x") - F.col("m")) <= F.lit(sigmas) * F.col("s") + ROUNDING * F.abs("m")))
                .groupBy("station")
                .agg(F.count(F.lit(1)).alias("kept_next"))
            )
            new_state = (
                state.join(stats.select("station", "m", "s", "n"), "station")
                .join(counted, "station", "left")
                .select(
                    "station",
                    "total",
                    F.array_append("bands", nxt_band).alias("bands"),
                    F.coalesce("kept_next", F.lit(0)).alias("kept"),
                    F.col("n").alias("prev_kept"),
                )
            ).checkpoint()
            changed = new_state.where(F.col("kept") != F.col("prev_kept")).limit(1).count()
            state = new_state.drop("prev_kept")
            if changed == 0:
                break
        within = F.forall("bands", lambda b: F.abs(F.col("x") - b["m"]) <= F.lit(sigmas) * b["s"] + ROUNDING * F.abs(b["m"]))
        final = (
            values.join(state.select("station", "bands"), "station")
            .where(within)
            .groupBy("station")
            .agg(F.count(F.lit(1)).alias("kept"), F.avg("x").alias("mean_f"), F.stddev_pop("x").alias("std_f"))
        )
        out = state.select("station", "total").join(final, "station", "left").select(
            "station",
            F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
            (F.col("total") - F.coalesce("kept", F.lit(0))).cast("bigint").alias("removed"),
            "mean_f",
            "std_f",
        )
        return out.checkpoint()
    finally:
        values.unpersist()


def approx_quantiles(readings: DataFrame, metric_name: str = "temperature", accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of a metric per station.

    ``percentile_approx`` keeps a bounded sketch per station (rank error about
    1/``accuracy`` of the count), merged across partitions, so a station of any size
    costs the same memory.
    """
    column = METRICS[metric_name].column
    rows = readings.where(F.col("station").isNotNull() & F.col(column).isNotNull())
    q = F.percentile_approx(F.col(column).cast("double"), [0.5, 0.95], accuracy)
    return rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "station", "n", F.col("_q")[0].alias("p50_f"), F.col("_q")[1].alias("p95_f")
    )


def approx_distinct_ips(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reading count and a HyperLogLog++ estimate of distinct device addresses."""
    rows = readings.where(F.col("station").isNotNull() & F.col("node_ip").isNotNull())
    return rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("node_ip", rsd).alias("ips")
    )


def sensor_calibration(readings: DataFrame) -> DataFrame:
    """Per station, the least-squares line from the main to the board temperature sensor.

    Only plausible main-sensor values (the temperature mask limits) are used. Slope,
    intercept and r2 are NULL with fewer than two points or a constant main sensor; r2
    is NULL also for a constant board sensor.
    """
    m = METRICS["temperature"]
    x, y = F.col("temps_avg_f"), F.col("tempb_avg_f")
    rows = readings.where(
        F.col("station").isNotNull() & x.isNotNull() & y.isNotNull() & x.between(m.low, m.high)
    )
    return rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_vy"),
    ).select(
        "station", "n", "slope", "intercept", F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2")
    )
