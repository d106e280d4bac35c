"""Per-station sequence operators that stay balanced when one station dominates.

A window over a whole station would put the busiest station into one sorted task.
Instead rows are ordered within ``(station, day)`` groups, which a single day bounds,
and each day's boundary with the previous one is stitched through a small summary of
one row per station and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, values: list[str], key: str = "station", order: str = "dt") -> DataFrame:
    """Add ``prev_{order}`` and ``prev_{v}`` for each of ``values``: the previous row of
    the same ``key`` in ``order`` (NULL for a key's first row).

    ``order`` must be unique within a key (aggregate repeats first).
    """
    day = F.to_date(F.col(order))
    r = rows.withColumn("_day", day)
    local = Window.partitionBy(key, "_day").orderBy(order)
    r = r.withColumn(f"prev_{order}", F.lag(order).over(local))
    for v in values:
        r = r.withColumn(f"prev_{v}", F.lag(v).over(local))
    last = F.max_by(F.struct(F.col(order).alias(order), *[F.col(v).alias(v) for v in values]), F.col(order))
    summary = r.groupBy(key, "_day").agg(last.alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    summary = summary.select(key, "_day", F.lag("_last").over(by_day).alias("_before"))
    r = r.join(summary, [key, "_day"], "left")
    first = F.col(f"prev_{order}").isNull()
    cols = [c for c in r.columns if c not in ("_before",) and not c.startswith("prev_")]
    out = r.select(
        *cols,
        F.when(first, F.col(f"_before.{order}")).otherwise(F.col(f"prev_{order}")).alias(f"prev_{order}"),
        *[F.when(first, F.col(f"_before.{v}")).otherwise(F.col(f"prev_{v}")).alias(f"prev_{v}") for v in values],
    )
    return out.drop("_day")


def running_count(rows: DataFrame, flag: str, key: str = "station", order: str = "dt", name: str = "group_id") -> DataFrame:
    """Add ``name``: the number of rows with ``flag`` true up to and including this one,
    per ``key`` in ``order``. Used to number runs and episodes.

    Local running counts within ``(key, day)`` are offset by the totals of the key's
    earlier days, taken from a per-day summary.
    """
    r = rows.withColumn("_day", F.to_date(F.col(order))).withColumn("_f", F.col(flag).cast("long"))
    local = Window.partitionBy(key, "_day").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_local", F.sum("_f").over(local))
    per_day = r.groupBy(key, "_day").agg(F.sum("_f").alias("_n"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    r = r.join(per_day.select(key, "_day", "_offset"), [key, "_day"], "left")
    return r.withColumn(name, F.col("_offset") + F.col("_local")).drop("_day", "_f", "_local", "_offset")
