"""Streaming landing gate with zero allowed lateness.

Spark's event-time watermark is global and would let a fast station make a slow one's
readings late, so the gate keeps its own marks per station. All rows landed at the same time
form one cycle. A row passes if it is later than everything its station sent in earlier
cycles, so the mark of a cycle is a running maximum over one row per station and cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import parse, timeseries
from .ingest import _run, landing_stream

PASSED_SCHEMA = "path string, line_no int, station string, dt timestamp_ntz, landed_at timestamp_ntz"
GATE_COLUMNS = ["path", "line_no", "station", "dt", "landed_at"]
TOPS_SCHEMA = "station string, landed_at timestamp_ntz, top timestamp_ntz"


def cycle_marks(rows: DataFrame, tops: DataFrame) -> DataFrame:
    """The ``mark`` that each station's rows of each cycle must exceed (NULL: none yet).

    ``tops`` holds the newest time by station and cycle from before, with a NULL
    ``landed_at`` for all that is older than the station's last cycle.
    """
    found = rows.groupBy("station", "landed_at").agg(F.max("dt").alias("top"))
    every = tops.unionByName(found).groupBy("station", "landed_at").agg(F.max("top").alias("top"))
    order = Window.partitionBy("station").orderBy(F.col("landed_at").asc_nulls_first())
    return every.withColumn("mark", F.max("top").over(order.rowsBetween(Window.unboundedPreceding, -1)))


def last_tops(marks: DataFrame) -> DataFrame:
    """What later batches need: each station's last cycle, and the mark before it.

    A cycle whose files reach the gate in two batches is therefore judged by one mark.
    """
    last = marks.groupBy("station").agg(F.max(F.struct("landed_at", "top", "mark")).alias("last"))
    before = F.struct(F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.col("last.mark").alias("top"))
    latest = F.struct(F.col("last.landed_at").alias("landed_at"), F.col("last.top").alias("top"))
    return last.select("station", F.inline(F.array(before, latest)))


def late_gate_stream(
    spark: SparkSession,
    landing_dir: str,
    readings: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    root: str = parse.LANDING_ROOT,
    files_per_batch: int | None = None,
):
    """Run the gate over the landing stream; the rows that batch N passes go to ``out/batch=N``.

    Cycles must arrive in landing order, but may share a batch or be split over several.
    Each batch writes its marks below ``checkpoint`` and starts from those of the batch
    before, so a batch that is replayed after a failure gives the same rows.
    """

    def judge(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            tops = spark.read.schema(TOPS_SCHEMA).parquet(f"{checkpoint}/marks/{batch_id - 1}")
        else:
            stored = timeseries.station_watermarks(readings.where(F.col("station").isNotNull()))
            tops = stored.select("station", F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.col("last_ts").alias("top"))
        rows = parse.loadable_readings(parse.scan_ndjson(batch, root, keep=["landed_at"]))
        rows = rows.where(F.col("landed_at").isNotNull()).select(*GATE_COLUMNS).persist()
        marks = cycle_marks(rows, tops)
        last_tops(marks).write.mode("overwrite").parquet(f"{checkpoint}/marks/{batch_id}")
        judged = rows.join(marks, ["station", "landed_at"])
        passed = judged.where(F.col("mark").isNull() | (F.col("dt") > F.col("mark"))).select(*GATE_COLUMNS)
        passed.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        rows.unpersist()

    spark.createDataFrame([], PASSED_SCHEMA).write.mode("ignore").parquet(f"{out}/batch=-1")
    stream = landing_stream(spark, landing_dir, files_per_batch)
    query = stream.writeStream.foreachBatch(judge).option("checkpointLocation", f"{checkpoint}/progress")
    return _run(query, available_now)
