"""Streaming ingest over the landing zone.

The landing zone is an append-only Parquet table whose chunks are new files, so Spark's
file stream source sees each landed chunk exactly once; progress is kept in a
checkpoint folder, and a restarted query resumes where it stopped. Sinks are either
Spark's exactly-once file sink or ``foreachBatch`` functions that are idempotent per
batch id, so a batch replayed after a failure changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import dedup, parse, timeseries
from ..functions.timestamps import floor_minutes
from ..plans import load as load_plans
from ..schema import LANDED_LINES_SCHEMA, READING_COLUMNS, READING_SCHEMA, rollup_schema
from ..sources import landing, store

MINUTE_SCHEMA = rollup_schema()
ROLLUP_COLUMNS = MINUTE_SCHEMA.names[:-1]
VERSIONS_SCHEMA = T.StructType([*READING_SCHEMA.fields, T.StructField("line", T.StringType()), T.StructField("day", T.DateType())])


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing zone's lines as a stream; each new chunk file is read once."""
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def stage_recorded_landing(lines: DataFrame, landing_dir: str) -> None:
    """Lay a recorded line table out as a landing zone with one chunk for each day of landing,
    to replay history through the streaming jobs."""
    rows = lines.select(*landing.LINE_COLUMNS, F.to_date("landed_at").alias("cycle"))
    rows.hint("rebalance", "cycle").write.mode("errorifexists").partitionBy("cycle").parquet(landing_dir)


def _run(query, available_now: bool):
    q = query.trigger(availableNow=True).start() if available_now else query.trigger(processingTime="2 minutes").start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- readings table


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    root: str = parse.LANDING_ROOT,
):
    """Keep ``table`` current from the landing stream.

    Each micro-batch is loaded like a batch load: station-folder lines are parsed,
    rejects are written to ``quarantine/batch=<id>`` (overwritten if the batch is
    replayed), and the latest versions are merged with the version guard, rewriting
    only the touched days. The result does not depend on batch boundaries, so by
    default a trigger takes every new file (``files_per_batch`` limits it). Runs until
    caught up (``available_now``) or every two minutes. Returns the streaming query.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        classified = parse.lines_to_load(parse.scan_ndjson(batch, root)).persist()
        rejects = classified.where(~F.col("status").isin("ok", "blank")).select(
            "path", "line_no", "line", F.col("status").alias("reason")
        )
        rejects.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        loadable = classified.where(F.col("status") == "ok").select(*READING_COLUMNS, F.col("trimmed").alias("line"))
        load_plans.upsert_store(spark, table, dedup.dedup_latest(loadable))
        classified.unpersist()

    stream = landing_stream(spark, landing_dir, files_per_batch)
    query = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{checkpoint}/progress")
    return _run(query, available_now)


def stream_rejects(
    spark: SparkSession, landing_dir: str, quarantine: str, checkpoint: str, available_now: bool = True, root: str = parse.LANDING_ROOT
):
    """Append every rejected line, with its reason, to the ``quarantine`` table, once."""
    rejects = parse.reject_lines(parse.scan_ndjson(landing_stream(spark, landing_dir), root))
    query = rejects.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", checkpoint)
    return _run(query, available_now)


def stream_watermarks(
    spark: SparkSession, landing_dir: str, out: str, checkpoint: str, available_now: bool = True, root: str = parse.LANDING_ROOT
):
    """Running newest reading time per station over the landing stream.

    A streaming aggregation keeps one row of state per station; after each batch the
    full (station-sized) result replaces ``out``.
    """
    rows = parse.loadable_readings(parse.scan_ndjson(landing_stream(spark, landing_dir), root))
    marks = rows.groupBy("station").agg(F.max("dt").alias("last_ts"))

    spark.createDataFrame([], marks.schema).write.mode("ignore").parquet(out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = marks.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _run(query, available_now)


def stream_rollup_minute(
    spark: SparkSession,
    landing_dir: str,
    versions: str,
    rollup: str,
    checkpoint: str,
    available_now: bool = True,
    root: str = parse.LANDING_ROOT,
):
    """Per-minute station roll-ups over all time, maintained as lines stream in.

    ``versions`` keeps the latest version of every reading (with its line for
    tie-breaks), partitioned by day. Each batch merges its rows into the touched days
    of ``versions``, then recomputes only the minutes its keys fall in from the merged
    versions and replaces those minutes in ``rollup``; a corrected version therefore
    replaces its earlier contribution. Both tables rewrite only touched days, each in one
    commit, and a batch that is repeated after a crash between the two gives the same.
    """
    kept_versions = store.DayTable(spark, versions, VERSIONS_SCHEMA)
    minute_table = store.DayTable(spark, rollup, MINUTE_SCHEMA, "timestamp")
    for table in (kept_versions, minute_table):
        if not table.version():
            table.publish(1, [])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = parse.loadable_readings(parse.scan_ndjson(batch, root)).select(*READING_COLUMNS, "line").persist()
        days = sorted(r["d"] for r in rows.select(F.to_date("dt").alias("d")).distinct().collect())
        if days:
            old = kept_versions.read([p for p in kept_versions.index() if p["day"] in days]).drop("day")
            kept_versions.commit(_latest_with_line(old.unionByName(rows)).withColumn("day", F.to_date("dt")), days)
            minutes = rows.select(floor_minutes(F.col("dt"), 1).alias("timestamp"), "station").distinct()
            current = kept_versions.read([p for p in kept_versions.index() if p["day"] in days])
            touched = [floor_minutes(current["dt"], 1) == minutes["timestamp"], current["station"] == minutes["station"]]
            fresh = timeseries.rollup(current.join(minutes, touched, "left_semi"), 1).select(*ROLLUP_COLUMNS)
            prior = minute_table.read([p for p in minute_table.index() if p["day"] in days]).drop("day")
            kept = prior.join(minutes, ["timestamp", "station"], "left_anti").select(*ROLLUP_COLUMNS)
            minute_table.commit(kept.unionByName(fresh).withColumn("day", F.to_date("timestamp")), days)
        rows.unpersist()

    stream = landing_stream(spark, landing_dir)
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{checkpoint}/progress")
    return _run(query, available_now)


def _latest_with_line(rows: DataFrame) -> DataFrame:
    """``dedup_latest`` that also keeps the winning row's line."""
    best = F.max(
        F.struct(
            F.col("millis").alias("_r0"), F.col("server_svr_dt").alias("_r1"), F.col("line").alias("_r2"),
            F.struct(*[F.col(c) for c in READING_COLUMNS[2:]]).alias("_row"),
        )
    )
    g = rows.groupBy("station", "dt").agg(best.alias("_b"))
    return g.select("station", "dt", *[F.col(f"_b._row.{c}").alias(c) for c in READING_COLUMNS[2:]], F.col("_b._r2").alias("line"))
