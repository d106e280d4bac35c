"""Loading the landing zone into the stored readings table, and the hourly history.

The library functions here work on a table path in place (``load_landing``,
``upsert_store``, ``refresh_hourly``). The jobs named after queries take a folder of
tables; since that folder is read-only input, they merge into a new table under the
session's shared folder that is based on its ``readings``: days that a job does not change
are read where they are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..functions.timestamps import floor_hour
from ..operators import dedup, merge, parse, timeseries
from ..schema import READING_COLUMNS, rollup_schema
from ..session import scratch_path
from ..sources import landing, store
from ..sources.tables import read_table, table_path

HOURLY_SCHEMA = rollup_schema(StructField("readings", LongType()))
HOURLY_COLUMNS = HOURLY_SCHEMA.names[:-1]


# ---------------------------------------------------------------- in-place operations


def upsert_store(spark: SparkSession, path: str, source: DataFrame, guarded: bool = True, chunks: list[str] = ()) -> list:
    """Merge ``source`` (one row per key) into the table at ``path``; returns the days
    rewritten.

    Stored rows meet the batch by their ``dt``, whatever ``day`` they are filed under, and only
    partitions whose times reach into the batch's days are opened. Only days that a row
    enters or leaves are written, in one commit with the note that ``chunks`` are loaded, so
    a repeated batch writes nothing.
    """
    table = store.DayTable(spark, path)
    days = merge.touched_days(source)
    changed, merged = [], None
    if days:
        near = table.read(table.partitions_near(days))
        merged = merge.merge_readings(near, source, guarded=guarded, flag_changes=True).persist(StorageLevel.MEMORY_AND_DISK)
        changed = [r["d"] for r in merged.select(F.explode("_days").alias("d")).distinct().collect()]
    dated = sorted(d for d in changed if d is not None)
    if changed:
        rewritten = F.coalesce(F.col("day").isin(dated), F.lit(None in changed))
        table.commit(merged.where(rewritten), changed, chunks)
    elif chunks:
        table.commit(None, [], chunks)
    if merged is not None:
        merged.unpersist()
    return dated


def load_landing(
    spark: SparkSession, path: str, lines: DataFrame, quarantine: str, root: str = parse.LANDING_ROOT, chunks: list[str] = ()
) -> dict:
    """Load landed lines (``path, line_no, line``) into the table at ``path``.

    Selects station-folder log files, validates and parses each line once, appends
    the rejects that ``quarantine`` does not hold yet to it with their reason, keeps the latest version of every
    key and merges it with the version guard. Safe to rerun: a second load of the same
    lines changes nothing. ``chunks`` names what the lines came from, for the table's ledger.
    Returns the touched days.
    """
    scanned = parse.scan_ndjson(lines, root)
    classified = parse.lines_to_load(scanned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = classified.where(~F.col("status").isin("ok", "blank")).select(
            "path", "line_no", "line", F.col("status").alias("reason")
        )
        if store.exists(spark, quarantine):
            known = spark.read.schema(rejects.schema).parquet(quarantine).select("path", "line_no")
            rejects = rejects.join(known, ["path", "line_no"], "left_anti").select(*rejects.columns)
        rejects.write.mode("append").parquet(quarantine)
        loadable = classified.where(F.col("status") == "ok").select(*READING_COLUMNS, F.col("trimmed").alias("line"))
        days = upsert_store(spark, path, dedup.dedup_latest(loadable), chunks=chunks)
    finally:
        classified.unpersist()
    return {"touched_days": days}


def load_new_chunks(spark: SparkSession, path: str, landing_dir: str, quarantine: str, root: str = parse.LANDING_ROOT) -> dict:
    """Load the chunks of a landing zone that the table's ledger does not name yet.

    A chunk is noted in the commit that loads it, so an interrupted load is repeated whole and
    a finished one never: without new chunks no line is read. Returns the touched days and
    the ``chunks`` loaded.
    """
    known = store.DayTable(spark, path).loaded_chunks()
    chunks = sorted(set(landing.landed_chunks(spark, landing_dir)) - known)
    if not chunks:
        return {"touched_days": [], "chunks": []}
    lines = landing.read_landing(spark, landing_dir, chunks)
    return {**load_landing(spark, path, lines, quarantine, root, chunks), "chunks": chunks}


def load_log_folder(spark: SparkSession, path: str, folder: str, quarantine: str) -> dict:
    """Load a folder tree of log text files, as copied from a collector, into the table at ``path``.

    Reads every ``.txt`` file at any depth below a station's folder (``wx_...``) and leaves it as
    it is. The table is created if it is missing. Loading the folder again changes nothing.
    """
    store.create_store(spark, path)
    return load_landing(spark, path, landing.read_text_landing(spark, folder), quarantine)


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """All-time hourly roll-up per station (NULL station its own group), with counts."""
    return (
        readings.where(F.col("dt").isNotNull())
        .groupBy(floor_hour(F.col("dt")).alias("timestamp"), F.col("station"))
        .agg(*timeseries.metric_aggregates(), F.count(F.lit(1)).alias("readings"))
    )


def hourly_table(spark: SparkSession, path: str) -> store.DayTable:
    """The stored hourly roll-up at ``path``; ``day`` is the date of the bucket."""
    return store.DayTable(spark, path, HOURLY_SCHEMA, "timestamp")


def write_hourly(rows: DataFrame, path: str) -> None:
    """Create an hourly table that holds ``rows``."""
    store.write_store(rows.withColumn("day", F.to_date("timestamp")), path, HOURLY_SCHEMA, "timestamp")


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return hourly_table(spark, path).read().select(*HOURLY_COLUMNS)


def refresh_hourly(spark: SparkSession, hourly_path: str, table_path_: str, changed_keys: DataFrame) -> None:
    """Recompute the hourly buckets that ``changed_keys`` (``station, dt``) fall in.

    Touched buckets are recomputed from the loaded table, not adjusted by the batch,
    so replaced versions leave no trace. Only the days of touched buckets are read
    and rewritten, in one commit; all other buckets keep their stored values.
    """
    buckets = (
        changed_keys.where(F.col("station").isNotNull() & F.col("dt").isNotNull())
        .select(floor_hour(F.col("dt")).alias("timestamp"), "station")
        .distinct()
    )
    days = sorted(r["d"] for r in buckets.select(F.to_date("timestamp").alias("d")).distinct().collect())
    if not days:
        return
    readings = store.DayTable(spark, table_path_)
    table = readings.read(readings.partitions_near(days)).where(merge.on_dates(days))
    fresh = hourly_rollup(table.join(buckets, [floor_hour(table["dt"]) == buckets["timestamp"], table["station"] == buckets["station"]], "left_semi"))
    hourly = hourly_table(spark, hourly_path)
    old = hourly.read([p for p in hourly.index() if p["day"] in days]).select(*HOURLY_COLUMNS)
    kept = old.join(buckets, (old["timestamp"] == buckets["timestamp"]) & old["station"].eqNullSafe(buckets["station"]), "left_anti")
    hourly.commit(kept.unionByName(fresh).withColumn("day", F.to_date("timestamp")), days)


# ---------------------------------------------------------------- jobs over a tables folder


def based_on_readings(spark: SparkSession, tables_dir: str) -> str:
    """A new table that starts with the ``readings`` of a tables folder, without a copy."""
    path = scratch_path(spark, "readings")
    store.base_store(spark, path, table_path(tables_dir, "readings"))
    return path


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    scanned = parse.scan_ndjson(read_table(spark, tables_dir, "landed_lines"))
    return dedup.dedup_latest(parse.parse_readings(scanned, keep_line=True))


def create_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the stored table if missing; an existing table is left untouched."""
    return store.create_store(spark, table_path(tables_dir, "readings"))


def upsert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain merge of the landing zone's latest versions: matched rows overwritten."""
    path = based_on_readings(spark, tables_dir)
    upsert_store(spark, path, _batch(spark, tables_dir), guarded=False)
    return store.read_store(spark, path)


def upsert_readings_guarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version-guarded merge: a stored row is replaced only by a version at least as new."""
    path = based_on_readings(spark, tables_dir)
    upsert_store(spark, path, _batch(spark, tables_dir), guarded=True)
    return store.read_store(spark, path)


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing zone into (a copy of) the stored table; rejects quarantined."""
    path = based_on_readings(spark, tables_dir)
    lines = read_table(spark, tables_dir, "landed_lines")
    load_landing(spark, path, lines, scratch_path(spark, "quarantine"))
    return store.read_store(spark, path)


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys that occur in more than one row."""
    return merge.key_violations(read_table(spark, tables_dir, "readings"))


KEY_VIOLATIONS_SQL = """
SELECT station, dt, count(*) AS n FROM readings
WHERE station IS NOT NULL AND dt IS NOT NULL GROUP BY station, dt HAVING count(*) > 1
"""


def hourly_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Materialise the all-time hourly roll-up, partitioned by day."""
    out = out or scratch_path(spark, "hourly")
    write_hourly(hourly_rollup(read_table(spark, tables_dir, "readings")), out)
    return read_hourly(spark, out)


HOURLY_HISTORY_SQL = """
SELECT date_trunc('hour', dt) AS timestamp, station,
       avg(temps_avg_f) AS temperature, avg(vel_avg_mph) AS wind_speed,
       avg(dir_avg_deg) AS wind_direction, avg(lux_avg_lx) AS lux,
       sum(rain_inc_in) AS rain_inches, count(*) AS readings
FROM readings WHERE dt IS NOT NULL GROUP BY ALL
"""


def incremental_rollup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing zone, then recompute only the hourly buckets the load touched."""
    path = based_on_readings(spark, tables_dir)
    hourly = scratch_path(spark, "hourly")
    write_hourly(hourly_rollup(store.read_store(spark, path)), hourly)
    lines = read_table(spark, tables_dir, "landed_lines")
    scanned = parse.scan_ndjson(lines)
    changed = parse.loadable_readings(scanned).select("station", "dt")
    load_landing(spark, path, lines, scratch_path(spark, "quarantine"))
    refresh_hourly(spark, hourly, path, changed)
    return read_hourly(spark, hourly)


def merge_sql_over(lines_sql: str, guarded: bool) -> str:
    """Reference SQL of the merged table when the landing zone is ``lines_sql``."""
    from . import ingest

    dedup = ingest.DEDUP_LATEST_SQL.replace("FROM landed_lines", f"FROM {lines_sql}")
    return _merge_sql(guarded, dedup)


def _merge_sql(guarded: bool, dedup_sql: str | None = None) -> str:
    from . import ingest

    dedup_sql = dedup_sql or ingest.DEDUP_LATEST_SQL
    take = "t._t IS NULL OR (s._s IS NOT NULL" + (
        " AND s.millis IS NOT NULL AND (t.millis IS NULL OR s.millis >= t.millis))" if guarded else ")"
    )
    cols = ",\n       ".join(f"CASE WHEN {take} THEN s.{c} ELSE t.{c} END AS {c}" for c in READING_COLUMNS)
    return f"""
WITH src AS (SELECT *, true AS _s FROM ({dedup_sql}) WHERE station IS NOT NULL AND dt IS NOT NULL),
t AS (SELECT *, true AS _t FROM readings)
SELECT {cols},
       CASE WHEN {take} THEN CAST(s.dt AS DATE) ELSE t.day END AS day
FROM t FULL OUTER JOIN src s ON t.station = s.station AND t.dt = s.dt
"""


CREATE_READINGS_SQL = "SELECT * FROM readings"
PLAIN_UPSERT_SQL = _merge_sql(guarded=False)
GUARDED_UPSERT_SQL = _merge_sql(guarded=True)
LOADED_HOURLY_SQL = HOURLY_HISTORY_SQL.replace("FROM readings", f"FROM ({GUARDED_UPSERT_SQL})")
