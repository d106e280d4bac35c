"""Landing-zone jobs: select, validate, parse, quarantine and deduplicate raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE
from ..operators import dedup, parse
from ..session import scratch_path
from ..sources.tables import read_table


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.scan_ndjson(read_table(spark, tables_dir, "landed_lines"))


def scan_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the station folders' log files, duplicates kept."""
    return _scanned(spark, tables_dir)


SCAN_NDJSON_SQL = r"""
SELECT path, line_no, line FROM landed_lines
WHERE regexp_full_match(path, '/landing/wx_[^/]*/(.*/)?[^/]*\.txt')
"""


def valid_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines holding one strict JSON object, trimmed."""
    return parse.valid_json(_scanned(spark, tables_dir))


def wall_clock_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``dt`` text of every valid line and its wall-clock time, offset discarded."""
    return parse.wall_clock(_scanned(spark, tables_dir))


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line as ``path, line_no`` and the 30 typed reading columns."""
    return parse.parse_readings(_scanned(spark, tables_dir))


def reject_lines(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine lines that cannot become readings, with a reason.

    The rejects are appended to the quarantine table at ``quarantine`` (a new scratch
    folder by default) and the result is read back from it.
    """
    quarantine = quarantine or scratch_path(spark, "quarantine")
    parse.reject_lines(_scanned(spark, tables_dir)).write.mode("append").parquet(quarantine)
    return spark.read.parquet(quarantine)


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``(station, dt)`` among the parsed lines: the latest version."""
    parsed = parse.parse_readings(_scanned(spark, tables_dir), keep_line=True)
    return dedup.dedup_latest(parsed)


# Reference SQL for the parse chain. Validity is DuckDB's json_valid on the trimmed line
# restricted to objects; fields follow the same lenient rules as the Spark parser.
_WS = WHITESPACE.replace("'", "''")
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TS = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)(Z|[+-][0-9]{2}:?[0-9]{2})?"

VALID_LINES_SQL = f"""
WITH s AS ({SCAN_NDJSON_SQL}),
t AS (SELECT path, line_no, trim(line, '{_WS}') AS line FROM s)
SELECT path, line_no, line FROM t
WHERE line LIKE '{{%' AND json_valid(line) AND json_type(line) = 'OBJECT'
"""


def _ts_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_TS}') THEN TRY_CAST(regexp_extract({expr}, '{_TS}', 1) || ' ' || "
        f"regexp_extract({expr}, '{_TS}', 2) AS TIMESTAMP) END"
    )


WALL_CLOCK_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
d AS (SELECT path, line_no, CASE WHEN json_type(line, '$.dt') = 'VARCHAR' THEN json_extract_string(line, '$.dt') END AS dt_text FROM v)
SELECT path, line_no, dt_text, {_ts_sql('dt_text')} AS wall_ts FROM d
"""


def _num_sql(path: str) -> str:
    s = f"json_extract_string(line, '$.{path}')"
    return f"CASE WHEN regexp_full_match({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) END"


def _int_sql(path: str, typ: str) -> str:
    s = f"json_extract_string(line, '$.{path}')"
    return (
        f"CASE WHEN regexp_full_match({s}, '{_DEC}') THEN "
        f"TRY_CAST(round_even(TRY_CAST(TRY_CAST({s} AS DOUBLE) AS DECIMAL(38,6)), 0) AS {typ}) END"
    )


def _parse_select_sql() -> str:
    from ..schema import READING_FIELDS
    from pyspark.sql import types as T

    cols = []
    for name, dtype, path in READING_FIELDS:
        if isinstance(dtype, T.TimestampNTZType):
            cols.append(f"{_ts_sql(f'json_extract_string(line, {chr(39)}$.{path}{chr(39)})')} AS {name}")
        elif isinstance(dtype, T.DoubleType):
            cols.append(f"{_num_sql(path)} AS {name}")
        elif isinstance(dtype, T.IntegerType):
            cols.append(f"{_int_sql(path, 'INTEGER')} AS {name}")
        elif isinstance(dtype, T.LongType):
            cols.append(f"{_int_sql(path, 'BIGINT')} AS {name}")
        else:
            cols.append(f"json_extract_string(line, '$.{path}') AS {name}")
    return ",\n       ".join(cols)


PARSE_READINGS_SQL = f"""
SELECT path, line_no,
       {_parse_select_sql()}
FROM ({VALID_LINES_SQL})
"""

REJECT_LINES_SQL = f"""
WITH s AS ({SCAN_NDJSON_SQL}),
p AS (SELECT path, line_no, station, dt FROM ({PARSE_READINGS_SQL}))
SELECT s.path, s.line_no, s.line,
       CASE WHEN p.path IS NULL THEN 'invalid_json' WHEN p.station IS NULL THEN 'null_station' ELSE 'null_dt' END AS reason
FROM s LEFT JOIN p USING (path, line_no)
WHERE trim(s.line, '{_WS}') <> '' AND (p.path IS NULL OR p.station IS NULL OR p.dt IS NULL)
"""

DEDUP_LATEST_SQL = f"""
WITH p AS (SELECT r.*, v.line FROM ({PARSE_READINGS_SQL}) r JOIN ({VALID_LINES_SQL}) v USING (path, line_no)),
k AS (SELECT *, row_number() OVER (PARTITION BY station, dt
        ORDER BY millis DESC NULLS LAST, server_svr_dt DESC NULLS LAST, line DESC) AS rn FROM p)
SELECT * EXCLUDE (path, line_no, line, rn) FROM k WHERE rn = 1
"""

CONFLICTING_VERSIONS_SQL = f"""
WITH p AS (SELECT r.*, v.line FROM ({PARSE_READINGS_SQL}) r JOIN ({VALID_LINES_SQL}) v USING (path, line_no)
           WHERE station IS NOT NULL AND dt IS NOT NULL)
SELECT station, dt, count(*) AS copies, count(DISTINCT line) AS distinct_lines,
       count(DISTINCT millis) AS distinct_millis, min(millis) AS min_millis, max(millis) AS max_millis
FROM p GROUP BY station, dt HAVING count(*) > 1
"""

FEED_HOSTNAME_AUDIT_SQL = f"""
WITH p AS (SELECT path, hostname FROM ({PARSE_READINGS_SQL}) WHERE hostname IS NOT NULL)
SELECT f.station, p.hostname, count(*) AS lines, p.hostname = f.station AS matches
FROM p JOIN (SELECT DISTINCT station FROM stations) f ON starts_with(p.path, '/landing/' || f.station || '/')
GROUP BY f.station, p.hostname
"""
