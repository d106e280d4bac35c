"""Hand-worked cases: parsing edge cases, the load-and-query walk-through, upserts,
mask limits and the sync plan. All lines and values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlog.functions.timestamps import wall_clock_ts
from sensorlog.operators import  parse, reshape, timeseries
from sensorlog.schema import LANDED_LINES_SCHEMA

T = dt.datetime

# Made-up station lines for the walk-through.
WALK_LINES = [
    '{"dt":"2024-03-01T10:06:59-0500","temps_avg_f":10.0,"dir_avg_deg":90,"rain_inc_in":0.5,"node":{"hostname":"wx_a","millis":100}}',
    '{"dt":"2024-03-01T10:07:00-0500","temps_avg_f":20.0,"dir_avg_deg":90,"rain_inc_in":0.25,"node":{"hostname":"wx_a","millis":200}}',
    '{"dt":"2024-03-02T10:05:10-05:00","temps_avg_f":50.0,"dir_avg_deg":350,"rain_inc_in":2.0,"node":{"hostname":"wx_a","millis":400}}',
    '{"dt":"2024-03-02T10:05:10-0500","temps_avg_f":99.0,"dir_avg_deg":0,"rain_inc_in":9.0,"node":{"hostname":"wx_a","millis":300}}',
    '{"dt":"2024-03-02T10:05:40-0500","temps_avg_f":60.0,"dir_avg_deg":10,"rain_inc_in":1.5,"node":{"hostname":"wx_a","millis":500}}',
    '{"dt":"2024-03-02T10:05:20-0500","temps_avg_f":150.0,"dir_avg_deg":180,"node":{"hostname":"wx_b","millis":50}}',
    '{"dt":"2024-03-02T10:07:00-0500","temps_avg_f":"n/a","dir_avg_deg":200,"rain_inc_in":0.0,"node":{"hostname":"wx_b","millis":60}}',
    '{"dt":"2024-03-02T10:08:00-0500","temps_avg_f":',
    '{"dt":"2024-03-02T10:09:00-0500","temps_avg_f":1.0}',
]


def lines_df(spark, lines, path="/landing/wx_a/20240301.txt", landed_at=T(2024, 3, 2, 11, 0)):
    rows = [(path, i + 1, line, landed_at) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_LINES_SCHEMA)


# Made-up lines exercising strict JSON validation.
VALIDITY = [
    ('{"a":1}', True),
    (' \t{"a":1}\r', True),
    ('{"a":1,"a":2}', True),
    ('{"a":1} x', False),
    ('{"a":1}{"b":2}', False),
    ('{"a":1}]', False),
    ('{"a":1},{"b":2}', False),
    ("{'a':1}", False),
    ('{"a":NaN}', False),
    ('[1,2]', False),
    ('"s"', False),
    ('5', False),
    ('{"a":', False),
    ('', False),
    ('{"a":[1,{"b":"]"}]}', True),
    ('{"a":"x]"} ]', False),
]


def test_valid_json_edge_cases(spark):
    df = lines_df(spark, [line for line, _ in VALIDITY])
    kept = {r.line_no for r in parse.valid_json(parse.scan_ndjson(df)).collect()}
    assert kept == {i + 1 for i, (_, ok) in enumerate(VALIDITY) if ok}


@pytest.mark.parametrize(
    "text,want",
    [
        ("2024-03-02T10:05:10-0500", T(2024, 3, 2, 10, 5, 10)),
        ("2024-03-02T10:05:10-05:00", T(2024, 3, 2, 10, 5, 10)),
        ("2024-03-02T10:05:10Z", T(2024, 3, 2, 10, 5, 10)),
        ("2024-03-02 10:05:10", T(2024, 3, 2, 10, 5, 10)),
        ("2024-03-02T10:05", T(2024, 3, 2, 10, 5)),
        ("2024-03-02T10:05:10.123456+01:00", T(2024, 3, 2, 10, 5, 10, 123456)),
        ("03/02/2024 10:05", None),
        ("2024-03-02", None),
        ("2024", None),
        ("2024-02-30T10:00:00", None),
        (" 2024-03-02T10:05:10", None),
        ("", None),
    ],
)
def test_wall_clock_ts(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(wall_clock_ts(F.col("s")).alias("t")).first().t
    assert got == want


def test_numeric_leniency(spark):
    # Made-up line: numbers as strings, fractions in integer fields, junk values.
    line = (
        '{"dt":"2024-03-01T10:00:00","node":{"hostname":"wx_a","millis":"12.5","uptime_seconds":13.5},'
        '"temps_avg_f":"21.5","vel_avg_mph":"n/a","dir_avg_deg":12.7,"lux_avg_lx":true,"pres_avg_pa":1e20,'
        '"rain_inc_count":"7","hum_avg_pct":null,"fw":"1.2"}'
    )
    r = parse.parse_readings(parse.scan_ndjson(lines_df(spark, [line]))).first()
    assert (r.temps_avg_f, r.vel_avg_mph, r.dir_avg_deg, r.lux_avg_lx) == (21.5, None, 13, None)
    assert (r.millis, r.uptime_seconds, r.pres_avg_pa, r.rain_inc_count, r.hum_avg_pct) == (12, 14, None, 7, None)


@pytest.mark.parametrize(
    "metric,kept,masked",
    [
        ("temperature", [-40.0, 140.0], [-40.01, 140.01]),
        ("wind_speed", [-1.0, 60.0], [60.01]),
        ("lux", [-1.0, 3000.0], [3000.01]),
        ("rain_inches", [-1.0, 3.0], [3.01]),
        ("wind_direction", [-1.0, 999.0], []),
    ],
)
def test_mask_limits(spark, metric, kept, masked):
    vals = kept + masked
    df = spark.createDataFrame([(v,) for v in vals], f"{metric} double")
    got = [r[0] for r in timeseries.mask_outliers(df).collect()]
    assert got == kept + [None] * len(masked)


def test_pivot_keeps_case_distinct_stations(spark):
    # Made-up roll-up rows: two station ids that differ only in case are two stations.
    rows = [(T(2024, 3, 1, 10, 0), "wx_a", 1.0, None, None, None, None), (T(2024, 3, 1, 10, 0), "WX_A", 2.0, None, None, None, None)]
    df = spark.createDataFrame(
        rows, "timestamp timestamp_ntz, station string, temperature double, wind_speed double, "
        "wind_direction double, lux double, rain_inches double",
    )
    wide = reshape.select_metric(reshape.pivot_stations(df), "temperature")
    assert wide.columns == ["timestamp", "WX_A_temperature", "wx_a_temperature"]
    assert tuple(wide.first())[1:] == (2.0, 1.0)


def test_pivot_of_a_large_fleet(spark):
    """One column per station and metric, however many stations report; made-up readings."""
    n = 400
    df = spark.range(n).select(
        F.lit(T(2024, 3, 2)).cast("timestamp_ntz").alias("timestamp"), F.format_string("wx_%04d", "id").alias("station"),
        F.when(F.col("id") > 0, F.col("id").cast("double")).alias("temperature"),
        *[F.lit(None).cast("double").alias(m) for m in ("wind_speed", "wind_direction", "lux", "rain_inches")],
    )
    silent = df.where("station = 'wx_0000'").withColumn("timestamp", F.lit(T(2024, 3, 3)).cast("timestamp_ntz"))
    wide = reshape.pivot_stations(df.unionByName(silent))
    assert wide.columns[1:3] == ["wx_0000_temperature", "wx_0001_temperature"] and len(wide.columns) == 1 + 5 * n
    rows = wide.collect()
    assert len(rows) == 1  # the bucket without any value is dropped
    assert list(rows[0])[1:] == [None, *map(float, range(1, n)), *[None] * (4 * n)]
    chosen = reshape.select_metric(wide, "temperature")
    assert chosen.columns == wide.columns[: 1 + n] and list(chosen.first())[1:] == list(rows[0])[1 : 1 + n]


def test_lines_to_load_are_spread_and_kept_once(spark):
    """A table whose text all lies in one of many splits is dealt out; each text is held once."""
    rows = lines_df(spark, WALK_LINES * 20).withColumn("line_no", (F.monotonically_increasing_id() % 1009).cast("int"))
    uneven = rows.repartition(8, F.lit(0))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = parse.lines_to_load(parse.scan_ndjson(uneven))
        found = kept.select("status", "line", "trimmed", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 20 * len(WALK_LINES) and len({r.task for r in found}) > 1
    assert all((r.line is None) == (r.status == "ok") and (r.trimmed is None) != (r.status == "ok") for r in found)
