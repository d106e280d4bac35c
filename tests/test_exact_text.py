"""Markup and JSON are read as they are written. All lines and pages here are made up."""

import datetime as dt

from sensorlog.functions.json import inner_path, inner_texts
from sensorlog.operators import parse, reshape
from pyspark.sql import functions as F


def test_members_keep_their_json_text(spark):
    cases = {
        '{"node":{"hostname":{"b":1,"a":2}}}': '{"b":1,"a":2}',
        '{"node" : {"x":[1,{"hostname":3}], "hostname" : 1.50 }}': "1.50",
        '{"hostname":7,"node":{"node":{"hostname":1},"hostname":[1, "}" ,2e3]}}': '[1, "}" ,2e3]',
        '{"node":{"hostname":1},"node":{"hostname":true,"ip":"\\\\"}}': "true",
        '{"a":"\\"node\\":{\\"hostname\\":5}","node":{"hostname":-0}}': "-0",
        '{"node":{"hostname":1,"hostname":2.0}}': "2.0",
        '{"node":[{"hostname":1}]}': None,
    }
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "line string, expected string")
    got = rows.select("line", "expected", inner_texts(F.col("line"))[inner_path("node.hostname")].alias("text")).collect()
    assert [(r.line, r.text) for r in got] == [(r.line, r.expected) for r in got]
    lines = [(f"/landing/wx_a/{i}.txt", 1, k) for i, k in enumerate(cases)]
    parsed = parse.parse_readings(spark.createDataFrame(lines, "path string, line_no int, line string"))
    assert {r.path: r.hostname for r in parsed.collect()} == {p: cases[k] for p, _, k in lines}


def test_silent_stations_have_series(spark):
    at = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    schema = "timestamp timestamp_ntz, station string, temperature double, wind_speed double, wind_direction double, lux double, rain_inches double"
    rows = [(at[0], "a", 50.0, 1.0, 2.0, 3.0, 0.0), (at[2], "a", 51.0, None, 2.0, 3.0, 0.0), (at[1], "b", None, None, None, None, None),
            (at[3], "b", 500.0, None, None, None, None), (at[1], None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    series = {r.series: r for r in reshape.series_arrays(spark.createDataFrame(rows + [(at[1], "c", None, None, None, None, None)], schema)).collect()}
    assert len(series) == 15 and all(r.x == [at[0], at[2], at[3]] for r in series.values())
    assert series["a_temperature"].y == [50.0, 51.0, None] and series["a_wind_speed"].y == [1.0, None, None]
    assert series["b_temperature"].y == series["c_lux"].y == [None] * 3
    assert reshape.series_arrays(spark.createDataFrame([], schema)).count() == 0
