"""Results must not move with the session's time zone, and patterns must match whole texts."""

import pytest
from pyspark.sql import functions as F

from sensorlog.functions.timestamps import ISO_LOCAL_PATTERN
from sensorlog.operators.stats import sigma_clip
from sensorlog.plans import dashboard


@pytest.mark.parametrize("query", [dashboard.trailing_window, dashboard.rollup_day, dashboard.export_records])
def test_windows_and_exports_ignore_the_session_zone(spark, small, query):
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = query(spark, small)
            results.append(sorted(map(str, rows.select([F.col(f"`{c}`").cast("string") for c in rows.columns]).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] and results[0] == results[1] == results[2]


def test_a_time_with_a_line_end_is_not_a_time(spark):
    texts = spark.createDataFrame([("2024-03-02T10:05:10",), ("2024-03-02T10:05:10\n",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(ISO_LOCAL_PATTERN)).collect()] == [True, False]


def test_a_constant_station_keeps_its_values(spark, small):
    rows = spark.createDataFrame([("a", 0.1)] * 3 + [("b", float(i % 3)) for i in range(30)] + [("b", 900.0)], "station string, temps_avg_f double")
    got = {r.station: (r.kept, r.removed) for r in sigma_clip(rows).collect()}
    assert got == {"a": (3, 0), "b": (30, 1)}
