"""Text landing folders, chart titles and the metric catalogue."""

import os
import tempfile

from pyspark.sql import functions as F

from sensorlog.operators import reshape


def test_chart_titles(spark):
    df = spark.createDataFrame([("week", "wind_speed"), ("day", "temperature")], "r string, m string")
    assert [r.t for r in df.select(reshape.chart_title(F.col("r"), F.col("m")).alias("t")).collect()] == [
        "Week — Wind Speed",
        "Day — Temperature",
    ]


def test_metric_labels_with_fallbacks(spark):
    df = spark.createDataFrame([("lux",), ("speed",)], "metric string")
    got = {r.metric: r for r in reshape.label_metrics(df).collect()}
    assert (got["lux"].axis_label, got["lux"].gauge_min, got["lux"].gauge_max) == ("Light Level (lx)", 0.0, 2000.0)
    assert (got["speed"].axis_label, got["speed"].gauge_label, got["speed"].gauge_max) == ("Value", "speed", 100.0)
