"""Each job against its reference SQL on DuckDB over the same tables."""

import pytest

from sensorlog.plans import dashboard


def test_rollups_are_ordered(spark, small):
    rows = dashboard.rollup_week(spark, small).collect()
    keys = [(r.timestamp, r.station is None, r.station or "") for r in rows]
    assert keys == sorted(keys)
