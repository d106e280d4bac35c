"""Climate jobs against their reference SQL, and the ends of the heaviest stretches of rain."""

import datetime as dt

import pytest

from sensorlog.operators import climate as operators
from sensorlog.plans import climate

from .conftest import duck_for
from .helpers import assert_same_rows

CASES = [
    (climate.wind_rose, climate.WIND_ROSE_SQL),
    (climate.monthly_climate_report, climate.MONTHLY_CLIMATE_SQL),
    (climate.peak_rainfall, climate.PEAK_RAIN_TOTALS_SQL),
    (climate.sensor_dropouts, climate.SENSOR_DROPOUTS_SQL),
    (climate.gap_filled_history, climate.GAP_FILLED_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    found, rel = job(spark, folder), duck_for(folder).sql(sql)
    assert [c for c in found.columns if c != "window_end"] == rel.columns
    assert_same_rows(found.select(*rel.columns).collect(), rel.fetchall())


def test_stretches_of_rain_cross_midnight_and_exclude_their_start(spark):
    # Made-up readings.
    at = lambda day, hour, minute: dt.datetime(2024, 1, day, hour, minute)
    rows = [("a", at(1, 23, 50), 0.5), ("a", at(2, 0, 4), 0.25), ("a", at(2, 0, 5), 0.125), ("a", at(2, 23, 50), 1.0), ("b", at(1, 0, 0), 0.0), ("c", at(1, 0, 0), 9.0)]
    got = operators.peak_rainfall(spark.createDataFrame(rows, "station string, dt timestamp_ntz, rain_inc_in double")).collect()
    peaks = {(r.station, r.duration_min): (r.rain_in, r.window_end) for r in got}
    last = at(2, 23, 50)
    assert peaks == {
        ("a", 15): (1.0, last), ("a", 60): (1.0, last), ("a", 360): (1.0, last), ("a", 1440): (1.375, last),
        **{("b", m): (0.0, None) for m in operators.RAIN_MINUTES},
    }
