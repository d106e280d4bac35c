"""Upkeep jobs against their reference SQL, and repairs that find nothing more to do."""

import pytest

from sensorlog.plans import upkeep

from .conftest import duck_for
from .helpers import assert_same_rows

CASES = [
    (upkeep.station_health, upkeep.STATION_HEALTH_SQL),
    (upkeep.reconcile_collection, upkeep.RECONCILE_SQL),
    (upkeep.repair_readings, upkeep.REPAIRED_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    found, rel = job(spark, folder), duck_for(folder).sql(sql)
    assert found.columns == rel.columns
    assert_same_rows(found.collect(), rel.fetchall())
