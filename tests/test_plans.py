"""Physical plans: filters reach the scan, partitions are pruned, no Python in hot paths."""
from sensorlog.plans import dashboard

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_pushes_both_bounds_and_prunes_columns(spark, small):
    plan = _plan(dashboard.rollup_week(spark, small))
    assert "GreaterThanOrEqual(dt," in plan and "LessThanOrEqual(dt," in plan
    assert "hum_avg_pct" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert not any(node in plan for node in PYTHON_NODES)
