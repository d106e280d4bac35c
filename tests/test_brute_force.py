"""Queries without reference SQL, checked against straightforward Python versions."""

import math

import numpy as np
import pandas as pd

from sensorlog.operators import parse
from sensorlog.plans import dashboard, reports, streams
from sensorlog.sources.tables import read_table


def _readings(spark, folder):
    return read_table(spark, folder, "readings").toPandas()


def test_sigma_clip_matches_loop(spark, odd):
    got = {r.station: r for r in reports.sigma_clip_outliers(spark, odd).collect()}
    df = _readings(spark, odd)
    df = df[df.station.notna() & df.temps_avg_f.notna()]
    for station, g in df.groupby("station"):
        x = g.temps_avg_f.to_numpy()
        keep = np.ones(len(x), bool)
        while True:
            m, s = x[keep].mean(), x[keep].std()
            nxt = keep & (np.abs(x - m) <= 3 * s)
            if nxt.sum() == keep.sum():
                break
            keep = nxt
        r = got[station]
        assert (r.kept, r.removed) == (int(keep.sum()), int((~keep).sum()))
        assert math.isclose(r.mean_f, x[keep].mean(), rel_tol=1e-9)
        assert math.isclose(r.std_f, x[keep].std(), rel_tol=1e-9, abs_tol=1e-12)


def test_quantile_ranks_within_one_percent(spark, odd):
    got = {r.station: r for r in reports.approx_metric_quantiles(spark, odd).collect()}
    df = _readings(spark, odd)
    df = df[df.station.notna() & df.temps_avg_f.notna()]
    for station, g in df.groupby("station"):
        v = np.sort(g.temps_avg_f.to_numpy())
        n = len(v)
        r = got[station]
        assert r.n == n
        for q, val in ((0.5, r.p50_f), (0.95, r.p95_f)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i in range(n) if v[i] == val]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_ips_within_bounds(spark, odd):
    got = {r.station: r for r in reports.approx_distinct_ips(spark, odd).collect()}
    df = _readings(spark, odd)
    df = df[df.station.notna() & df.node_ip.notna()]
    for station, g in df.groupby("station"):
        exact = g.node_ip.nunique()
        r = got[station]
        assert r.readings == len(g)
        assert abs(r.ips - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_calibration_matches_numpy(spark, small):
    got = {r.station: r for r in reports.sensor_calibration(spark, small).collect()}
    df = _readings(spark, small)
    df = df[df.station.notna() & df.temps_avg_f.notna() & df.tempb_avg_f.notna() & df.temps_avg_f.between(-40, 140)]
    for station, g in df.groupby("station"):
        x, y = g.temps_avg_f.to_numpy(), g.tempb_avg_f.to_numpy()
        r = got[station]
        assert r.n == len(g)
        if len(g) < 2 or np.all(x == x[0]):
            assert r.slope is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-6, abs_tol=1e-6)


def test_late_gate_matches_cycle_by_cycle(spark, small):
    got = sorted((r.path, r.line_no) for r in streams.late_gate_stream(spark, small).collect())
    lines = read_table(spark, small, "landed_lines")
    rows = parse.classify_lines(parse.scan_ndjson(lines, keep=["landed_at"])).where("status = 'ok'")
    rows = rows.select("path", "line_no", "station", "dt", "landed_at").toPandas()
    marks = {r.station: r.last_ts for r in dashboard.station_watermarks(spark, small).collect() if r.station is not None}
    marks = {k: (pd.Timestamp(v) if v is not None else None) for k, v in marks.items()}
    want = []
    for _, cycle in rows.sort_values("landed_at").groupby("landed_at", sort=True):
        passed = {}
        for r in cycle.itertuples():
            m = marks.get(r.station)
            if m is None or r.dt > m:
                want.append((r.path, r.line_no))
                passed[r.station] = max(passed.get(r.station, r.dt), r.dt)
        for s, t in passed.items():
            marks[s] = t if marks.get(s) is None else max(marks[s], t)
    assert got == sorted(want)


def test_series_arrays_align(spark, small):
    rows = dashboard.series_arrays(spark, small).collect()
    series = {r.series: r for r in rows}
    chart = {(r.timestamp, r.station): r.value for r in dashboard.dashboard_series(spark, small, "temperature", "week").collect()}
    axis = sorted({t for t, _ in chart})
    for r in rows:
        assert r.x == axis and len(r.y) == len(r.x)
        if r.metric == "temperature":
            assert r.y == [chart.get((t, r.station)) for t in axis]
    assert len(series) == len(rows)


def test_export_records_round_trip(spark, small):
    import json

    got = dashboard.export_records(spark, small).collect()
    rolled = {(r.timestamp, r.station): r for r in dashboard.rollup_week(spark, small).collect() if r.station is not None}
    assert len(got) == len(rolled)
    for r in got:
        rec = json.loads(r.record)
        assert set(rec) == {"timestamp", "station", "temperature", "wind_speed", "wind_direction", "lux", "rain_inches"}
        src = rolled[(r.timestamp, r.station)]
        for k in ("temperature", "wind_speed", "wind_direction", "lux", "rain_inches"):
            assert (rec[k] is None) == (src[k] is None)
            if rec[k] is not None:
                assert math.isclose(rec[k], src[k], rel_tol=1e-9)


def test_ingest_lag_matches_python(spark, small):
    got = {r.station: r for r in reports.ingest_lag(spark, small).collect()}
    lines = read_table(spark, small, "landed_lines")
    rows = parse.loadable_readings(parse.scan_ndjson(lines, keep=["landed_at"])).select("station", "dt", "landed_at").toPandas()
    rows["lag"] = (rows.landed_at - rows.dt).dt.total_seconds()
    for station, g in rows.groupby("station"):
        r = got[station]
        v = np.sort(g.lag.to_numpy())
        assert r.lines == len(v) and r.min_lag_s == v[0] and r.max_lag_s == v[-1]
        assert r.late_lines == int((v > 3600).sum())
        for q, val in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s)):
            ranks = [i + 1 for i in range(len(v)) if v[i] == val]
            assert ranks and min(abs(k - math.ceil(q * len(v))) for k in ranks) <= 0.01 * len(v) + 1
