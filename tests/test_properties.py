"""Laws of the load: any batch split gives the same table; keys stay unique."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st


def _line(station, minute, millis, temp):
    return (
        f'{{"dt":"2024-03-0{1 + minute // 60}T10:{minute % 60:02d}:00-0500","temps_avg_f":{temp},'
        f'"node":{{"hostname":"{station}","millis":{millis}}}}}'
    )


# Made-up lines: repeated readings, corrected versions with higher and lower millis,
# exact repeats and a malformed line. No key has two different lines with equal millis.
POOL = [
    _line("wx_a", 1, 10, 1.0),
    _line("wx_a", 1, 12, 1.5),
    _line("wx_a", 1, 11, 9.0),
    _line("wx_a", 2, 20, 2.0),
    _line("wx_a", 2, 20, 2.0),
    _line("wx_b", 1, 5, 3.0),
    _line("wx_b", 61, 6, 4.0),
    _line("wx_b", 61, 7, 4.5),
    '{"dt":"2024-03-01T10:05:00","temps_avg_f":',
]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31)),
            st.integers(min_value=-14, max_value=14),
            st.integers(min_value=0, max_value=59),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_offsets_never_change_wall_clock_time(spark, stamps):
    from pyspark.sql import functions as F

    from sensorlog.functions.timestamps import wall_clock_ts

    rows = []
    for i, (t, hours, minutes) in enumerate(stamps):
        base = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "")
        sign = "-" if hours < 0 else "+"
        for text in (base, base + "Z", f"{base}{sign}{abs(hours):02d}{minutes:02d}", f"{base}{sign}{abs(hours):02d}:{minutes:02d}", base.replace("T", " ")):
            rows.append((i, text))
    df = spark.createDataFrame(rows, "i int, s string").select("i", wall_clock_ts(F.col("s")).alias("w"))
    got = {}
    for r in df.collect():
        got.setdefault(r.i, set()).add(r.w)
    for i, (t, _, _) in enumerate(stamps):
        assert got[i] == {t}
