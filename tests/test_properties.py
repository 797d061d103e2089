"""Generated rows checked against brute-force Python models of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedmart.operators.dedup import keep_first

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

lines = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 50),
                           st.one_of(st.none(), st.text(max_size=3))), max_size=40)


@SETTINGS
@given(rows=lines, parts=st.integers(1, 5))
def test_keep_first_equals_the_brute_force_pick(spark, rows, parts):
    numbered = [(k, t, p, i, v) for i, (k, t, p, v) in enumerate(rows)]
    df = spark.createDataFrame(numbered, "k int, t int, p int, i int, v string").repartition(parts)
    got = {r["k"]: (r["t"], r["p"], r["i"], r["v"]) for r in keep_first(df, ["k"], ["t", "p", "i"]).collect()}
    want = {}
    for k, t, p, i, v in sorted(numbered, key=lambda r: (r[1], r[2], r[3])):
        want.setdefault(k, (t, p, i, v))
    assert got == want


T0 = dt.datetime(2020, 6, 1)
T1 = dt.datetime(2020, 6, 2)
keys = st.sampled_from(["a", "b", "c", "d", "e", "f"])
statuses = st.one_of(st.none(), st.booleans())


def _dataset(uuid, status, n):
    return (uuid, f"name{n}", n, "title", T0, status, float(n), n)
