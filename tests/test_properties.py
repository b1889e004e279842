"""Property checks of the arithmetic rules against plain Python."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from shockpanel.functions import div, pct_change

finite = st.one_of(st.none(), st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), st.just(0.0))


def python_div(a, b):
    if a is None or b is None:
        return None
    if b != 0:
        return a / b
    if a > 0:
        return math.inf
    if a < 0:
        return -math.inf
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(finite, finite), min_size=1, max_size=200))
def test_div_and_pct_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double")
    rows = df.select("a", "b", div("a", "b").alias("d"), pct_change("a", "b").alias("p")).collect()
    for r in rows:
        expected = python_div(r.a, r.b)
        assert (r.d is None and expected is None) or r.d == expected or math.isclose(r.d, expected)
        change = None if r.a is None or r.b is None else python_div(r.b - r.a, r.a)
        pct = None if change is None else change * 100.0
        assert (r.p is None and pct is None) or r.p == pct or math.isclose(r.p, pct)
