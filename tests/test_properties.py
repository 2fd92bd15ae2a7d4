"""Property tests: the summary equals a direct computation for arbitrary columns."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabulon.operators.summary import numeric_summary
from tests.conftest import close

values = st.lists(
    st.one_of(
        st.none(),
        st.just(float("nan")),
        st.just(0.0),
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
        st.integers(min_value=-1000, max_value=1000).map(float),
    ),
    max_size=30,
)


def direct(xs, nulls):
    xs = [0.0 if x is None else x for x in xs] if nulls == "zero" else [x for x in xs if x is not None]
    n = len(xs)
    finite = [x for x in xs if not math.isnan(x)]
    out = {
        "n": n,
        "nonzeros": sum(1 for x in xs if x != 0),
        "min": min(finite) if finite else None,
        "max": max(finite) if finite else None,
    }
    if n == 0:
        out.update(mean=None, norm_l1=None, norm_l2=None, variance=None)
        return out
    has_nan = len(finite) < n
    mean = sum(xs) / n
    out["mean"] = math.nan if has_nan else mean
    out["norm_l1"] = math.nan if has_nan else sum(abs(x) for x in xs)
    out["norm_l2"] = math.nan if has_nan else math.sqrt(sum(x * x for x in xs))
    if has_nan:
        out["variance"] = math.nan
    elif n == 1:
        out["variance"] = 0.0
    else:
        out["variance"] = sum((x - mean) ** 2 for x in xs) / (n - 1)
    return out


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, nulls=st.sampled_from(["zero", "skip"]))
def test_summary_matches_direct_computation(spark, xs, nulls):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = numeric_summary(df, nulls=nulls).first().asDict()
    want = direct(xs, nulls)
    for k, v in want.items():
        assert close(got[k], v, rel=1e-9, abs_=1e-6), (k, got[k], v)
