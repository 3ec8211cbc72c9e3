"""Drift from stored profiles against exact computation. All rows are made up."""

import random
from collections import Counter

import pytest
from cases import data_dir

from tessera.operators import drift
from tessera.plans import monitoring


def exact(a, b):
    a, b = ([v for v in side if v is not None] for side in (a, b))
    if not a or not b:
        return None
    if isinstance(a[0], (str, bool)):
        p, q = Counter(a), Counter(b)
        return sum(abs(p[v] / len(a) - q[v] / len(b)) for v in p | q) / 2
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def test_a_shift_is_reported_for_its_column_alone(spark):
    rng = random.Random(5)
    schema = "x double, n long, t string, f boolean, none double"

    def rows(size, shift):
        return [(rng.gauss(shift, 1), rng.choice([0, 0, 0, 1, 7, None]), rng.choice(["a", "b", "B ", None]), rng.random() < 0.5, None) for _ in range(size)]

    for size, shift in ((7, 1), (5000, 0.5)):
        sides = rows(size, 0), rows(size + 2, shift)
        profiles = [drift.column_profiles(spark.createDataFrame(side, schema), ["x", "n", "t", "f", "none"]) for side in sides]
        got = {r.feature: r for r in drift.compare_profiles(*profiles).collect()}
        for i, name in enumerate(["x", "n", "t", "f", "none"]):
            a, b = ([r[i] for r in side] for side in sides)
            want = exact(a, b)
            assert got[name].drift == (want if want is None else pytest.approx(want, abs=0.01))
            assert (got[name].baseline_missing, got[name].current_missing) == pytest.approx((a.count(None) / len(a), b.count(None) / len(b)))
        back = {r.feature: r.drift for r in drift.compare_profiles(*reversed(profiles)).collect()}
        assert back == pytest.approx({name: r.drift for name, r in got.items()})
        assert size < 10 or {n for n, r in got.items() if (r.drift or 0) > 0.1} == {"x"}


def test_empty_periods_have_no_drift(spark):
    full = spark.createDataFrame([(1, "a")], "n long, t string")
    profiles = [drift.column_profiles(df, df.columns) for df in (full, full.limit(0))]
    assert {tuple(r) for r in drift.compare_profiles(*profiles).collect()} == {("n", None, 0.0, None), ("t", None, 0.0, None)}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_every_feature_is_compared(spark, data):
    rows = monitoring.feature_drift(spark, data_dir(data)).collect()
    assert len(rows) == len({r.feature for r in rows}) == 37 and all(0 <= r.drift <= 1 for r in rows if r.drift is not None)
