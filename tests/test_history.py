"""Features as of a moment, and models tested over time. All rows are made up."""

import datetime as dt
import random

import pytest
from cases import data_dir
from pyspark.sql import functions as F

from tessera.operators import backtest, history
from tessera.operators.monitor import ks_by_group
from tessera.plans import training
from tessera.sources.tables import read_table

EVENTS = "event_id string, user_id string, ts timestamp_ntz, event_type string"
T = dt.datetime(2024, 5, 1, 10)


def minutes(n):
    return T + dt.timedelta(minutes=n)


def test_label_inside_a_session_sees_only_its_beginning(spark):
    rows = [("a", "u", minutes(0), "purchase"), ("b", "u", minutes(20), None), ("c", "u", minutes(40), "search"), ("d", "u", None, "search")]
    events = spark.createDataFrame(rows + rows[:2], EVENTS)
    moments = spark.createDataFrame([("u", minutes(m)) for m in (-1, 0, 20, 39, 40, 60 * 24 * 3)], "user_id string, at timestamp_ntz")
    got = {r["at"]: (r.total_events, r.purchase_count, r.session_count, r.avg_session_length, r.last_active_days)
           for r in history.activity_as_of(events, moments).collect()}
    assert got == {
        minutes(0): (1, 1, 1, 0.0, 0), minutes(20): (1, 1, 1, 20.0, 0), minutes(39): (1, 1, 1, 20.0, 0),
        minutes(40): (2, 1, 1, 40.0, 0), minutes(60 * 24 * 3): (2, 1, 1, 40.0, 2),
    }


@pytest.fixture(scope="module")
def raw(spark):
    return {name: read_table(spark, data_dir("sf0.001"), name) for name in training.TRAINING_INPUTS}


def test_later_rows_change_nothing(spark, raw):
    cut = F.lit("2024-05-20").cast("timestamp_ntz")
    labels = raw["churn_outcomes"].where(F.col("labeled_at") <= cut)
    later_event = raw["user_events"].withColumns({"event_id": F.concat("event_id", F.lit("x")), "ts": cut + F.expr("INTERVAL 1 SECOND")})
    seconds = F.unix_timestamp(F.lit("2024-05-21").cast("timestamp"))
    later_review = raw["product_reviews"].withColumns({"review_id": -F.col("review_id") - 1, "unix_review_time": seconds})
    before = training.training_frame(raw | {"churn_outcomes": labels})
    after = training.training_frame(raw | {
        "churn_outcomes": labels, "user_events": raw["user_events"].unionByName(later_event),
        "product_reviews": raw["product_reviews"].unionByName(later_review),
    })
    # Sums of the same numbers may differ in their last bits.
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in before.dtypes if t != "array<float>"]
    assert before.count() > 5
    assert sorted(map(repr, before.select(rounded).collect())) == sorted(map(repr, after.select(rounded).collect()))


def test_later_months_never_change_earlier_results(spark):
    rows = training.as_of_frame(spark, data_dir("sf0.01")).cache()
    report = backtest.walk_forward(rows).orderBy("month").collect()
    early = rows.where(F.col("labeled_at") < F.lit(report[-1].month))
    assert backtest.walk_forward(early).orderBy("month").collect() == report[:-1]
    assert [r.train_rows for r in report[1:]] == [r.train_rows + r.test_rows for r in report[:-1]]
    aged, young = (sorted(backtest.decay(r).collect()) for r in (rows, early))
    assert [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in aged[:-1]] == [
        tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in young
    ]
    assert aged[0].score_drift == 0 and all(0 <= r.score_drift <= 1 for r in aged)


def test_months_of_one_class_have_no_accuracy(spark):
    rows = training.as_of_frame(spark, data_dir("sf0.001")).withColumn("churned", F.lit(1))
    assert {r.auc for r in backtest.walk_forward(rows).collect()} == {None}
    assert {(r.auc, r.mean_probability, r.score_drift) for r in backtest.decay(rows).collect()} == {(None, None, None)}
    assert backtest.walk_forward(rows.limit(0)).count() == backtest.decay(rows.limit(0)).count() == 0


def test_distance_of_distributions_equals_brute_force(spark):
    rng = random.Random(4)
    samples = {(g, b): [rng.randint(0, 8) + 0.5 * g * b for _ in range(rng.randint(1, 40))] for g in range(4) for b in (True, False)}
    samples[9, True] = [1.0]
    table = spark.createDataFrame([(g, v, b) for (g, b), vs in samples.items() for v in vs], "g int, value double, baseline boolean")
    got = {r.g: r.d for r in ks_by_group(table, "g").collect()}
    assert got.pop(9) is None
    for g, d in got.items():
        a, b = samples[g, True], samples[g, False]
        want = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
        assert d == pytest.approx(want)
