"""The activity group by day, against a build of the group over what had arrived by then."""

import datetime as dt

import pytest
from cases import data_dir
from pyspark.sql import functions as F

from tessera.config import EVENT_TYPES
from tessera.operators import sessions
from tessera.plans import history
from tessera.sources.tables import read_table


def rows_of(group):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in group.collect()}


def expected(log, day, event_types=EVENT_TYPES):
    """The group over the rows that arrived by the end of `day`; types without a row are null."""
    known = log.where(F.to_date("ingested_at") <= F.lit(day))
    seen = {r[0] for r in known.select("event_type").distinct().collect()}
    group = sessions.activity_measures(known, event_types=event_types)
    return rows_of(group.withColumns({f"event_vector_{t}": F.lit(None) for t in event_types if t not in seen}))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_each_day_is_the_group_over_what_had_arrived(spark, data):
    log = read_table(spark, data_dir(data), "user_events")
    days = [r[0] for r in log.select(F.to_date("ingested_at")).distinct().orderBy(F.to_date("ingested_at")).collect()]
    table = history.feature_history(spark, data_dir(data)).cache()
    assert {r[0] for r in table.select("day").distinct().collect()} <= set(days)
    for day in [days[0], days[len(days) // 3], days[-2], days[-1]]:
        assert rows_of(table.where(F.col("day") == day).drop("day")) == expected(log, day)


def test_runs_add_days_and_a_new_column_is_null_before(spark, tmp_path):
    # Events made up for the test: late ones, one without a time, a gap across midnight, a repeated row.
    rows = [
        ("a", "u", "2024-01-01 23:50:00", "purchase", "2024-01-01 23:51:00"),
        ("a", "u", "2024-01-01 23:50:00", "purchase", "2024-01-01 23:51:00"),
        ("b", "u", "2024-01-02 00:10:00", "search", "2024-01-02 00:11:00"),
        ("c", "v", None, "search", "2024-01-02 08:00:00"),
        ("d", "u", "2024-01-01 23:58:00", "search", "2024-01-04 08:00:00"),
        ("e", "u", "2024-03-01 10:00:00", "app_open", "2024-03-01 10:00:00"),
        ("f", None, "2024-03-02 10:00:00", "app_open", "2024-03-02 10:00:00"),
        ("g", "v", "2024-01-02 00:00:00", "purchase", "2024-03-02 11:00:00"),
    ]
    log = spark.createDataFrame(rows, "event_id string, user_id string, ts string, event_type string, ingested_at string")
    log = log.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("ts", "ingested_at")})
    log.write.parquet(f"{tmp_path}/user_events.parquet")
    few = ("purchase", "search")

    first = history.feature_history(spark, str(tmp_path), dt.datetime(2024, 1, 2, 6), few)
    assert {r.day.day for r in first.collect()} == {1, 2}
    second = history.feature_history(spark, str(tmp_path), dt.datetime(2024, 2, 1), few)
    old = {f for f in second.inputFiles() if "day=2024-01-01" in f}
    whole = history.feature_history(spark, str(tmp_path))
    # The first day is still the file that the first run wrote.
    assert old == {f for f in whole.where("day = date'2024-01-01'").inputFiles() if "day=2024-01-01" in f}
    for day in (dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)):
        stored = whole.where(F.col("day") == day)
        assert rows_of(stored.select(*second.columns[1:])) == expected(log, day, few)
        assert stored.where("event_vector_app_open is not null").isEmpty()
    for day in (dt.date(2024, 3, 1), dt.date(2024, 3, 2)):
        assert rows_of(whole.where(F.col("day") == day).drop("day")) == expected(log, day)


def test_a_day_is_read_from_its_own_folder(spark):
    table = history.feature_history(spark, data_dir("sf0.001"))
    one = table.where("day = date'2024-03-01'")
    one.count()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "day" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_no_events(spark, tmp_path):
    log = read_table(spark, data_dir("sf0.001"), "user_events").limit(0)
    log.write.parquet(f"{tmp_path}/user_events.parquet")
    assert history.feature_history(spark, str(tmp_path)).isEmpty()
