"""Refreshes of the activity group that build on each other."""

import datetime as dt

import pytest
from cases import data_dir
from pyspark.sql import functions as F

from tessera.config import dataset_path
from tessera.operators import sessions
from tessera.plans import events, features
from tessera.sources.tables import latest_version, read_table


def rounded(df):
    """Rows without recency, which users without new events keep from earlier."""
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.drop("last_active_days").collect()}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_refreshes_in_a_row_equal_a_full_build(spark, data):
    folder = data_dir(data)
    log = read_table(spark, folder, "user_events")
    days = [dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 10), dt.datetime(2024, 4, 11), dt.datetime(2024, 6, 1), None]
    for cutoff, until in zip(days, days[1:]):
        group = events.refresh_entities(spark, folder, cutoff, until)
        known = log if until is None else log.where(F.col("ingested_at") < F.lit(str(until)).cast("timestamp_ntz"))
        assert rounded(group) == rounded(sessions.activity_measures(known))
    path = dataset_path(spark, folder, "user_activity_features_refreshed")
    # Each refresh went on from the one before: only the first group was built from the whole log.
    assert all(latest_version(spark, path, f"arrived before {day}", "/group") for day in days[:-1])


def test_users_without_arrivals_keep_their_rows(spark):
    folder, cutoff = data_dir("sf0.001"), dt.datetime(2024, 6, 15)
    log = read_table(spark, folder, "user_events")
    new = F.col("ingested_at") >= F.lit(str(cutoff)).cast("timestamp_ntz")
    chosen = {r[0] for r in log.where(new).select("user_id").distinct().collect()}
    old = {r.user_id: r for r in sessions.activity_measures(log.where(~new)).collect() if r.user_id not in chosen}
    full = {r.user_id: r for r in sessions.activity_measures(log).collect() if r.user_id in chosen}
    assert old and full and {r.user_id: r for r in events.refresh_entities(spark, folder, cutoff).collect()} == old | full


def test_a_group_that_its_own_job_wrote_is_not_built_again(spark):
    folder = data_dir("sf0.001")
    features.churn_labels(spark, folder)
    assert {r.group_name: r.built for r in features.build_missing_groups(spark, folder).collect()}["churn_labels"] is False
