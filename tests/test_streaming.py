"""Streaming jobs over files arriving in two batches equal their batch counterparts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cases import data_dir, events_frame
from tessera.operators import sessions
from tessera.sources.tables import read_table
from tessera.streaming import activity

SMALL = data_dir("sf0.001")


def land(spark, folder):
    events = read_table(spark, SMALL, "user_events")
    cut = events.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    events.where(F.col("ingested_at") <= F.lit(cut)).coalesce(1).write.parquet(f"{folder}/c0")
    events.where(F.col("ingested_at") > F.lit(cut)).coalesce(1).write.parquet(f"{folder}/c1")
    return events


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)


def test_running_counts_equal_batch_and_survive_a_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    events = land(spark, landing)
    for _ in range(2):
        q = activity.start_activity_counts(stream(spark, landing, events.schema), out, ckpt)
        q.awaitTermination()
    got = {tuple(r) for r in activity.read_activity_counts(spark, out).collect()}
    ev = events.dropDuplicates(["event_id"]).where(F.col("user_id").isNotNull())
    want = ev.groupBy("user_id").agg(
        F.count("event_type"), F.count_if(F.col("event_type") == "purchase"), F.max("ts")
    )
    assert got == {tuple(r) for r in want.collect()}


def test_closed_sessions_equal_batch_sessions(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    events = land(spark, landing)
    last = events.agg(F.max("ts")).first()[0]
    # made-up far-future events for the test: they move the watermark past every session
    for i, days in enumerate((90, 180)):
        t = last + dt.timedelta(days=days)
        spark.createDataFrame([(f"flush{i}", "__flush__", t, "app_open", "{}", None, t)], events.schema).coalesce(1).write.parquet(
            f"{landing}/f{i}"
        )
    q = activity.start_sessions(stream(spark, landing, events.schema), out, ckpt)
    q.awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(out).where(F.col("user_id") != "__flush__").collect()}
    per_event = sessions.sessionize(events)
    want = per_event.groupBy("user_id", "session_index").agg(
        F.min("ts").alias("s"), F.max("ts").alias("e"), F.count("*").alias("n")
    )
    assert {(u, s, e, n) for u, s, e, n, _ in got} == {(r["user_id"], r["s"], r["e"], r["n"]) for r in want.collect()}


def test_open_sessions_equal_those_of_the_whole_log(spark, tmp_path):
    landing, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    events = land(spark, landing)
    for _ in range(2):
        activity.start_open_sessions(stream(spark, landing, events.schema), store, ckpt).awaitTermination()
    newest = events.agg(F.max("ts")).first()[0]
    per_session = sessions.sessionize(events).groupBy("user_id", "session_index").agg(
        F.min("ts").alias("s"), F.max("ts").alias("e"), F.count("*").alias("n")
    )
    want = {
        (r.user_id, r.s, r.e, r.n, (newest - r.e).total_seconds() / 60)
        for r in per_session.collect()
        if newest - r.e <= dt.timedelta(days=21, minutes=30)
    }
    got = {tuple(r) for r in activity.read_open_sessions(spark, store).collect()}
    assert want and {r[:4] for r in got} == {r[:4] for r in want}
    assert sorted(r[4] for r in got) == pytest.approx(sorted(r[4] for r in want))


def test_a_session_is_open_for_exactly_as_long_as_late_events_may_join_it(spark):
    rows = [
        ("1", "a", "2024-01-01 00:00:00", "app_open"),
        ("2", "a", "2024-01-01 00:30:00", "app_open"),
        ("2", "a", "2024-01-01 00:30:00", "app_open"),
        ("3", "b", "2024-01-01 00:29:59", "app_open"),
        ("4", None, "2024-01-22 01:00:00", "app_open"),
        ("5", "b", None, "app_open"),
    ]
    kept = activity.open_events(events_frame(spark, rows).drop("event_type")).collect()
    assert sorted((r.event_id or "", r.user_id or "") for r in kept) == [("", ""), ("1", "a"), ("2", "a")]


def test_state_is_kept_on_disk_in_a_few_partitions(spark, tmp_path):
    landing, before = str(tmp_path / "in"), spark.conf.get("spark.sql.shuffle.partitions")
    events = land(spark, landing)
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        store = spark.createDataFrame([], "key string, field string, value string")
        starts = {
            "counts": activity.start_activity_counts,
            "sessions": activity.start_sessions,
            "sync": lambda rows, *paths: activity.start_online_sync(rows, store, *paths),
        }
        for name, start in starts.items():
            query = start(stream(spark, landing, events.schema), str(tmp_path / name), str(tmp_path / f"{name}-state"))
            query.awaitTermination()
            for operator in query.lastProgress.stateOperators:
                assert any(metric.startswith("rocksdb") for metric in operator.customMetrics)
                assert operator.numShufflePartitions <= 2 * spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
        assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
