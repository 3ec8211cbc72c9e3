"""Structured Streaming versions of the activity jobs.

Each function takes a streaming DataFrame of raw events (the user_events schema), an
output location and a checkpoint location, starts the query and returns it. Progress
and state live in the checkpoint, so a stopped query restarted on the same checkpoint
neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import MICROS_PER_MINUTE, epoch_micros
from tessera.operators import online, sessions
from tessera.sources.tables import current_table, write_if_absent, write_table
from tessera.streaming.changes import append_changes, latest_rows, read_changes
from tessera.streaming.state import start_with_state

ACTIVITY_FIELDS = ("total_events", "purchase_count", "add_to_cart_count", "last_event_at")


def activity_counts(events: DataFrame) -> DataFrame:
    """Running per-user counts and last-seen time; late rows count, however late.

    Deduplication by event_id keeps every id seen in the state store (there is no
    bound on how late a copy may arrive); the aggregate itself holds one row per user.
    """
    ev = events.dropDuplicates(["event_id"]).where(F.col("user_id").isNotNull())
    return ev.groupBy("user_id").agg(
        F.count("event_type").cast("long").alias("total_events"),
        F.count_if(F.col("event_type") == F.lit("purchase")).cast("long").alias("purchase_count"),
        F.count_if(F.col("event_type") == F.lit("add_to_cart")).cast("long").alias("add_to_cart_count"),
        F.max("ts").alias("last_seen"),
    )


def start_activity_counts(events: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Adds the new counts of the users that each batch touched to the change log at `output_path`.

    read_activity_counts takes each user's latest. A replayed batch changes no result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch.select("user_id", "total_events", "purchase_count", "last_seen"), output_path, ["user_id"], batch_id)

    writer = activity_counts(events).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_with_state(events.sparkSession, writer.trigger(**(trigger or {"availableNow": True})))


def read_activity_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The current counts, one row per user, of the table that start_activity_counts keeps."""
    return read_changes(spark, output_path, ["user_id"]).drop("batch_id")


def closed_sessions(events: DataFrame, gap_minutes: int = 30, lateness: str = "22 days") -> DataFrame:
    """Sessions closed once the watermark passes them: events split where more than
    `gap_minutes` pass between neighbours. `lateness` bounds how late an event may arrive."""
    ev = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        # event time as an instant read as UTC wall-clock: gaps do not depend on the session zone
        .withColumn("_t", F.timestamp_micros(epoch_micros("ts")))
        .withWatermark("_t", lateness)
        .dropDuplicates(["event_id", "_t"])
    )
    grouped = ev.groupBy("user_id", F.session_window("_t", f"{gap_minutes} minutes").alias("_w")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").cast("long").alias("event_count")
    )
    return grouped.select(
        "user_id",
        "session_start",
        "session_end",
        "event_count",
        ((epoch_micros("session_end") - epoch_micros("session_start")) / F.lit(float(MICROS_PER_MINUTE))).alias("duration_minutes"),
    )


def start_sessions(events: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None, lateness: str = "22 days") -> StreamingQuery:
    """Appends closed sessions to the Parquet table at `output_path` (exactly once: the
    file sink records committed batches in its own log)."""
    writer = (
        closed_sessions(events, lateness=lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    return start_with_state(events.sparkSession, writer.trigger(**(trigger or {"availableNow": True})))


def open_events(events: DataFrame, gap_minutes: int = 30, lateness_days: int = 21) -> DataFrame:
    """The events (event_id, user_id, ts) of sessions that a late event could still join, with their session_index.

    One more row, without a user, holds the latest time of all `events`."""
    newest = events.agg(F.max("ts").alias("ts"))
    per_event = sessions.sessionize(events, gap_minutes).select("event_id", "user_id", "ts", "session_index")
    reach = F.make_dt_interval(days=F.lit(lateness_days), mins=F.lit(gap_minutes))
    current = (
        per_event.groupBy("user_id", "session_index").agg(F.max("ts").alias("end")).where(F.col("end") >= newest.scalar() - reach)
    )
    return per_event.join(current, ["user_id", "session_index"], "left_semi").unionByName(newest, allowMissingColumns=True)


def start_open_sessions(events: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the events of open sessions in the table `store`, a new version after every batch.

    A batch starts from the version of the batch before it, so a replayed one gives the same rows.
    Events of closed sessions are dropped: the table holds the last weeks, not the whole log."""

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("event_id", "user_id", "ts")
        before = current_table(batch.sparkSession, store, f"batch {batch_id - 1}")
        if before is not None:
            rows = rows.unionByName(before.select(rows.columns))
        write_table(open_events(rows), store, f"batch {batch_id}")

    writer = events.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_open_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Every session still open after the latest batch: its times, events and minutes of idleness."""
    rows = current_table(spark, store)
    found = (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "session_index")
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("event_count"))
    )
    newest = rows.select(F.max(epoch_micros("ts"))).scalar()
    idle = (newest - epoch_micros("session_end")) / F.lit(float(MICROS_PER_MINUTE))
    return found.select("user_id", "session_start", "session_end", "event_count", idle.alias("idle_minutes"))


def timestamp_text(ts: F.Column) -> F.Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' when the time has a fraction; '' for null."""
    frac = F.pmod(epoch_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    text = F.when(frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    return F.coalesce(text, F.lit(""))


def start_online_sync(events: DataFrame, initial_state: DataFrame, store_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After each batch, republishes the activity fields of the users it touched.

    The state before the stream is written once; each batch adds only the fields it changed to a
    change log. read_online_store takes the latest value of every field, so a replayed batch
    changes nothing.
    """
    write_if_absent(events.sparkSession, f"{store_root}/initial", lambda: initial_state.select("key", "field", "value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        fields = batch.select(
            online.store_key("user_id").alias("key"),
            F.col("total_events").cast("string").alias("total_events"),
            F.col("purchase_count").cast("string").alias("purchase_count"),
            F.col("add_to_cart_count").cast("string").alias("add_to_cart_count"),
            timestamp_text(F.col("last_seen")).alias("last_event_at"),
        ).unpivot(["key"], list(ACTIVITY_FIELDS), "field", "value")
        append_changes(fields, f"{store_root}/changes", ["key", "field"], batch_id)

    writer = (
        activity_counts(events)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return start_with_state(events.sparkSession, writer.trigger(**(trigger or {"availableNow": True})))


def read_online_store(spark: SparkSession, store_root: str) -> DataFrame:
    """The current store (key, field, value) that start_online_sync keeps under `store_root`."""
    before = current_table(spark, f"{store_root}/initial").withColumn("batch_id", F.lit(-1).cast("long"))
    rows = before.unionByName(read_changes(spark, f"{store_root}/changes", ["key", "field"]))
    return latest_rows(rows, ["key", "field"]).drop("batch_id")
