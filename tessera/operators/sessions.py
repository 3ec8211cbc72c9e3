"""Sessionization and per-user activity measures over an event log.

Hot users are the main scaling hazard here: one account can own a large share of all
events, and a window partitioned by user alone would put all of them in one task.
Every job in this module therefore works in two levels:

1. Events are hash-partitioned by (user, time bucket) — a bucket is a fixed slice of
   event time, one hour by default — so a hot user's history spreads over as many tasks
   as it has active buckets. Deduplication, the gap to the previous event inside the
   bucket and per-bucket partial aggregates all run in that one exchange.
2. A small per-(user, bucket) summary — first and last time, counts, breaks — is
   windowed per user in bucket order to find the gap across bucket borders. It has at
   most one row per active bucket, so even a hot user's summary stays small.

Per-user results are then sums over the summary; per-event results join the summary
back on (user, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import EVENT_TYPES, SESSION_GAP_MINUTES
from tessera.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    EPOCH_NTZ,
    div_toward_zero,
    epoch_micros,
    ntz_literal,
)
from tessera.operators.ranking import row_number_within

COMPAT = "compat"
ELAPSED = "elapsed"


def bucketed(
    events: DataFrame,
    user_col: str = "user_id",
    ts_col: str = "ts",
    id_col: str = "event_id",
    bucket_hours: float = 1.0,
    extra: Sequence[str] = (),
    require_time: bool = False,
) -> DataFrame:
    """Events with a non-null user, once per id, partitioned by (user, time bucket)."""
    bucket_micros = int(bucket_hours * MICROS_PER_HOUR)
    us = epoch_micros("_ts")
    ev = events.select(
        F.col(user_col).alias("_user"),
        F.col(id_col).alias("_id"),
        F.col(ts_col).alias("_ts"),
        *[F.col(c) for c in extra],
    ).where(F.col("_user").isNotNull())
    ev = ev.withColumn("_us", us.cast("long")).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(bucket_micros)).cast("long")
    )
    if require_time:
        # stated before the exchange, so every plan over these rows shares one shuffle
        ev = ev.where(F.col("_bucket").isNotNull())
    # Copies of an event are identical rows with the same user and time, hence bucket:
    # a distinct inside the (user, bucket) partitioning removes them with a hash
    # aggregate and no extra exchange.
    return ev.repartition("_user", "_bucket").distinct()


def _with_local_gaps(ev: DataFrame) -> DataFrame:
    """Gap in microseconds to the previous event of the same (user, bucket), ts then id order."""
    w = Window.partitionBy("_user", "_bucket").orderBy(F.col("_us").asc_nulls_last(), "_id")
    return ev.withColumn("_gap_us", F.col("_us") - F.lag("_us").over(w))


def _compat_seconds(gap_us: Column) -> Column:
    """Whole seconds of a non-negative gap, wrapped at 24 hours."""
    return F.pmod(div_toward_zero(gap_us, MICROS_PER_SECOND), F.lit(86400))


def _over_limit(gap_us: Column, mode: str, gap_minutes: float) -> Column:
    """True where a gap opens a new session."""
    gap = _compat_seconds(gap_us) * F.lit(MICROS_PER_SECOND) if mode == COMPAT else gap_us
    return gap > F.lit(int(gap_minutes * MICROS_PER_MINUTE))


def _counted_gap(gap_us: Column, mode: str, gap_minutes: float) -> Column:
    """What a gap adds to the sum that session lengths are derived from."""
    return _compat_seconds(gap_us) if mode == COMPAT else F.when(_over_limit(gap_us, mode, gap_minutes), gap_us)


def count_columns(event_types: Sequence[str] = EVENT_TYPES) -> list[str]:
    """The counts of a summary, which add up when summaries are merged."""
    return ["total_events", "purchase_count", "add_to_cart_count", *[f"event_vector_{t}" for t in event_types]]


def summary_of(type_col: str, mode: str, gap_minutes: float, event_types: Sequence[str] = EVENT_TYPES) -> list[Column]:
    """Aggregates that sum up a stretch of one user's events: counts, first and last time, gaps and breaks.

    Summaries of neighbouring stretches can be merged: all add up, once the gap between the two is added."""
    etype, gap = F.col(type_col), F.col("_gap_us")
    return [
        F.count(etype).alias("total_events"),
        F.count_if(etype == F.lit("purchase")).alias("purchase_count"),
        F.count_if(etype == F.lit("add_to_cart")).alias("add_to_cart_count"),
        *[F.count_if(etype == F.lit(t)).alias(f"event_vector_{t}") for t in event_types],
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.coalesce(F.sum(_counted_gap(gap, mode, gap_minutes)), F.lit(0)).alias("_gap_sum"),
        F.count_if(_over_limit(gap, mode, gap_minutes)).alias("_breaks"),
    ]


def add_border(summary: DataFrame, last_before: Column, mode: str, gap_minutes: float) -> DataFrame:
    """Adds the gap since the user's latest earlier event (null: none) to the gaps and breaks of a summary."""
    border = F.col("_first_us") - last_before
    return summary.withColumns({
        "_gap_sum": F.col("_gap_sum") + F.coalesce(_counted_gap(border, mode, gap_minutes), F.lit(0)),
        "_breaks": F.col("_breaks") + F.coalesce(_over_limit(border, mode, gap_minutes).cast("long"), F.lit(0)),
    })


def events_with_gaps(
    events: DataFrame,
    bucket_hours: float = 1.0,
    user_col: str = "user_id",
    ts_col: str = "ts",
    type_col: str = "event_type",
    id_col: str = "event_id",
) -> DataFrame:
    """Each event with a user once, as _user, _bucket, _us, its type and _gap_us since the one before in its bucket."""
    return _with_local_gaps(bucketed(events, user_col, ts_col, id_col, bucket_hours, [type_col]))


def bucket_summaries(events: DataFrame, mode: str = COMPAT, gap_minutes: float = SESSION_GAP_MINUTES,
                     event_types: Sequence[str] = EVENT_TYPES, type_col: str = "event_type", **columns) -> DataFrame:
    """One summary for each user and time bucket; events without a time share the bucket null."""
    ev = events_with_gaps(events, type_col=type_col, **columns)
    return ev.groupBy("_user", "_bucket").agg(*summary_of(type_col, mode, gap_minutes, event_types))


def refresh_summaries(stored: DataFrame, events: DataFrame, arrived: DataFrame, summarise=None) -> DataFrame:
    """Hourly summaries of `events`, from the `stored` ones of the time before the events in `arrived` came in.

    `summarise` makes summaries from events, by default bucket_summaries. Only the hours that `arrived` touches are computed anew; the log is read from the earliest of them on."""
    hour = F.floor(epoch_micros("ts") / F.lit(MICROS_PER_HOUR))
    touched = arrived.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_u"), hour.alias("_b")).distinct().checkpoint()
    earliest = touched.agg(F.min("_b")).first()[0]
    since = F.timestamp_add("HOUR", F.lit(earliest or 0), ntz_literal(EPOCH_NTZ))
    recent = events.where(F.col("ts").isNull() | (F.col("ts") >= since))
    redone = recent.join(touched, (F.col("user_id") == F.col("_u")) & hour.eqNullSafe(F.col("_b")), "left_semi")
    kept = stored.join(touched, (F.col("_user") == F.col("_u")) & F.col("_bucket").eqNullSafe(F.col("_b")), "left_anti")
    return kept.unionByName((summarise or bucket_summaries)(redone))


def join_buckets(summaries: DataFrame, mode: str = COMPAT, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Bucket summaries with the gaps between a user's buckets added: from here on everything adds up."""
    in_order = Window.partitionBy("_user").orderBy(F.col("_bucket").asc_nulls_last())
    before = summaries.withColumn("_before", F.lag("_last_us").over(in_order))
    return add_border(before, F.col("_before"), mode, gap_minutes).drop("_before")


def session_length(mode: str) -> Column:
    """Mean session length in minutes, from a whole summary with its session_count."""
    if mode == COMPAT:
        minutes = F.col("_gap_sum").cast("double") / F.lit(60.0)
    else:
        span = F.coalesce(F.col("_last_us") - F.col("_first_us"), F.lit(0))
        minutes = (span - F.col("_gap_sum")).cast("double") / F.lit(float(MICROS_PER_MINUTE))
    return minutes / F.col("session_count")


def activity_from_summaries(
    summaries: DataFrame,
    anchor_us: Column,
    mode: str = COMPAT,
    gap_minutes: float = SESSION_GAP_MINUTES,
    event_types: Sequence[str] = EVENT_TYPES,
    output_user_col: str = "user_id",
) -> DataFrame:
    """The activity group of all users, merged from their bucket summaries."""
    counts = count_columns(event_types)
    per_user = join_buckets(summaries, mode, gap_minutes).groupBy("_user").agg(
        *[F.sum(c).cast("long").alias(c) for c in [*counts, "_gap_sum"]],
        (F.lit(1) + F.sum("_breaks")).cast("long").alias("session_count"),
        F.min("_first_us").alias("_first_us"),
        F.max("_last_us").alias("_last_us"),
    )
    last_active = F.coalesce(div_toward_zero(anchor_us - F.col("_last_us"), MICROS_PER_DAY), F.lit(0))
    return per_user.select(
        F.col("_user").alias(output_user_col),
        *counts[:3],
        "session_count",
        session_length(mode).alias("avg_session_length"),
        last_active.cast("long").alias("last_active_days"),
        *counts[3:],
    )


def activity_measures(
    events: DataFrame,
    mode: str = COMPAT,
    event_types: Sequence[str] = EVENT_TYPES,
    gap_minutes: float = SESSION_GAP_MINUTES,
    bucket_hours: float = 1.0,
    user_col: str = "user_id",
    ts_col: str = "ts",
    type_col: str = "event_type",
    id_col: str = "event_id",
    anchor: Column | None = None,
    output_user_col: str = "user_id",
) -> DataFrame:
    """Per-user activity group: counts, sessions, recency and one count per event type.

    mode="compat" follows the historical rule: a gap is the whole seconds since the
    previous event modulo 24 h, a gap over `gap_minutes` opens a session, and the
    average session length is the sum of gaps over the session count. mode="elapsed"
    uses exact gaps and measures a session from its first to its last event.

    `anchor` is the reference time for last_active_days; by default the latest event
    time of the whole log, rows without a user included.
    """
    if mode not in (COMPAT, ELAPSED):
        raise ValueError(f"unknown session mode {mode!r}")
    anchor_us = events.select(F.max(epoch_micros(ts_col))).scalar() if anchor is None else epoch_micros(anchor)
    summaries = bucket_summaries(events, mode, gap_minutes, event_types, type_col,
                                 bucket_hours=bucket_hours, user_col=user_col, ts_col=ts_col, id_col=id_col)
    return activity_from_summaries(summaries, anchor_us, mode, gap_minutes, event_types, output_user_col)


def ordered_events(events: DataFrame) -> DataFrame:
    """Every event with a user, once, and its position in the user's history: by time, then id; without a time last."""
    ev = events.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "ts", "event_type").distinct()
    return row_number_within(ev, "user_id", [F.col("ts").asc_nulls_last(), F.col("event_id")], "position")


def sessionize(
    events: DataFrame,
    gap_minutes: float = SESSION_GAP_MINUTES,
    bucket_hours: float = 1.0,
    user_col: str = "user_id",
    ts_col: str = "ts",
    id_col: str = "event_id",
) -> DataFrame:
    """Session number and exact gap for every event with a user and a time.

    Rows are ordered per user by time, then id. gap_minutes is the exact time since the
    previous event (0 for the first); session_index starts at 0 and rises at each gap
    over `gap_minutes`.
    """
    gap_limit_us = int(gap_minutes * MICROS_PER_MINUTE)
    ev = bucketed(events, user_col, ts_col, id_col, bucket_hours, require_time=True)
    w1 = Window.partitionBy("_user", "_bucket").orderBy("_us", "_id")
    ev = ev.withColumn("_gap_us", F.col("_us") - F.lag("_us").over(w1))
    ev = ev.withColumn("_local_breaks", F.sum(F.coalesce((F.col("_gap_us") > F.lit(gap_limit_us)).cast("int"), F.lit(0))).over(
        w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = ev.groupBy("_user", "_bucket").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.count_if(F.col("_gap_us") > F.lit(gap_limit_us)).alias("_breaks"),
    )
    w2 = Window.partitionBy("_user").orderBy("_bucket")
    summary = summary.withColumn("_border_gap", F.col("_first_us") - F.lag("_last_us").over(w2))
    border_break = F.coalesce((F.col("_border_gap") > F.lit(gap_limit_us)).cast("long"), F.lit(0))
    summary = summary.withColumn(
        "_offset",
        F.sum(border_break + F.col("_breaks")).over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("_breaks"),
    ).select("_user", "_bucket", "_border_gap", "_offset")
    joined = ev.join(summary, ["_user", "_bucket"], "inner")
    gap = F.coalesce(F.col("_gap_us"), F.col("_border_gap"), F.lit(0))
    return joined.select(
        F.col("_id").alias(id_col),
        F.col("_user").alias(user_col),
        # rebuilt from _us so both branches read the same shuffle (it is then reused)
        F.timestamp_add("MICROSECOND", F.col("_us"), ntz_literal(EPOCH_NTZ)).alias(ts_col),
        (gap.cast("double") / F.lit(float(MICROS_PER_MINUTE))).alias("gap_minutes"),
        (F.col("_offset") + F.col("_local_breaks")).cast("long").alias("session_index"),
    )


def client_session_durations(
    events: DataFrame,
    user_col: str = "user_id",
    session_col: str = "session_id",
    ts_col: str = "ts",
) -> DataFrame:
    """Average length of the client-supplied sessions per user, in minutes.

    Duration of a (user, session) is its latest minus earliest time. Both steps are
    partial aggregates, so a hot user or session costs no single task more than its
    share of the input.
    """
    us = epoch_micros(ts_col)
    per_session = (
        events.where(F.col(user_col).isNotNull() & F.col(session_col).isNotNull() & F.col(ts_col).isNotNull())
        .groupBy(user_col, session_col)
        .agg((F.max(us) - F.min(us)).alias("_dur_us"))
    )
    return per_session.groupBy(user_col).agg(
        F.count("*").cast("long").alias("sessions"),
        (F.avg("_dur_us") / F.lit(float(MICROS_PER_MINUTE))).alias("avg_session_minutes"),
    )


def activity_span(
    events: DataFrame,
    user_col: str = "user_id",
    type_col: str = "event_type",
    session_col: str = "session_id",
    ts_col: str = "ts",
) -> DataFrame:
    """Distinct event types and client sessions, first and last event time per user."""
    return (
        events.where(F.col(user_col).isNotNull())
        .groupBy(user_col)
        .agg(
            F.count_distinct(type_col).cast("long").alias("distinct_event_types"),
            F.count_distinct(session_col).cast("long").alias("distinct_sessions"),
            F.min(ts_col).alias("first_event_at"),
            F.max(ts_col).alias("last_event_at"),
        )
    )
