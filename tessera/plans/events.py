"""Event-log and account jobs beyond the feature groups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import DEFAULT_ACCOUNT_AS_OF, DEFAULT_REFRESH_CUTOFF, EVENT_TYPES, dataset_path
from tessera.functions.columns import epoch_micros, iso_time, ntz_literal, surrogate_id
from tessera.operators import events, profile, reviews, sessions
from tessera.operators.pii import email_token
from tessera.sources.csv import read_csv
from tessera.sources.tables import latest_version, read_table, version_path, write_table

# Columns of event logs delivered as CSV; times are ISO 8601 text.
EVENT_CSV_SCHEMA = (
    "event_id string, user_id string, ts string, event_type string, metadata string, session_id string, ingested_at string"
)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session number and exact gap of every event (sessions break after 30 idle minutes)."""
    return sessions.sessionize(read_table(spark, data_dir, "user_events"))


def ordered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's position in its user's history."""
    return sessions.ordered_events(read_table(spark, data_dir, "user_events"))


def import_event_csv(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Loads an event log from CSV files into the table at `table_path`, times turned into UTC.

    Columns are declared, never inferred. A time that is not ISO 8601 text fails the run."""
    raw = read_csv(spark, csv_path, EVENT_CSV_SCHEMA)
    return write_table(raw.withColumns({c: iso_time(c) for c in ("ts", "ingested_at")}), table_path)


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event types and client sessions, first and last event time per user."""
    return sessions.activity_span(read_table(spark, data_dir, "user_events"))


def given_session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration of the client-supplied sessions per user."""
    return sessions.client_session_durations(read_table(spark, data_dir, "user_events"))


def event_metadata_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user aggregates of the JSON event metadata."""
    return events.event_metadata_features(read_table(spark, data_dir, "user_events"))


def metadata_field_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user features of every field found in the event metadata."""
    return events.metadata_field_features(read_table(spark, data_dir, "user_events"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity counts and recency as of each label's time."""
    return events.point_in_time_activity(read_table(spark, data_dir, "user_events"), read_table(spark, data_dir, "churn_outcomes"))


def refresh_entities(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime = DEFAULT_REFRESH_CUTOFF, until: _dt.datetime | None = None
) -> DataFrame:
    """Brings the activity group up to date with the events that arrived from `cutoff` on (and before `until`).

    Users among them get new rows, all others keep theirs. The store holds a summary of each user's
    active hours, of which only the hours with arrivals are computed anew. The refreshed group replaces
    the previous one: a refresh from `until` on starts from it. Where no group stands as of `cutoff`,
    one is built first. Events that arrived before the cutoff must not have changed since."""
    log = read_table(spark, data_dir, "user_events")
    known = log if until is None else log.where(F.col("ingested_at") < ntz_literal(until))
    before = F.col("ingested_at") < ntz_literal(cutoff)
    path = dataset_path(spark, data_dir, "user_activity_features_refreshed")

    def store(hours: DataFrame, group, end: _dt.datetime) -> DataFrame:
        version = version_path(path, f"arrived before {end}")
        hours.write.parquet(f"{version}/hours")
        # Written last: a version without a whole group does not count.
        group(spark.read.parquet(f"{version}/hours")).write.parquet(f"{version}/group")
        return spark.read.parquet(f"{version}/group")

    def anchor(events: DataFrame) -> Column:
        return events.select(F.max(epoch_micros("ts"))).scalar()

    previous = latest_version(spark, path, f"arrived before {cutoff}", "/group")
    if previous is None:
        old = log.where(before)
        store(sessions.bucket_summaries(old), lambda hours: sessions.activity_from_summaries(hours, anchor(old)), cutoff)
        previous = latest_version(spark, path, f"arrived before {cutoff}", "/group")
    arrived = known.where(~before & F.col("user_id").isNotNull())
    users = arrived.select("user_id").distinct()

    def refreshed(hours: DataFrame) -> DataFrame:
        theirs = hours.join(users, hours["_user"] == users["user_id"], "left_semi")
        kept = spark.read.parquet(f"{previous}/group").join(users, "user_id", "left_anti")
        return kept.unionByName(sessions.activity_from_summaries(theirs, anchor(known)))

    hours = sessions.refresh_summaries(spark.read.parquet(f"{previous}/hours"), known, arrived)
    end = until or (known.agg(F.max("ingested_at")).first()[0] or cutoff) + _dt.timedelta(microseconds=1)
    return store(hours, refreshed, end)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly cohort of new users that is still active in every later month."""
    return events.retention_cohorts(read_table(spark, data_dir, "user_events"))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the event log into clean events and a quarantine, and lists every event with its faults.

    Clean events are written with their cleaned type, faulty ones as delivered, with their faults."""
    judged = events.find_faults(read_table(spark, data_dir, "user_events"), read_table(spark, data_dir, "user_accounts"))
    faulty = F.size("faults") > 0
    cleaned = judged.where(~faulty).drop("faults").withColumn("event_type", events.clean_type(F.col("event_type")))
    clean = write_table(cleaned, dataset_path(spark, data_dir, "clean_events"))
    held = write_table(judged.where(faulty), dataset_path(spark, data_dir, "quarantined_events"))
    return clean.select("event_id", "event_type", F.array().cast("array<string>").alias("faults")).unionByName(
        held.select("event_id", events.clean_type(F.col("event_type")).alias("event_type"), "faults")
    )


def account_age_days(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_ACCOUNT_AS_OF) -> DataFrame:
    """Whole days since each account was opened, as of `as_of`."""
    acc = read_table(spark, data_dir, "user_accounts")
    return acc.select(surrogate_id("id").alias("user_id"), profile.account_age_days("created_at", as_of).alias("account_age_days"))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's surrogate user id (first 12 hex digits of MD5 of the id)."""
    acc = read_table(spark, data_dir, "user_accounts")
    return acc.select("id", surrogate_id("id").alias("user_id"))


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts numbered densely from 0 in surrogate-key order."""
    return reviews.account_index(read_table(spark, data_dir, "user_accounts"))


def tokenize_pii(spark: SparkSession, data_dir: str, secret: str = "test-secret") -> DataFrame:
    """Each account's e-mail replaced by a stable, secret-keyed token."""
    acc = read_table(spark, data_dir, "user_accounts")
    return acc.select(surrogate_id("id").alias("user_id"), email_token("email", secret).alias("email_token"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the jobs above return.

SESSIONIZE_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, ts FROM user_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
g AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w), 0) AS gap_us
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT event_id, user_id, ts, gap_us / 60000000.0 AS gap_minutes,
       CAST(sum(CASE WHEN gap_us > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_index
FROM g
"""

ORDERED_EVENTS_SQL = """
SELECT event_id, user_id, ts, event_type,
       row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id) AS position
FROM (SELECT DISTINCT event_id, user_id, ts, event_type FROM user_events WHERE user_id IS NOT NULL)
"""

ACTIVITY_SPAN_SQL = """
SELECT user_id, count(DISTINCT event_type) AS distinct_event_types, count(DISTINCT session_id) AS distinct_sessions,
       min(ts) AS first_event_at, max(ts) AS last_event_at
FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

GIVEN_SESSION_DURATIONS_SQL = """
WITH s AS (
  SELECT user_id, session_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS d
  FROM user_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY user_id, session_id
)
SELECT user_id, count(*) AS sessions, avg(d) / 60000000.0 AS avg_session_minutes FROM s GROUP BY user_id
"""

ACCOUNT_AGE_DAYS_SQL = """
SELECT substr(md5(CAST(id AS VARCHAR)), 1, 12) AS user_id,
       CAST(trunc((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(created_at)) / 86400000000.0) AS BIGINT) AS account_age_days
FROM user_accounts
"""

SURROGATE_IDS_SQL = "SELECT id, substr(md5(CAST(id AS VARCHAR)), 1, 12) AS user_id FROM user_accounts"

ENTITY_INDEX_SQL = """
SELECT id, substr(md5(CAST(id AS VARCHAR)), 1, 12) AS user_id,
       row_number() OVER (ORDER BY substr(md5(CAST(id AS VARCHAR)), 1, 12), id) - 1 AS position
FROM user_accounts
"""

TOKENIZE_PII_SQL = r"""
SELECT substr(md5(CAST(id AS VARCHAR)), 1, 12) AS user_id,
       CASE WHEN email IS NULL THEN NULL
            ELSE sha256('test-secret:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) END AS email_token
FROM user_accounts
"""

POINT_IN_TIME_FEATURES_SQL = """
WITH labels AS (SELECT DISTINCT user_id, labeled_at, churned FROM churn_outcomes WHERE churned IS NOT NULL),
ev AS (SELECT DISTINCT ON (event_id) * FROM user_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT l.user_id, l.labeled_at, l.churned,
       count(e.event_type) AS total_events,
       count(*) FILTER (WHERE e.event_type = 'purchase') AS purchase_count,
       CAST((epoch_us(l.labeled_at) - epoch_us(max(e.ts) FILTER (WHERE e.event_type IS NOT NULL))) // 86400000000 AS BIGINT) AS last_active_days
FROM labels l LEFT JOIN ev e ON e.user_id = l.user_id AND e.ts <= l.labeled_at
GROUP BY l.user_id, l.labeled_at, l.churned
"""

EVENT_METADATA_FEATURES_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) user_id, event_type, metadata,
         coalesce(CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' END, false) AS valid
  FROM user_events WHERE user_id IS NOT NULL
),
m AS (
  SELECT *,
    CASE WHEN valid AND json_type(metadata, '$.product_id') = 'VARCHAR' THEN json_extract_string(metadata, '$.product_id') END AS product_id,
    CASE WHEN valid AND json_type(metadata, '$.payment_method') = 'VARCHAR' THEN json_extract_string(metadata, '$.payment_method') END AS payment_method,
    CASE WHEN valid AND json_type(metadata, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(metadata, '$.rating') AS DOUBLE) END AS rating
  FROM ev
),
pm AS (
  SELECT user_id, payment_method, count(*) AS n FROM m
  WHERE valid AND event_type = 'purchase' AND payment_method IS NOT NULL GROUP BY ALL
),
top AS (SELECT user_id, arg_min(payment_method, (-n, payment_method)) AS top_payment_method FROM pm GROUP BY user_id)
SELECT m.user_id,
       count(DISTINCT product_id) AS distinct_products,
       any_value(top.top_payment_method) AS top_payment_method,
       avg(rating) FILTER (WHERE event_type = 'rating_given') AS avg_rating_given,
       count(*) FILTER (WHERE metadata IS NOT NULL AND NOT valid) AS malformed_metadata
FROM m LEFT JOIN top USING (user_id) GROUP BY m.user_id
"""

METADATA_FIELD_FEATURES_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, metadata FROM user_events
  WHERE user_id IS NOT NULL AND coalesce(CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' END, false)
),
f AS (SELECT user_id, unnest(json_keys(metadata)) AS field, metadata FROM ev),
v AS (SELECT user_id, field, json_extract(metadata, '$."' || field || '"') AS x FROM f),
t AS (
  SELECT user_id, field, CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(x AS DOUBLE) END AS n,
         CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END AS t
  FROM v WHERE json_type(x) != 'NULL'
),
top AS (
  SELECT user_id, field, arg_min(t, (-c, t)) AS top_text
  FROM (SELECT user_id, field, t, count(*) AS c FROM t WHERE t IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT user_id, field, count(*) AS occurrences, avg(n) AS mean, count(DISTINCT t) AS distinct_texts, any_value(top_text) AS top_text
FROM t LEFT JOIN top USING (user_id, field) GROUP BY user_id, field
"""

RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM user_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort),
n AS (SELECT cohort, month, count(*) AS active FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT s.cohort, m.month, users, coalesce(active, 0) AS active, coalesce(active, 0) / users AS retention
FROM s JOIN (SELECT DISTINCT month FROM a) m ON m.month >= s.cohort LEFT JOIN n ON n.cohort = s.cohort AND n.month = m.month
"""

QUARANTINE_EVENTS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT ON (event_id) *, nullif(lower(regexp_replace(event_type, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), '') AS cleaned FROM user_events
),
u AS (SELECT DISTINCT substr(md5(CAST(id AS VARCHAR)), 1, 12) AS known FROM user_accounts)
SELECT event_id, cleaned AS event_type, list_filter([
  CASE WHEN metadata IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' END, false) THEN 'bad_metadata' END,
  CASE WHEN ts IS NULL THEN 'no_time' END,
  CASE WHEN cleaned IS NULL THEN 'no_type' END,
  CASE WHEN user_id IS NULL THEN 'no_user' END,
  CASE WHEN cleaned NOT IN {EVENT_TYPES} THEN 'unknown_type' END,
  CASE WHEN user_id IS NOT NULL AND known IS NULL THEN 'unknown_user' END], lambda x: x IS NOT NULL) AS faults
FROM ev LEFT JOIN u ON known = user_id
"""
