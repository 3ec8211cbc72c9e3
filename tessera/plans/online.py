"""Online-store jobs: snapshot, publish, look up, decode and time travel.

The store's export (stored_features: key, field, value, written_at per push) is the
input; its current state is the latest push per (key, field).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import DEFAULT_SNAPSHOT_AS_OF, dataset_path
from tessera.operators import online
from tessera.plans import features
from tessera.sources.tables import current_table, input_fingerprint, read_table, write_table


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return online.store_state(read_table(spark, data_dir, "stored_features"))


def store_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's current state as a table in key order, with a Bloom filter for the keys of each file piece.

    Built once from the history of pushes, and again only when that has changed."""
    path = dataset_path(spark, data_dir, "store_by_key")
    pushes = input_fingerprint(spark, data_dir, ["stored_features"])
    table = current_table(spark, path, pushes)
    return write_table(online.by_key(_state(spark, data_dir)), path, pushes, **online.KEY_FILTERS) if table is None else table


def read_user(spark: SparkSession, data_dir: str, user_id: str) -> dict[str, str]:
    """Every stored feature of one user as text, for a service or a look by hand; empty if there is none."""
    rows = online.of_keys(store_by_key(spark, data_dir), [f"{online.KEY_PREFIX}{user_id}"])
    return {r["field"]: r["value"] for r in rows.collect()}


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_requests")


def _requested_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as a batch of requests needs it: the table in key order if it is built and current.

    Otherwise the state of the requested keys; others are dropped before the push history is aggregated."""
    table = current_table(spark, dataset_path(spark, data_dir, "store_by_key"), input_fingerprint(spark, data_dir, ["stored_features"]))
    if table is not None:
        return table
    keys = _requests(spark, data_dir).select(online.store_key().alias("key")).distinct()
    return online.store_state(read_table(spark, data_dir, "stored_features").join(keys, "key", "left_semi"))


def online_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows as online records (key user:<id>, field, text value); label left out."""
    return online.snapshot(features.current_training_table(spark, data_dir))


def online_offline_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where values served online differ from those models learn from, per field."""
    return online.serving_skew(_state(spark, data_dir), online_snapshot(spark, data_dir))


def online_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after publishing the new snapshot field by field.

    The new state is written whole to a fresh version folder, never over what it reads."""
    new_state = online.upsert(_state(spark, data_dir), online_snapshot(spark, data_dir))
    return write_table(new_state, dataset_path(spark, data_dir, "online_store"))


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored field for each all-feature request."""
    return online.lookup_all(_requests(spark, data_dir), _requested_state(spark, data_dir))


def lookup_single_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored value for each single-feature request that finds its key and field."""
    return online.lookup_single(_requests(spark, data_dir), _requested_state(spark, data_dir))


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that find nothing in the store, with the reason."""
    return online.lookup_misses(_requests(spark, data_dir), _requested_state(spark, data_dir))


def lookup_feature_group(spark: SparkSession, data_dir: str, group: str = "user_activity_features") -> DataFrame:
    """One feature group's stored fields for each all-feature request."""
    fields = features.group_columns(spark, data_dir, group)
    prefixes = [p for p in online.OPEN_PREFIXES if any(f.startswith(p) for f in fields)]
    return online.lookup_group(_requests(spark, data_dir), _requested_state(spark, data_dir), fields, prefixes)


def decode_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's text values back as typed feature columns, one row per user."""
    return online.decode(_state(spark, data_dir))


def lookup_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-feature requests answered online, else from the offline training table."""
    requests = _requests(spark, data_dir)
    users = requests.select("user_id").distinct()
    offline = features.current_training_table(spark, data_dir).join(users, "user_id", "left_semi")
    return online.lookup_with_fallback(requests, _requested_state(spark, data_dir), offline)


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """The store as it stood at `as_of`, from the history of pushes."""
    return online.store_state(read_table(spark, data_dir, "stored_features"), as_of=as_of)


def publish_to_external_store(spark: SparkSession, data_dir: str, client_factory=None, batch_size: int = 500) -> DataFrame:
    """Pushes every snapshot record into an external key-value service from the executors.

    `client_factory` builds a client on each executor (see tessera.sources.sinks); by
    default Spark writes the hashes to a table under the dataset's folder. All is sent when
    this returns; the result is a stored report with the number of fields sent for each key.
    """
    from tessera.sources.sinks import hashes, publish_hashes

    snap = online_snapshot(spark, data_dir)
    if client_factory is None:
        sent = write_table(hashes(snap), dataset_path(spark, data_dir, "external_store"))
        report = sent.select("key", F.size("fields").cast("long").alias("fields"))
    else:
        report = publish_hashes(snap, client_factory, batch_size)
    return write_table(report, dataset_path(spark, data_dir, "publish_report"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what the jobs above return.

_STATE_SQL = "state AS (SELECT key, field, arg_max(value, written_at) AS value FROM stored_features GROUP BY key, field)"

LOOKUP_FEATURES_SQL = f"""
WITH {_STATE_SQL}
SELECT r.request_id, r.user_id, s.field, s.value
FROM feature_requests r JOIN state s ON s.key = 'user:' || r.user_id
WHERE r.feature_name IS NULL
"""

LOOKUP_SINGLE_FEATURE_SQL = f"""
WITH {_STATE_SQL}
SELECT r.request_id, r.user_id, r.feature_name, s.value
FROM feature_requests r JOIN state s ON s.key = 'user:' || r.user_id AND s.field = r.feature_name
"""

LOOKUP_MISSES_SQL = f"""
WITH {_STATE_SQL},
keys AS (SELECT DISTINCT key FROM state)
SELECT request_id, user_id, feature_name,
       CASE WHEN user_id IS NULL OR NOT EXISTS (SELECT 1 FROM keys k WHERE k.key = 'user:' || r.user_id) THEN 'unknown_key'
            WHEN feature_name IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM state s WHERE s.key = 'user:' || r.user_id AND s.field = r.feature_name) THEN 'unknown_field'
       END AS reason
FROM feature_requests r
WHERE reason IS NOT NULL
"""

LOOKUP_FEATURE_GROUP_SQL = f"""
WITH {_STATE_SQL}
SELECT r.request_id, r.user_id, s.field, s.value
FROM feature_requests r JOIN state s ON s.key = 'user:' || r.user_id
WHERE r.feature_name IS NULL
  AND (s.field IN ('total_events', 'purchase_count', 'add_to_cart_count', 'session_count', 'avg_session_length',
                   'last_active_days') OR starts_with(s.field, 'event_vector_'))
"""

SNAPSHOT_AS_OF_SQL = """
SELECT key, field, arg_max(value, written_at) AS value, max(written_at) AS written_at
FROM stored_features WHERE written_at <= TIMESTAMP '2024-06-01 00:00:00'
GROUP BY key, field
"""
