"""Shared constants and the location of the offline store."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# The 17 app event types, in the sorted order used for the event_vector_<type> columns.
EVENT_TYPES = (
    "add_to_cart",
    "app_open",
    "apply_coupon",
    "email_open",
    "order_cancelled",
    "page_view",
    "payment_failed",
    "purchase",
    "push_notification_open",
    "rating_given",
    "remove_from_cart",
    "review_submitted",
    "search",
    "ticket_closed",
    "ticket_created",
    "view_product",
    "wishlist_add",
)

# Categorical profile columns, in the order one-hot encoding emits them.
CATEGORICAL_PROFILE_COLUMNS = ("gender", "location", "education", "loyalty_status", "device")

# Dimension of the hashed text vectors (topic_vector).
TEXT_VECTOR_DIM = 16

# A session ends after more than this many idle minutes.
SESSION_GAP_MINUTES = 30

# Default reference times of the jobs.
DEFAULT_ACCOUNT_AS_OF = _dt.datetime(2024, 7, 1)
DEFAULT_FRESHNESS_AS_OF = _dt.datetime(2024, 7, 2)
DEFAULT_SNAPSHOT_AS_OF = _dt.datetime(2024, 6, 1)
DEFAULT_REFRESH_CUTOFF = _dt.datetime(2024, 6, 15)
DEFAULT_DRIFT_SPLIT = _dt.datetime(2024, 4, 1)

# Conf key that overrides where jobs keep their tables; by default a folder under
# the checkpoint directory the cluster names (spark.checkpoint.dir).
STORE_CONF = "spark.tessera.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster: the same in every session with the same settings.

    Checkpoints go to a folder of the application below it, which Spark names."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    current = sc.getCheckpointDir()
    if current is None and path:
        sc.setCheckpointDir(path)
    if path or current:
        return (path or current.rstrip("/").rpartition("/")[0]).rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
        "to a directory every executor can reach."
    )


def store_dir(spark: SparkSession) -> str:
    """Root folder of the offline store (feature groups, snapshots, models)."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return shared_dir(spark).rstrip("/") + "/tessera_store"


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_dir(spark), *parts])


def new_version() -> str:
    """A fresh, sortable version name for write-once folders."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Store location of a table derived from the raw tables in `data_dir`.

    Each input folder gets its own namespace, so jobs run over different inputs never
    read each other's groups or models."""
    import hashlib

    tag = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return store_path(spark, f"ds-{tag}", *parts)
