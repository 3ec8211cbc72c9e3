"""The online store as tables: snapshots, publishing, lookups and decoding.

The store is a long key/field/value table (``key = 'user:<id>'``), the form in which it
is exported, diffed and joined. Lookups are joins of a request table against the
current state, so a batch of requests costs one shuffle, not one round trip each.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, FloatType

from tessera.config import EVENT_TYPES
from tessera.functions.columns import ntz_literal

KEY_PREFIX = "user:"
_NUMBER = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
NUMBER_PATTERN = f"^{_NUMBER}$"
# A JSON list of numbers and nothing else.
NUMBER_LIST_PATTERN = rf"^\s*\[\s*({_NUMBER}(\s*,\s*{_NUMBER})*)?\s*\]\s*$"

# Declared types of the published features (the training table without user_id).
FEATURE_TYPES: dict[str, str] = {
    "age": "double",
    "gender": "string",
    "location": "string",
    "income": "double",
    "education": "string",
    "loyalty_status": "string",
    "account_age_days": "bigint",
    "premium": "boolean",
    "device": "string",
    "total_events": "bigint",
    "purchase_count": "bigint",
    "add_to_cart_count": "bigint",
    "session_count": "bigint",
    "avg_session_length": "double",
    "last_active_days": "bigint",
    **{f"event_vector_{t}": "bigint" for t in EVENT_TYPES},
    "avg_rating": "double",
    "total_reviews": "bigint",
    "avg_text_length": "double",
    "avg_sentiment_score": "double",
    "topic_vector": "array<double>",
    "last_review_days": "bigint",
    "churned": "bigint",
}

ACTIVITY_GROUP_FIELDS = (
    "total_events",
    "purchase_count",
    "add_to_cart_count",
    "session_count",
    "avg_session_length",
    "last_active_days",
)


def store_key(user_col: str | Column = "user_id") -> Column:
    c = F.col(user_col) if isinstance(user_col, str) else user_col
    return F.concat(F.lit(KEY_PREFIX), c)


def encode_value(c: Column, data_type) -> Column:
    """Text form of a value in the online store: null -> '', booleans 'True'/'False',
    numbers as decimal text that parses back to the same value, arrays as JSON."""
    if isinstance(data_type, BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(data_type, ArrayType):
        text = F.to_json(c.cast("array<double>") if isinstance(data_type.elementType, FloatType) else c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def snapshot(table: DataFrame, key_col: str = "user_id", exclude: Sequence[str] = ("churned",)) -> DataFrame:
    """Long-form online records (key, field, value) of every row and feature column.

    Training-only columns (the label by default) are left out. One unpivot: a narrow,
    row-wise operation with no shuffle.
    """
    fields = [f for f in table.schema.fields if f.name != key_col and f.name not in exclude]
    encoded = table.select(
        store_key(key_col).alias("key"), *[encode_value(F.col(f.name), f.dataType).alias(f.name) for f in fields]
    )
    return encoded.unpivot(["key"], [f.name for f in fields], "field", "value")


def store_state(stored: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Current value per (key, field): the row with the latest written_at (at or before
    `as_of` when given). A partial aggregate per (key, field)."""
    rows = stored if as_of is None else stored.where(F.col("written_at") <= ntz_literal(as_of))
    latest = rows.groupBy("key", "field").agg(F.max(F.struct("written_at", "value")).alias("_l"))
    return latest.select("key", "field", F.col("_l.value").alias("value"), F.col("_l.written_at").alias("written_at"))


# The writer's options for a store that is read by key.
KEY_FILTERS = {"parquet.bloom.filter.enabled#key": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def by_key(state: DataFrame) -> DataFrame:
    """The store in the order of its keys, so that each piece of a file covers a narrow range of them."""
    return state.repartitionByRange("key").sortWithinPartitions("key", "field")


def of_keys(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All fields of a few keys. Pieces of a store written by_key that cannot hold them are not read."""
    return state.where(F.col("key").isin(list(keys)))


def upsert(state: DataFrame, new: DataFrame) -> DataFrame:
    """Store after publishing `new` field by field: new values win, other keys and fields stay."""
    s = state.select("key", "field", F.col("value").alias("_old"))
    n = new.select("key", "field", F.col("value").alias("_new"), F.lit(True).alias("_in_new"))
    joined = s.join(n, ["key", "field"], "full_outer")
    return joined.select("key", "field", F.when(F.col("_in_new"), F.col("_new")).otherwise(F.col("_old")).alias("value"))


def _same_value(a: Column, b: Column) -> Column:
    """Equal text, or numbers or JSON arrays of numbers within a relative 1e-6."""

    def near(x: Column, y: Column) -> Column:
        return F.coalesce(F.abs(x - y) <= F.greatest(F.abs(x), F.abs(y)) * F.lit(1e-6), F.lit(False))

    numbers = [F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double")) for c in (a, b)]
    arrays = [F.when(c.startswith("["), F.from_json(c, "array<double>")) for c in (a, b)]
    pairs = F.forall(F.arrays_zip(arrays[0].alias("x"), arrays[1].alias("y")), lambda p: near(p["x"], p["y"]))
    return a.eqNullSafe(b) | near(*numbers) | F.coalesce((F.size(arrays[0]) == F.size(arrays[1])) & pairs, F.lit(False))


def serving_skew(served: DataFrame, computed: DataFrame) -> DataFrame:
    """Per field, how many keys hold it on one side only, and with equal or different values on both.

    `served` and `computed` have one row for each key and field (key, field, value)."""
    a = served.select("key", "field", F.col("value").alias("_a"), F.lit(True).alias("_served"))
    b = computed.select("key", "field", F.col("value").alias("_b"), F.lit(True).alias("_computed"))
    both = F.col("_served") & F.col("_computed")
    compared = a.join(b, ["key", "field"], "full_outer").withColumn("_same", F.when(both, _same_value(F.col("_a"), F.col("_b"))))
    counts = compared.groupBy("field").agg(
        F.count_if(F.col("_computed").isNull()).alias("online_only"),
        F.count_if(F.col("_served").isNull()).alias("offline_only"),
        F.count_if("_same").alias("equal"),
        F.count_if(~F.col("_same")).alias("different"),
    )
    shared = F.col("equal") + F.col("different")
    return counts.withColumn("skew", F.when(shared > 0, F.col("different") / shared))


def lookup_all(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Every stored field for each all-feature request whose key exists (exact match)."""
    reqs = requests.where(F.col("feature_name").isNull() & F.col("user_id").isNotNull()).select(
        "request_id", "user_id", store_key().alias("key")
    )
    return reqs.join(state.select("key", "field", "value"), "key").select("request_id", "user_id", "field", "value")


# A group that has one of these columns holds all stored fields of that kind, also of types added later.
OPEN_PREFIXES = ("event_vector_",)


def lookup_group(requests: DataFrame, state: DataFrame, fields: Sequence[str] = ACTIVITY_GROUP_FIELDS, prefixes: Sequence[str] = OPEN_PREFIXES) -> DataFrame:
    """Like lookup_all, restricted to one feature group's fields (names and name prefixes)."""
    cond = F.col("field").isin(*fields)
    for p in prefixes:
        cond = cond | F.col("field").startswith(p)
    return lookup_all(requests, state.where(cond))


def lookup_single(requests: DataFrame, state: DataFrame) -> DataFrame:
    """One stored value per single-feature request whose key and field both exist."""
    reqs = requests.where(F.col("feature_name").isNotNull() & F.col("user_id").isNotNull()).select(
        "request_id", "user_id", "feature_name", store_key().alias("key")
    )
    return reqs.join(
        state.select("key", F.col("field").alias("feature_name"), "value"), ["key", "feature_name"]
    ).select("request_id", "user_id", "feature_name", "value")


def lookup_misses(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Requests that find nothing, with reason 'unknown_key' or 'unknown_field'."""
    keys = state.select("key").distinct().withColumn("_key_found", F.lit(True))
    pairs = state.select("key", F.col("field").alias("feature_name")).withColumn("_field_found", F.lit(True))
    reqs = requests.withColumn("key", store_key())
    joined = reqs.join(keys, "key", "left").join(pairs, ["key", "feature_name"], "left")
    reason = (
        F.when(F.col("user_id").isNull() | F.col("_key_found").isNull(), F.lit("unknown_key"))
        .when(F.col("feature_name").isNotNull() & F.col("_field_found").isNull(), F.lit("unknown_field"))
    )
    return joined.select("request_id", "user_id", "feature_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def decode_text(value: Column, type_name: str) -> Column:
    """Typed value of a stored text; '' and text that does not fit the type give null."""
    v = F.when(value != F.lit(""), value)
    if type_name == "boolean":
        return F.when(v == F.lit("True"), F.lit(True)).when(v == F.lit("False"), F.lit(False))
    if type_name.startswith("array"):
        return F.from_json(F.when(v.rlike(NUMBER_LIST_PATTERN), v), type_name)
    if type_name in ("bigint", "double"):
        v = F.when(v.rlike(NUMBER_PATTERN), v)
    if type_name == "bigint":
        as_double = v.try_cast("double")
        whole = F.when(
            (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.0e15)), as_double.cast("long")
        )
        return F.coalesce(v.try_cast("bigint"), whole)
    return v.try_cast("double") if type_name == "double" else v


def decode(state: DataFrame, types: dict[str, str] = FEATURE_TYPES) -> DataFrame:
    """One typed row per 'user:' key: pivot the long state into declared feature columns.

    The pivot is an aggregate per key with one conditional max per declared field; fields
    not declared are dropped and absent ones are null."""
    rows = state.where(F.col("key").startswith(KEY_PREFIX))
    wide = rows.groupBy("key").agg(
        *[F.max(F.when(F.col("field") == F.lit(f), F.col("value"))).alias(f) for f in types]
    )
    return wide.select(
        F.expr(f"substring(key, {len(KEY_PREFIX) + 1})").alias("user_id"),
        *[decode_text(F.col(f), t).cast(t).alias(f) for f, t in types.items()],
    )


def long_form(table: DataFrame, key_col: str = "user_id") -> DataFrame:
    """(user_id, field, value) of every cell of `table`, values encoded as in the store."""
    fields = [f for f in table.schema.fields if f.name != key_col]
    encoded = table.select(F.col(key_col), *[encode_value(F.col(f.name), f.dataType).alias(f.name) for f in fields])
    return encoded.unpivot([key_col], [f.name for f in fields], "field", "value")


def lookup_with_fallback(requests: DataFrame, state: DataFrame, offline: DataFrame) -> DataFrame:
    """Single-feature requests answered online, else from the offline table, else null."""
    reqs = requests.where(F.col("feature_name").isNotNull()).select(
        "request_id", "user_id", "feature_name", store_key().alias("key")
    )
    online = state.select("key", F.col("field").alias("feature_name"), F.col("value").alias("_online"))
    off = long_form(offline).select("user_id", F.col("field").alias("feature_name"), F.col("value").alias("_offline"))
    joined = reqs.join(online, ["key", "feature_name"], "left").join(off, ["user_id", "feature_name"], "left")
    return joined.select(
        "request_id",
        "user_id",
        "feature_name",
        F.coalesce("_online", "_offline").alias("value"),
        F.when(F.col("_online").isNotNull(), F.lit("online")).when(F.col("_offline").isNotNull(), F.lit("offline")).alias("source"),
    )
