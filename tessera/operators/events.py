"""Event-log features beyond the activity group: JSON metadata and point-in-time counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import EVENT_TYPES
from tessera.functions.columns import MICROS_PER_DAY, div_toward_zero, epoch_micros, surrogate_id

def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries of an event are exact copies)."""
    return events.dropDuplicates(["event_id"])


def is_json_object(text: Column) -> Column:
    """True for text that is one JSON object and nothing else; NaN and single quotes are not JSON."""
    # In brackets the text must be a list of one object: trailing text and lists fail.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, 0).isNotNull(), F.lit(False))


def as_text(value: Column) -> Column:
    """The text of a JSON value (variant); null for values of any other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_number(value: Column) -> Column:
    """The number that a JSON value (variant) is; null for values of any other kind."""
    numeric = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return F.when(numeric, F.try_variant_get(value, "$", "double"))


def event_metadata_features(events: DataFrame) -> DataFrame:
    """Per user: distinct products touched, favourite payment method on purchases,
    mean numeric rating given, and rows whose metadata is not a JSON object.

    Parsing is native (variant); the favourite method is an arg-max over a partial
    (user, method) count, so no user's rows are gathered in one place.
    """
    # Repeated deliveries are equal in every column, so a few columns tell them apart without sorting rows.
    ev = events.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "event_type", "metadata").distinct()
    whole = F.try_parse_json("metadata")
    product, method, rating = (F.try_variant_get(whole, f"$.{c}", "variant") for c in ("product_id", "payment_method", "rating"))
    ev = ev.select(
        "user_id",
        "event_type",
        is_json_object(F.col("metadata")).alias("_valid"),
        F.col("metadata").isNotNull().alias("_present"),
        F.struct(as_text(product).alias("product_id"), as_text(method).alias("payment_method"), as_number(rating).alias("rating")).alias("_m"),
    )
    valid = F.col("_valid")
    per_user = ev.groupBy("user_id").agg(
        F.count_distinct(F.when(valid, F.col("_m.product_id"))).cast("long").alias("distinct_products"),
        F.avg(F.when(valid & (F.col("event_type") == F.lit("rating_given")), F.col("_m.rating"))).alias("avg_rating_given"),
        F.count_if(F.col("_present") & ~valid).cast("long").alias("malformed_metadata"),
    )
    methods = (
        ev.where(valid & (F.col("event_type") == F.lit("purchase")) & F.col("_m.payment_method").isNotNull())
        .groupBy("user_id", F.col("_m.payment_method").alias("method"))
        .agg(F.count("*").alias("_n"))
    )
    favourite = methods.groupBy("user_id").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("method").alias("m"))).getField("m").alias("top_payment_method")
    )
    return per_user.join(favourite, "user_id", "left").select(
        "user_id", "distinct_products", "top_payment_method", "avg_rating_given", "malformed_metadata"
    )


def metadata_field_features(events: DataFrame) -> DataFrame:
    """Per user and field found in the JSON metadata: how often it occurs, the mean of its numbers,
    its distinct texts and the most frequent one (of equals the smallest).

    No field is named in advance: every top-level key becomes rows of its own. Fields whose value is
    null do not occur; truth values, lists and objects only count as occurrences."""
    # One row for each event, and its metadata only where it is a JSON object.
    ev = events.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "metadata").distinct()
    parsed = ev.where(is_json_object(F.col("metadata"))).select("user_id", F.try_parse_json("metadata").alias("_all"))
    found = parsed.lateralJoin(events.sparkSession.tvf.variant_explode(F.col("_all").outer()))
    kind = F.schema_of_variant("value")
    fields = found.where(kind != "VOID").select("user_id", F.col("key").alias("field"), as_number(F.col("value")).alias("_n"), as_text(F.col("value")).alias("_t"))
    # Equal texts are counted before any user's values meet.
    texts = fields.groupBy("user_id", "field", "_t").agg(F.count("*").alias("_rows"), F.sum("_n").alias("_sum"), F.count("_n").alias("_numbers"))
    best = F.struct((-F.col("_rows")).alias("n"), F.col("_t").alias("t"))
    return texts.groupBy("user_id", "field").agg(
        F.sum("_rows").alias("occurrences"),
        F.try_divide(F.sum("_sum"), F.sum("_numbers")).alias("mean"),
        F.count("_t").alias("distinct_texts"),
        F.min(F.when(F.col("_t").isNotNull(), best)).getField("t").alias("top_text"),
    )


def point_in_time_activity(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Activity as of each label's time: events after labeled_at never count.

    Events are first reduced to one row per (user, day). A per-user window over that
    day-level timeline merged with the labels gives everything before the label's day;
    the label's own day is then added exactly from that day's events. No label is ever
    paired with more than one day of its user's events, so a hot user does not
    multiply work by its whole history.
    """
    labels = outcomes.where(F.col("churned").isNotNull()).select("user_id", "labeled_at", "churned").distinct()
    ev = distinct_events(events).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "event_type", F.to_date("ts").alias("day")
    )
    typed = F.col("event_type").isNotNull()
    daily = ev.groupBy("user_id", "day").agg(
        F.count_if(typed).alias("_n"),
        F.count_if(F.col("event_type") == F.lit("purchase")).alias("_p"),
        F.max(F.when(typed, epoch_micros("ts"))).alias("_last"),
    )
    lab = labels.withColumn("day", F.to_date("labeled_at"))
    timeline = daily.select(
        "user_id", "day", F.lit(1).alias("_order"), "_n", "_p", "_last",
        F.lit(None).cast("timestamp_ntz").alias("labeled_at"), F.lit(None).cast("int").alias("churned"),
    ).unionByName(
        lab.select(
            "user_id", "day", F.lit(0).alias("_order"), F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_p"),
            F.lit(None).cast("long").alias("_last"), "labeled_at", F.col("churned").cast("int"),
        )
    )
    # labels sort before their own day's events, so running sums stop at the day before
    w = Window.partitionBy("user_id").orderBy("day", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = timeline.select(
        "user_id", "day", "_order", "labeled_at", "churned",
        F.sum("_n").over(w).alias("_n_before"),
        F.sum("_p").over(w).alias("_p_before"),
        F.max("_last").over(w).alias("_last_before"),
    ).where(F.col("_order") == 0)
    same_day = (
        lab.join(ev, ["user_id", "day"])
        .where(F.col("ts") <= F.col("labeled_at"))
        .groupBy("user_id", "labeled_at", "churned")
        .agg(
            F.count_if(typed).alias("_n_day"),
            F.count_if(F.col("event_type") == F.lit("purchase")).alias("_p_day"),
            F.max(F.when(typed, epoch_micros("ts"))).alias("_last_day"),
        )
    )
    joined = before.join(same_day, ["user_id", "labeled_at", "churned"], "left")
    last = F.greatest(F.col("_last_before"), F.col("_last_day"))
    return joined.select(
        "user_id",
        "labeled_at",
        F.col("churned").cast("int").alias("churned"),
        (F.coalesce("_n_before", F.lit(0)) + F.coalesce("_n_day", F.lit(0))).cast("long").alias("total_events"),
        (F.coalesce("_p_before", F.lit(0)) + F.coalesce("_p_day", F.lit(0))).cast("long").alias("purchase_count"),
        div_toward_zero(epoch_micros("labeled_at") - last, MICROS_PER_DAY).alias("last_active_days"),
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per cohort (month of the users' first event) and later month: its users, how many are active, and their share.

    Months are calendar months in which any user is active. A user is reduced to the set of their months first."""
    timed = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    active = timed.select("user_id", F.trunc(F.to_date("ts"), "month").alias("month")).distinct()
    users = active.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    counts = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").count()
    # From here on there are only months.
    row = F.struct("month", "count")
    per_cohort = counts.groupBy("cohort").agg(F.map_from_entries(F.collect_list(row)).alias("found"))
    months = counts.agg(F.collect_set("month")).scalar()
    grid = per_cohort.withColumn("months", months).select("cohort", "found", F.explode("months").alias("month")).where("month >= cohort")
    size, here = F.get(F.map_values(F.map_filter("found", lambda m, _: m == F.col("cohort"))), F.lit(0)), F.coalesce(F.try_element_at("found", F.col("month")), F.lit(0))
    return grid.select("cohort", "month", size.alias("users"), here.alias("active"), (here / size).alias("retention"))


def clean_type(event_type: Column) -> Column:
    """Lower-cased, without white space of any kind around it; null when nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(event_type, r"(?U)^\s+|\s+$", "")), F.lit(""))


def find_faults(events: DataFrame, accounts: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Each event once, as delivered, with its `faults` in ascending order (none for a clean event)."""
    known = accounts.select(surrogate_id("id").alias("_known")).distinct()
    cleaned, metadata = clean_type(F.col("event_type")), F.col("metadata")
    rules = {
        "bad_metadata": metadata.isNotNull() & ~is_json_object(metadata),
        "no_time": F.col("ts").isNull(),
        "no_type": cleaned.isNull(),
        "no_user": F.col("user_id").isNull(),
        "unknown_type": ~cleaned.isin(*event_types),
        "unknown_user": F.col("user_id").isNotNull() & F.col("_known").isNull(),
    }
    joined = distinct_events(events).join(known, F.col("user_id") == F.col("_known"), "left")
    faults = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return joined.withColumn("faults", faults).drop("_known")
