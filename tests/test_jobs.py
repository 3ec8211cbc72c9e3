"""Laws of whole jobs on the small and the irregular data sets."""

import glob
import json
import math
import os
import threading

import pytest
from pyspark.sql import functions as F

from cases import data_dir
from tessera.operators import online as store
from tessera.plans import events, features, monitoring, online, reviews
from tessera.sources.tables import read_table

SMALL = data_dir("sf0.001")
ODD = data_dir("odd")


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_csv_round_trip_keeps_text_whole(spark, folder):
    raw = read_table(spark, folder, "product_reviews")
    back = reviews.csv_export_roundtrip(spark, folder)
    assert back.schema == raw.schema
    assert back.count() == raw.count()

    def norm(df):
        # empty text reads back as null; compare with that mapping applied
        exprs = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
        return df.select(*exprs)

    a = norm(raw).exceptAll(norm(back))
    b = norm(back).exceptAll(norm(raw))
    # NaN equals NaN in Spark's set operations
    assert a.count() == 0 and b.count() == 0


def test_build_missing_groups_builds_once(spark, tmp_path):
    store = f"file://{tmp_path}/groups"
    first = {r["group_name"]: (r["rows"], r["built"]) for r in features.build_missing_groups(spark, SMALL, store).collect()}
    assert all(built for _, built in first.values()) and len(first) == 4
    second = {r["group_name"]: (r["rows"], r["built"]) for r in features.build_missing_groups(spark, SMALL, store).collect()}
    assert all(not built for _, built in second.values())
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}


def test_build_missing_groups_redoes_an_incomplete_write(spark, tmp_path):
    store = f"{tmp_path}/groups"
    features.build_missing_groups(spark, SMALL, f"file://{store}")
    for marker in glob.glob(f"{store}/churn_labels/v*/_SUCCESS"):
        os.remove(marker)
    again = {r["group_name"]: r["built"] for r in features.build_missing_groups(spark, SMALL, f"file://{store}").collect()}
    assert again == {"user_profile_features": False, "user_activity_features": False, "user_review_features": False, "churn_labels": True}


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_refresh_with_everything_new_equals_a_full_build(spark, folder):
    import datetime as dt

    full = rows(features.activity_frame(spark, folder))
    assert rows(events.refresh_entities(spark, folder, cutoff=dt.datetime(1990, 1, 1))) == full


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_refresh_keeps_rows_of_users_without_new_arrivals(spark, folder):
    import datetime as dt

    from tessera.operators import sessions

    cutoff = dt.datetime(2024, 6, 15)
    ev = read_table(spark, folder, "user_events")
    previous = {r["user_id"]: tuple(r) for r in sessions.activity_measures(ev.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))).collect()}
    chosen = {r[0] for r in ev.where((F.col("ingested_at") >= F.lit(cutoff).cast("timestamp_ntz")) & F.col("user_id").isNotNull()).select("user_id").distinct().collect()}
    full = {r["user_id"]: tuple(r) for r in features.activity_frame(spark, folder).collect()}
    got = {r["user_id"]: tuple(r) for r in events.refresh_entities(spark, folder, cutoff=cutoff).collect()}
    assert set(got) == set(previous) | chosen
    for u, row in got.items():
        assert row == (full[u] if u in chosen else previous[u])


def test_registry_projection_types_and_unknown_group(spark):
    out = monitoring.registry_projection(spark, SMALL)
    assert dict(out.dtypes)["age"] == "bigint" and dict(out.dtypes)["premium"] == "boolean"
    with pytest.raises(ValueError):
        monitoring.registry_projection(spark, SMALL, group="no_such_group")
    with pytest.raises(ValueError):
        monitoring.registry_projection(spark, SMALL, group="user_activity_features")  # lists event_vector


def test_registry_conformance_flags_drifted_names(spark):
    rep = {(r["group_name"], r["item"], r["check"]): r["count"] for r in monitoring.registry_conformance(spark, SMALL).collect()}
    assert rep[("user_activity_features", "event_vector", "missing")] == 1
    assert rep[("user_review_features", "sentiment_score", "missing")] == 1
    assert rep[("user_review_features", "topic_vector", "missing")] == 0
    assert rep[("user_profile_features", "user_id", "null_key")] == 0


def test_schema_validation_report(spark):
    rep = {(r["table_name"], r["column_name"]): r["status"] for r in monitoring.validate_raw_schemas(spark, SMALL).collect()}
    assert set(rep.values()) == {"ok"} and len(rep) == 25


def test_online_upsert_keeps_unpublished_fields_and_repeats_cleanly(spark):
    published = {(r["key"], r["field"]): r["value"] for r in online.online_upsert(spark, SMALL).collect()}
    snap = {(r["key"], r["field"]): r["value"] for r in online.online_snapshot(spark, SMALL).collect()}
    assert all(published[k] == v for k, v in snap.items())
    stale = [k for k in published if k[1] == "avg_helpful_ratio"]
    assert stale, "fields the snapshot lacks stay on their keys"


def test_nothing_differs_between_store_and_table_right_after_a_publish(spark):
    before = online.online_offline_skew(spark, SMALL).collect()
    stored = read_table(spark, SMALL, "stored_features").select("key", "field").distinct().groupBy("field").count()
    assert {r.field: r.online_only + r.equal + r.different for r in before if r.online_only + r.equal + r.different} == dict(stored.collect())
    published = store.serving_skew(online.online_upsert(spark, SMALL), online.online_snapshot(spark, SMALL)).collect()
    assert published and all(r.offline_only == 0 and r.different == 0 for r in published)


def test_lookups_account_for_every_request(spark):
    req = read_table(spark, SMALL, "feature_requests")
    single = {r["request_id"] for r in online.lookup_single_feature(spark, SMALL).collect()}
    allf = {r["request_id"] for r in online.lookup_features(spark, SMALL).collect()}
    misses = {r["request_id"] for r in online.lookup_misses(spark, SMALL).collect()}
    everything = {r[0] for r in req.select("request_id").collect()}
    assert single | allf | misses == everything
    assert not (misses & (single | allf))


def test_decoded_snapshot_round_trips_the_published_training_values(spark):
    training = {r["user_id"]: r for r in features.training_dataset(spark, SMALL).collect()}
    store = online.online_upsert(spark, SMALL)
    from tessera.operators import online as ops

    decoded = {r["user_id"]: r for r in ops.decode(store).collect()}
    for uid, row in list(training.items())[:50]:
        d = decoded[uid]
        for c in ("age", "income", "total_events", "premium", "gender", "avg_sentiment_score"):
            a, b = row[c], d[c]
            if a == "":
                a = None  # the store cannot tell empty text from a missing value
            if isinstance(a, float) and a is not None and b is not None:
                assert math.isclose(a, b, rel_tol=1e-9)
            else:
                assert a == b
        if row["topic_vector"] is not None:
            assert d["topic_vector"] == pytest.approx(row["topic_vector"], rel=1e-6)


def test_feature_groups_are_built_side_by_side(spark, monkeypatch):
    begun = threading.Barrier(len(features.GROUPS), timeout=60)
    for name in features.GROUPS:
        monkeypatch.setattr(features, name, lambda _, folder, name=name: (begun.wait(), f"{folder}/{name}")[1])
    assert features.build_groups(spark, "in") == {name: f"in/{name}" for name in features.GROUPS}


def test_auto_encode_features(spark):
    from tessera.operators.encoding import auto_encode

    df = spark.createDataFrame(
        [("u1", "a", True, 2.0, [1.0, 2.0]), ("u2", None, None, None, None), ("u3", "b", False, 1.0, [3.0])],
        "user_id string, g string, f boolean, x double, v array<double>",
    )
    got = {(r["user_id"], r["feature"]): r["value"] for r in auto_encode(df).collect()}
    assert got[("u1", "g_a")] == 1.0 and got[("u1", "g_b")] == 0.0 and got[("u2", "g_a")] == 0.0
    assert got[("u1", "f")] == 1.0 and got[("u3", "f")] == 0.0 and got[("u2", "f")] is None
    assert got[("u1", "v_1")] == 2.0 and got[("u3", "v_1")] is None and got[("u2", "v_0")] is None
    assert len(got) == 3 * 6


def test_snapshot_values_decode_to_training_values(spark):
    training = features.training_dataset(spark, SMALL)
    rows = {r["user_id"]: r.asDict() for r in training.collect()}
    snap = online.online_snapshot(spark, SMALL).collect()
    fields = {f.name: f.dataType.simpleString() for f in training.schema.fields}
    assert {r["field"] for r in snap} == set(fields) - {"user_id", "churned"}
    assert len(snap) == len(rows) * (len(fields) - 2)
    for r in snap:
        want = rows[r["key"][len("user:"):]][r["field"]]
        t, v = fields[r["field"]], r["value"]
        if want is None:
            assert v == ""
        elif t == "boolean":
            assert v == ("True" if want else "False")
        elif t.startswith("array"):
            assert json.loads(v) == pytest.approx([float(x) for x in want], rel=1e-6)
        elif t in ("double", "float"):
            assert math.isclose(float(v), want, rel_tol=1e-12) or (math.isnan(want) and math.isnan(float(v)))
        elif t == "bigint":
            assert int(v) == want
        else:
            assert v == want


def test_fallback_answers_from_store_then_training_table(spark):
    import duckdb

    from tessera.operators.online import encode_value

    answers = {r["request_id"]: (r["value"], r["source"]) for r in online.lookup_with_fallback(spark, SMALL).collect()}
    store = {
        (k, f): v
        for k, f, v in duckdb.sql(
            f"select key, field, arg_max(value, written_at) from '{SMALL}/stored_features.parquet' group by 1, 2"
        ).fetchall()
    }
    training = features.training_dataset(spark, SMALL)
    encoded = training.select("user_id", *[encode_value(F.col(f.name), f.dataType).alias(f.name) for f in training.schema.fields if f.name != "user_id"])
    offline = {r["user_id"]: r.asDict() for r in encoded.collect()}
    requests = read_table(spark, SMALL, "feature_requests").where(F.col("feature_name").isNotNull()).collect()
    assert set(answers) == {r["request_id"] for r in requests}
    for r in requests:
        key = None if r["user_id"] is None else "user:" + r["user_id"]
        if key is not None and (key, r["feature_name"]) in store:
            want = (store[(key, r["feature_name"])], "online")
        elif r["user_id"] in offline and r["feature_name"] in offline[r["user_id"]]:
            want = (offline[r["user_id"]][r["feature_name"]], "offline")
        else:
            want = (None, None)
        assert answers[r["request_id"]] == want


def test_training_table_is_reused_only_while_inputs_are_unchanged(spark, tmp_path):
    folder = str(tmp_path / "raw")
    for name in ("user_accounts", "user_events", "product_reviews", "churn_outcomes", "sentiment_lexicon"):
        read_table(spark, SMALL, name).write.parquet(f"{folder}/{name}.parquet")
    first = {r["user_id"]: r["churned"] for r in features.current_training_table(spark, folder).collect()}
    again = {r["user_id"]: r["churned"] for r in features.current_training_table(spark, folder).collect()}
    assert again == first
    # relabel every outcome as churned: the table must be rebuilt from the new file
    outcomes = read_table(spark, folder, "churn_outcomes").withColumn("churned", F.lit(1)).collect()
    spark.createDataFrame(outcomes, read_table(spark, folder, "churn_outcomes").schema).write.mode("overwrite").parquet(
        f"{folder}/churn_outcomes.parquet"
    )
    after = {r["user_id"]: r["churned"] for r in features.current_training_table(spark, folder).collect()}
    assert set(after.values()) <= {1, None} and after != first
