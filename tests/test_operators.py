"""Small golden cases for the building blocks."""

import hashlib
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions import columns
from tessera.functions.columns import md5_mod, surrogate_id, unit_uniform
from tessera.operators import ml, online, profile, quantiles, ranking, reviews, text
from tessera.operators.materialize import churn_labels


def test_surrogate_id_of_one(spark):
    assert spark.range(1, 2).select(surrogate_id("id")).first()[0] == "c4ca4238a0b9"


def test_md5_mod_equals_128_bit_arithmetic(spark):
    codes = ["A1", "A2", "A3", "A4", "A2QX7HOTKPL4M9", "ÉÅ日本", ""]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    for n in (3, 7, 2**31 - 1, 10**12 + 39):
        got = [r[0] for r in df.select(md5_mod("c", F.lit(n))).collect()]
        assert got == [int(hashlib.md5(c.encode()).hexdigest(), 16) % n for c in codes]


def test_reviewer_positions_golden(spark):
    df = spark.createDataFrame([(c,) for c in ["A1", "A2", "A3", "A4"]], "c string")
    assert [r[0] for r in df.select(md5_mod("c", F.lit(3))).collect()] == [0, 1, 2, 1]


def test_unit_uniform_matches_definition(spark):
    df = spark.createDataFrame([("abc",), ("c4ca4238a0b9",)], "k string")
    got = [r[0] for r in df.select(unit_uniform(42, "split", "k")).collect()]
    want = [int(hashlib.md5(f"42:split:{k}".encode()).hexdigest()[:13], 16) / 2**52 for k in ("abc", "c4ca4238a0b9")]
    assert got == want


def test_premium_flag(spark):
    df = spark.createDataFrame([("Gold",), ("Silver",), ("Regular",), (None,), ("gold",), ("SILVER ",)], "loyalty_status string")
    assert [r[0] for r in df.select(profile.premium_flag()).collect()] == [True, True, False, False, False, False]


def test_profile_median_interpolates(spark):
    table = spark.createDataFrame(
        [(f"u{i}", a) for i, a in enumerate([20, 30, 31, 50, None])], "user_id string, age bigint"
    )
    for c in ("gender", "location", "income", "education", "loyalty_status", "account_age_days", "premium", "device"):
        table = table.withColumn(c, F.lit(None).cast("double" if c == "income" else "long" if c == "account_age_days" else "boolean" if c == "premium" else "string"))
    out = {r["user_id"]: r for r in profile.user_profile_features(table).collect()}
    assert out["u4"]["age"] == 30.5
    assert out["u4"]["income"] is None  # a column with no value keeps its nulls
    assert out["u0"]["gender"] == "Unknown" and out["u0"]["account_age_days"] == 0


@pytest.mark.parametrize("limit", [3, 100_000])
def test_exact_quantiles_match_numpy_definition(spark, limit):
    rnd = random.Random(7)
    values = [rnd.choice([rnd.random() * 1000, float(rnd.randint(0, 20))]) for _ in range(3001)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    probs = [0.0, 0.1, 0.5, 0.9, 0.999, 1.0]
    got, n = quantiles.exact_quantiles(df, "x", probs, final_limit=limit, sketch_points=20)
    assert n == len(clean)
    for q, g in zip(probs, got):
        pos = q * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        want = clean[lo] + (clean[hi] - clean[lo]) * (pos - lo)
        assert g == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_label_group_latest_wins_and_churn_breaks_ties(spark):
    rows = [
        ("u1", "2024-04-01 00:00:00", 0), ("u1", "2024-05-01 00:00:00", 1),
        ("u2", "2024-05-01 00:00:00", 0), ("u2", "2024-05-01 00:00:00", 1),
        ("u3", "2024-05-01 00:00:00", None), ("u3", "2024-04-01 00:00:00", 0),
        ("u4", "2024-04-01 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "user_id string, labeled_at string, churned int").withColumn(
        "labeled_at", F.col("labeled_at").cast("timestamp_ntz")
    )
    assert {r["user_id"]: r["churned"] for r in churn_labels(df).collect()} == {"u1": 1, "u2": 1, "u3": 0}


def _lexicon(spark):
    # A made-up miniature lexicon for the test.
    rows = [("good", 1.9, "word"), ("bad", -2.5, "word"), ("very", 0.293, "booster"), ("not", None, "negator"),
            ("barely", -0.293, "booster")]
    return spark.createDataFrame(rows, "token string, valence double, kind string")


def test_sentiment_rules(spark):
    texts = [
        (1, "Good"), (2, "very good"), (3, "not good"), (4, "not so very good"), (5, "not a b c good"),
        (6, None), (7, ""), (8, " \t\n"), (9, "BAD!! barely bad"), (10, "nothing here"),
    ]
    df = spark.createDataFrame(texts, "review_id long, review_text string")
    got = {r["review_id"]: r["score"] for r in text.text_features(df, _lexicon(spark), "review_id", "review_text", "score", None).collect()}

    def norm(s):
        return s / math.sqrt(s * s + 15)

    assert got[1] == pytest.approx(norm(1.9))
    assert got[2] == pytest.approx(norm(1.9 + 0.293))
    assert got[3] == pytest.approx(norm(1.9 * -0.74))
    assert got[4] == pytest.approx(norm((1.9 + 0.293) * -0.74))
    assert got[5] == pytest.approx(norm(1.9))  # negator four tokens back does not count
    assert got[6] == got[7] == got[8] == got[10] == 0.0
    assert got[9] == pytest.approx(norm(-2.5 + (-2.5 - 0.293 * -1)))
    assert all(-1 < v < 1 for v in got.values())


def test_hashed_vectors_and_their_mean(spark):
    df = spark.createDataFrame([(1, "u", "alpha beta"), (2, "u", ""), (3, "v", "alpha alpha")], "review_id long, user_id string, review_text string")
    vec = {r["review_id"]: r["v"] for r in text.text_features(df, None, "review_id", "review_text", None, "v").collect()}

    def py_vec(tokens):
        raw = [0] * 16
        for t in tokens:
            h = hashlib.md5(t.encode()).hexdigest()
            raw[int(h[:8], 16) % 16] += 1 if h[8] in "01234567" else -1
        n = math.sqrt(sum(x * x for x in raw))
        return [x / n if n else 0.0 for x in raw]

    assert vec[1] == pytest.approx(py_vec(["alpha", "beta"]))
    assert vec[2] == [0.0] * 16
    assert vec[3] == pytest.approx(py_vec(["alpha"]))


def test_mean_vector_of_two_unit_vectors(spark):
    df = spark.createDataFrame([("u", [1.0, 0.0]), ("u", [0.0, 1.0])], "user_id string, v array<double>")
    got = df.groupBy("user_id").agg(text.mean_vector("v", dim=2).alias("m")).first()["m"]
    assert got == [0.5, 0.5]


def test_online_encoding_round_trip(spark):
    df = spark.createDataFrame(
        [("u1", True, None, 27, 0.1, [0.5, 0.25], "x"), ("u2", False, 1.5, None, 1.0e7, None, None)],
        "user_id string, premium boolean, age double, total_events bigint, income double, topic_vector array<float>, gender string",
    )
    snap = {(r["key"], r["field"]): r["value"] for r in online.snapshot(df).collect()}
    assert snap[("user:u1", "premium")] == "True" and snap[("user:u2", "premium")] == "False"
    assert snap[("user:u1", "age")] == "" and snap[("user:u1", "total_events")] == "27"
    assert json.loads(snap[("user:u1", "topic_vector")]) == [0.5, 0.25]
    assert float(snap[("user:u2", "income")]) == 1.0e7
    state = online.snapshot(df).withColumn("written_at", F.lit(None))
    types = {"premium": "boolean", "age": "double", "total_events": "bigint", "income": "double", "topic_vector": "array<double>", "gender": "string"}
    back = {r["user_id"]: r for r in online.decode(state, types).collect()}
    assert back["u1"]["premium"] is True and back["u1"]["age"] is None and back["u1"]["total_events"] == 27
    assert back["u1"]["topic_vector"] == [0.5, 0.25] and back["u2"]["topic_vector"] is None
    assert back["u2"]["income"] == 1.0e7 and back["u2"]["gender"] is None


def test_upsert_new_values_win_and_repeat_changes_nothing(spark):
    state = spark.createDataFrame([("k", "a", "1"), ("k", "b", "2"), ("j", "a", "9")], "key string, field string, value string")
    new = spark.createDataFrame([("k", "b", "3"), ("k", "c", "")], "key string, field string, value string")
    once = online.upsert(state, new)
    twice = online.upsert(once, new)
    expect = {("k", "a", "1"), ("k", "b", "3"), ("k", "c", ""), ("j", "a", "9")}
    assert {tuple(r) for r in once.collect()} == expect
    assert {tuple(r) for r in twice.collect()} == expect


def test_lookup_misses_reasons(spark):
    state = spark.createDataFrame([("user:a", "x", ""), ("user:a", "y", "1")], "key string, field string, value string")
    req = spark.createDataFrame(
        [(1, "a", "x"), (2, "a", "z"), (3, "b", None), (4, None, "x"), (5, "A", None), (6, "a", None)],
        "request_id long, user_id string, feature_name string",
    )
    got = {r["request_id"]: r["reason"] for r in online.lookup_misses(req, state).collect()}
    assert got == {2: "unknown_field", 3: "unknown_key", 4: "unknown_key", 5: "unknown_key"}
    assert {r["request_id"] for r in online.lookup_single(req, state).collect()} == {1}
    assert sorted(r["field"] for r in online.lookup_all(req, state).collect()) == ["x", "y"]


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, p double")
    row = ml.roc_auc(df, "p", "label").first()
    assert row["auc"] == pytest.approx(0.875) and (row["positives"], row["negatives"]) == (2, 2)


def test_classification_report_golden(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "t int, p int")
    rep = {r["class"]: r for r in ml.classification_report(pairs, "t", "p").collect()}
    assert rep["1"]["precision"] == pytest.approx(0.5) and rep["1"]["recall"] == pytest.approx(0.5)
    assert rep["0"]["precision"] == pytest.approx(2 / 3) and rep["0"]["support"] == 3
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["support"] == 5
    assert rep["weighted avg"]["recall"] == pytest.approx((0.5 * 2 + (2 / 3) * 3) / 5)


def test_split_laws_and_weights(spark):
    rows = [(f"u{i:04d}", i % 3 == 0) for i in range(503)]
    matrix = spark.createDataFrame([(u, [1.0], int(y)) for u, y in rows], "user_id string, features array<double>, label int")
    split = ml.stratified_split(matrix).collect()
    assert len(split) == 503
    for lab in (0, 1):
        n = sum(1 for r in split if r["label"] == lab)
        test = [r for r in split if r["label"] == lab and r["split"] == "test"]
        assert len(test) == math.floor(0.2 * n + 0.5)
        us = sorted((int(hashlib.md5(f"42:split:{r['user_id']}".encode()).hexdigest()[:13], 16), r["user_id"])
                    for r in split if r["label"] == lab)
        assert {u for _, u in us[: len(test)]} == {r["user_id"] for r in test}
    weights = ml.balanced_weights(matrix).collect()
    for lab in (0, 1):
        assert sum(r["weight"] for r in weights if r["label"] == lab) == pytest.approx(503 / 2)


def test_entity_index_is_dense_in_key_order(spark):
    keys = spark.createDataFrame([(i, hashlib.md5(str(i).encode()).hexdigest()[:12]) for i in range(1, 400)], "id long, user_id string")
    out = reviews.entity_index(keys, prefix_len=2).collect()
    ordered = sorted(out, key=lambda r: (r["user_id"], r["id"]))
    assert [r["position"] for r in ordered] == list(range(399))


@pytest.mark.parametrize("frequent", [-50, 0, 5, 50])
@pytest.mark.parametrize("final_limit", [1, 3, 100_000])
def test_exact_quantiles_with_one_frequent_value(spark, frequent, final_limit):
    from tessera.operators.quantiles import exact_quantiles

    values = sorted([float(frequent)] * 3000 + [float(x) for x in range(1, 11)])
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    wanted = [0.0, 4 / 3009, 0.5, 3004 / 3009, 1.0]
    got, n = exact_quantiles(frame, "x", wanted, final_limit=final_limit, sketch_points=20)
    assert n == len(values) and got == pytest.approx([values[round(q * 3009)] for q in wanted])


def test_flags_for_a_large_vocabulary(spark):
    from tessera.operators.encoding import auto_encode
    from tessera.operators.ml import one_hot

    frame = spark.range(10_001).select(F.col("id").cast("string").alias("user_id"), F.format_string("v%05d", "id").alias("plan"))
    vocabulary = [f"v{i:05d}" for i in range(10_001)]
    flags = frame.where("user_id in ('7', '10000')").select("user_id", one_hot(F.col("plan"), vocabulary).alias("f")).collect()
    assert all(r.f[int(r.user_id)] == 1.0 and sum(r.f) == 1.0 for r in flags)
    few = spark.createDataFrame([("a", "x", True, 2.5), ("b", None, None, None)], "user_id string, t string, b boolean, n double")
    got = {(r.user_id, r.feature): r.value for r in auto_encode(few).collect()}
    assert got == {("a", "b"): 1.0, ("a", "n"): 2.5, ("a", "t_x"): 1.0, ("b", "b"): None, ("b", "n"): None, ("b", "t_x"): 0.0}


def test_only_json_objects_are_valid_metadata(spark):
    from tessera.operators.events import event_metadata_features

    # Deliberately broken metadata, made up for this test.
    texts = ['{"a":1}', "{}", '{"a":1} x', "{'a':1}", "[]", "null", "", '{"a":', '{"a":1},{"b":2}', None]
    rows = [(f"e{i}", f"u{i}", "page_view", t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows + rows[:1], "event_id string, user_id string, event_type string, metadata string")
    got = {r.user_id: r.malformed_metadata for r in event_metadata_features(frame).collect()}
    assert got == {f"u{i}": int(2 <= i <= 8) for i in range(len(texts))}


def test_tables_survive_a_rerun_and_a_failed_write(spark, tmp_path):
    from tessera.sources.tables import current_table, reuse_or_build, write_table

    path = f"file://{tmp_path}/t"
    first = write_table(spark.range(3), path, "one")
    write_table(spark.range(5), path, "two")
    with pytest.raises(Exception):
        write_table(spark.range(2).select(F.raise_error(F.lit("stop")).alias("id")), path)
    assert first.count() == 3 and current_table(spark, path).count() == 5
    assert reuse_or_build(spark, path, "one", lambda: spark.range(9)).count() == 3


def test_publishing_is_done_when_the_job_returns(spark, tmp_path):
    from tessera.sources.sinks import publish_hashes

    class Client:
        def hset_many(self, items):
            for key, _ in items:
                with open(f"{tmp_path}/{key}", "a") as out:
                    out.write("x")

        def close(self):
            pass

    snapshot = spark.createDataFrame([("a", "f", "1"), ("a", "g", "2"), ("b", "f", "3")], "key string, field string, value string")
    assert {r.key: r.fields for r in publish_hashes(snapshot, Client).collect()} == {"a": 2, "b": 1}
    assert (tmp_path / "a").read_text() == (tmp_path / "b").read_text() == "x"


def test_iso_times_become_utc_in_any_session_zone(spark):
    texts = ["2024-03-31T02:30:00", "2024-03-31 02:30:00.25", "2024-01-01T03:00:00.000001+05:30", "2024-01-01T00:00Z", "2024-01-01T00:00:00-0130", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    want = ["2024-03-31 02:30:00", "2024-03-31 02:30:00.25", "2023-12-31 21:30:00.000001", "2024-01-01 00:00:00", "2024-01-01 01:30:00", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [r[0] for r in frame.orderBy("i").select(columns.iso_time("t").cast("string")).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text", ["yesterday", "", "2024-02-30T00:00:00", "2024-01-01", "01/02/2024 10:00"])
def test_other_time_text_fails_the_run(spark, text):
    with pytest.raises(Exception, match="Not an ISO 8601 time"):
        spark.createDataFrame([(text,)], "t string").select(columns.iso_time("t")).collect()


def test_serving_skew_compares_values_as_numbers_text_and_vectors(spark):
    served = {"k1": "1.0", "k2": "", "k3": "[1.0,2.0]", "k4": "[1.0]", "k5": "gold", "k6": "x"}
    computed = {"k1": "1.0000001", "k2": "0", "k3": "[1.0,2.0000001]", "k4": "[1.0,2.0]", "k5": "gold", "k7": "x"}
    a, b = (spark.createDataFrame([(k, "f", v) for k, v in x.items()], "key string, field string, value string") for x in (served, computed))
    extra = spark.createDataFrame([("k1", "g", "1")], b.schema)
    got = {tuple(r) for r in online.serving_skew(a, b.unionByName(extra)).collect()}
    assert got == {("f", 1, 1, 3, 2, 0.4), ("g", 0, 1, 0, 0, None)}


def test_positions_within_a_large_group_spread_over_partitions(spark):
    frame = spark.range(500).selectExpr("id", "if(id % 5 = 0, 'b', 'a') AS g")
    got = ranking.row_number_within(frame, "g", [F.col("id")], "n", 7).collect()
    assert all(r.n == (r.id // 5 + 1 if r.g == "b" else r.id - r.id // 5) for r in got) and len(got) == 500


def test_importance_belongs_to_the_columns_the_model_reads(spark, tmp_path):
    # Made-up rows: the first number decides the label, the second never varies, the third is noise.
    data = [(f"u{i}", int(i % 2), [float(i % 2), 7.0, float(i * 37 % 11)]) for i in range(120)]
    rows = spark.createDataFrame(data, "user_id string, label int, features array<double>")
    model = ml.logistic_regression(len(data)).fit(ml.as_vectors(rows))
    found = ml.permutation_importance(model, rows, {"decides": (0, 1), "constant": (1, 1), "noise": (2, 1), "empty": (3, 0)})
    importance = {r.feature: r.importance for r in found.collect()}
    assert {r.auc for r in found.collect()} == {1.0}
    assert importance["constant"] == importance["empty"] == 0
    assert importance["decides"] > 0.3 > importance["noise"] + 0.2


def test_auc_by_group_counts_ties_as_half(spark):
    rows = [("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.9, 1), ("a", 0.1, 0), ("b", 0.2, 1), ("b", 0.3, 1), ("c", 0.2, 1), ("c", 0.3, 0)]
    scored = spark.createDataFrame(rows, "g string, probability double, label int")
    assert {tuple(r) for r in ml.auc_by_group(scored, "g").collect()} == {("a", 0.875), ("b", None), ("c", 0.0)}
