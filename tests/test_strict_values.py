"""Which texts count as JSON, as numbers and as values of a field; bins at their edges. All rows are made up."""

from pyspark.sql import functions as F

from tessera.operators import events, monitor, online
from tessera.operators.imputation import impute_by_pattern

LOG = "event_id string, user_id string, event_type string, metadata string"


def log(spark, texts, event_type="rating_given"):
    return spark.createDataFrame([(str(i), "u", event_type, t) for i, t in enumerate(texts)], LOG)


def test_only_json_objects_and_values_of_the_right_kind_count(spark):
    texts = ['{"rating":NaN}', "{'rating':1}", '[{"rating":1}]', '{"rating":1} x', "{", "7", None,
             '{"rating":2}', '{"rating":"5"}', '{"rating":4.0}', '{"product_id":7}', '{"product_id":{"a":1}}', '{"product_id":"p"}']
    row = events.event_metadata_features(log(spark, texts)).first()
    assert (row.malformed_metadata, row.avg_rating_given, row.distinct_products, row.top_payment_method) == (6, 3.0, 1, None)


def test_every_field_becomes_features(spark):
    texts = ['{"a b":1,"c":"x"}', '{"a b":3.5,"c":"y"}', '{"a b":"3","c":"y"}', '{"A B":null,"c":"x","d":[1],"é.$":true}', "{}", "nonsense"]
    got = {tuple(r) for r in events.metadata_field_features(log(spark, texts)).collect()}
    assert got == {("u", "a b", 3, 2.25, 1, "3"), ("u", "c", 4, None, 2, "x"), ("u", "d", 1, None, 0, None), ("u", "é.$", 1, None, 0, None)}
    more = events.metadata_field_features(log(spark, [t and t.replace("{}", '{"new":1}') for t in texts]))
    assert {tuple(r) for r in more.collect()} == got | {("u", "new", 1, 1.0, 0, None)}


def test_stored_text_decodes_only_as_a_whole(spark):
    cases = {
        "double": {"1.5": 1.5, "-2e3": -2000.0, "1.5d": None, "NaN": None, "": None, " 1": None},
        "bigint": {"12": 12, "12.5": None, "0x1": None, "12L": None},
        "array<double>": {"[1, -2.5]": [1.0, -2.5], "[]": [], "[1] x": None, '["NaN"]': None, "[1,]": None, "[null]": None},
    }
    for kind, values in cases.items():
        table = spark.createDataFrame([(v,) for v in values], "v string")
        got = {r.v: r.d for r in table.select("v", online.decode_text(F.col("v"), kind).alias("d")).collect()}
        assert got == values


def test_values_lie_within_the_edges_of_their_bin(spark):
    values = [0.0, 17.0, 34.0, 0.68, 0.1 + 0.2, 33.32] + [34 * i / 50 for i in range(50)]
    bins = monitor.histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x").collect()
    for b in bins:
        assert b["count"] == sum(b.lower <= v < b.upper or (b.bin == 49 and v == 34.0) for v in values)


def test_groups_hold_fields_of_event_types_added_later(spark):
    state = spark.createDataFrame([("user:u", f, "1") for f in ("event_vector_new", "total_events", "age")], "key string, field string, value string")
    requests = spark.createDataFrame([(1, "u", None)], "request_id long, user_id string, feature_name string")
    assert {r.field for r in online.lookup_group(requests, state).collect()} == {"event_vector_new", "total_events"}


def test_medians_between_whole_numbers_stay_so(spark):
    table = spark.createDataFrame([("a", 1, None), ("b", 2, 4), ("c", None, None)], "user_id string, last_review_days long, x_count long")
    got = impute_by_pattern(table)
    assert dict(got.dtypes)["last_review_days"] == "double"
    assert {tuple(r) for r in got.collect()} == {("a", 1.0, 0), ("b", 2.0, 4), ("c", 1.5, 0)}
