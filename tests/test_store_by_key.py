"""The online store read by key."""

from cases import data_dir
from pyspark.sql import functions as F

from tessera.operators import online
from tessera.plans import online as jobs
from tessera.sources.tables import read_table, write_table


def rows_read(df):
    """Rows that the scan of a collected plan without shuffles gave out."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_pieces_without_the_key_are_not_read(spark, tmp_path):
    # Made-up users with even numbers; odd ones fall between them and only the Bloom filters tell them apart.
    state = spark.range(0, 400_000, 2).select(F.format_string("user:%012d", "id").alias("key"), F.lit("age").alias("field"), F.col("id").cast("string").alias("value"))
    small = {"parquet.block.size": "200000", "parquet.page.size": "20000", "parquet.page.row.count.limit": "1000"}
    table = write_table(online.by_key(state), str(tmp_path), **online.KEY_FILTERS, **small)
    found = online.of_keys(table, ["user:000000123456"])
    assert [r["value"] for r in found.collect()] == ["123456"]
    assert rows_read(found) < 20_000
    assert rows_read(online.of_keys(table, ["user:000000123457"])) == 0


def test_a_user_has_the_latest_push_of_each_field(spark):
    folder = data_dir("odd")
    pushes = read_table(spark, folder, "stored_features").collect()
    latest = {}
    for r in sorted(pushes, key=lambda r: r.written_at):
        latest.setdefault(r.key, {})[r.field] = r.value
    for key in sorted(k for k in latest if k.startswith("user:"))[:3]:
        assert jobs.read_user(spark, folder, key.removeprefix("user:")) == latest[key]
    assert jobs.read_user(spark, folder, "nobody") == {}
