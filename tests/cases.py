"""Where the test data lies, and tables made from a few rows."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def events_frame(spark, rows):
    """Events from (event_id, user_id, ts text, event_type) tuples."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "event_id string, user_id string, ts string, event_type string")
    return df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
