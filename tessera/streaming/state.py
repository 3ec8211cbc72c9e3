"""Where streaming queries keep their state: on the executors' disks, in RocksDB, so that it may outgrow memory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a batch saves what it changed, not the whole state
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    # one memory limit for all partitions of an executor
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    # counting the rows costs a second lookup for every write
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}
# Every batch opens and saves each partition of the state, however few rows it has: two for each core are enough.
PARTITIONS_PER_CORE = 2


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a query that keeps state. The session's own settings stay as they are.

    A query copies the settings when it starts. One that continues a checkpoint keeps the state store and
    the number of partitions that the checkpoint began with."""
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    wanted = STATE_CONF | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
