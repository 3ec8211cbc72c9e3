"""Publishing records to an external key-value service from the executors.

`publish_hashes` groups a long (key, field, value) snapshot into one hash per key and
hands each partition's hashes to a client built on the executor, in batches. Writes are
idempotent (a hash set overwrites the same fields with the same values), so a retried
task re-sends its partition without changing the result.

A client is any object with ``hset_many(items)`` taking a list of (key, {field: value})
and ``close()``. `client_factory` is a picklable zero-argument callable returning one;
for a Redis deployment it would wrap a pipeline of HSET calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashes(snapshot: DataFrame) -> DataFrame:
    """One row (key, fields) for each key of a long snapshot."""
    return snapshot.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))


def publish_hashes(snapshot: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> DataFrame:
    """Sends one hash per key; returns (key, fields) for every key sent."""
    from tessera.session import ship_package

    ship_package(snapshot.sparkSession)

    def push(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        try:
            for pdf in batches:
                items = [(k, dict(m)) for k, m in zip(pdf["key"], pdf["fields"])]
                for i in range(0, len(items), batch_size):
                    client.hset_many(items[i : i + batch_size])
                yield pd.DataFrame({"key": pdf["key"], "fields": [len(m) for m in pdf["fields"]]})
        finally:
            client.close()

    return hashes(snapshot).mapInPandas(push, "key string, fields long")
