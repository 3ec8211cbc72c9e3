"""Session helpers: recommended settings and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SHIPPED: set[str] = set()

# Settings the jobs are designed for: AQE re-plans joins and partition counts at run
# time and splits skewed join partitions; Arrow carries batches to Python workers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def side_by_side(spark: SparkSession, jobs: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Runs independent jobs at the same time and returns their results by name.

    One job's short stages and pauses leave cores idle, which the others then use."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}


def ship_package(spark: SparkSession) -> None:
    """Makes `tessera` importable in Python workers (as --py-files would), once per context.

    Only jobs that run Python on executors (Arrow UDFs, mapInPandas) need it; on a
    cluster where the package is installed on every node this is harmless."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="tessera-pkg-")
    path = os.path.join(out_dir, "tessera.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(app)
