"""Reading the raw tables and writing offline-store tables.

Raw tables are Parquet files or folders named ``<folder>/<table>.parquet``. Feature
groups and derived tables are written as new versions of their table and read back, so
each job's result is a table in the store, not a lazy plan over the inputs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tessera.config import new_version

# Part of every fingerprint; raise it when stored tables change their meaning.
STORE_FORMAT = "3"

RAW_TABLES = (
    "user_accounts",
    "user_events",
    "product_reviews",
    "churn_outcomes",
    "stored_features",
    "feature_requests",
    "feature_registry",
    "sentiment_lexicon",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; Parquet timestamps without zone load as timestamp_ntz."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, fingerprint: str = "", **options: str) -> DataFrame:
    """Writes `df` as a new version of the table at `path` and returns it as read back.

    Earlier versions stay: tables returned before remain readable, and a failed write
    leaves the last complete version current. `fingerprint` names what the table was built from,
    `options` are those of Spark's Parquet writer."""
    target = version_path(path, fingerprint)
    df.write.options(**options).parquet(target)
    return df.sparkSession.read.parquet(target)


def version_path(path: str, fingerprint: str = "") -> str:
    """A folder for a new version of what is stored at `path`."""
    return f"{path.rstrip('/')}/{new_version()}-{_short(fingerprint)}"


def _short(fingerprint: str) -> str:
    return hashlib.md5(fingerprint.encode()).hexdigest()[:12]


def complete_versions(spark: SparkSession, path: str, inside: str = "") -> list[str]:
    """Folders of all complete versions at `path`, which may be a pattern.

    A version is complete when Spark's _SUCCESS marker stands in it, or in its folder `inside`."""
    marker = f"{inside}/_SUCCESS"
    # Spark's readers pass over names with a leading underscore; its file systems list them.
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v*{marker}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [str(f.getPath().toString()).removesuffix(marker) for f in found or ()]


def latest_version(spark: SparkSession, path: str, fingerprint: str | None = None, inside: str = "") -> str | None:
    """Folder of the newest complete version (of that fingerprint) at `path`, or None."""
    versions = complete_versions(spark, path, inside)
    return max((v for v in versions if fingerprint is None or v.endswith(_short(fingerprint))), default=None)


def current_table(spark: SparkSession, path: str, fingerprint: str | None = None) -> DataFrame | None:
    """The newest complete version of the table at `path`, or None."""
    version = latest_version(spark, path, fingerprint)
    return None if version is None else spark.read.parquet(version)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a finished write (its _SUCCESS marker exists).

    Uses only the Spark reader, so it works on any file system the cluster uses.
    """
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/_SUCCESS").limit(1).count()
        return True
    except AnalysisException:
        return False


def write_if_absent(spark: SparkSession, path: str, build) -> tuple[DataFrame, bool]:
    """The table at `path`, built and written only if no complete version exists.

    `build` is a zero-argument callable returning the DataFrame to write. Returns (table, built)."""
    table = current_table(spark, path)
    return (write_table(build(), path), True) if table is None else (table, False)


def input_fingerprint(spark: SparkSession, folder: str, names) -> str:
    """Order-independent fingerprint of the files behind raw tables: path, size and
    modification time of every file, hashed and summed on the executors (one small
    aggregate per table; file contents are not read)."""
    from pyspark.sql import functions as F

    parts = []
    for name in sorted(names):
        meta = spark.read.format("binaryFile").load(table_path(folder, name)).select("path", "modificationTime", "length")
        row = meta.agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")), F.lit(0)).alias("h"),
        ).first()
        parts.append(f"{name}:{row['n']}:{row['h']}")
    return "|".join([STORE_FORMAT, *parts])


def reuse_or_build(spark: SparkSession, path: str, fingerprint: str, build) -> DataFrame:
    """The newest version at `path` built from inputs with this fingerprint, or else `build()` written there."""
    table = current_table(spark, path, fingerprint)
    return write_table(build(), path, fingerprint) if table is None else table
