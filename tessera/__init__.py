"""tessera: a churn feature store built on Spark DataFrames.

The package turns raw account records, an app event log and product reviews into
per-user feature groups, joins them into a training table, publishes key/field/value
snapshots for lookups, trains MLlib churn models and reports on data quality and drift.

Layout
------
``functions``  column expressions (ids, text, time, value encoding)
``sources``    reading, validating and writing tables
``operators``  DataFrame -> DataFrame building blocks (sessions, groups, online store, ML)
``plans``      end-to-end jobs that read the raw tables from a folder
``streaming``  Structured Streaming versions of the activity jobs
"""

__version__ = "0.1.0"
