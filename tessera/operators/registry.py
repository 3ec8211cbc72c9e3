"""Feature registry: typed projection of a group, conformance checks, input schema checks.

The registry is a small fixed table (one row per group and feature); it is read to the
driver to build plans, after a size check. Data checks run as one aggregate per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegralType, NumericType, StringType



# Declared type of each registry dtype.
DTYPE_TO_SPARK = {
    "int": "bigint",
    "float": "double",
    "bool": "boolean",
    "categorical": "string",
    "vector": "array<double>",
}

# Columns and types the jobs need from the raw inputs; helpful_yes and total_vote may be
# absent (then read as 0).
EXPECTED_SCHEMAS = {
    "user_accounts": [
        ("id", "bigint"), ("age", "bigint"), ("gender", "string"), ("region", "string"), ("education", "string"),
        ("loyalty_status", "string"), ("income", "double"), ("satisfaction_score", "int"), ("created_at", "timestamp_ntz"),
    ],
    "user_events": [
        ("event_id", "string"), ("user_id", "string"), ("event_type", "string"), ("metadata", "string"), ("ts", "timestamp_ntz"),
    ],
    "product_reviews": [
        ("review_id", "bigint"), ("reviewer_id", "string"), ("asin", "string"), ("review_text", "string"),
        ("overall", "double"), ("unix_review_time", "bigint"), ("helpful_yes", "bigint"), ("total_vote", "bigint"),
    ],
    "churn_outcomes": [("user_id", "string"), ("labeled_at", "timestamp_ntz"), ("churned", "int")],
}
OPTIONAL_COLUMNS = {("product_reviews", "helpful_yes"), ("product_reviews", "total_vote")}


def validate_schemas(tables: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """One row per expected column: expected and found type, and a status."""
    rows = []
    for table, expected in EXPECTED_SCHEMAS.items():
        found = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields} if table in tables else {}
        for column, want in expected:
            got = found.get(column)
            if got is None:
                status = "optional_missing" if (table, column) in OPTIONAL_COLUMNS else "missing"
            else:
                status = "ok" if got == want else "wrong_type"
            rows.append((table, column, want, got, status))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, found_type string, status string"
    )


def raise_on_schema_errors(report: DataFrame) -> None:
    bad = report.where(F.col("status").isin("missing", "wrong_type")).collect()
    if bad:
        details = ", ".join(f"{r.table_name}.{r.column_name} ({r.status})" for r in bad)
        raise ValueError(f"raw inputs do not match the expected schema: {details}")


def registry_rows(registry: DataFrame, group: str | None = None) -> list:
    rows = registry.where(F.col("group_name") == F.lit(group)) if group is not None else registry
    return rows.collect()


def group_exists(registry: DataFrame, group: str) -> bool:
    return registry.where(F.col("group_name") == F.lit(group)).limit(1).count() > 0


def project(registry: DataFrame, group: str, table: DataFrame) -> DataFrame:
    """The group's keys then its registered features, each cast to its declared type.

    Fails when the group is unknown or the table lacks a registered feature."""
    rows = registry_rows(registry, group)
    if not rows:
        raise ValueError(f"unknown feature group {group!r}")
    keys = list(rows[0]["keys"])
    seen = set()
    features = []
    for r in rows:
        if r["feature_name"] not in seen:
            seen.add(r["feature_name"])
            features.append((r["feature_name"], r["dtype"]))
    missing = [f for f, _ in features if f not in table.columns] + [k for k in keys if k not in table.columns]
    if missing:
        raise ValueError(f"group {group!r} lacks registered columns: {missing}")
    return table.select(*[F.col(k) for k in keys], *[F.col(f).cast(DTYPE_TO_SPARK[d]).alias(f) for f, d in features])


def _lossy(col: F.Column, data_type, dtype: str) -> F.Column:
    """True for a non-null value that the declared dtype cannot hold unchanged."""
    if dtype == "int":
        if isinstance(data_type, IntegralType):
            return F.lit(False)
        if isinstance(data_type, BooleanType):
            return F.lit(False)
        x = col.try_cast("double")
        return x.isNull() | (x != F.floor(x)) | F.isnan(x)
    if dtype == "float":
        if isinstance(data_type, (NumericType, BooleanType)):
            return F.lit(False)
        return col.try_cast("double").isNull()
    if dtype == "bool":
        if isinstance(data_type, BooleanType):
            return F.lit(False)
        return col.try_cast("boolean").isNull()
    if dtype == "vector":
        return F.lit(not isinstance(data_type, ArrayType))
    if dtype == "categorical":
        return F.lit(not isinstance(data_type, (StringType, NumericType, BooleanType)))
    return F.lit(False)


def conformance(registry: DataFrame, groups: dict[str, DataFrame]) -> DataFrame:
    """Per registered feature: 'missing' and 'lossy' counts; per group key: 'null_key'
    and 'repeated_key' counts. One aggregate per group table."""
    spark = registry.sparkSession
    rows = registry_rows(registry)
    by_group: dict[str, list] = {}
    for r in rows:
        by_group.setdefault(r["group_name"], []).append(r)
    parts = []
    for group, regs in by_group.items():
        table = groups.get(group)
        keys = list(regs[0]["keys"])
        if table is None:
            for r in regs:
                parts.append(spark.createDataFrame([(group, r["feature_name"], "missing", 1), (group, r["feature_name"], "lossy", 0)], "group_name string, item string, check string, count bigint"))
            continue
        types = {f.name: f.dataType for f in table.schema.fields}
        aggs = []
        names = []
        for i, r in enumerate(regs):
            f, d = r["feature_name"], r["dtype"]
            if f in types:
                aggs.append(F.count_if(F.col(f).isNotNull() & _lossy(F.col(f), types[f], d)).alias(f"_l{i}"))
            names.append((f, f in types, f"_l{i}"))
        for k in keys:
            aggs += [
                F.count_if(F.col(k).isNull()).alias(f"_null_{k}"),
                (F.count(F.col(k)) - F.count_distinct(F.col(k))).alias(f"_rep_{k}"),
            ]
        stats = table.agg(*aggs)
        structs = []
        for f, present, alias in names:
            structs.append(F.struct(F.lit(f).alias("item"), F.lit("missing").alias("check"), F.lit(0 if present else 1).cast("long").alias("count")))
            structs.append(F.struct(F.lit(f).alias("item"), F.lit("lossy").alias("check"), (F.col(alias) if present else F.lit(0)).cast("long").alias("count")))
        for k in keys:
            structs.append(F.struct(F.lit(k).alias("item"), F.lit("null_key").alias("check"), F.col(f"_null_{k}").cast("long").alias("count")))
            structs.append(F.struct(F.lit(k).alias("item"), F.lit("repeated_key").alias("check"), F.col(f"_rep_{k}").cast("long").alias("count")))
        parts.append(stats.select(F.explode(F.array(*structs)).alias("r")).select(F.lit(group).alias("group_name"), "r.item", "r.check", "r.count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
