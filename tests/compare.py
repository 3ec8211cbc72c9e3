"""Comparison of a Spark result with rows from a DuckDB statement."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "user_accounts",
    "user_events",
    "product_reviews",
    "churn_outcomes",
    "stored_features",
    "feature_requests",
    "feature_registry",
    "sentiment_lexicon",
)


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def diff(spark_df, cols: list[str], rows: list[tuple], key: list[str], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and DuckDB rows, matched on `key` columns."""
    names = list(spark_df.columns)
    problems = []
    if [c for c in names] != [c for c in cols]:
        problems.append(f"columns differ: {names} vs {cols}")
        return problems
    got = {}
    for r in spark_df.collect():
        d = r.asDict()
        got.setdefault(tuple(_norm(d[k]) for k in key), []).append(d)
    want = {}
    for r in rows:
        d = dict(zip(cols, r))
        want.setdefault(tuple(_norm(d[k]) for k in key), []).append(d)
    if set(got) != set(want):
        missing = list(set(want) - set(got))[:limit]
        extra = list(set(got) - set(want))[:limit]
        problems.append(f"keys differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}")
    for k in set(got) & set(want):
        if len(got[k]) != len(want[k]):
            problems.append(f"row count for {k}: {len(got[k])} vs {len(want[k])}")
            continue
        for g, w in zip(got[k], want[k]):
            for c in cols:
                if not _close(g[c], w[c], rel):
                    problems.append(f"{k} {c}: {g[c]!r} vs {w[c]!r}")
        if len(problems) > limit:
            break
    return problems[: limit + 1]
