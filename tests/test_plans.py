"""Physical plans: pruning, pushdown, no Python in native paths, no single-task windows."""

import contextlib
import io
import re

from cases import data_dir
from tessera.operators import sessions, text
from tessera.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_activity_plan_reads_only_needed_columns_and_spreads_hot_users(spark):
    ev = read_table(spark, data_dir("sf0.001"), "user_events")
    plan = plan_text(sessions.activity_measures(ev))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("metadata" not in s and "session_id" not in s and "ingested_at" not in s for s in schemas)
    assert "hashpartitioning(_user" in plan and "_bucket" in plan
    # every window is partitioned (by user and time bucket, or by user over the summary)
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert spec.startswith("_user")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sessionize_pushes_null_filters_to_the_scan(spark):
    ev = read_table(spark, data_dir("sf0.001"), "user_events")
    plan = plan_text(sessions.sessionize(ev))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(user_id)]" in plan


def test_text_features_stay_native_and_broadcast_the_checked_lexicon(spark):
    folder = data_dir("sf0.001")
    rv = read_table(spark, folder, "product_reviews").select("review_id", "review_text")
    plan = plan_text(text.text_features(rv, read_table(spark, folder, "sentiment_lexicon"), "review_id"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Generate explode" in plan or "Generate" in plan


def test_lookups_drop_unrequested_keys_before_the_aggregate(spark):
    from tessera.plans import online

    for job in (online.lookup_features, online.lookup_single_feature, online.lookup_misses, online.lookup_feature_group):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        aggregate = plan.index("Aggregate [key")
        assert "LeftSemi" in plan[aggregate:]
