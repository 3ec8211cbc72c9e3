"""Sessions and activity measures on small hand-made logs."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cases import events_frame
from tessera.operators import sessions

# Mixed precision, a break only with exact gaps, a 24 h 5 min gap, a null type, an
# exact 30-minute gap and an anonymous event that still moves the recency anchor.
GOLDEN = [
    ("e1", "u1", "2024-01-01 10:00:00", "page_view"),
    ("e2", "u1", "2024-01-01 10:10:00", "add_to_cart"),
    ("e3", "u1", "2024-01-01 10:40:00.500000", "purchase"),
    ("e4", "u1", "2024-01-01 12:00:00.500000", "page_view"),
    ("e5", "u1", "2024-01-02 12:05:00.500000", "page_view"),
    ("e6", "u2", "2024-01-05 12:00:00", "purchase"),
    ("e7", "u3", "2024-01-03 00:00:00", None),
    ("e8", "u3", "2024-01-03 00:30:00", "search"),
    ("e9", None, "2024-01-06 12:00:00", "search"),
]

EXPECTED = {
    sessions.COMPAT: {
        "u1": (5, 1, 1, 2, 62.5, 3),
        "u2": (1, 1, 0, 1, 0.0, 1),
        "u3": (1, 0, 0, 1, 30.0, 3),
    },
    sessions.ELAPSED: {
        "u1": (5, 1, 1, 4, 2.5, 3),
        "u2": (1, 1, 0, 1, 0.0, 1),
        "u3": (1, 0, 0, 1, 30.0, 3),
    },
}

COLS = ["total_events", "purchase_count", "add_to_cart_count", "session_count", "avg_session_length", "last_active_days"]


def measures(df):
    return {r["user_id"]: tuple(r[c] for c in COLS) for r in df.collect()}


@pytest.mark.parametrize("mode", [sessions.COMPAT, sessions.ELAPSED])
@pytest.mark.parametrize("bucket_hours", [0.25, 1.0, 24.0, 10_000.0])
def test_golden_activity(spark, mode, bucket_hours):
    got = measures(sessions.activity_measures(events_frame(spark, GOLDEN), mode=mode, bucket_hours=bucket_hours))
    assert got == EXPECTED[mode]


def test_repeated_deliveries_count_once(spark):
    doubled = GOLDEN + GOLDEN[:3]
    got = measures(sessions.activity_measures(events_frame(spark, doubled)))
    assert got == EXPECTED[sessions.COMPAT]


def test_user_without_times_has_one_session(spark):
    rows = [("x1", "u9", None, "search"), ("x2", "u9", None, "purchase"), ("x3", "u1", "2024-01-01 00:00:00", "search")]
    got = measures(sessions.activity_measures(events_frame(spark, rows)))
    assert got["u9"] == (2, 1, 0, 1, 0.0, 0)


def test_sessionize_golden(spark):
    rows = sessions.sessionize(events_frame(spark, GOLDEN)).collect()
    got = {r["event_id"]: (round(r["gap_minutes"], 6), r["session_index"]) for r in rows}
    assert got == {
        "e1": (0.0, 0), "e2": (10.0, 0), "e3": (30.008333, 1), "e4": (80.0, 2), "e5": (1445.0, 3),
        "e6": (0.0, 0), "e7": (0.0, 0), "e8": (30.0, 0),
    }


def _brute_force_sessions(rows, limit_us=30 * 60 * 1_000_000):
    """Per event: exact gap and session number, by sorting each user's events in Python."""
    by_user = {}
    for eid, user, ts, _ in rows:
        by_user.setdefault(user, []).append((dt.datetime.fromisoformat(ts), eid))
    out = {}
    for user, evs in by_user.items():
        evs.sort()
        session, prev = 0, None
        for t, eid in evs:
            gap = 0 if prev is None else int((t - prev) / dt.timedelta(microseconds=1))
            if gap > limit_us:
                session += 1
            out[eid] = (gap, session)
            prev = t
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=6 * 3600)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([0.1, 0.5, 1.0, 3.0]),
)
def test_sessionize_matches_brute_force_for_any_bucket_width(spark, events, bucket_hours):
    base = dt.datetime(2024, 3, 1)
    rows = [
        (f"e{i:03d}", user, (base + dt.timedelta(seconds=sec * 7)).isoformat(sep=" "), "page_view")
        for i, (user, sec) in enumerate(events)
    ]
    got = sessions.sessionize(events_frame(spark, rows), bucket_hours=bucket_hours).collect()
    want = _brute_force_sessions(rows)
    assert {r["event_id"]: (round(r["gap_minutes"] * 60_000_000), r["session_index"]) for r in got} == want


def test_activity_ignores_input_order_and_partitioning(spark):
    from cases import data_dir
    from tessera.sources.tables import read_table

    ev = read_table(spark, data_dir("odd"), "user_events")
    base = {tuple(r) for r in sessions.activity_measures(ev).collect()}
    shuffled = ev.repartition(7).sortWithinPartitions("event_id", ascending=False)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {tuple(r) for r in sessions.activity_measures(shuffled, bucket_hours=0.5).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert again == base
