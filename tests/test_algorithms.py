"""Distributed algorithms against plain Python versions on small random inputs."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from saleslake.operators import attribution, customers, events, generate, sampling
from saleslake.streaming.events import sessions_from_partials

BASE = datetime(2026, 1, 1)


def _py_sessions(rows, gap):
    out = {}
    by_key = {}
    for key, eid, ts in rows:
        by_key.setdefault(key, []).append((ts, eid))
    for key, items in by_key.items():
        items.sort()
        start, prev = None, None
        for ts, eid in items:
            if prev is None or (ts - prev).total_seconds() > gap:
                start = eid
            out[eid] = start
            prev = ts
    return out


def test_bucketed_gap_sessions_match_a_scan(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        key = rnd.choice(["k1", "k2", "k3"])
        ts = BASE + timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 3600]) * rnd.randint(0, 40))
        rows.append((key, f"E{i:04d}", ts))
    df = spark.createDataFrame(rows, "key string, event_id string, event_ts timestamp")
    got = {r["event_id"]: r["session_start"] for r in events.gap_sessions(df, "key", 1800, bucket_seconds=900).collect()}
    assert got == _py_sessions(rows, 1800)


def test_last_touch_matches_brute_force(spark):
    rnd = random.Random(4)
    evs = [(f"E{i:03d}", rnd.choice(["c1", "c2"]), BASE + timedelta(hours=rnd.randint(0, 24 * 30)), rnd.choice(["a", None, "b"])) for i in range(150)]
    ords = [(f"O{i:03d}", rnd.choice(["c1", "c2", "c3"]), BASE + timedelta(hours=rnd.randint(0, 24 * 40)), None) for i in range(80)]
    e = spark.createDataFrame(evs, "event_id string, customer_id string, event_ts timestamp, utm_source string")
    o = spark.createDataFrame(ords, "order_id string, customer_id string, order_at timestamp, order_value decimal(31,2)")
    got = {r["order_id"]: r["touch_event_id"] for r in attribution.last_touch(o, e, bucket_seconds=86400 * 2).collect()}
    for oid, cid, at, _ in ords:
        ok = [(ts, eid) for eid, c, ts, _ in evs if c == cid and at - timedelta(days=7) <= ts <= at]
        assert got[oid] == (max(ok)[1] if ok else None)


def test_sample_ignores_partitioning_and_draws_each_copy(spark):
    rows = [(i % 50, "x") for i in range(5000)] + [(999, "hot")] * 20000
    df = spark.createDataFrame(rows, "k int, s string")
    a = Counter(map(tuple, sampling.bernoulli_sample(df.repartition(3), 0.1, seed=9, chunk=64).collect()))
    b = Counter(map(tuple, sampling.bernoulli_sample(df.repartition(11), 0.1, seed=9, chunk=64).collect()))
    assert a == b
    hot = a[(999, "hot")]
    assert abs(hot - 2000) <= 4 * (20000 * 0.1 * 0.9) ** 0.5 + 1
    assert all(a[k] <= 100 for k in a if k[0] != 999)


def test_generated_rows_ignore_partitioning(spark):
    cust = spark.createDataFrame([(f"C{i}",) for i in range(30)] + [(None,)], "customer_id string")
    prod = spark.createDataFrame(
        [("P1", "1.00", "true"), ("P2", "2.00", " TRUE "), ("P3", "3.00", "false"), ("P4", None, "true")],
        "product_id string, unit_price string, active string",
    )
    at = datetime(2026, 7, 1, 3, 0)
    a = generate.generate_orders(spark, cust, prod, 12000, 5, at).collect()
    b = generate.generate_orders(spark, cust.repartition(5), prod.repartition(3), 12000, 5, at).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ids = [r["order_id"] for r in a]
    assert len(set(ids)) == 12000 and "ORD-20260701030000-0001" in ids and "ORD-20260701030000-12000" in ids
    assert {r["product_id"] for r in a} == {"P1", "P2"}
    assert {r["quantity"] for r in a} == {"1", "2", "3", "4"}
    counts = Counter(r["customer_id"] for r in a)
    assert len(counts) == 30 and max(counts.values()) < 2 * 12000 / 30


def test_identity_groups_chain_through_emails(spark):
    rows = [
        ("C1", "A@x.com"),
        ("C2", " a@x.com"),
        ("C2", "b@y.com"),
        ("C3", "B@Y.COM "),
        ("C4", None),
        ("C5", ""),
        ("C6", "z@z.com"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, email string")
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in customers.customer_identity_groups(df).collect()}
    assert got == {
        "C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1), "C5": ("C5", 1), "C6": ("C6", 1),
    }


def test_only_windows_past_the_lateness_are_closed(spark):
    from saleslake.streaming.events import closed_windows, event_count_partials, event_counts_from_partials

    # Made-up events for the test: one copy delivered twice, one event five days later.
    rows = [
        ("E1", "2026-01-01T00:01:00Z", "c1", "page_view"),
        ("E1", "2026-01-01T00:01:00Z", "c1", "page_view"),
        ("E2", "2026-01-01T00:03:00Z", None, "page_view"),
        ("E3", "2026-01-06T00:00:00Z", "c2", "search"),
    ]
    batch = spark.createDataFrame(rows, "event_id string, event_timestamp string, customer_id string, event_type string")
    counts = event_counts_from_partials(event_count_partials(batch))
    got = {(str(r["window_start"]), r["event_type"]): (r["events"], r["visitors"]) for r in counts.collect()}
    assert got == {("2026-01-01 00:00:00", "page_view"): (2, 1), ("2026-01-06 00:00:00", "search"): (1, 1)}
    closed = [(str(r["window_start"]), r["event_type"]) for r in closed_windows(counts).collect()]
    assert closed == [("2026-01-01 00:00:00", "page_view")]


def test_each_closed_window_is_emitted_once(spark, tmp_path):
    from saleslake.streaming.events import emit_closed_windows

    columns = "window_start timestamp, window_end timestamp, event_type string, events bigint"
    window = lambda day, kind: (datetime(2026, 1, day), datetime(2026, 1, day, 0, 5), kind, 1)
    first = [window(1, "search"), window(1, None), window(6, "search")]
    path = str(tmp_path / "closed")
    for rows in ([], first, first, [*first, window(11, "search")]):
        emit_closed_windows(spark.createDataFrame(rows, columns), path)
    emitted = [(r.window_start.day, r.event_type) for r in spark.read.parquet(path).collect()]
    assert sorted(emitted, key=str) == sorted([(1, "search"), (1, None), (6, "search")], key=str)


def test_identity_groups_follow_a_long_chain(spark):
    # Made-up customers: C00 and C01 share one address, C01 and C02 the next, and so on.
    rows = []
    for i in range(60):
        rows.append((f"C{i:02d}", f"link{i}@x.com"))
        rows.append((f"C{i + 1:02d}", f"LINK{i}@x.com "))
    rows.append(("D01", "alone@x.com"))
    df = spark.createDataFrame(rows, "customer_id string, email string")
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in customers.customer_identity_groups(df).collect()}
    assert got["D01"] == ("D01", 1)
    assert {v for k, v in got.items() if k != "D01"} == {("C00", 61)}


def test_session_pieces_go_on_over_bucket_bounds(spark):
    # Made-up events: seconds after a bucket's start, 21,600 to a bucket; a piece ends after 1,800 idle seconds.
    times = [0, 1800, 3601, 21_000, 21_599, 21_600, 23_400, 25_201, 43_199, 43_200 + 1799, 43_200 + 3601]
    rows = [(s, f"{s}-{t}", t, "checkout" if t == 21_600 else "page_view") for s in ("a", "b") for t in times] + [("a", "none", None, "page_view")]
    events = spark.createDataFrame(rows, "session_id string, event_id string, t long, event_type string").withColumn("event_ts", F.timestamp_seconds("t"))
    pieces = sessions_from_partials(events.drop("t")).select("session_id", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "events", "cart_adds", "checkouts")
    expected = [(0, 1800, 2, 0, 0), (3601, 3601, 1, 0, 0), (21_000, 23_400, 4, 0, 1), (25_201, 25_201, 1, 0, 0), (43_199, 44_999, 2, 0, 0), (46_801, 46_801, 1, 0, 0)]
    assert sorted(map(tuple, pieces.collect())) == [(s, *piece) for s in ("a", "b") for piece in expected]
    plan = pieces._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 3, plan
