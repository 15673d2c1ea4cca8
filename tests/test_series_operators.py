"""Sampled series: gaps, boundaries, history before the start, and the newest-points cut."""

import random
from datetime import datetime, timedelta, timezone

from helpers import rows
from shoptally.operators.asof import count_at
from shoptally.operators.series import SECOND, count_series, last_points, tracked_series

T0 = datetime(2026, 3, 5, 12, 0, 0, tzinfo=timezone.utc)


def points(spark, seconds, product="3", metric="viewed"):
    data = [(product, metric, T0 + timedelta(seconds=s)) for s in seconds]
    return spark.createDataFrame(data, "product string, metric string, ts timestamp")


def test_quiet_periods_repeat_and_history_counts(spark):
    s = count_series(points(spark, [0, 1, 2]), T0, T0 + timedelta(seconds=4), SECOND, metrics=["viewed"])
    assert [v for _, v in rows(s, "sample_ts", "value")] == [1, 2, 3, 3, 3]


def test_other_metrics_are_zero_rows(spark):
    s = count_series(points(spark, [0]), T0, T0 + timedelta(seconds=1), SECOND)
    assert rows(s, "metric", "value") == [("cart", 0), ("cart", 0), ("purchased", 0), ("purchased", 0), ("viewed", 1), ("viewed", 1)]


def test_session_from_one_to_three_seconds(spark):
    sessions = spark.createDataFrame(
        [(1, "3", T0 + timedelta(seconds=1), T0 + timedelta(seconds=3))],
        "session_id long, product string, start timestamp, stop timestamp",
    )
    s = tracked_series(points(spark, [0, 1, 2]), sessions, metrics=["viewed"])
    assert [v for _, v in rows(s, "sample_ts", "value")] == [2, 3, 3]


def test_invalid_sessions_give_nothing_and_copies_count_once(spark):
    start = T0
    sessions = spark.createDataFrame(
        [
            (1, "3", start, None),
            (2, "3", start, start - timedelta(seconds=1)),
            (3, "3", start, start),
            (3, "3", start, start),
        ],
        "session_id long, product string, start timestamp, stop timestamp",
    )
    s = tracked_series(points(spark, [-5, 0, 1]), sessions, metrics=["viewed"])
    assert rows(s, "session_id", "value") == [(3, 2)]


def test_newest_points_cut(spark):
    for n_points, kept in [(19, 19), (20, 20), (21, 20)]:
        s = count_series(points(spark, [0]), T0, T0 + timedelta(seconds=n_points - 1), SECOND, metrics=["viewed"])
        cut = last_points(s, ["product", "metric"], 20)
        direct = count_series(
            points(spark, [0]), T0, T0 + timedelta(seconds=n_points - 1), SECOND, newest=20, metrics=["viewed"]
        )
        assert cut.count() == kept
        assert rows(cut) == rows(direct)


def brute_count(pts, probes):
    return sorted(((k or ""), t, sum(1 for pk, pt in pts if pk == k and pt <= t)) for k, t in probes)


def test_count_at_matches_brute_force_with_ties_nulls_and_chunks(spark):
    rng = random.Random(1)
    keys = ["a", "b", None]
    pts = [(rng.choice(keys), rng.randint(-50, 400)) for _ in range(300)]
    probes = [(rng.choice(keys), rng.randint(-60, 420)) for _ in range(120)] + [(k, t) for k, t in pts[:20]]
    p = spark.createDataFrame(pts, "k string, t_us long")
    q = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(probes)], "k string, t_us long, i long")
    got = sorted(((r["k"] or ""), r["t_us"], r["value"]) for r in count_at(p, q, ["k"], chunk_us=37).collect())
    assert got == brute_count(pts, probes)


def test_count_at_with_given_probe_chunks(spark):
    rng = random.Random(4)
    pts = [(rng.choice(["a", "b"]), rng.randint(0, 400)) for _ in range(200)]
    probes = [(k, t) for k in ["a", "b"] for t in range(100, 300, 7)]
    p = spark.createDataFrame(pts, "k string, t_us long")
    q = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(probes)], "k string, t_us long, i long")
    chunks = spark.createDataFrame([(k, c) for k in ["a", "b"] for c in range(100 // 37, 300 // 37 + 1)], "k string, _chunk long")
    got = sorted((r["k"], r["t_us"], r["value"]) for r in count_at(p, q, ["k"], chunk_us=37, probe_chunks=chunks).collect())
    assert got == brute_count(pts, probes)


def test_series_never_decreases_and_ends_at_the_total(spark):
    rng = random.Random(9)
    products = ["1", "01", None]
    data = [
        (rng.choice(products), rng.choice(["viewed", "cart"]), T0 + timedelta(seconds=rng.randint(-30, 120)))
        for _ in range(400)
    ]
    pts = spark.createDataFrame(data, "product string, metric string, ts timestamp")
    stop = T0 + timedelta(seconds=120)
    s = count_series(pts, T0, stop, timedelta(seconds=7))
    by_key = {}
    for p, m, _, v in rows(s, "product", "metric", "sample_ts", "value"):
        by_key.setdefault((p, m), []).append(v)
    for (p, m), values in by_key.items():
        assert values == sorted(values)
        last_sample = T0 + timedelta(seconds=7 * (len(values) - 1))
        assert values[-1] == sum(1 for q, n, t in data if q == p and n == m and t <= last_sample)
