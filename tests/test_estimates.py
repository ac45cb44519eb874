"""Estimates against exact answers computed by brute force on the same rows."""

import math

import pytest
from pyspark.sql import functions as F

from playpulse.plans import analytics, inputs, pipeline


@pytest.fixture(scope="module")
def valid(spark, sf_small):
    return inputs.valid(spark, sf_small).cache()


def test_approx_daily_actives_within_five_percent_and_exact_when_small(spark, sf_small, valid):
    est = analytics.approx_daily_active_users(spark, sf_small)
    exact = analytics.daily_active_users(spark, sf_small)
    keys = ["day", "platform", "country"]
    joined = est.join(exact, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]) if False else None
    e = {tuple(r[k] for k in keys): (r.active_users_est, r.events) for r in est.collect()}
    x = {tuple(r[k] for k in keys): (r.active_users, r.events) for r in exact.collect()}
    assert e.keys() == x.keys()
    for key, (users, events) in x.items():
        got, got_events = e[key]
        assert got_events == events
        if users <= 100:
            assert got == users, key
        else:
            assert abs(got - users) <= 0.05 * users, key
    assert joined is None


def test_approx_window_distincts(spark, sf_small):
    est = {
        (r.window_start, r.event_name, r.platform, r.country): r
        for r in analytics.approx_window_distinct_users(spark, sf_small).collect()
    }
    exact = pipeline.session_metrics_batch(spark, sf_small).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[(r.window_start, r.event_name, r.platform, r.country)]
        assert e.event_count == r.event_count
        assert abs(e.users_est - r.unique_users) <= 0.05 * r.unique_users
        assert abs(e.sessions_est - r.unique_sessions) <= 0.05 * r.unique_sessions
        if r.unique_sessions == 0:
            assert e.sessions_est == 0


def _rank_ok(values, q, picked):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(picked) + 1
    hi = n - values[::-1].index(picked)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_amount_quantiles_are_members_within_one_percent_rank(spark, sf_small):
    purchases = inputs.purchases(spark, sf_small).select(
        F.coalesce("country", F.lit("")).alias("country"), F.col("amount").cast("double").alias("a")
    )
    groups = {}
    for r in purchases.collect():
        groups.setdefault(r.country, []).append(r.a)
    for r in analytics.purchase_amount_quantiles(spark, sf_small).collect():
        values = groups[r.country]
        assert r.purchases == len(values)
        for q, picked in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert picked in values
            assert _rank_ok(values, q, picked), (r.country, q)


def test_delay_quantiles_within_one_percent_rank(spark, sf_small, valid):
    rows = valid.select(
        "platform",
        ((F.unix_micros("kafka_ts") - F.unix_micros("event_timestamp")) / 1e6).alias("d"),
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.platform, []).append(r.d)
    for r in analytics.event_delay_quantiles(spark, sf_small).collect():
        values = groups[r.platform]
        assert r.rows == len(values)
        for q, picked in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, q, picked), (r.platform, q)


def test_top_items_close_to_exact_counts(spark, sf_small):
    purchases = inputs.purchases(spark, sf_small).where(F.col("item_id").isNotNull())
    counts = {r.item_id: r.n for r in purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    top = analytics.approx_top_items(spark, sf_small).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    listed = {r.item_id for r in top}
    for r in top:
        assert abs(r.purchases_est - counts[r.item_id]) <= 0.001 * total
    for item, c in counts.items():
        if c > tenth + 0.002 * total:
            assert item in listed
