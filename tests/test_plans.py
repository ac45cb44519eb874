"""Plan shape: one JSON parse, no Python in the hot path, pruning and pushdown."""

import tempfile

import pytest

from pyspark.sql import functions as F

from playpulse.operators import tables
from playpulse.plans import analytics, pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _logical(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_frames(spark):
    # A cached frame prints its physical plan inside the logical one.
    spark.catalog.clearCache()


def test_decode_parses_json_once(spark, sf_small):
    plan = _logical(pipeline.session_metrics_batch(spark, sf_small))
    assert plan.count("from_json(") == 1


def test_raw_job_parses_json_once(spark, sf_small):
    from playpulse.operators import quality
    from playpulse.plans import inputs

    plan = _logical(tables.raw_load(quality.valid_events(inputs.decoded(spark, sf_small))))
    assert plan.count("from_json(") == 1


def test_no_python_evaluation(spark, sf_small):
    for job in (
        pipeline.session_metrics_batch,
        pipeline.purchase_events,
        analytics.sessionize_by_inactivity,
        analytics.running_revenue_per_player,
        analytics.schema_field_audit,
    ):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(analytics.broker_minute_volume(spark, sf_small))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,kafka_ts:timestamp,topic:string,value:string>" in plan


def test_partition_filter_reaches_the_table_scan(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-")
    table = tables.table(spark, root, "raw_events", owner="t")
    table.write_batch(pipeline.raw_events_rows(spark, sf_small), 0)
    plan = _plan(table.read().where(F.col("event_date") == F.lit("2026-05-05").cast("date")))
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_value_filter_is_pushed_to_the_topic_scan(spark, sf_small):
    plan = _plan(pipeline.decode_game_messages(spark, sf_small))
    assert "PushedFilters: [IsNotNull(value)]" in plan


ESTIMATE_AND_MODEL_JOBS = [
    "approx_daily_active_users",
    "approx_window_distinct_users",
    "purchase_amount_quantiles",
    "event_delay_quantiles",
    "approx_top_items",
    "event_volume_anomalies",
    "purchase_propensity",
]


def _batch_jobs():
    from playpulse.plans.statements import BY_QUERY

    names = sorted(set(BY_QUERY) | set(ESTIMATE_AND_MODEL_JOBS))
    return [(n, getattr(pipeline, n, None) or getattr(analytics, n)) for n in names]


@pytest.mark.parametrize("name,job", _batch_jobs(), ids=[n for n, _ in _batch_jobs()])
def test_each_job_parses_the_topic_at_most_once_and_runs_no_python(spark, sf_tiny, name, job):
    # JSON decoding is the dominant cost at scale: a second parse doubles a job.
    df = job(spark, sf_tiny)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("from_json(") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", [
    "revenue_by_last_ad", "event_transitions", "peak_concurrent_players", "running_revenue_per_player",
    "sessionize_by_inactivity", "profile_drift",
])
def test_sides_that_grow_with_the_events_are_never_broadcast(spark, sf_tiny, name):
    assert "BroadcastExchange" not in _plan(getattr(analytics, name)(spark, sf_tiny))
