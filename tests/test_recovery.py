"""Corrections of stored tables: nothing is lost, nothing is counted twice, and a second run changes nothing."""

import json

import pytest
from pyspark.sql import functions as F

from playpulse.operators import metrics, players, recovery, tables
from playpulse.sources.messages import decode_messages, read_messages, stream_messages
from playpulse.streaming import jobs
from tests.compare import same, spark_rows
from tests.messages import topic
from tests.test_streaming import LATE_UNITS, _unit_topic

POSITION = ["topic", "kafka_partition", "kafka_offset"]


def test_repaired_metrics_equal_a_batch_over_all_events(spark, tmp_path):
    root, landing, offset = str(tmp_path), f"{tmp_path}/landing", 0
    for unit, arrivals in enumerate(LATE_UNITS):
        _unit_topic(spark, unit, arrivals, offset).coalesce(1).write.mode("append").parquet(landing)
        offset += len(arrivals)
        jobs.metrics_query(stream_messages(spark, landing), root).awaitTermination()
    decoded = decode_messages(read_messages(spark, landing))
    table = tables.table(spark, root, "session_metrics")
    mark = decoded.agg(F.max("event_timestamp") - F.expr("INTERVAL 5 SECONDS")).first()[0]
    whole = metrics.fill_keys(metrics.window_metrics(metrics.metric_rows(decoded))).where(F.col("window_end") <= F.lit(mark))
    assert not same(spark_rows(table.read()), spark_rows(whole))
    repaired = recovery.repair_metrics(decoded, table)
    assert sorted((r.window_start.minute, r.event_count, r.streamed_events) for r in repaired.collect()) == [(10, 2, 1), (11, 1, 0), (12, 3, 2)]
    assert same(spark_rows(table.read()), spark_rows(whole))
    recovery.repair_metrics(decoded, table)
    assert same(spark_rows(table.read()), spark_rows(whole)) and same(spark_rows(table.compact()), spark_rows(whole))


def reject(user, time="2024-01-01 00:00:00", **fields):
    """A made-up event without a platform."""
    return json.dumps({"event_timestamp": time, "user_id": user, "event_name": "x", **fields})


@pytest.fixture
def profiles(spark):
    known = [("known", "ios"), ("blank", ""), ("none", None)]
    rows = spark.createDataFrame(known, "user_id string, platform string")
    empty = [F.lit(None).cast("string").alias(c) for c in players.PROFILE_COLUMNS if c not in rows.columns]
    return players.latest_profiles(rows.select("*", *empty))


def test_rejects_are_reloaded_once(spark, tmp_path, profiles):
    values = [reject("known"), reject("known", platform=""), reject("known", "2019-01-01 00:00:00"), reject("known", "bad"), reject("known", platform="web")]
    values += [reject("blank"), reject("none"), reject("stranger"), reject("known", event_name="")]
    table = tables.table(spark, str(tmp_path), "raw_events")

    def run(messages):
        completed = recovery.complete_platforms(decode_messages(messages, POSITION), profiles)
        return sorted(r.kafka_offset for r in recovery.reload_rejects(completed, table, POSITION).collect())

    first = topic(spark, values)
    assert run(first.unionByName(first.limit(1))) == [100, 100, 101]
    assert run(first) == [] and table.read().count() == 3
    assert run(first.unionByName(topic(spark, values[:1], first_offset=500))) == [500]
    assert [r.platform for r in table.read().collect()] == ["ios"] * 4


def test_a_run_that_stopped_before_loading_is_finished_by_the_next(spark, tmp_path, profiles, monkeypatch):
    table = tables.table(spark, str(tmp_path), "raw_events")
    completed = recovery.complete_platforms(decode_messages(topic(spark, [reject("known")]), POSITION), profiles)
    with monkeypatch.context() as patch:
        patch.setattr(tables.BatchTable, "write_numbered", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            recovery.reload_rejects(completed, table, POSITION)
    assert table.read().count() == 0
    assert recovery.reload_rejects(completed, table, POSITION).count() == 0
    assert table.read().count() == 1
