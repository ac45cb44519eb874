"""The chain of publishers and loaders: each message is loaded once, whichever half stops or fails."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from playpulse.operators import tables
from playpulse.sources.messages import stream_messages
from playpulse.streaming import chain, jobs
from tests.compare import same, spark_rows
from tests.messages import GOLDEN, topic


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    return lambda name, values: topic(spark, values).coalesce(1).write.mode("append").parquet(f"{folder}/{name}") or f"{folder}/{name}"


def halves(spark, landing, root):
    return (lambda name: chain.publish_query(stream_messages(spark, landing), root, name)), (lambda name: chain.load_query(spark, root, name))


def test_restarted_halves_load_each_message_once(spark, landed, tmp_path):
    root, direct = f"{tmp_path}/chain", f"{tmp_path}/direct"
    names = ["raw_events", "player_revenue", "dead_letter_events"]
    landing = landed("parts", GOLDEN[:7])
    publish, load = halves(spark, landing, root)
    for step in (load, publish, load, load, publish):
        assert set(chain.run_all(step, names).values()) == {None}
    landed("parts", GOLDEN[7:])
    for step in (publish, publish, load, publish, load):
        assert set(chain.run_all(step, names).values()) == {None}
    assert set(jobs.fanout(stream_messages(spark, landing), direct, names=names).values()) == {None}
    for name in names:
        got, want = (tables.table(spark, r, name).read().drop("received_at") for r in (root, direct))
        assert same(spark_rows(got), spark_rows(want)) and got.count(), name


def test_one_failing_loader_leaves_the_others_running(spark, landed, tmp_path, monkeypatch):
    root, late = str(tmp_path), "2024-01-01 01:00:00"
    values = GOLDEN + ['{"event_timestamp":"%s","user_id":"u","platform":"web","event_name":"x"}' % late]
    publish, load = halves(spark, landed("whole", values), root)
    assert set(chain.run_all(publish).values()) == {None}
    failing = F.raise_error(F.lit("no load")).cast("string")
    broken = replace(chain.LINKS["raw_events"], rows=lambda df: tables.raw_load(df).withColumn("event_name", failing))
    with monkeypatch.context() as patch:
        patch.setitem(chain.LINKS, "raw_events", broken)
        errors = chain.run_all(load)
    assert "no load" in errors.pop("raw_events") and set(errors.values()) == {None}
    counts = {r.table_name: (r.topic, r.published, r.row_count) for r in chain.chain_counts(spark, root).collect()}
    assert counts["raw_events"] == ("processed_raw_events", 10, 0)
    assert chain.run_all(load, ["raw_events"]) == {"raw_events": None}
    counts = {r.table_name: (r.published, r.row_count) for r in chain.chain_counts(spark, root).collect()}
    assert counts == {"raw_events": (10, 10), "session_metrics": (7, 6), "player_revenue": (5, 3), "dead_letter_events": (7, 7)}
