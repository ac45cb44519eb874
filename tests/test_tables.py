"""Stored-table laws: retries, splits, compaction, last write wins."""

import os
import tempfile

from pyspark.sql import functions as F

from playpulse.operators import metrics, revenue, tables
from playpulse.plans import inputs, pipeline
from tests.compare import same, spark_rows


def _deltas(spark, sf):
    return revenue.revenue_deltas(revenue.purchases(inputs.decoded(spark, sf)), carry=["kafka_partition"])


def test_revenue_retry_and_any_split_give_the_same_table(spark, sf_small):
    full = pipeline.player_revenue_table(spark, sf_small)
    root = tempfile.mkdtemp(prefix="run-")
    table = tables.table(spark, root, "player_revenue", owner="t")
    deltas = _deltas(spark, sf_small)
    for b in range(3):
        part = deltas.where(F.pmod("kafka_partition", F.lit(3)) == b).drop("kafka_partition")
        table.write_batch(revenue.rollup(part), b)
    # A retried batch 1 rewrites its own folder instead of adding to it.
    table.write_batch(revenue.rollup(deltas.where(F.pmod("kafka_partition", F.lit(3)) == 1).drop("kafka_partition")), 1)
    assert same(spark_rows(table.read()), spark_rows(full))


def test_revenue_compaction_laws(spark, sf_small):
    full = pipeline.player_revenue_table(spark, sf_small)
    root = tempfile.mkdtemp(prefix="run-")
    table = tables.table(spark, root, "player_revenue", owner="t")
    deltas = _deltas(spark, sf_small)
    for b in range(4):
        table.write_batch(
            revenue.rollup(deltas.where(F.pmod("kafka_partition", F.lit(4)) == b).drop("kafka_partition")), b
        )
    before = spark_rows(table.read())
    snap = table.compact()
    assert same(spark_rows(snap), spark_rows(full))
    assert same(spark_rows(table.read()), before)
    again = table.compact()
    assert same(spark_rows(again), spark_rows(full))
    assert table.latest_snapshot()[0] == 4 * tables.SLOTS


def test_batches_after_a_snapshot_stay_readable(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-")
    table = tables.table(spark, root, "player_revenue", owner="t")
    deltas = _deltas(spark, sf_small)
    first = deltas.where(F.col("kafka_partition") == 0).drop("kafka_partition")
    rest = deltas.where(F.col("kafka_partition") != 0).drop("kafka_partition")
    table.write_batch(revenue.rollup(first), 0)
    table.compact()
    table.write_batch(revenue.rollup(rest), 1)
    assert same(spark_rows(table.read()), spark_rows(pipeline.player_revenue_table(spark, sf_small)))


def test_metrics_later_batch_replaces_earlier(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-")
    table = tables.table(spark, root, "session_metrics", owner="t")
    rows = metrics.fill_keys(metrics.window_metrics(metrics.metric_rows(inputs.decoded(spark, sf_small))))
    table.write_batch(rows.withColumn("event_count", F.col("event_count") + 100), 0)
    table.write_batch(rows, 1)
    assert same(spark_rows(table.read()), spark_rows(pipeline.session_metrics_table(spark, sf_small)))
    snap = table.compact()
    assert same(spark_rows(snap), spark_rows(table.read()))


def test_uncommitted_batch_is_not_read(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-")
    table = tables.table(spark, root, "player_revenue", owner="t")
    deltas = revenue.rollup(_deltas(spark, sf_small).drop("kafka_partition"))
    table.write_batch(deltas, 0)
    table.write_batch(deltas, 1)
    os.remove(os.path.join(root, "player_revenue", "batch_id=2000", "_SUCCESS"))
    assert table.batches() == [0]
    assert same(spark_rows(table.read()), spark_rows(pipeline.player_revenue_table(spark, sf_small)))


def test_resume_loads_only_unread_records(spark, sf_small):
    got = pipeline.resume_from_commits(spark, sf_small)
    lag = {
        r.kafka_partition: r.resume_offset
        for r in inputs.load(spark, sf_small, "offset_commits")
        .where(F.col("group_id") == "telemetry-raw")
        .groupBy("kafka_partition")
        .agg(F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("resume_offset"))
        .collect()
    }
    rows = got.select("kafka_partition", "kafka_offset").collect()
    assert rows
    assert all(r.kafka_offset >= lag.get(r.kafka_partition, -1) for r in rows)
    assert len(rows) == len({(r.kafka_partition, r.kafka_offset) for r in rows})


def test_partitioned_write_does_not_multiply_files_by_tasks(spark, sf_small):
    import glob

    root = tempfile.mkdtemp(prefix="run-")
    table = tables.table(spark, root, "raw_events", owner="files")
    table.write_batch(pipeline.raw_events_rows(spark, sf_small), 0)
    dates = glob.glob(os.path.join(root, "raw_events", "batch_id=1000", "event_date=*"))
    files = glob.glob(os.path.join(root, "raw_events", "batch_id=1000", "event_date=*", "*.parquet"))
    # Small dates are merged into few tasks, so files track dates, not tasks times dates.
    assert len(dates) > 8
    assert len(files) <= 2 * len(dates)
