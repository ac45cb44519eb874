"""Streaming jobs run over the landed topic, each returning what a reader sees afterwards.

The topic file is read as a file stream in place, and the queries run with an
``availableNow`` trigger: they consume everything present at start and stop.
Where the split into micro-batches matters (restarts), the topic is first
replayed into broker-time slices.  Tables and checkpoints go to a new folder
inside the session's checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators import metrics, tables
from playpulse.plans import inputs
from playpulse.schemas import PROCESSED_METRICS_SCHEMA
from playpulse.session import prepare, run_folder
from playpulse.sources import topics
from playpulse.sources.messages import land_for_replay, stream_landed, stream_messages
from playpulse.streaming import chain, jobs


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    jobs.prepare_streaming(spark)
    return stream_landed(spark, tables_dir)


def _to_folder(rows: DataFrame, root: str, name: str, mode: str = "append") -> DataFrame:
    """Run a stream into an exactly-once Parquet sink and read the result back."""
    spark = rows.sparkSession
    out = f"{root}/{name}"
    query = (
        rows.writeStream.queryName(name)
        .format("parquet")
        .outputMode(mode)
        .option("path", out)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(out)


def session_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed one-minute windows, each emitted once when the watermark passes it."""
    root = run_folder(spark, "session_metrics_stream")
    return _to_folder(jobs.metrics_stream(_source(spark, tables_dir)), root, "session_metrics")


def stream_session_metrics_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows published as JSON messages with explicit nulls, parsed back."""
    root = run_folder(spark, "metrics_topic")
    published = topics.to_messages(metrics.published_metrics(jobs.metrics_stream(_source(spark, tables_dir))))
    folder = f"{root}/processed_session_metrics"
    query = (
        published.writeStream.queryName("processed_session_metrics")
        .format("text")
        .option("path", folder)
        .option("checkpointLocation", f"{root}/_checkpoints/processed_session_metrics")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return topics.read_topic(spark, folder, PROCESSED_METRICS_SCHEMA)


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_daily_active_users")
    return _to_folder(jobs.daily_active_users_stream(_source(spark, tables_dir)), root, "daily_active_users")


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_dedup_messages")
    records = _source(spark, tables_dir)
    jobs.dedup_query(records, f"{root}/game_messages", f"{root}/_checkpoints/game_messages").awaitTermination()
    return jobs.read_deduplicated(records, f"{root}/game_messages")


def _one_job(spark: SparkSession, tables_dir: str, name: str, job: str) -> DataFrame:
    root = run_folder(spark, job)
    errors = jobs.fanout(_source(spark, tables_dir), root, names=[name])
    if errors[name]:
        raise RuntimeError(errors[name])
    return tables.table(spark, root, name).read()


def stream_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_job(spark, tables_dir, "raw_events", "stream_raw_events")


def stream_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_job(spark, tables_dir, "dead_letter_events", "stream_dead_letters")


def stream_player_revenue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_job(spark, tables_dir, "player_revenue", "stream_player_revenue_upsert")


def stream_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per player in update mode; each batch's changed players are stored."""
    root = run_folder(spark, "stream_running_revenue")
    checkpoint = f"{root}/_checkpoints/running_revenue"
    table = tables.table(spark, root, "running_revenue", owner=checkpoint)
    rows = jobs.running_revenue_stream(_source(spark, tables_dir))
    query = jobs.start_query(
        rows, "running_revenue", checkpoint, jobs.batch_writer(table, lambda df: df), jobs.Trigger(), "update"
    )
    query.awaitTermination()
    return table.read()


def telemetry_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four jobs on one stream definition, each with its own checkpoint; rows per table."""
    root = run_folder(spark, "telemetry_fanout")
    errors = jobs.fanout(_source(spark, tables_dir), root)
    failed = {k: v for k, v in errors.items() if v}
    if failed:
        raise RuntimeError(f"streaming jobs failed: {failed}")
    return jobs.table_counts(spark, root)


def stream_topics_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four jobs publish to their topics, then four loaders fill the tables from these; messages and rows per table."""
    root, records = run_folder(spark, "stream_topics_to_tables"), _source(spark, tables_dir)
    for half in (partial(chain.publish_query, records, root), partial(chain.load_query, spark, root)):
        failed = {k: v for k, v in chain.run_all(half).items() if v}
        if failed:
            raise RuntimeError(f"streaming jobs failed: {failed}")
    return chain.chain_counts(spark, root)


def backfill_available_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprocess the whole topic with fresh checkpoints and tables in one pass."""
    root = run_folder(spark, "backfill")
    errors = jobs.fanout(_source(spark, tables_dir), root, jobs.Trigger(available_now=True))
    failed = {k: v for k, v in errors.items() if v}
    if failed:
        raise RuntimeError(f"streaming jobs failed: {failed}")
    return jobs.table_counts(spark, root)


def checkpoint_restart(spark: SparkSession, tables_dir: str, stop_after: float = 0.5) -> DataFrame:
    """Run the four jobs over the first part of the topic, stop, add the rest and resume.

    The topic is replayed into broker-time slices; the jobs first see only
    the slices before ``stop_after`` of the broker time span, then restart
    from their checkpoints once the remaining slices have landed.
    """
    prepare(spark)
    jobs.prepare_streaming(spark)
    root = run_folder(spark, "checkpoint_restart")
    landing = f"{root}/landing"
    slices = 10
    messages = inputs.messages(spark, tables_dir)
    first = int(slices * stop_after)
    bounds = messages.agg(F.min("kafka_ts").alias("lo"), F.max("kafka_ts").alias("hi")).first()
    # An empty topic has no span to divide; any cut leaves both parts empty.
    cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) * (first / slices) if bounds["lo"] else datetime(1970, 1, 1)
    land_for_replay(messages.where(F.col("kafka_ts") < F.lit(cut)), landing)
    # Stopped part-way: without the closing batch that only moves the watermark.
    closing = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(closing)
    spark.conf.set(closing, "false")
    try:
        errors = jobs.fanout(stream_messages(spark, landing), root)
    finally:
        spark.conf.set(closing, before)
    land_for_replay(messages.where(F.col("kafka_ts") >= F.lit(cut)), landing)
    errors2 = jobs.fanout(stream_messages(spark, landing), root)
    failed = {k: v for k, v in {**errors, **errors2}.items() if v}
    if failed:
        raise RuntimeError(f"streaming jobs failed: {failed}")
    return jobs.table_counts(spark, root)
