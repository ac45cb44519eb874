"""The four telemetry jobs in batch form, their stored tables and the reports on them.

Each job that maintains a table writes it as batch 0 of a new table folder
and returns the table as a reader sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.functions.columns import time_text, truncated_amount

from playpulse.operators import broker, metrics, players, quality, recovery, reports, revenue, tables
from playpulse.plans import inputs
from playpulse.schemas import (
    PROCESSED_DEAD_LETTER_SCHEMA,
    PROCESSED_METRICS_SCHEMA,
    PROCESSED_RAW_SCHEMA,
    PROCESSED_REVENUE_SCHEMA,
)
from playpulse.session import run_folder
from playpulse.sources import topics
from playpulse.sources.messages import decode_messages, decoded_events, stream_landed
from playpulse.streaming import jobs


def decode_game_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable message as the typed eleven-field event with its position."""
    return decoded_events(inputs.messages(spark, tables_dir))


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated events, published as JSON to the processed raw-events topic and read back."""
    published = quality.published_valid_events(inputs.decoded(spark, tables_dir))
    folder = f"{run_folder(spark, 'valid_events')}/processed_raw_events"
    topics.publish(published, folder)
    return topics.read_topic(spark, folder, PROCESSED_RAW_SCHEMA)


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with amount and item text, published as JSON to the processed revenue topic and read back."""
    folder = f"{run_folder(spark, 'purchase_events')}/processed_player_revenue"
    topics.publish(revenue.published_purchases(inputs.decoded(spark, tables_dir)), folder)
    return topics.read_topic(spark, folder, PROCESSED_REVENUE_SCHEMA)


def streams_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs.prepare_streaming(spark)
    return stream_landed(spark, tables_dir)


def _write_and_read(spark: SparkSession, name: str, rows: DataFrame, job: str) -> DataFrame:
    root = run_folder(spark, job)
    table = tables.table(spark, root, name, owner=f"{root}/batch")
    table.write_batch(rows, 0)
    return table.read()


def raw_events_rows(spark: SparkSession, tables_dir: str, keep_profile: bool = False) -> DataFrame:
    return tables.raw_load(inputs.valid(spark, tables_dir), keep_profile=keep_profile)


def raw_events_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events appended to raw_events, partitioned by event date."""
    return _write_and_read(spark, "raw_events", raw_events_rows(spark, tables_dir), "raw_events_load")


def raw_events_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw load carrying username and device model through."""
    rows = raw_events_rows(spark, tables_dir, keep_profile=True)
    return _write_and_read(spark, "raw_events", rows, "raw_events_with_profile")


def dead_letter_rows(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    keep = ["kafka_partition", "kafka_offset", "kafka_ts", "value"] if options.get("keep_source") else None
    return quality.rejects(inputs.decoded(spark, tables_dir, keep), **options)


def dead_letter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected events with the first failing rule, published to their topic and from there appended to dead_letter_events."""
    return _write_and_read(spark, "dead_letter_events", dead_letter_topic_ingest(spark, tables_dir), "dead_letter_events")


def rejects_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters keeping the original message text and its partition and offset."""
    rows = dead_letter_rows(spark, tables_dir, keep_source=True)
    return _write_and_read(spark, "dead_letter_events", rows, "rejects_with_source")


def rejects_null_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters that also take events whose timestamp does not parse."""
    rows = dead_letter_rows(spark, tables_dir, catch_null_time=True)
    return _write_and_read(spark, "dead_letter_events", rows, "rejects_null_timestamp")


def null_timestamp_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with complete identity whose timestamp cannot be parsed."""
    return quality.null_time_events(inputs.decoded(spark, tables_dir))


def message_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as skipped, valid, rejected or without output."""
    classified = inputs.decode_all(spark, tables_dir)
    return quality.message_outcomes(classified)


def session_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute window metrics with exact distinct users and sessions."""
    rows = metrics.metric_rows(inputs.decoded(spark, tables_dir))
    return metrics.window_metrics(rows)


def session_metrics_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.fill_keys(session_metrics_batch(spark, tables_dir))


def session_metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window metrics loaded into session_metrics; one row per key, last write wins."""
    return _write_and_read(
        spark, "session_metrics", session_metrics_table_rows(spark, tables_dir), "session_metrics_table"
    )


def revenue_rows(spark: SparkSession, tables_dir: str, exact: bool = False) -> DataFrame:
    """Per-key partial sums of one batch of purchases."""
    return revenue.partial_sums(revenue.revenue_deltas(inputs.purchases(spark, tables_dir, exact=exact)))


def player_revenue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed revenue and purchase counts per country, player and platform."""
    return _write_and_read(spark, "player_revenue", revenue_rows(spark, tables_dir), "player_revenue_table")


def revenue_exact_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue rollup with amounts read straight as decimals, rounded to 4 places."""
    rows = revenue_rows(spark, tables_dir, exact=True)
    return _write_and_read(spark, "player_revenue", rows, "revenue_exact_decimal")


def _stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build one stored table from the topic, register the four by name, read it by name."""
    root = run_folder(spark, f"reports_{name}")
    builders = {
        "player_revenue": revenue_rows,
        "session_metrics": session_metrics_table_rows,
        "dead_letter_events": dead_letter_rows,
    }
    tables.table(spark, root, name, owner=f"{root}/batch").write_batch(builders[name](spark, tables_dir), 0)
    tables.register_views(spark, root)
    return spark.table(name)


def top_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_players(_stored(spark, tables_dir, "player_revenue"))


def revenue_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_per_player(_stored(spark, tables_dir, "player_revenue"))


def platform_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.platform_activity(_stored(spark, tables_dir, "session_metrics"))


def latest_platform_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_platform_activity(_stored(spark, tables_dir, "session_metrics"))


def dead_letter_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dead_letter_breakdown(_stored(spark, tables_dir, "dead_letter_events"))


def processed_topic_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events published with explicit nulls, then ingested with column defaults."""
    published = quality.published_valid_events(inputs.decoded(spark, tables_dir))
    folder = f"{run_folder(spark, 'round_trip')}/processed_raw_events"
    topics.publish(published, folder)
    return topics.ingest(spark, folder, PROCESSED_RAW_SCHEMA, ["event_timestamp"])


def purchase_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases published to their topic, then read back with column defaults and the amount as a number."""
    folder = f"{run_folder(spark, 'purchase_topic')}/processed_player_revenue"
    topics.publish(revenue.published_purchases(inputs.decoded(spark, tables_dir)), folder)
    rows = topics.ingest(spark, folder, PROCESSED_REVENUE_SCHEMA, ["event_timestamp"])
    return rows.withColumn("amount", truncated_amount("revenue_usd"))


def metrics_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window metrics published to their topic, then read back with column defaults; nothing is merged yet."""
    folder = f"{run_folder(spark, 'metrics_topic')}/processed_session_metrics"
    topics.publish(metrics.published_metrics(session_metrics_batch(spark, tables_dir)), folder)
    return topics.ingest(spark, folder, PROCESSED_METRICS_SCHEMA, ["window_start", "window_end"])


def dead_letter_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected events published to their topic, then read back as typed rows."""
    folder = f"{run_folder(spark, 'dead_letter_topic')}/processed_dead_letter"
    topics.publish(dead_letter_rows(spark, tables_dir).withColumn("received_at", time_text("received_at")), folder)
    return topics.ingest(spark, folder, PROCESSED_DEAD_LETTER_SCHEMA, ["received_at"])


def replay_idempotent_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the same purchase batch twice as batch 0; the table is unchanged by the retry."""
    root = run_folder(spark, "replay_revenue")
    table = tables.table(spark, root, "player_revenue", owner=f"{root}/batch")
    rows = revenue_rows(spark, tables_dir)
    table.write_batch(rows, 0)
    table.write_batch(rows, 0)
    return table.read()


def late_metrics_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute metrics that lost late events in the stream, recomputed and written over the streamed rows."""
    root = run_folder(spark, "late_metrics_repair")
    return recovery.repair_metrics(inputs.decoded(spark, tables_dir), tables.table(spark, root, "session_metrics"))


def dead_letter_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected events that the player's profile gives a platform, appended to raw_events."""
    root, position = run_folder(spark, "dead_letter_reprocess"), ["topic", "kafka_partition", "kafka_offset"]
    profiles = players.latest_profiles(inputs.load(spark, tables_dir, "players"))
    completed = recovery.complete_platforms(inputs.decoded(spark, tables_dir, position), profiles)
    return recovery.reload_rejects(completed, tables.table(spark, root, "raw_events"), position).drop("topic")


def metrics_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the metrics job into session_metrics, then compact its batches into one snapshot."""
    root = run_folder(spark, "metrics_compaction")
    errors = jobs.fanout(streams_source(spark, tables_dir), root, names=["session_metrics"])
    if errors["session_metrics"]:
        raise RuntimeError(errors["session_metrics"])
    return tables.table(spark, root, "session_metrics").compact()


def revenue_table_compaction(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Write purchase partial sums as several batches (split by topic partition), then compact."""
    root = run_folder(spark, "revenue_compaction")
    table = tables.table(spark, root, "player_revenue", owner=f"{root}/batch")
    deltas = revenue.revenue_deltas(
        revenue.purchases(decode_messages(inputs.messages(spark, tables_dir))), carry=["kafka_partition"]
    )
    for batch_id in range(batches):
        part = deltas.where(F.pmod(F.col("kafka_partition"), F.lit(batches)) == batch_id)
        table.write_batch(revenue.partial_sums(part.drop("kafka_partition")), batch_id)
    return table.compact()


RESUME_GROUP = "telemetry-raw"


def resume_from_commits(spark: SparkSession, tables_dir: str, group_id: str = RESUME_GROUP) -> DataFrame:
    """Load the records after the group's committed offsets into raw_events, then commit the end of what was read.

    Returns the loaded rows with their partition and offset.
    """
    root = run_folder(spark, "resume_from_commits")
    messages = inputs.messages(spark, tables_dir)
    commits = inputs.load(spark, tables_dir, "offset_commits")
    pending = broker.unread_records(messages, broker.resume_positions(commits, messages, group_id))
    position = ["kafka_partition", "kafka_offset"]
    records = broker.dedup_records(pending)
    valid = quality.valid_events(decode_messages(records, ["topic", *position, "kafka_ts"]))
    loaded = tables.raw_load(valid, carry=["topic", *position])
    out = f"{root}/loaded"
    loaded.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    raw = tables.table(spark, root, "raw_events", owner=f"{root}/resume")
    raw.write_batch(stored.drop("topic", *position), 0)
    broker.next_commits(pending, group_id).write.mode("append").parquet(f"{root}/offset_commits")
    return stored.drop("topic")
