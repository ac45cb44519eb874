"""The telemetry jobs as Structured Streaming queries.

Every job takes a streaming DataFrame of broker records (a file stream over a
landed topic, or ``stream_kafka``), decodes it once and writes through
``foreachBatch`` into a batch-keyed table: a retried micro-batch rewrites its
own ``batch_id`` folder, so each input row is stored once however often a
batch is retried.  Each query has its own checkpoint, and each table folder is
tied to that checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playpulse.functions.columns import total_money
from playpulse.operators import metrics, quality, revenue, tables
from playpulse.sources.messages import decode_messages, messages_with_word

TABLE_NAMES = ["raw_events", "session_metrics", "player_revenue", "dead_letter_events"]

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

ROW_COUNTS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def prepare_streaming(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless the session chose a store already.

    With the RocksDB store, each micro-batch commits a changelog of its state
    changes instead of uploading a snapshot, and does not look up each row
    before writing it only to count the rows, unless the session says otherwise.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)
    if spark.conf.get(CHANGELOG, None) is None:
        spark.conf.set(CHANGELOG, "true")
    if spark.conf.get(ROW_COUNTS, None) is None:
        spark.conf.set(ROW_COUNTS, "false")


@dataclass
class Trigger:
    """``available_now`` runs until the input present at start is consumed, then stops."""

    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval or "0 seconds")


def batch_writer(table: tables.BatchTable, transform: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(transform(batch), batch_id)

    return write


def start_query(rows: DataFrame, name: str, checkpoint: str, sink, trigger: Trigger, mode: str = "append") -> StreamingQuery:
    writer = (
        rows.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return trigger.apply(writer).start()


def raw_events_query(records: DataFrame, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Validate and append to raw_events; no watermark, so late and early rows are all kept."""
    checkpoint = f"{root}/_checkpoints/raw_events"
    table = tables.table(records.sparkSession, root, "raw_events", owner=checkpoint)
    rows = tables.raw_load(quality.valid_events(decode_messages(records)))
    return start_query(rows, "raw_events", checkpoint, batch_writer(table, lambda df: df), trigger)


def dead_letters_query(records: DataFrame, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Route rejects to dead_letter_events; ``received_at`` is the micro-batch's time."""
    checkpoint = f"{root}/_checkpoints/dead_letter_events"
    table = tables.table(records.sparkSession, root, "dead_letter_events", owner=checkpoint)
    rows = quality.rejects(decode_messages(records))
    return start_query(rows, "dead_letter_events", checkpoint, batch_writer(table, lambda df: df), trigger)


def revenue_query(records: DataFrame, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Add each micro-batch's per-key purchase sums to player_revenue as its own batch."""
    checkpoint = f"{root}/_checkpoints/player_revenue"
    table = tables.table(records.sparkSession, root, "player_revenue", owner=checkpoint)
    rows = revenue.revenue_deltas(revenue.purchases(decode_messages(messages_with_word(records, "purchase"))))
    return start_query(rows, "player_revenue", checkpoint, batch_writer(table, revenue.partial_sums), trigger)


def metrics_stream(records: DataFrame) -> DataFrame:
    """Closed one-minute windows: the watermark sits on the decoded source, before any filter."""
    watermarked = metrics.with_watermark(decode_messages(records))
    return metrics.window_metrics(metrics.metric_rows(watermarked), streaming=True)


def metrics_query(records: DataFrame, root: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Write each window once when the watermark passes it, into session_metrics.

    The state only keeps the events of open windows.  Users and sessions are
    counted when a window has closed, as a batch job counts them.
    """
    checkpoint = f"{root}/_checkpoints/session_metrics"
    table = tables.table(records.sparkSession, root, "session_metrics", owner=checkpoint)
    rows = metrics.open_windows(metrics.metric_rows(metrics.with_watermark(decode_messages(records))))
    return start_query(
        rows, "session_metrics", checkpoint,
        batch_writer(table, lambda closed: metrics.fill_keys(metrics.closed_windows(closed))), trigger,
    )


JOBS = {
    "raw_events": raw_events_query,
    "session_metrics": metrics_query,
    "player_revenue": revenue_query,
    "dead_letter_events": dead_letters_query,
}


def run_to_end(queries: dict[str, StreamingQuery]) -> dict[str, str | None]:
    """Wait for every query; one failing does not stop the others.  Returns errors by name."""
    errors: dict[str, str | None] = {}
    for name, query in queries.items():
        try:
            query.awaitTermination()
            errors[name] = None
        except Exception as exc:  # a failed query is reported, the rest keep running
            errors[name] = str(exc)
    return errors


def fanout(records: DataFrame, root: str, trigger: Trigger = Trigger(), names=TABLE_NAMES) -> dict[str, str | None]:
    """Start the four jobs on one source definition, each with its own checkpoint."""
    prepare_streaming(records.sparkSession)
    queries, failed = {}, {}
    for name in names:
        try:
            queries[name] = JOBS[name](records, root, trigger)
        except Exception as exc:  # the other jobs still start
            failed[name] = str(exc)
    return run_to_end(queries) | failed


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows a reader sees in each of the four tables."""
    counts = None
    for name in TABLE_NAMES:
        one = tables.table(spark, root, name).read().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def late_events_dropped(query: StreamingQuery) -> list[tuple[int, int]]:
    """Events of a ``metrics_stream`` each micro-batch dropped as late, from the progress reports.

    The engine counts dropped input rows per stateful operator.  Only the
    first aggregation of the metrics job can drop rows, and it sees each event
    as ``metrics.ID_ROWS_PER_EVENT`` id rows that share one window, so they
    are dropped together.
    """
    out = []
    for progress in query.recentProgress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in progress.get("stateOperators", []))
        out.append((progress["batchId"], dropped // metrics.ID_ROWS_PER_EVENT))
    return out


def daily_active_users_stream(records: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Exact distinct players and events per UTC day and platform, emitted once a day closes.

    Players are first counted per (day, platform, player), then per (day,
    platform): two chained stateful aggregations, so no state row holds the
    set of a whole day's players.
    """
    valid = quality.valid_events(decode_messages(records).withWatermark("event_timestamp", delay))
    per_player = valid.groupBy(
        F.window("event_timestamp", "1 day").alias("w"), "platform", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_player.groupBy("w", "platform").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("events")
    )
    return per_day.select(
        F.to_date("w.start").alias("day"),
        "platform",
        F.col("active_users").cast("long").alias("active_users"),
        F.col("events").cast("long").alias("events"),
    )


def running_revenue_stream(records: DataFrame) -> DataFrame:
    """Per player: revenue and purchases so far; in update mode only changed players are emitted."""
    bought = revenue.purchases(decode_messages(messages_with_word(records, "purchase")))
    return bought.groupBy("user_id").agg(
        total_money(F.sum("amount")).alias("total_revenue_usd"),
        F.count(F.lit(1)).alias("purchase_count"),
    )


RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]


def dedup_query(records: DataFrame, folder: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Store each broker record once, however late or often its copies arrive.

    Copies share their broker time, so a micro-batch is compared only with what
    is stored for the same broker hours.  A retried batch rewrites its own
    folder and ignores what that held.  ``read_deduplicated`` returns the rows.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark, keys = batch.sparkSession, ["broker_hour", *RECORD_ID]
        rows = batch.dropDuplicates(RECORD_ID).withColumn("broker_hour", F.date_format("kafka_ts", "yyyy-MM-dd-HH"))
        if tables.exists(spark, folder):
            hours = [row[0] for row in rows.select("broker_hour").distinct().collect()]
            stored = spark.read.schema(f"{batch_columns(batch)}, batch_id long, broker_hour string").parquet(folder)
            stored = stored.where(F.col("broker_hour").isin(hours) & (F.col("batch_id") != batch_id))
            rows = rows.join(stored.select(keys), keys, "left_anti")
        rows.write.mode("overwrite").partitionBy("broker_hour").parquet(f"{folder}/batch_id={batch_id}")

    return start_query(records, "deduplicated", checkpoint, store, trigger)


def batch_columns(rows: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)


def read_deduplicated(records: DataFrame, folder: str) -> DataFrame:
    """The records that ``dedup_query`` has stored in ``folder``, in the columns of ``records``."""
    spark = records.sparkSession
    if not tables.exists(spark, folder):
        return spark.createDataFrame([], records.schema)
    return spark.read.schema(records.schema).parquet(folder).select(*records.columns)
