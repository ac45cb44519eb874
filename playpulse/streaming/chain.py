"""The whole deployed chain as streams: jobs publish to processed topics, loaders fill the tables from them.

A topic here is a folder of JSON messages.  Its publisher adds files with
Spark's file sink, which lists each file once in the topic's log, and its
loader reads only listed files.  Every publisher and every loader has its own
checkpoint, so any of them can stop, fail or restart without the others, and
each message is loaded once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playpulse.functions.columns import time_text, truncated_amount
from playpulse.operators import metrics, quality, revenue, tables
from playpulse.schemas import (
    PROCESSED_DEAD_LETTER_SCHEMA,
    PROCESSED_METRICS_SCHEMA,
    PROCESSED_RAW_SCHEMA,
    PROCESSED_REVENUE_SCHEMA,
)
from playpulse.sources import topics
from playpulse.sources.messages import decode_messages
from playpulse.streaming.jobs import TABLE_NAMES, Trigger, batch_writer, metrics_stream, run_to_end, start_query, table_counts


@dataclass(frozen=True)
class Link:
    """A processed topic between the job that publishes it and the table that it fills."""

    topic: str
    schema: T.StructType
    times: list[str]
    published: Callable[[DataFrame], DataFrame]  # broker records to messages
    rows: Callable[[DataFrame], DataFrame]  # typed messages to table rows
    merged: Callable[[DataFrame], DataFrame] = lambda batch: batch  # of one micro-batch


def published_rejects(records: DataFrame) -> DataFrame:
    rejects = quality.rejects(decode_messages(records))
    return rejects.withColumn("received_at", time_text("received_at"))


def purchase_rows(messages: DataFrame) -> DataFrame:
    return revenue.revenue_deltas(messages.withColumn("amount", truncated_amount("revenue_usd")))


LINKS = {
    "raw_events": Link(
        "processed_raw_events", PROCESSED_RAW_SCHEMA, ["event_timestamp"],
        lambda records: quality.published_valid_events(decode_messages(records)), tables.raw_load,
    ),
    "session_metrics": Link(
        "processed_session_metrics", PROCESSED_METRICS_SCHEMA, ["window_start", "window_end"],
        lambda records: metrics.published_metrics(metrics_stream(records)), metrics.fill_keys,
    ),
    "player_revenue": Link(
        "processed_player_revenue", PROCESSED_REVENUE_SCHEMA, ["event_timestamp"],
        lambda records: revenue.published_purchases(decode_messages(records)), purchase_rows, revenue.partial_sums,
    ),
    "dead_letter_events": Link(
        "processed_dead_letter", PROCESSED_DEAD_LETTER_SCHEMA, ["received_at"], published_rejects, lambda messages: messages,
    ),
}


def publish_query(records: DataFrame, root: str, name: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Publish the messages that fill table ``name`` to their topic below ``root``."""
    link = LINKS[name]
    writer = (
        topics.to_messages(link.published(records))
        .writeStream.queryName(f"publish_{name}")
        .format("text")
        .option("path", f"{root}/{link.topic}")
        .option("checkpointLocation", f"{root}/_checkpoints/publish_{name}")
    )
    return trigger.apply(writer).start()


def load_query(spark: SparkSession, root: str, name: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Load the topic of table ``name`` into the table; the topic may still be empty."""
    link = LINKS[name]
    folder, checkpoint = f"{root}/{link.topic}", f"{root}/_checkpoints/load_{name}"
    tables.make_folder(spark, folder)
    table = tables.table(spark, root, name, owner=checkpoint)
    messages = topics.typed_messages(spark.readStream.text(folder), link.schema, link.times)
    return start_query(link.rows(messages), f"load_{name}", checkpoint, batch_writer(table, link.merged), trigger)


def run_all(start: Callable[[str], StreamingQuery], names: Iterable[str] = TABLE_NAMES) -> dict[str, str | None]:
    """Start one query for each table and wait for all; returns errors by table, and one failing leaves the others running."""
    queries, failed = {}, {}
    for name in names:
        try:
            queries[name] = start(name)
        except Exception as exc:  # the other queries still start
            failed[name] = str(exc)
    return run_to_end(queries) | failed


def chain_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each table its topic, the messages published there and the rows that a reader sees in the table."""
    published = None
    for name, link in LINKS.items():
        one = spark.read.text(f"{root}/{link.topic}").agg(F.count("*").alias("published"))
        one = one.select(F.lit(name).alias("table_name"), F.lit(link.topic).alias("topic"), "published")
        published = one if published is None else published.unionByName(one)
    return published.join(table_counts(spark, root), "table_name")
