"""Event-time window metrics with exact distinct counts.

The metrics filter deliberately does not check the event name.  It is written
as a single predicate that mentions event time, so that on a stream the
optimizer cannot push its time-free parts below the watermark: the watermark
must see every decoded row, invalid ones included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.columns import cutoff, present, time_text
from playpulse.schemas import METRICS_KEY, METRICS_MEASURES
from playpulse.session import materialize

WINDOW = "1 minute"
WATERMARK_DELAY = "5 seconds"
DIMENSIONS = ["event_name", "platform", "country"]

# A streamed event enters the window state as this many id rows (user, session).
ID_ROWS_PER_EVENT = 2

# Offsets of a partition whose events share a state row of their window.
CHUNK = 1000


def metrics_filter() -> Column:
    """User and platform present and event time after the cutoff; event name unchecked."""
    return F.when(F.col("event_timestamp") > cutoff(), present("user_id") & present("platform"))


def metric_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(metrics_filter())


def window_metrics(rows: DataFrame, window: str = WINDOW, streaming: bool = False) -> DataFrame:
    """Per tumbling window and dimensions: rows, distinct users, distinct non-NULL sessions.

    Batch uses ``count_distinct``, which splits a hot group across tasks by
    the distinct value before counting.  A stream cannot count distinct
    directly; see ``_streaming_counts``.
    """
    if streaming:
        counted = _streaming_counts(rows, window)
    else:
        counted = rows.groupBy(F.window("event_timestamp", window).alias("w"), *DIMENSIONS).agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("session_id").alias("unique_sessions"),
        )
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *DIMENSIONS,
        *METRICS_MEASURES,
    )


def _streaming_counts(rows: DataFrame, window: str) -> DataFrame:
    """Exact window counts on a stream as two chained stateful aggregations.

    Each event becomes two id rows, its user (carrying the event) and its
    session.  The first aggregation keeps one state row per (window,
    dimensions, kind, id); the second, fed as windows close, counts those rows
    per (window, dimensions).  No state row ever holds a set of ids, so a hot
    group (one bot sending a large share of all traffic) is spread over many
    small rows and partitions instead of growing one set.  Both aggregations
    close a window in the same micro-batch, so each window is still emitted
    once, when the watermark passes its end.
    """
    ids = F.array(
        F.struct(F.lit("u").alias("kind"), F.col("user_id").alias("id"), F.lit(1).alias("n")),
        F.struct(F.lit("s").alias("kind"), F.col("session_id").alias("id"), F.lit(0).alias("n")),
    )
    per_id = (
        rows.select("event_timestamp", *DIMENSIONS, F.inline(ids))
        .groupBy(F.window("event_timestamp", window).alias("w"), *DIMENSIONS, "kind", "id")
        .agg(F.sum("n").alias("n"))
    )
    is_user = F.col("kind") == F.lit("u")
    is_session = (F.col("kind") == F.lit("s")) & F.col("id").isNotNull()
    return per_id.groupBy("w", *DIMENSIONS).agg(
        F.coalesce(F.sum(F.when(is_user, F.col("n"))), F.lit(0)).cast("long").alias("event_count"),
        F.count(F.when(is_user, 1)).alias("unique_users"),
        F.count(F.when(is_session, 1)).alias("unique_sessions"),
    )


def open_windows(rows: DataFrame, window: str = WINDOW) -> DataFrame:
    """The events of each open window as a stream keeps them: in lists, one for each ``CHUNK`` offsets of a partition.

    So a state row holds many events, but never more than ``CHUNK`` records,
    however many come in a window or from one player.  The watermark emits all
    lists of a window in one micro-batch, where ``closed_windows`` counts them.
    """
    chunk = F.floor(F.col("kafka_offset") / CHUNK).alias("chunk")
    events = F.collect_list(F.struct("event_timestamp", *DIMENSIONS, "user_id", "session_id"))
    return rows.groupBy(F.window("event_timestamp", window).alias("w"), "kafka_partition", chunk).agg(events.alias("events"))


def closed_windows(batch: DataFrame, window: str = WINDOW) -> DataFrame:
    """The window metrics of a micro-batch that ``open_windows`` has emitted."""
    return window_metrics(batch.select(F.inline("events")), window)


def with_watermark(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Event-time watermark on the decoded source, before any filter."""
    return decoded.withWatermark("event_timestamp", delay)


def fill_keys(metrics: DataFrame) -> DataFrame:
    """Stored form: NULL dimensions become '' and counts are bigint."""
    return metrics.select(
        "window_start",
        "window_end",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in DIMENSIONS],
        *[F.col(c).cast("long").alias(c) for c in METRICS_MEASURES],
    )


def published_metrics(metrics: DataFrame) -> DataFrame:
    """The metrics message: window bounds as text, NULL dimensions kept."""
    return metrics.select(
        time_text("window_start").alias("window_start"),
        time_text("window_end").alias("window_end"),
        *DIMENSIONS,
        *METRICS_MEASURES,
    )


def hourly_rollup(rows: DataFrame) -> DataFrame:
    """Hourly events, distinct users and distinct sessions per event name and platform."""
    return rows.groupBy(
        F.date_trunc("hour", "event_timestamp").alias("hour"), "event_name", "platform"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )


__all__ = ["METRICS_KEY", "metric_rows", "window_metrics", "with_watermark", "fill_keys"]


def watermarks(per_unit: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Per arrival unit the watermark ``wm`` in force: the largest event time ``mx`` of earlier units, less the delay."""
    earlier = Window.orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    return per_unit.select("unit", (F.max("mx").over(earlier) - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("wm"))


def late_rows_by_arrival(decoded: DataFrame, unit: str = "minute", delay_seconds: int = 5) -> DataFrame:
    """Rows a streaming metrics job drops as late when input arrives in broker-time units.

    The watermark in force for a unit is the largest event time among all
    decoded rows of earlier units minus the delay.  A metrics row is dropped
    when its window already ended at or before that watermark.

    One aggregation per (arrival unit, window) gives both the metrics rows
    per window and the largest event time per unit; it is stored once, so the
    events are decoded once.  The running maximum runs over per-unit maxima, whose number follows
    the broker time span rather than the data volume; the join of the
    watermarks back onto the cells is left to adaptive execution, which
    broadcasts them once their measured size is small.
    """
    ok = F.coalesce(metrics_filter(), F.lit(False))
    window = F.window("event_timestamp", WINDOW)
    cells = decoded.select(
        F.date_trunc(unit, "kafka_ts").alias("unit"),
        "event_timestamp",
        ok.alias("ok"),
        window.alias("w"),
    ).groupBy(
        "unit",
        F.when(F.col("ok"), F.col("w.start")).alias("window_start"),
        F.when(F.col("ok"), F.col("w.end")).alias("window_end"),
    ).agg(
        F.count(F.when(F.col("ok"), 1)).alias("rows"),
        F.max("event_timestamp").alias("mx"),
    )
    cells = materialize(cells)
    marks = watermarks(cells.groupBy("unit").agg(F.max("mx").alias("mx")), delay_seconds)
    late = (
        cells.where(F.col("rows") > 0)
        .join(marks, "unit")
        .where(F.col("window_end") <= F.col("wm"))
    )
    return late.groupBy("window_start").agg(F.sum("rows").cast("long").alias("dropped_rows"))
