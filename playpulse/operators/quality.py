"""Validation and reject routing.

The valid filter and the reject filter are written separately on purpose: an
event whose identity fields are present but whose timestamp cannot be parsed
passes neither (both comparisons with a NULL time are unknown), so the two
outputs do not partition the input.  ``rejects(..., catch_null_time=True)``
closes that gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.columns import blank, cutoff, present, time_text

REASONS = ["missing_user_id", "missing_event_name", "missing_platform", "invalid_timestamp"]

PUBLISHED_RAW_COLUMNS = [
    "event_timestamp",
    "event_name",
    "user_id",
    "session_id",
    "platform",
    "country",
    "game_version",
    "level",
    "event_params",
]


def is_valid() -> Column:
    """User, event name and platform present, event time strictly after the cutoff."""
    return (
        present("user_id")
        & present("event_name")
        & present("platform")
        & (F.col("event_timestamp") > cutoff())
    )


def is_rejected(catch_null_time: bool = False) -> Column:
    """A blank identity field, or an event time at or before the cutoff.

    Three-valued: with the identity fields present and a NULL time this is
    unknown, so the row is not rejected unless ``catch_null_time`` is set.
    """
    bad_time = F.col("event_timestamp") <= cutoff()
    if catch_null_time:
        bad_time = bad_time | F.col("event_timestamp").isNull()
    return blank("user_id") | blank("event_name") | blank("platform") | bad_time


def has_no_time() -> Column:
    """Identity fields present but no parseable event time: no job's output receives it."""
    return (
        present("user_id")
        & present("event_name")
        & present("platform")
        & F.col("event_timestamp").isNull()
    )


def error_reason() -> Column:
    """The first failing rule, in a fixed order."""
    return (
        F.when(blank("user_id"), F.lit("missing_user_id"))
        .when(blank("event_name"), F.lit("missing_event_name"))
        .when(blank("platform"), F.lit("missing_platform"))
        .when(
            (F.col("event_timestamp") <= cutoff()) | F.col("event_timestamp").isNull(),
            F.lit("invalid_timestamp"),
        )
        .otherwise(F.lit("unknown"))
    )


def valid_events(decoded: DataFrame) -> DataFrame:
    """Decoded events that pass validation, all columns kept."""
    return decoded.where(is_valid())


def published_valid_events(decoded: DataFrame) -> DataFrame:
    """The message the raw-events job publishes: time as text, no username or device."""
    return valid_events(decoded).select(
        time_text("event_timestamp").alias("event_timestamp"),
        *PUBLISHED_RAW_COLUMNS[1:],
    )


def reject_payload() -> Column:
    """The identity fields rebuilt as JSON-looking text; NULL as '', nothing escaped."""
    return F.concat(
        F.lit('{"user_id":"'),
        F.coalesce(F.col("user_id"), F.lit("")),
        F.lit('","event_name":"'),
        F.coalesce(F.col("event_name"), F.lit("")),
        F.lit('","platform":"'),
        F.coalesce(F.col("platform"), F.lit("")),
        F.lit('"}'),
    )


def processing_time() -> Column:
    """Wall-clock receipt time, to the second; fixed within one query or micro-batch."""
    return F.date_trunc("second", F.current_timestamp())


def rejects(
    decoded: DataFrame,
    received_at: Column | None = None,
    keep_source: bool = False,
    catch_null_time: bool = False,
) -> DataFrame:
    """Dead letters: receipt time, payload, reason and source position.

    By default the payload is rebuilt from the identity fields and the offset
    and partition are -1.  ``keep_source`` keeps the original message text and
    its real position instead (needs ``value`` on the input).
    """
    received_at = processing_time() if received_at is None else received_at
    if keep_source:
        payload = F.col("value")
        offset = F.col("kafka_offset").cast("long")
        partition = F.col("kafka_partition").cast("int")
    else:
        payload = reject_payload()
        offset = F.lit(-1).cast("long")
        partition = F.lit(-1).cast("int")
    return decoded.where(is_rejected(catch_null_time)).select(
        received_at.alias("received_at"),
        payload.alias("raw_payload"),
        error_reason().alias("error_reason"),
        offset.alias("kafka_offset"),
        partition.alias("kafka_partition"),
    )


def null_time_events(decoded: DataFrame) -> DataFrame:
    """Events with complete identity fields whose timestamp does not parse."""
    return decoded.where(has_no_time()).select(
        "kafka_partition", "kafka_offset", "user_id", "event_name", "platform", "ts_text"
    )


OUTCOMES = ["skipped", "valid", "rejected", "no_output"]


def message_outcomes(classified: DataFrame) -> DataFrame:
    """Every message counted once: skipped, valid, rejected or without output.

    Takes the decode with undecodable rows kept (``decodable`` column), so the
    whole count is one pass and one small aggregate with map-side combine.
    All four outcomes are listed, with 0 where none occurred.
    """
    outcome = (
        F.when(~F.col("decodable"), F.lit("skipped"))
        .when(is_valid(), F.lit("valid"))
        .when(is_rejected(), F.lit("rejected"))
        .otherwise(F.lit("no_output"))
    )
    counts = classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))
    every = classified.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    # One row per outcome: at most four rows, whatever the data size.
    return every.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages")
    )
