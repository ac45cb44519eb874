"""Player engagement over valid events: activity, sessions, funnels, retention.

Per-player work is always pre-aggregated to a small grain (player and day,
or player and minute) before anything is ordered per player, so one very
active account (a bot or a load probe) cannot pile its raw rows into a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.columns import json_integer, json_string, present, total_money, with_json_doc
from playpulse.session import join_sorted, materialize

SESSION_GAP_SECONDS = 30 * 60


def daily_active_users(valid: DataFrame) -> DataFrame:
    return valid.groupBy(
        F.to_date("event_timestamp").alias("day"), "platform", "country"
    ).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def level_funnel(valid: DataFrame) -> DataFrame:
    """Starts, completions, failures and distinct starters per level and difficulty."""
    level_names = ["level_start", "level_complete", "level_fail"]
    levels = (
        with_json_doc(valid.where(F.col("event_name").isin(*level_names)), "event_params", "_p")
        .select(
            "user_id",
            "event_name",
            json_integer(F.col("_p"), "$.level_number").alias("level_number"),
            json_string(F.col("_p"), "$.difficulty").alias("difficulty"),
        )
        .where(F.col("level_number").isNotNull())
    )
    is_start = F.col("event_name") == F.lit("level_start")
    agg = levels.groupBy("level_number", "difficulty").agg(
        F.count(F.when(is_start, 1)).alias("starts"),
        F.count(F.when(F.col("event_name") == F.lit("level_complete"), 1)).alias("completes"),
        F.count(F.when(F.col("event_name") == F.lit("level_fail"), 1)).alias("fails"),
        F.count_distinct(F.when(is_start, F.col("user_id"))).alias("starters"),
    )
    return agg.withColumn(
        "completion_rate",
        F.when(F.col("starts") > 0, F.col("completes").cast("double") / F.col("starts")),
    )


def session_summary(valid: DataFrame) -> DataFrame:
    """Per client session id: players, time span, events and purchase events."""
    return (
        valid.where(present("session_id"))
        .groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.min("user_id").alias("user_id"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("event_name") == F.lit("purchase"), 1)).alias("purchases"),
        )
        .withColumn(
            "duration_seconds",
            (F.unix_micros("last_event") - F.unix_micros("first_event")).cast("double") / F.lit(1e6),
        )
        .select(
            "session_id", "users", "user_id", "first_event", "last_event",
            "duration_seconds", "events", "purchases",
        )
    )


def active_minutes(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Minutes in which players were active, each with the first minute of its play session (``session``).

    Takes rows with ``user_id``, ``minute``, and the number, first and last time
    of some events in it (``n``, ``first``, ``last``).  A gap over
    ``gap_seconds`` starts a new session.  A minute is shorter than the gap, so
    all of one player's events inside it belong to one session, and only
    minutes are ordered: their number is bounded by the time span rather than
    by the player's event volume.
    """
    if gap_seconds < 60:
        raise ValueError("the gap must be at least one minute")
    minutes = events.groupBy("user_id", "minute").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    by_player = Window.partitionBy("user_id").orderBy("minute")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_player))
    opens = minutes.withColumn("opens", gap.isNull() | (gap > F.lit(gap_seconds * 1_000_000)))
    return opens.withColumn("session", F.max(F.when(F.col("opens"), F.col("minute"))).over(by_player)).drop("opens")


def session_spans(minutes: DataFrame) -> DataFrame:
    """Start, end and number of events of every play session, from its ``active_minutes``."""
    return minutes.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").cast("long").alias("events")
    )


def per_minute(valid: DataFrame, *more: str) -> DataFrame:
    """Number, first and last time of each player's events per minute, and per column in ``more``."""
    return valid.groupBy("user_id", F.date_trunc("minute", "event_timestamp").alias("minute"), *more).agg(
        F.count(F.lit(1)).alias("n"), F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")
    )


def sessionize(valid: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Play sessions rebuilt from event times: a gap over ``gap_seconds`` starts a new one.

    Clients choose the event names, and a bot may send a new one each time.  So
    names take no part in the ordering per player; they are counted per session
    afterwards, spread by name.
    """
    named = materialize(per_minute(valid, "event_name"))
    minutes = active_minutes(named, gap_seconds)
    names = join_sorted(named.select("user_id", "minute", "event_name"), minutes.select("user_id", "minute", "session"), ["user_id", "minute"])
    counts = names.groupBy("user_id", "session").agg(F.count_distinct("event_name").alias("distinct_event_names"))
    return join_sorted(session_spans(minutes), counts, ["user_id", "session"]).drop("session")


def retention_cohorts(valid: DataFrame) -> DataFrame:
    """Players by first active day, and how many are active again N days later.

    Every player is active on their first day, so a cohort's size is its
    count at day 0; a window over the few rows of each cohort spreads it to
    the later days, without a second aggregation or a join.
    """
    active = valid.select("user_id", F.to_date("event_timestamp").alias("day")).distinct()
    with_cohort = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    retained = with_cohort.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("day_n")
    ).agg(F.count(F.lit(1)).alias("retained"))
    size = F.max(F.when(F.col("day_n") == 0, F.col("retained"))).over(Window.partitionBy("cohort_day"))
    return retained.withColumn("cohort_size", size).select(
        "cohort_day",
        F.col("day_n").cast("int").alias("day_n"),
        "cohort_size",
        "retained",
        (F.col("retained") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def version_adoption_daily(valid: DataFrame) -> DataFrame:
    """Distinct players per day and client version, and their share of the day's players.

    One aggregation with two grouping sets, (day, version) and (day), counts
    both kinds of distinct players in a single pass; the day's total is then
    spread to its version rows by a window over the few rows of each day.
    """
    days = valid.select(F.to_date("event_timestamp").alias("day"), "game_version", "user_id")
    counted = days.groupingSets([["day", "game_version"], ["day"]], "day", "game_version").agg(
        F.count_distinct("user_id").alias("users"),
        F.grouping_id().alias("_set"),
    )
    per_day = F.max(F.when(F.col("_set") == 1, F.col("users"))).over(Window.partitionBy("day"))
    return (
        counted.withColumn("day_users", per_day)
        .where(F.col("_set") == 0)
        .select("day", "game_version", "users", (F.col("users") / F.col("day_users")).alias("share"))
    )


def ad_impressions(valid: DataFrame) -> DataFrame:
    ads = with_json_doc(valid.where(F.col("event_name") == F.lit("ad_impression")), "event_params", "_p")
    return ads.groupBy(
        F.to_date("event_timestamp").alias("day"),
        json_string(F.col("_p"), "$.ad_network").alias("ad_network"),
        json_string(F.col("_p"), "$.placement").alias("placement"),
    ).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("user_id").alias("viewers"),
    )


def event_mix(valid: DataFrame) -> DataFrame:
    counts = valid.groupBy("platform", "event_name").agg(F.count(F.lit(1)).alias("events"))
    platform_total = F.sum("events").over(Window.partitionBy("platform"))
    return counts.withColumn("share", F.col("events") / platform_total)


def top_users_by_events(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` players with most valid events and their share of all valid events.

    The total is summed from the per-player counts, so its subquery reuses
    the per-player aggregation instead of decoding the events a second time.
    """
    per_player = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = per_player.agg(F.sum("events")).scalar()
    top = per_player.orderBy(F.desc("events"), F.asc("user_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_id")))
    return top.select(
        rank.cast("int").alias("rank"),
        "user_id",
        "events",
        (F.col("events") / total).cast("double").alias("share"),
    )


def player_activity_summary(valid_with_amounts: DataFrame) -> DataFrame:
    """One row per player; needs the ``is_purchase`` and ``amount`` columns of purchase tagging."""
    return valid_with_amounts.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count_distinct(F.to_date("event_timestamp")).alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(present("session_id"), F.col("session_id"))).alias("sessions"),
        F.count(F.when(F.col("is_purchase"), 1)).alias("purchases"),
        total_money(F.coalesce(F.sum(F.when(F.col("is_purchase"), F.col("amount"))), F.lit(0))).alias("revenue"),
    )
