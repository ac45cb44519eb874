"""The player roster against the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.session import join_sorted

PROFILE_COLUMNS = [
    "user_id",
    "username",
    "device_model",
    "platform",
    "country",
    "game_version",
    "level",
    "created_at",
    "updated_at",
]


def latest_profiles(players: DataFrame) -> DataFrame:
    """One row per player: the greatest updated_at (NULL lowest), then level, then version.

    The remaining columns extend the ordering only so that the pick is the
    same on every run when two different rows tie.
    """
    row = F.struct(*[F.col(c) for c in PROFILE_COLUMNS[1:]])
    order = F.struct(
        "updated_at", "level", "game_version", "username", "device_model",
        "platform", "country", "created_at",
    )
    picked = players.groupBy("user_id").agg(F.max_by(row, order).alias("r"))
    return picked.select("user_id", *[F.col(f"r.{c}").alias(c) for c in PROFILE_COLUMNS[1:]])


def unknown_users(valid: DataFrame, players: DataFrame) -> DataFrame:
    """Players with valid events but no roster row.

    Events are summed per player before the anti join, so the join sees one
    row per player.
    """
    per_player = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.date_trunc("second", F.min("event_timestamp")).alias("first_seen"),
        F.date_trunc("second", F.max("event_timestamp")).alias("last_seen"),
    )
    roster = players.select("user_id").distinct()
    return per_player.join(roster, "user_id", "left_anti")


def profile_drift(valid: DataFrame, profiles: DataFrame) -> DataFrame:
    """Players whose events report a platform or country other than their profile.

    Events are first counted per (player, platform, country), so a very active
    player adds only a handful of rows to the join with the roster.
    """
    seen = valid.groupBy("user_id", "platform", "country").agg(F.count(F.lit(1)).alias("n"))
    profile = profiles.select(
        "user_id", F.col("platform").alias("p_platform"), F.col("country").alias("p_country")
    )
    joined = join_sorted(seen, profile, "user_id")
    platform_off = ~F.col("platform").eqNullSafe(F.col("p_platform"))
    country_off = ~F.col("country").eqNullSafe(F.col("p_country"))
    per_player = joined.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("events"),
        F.coalesce(F.sum(F.when(platform_off, F.col("n"))), F.lit(0)).cast("long").alias("platform_mismatch"),
        F.coalesce(F.sum(F.when(country_off, F.col("n"))), F.lit(0)).cast("long").alias("country_mismatch"),
    )
    return per_player.where((F.col("platform_mismatch") > 0) | (F.col("country_mismatch") > 0))
