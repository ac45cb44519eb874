"""Reports over the stored tables.

The two ranked reports add tie-breaks so their first rows are deterministic.
``users`` in the activity reports sums per-group distinct counts, so a player
active under two event names in one minute counts twice: it is an upper bound
on distinct players, kept that way on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.columns import total_money


def revenue_per_player(player_revenue: DataFrame) -> DataFrame:
    return player_revenue.groupBy("user_id", "username").agg(
        total_money(F.sum("total_revenue_usd")).alias("revenue"),
        F.sum("purchase_count").cast("long").alias("purchases"),
    )


def top_players(player_revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` players with the highest revenue; a top-k, not a full sort."""
    return (
        revenue_per_player(player_revenue)
        .orderBy(F.desc("revenue"), F.asc("user_id"), F.asc("username"))
        .limit(n)
    )


def platform_activity(session_metrics: DataFrame) -> DataFrame:
    return session_metrics.groupBy("window_start", "platform").agg(
        F.sum("event_count").cast("long").alias("events"),
        F.sum("unique_users").cast("long").alias("users"),
    )


def latest_platform_activity(session_metrics: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest (minute, platform) rows; the limit counts rows, not minutes."""
    return (
        platform_activity(session_metrics)
        .orderBy(F.desc("window_start"), F.asc("platform"))
        .limit(n)
    )


def dead_letter_breakdown(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.groupBy("error_reason").agg(F.count(F.lit(1)).alias("cnt"))
