"""What players do in order: the ad before a purchase, the event after an event, and who is online at once.

A player's rows are ordered in chunks of a minute, and what crosses a chunk's
border is carried over from one row per chunk.  So a very active account (a bot
or a load probe) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.columns import json_string, with_json_doc
from playpulse.operators.engagement import SESSION_GAP_SECONDS, active_minutes, per_minute, session_spans
from playpulse.operators.revenue import tag_purchases
from playpulse.session import join_sorted, materialize

CHUNK = "minute"


def chunk_of(time: str) -> Column:
    # Never NULL (these rows all have a time); declared so, joins add no NULL filter on one side only.
    return F.coalesce(F.date_trunc(CHUNK, time), F.lit(0).cast("timestamp"))


def revenue_by_last_ad(valid: DataFrame) -> DataFrame:
    """Purchases, payers and revenue per ad network and placement of the last ad the player saw before.

    An impression at the time of the purchase still counts; among several at
    one time the one with the greatest partition, then offset, is taken.
    Purchases before any impression have ``after_ad`` false.

    All impressions of a player at one instant are reduced to the one that
    counts, and all purchases to their sums, before anything is ordered.
    """
    both = tag_purchases(valid.where(F.col("event_name").isin("purchase", "ad_impression")))
    is_ad = F.col("event_name") == "ad_impression"
    shown = with_json_doc(both, "event_params", "_ad", only=is_ad).where(is_ad | F.col("is_purchase"))
    ad = F.struct(
        "event_timestamp",
        "kafka_partition",
        "kafka_offset",
        json_string(F.col("_ad"), "$.ad_network").alias("ad_network"),
        json_string(F.col("_ad"), "$.placement").alias("placement"),
    )
    moments = shown.groupBy("user_id", chunk_of("event_timestamp").alias("chunk"), "event_timestamp").agg(
        F.max(F.when(is_ad, ad)).alias("ad"),
        F.count(F.when(F.col("is_purchase"), 1)).alias("purchases"),
        F.sum("amount").alias("revenue"),
    )
    moments = materialize(moments)
    inside = Window.partitionBy("user_id", "chunk").orderBy("event_timestamp")
    chunks = moments.groupBy("user_id", "chunk").agg(F.max("ad").alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select("user_id", "chunk", F.max("last").over(earlier).alias("before"))
    seen = join_sorted(moments.withColumn("seen", F.max("ad").over(inside)).where("purchases > 0"), before, ["user_id", "chunk"])
    last = F.coalesce("seen", "before")
    return seen.groupBy(
        last.isNotNull().alias("after_ad"), last["ad_network"].alias("ad_network"), last["placement"].alias("placement")
    ).agg(
        F.sum("purchases").alias("purchases"),
        F.count_distinct("user_id").alias("payers"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
    )


def event_transitions(valid: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per event name, how often each event follows within ``gap_seconds``, or the play session ends (NULL).

    Needs ``topic``.  Copies of a record are one event; they lie next to one
    another in a player's order and are left out there, without a shuffle.
    """
    record = F.struct("kafka_partition", "kafka_offset", "topic")
    rows = valid.select("user_id", chunk_of("event_timestamp").alias("chunk"), "event_timestamp", record.alias("record"), "event_name")
    inside = Window.partitionBy("user_id", "chunk").orderBy("event_timestamp", "record")
    events = rows.withColumn("copied", F.lag("record").over(inside)).where(~F.col("record").eqNullSafe(F.col("copied")))
    follower = F.struct("event_timestamp", "event_name")
    local = events.withColumn("next", F.lead(follower).over(inside))
    firsts = events.groupBy("user_id", "chunk").agg(F.min_by(follower, F.struct("event_timestamp", "record")).alias("first"))
    later = firsts.select("user_id", "chunk", F.lead("first").over(Window.partitionBy("user_id").orderBy("chunk")).alias("later"))
    after = F.coalesce("next", "later")
    gap = F.unix_micros(after["event_timestamp"]) - F.unix_micros("event_timestamp")
    followed = F.when(gap <= gap_seconds * 1_000_000, after["event_name"])
    counts = join_sorted(local, later, ["user_id", "chunk"]).groupBy("event_name", followed.alias("next_event_name")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("players")
    )
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("event_name"))
    return counts.withColumn("share", share.cast("double"))


def peak_concurrent_players(valid: DataFrame) -> DataFrame:
    """Per UTC day the greatest number of players online at one instant, and the first such instant.

    A player is online from the first to the last event of a play session, both
    included.  A session over midnight is online at 00:00:00 of the next day.

    Starts and ends are counted per instant, then summed up within each minute
    of a day; the minutes' balances give the number online at their beginning.
    """
    day = F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end")))
    parts = session_spans(active_minutes(per_minute(valid))).select("session_start", "session_end", day.alias("day"))
    midnight = F.col("day").cast("timestamp")
    starts = parts.select("day", F.greatest("session_start", midnight).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = parts.where(F.to_date("session_end") == F.col("day"))
    ends = ends.select("day", F.col("session_end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    instants = starts.unionByName(ends).groupBy("day", chunk_of("at").alias("chunk"), "at").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    inside = Window.partitionBy("day", "chunk").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # Who leaves at an instant is still online then.
    local = instants.withColumn("online", F.sum(F.col("starts") - F.col("ends")).over(inside) + F.col("ends"))
    chunks = instants.groupBy("day", "chunk").agg(F.sum(F.col("starts") - F.col("ends")).alias("balance"))
    earlier = Window.partitionBy("day").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select("day", "chunk", F.coalesce(F.sum("balance").over(earlier), F.lit(0)).alias("before"))
    online = join_sorted(local, before, ["day", "chunk"]).select("day", "at", (F.col("online") + F.col("before")).alias("players"))
    best = F.max_by("at", F.struct("players", -F.unix_micros("at")))
    return online.groupBy("day").agg(F.max("players").alias("peak_players"), best.alias("peak_at"))
