"""Times whose event volume per platform departs from the usual time-of-day level.

Volumes are counted per platform by broker time (arrival time, so wrong client
clocks do not move events around), once per minute and once per quarter hour.
The usual level of a platform at a time of day is the median volume of the same
quarter hour across all days; the spread is the median absolute deviation, with
a Poisson floor so that quiet platforms are not flagged for single events.
Minutes show short bursts; quarter hours show outages of platforms that send
only a few events a minute, where one silent minute means nothing.

Silent times count as zero without being stored: they enter the medians as a
weight, and only those where events are usual become rows of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.session import materialize

SLOT_MINUTES = 15
THRESHOLD = 4.0
MAD_TO_SIGMA = 1.4826


def minute_volumes(valid: DataFrame) -> DataFrame:
    """Valid events per platform and broker minute; minutes without events have no row.

    Stored once, as each later step reads them: at most one row for each event,
    far fewer where platforms are busy.
    """
    minute = F.date_trunc("minute", "kafka_ts").alias("at")
    return materialize(valid.groupBy("platform", minute).agg(F.count(F.lit(1)).alias("events")))


def calendar(volumes: DataFrame, minutes: int) -> DataFrame:
    """Every period of ``minutes`` that lies wholly between the first and last counted minute, and its slot of the day."""
    seconds, step = 60 * minutes, F.expr(f"INTERVAL {minutes} MINUTES")
    span = volumes.agg(F.min("at").alias("first"), (F.max("at") + F.expr("INTERVAL 1 MINUTE")).alias("end"))
    start = F.timestamp_seconds(F.floor(F.unix_timestamp("first") / seconds) * seconds)
    periods = span.where("first is not null").select("first", "end", F.explode(F.sequence(start, "end", step)).alias("at"))
    slot = F.floor((F.hour("at") * 60 + F.minute("at")) / F.lit(SLOT_MINUTES)).cast("int").alias("slot")
    return periods.where((F.col("at") >= F.col("first")) & (F.col("at") + step <= F.col("end"))).select("at", slot)


def departures(volumes: DataFrame, periods: DataFrame, threshold: float) -> DataFrame:
    """Periods whose volume lies more than ``threshold`` robust standard deviations from the usual one."""
    key = ["platform", "slot"]
    counted = volumes.join(periods, "at")
    silent = counted.groupBy(*key).agg(F.count("*").alias("n")).join(periods.groupBy("slot").agg(F.count("*").alias("all")), "slot")
    silent = silent.select(*key, F.lit(0).cast("long").alias("events"), (F.col("all") - F.col("n")).alias("times"))
    weighted = counted.select(*key, "events", F.lit(1).cast("long").alias("times")).unionByName(silent)
    usual = weighted.groupBy(*key).agg(F.percentile("events", 0.5, F.col("times")).alias("expected"))
    apart = F.abs(F.col("events") - F.col("expected"))
    spread = weighted.join(usual, key).groupBy(*key).agg(
        F.first("expected").alias("expected"), F.percentile(apart, 0.5, F.col("times")).alias("mad")
    )
    # Silent periods matter only where the median is above zero, so at least half of the periods have events.
    zeros = spread.where("expected > 0").join(periods, "slot").join(counted.select("platform", "at"), ["platform", "at"], "left_anti")
    judged = counted.join(spread, key).select("platform", "at", "events", "expected", "mad").unionByName(
        zeros.select("platform", "at", F.lit(0).cast("long").alias("events"), "expected", "mad")
    )
    scale = F.greatest(F.col("mad") * MAD_TO_SIGMA, F.sqrt(F.col("expected") + 1.0))
    return judged.withColumn("score", (F.col("events") - F.col("expected")) / scale).where(F.abs("score") > threshold)


def flag_anomalies(volumes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Unusual minutes and quarter hours: ``minute`` is the start, ``minutes`` the length (1 or 15)."""
    quarter = F.window("at", f"{SLOT_MINUTES} minutes")["start"].alias("at")
    quarters = volumes.groupBy("platform", quarter).agg(F.sum("events").alias("events"))
    found = [
        departures(counts, calendar(volumes, minutes), threshold).withColumn("minutes", F.lit(minutes))
        for counts, minutes in ((volumes, 1), (quarters, SLOT_MINUTES))
    ]
    return found[0].unionByName(found[1]).select(
        "platform",
        F.col("at").alias("minute"),
        "minutes",
        "events",
        F.col("expected").cast("double").alias("expected"),
        F.col("score").cast("double").alias("score"),
        F.when(F.col("score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind"),
    )
