"""Corrections of stored tables: metrics that lost late events, and rejects that a profile completes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.operators import metrics, quality, tables
from playpulse.operators.metrics import DIMENSIONS, WINDOW
from playpulse.session import materialize

# A group as stored: NULL and '' are one key there.
STORED_DIMENSIONS = [f"stored_{c}" for c in DIMENSIONS]


def damaged_groups(decoded: DataFrame) -> DataFrame:
    """Window groups whose stored key lost late events in the stream, with ``streamed_events`` and ``dropped``.

    Events arrive in broker minutes, as in ``metrics.late_rows_by_arrival``.
    """
    ok = F.coalesce(metrics.metrics_filter(), F.lit(False))
    rows = decoded.select(F.date_trunc("minute", "kafka_ts").alias("unit"), "event_timestamp", ok.alias("ok"), *DIMENSIONS)
    start = F.window("event_timestamp", WINDOW)["start"]
    keys = [F.when(F.col("ok"), c).alias(name) for name, c in {"window_start": start, **{c: F.col(c) for c in DIMENSIONS}}.items()]
    cells = materialize(
        rows.groupBy("unit", "ok", *keys).agg(F.count(F.lit(1)).alias("rows"), F.max("event_timestamp").alias("latest"))
    )
    marks = metrics.watermarks(cells.groupBy("unit").agg(F.max("latest").alias("mx")))
    late = F.coalesce(F.col("window_start") + F.expr(f"INTERVAL {WINDOW}") <= F.col("wm"), F.lit(False))
    groups = cells.where("ok").join(marks, "unit").groupBy("window_start", *DIMENSIONS).agg(
        F.coalesce(F.sum(F.when(~late, F.col("rows"))), F.lit(0)).alias("streamed_events"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).alias("dropped"),
    )
    stored = [F.coalesce(c, F.lit("")).alias(name) for c, name in zip(DIMENSIONS, STORED_DIMENSIONS)]
    of_key = Window.partitionBy("window_start", *STORED_DIMENSIONS)
    lost = groups.select("*", *stored).withColumn("lost", F.max("dropped").over(of_key))
    return lost.where("lost > 0").select("window_start", *DIMENSIONS, "streamed_events", "dropped")


def corrected_metrics(decoded: DataFrame, damaged: DataFrame) -> DataFrame:
    """The metrics of ``damaged`` groups from all their events, late ones included.

    Only events of these groups reach the distinct counts.
    """
    rows = metrics.metric_rows(decoded).withColumn("w", F.window("event_timestamp", WINDOW)["start"])
    groups = damaged.toDF("d_start", *[f"d_{c}" for c in DIMENSIONS], "streamed_events", "dropped")

    def matches(start: str) -> Column:
        same = F.col(start) == F.col("d_start")
        for c in DIMENSIONS:
            same &= F.col(c).eqNullSafe(F.col(f"d_{c}"))
        return same

    counted = metrics.window_metrics(rows.join(groups, matches("w"), "left_semi"))
    joined = counted.join(groups, matches("window_start"))
    return joined.select(*counted.columns, "streamed_events", "dropped")


def repair_metrics(decoded: DataFrame, table: tables.BatchTable) -> DataFrame:
    """Write corrected rows over those that the stream left in ``session_metrics``; returns the groups that had lost events.

    A reader then sees what a batch job over all events would have stored.  A
    second repair writes the same rows again and changes nothing.
    """
    rows = materialize(corrected_metrics(decoded, materialize(damaged_groups(decoded))))
    table.write_numbered(metrics.fill_keys(rows), table.next_correction())
    return rows.where("dropped > 0").drop("dropped")


def complete_platforms(decoded: DataFrame, profiles: DataFrame) -> DataFrame:
    """Events rejected for their missing platform alone that are valid with the platform of the player's profile."""
    missing = decoded.where(quality.is_rejected() & (quality.error_reason() == "missing_platform")).drop("platform")
    known = profiles.select("user_id", "platform").where("platform <> ''")
    return quality.valid_events(missing.join(known, "user_id"))


def reload_rejects(completed: DataFrame, table: tables.BatchTable, position: list[str]) -> DataFrame:
    """Append events to ``raw_events`` unless an earlier run did; returns the new ones with their ``position``.

    The rows are first recorded beside the table under the number that they get
    there.  A run that finds recorded rows missing from the table, as another
    run stopped in between, writes these first.  So nothing is lost or loaded
    twice.  Copies of a record within one run are all loaded.
    """
    spark, record = table.spark, f"{table.root}/_reloaded"
    rows = tables.raw_load(completed, carry=position)
    reader = spark.read.schema(rows.schema)
    recorded = tables.committed_folders(spark, record, "number=")
    for number, folder in recorded:
        if number not in table.numbers():
            table.write_numbered(reader.parquet(folder), number)
    if recorded:
        done = reader.parquet(*[folder for _, folder in recorded]).select(position).distinct()
        rows = rows.join(done, position, "left_anti")
    number = table.next_correction()
    rows.write.mode("overwrite").parquet(f"{record}/number={number}")
    new = reader.parquet(f"{record}/number={number}")
    table.write_numbered(new, number)
    return new
