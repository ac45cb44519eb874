"""Streaming laws: watermark behaviour, restarts, retries and split independence."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playpulse.operators import metrics, quality, revenue, tables
from playpulse.sources.messages import decode_messages, land_for_replay, messages_with_word, read_messages, stream_messages
from playpulse.streaming import jobs
from tests.compare import same, spark_rows
from tests.messages import topic


def _event(ts, user, session):
    fields = {"event_timestamp": ts, "platform": "ios", "country": "US", "event_name": "level_start"}
    if user is not None:
        fields["user_id"] = user
    if session is not None:
        fields["session_id"] = session
    return json.dumps(fields)


# Made-up arrivals: (event time, user, session) per step, all in one minute range.
STEPS = [
    [("2024-01-01 00:00:10", "a", "s1"), ("2024-01-01 00:00:50", "a", "s2"), ("2024-01-01 00:01:04", "b", "s3")],
    [("2024-01-01 00:00:20", "c", None)],
    [("2024-01-01 00:01:05", "b", "s3")],
    [("2024-01-01 00:00:30", "d", "s4")],
    [("2024-01-01 00:02:10", None, "s5")],
]
EXPECTED = [[], [], [("00:00", 3, 2, 2)], [], [("00:01", 2, 1, 1)]]


def test_watermark_script_with_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    out = os.path.join(root, "out")
    offset = 0
    seen = []
    for step, arrivals in enumerate(STEPS):
        values = [_event(*a) for a in arrivals]
        topic(spark, values, first_offset=offset).write.mode("append").parquet(landing)
        offset += len(values)
        query = (
            jobs.metrics_stream(stream_messages(spark, landing))
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", os.path.join(root, "ck"))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        emitted = sorted(
            (r.window_start.strftime("%H:%M"), r.event_count, r.unique_users, r.unique_sessions)
            for r in spark.read.parquet(out).collect()
        ) if os.path.exists(out) else []
        new = [e for e in emitted if e not in seen]
        assert new == EXPECTED[step], f"step {step + 1}"
        seen = emitted
        if step == 3:
            dropped = sum(d for _, d in jobs.late_events_dropped(query))
            assert dropped == 1


def test_stored_metrics_follow_the_script_with_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    seen = []
    for step, arrivals in enumerate(STEPS):
        topic(spark, [_event(*a) for a in arrivals], first_offset=10 * step).write.mode("append").parquet(f"{root}/landing")
        jobs.metrics_query(stream_messages(spark, f"{root}/landing"), root).awaitTermination()
        rows = tables.table(spark, root, "session_metrics").read().collect()
        stored = sorted((r.window_start.strftime("%H:%M"), r.event_count, r.unique_users, r.unique_sessions) for r in rows)
        assert [r for r in stored if r not in seen] == EXPECTED[step], f"step {step + 1}"
        seen = stored


def test_events_of_an_open_window_share_state_rows(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up events: 500 players in one minute, and one event that closes it.
    events = [("2024-01-01 00:00:30", f"u{i}", f"s{i // 2}") for i in range(500)]
    values = [_event(*e) for e in [*events, ("2024-01-01 01:00:00", "u", "s")]]
    topic(spark, values, first_offset=metrics.CHUNK - 100).coalesce(1).write.parquet(f"{root}/landing")
    query = jobs.metrics_query(stream_messages(spark, f"{root}/landing"), root)
    query.awaitTermination()
    updated = sum(op["numRowsUpdated"] for progress in query.recentProgress for op in progress["stateOperators"])
    assert updated == 3  # the minute lies in two chunks of offsets
    [row] = tables.table(spark, root, "session_metrics").read().collect()
    assert (row.event_count, row.unique_users, row.unique_sessions) == (500, 500, 250)


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    """The 0.01-scale topic replayed as five broker-time slices."""
    folder = tempfile.mkdtemp(prefix="run-")
    land_for_replay(read_messages(spark, os.path.join(sf_small, "game_messages.parquet")), folder, 5)
    return folder


def _run_job(spark, name, source, root):
    errors = jobs.fanout(source, root, names=[name])
    assert errors[name] is None
    return tables.table(spark, root, name).read()


def _batch(spark, sf_small):
    return decode_messages(read_messages(spark, os.path.join(sf_small, "game_messages.parquet")))


def test_raw_events_do_not_depend_on_the_split(spark, sf_small, landed):
    root = tempfile.mkdtemp(prefix="run-")
    streamed = _run_job(spark, "raw_events", stream_messages(spark, landed, files_per_trigger=3), root)
    assert len(tables.table(spark, root, "raw_events").batches()) > 1
    batch = tables.raw_load(quality.valid_events(_batch(spark, sf_small)))
    assert same(spark_rows(streamed), spark_rows(batch))


def test_revenue_does_not_depend_on_the_split(spark, sf_small, landed):
    root = tempfile.mkdtemp(prefix="run-")
    streamed = _run_job(spark, "player_revenue", stream_messages(spark, landed, files_per_trigger=2), root)
    batch = revenue.rollup(revenue.revenue_deltas(revenue.purchases(_batch(spark, sf_small))))
    assert same(spark_rows(streamed), spark_rows(batch))


def test_dead_letters_stream_equals_batch_apart_from_receipt_time(spark, sf_small, landed):
    root = tempfile.mkdtemp(prefix="run-")
    streamed = _run_job(spark, "dead_letter_events", stream_messages(spark, landed, files_per_trigger=4), root)
    batch = quality.rejects(_batch(spark, sf_small))
    cols = ["raw_payload", "error_reason", "kafka_offset", "kafka_partition"]
    assert same(spark_rows(streamed.select(cols)), spark_rows(batch.select(cols)))


def test_restart_resumes_without_loss_or_repeat(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    messages = read_messages(spark, os.path.join(sf_small, "game_messages.parquet"))
    cut = dt.datetime(2026, 5, 7)
    land_for_replay(messages.where(F.col("kafka_ts") < F.lit(cut)), landing, 2)
    names = ["raw_events", "player_revenue", "dead_letter_events"]
    jobs.fanout(stream_messages(spark, landing), root, names=names)
    land_for_replay(messages.where(F.col("kafka_ts") >= F.lit(cut)), landing, 2)
    jobs.fanout(stream_messages(spark, landing), root, names=names)
    batch = _batch(spark, sf_small)
    raw = tables.table(spark, root, "raw_events").read()
    assert same(spark_rows(raw), spark_rows(tables.raw_load(quality.valid_events(batch))))
    rev = tables.table(spark, root, "player_revenue").read()
    assert same(spark_rows(rev), spark_rows(revenue.rollup(revenue.revenue_deltas(revenue.purchases(batch)))))
    assert tables.table(spark, root, "dead_letter_events").read().count() == quality.rejects(batch).count()


def test_table_folder_is_tied_to_one_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="run-")
    tables.table(spark, root, "raw_events", owner="first")
    with pytest.raises(ValueError):
        tables.table(spark, root, "raw_events", owner="second")


def test_metrics_stream_emits_closed_windows_of_the_batch(spark, sf_small):
    from playpulse.plans import streams

    streamed = streams.session_metrics_stream(spark, sf_small)
    decoded = _batch(spark, sf_small)
    mark = decoded.agg(F.max("event_timestamp")).first()[0] - dt.timedelta(seconds=5)
    batch = metrics.window_metrics(metrics.metric_rows(decoded)).where(F.col("window_end") <= F.lit(mark))
    assert same(spark_rows(streamed), spark_rows(batch))


def test_daily_actives_stream_matches_batch_for_closed_days(spark, sf_small):
    from playpulse.plans import streams

    streamed = streams.stream_daily_active_users(spark, sf_small)
    decoded = _batch(spark, sf_small)
    mark = decoded.agg(F.max("event_timestamp")).first()[0] - dt.timedelta(seconds=5)
    valid = quality.valid_events(decoded)
    batch = (
        valid.groupBy(F.to_date("event_timestamp").alias("day"), "platform")
        .agg(F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))
        .where(F.date_add("day", 1).cast("timestamp") <= F.lit(mark))
    )
    assert same(spark_rows(streamed), spark_rows(batch))


def test_running_revenue_stream_equals_summed_table(spark, sf_small):
    from playpulse.plans import streams

    streamed = streams.stream_running_revenue(spark, sf_small)
    per_user = (
        revenue.purchases(_batch(spark, sf_small))
        .groupBy("user_id")
        .agg(F.sum("amount").alias("total_revenue_usd"), F.count(F.lit(1)).alias("purchase_count"))
    )
    assert same(spark_rows(streamed), spark_rows(per_user))


def test_topic_stored_as_a_folder_streams_like_one_file(spark, sf_small):
    from playpulse.sources.messages import stream_landed

    root = tempfile.mkdtemp(prefix="run-")
    messages = read_messages(spark, os.path.join(sf_small, "game_messages.parquet"))
    messages.repartition(5).write.parquet(os.path.join(root, "game_messages.parquet"))
    for tables_dir, name in ((root, "folder"), (sf_small, "file")):
        errors = jobs.fanout(stream_landed(spark, tables_dir), os.path.join(root, name), names=["raw_events"])
        assert errors == {"raw_events": None}
    folder, file = (tables.table(spark, os.path.join(root, n), "raw_events").read() for n in ("folder", "file"))
    assert folder.count() == file.count() > 0


def test_a_job_that_cannot_start_leaves_the_others_running(spark, landed, monkeypatch):
    def broken(*_):
        raise ValueError("no start")

    monkeypatch.setitem(jobs.JOBS, "raw_events", broken)
    root = tempfile.mkdtemp(prefix="run-")
    errors = jobs.fanout(stream_messages(spark, landed), root, names=["raw_events", "dead_letter_events"])
    assert errors == {"raw_events": "no start", "dead_letter_events": None}
    assert tables.table(spark, root, "dead_letter_events").read().count() > 0


def test_huge_purchases_do_not_stop_revenue(spark):
    from playpulse.functions.columns import truncated_amount
    from playpulse.operators import revenue

    # Made-up purchases: two that together leave the range of the stored totals, and odd amount texts.
    rows = [("a", "90000000000000"), ("a", "90000000000000"), ("b", "2.5"), ("b", "4.99d"), ("b", "1f")]
    bought = spark.createDataFrame(rows, "user_id string, paid string").selectExpr(
        "user_id", "user_id as username", "'DE' as country", "'web' as platform", "paid"
    )
    totals = revenue.rollup(revenue.revenue_deltas(bought.withColumn("amount", truncated_amount("paid"))))
    assert {r.user_id: str(r.total_revenue_usd) for r in totals.collect()} == {"a": "99999999999999.9999", "b": "2.5000"}


# Made-up arrivals per broker minute: (event time, user).  A row without a user
# is no metrics row, but its event time still moves the watermark.
LATE_UNITS = [
    [("2024-01-01 00:10:10", "a"), ("2024-01-01 00:12:30", None)],
    [("2024-01-01 00:11:20", "b"), ("2024-01-01 00:12:10", "c"), ("2024-01-01 00:10:59", "d")],
    [("2024-01-01 00:12:40", "e"), ("2024-01-01 00:20:00", "f")],
    [("2024-01-01 00:12:59", "g"), ("not-a-date", "h")],
]


def _unit_topic(spark, unit, arrivals, first_offset):
    from playpulse.schemas import MESSAGE_SCHEMA
    from tests.messages import BROKER_START

    rows = [
        (0, first_offset + i, BROKER_START + dt.timedelta(minutes=unit, seconds=i), "game_events", None,
         _event(ts, user, "s"))
        for i, (ts, user) in enumerate(arrivals)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_late_rows_formula_equals_the_engine_count(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    offset = 0
    engine = []
    for unit, arrivals in enumerate(LATE_UNITS):
        _unit_topic(spark, unit, arrivals, offset).coalesce(1).write.mode("append").parquet(landing)
        offset += len(arrivals)
        query = (
            jobs.metrics_stream(stream_messages(spark, landing))
            .writeStream.format("noop")
            .option("checkpointLocation", os.path.join(root, "ck"))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        engine.append(sum(d for _, d in jobs.late_events_dropped(query)))
    formula = metrics.late_rows_by_arrival(decode_messages(read_messages(spark, landing)))
    got = sorted((r.window_start.strftime("%H:%M"), r.dropped_rows) for r in formula.collect())
    assert got == [("00:10", 1), ("00:11", 1), ("00:12", 1)]
    assert engine == [0, 2, 0, 1]


def test_streamed_metrics_files_follow_the_dates_not_the_tasks(spark):
    import glob

    root = tempfile.mkdtemp(prefix="run-")
    # Made-up events in every minute of an hour on three days, and one that closes their windows.
    events = [(f"2024-01-0{day} 00:{minute:02}:00", f"u{minute}", "s") for day in (1, 2, 3) for minute in range(60)]
    topic(spark, [_event(*e) for e in [*events, ("2024-02-01 00:00:00", "u", "s")]]).write.parquet(f"{root}/landing")
    table = _run_job(spark, "session_metrics", stream_messages(spark, f"{root}/landing"), root)
    assert table.count() == 180
    assert len(glob.glob(f"{root}/session_metrics/batch_id=*/window_date=*/*.parquet")) == 3


def test_purchases_are_found_however_their_name_is_spelled(spark):
    # Made-up purchases: one with an escaped letter in its name, and an event of another name.
    plain = json.dumps({
        "event_timestamp": "2024-01-01 00:00:10", "user_id": "a", "platform": "web", "event_name": "purchase",
        "event_params": '{"value": 2.5}',
    })
    escaped = plain.replace('"purchase"', '"\\u0070urchase"')
    root = tempfile.mkdtemp(prefix="run-")
    topic(spark, [plain, escaped, plain.replace("purchase", "refund")]).write.parquet(f"{root}/landing")
    jobs.revenue_query(stream_messages(spark, f"{root}/landing"), root).awaitTermination()
    assert [r.purchase_count for r in tables.table(spark, root, "player_revenue").read().collect()] == [2]


def test_revenue_parses_only_messages_that_can_be_purchases(spark):
    rows = messages_with_word(topic(spark, ['{"event_name": "level_start"}', '{"event_name": "purchase"}', None]), "purchase")
    assert [r.value for r in rows.collect()] == ['{"event_name": "purchase"}']
