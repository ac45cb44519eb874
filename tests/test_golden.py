"""Hand-made messages with results worked out from the rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playpulse.operators import metrics, quality, reports, revenue, tables
from playpulse.sources.messages import decode_messages
from tests.messages import GOLDEN, topic


@pytest.fixture(scope="module")
def decoded(spark):
    return decode_messages(topic(spark, GOLDEN)).cache()


def test_decode_skips_non_objects(decoded):
    assert decoded.count() == 17


def test_empty_and_blank_messages_are_skipped(spark):
    # Made-up records: empty text, blank text, JSON null, an array and a scalar.
    odd = ["", "   ", "null", '[{"user_id":"x"}]', "5", None, '{"user_id":"x"}']
    assert decode_messages(topic(spark, odd)).count() == 1


def test_text_fields_keep_json_text_of_non_strings(spark):
    # Made-up record: a number, a boolean and an object sent in text fields.
    msg = ['{"user_id": 42, "platform": true, "event_params": {"value": 1}, "level": "12"}']
    row = decode_messages(topic(spark, msg)).first()
    assert row.user_id == "42"
    assert row.platform == "true"
    assert row.event_params == '{"value":1}'
    assert row.level == 12


def test_timestamp_forms(spark):
    # Made-up timestamps in the accepted form and in forms that must not parse.
    forms = [
        "2026-05-04 00:09:05",
        "2026-05-04 00:09:05.5",
        "2026-05-04T00:09:05Z",
        "1778010149",
        "2026-05-04 00:09:05 ",
        "2026-05-04",
    ]
    msgs = ['{"event_timestamp": "%s", "user_id": "u"}' % f for f in forms]
    msgs.append('{"event_timestamp": 1778010149, "user_id": "u"}')
    got = [r.event_timestamp for r in decode_messages(topic(spark, msgs)).orderBy("kafka_offset").collect()]
    assert got[0] == dt.datetime(2026, 5, 4, 0, 9, 5)
    assert got[1] == dt.datetime(2026, 5, 4, 0, 9, 5, 500000)
    assert got[2:] == [None] * 5


def test_valid_rows(decoded):
    assert quality.valid_events(decoded).count() == 9


def test_reject_reasons(decoded):
    got = {
        r.error_reason: r.cnt
        for r in reports.dead_letter_breakdown(quality.rejects(decoded)).collect()
    }
    assert got == {
        "missing_user_id": 2,
        "missing_event_name": 2,
        "missing_platform": 2,
        "invalid_timestamp": 1,
    }


def test_reject_payload_is_not_escaped(decoded):
    payloads = {r.raw_payload for r in quality.rejects(decoded).collect()}
    assert '{"user_id":"u"8","event_name":"session_start","platform":""}' in payloads
    assert '{"user_id":"","event_name":"","platform":""}' in payloads


def test_null_time_reaches_no_output(decoded):
    rows = quality.null_time_events(decoded).collect()
    assert [(r.user_id, r.ts_text) for r in rows] == [("u9", "not-a-date")]
    caught = quality.rejects(decoded, catch_null_time=True).where(F.col("error_reason") == "invalid_timestamp")
    assert caught.count() == 2


def test_batch_metrics(decoded):
    rows = metrics.window_metrics(metrics.metric_rows(decoded)).collect()
    got = [
        (r.window_start.strftime("%H:%M"), r.event_name, r.platform, r.country,
         r.event_count, r.unique_users, r.unique_sessions)
        for r in rows
    ]
    want = sorted([
        ("00:00", "session_start", "ios", "US", 1, 1, 1),
        ("00:00", "purchase", "ios", "US", 3, 1, 2),
        ("00:01", "purchase", "ios", "DE", 1, 1, 1),
        ("00:01", "purchase", "web", "JP", 3, 1, 1),
        ("00:01", "level_start", "android", None, 1, 1, 0),
        ("00:01", "", "web", "FR", 1, 1, 1),
        ("00:01", None, "web", "FR", 1, 1, 1),
    ], key=lambda t: tuple("" if v is None else str(v) for v in t))
    assert sorted(got, key=lambda t: tuple("" if v is None else str(v) for v in t)) == want


def test_stored_metrics_merge_null_and_empty_keys(spark, decoded, tmp_path):
    table = tables.table(spark, str(tmp_path), "session_metrics", owner="t")
    table.write_batch(metrics.fill_keys(metrics.window_metrics(metrics.metric_rows(decoded))), 0)
    stored = table.read()
    assert stored.count() == 6
    activity = reports.platform_activity(stored).where(
        (F.col("platform") == "ios") & (F.hour("window_start") == 0) & (F.minute("window_start") == 0)
    ).first()
    assert (activity.events, activity.users) == (4, 2)


def test_revenue_rollup_and_top_players(spark, decoded, tmp_path):
    bought = revenue.purchases(decoded)
    assert bought.count() == 5
    table = tables.table(spark, str(tmp_path), "player_revenue", owner="t")
    table.write_batch(revenue.rollup(revenue.revenue_deltas(bought)), 0)
    stored = table.read()
    got = sorted(
        (r.user_id, r.platform, r.country, r.total_revenue_usd, r.purchase_count) for r in stored.collect()
    )
    assert got == [
        ("u1", "ios", "DE", Decimal("19.9899"), 1),
        ("u1", "ios", "US", Decimal("6.9700"), 3),
        ("u2", "web", "JP", Decimal("0.0000"), 1),
    ]
    top = [(r.user_id, r.username, r.revenue, r.purchases) for r in reports.top_players(stored).collect()]
    assert top == [("u1", "ann", Decimal("26.9599"), 4), ("u2", "bo", Decimal("0.0000"), 1)]


def test_raw_load_wraps_level_and_blanks_profile(decoded):
    rows = {r.user_id: r for r in tables.raw_load(quality.valid_events(decoded)).collect()}
    assert rows["u3"].level == 4464
    assert rows["u3"].country == ""
    assert rows["u1"].username == ""
    assert rows["u1"].device_model == ""


def test_exact_amounts_round_half_away(spark):
    # Made-up purchases whose amounts differ between the two money rules.
    msgs = [
        '{"event_timestamp":"2024-01-01 00:00:01","user_id":"u","platform":"ios","event_name":"purchase","event_params":"{\\"value\\":19.99}"}',
        '{"event_timestamp":"2024-01-01 00:00:02","user_id":"u","platform":"ios","event_name":"purchase","event_params":"{\\"value\\":\\"4.99995\\"}"}',
        '{"event_timestamp":"2024-01-01 00:00:03","user_id":"u","platform":"ios","event_name":"purchase","event_params":"{\\"value\\":1e15}"}',
    ]
    decoded = decode_messages(topic(spark, msgs))
    truncated = [r.amount for r in revenue.purchases(decoded).orderBy("kafka_offset").collect()]
    exact = [r.amount for r in revenue.purchases(decoded, exact=True).orderBy("kafka_offset").collect()]
    assert truncated == [Decimal("19.9899"), Decimal("4.9999"), Decimal("0.0000")]
    assert exact == [Decimal("19.9900"), Decimal("5.0000"), Decimal("0.0000")]


def test_message_outcomes_add_up(spark):
    from playpulse.sources.messages import decode_messages as dm

    classified = dm(topic(spark, GOLDEN), keep_undecodable=True)
    got = {r.outcome: r.messages for r in quality.message_outcomes(classified).collect()}
    assert got == {"skipped": 1, "valid": 9, "rejected": 7, "no_output": 1}
