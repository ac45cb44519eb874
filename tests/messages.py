"""Small hand-made topics for tests: each message is made up to exercise one rule."""

from __future__ import annotations

import datetime as dt

from playpulse.schemas import MESSAGE_SCHEMA

# Made-up events: one per rule branch of validation, rejection, metrics and revenue.
GOLDEN = [
    '{"event_timestamp":"2024-01-01 00:00:01","user_id":"u1","username":"ann","session_id":"s1","platform":"ios","country":"US","game_version":"3.1.0","level":7,"event_name":"session_start","device_model":"d1","event_params":"{}"}',
    '{"event_timestamp":"2024-01-01 00:00:10","user_id":"u1","username":"ann","session_id":"s1","platform":"ios","country":"US","event_name":"purchase","event_params":"{\\"item_id\\":\\"a\\",\\"value\\":0.99}"}',
    '{"event_timestamp":"2024-01-01 00:00:10","user_id":"u1","username":"ann","session_id":"s1","platform":"ios","country":"US","event_name":"purchase","event_params":"{\\"item_id\\":\\"a\\",\\"value\\":0.99}"}',
    '{"event_timestamp":"2024-01-01 00:00:59.999","user_id":"u1","username":"ann","session_id":"s2","platform":"ios","country":"US","event_name":"purchase","event_params":"{\\"item_id\\":\\"b\\",\\"value\\":4.99}"}',
    '{"event_timestamp":"2024-01-01 00:01:00","user_id":"u1","username":"ann","session_id":"s2","platform":"ios","country":"DE","event_name":"purchase","event_params":"{\\"item_id\\":\\"c\\",\\"value\\":19.99}"}',
    '{"event_timestamp":"2024-01-01 00:01:01","user_id":"u2","username":"bo","session_id":"s3","platform":"web","country":"JP","event_name":"purchase","event_params":"{\\"value\\":\\"abc\\"}"}',
    '{"event_timestamp":"2024-01-01 00:01:02","user_id":"u2","username":"bo","session_id":"s3","platform":"web","country":"JP","event_name":"purchase","event_params":"{}"}',
    '{"event_timestamp":"2024-01-01 00:01:03","user_id":"u2","username":"bo","session_id":"s3","platform":"web","country":"JP","event_name":"purchase","event_params":"{\\"value\\":{\\"usd\\":1}}"}',
    '{"event_timestamp":"2024-01-01 00:01:04","user_id":"u3","platform":"android","level":70000,"event_name":"level_start"}',
    '{"event_timestamp":"2024-01-01 00:01:05","user_id":"u4","session_id":"s4","platform":"web","country":"FR","event_name":""}',
    '{"event_timestamp":"2024-01-01 00:01:06","user_id":"u5","session_id":"s5","platform":"web","country":"FR"}',
    '{"event_timestamp":"2024-01-01 00:01:07","event_name":"level_start","session_id":"s6"}',
    '{"event_timestamp":"not-a-date","event_name":"session_start","user_id":"u6","session_id":"s7"}',
    "{}",
    '{"event_timestamp":"2020-01-01 00:00:00","user_id":"u7","platform":"ios","event_name":"session_start"}',
    '{"event_timestamp":"2024-01-01 00:01:08","user_id":"u\\"8","platform":"","event_name":"session_start"}',
    '{"event_timestamp":"not-a-date","user_id":"u9","platform":"ios","event_name":"session_start"}',
    "not json",
]

BROKER_START = dt.datetime(2024, 1, 1, 0, 0, 0)


def topic(spark, values, partition: int = 0, first_offset: int = 100, step_seconds: float = 1.0):
    """A topic DataFrame holding ``values`` in order, one second of broker time apart."""
    rows = [
        (
            partition,
            first_offset + i,
            BROKER_START + dt.timedelta(seconds=step_seconds * i),
            "game_events",
            None,
            v,
        )
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
