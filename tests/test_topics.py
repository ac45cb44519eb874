"""Decoding of malformed messages, processed topics and offset commits, on rows made up for the tests."""

import datetime as dt

import pytest

from playpulse.operators import audit
from playpulse.schemas import PROCESSED_DEAD_LETTER_SCHEMA, PROCESSED_METRICS_SCHEMA, PROCESSED_REVENUE_SCHEMA
from playpulse.sources import topics
from playpulse.sources.messages import parse_messages
from pyspark.sql.types import VariantType

ONE_OBJECT = ['{"user_id":"x"}', ' {"user_id":"x", "new": [1]}\n', "{}", '{"user_id":"a\\"},null]"}', '{"event_params":{"a":1}}']
NOT_ONE_OBJECT = [
    '{"user_id":"x"} trailing',
    '{"user_id":"x"}{"user_id":"y"}',
    '{"user_id":"x"},{"user_id":"y"}',
    '{"user_id":"x"}]',
    '{"user_id":"x"},null] more',
    '{"user_id":"x"},{"event_timestamp":"y"}] more',
    '{"user_id":"x"',
    '[{"user_id":"x"}]',
    "null",
    "5",
    '"text"',
    "",
    " ",
    None,
]


def test_only_one_whole_object_is_decoded(spark):
    rows = spark.createDataFrame([(v,) for v in ONE_OBJECT + NOT_ONE_OBJECT], "value string")
    assert {r.value for r in parse_messages(rows, ["value"]).collect()} == set(ONE_OBJECT)
    flagged = parse_messages(rows, ["value"], keep_undecodable=True).collect()
    assert {r.value for r in flagged if r.decodable} == set(ONE_OBJECT) and len(flagged) == rows.count()


def test_field_audit_counts_each_kind(spark):
    values = ['{"user_id":null,"level":3}', '{"user_id":"","level":"x"}', '{"user_id":7,"level":"4"}', '{"user_id":"u"} x']
    rows = parse_messages(spark.createDataFrame([(v,) for v in values], "value string"), [], field_type=VariantType())
    found = {r.field: tuple(r)[1:] for r in audit.field_audit(rows).collect()}
    assert found["user_id"] == (3, 1, 1, 1)
    assert found["level"] == (3, 0, 0, 1)
    assert found["country"] == (3, 3, 0, 0)


@pytest.mark.parametrize(
    "schema, times, row, want",
    [
        (
            PROCESSED_METRICS_SCHEMA,
            ["window_start", "window_end"],
            ("2026-05-04 00:00:00", "2026-05-04 00:01:00", "purchase", None, "DE", 3, None, 1),
            (dt.datetime(2026, 5, 4), dt.datetime(2026, 5, 4, 0, 1), "purchase", "", "DE", 3, 0, 1),
        ),
        (
            PROCESSED_DEAD_LETTER_SCHEMA,
            ["received_at"],
            ("2026-05-04 00:00:00", '{"user_id":""}', "missing_user_id", -1, None),
            (dt.datetime(2026, 5, 4), '{"user_id":""}', "missing_user_id", -1, 0),
        ),
        (
            PROCESSED_REVENUE_SCHEMA,
            ["event_timestamp"],
            ("2026-05-04 00:00:00", "u", None, None, "ios", "4.99", None),
            (dt.datetime(2026, 5, 4), "u", "", "", "ios", "4.99", ""),
        ),
    ],
)
def test_topics_are_ingested_with_column_defaults(spark, tmp_path, schema, times, row, want):
    topics.publish(spark.createDataFrame([row], schema), str(tmp_path / "topic"))
    assert "null" in spark.read.text(str(tmp_path / "topic")).first().value
    assert [tuple(r) for r in topics.ingest(spark, str(tmp_path / "topic"), schema, times).collect()] == [want]
