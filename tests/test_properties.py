"""Laws that hold for any input, checked on generated topics.

Every message here is made up by the generator: identity fields drawn from a
small alphabet that includes blanks, case variants and absent fields, times in
several forms including unparseable ones, and purchase amounts as numbers,
text and junk.
"""

import datetime as dt
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playpulse.operators import metrics, quality, revenue, tables
from playpulse.schemas import MESSAGE_SCHEMA
from playpulse.sources.messages import decode_messages, stream_messages
from playpulse.streaming import jobs
from tests.compare import same, spark_rows
from tests.messages import BROKER_START

ABSENT = object()

users = st.sampled_from([ABSENT, None, "", "u1", "u2", "u3"])
platforms = st.sampled_from([ABSENT, "", "ios", "iOS", "web", "android "])
names = st.sampled_from([ABSENT, "", "purchase", "Purchase", "level_start", "ad_impression"])
sessions = st.sampled_from([ABSENT, None, "", "s1", "s2"])
countries = st.sampled_from([ABSENT, None, "US", "us", "DE"])
times = st.one_of(
    st.integers(min_value=0, max_value=400).map(
        lambda s: (dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.sampled_from(["not-a-date", "2020-01-01 00:00:00", "2019-12-31 10:00:00", "2024-01-01T00:00:05Z"]),
    st.just(ABSENT),
)
amounts = st.sampled_from([ABSENT, 0.99, 19.99, "4.99", "abc", -1, 1e15, {"usd": 1}])


@st.composite
def messages(draw):
    fields = {
        "event_timestamp": draw(times),
        "user_id": draw(users),
        "platform": draw(platforms),
        "event_name": draw(names),
        "session_id": draw(sessions),
        "country": draw(countries),
    }
    amount = draw(amounts)
    if amount is not ABSENT:
        fields["event_params"] = json.dumps({"value": amount, "item_id": "a"})
    event = {k: v for k, v in fields.items() if v is not ABSENT}
    shape = draw(st.sampled_from(["object", "object", "object", "object", "junk", "array", "null"]))
    if shape == "junk":
        return "not json"
    if shape == "array":
        return json.dumps([event])
    if shape == "null":
        return None
    return json.dumps(event)


topics = st.lists(messages(), min_size=1, max_size=25)

SETTINGS = settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture],
)


def _topic(spark, values):
    rows = [
        (i % 2, 100 + i, BROKER_START + dt.timedelta(seconds=i), "game_events", None, v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@SETTINGS
@given(values=topics)
def test_valid_and_rejected_are_disjoint_and_every_message_is_counted(spark, values):
    records = _topic(spark, values)
    decoded = decode_messages(records, keep=["kafka_partition", "kafka_offset"])
    valid = {(r.kafka_partition, r.kafka_offset) for r in quality.valid_events(decoded).collect()}
    rejected = {
        (r.kafka_partition, r.kafka_offset)
        for r in decoded.where(quality.is_rejected()).select("kafka_partition", "kafka_offset").collect()
    }
    assert not valid & rejected
    outcomes = {
        r.outcome: r.messages
        for r in quality.message_outcomes(
            decode_messages(records, keep=["kafka_partition", "kafka_offset"], keep_undecodable=True)
        ).collect()
    }
    assert sum(outcomes.values()) == len(values)
    assert outcomes["valid"] == len(valid) and outcomes["rejected"] == len(rejected)


@SETTINGS
@given(values=topics, cut=st.integers(min_value=0, max_value=25))
def test_revenue_is_the_same_for_any_split_and_a_retried_batch(spark, values, cut):
    records = _topic(spark, values)
    deltas = revenue.revenue_deltas(revenue.purchases(decode_messages(records)), carry=["kafka_offset"])
    root = tempfile.mkdtemp(prefix="run-")
    table = tables.table(spark, root, "player_revenue", owner="props")
    first = deltas.where(F.col("kafka_offset") < 100 + cut).drop("kafka_offset")
    second = deltas.where(F.col("kafka_offset") >= 100 + cut).drop("kafka_offset")
    table.write_batch(revenue.rollup(first), 0)
    table.write_batch(revenue.rollup(second), 1)
    table.write_batch(revenue.rollup(second), 1)
    whole = revenue.rollup(deltas.drop("kafka_offset"))
    assert same(spark_rows(table.read()), spark_rows(whole))


@settings(
    max_examples=4,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture],
)
@given(values=topics)
def test_streamed_window_counts_equal_the_batch_on_closed_windows(spark, values):
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    _topic(spark, values).write.parquet(landing)
    query = (
        jobs.metrics_stream(stream_messages(spark, landing))
        .writeStream.format("parquet")
        .option("path", os.path.join(root, "out"))
        .option("checkpointLocation", os.path.join(root, "ck"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    decoded = decode_messages(_topic(spark, values))
    batch = metrics.window_metrics(metrics.metric_rows(decoded))
    streamed = spark.read.schema(batch.schema).parquet(os.path.join(root, "out"))
    mark = decoded.agg(F.max("event_timestamp")).first()[0]
    if mark is None:
        assert streamed.count() == 0
        return
    closed = batch.where(F.col("window_end") <= F.lit(mark - dt.timedelta(seconds=5)))
    assert same(spark_rows(streamed), spark_rows(closed))
