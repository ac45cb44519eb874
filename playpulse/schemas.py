"""Declared schemas: the broker record, the decoded event and the four stored tables."""

from pyspark.sql import types as T

# Fields of one game event, in the order the clients send them.
EVENT_FIELDS = [
    "event_timestamp",
    "user_id",
    "username",
    "session_id",
    "platform",
    "country",
    "game_version",
    "level",
    "event_name",
    "device_model",
    "event_params",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.StringType()),
    ]
)

MONEY = T.DecimalType(18, 4)

# Sums are stored wide: a part may leave the range that the whole comes back to.
WIDE_MONEY = T.DecimalType(38, 4)

RAW_EVENTS_COLUMNS = [
    "event_timestamp",
    "event_date",
    "event_name",
    "user_id",
    "username",
    "session_id",
    "platform",
    "country",
    "game_version",
    "level",
    "device_model",
    "event_params",
]

RAW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("game_version", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("event_params", T.StringType()),
    ]
)

METRICS_KEY = ["window_start", "event_name", "platform", "country"]
METRICS_MEASURES = ["event_count", "unique_users", "unique_sessions"]
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("unique_sessions", T.LongType()),
    ]
)

REVENUE_KEY = ["country", "user_id", "platform"]
REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("total_revenue_usd", MONEY),
        T.StructField("purchase_count", T.LongType()),
    ]
)

STORED_REVENUE_SCHEMA = T.StructType(
    [T.StructField(f.name, WIDE_MONEY) if f.name == "total_revenue_usd" else f for f in REVENUE_SCHEMA.fields]
)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("error_reason", T.StringType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
    ]
)

# Messages published on the processed topics: every column nullable text or number.
PROCESSED_RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("game_version", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("event_params", T.StringType()),
    ]
)

PROCESSED_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("unique_sessions", T.LongType()),
    ]
)

PROCESSED_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("revenue_usd", T.StringType()),
        T.StructField("item_id", T.StringType()),
    ]
)

PROCESSED_DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.StringType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("error_reason", T.StringType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
    ]
)
