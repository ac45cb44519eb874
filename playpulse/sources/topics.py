"""Processed topics: publishing rows as JSON messages and ingesting them back.

Every column is written, NULLs as explicit JSON ``null`` (Spark omits NULL
fields by default).  Ingest reads messages with a declared schema and, like a
table with non-nullable columns, turns NULL or absent fields into the column
default: '' for text and 0 for numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from playpulse.functions.columns import parse_event_time

KEEP_NULLS = {"ignoreNullFields": "false"}


def to_messages(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``value``, NULL fields kept."""
    return df.select(F.to_json(F.struct(*df.columns), KEEP_NULLS).alias("value"))


def publish(df: DataFrame, folder: str) -> None:
    """Publish to a file-backed topic: one JSON message per line."""
    to_messages(df).write.mode("overwrite").text(folder)


def publish_kafka(df: DataFrame, brokers: str, topic: str) -> None:
    """Publish to a broker topic (needs the Kafka connector)."""
    (
        to_messages(df)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def stream_to_kafka(df: DataFrame, brokers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish a stream to a broker topic as its rows arrive (needs the Kafka connector)."""
    return (
        to_messages(df)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_topic(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Messages of a file-backed topic parsed with a declared schema, NULLs kept."""
    return parsed(spark.read.text(folder), schema)


def parsed(messages: DataFrame, schema: T.StructType) -> DataFrame:
    return messages.select(F.from_json("value", schema).alias("m")).select("m.*")


def with_defaults(df: DataFrame) -> DataFrame:
    """NULL text as '', NULL numbers as 0, as non-nullable table columns store them."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(F.col(f.name), F.lit("")).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType)):
            out.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def ingest(spark: SparkSession, folder: str, schema: T.StructType, times: list[str]) -> DataFrame:
    """All messages of a file-backed topic as typed table rows."""
    return typed_messages(spark.read.text(folder), schema, times)


def typed_messages(messages: DataFrame, schema: T.StructType, times: list[str]) -> DataFrame:
    """Messages, in a batch or a stream, as typed rows: column defaults for NULLs, and ``times`` parsed from their text."""
    rows = with_defaults(parsed(messages, schema))
    return rows.withColumns({name: parse_event_time(name) for name in times})
