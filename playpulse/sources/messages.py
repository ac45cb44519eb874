"""The event topic: reading it as a batch or a stream, and decoding each message once.

A broker record carries its partition, offset, broker time and the message text
in ``value``.  Decoding reads every event field as text with one declared
schema, so an odd field never spoils the record, and parses the timestamp and
level afterwards with the ``try_*`` functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.columns import parse_event_time, parse_int
from playpulse.schemas import EVENT_FIELDS, MESSAGE_SCHEMA

# Strict JSON: anything a lenient parser would accept but JSON does not is a
# corrupt record and is skipped.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
}

# Ends the frame around a message while it is parsed; drawn anew by each process.
SEAL = secrets.token_hex(8)

RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed topic as a batch DataFrame with the declared record schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, directory: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic directory read as a file stream, oldest files first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(directory)


def stream_landed(spark: SparkSession, tables_dir: str, name: str = "game_messages") -> DataFrame:
    """The landed topic inside a tables folder, one file or a folder of files, read as a file stream in place.

    A file stream takes a folder or a pattern; the pattern here matches the
    topic's own path alone.
    """
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{tables_dir}/{name}.parque[t]")


def stream_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str = "game_events",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The live topic read from the earliest offset, in the record layout used here.

    ``max_offsets_per_trigger`` caps the records of one micro-batch, so that a
    backfill from the earliest offset runs as many bounded batches (each
    retried on its own after a failure) instead of one batch of the whole
    topic.  Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(int(max_offsets_per_trigger)))
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def land_for_replay(messages: DataFrame, directory: str, slices: int = 1) -> None:
    """Append broker records to a folder as time-ordered slices a file stream replays in order.

    Slice ``k`` holds the records whose broker time falls in the ``k``-th equal
    span between the first and last broker time.  Each slice is its own
    append, so a file stream with ``maxFilesPerTrigger`` reads the slices in
    broker-time order.  Appending more records later lets a stopped stream
    resume on them.

    The files of one slice carry no order among themselves.
    """
    if slices <= 1:
        messages.write.mode("append").parquet(directory)
        return
    bounds = messages.agg(F.min("kafka_ts").alias("lo"), F.max("kafka_ts").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return
    lo = F.lit(bounds["lo"]).cast("timestamp")
    span = max((bounds["hi"] - bounds["lo"]).total_seconds(), 1e-6)
    position = F.least(
        F.floor((F.unix_micros("kafka_ts") - F.unix_micros(lo)) / F.lit(span * 1e6 / slices)),
        F.lit(slices - 1),
    )
    tagged = messages.withColumn("_slice", position.cast("int"))
    for k in range(slices):
        tagged.where(F.col("_slice") == k).drop("_slice").write.mode("append").parquet(directory)


def messages_with_word(messages: DataFrame, word: str) -> DataFrame:
    """Records in which a JSON string can equal ``word``, made of ASCII letters; cheaper than parsing them all.

    JSON can spell a letter only as itself or as a ``\\u`` escape.
    """
    return messages.where(F.col("value").contains(word) | F.col("value").contains("\\u"))


def parse_messages(
    messages: DataFrame, keep: list[str] | None = None, keep_undecodable: bool = False, field_type: T.DataType = T.StringType()
) -> DataFrame:
    """Parse ``value`` once into fields of ``field_type``; keep only rows that are one JSON object.

    The JSON reader ignores whatever follows the first value of a text.  So the
    message is read as the first of two elements of an array.  Only one whole
    object in its place leaves the second intact, whose content a client can't know.

    NULL values, invalid JSON, arrays, ``null`` and bare scalars are skipped,
    unless ``keep_undecodable`` is set: then every record stays and the
    boolean column ``decodable`` tells them apart.  The parse sits in a
    generator so that the optimizer cannot copy the JSON parse into each
    downstream predicate.
    """
    keep = RECORD_COLUMNS if keep is None else keep
    source = messages if keep_undecodable else messages.where(F.col("value").isNotNull())
    event = T.StructType([T.StructField(name, field_type) for name in EVENT_FIELDS])
    framed = F.concat(F.lit("["), "value", F.lit(f',{{"{EVENT_FIELDS[0]}":"{SEAL}"}}]'))
    parsed = source.select(
        *keep,
        F.inline_outer(F.array(F.struct(F.from_json(framed, T.ArrayType(event), JSON_OPTIONS).alias("_parts")))),
    )
    message = F.get("_parts", F.lit(0))
    sealed = F.get("_parts", F.lit(1))[EVENT_FIELDS[0]].cast("string") == SEAL
    decodable = F.coalesce((F.size("_parts") == 2) & message.isNotNull() & sealed, F.lit(False))
    fields = [message[name].alias(name) for name in EVENT_FIELDS]
    if keep_undecodable:
        return parsed.select(*keep, *fields, decodable.alias("decodable"))
    return parsed.where(decodable).select(*keep, *fields)


def decode_messages(messages: DataFrame, keep: list[str] | None = None, keep_undecodable: bool = False) -> DataFrame:
    """The typed eleven-field event per decodable message.

    ``event_timestamp`` is the parsed UTC time (NULL unless it is strict
    ``yyyy-MM-dd HH:mm:ss[.fraction]`` text) and ``ts_text`` the field as sent.
    ``level`` is an integer within int range, else NULL.
    """
    keep = RECORD_COLUMNS if keep is None else keep
    text = parse_messages(messages, keep, keep_undecodable)
    fields = []
    for name in EVENT_FIELDS:
        if name == "event_timestamp":
            fields.append(parse_event_time("event_timestamp").alias("event_timestamp"))
        elif name == "level":
            fields.append(parse_int("level").alias("level"))
        else:
            fields.append(F.col(name))
    extra = ["decodable"] if keep_undecodable else []
    return text.select(*keep, *fields, F.col("event_timestamp").alias("ts_text"), *extra)


def decoded_events(messages: DataFrame) -> DataFrame:
    """The decoded event in its published column order, with partition and offset."""
    return decode_messages(messages).select("kafka_partition", "kafka_offset", *EVENT_FIELDS)
