"""Loading the landed tables and the shared decoded-event frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.operators import quality, revenue
from playpulse.session import prepare
from playpulse.sources.messages import decode_messages, read_messages


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_messages(spark, table_path(tables_dir, "game_messages"))


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def decoded(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return decode_messages(messages(spark, tables_dir), keep)


def valid(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return quality.valid_events(decoded(spark, tables_dir, keep))


def purchases(spark: SparkSession, tables_dir: str, exact: bool = False) -> DataFrame:
    return revenue.purchases(decoded(spark, tables_dir), exact=exact)


def decode_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decode with undecodable records kept and flagged in ``decodable``."""
    return decode_messages(messages(spark, tables_dir), keep_undecodable=True)
