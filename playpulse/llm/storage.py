"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playpulse.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's checkpoint folder and read back.

    Later steps read the files instead of recomputing ``df``, can prune its
    columns, and survive the loss of the executors that computed it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
