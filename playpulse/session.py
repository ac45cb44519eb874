"""Session settings and the shared folder where jobs write their tables.

Jobs write under the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach.  Only when a session has
none (a local run or a test) is a fresh local folder made and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC (event times are UTC text) and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution inside the block; a streaming query that keeps state has it off in its session."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new local folder.

    On a cluster the folder must be set: executors would each write to a disk
    of their own, and results would be incomplete.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="playpulse-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job: its tables, checkpoints and landing files."""
    return f"{shared_folder(spark)}/playpulse/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back from there.

    For small aggregates that feed more than one branch of a plan: each branch
    then reads the stored rows instead of recomputing (and re-decoding) what
    lies below them.  The copy sits in shared storage, so it survives the loss
    of the executors that computed it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def join_sorted(left: DataFrame, right: DataFrame, keys: str | list[str]) -> DataFrame:
    """Inner join of two sides that both grow with the events, sorted on executors.

    Spark estimates decoded and grouped events thousands of times too small.
    Left to choose, it may collect one side in the driver to broadcast it.
    """
    return left.join(right.hint("merge"), keys)
