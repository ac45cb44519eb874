"""Stored tables on plain Parquet, written per batch and merged on read.

Layout of a table folder::

    <root>/_owner                      checkpoint the table belongs to
    <root>/batch_id=<N>/<part>=<v>/    one folder per written batch
    <root>/snapshot/upto=<N>/<part>=<v>/  compacted state covering folders <= N

A batch overwrites its own folder, so a retried micro-batch
replaces its earlier attempt instead of adding to it.  Batch ``b`` of the job
that owns the table has the number ``(b + 1) * SLOTS``; the numbers between are
for corrections written beside the job, each of which counts as later than the
batches it found and earlier than the ones to come.  Readers take only
folders with a ``_SUCCESS`` marker, the latest snapshot and the batches after
it, and then apply the table's merge rule:

* ``append`` (raw events, dead letters): every row of every batch;
* ``latest`` (window metrics): per key, the row of the latest batch, ties to
  the greatest measures;
* ``sum`` (revenue): per key, measures summed over batches.

Compaction writes a new snapshot and never edits files in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.columns import total_money, wrap_uint16
from playpulse.operators import revenue as revenue_ops
from playpulse.schemas import (
    DEAD_LETTER_SCHEMA,
    METRICS_KEY,
    METRICS_MEASURES,
    METRICS_SCHEMA,
    RAW_EVENTS_COLUMNS,
    RAW_EVENTS_SCHEMA,
    REVENUE_KEY,
    REVENUE_SCHEMA,
    STORED_REVENUE_SCHEMA,
)
from playpulse.session import adaptive


# Folder numbers from one batch of the owning job to the next.
SLOTS = 1000


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    merge: str  # append | latest | sum
    partition_column: str | None
    partition_expr: str | None  # derived partition column, or None when it is a table column
    sort_columns: list[str]
    key: list[str] = field(default_factory=list)


RAW_EVENTS = TableSpec(
    "raw_events",
    RAW_EVENTS_SCHEMA,
    "append",
    "event_date",
    None,
    ["event_name", "user_id", "event_timestamp"],
)
SESSION_METRICS = TableSpec(
    "session_metrics",
    METRICS_SCHEMA,
    "latest",
    "window_date",
    "to_date(window_start)",
    METRICS_KEY,
    METRICS_KEY,
)
PLAYER_REVENUE = TableSpec(
    "player_revenue",
    STORED_REVENUE_SCHEMA,
    "sum",
    "country",
    None,
    ["user_id", "platform"],
    REVENUE_KEY,
)
RUNNING_REVENUE = TableSpec(
    "running_revenue",
    T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("total_revenue_usd", REVENUE_SCHEMA["total_revenue_usd"].dataType),
            T.StructField("purchase_count", T.LongType()),
        ]
    ),
    "latest",
    None,
    None,
    ["user_id"],
    ["user_id"],
)
DEAD_LETTER_EVENTS = TableSpec(
    "dead_letter_events",
    DEAD_LETTER_SCHEMA,
    "append",
    "received_date",
    "to_date(received_at)",
    ["received_at"],
)

SPECS = {
    s.name: s
    for s in (RAW_EVENTS, SESSION_METRICS, PLAYER_REVENUE, DEAD_LETTER_EVENTS, RUNNING_REVENUE)
}
STORED_TABLES = ["raw_events", "session_metrics", "player_revenue", "dead_letter_events"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def committed_folders(spark: SparkSession, parent: str, prefix: str) -> list[tuple[int, str]]:
    """Numbered folders ``<parent>/<prefix><number>`` whose write has finished, by number."""
    fs, path = _fs(spark, parent)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        number = name.removeprefix(prefix)
        if status.isDirectory() and name != number and number.isdigit() and exists(spark, f"{parent}/{name}/_SUCCESS"):
            found.append((int(number), f"{parent}/{name}"))
    return sorted(found)


class BatchTable:
    """One stored table in a folder, with per-batch idempotent writes."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, owner: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        if owner is not None:
            self._claim(owner)

    # -- ownership -------------------------------------------------------
    def _claim(self, owner: str) -> None:
        """Tie the folder to one checkpoint: batch ids restart with a new checkpoint."""
        fs, path = _fs(self.spark, f"{self.root}/_owner")
        jvm = self.spark.sparkContext._jvm
        if fs.exists(path):
            stream = fs.open(path)
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            current = reader.readLine()
            reader.close()
            if current != owner:
                raise ValueError(
                    f"table {self.root} belongs to checkpoint {current}, not {owner}"
                )
            return
        out = fs.create(path, False)
        out.write(bytearray(owner.encode("utf-8")))
        out.close()

    # -- writing ---------------------------------------------------------
    def _stored_form(self, df: DataFrame) -> DataFrame:
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.spec.schema.fields]
        out = df.select(*columns)
        if self.spec.partition_expr is not None:
            out = out.withColumn(self.spec.partition_column, F.expr(self.spec.partition_expr))
        return out

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write (or rewrite) batch ``batch_id``; rows sorted inside each partition."""
        self.write_numbered(df, (int(batch_id) + 1) * SLOTS)

    def write_numbered(self, df: DataFrame, number: int) -> None:
        """Write (or rewrite) the folder ``number``, as given by ``next_correction``."""
        self._write(self._stored_form(df), f"{self.root}/batch_id={number}")

    def next_correction(self) -> int:
        """The number under which a correction follows everything written so far."""
        snapshot = self.latest_snapshot()
        number = max([0, *self.numbers(), *([snapshot[0]] if snapshot else [])]) + 1
        if number % SLOTS == 0:
            raise ValueError(f"table {self.root} has {SLOTS - 1} corrections since its last batch")
        return number

    def _write(self, out: DataFrame, path: str) -> None:
        """Rebalance by the partition column, then sort each task's rows and write.

        Without the rebalance every task would write one file for each date it
        holds, and event dates from wrong client clocks spread over years: the
        file count would grow as tasks times dates.  The rebalance lets
        adaptive execution merge small dates into few tasks and split large
        ones into pieces of the advisory size, so files follow the data size.
        Spark ignores the rebalance without adaptive execution.
        """
        order = [self.spec.partition_column] if self.spec.partition_column else []
        with adaptive(out.sparkSession):
            if self.spec.partition_column:
                out = out.hint("rebalance", self.spec.partition_column)
            writer = out.sortWithinPartitions(*order, *self.spec.sort_columns).write.mode("overwrite")
            if self.spec.partition_column:
                writer = writer.partitionBy(self.spec.partition_column)
            writer.parquet(path)

    # -- reading ---------------------------------------------------------
    def _committed(self, prefix: str, parent: str, after: int = -1) -> list[tuple[int, str]]:
        return [(n, path) for n, path in committed_folders(self.spark, parent, prefix) if n > after]

    def numbers(self) -> list[int]:
        return [n for n, _ in self._committed("batch_id=", self.root)]

    def batches(self) -> list[int]:
        """Batches written by the owning job."""
        return [n // SLOTS - 1 for n in self.numbers() if n % SLOTS == 0]

    def latest_snapshot(self) -> tuple[int, str] | None:
        snaps = self._committed("upto=", f"{self.root}/snapshot")
        return snaps[-1] if snaps else None

    def _read_schema(self, with_batch: bool) -> T.StructType:
        fields = list(self.spec.schema.fields)
        if with_batch:
            fields.append(T.StructField("batch_id", T.LongType()))
        if self.spec.partition_expr is not None:
            fields.append(T.StructField(self.spec.partition_column, T.DateType()))
        return T.StructType(fields)

    def _read_folder(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self._read_schema(False)).option("basePath", path).parquet(path)
        )

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.spec.schema)

    def _tagged_rows(self) -> DataFrame | None:
        """Rows of the latest snapshot and the batches after it, with ``batch_id``.

        All batch folders are read by one scan; ``batch_id`` comes from the
        folder names, so the plan stays the same size however many batches
        there are.
        """
        snapshot = self.latest_snapshot()
        upto = snapshot[0] if snapshot else -1
        parts = []
        if snapshot:
            parts.append(
                self._read_folder(snapshot[1]).withColumn("batch_id", F.lit(upto).cast("long"))
            )
        paths = [path for _, path in self._committed("batch_id=", self.root, after=upto)]
        if paths:
            parts.append(
                self.spark.read.schema(self._read_schema(True))
                .option("basePath", self.root)
                .parquet(*paths)
            )
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows

    def read(self) -> DataFrame:
        """The table as a reader sees it, merged by the table's rule."""
        rows = self._tagged_rows()
        if rows is None:
            rows = self._empty().withColumn("batch_id", F.lit(0).cast("long"))
        return self._merge(rows)

    def _merge(self, rows: DataFrame, to_store: bool = False) -> DataFrame:
        names = [f.name for f in self.spec.schema.fields]
        if self.spec.merge == "append":
            return rows.select(*names)
        if self.spec.merge == "latest" and self.spec.name == "session_metrics":
            return latest_per_key(rows)
        if self.spec.merge == "latest":
            return latest_by_batch(rows, self.spec.key, names)
        if self.spec.merge == "sum":
            # An empty country partition value reads back as NULL; it was ''.
            fixed = rows.withColumn("country", F.coalesce(F.col("country"), F.lit("")))
            return revenue_ops.partial_sums(fixed) if to_store else revenue_ops.rollup(fixed)
        raise ValueError(self.spec.merge)

    def compact(self) -> DataFrame:
        """Write a snapshot of the merged table covering every committed batch.

        Returns the snapshot as written.  Later batches stay readable on top of
        it; compacting again without new batches returns it untouched.
        """
        snapshot = self.latest_snapshot()
        newer = self._committed("batch_id=", self.root, after=snapshot[0] if snapshot else -1)
        if snapshot and not newer:
            path = snapshot[1]
        else:
            path = f"{self.root}/snapshot/upto={newer[-1][0] if newer else -1}"
            rows = self._tagged_rows()
            self._write(self._stored_form(self._empty() if rows is None else self._merge(rows, to_store=True)), path)
        names = [f.name for f in self.spec.schema.fields]
        snap = self._read_folder(path).select(*names)
        if self.spec.name == "player_revenue":
            total = total_money(F.col("total_revenue_usd"))
            snap = snap.withColumns({"country": F.coalesce("country", F.lit("")), "total_revenue_usd": total})
        return snap


def latest_by_batch(rows: DataFrame, key: list[str], names: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    values = [c for c in names if c not in key]
    picked = rows.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("r")
    )
    return picked.select(*key, *[F.col(f"r.{c}").alias(c) for c in values])


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per metrics key, the row from the latest batch; ties to the greatest measures."""
    order = F.struct(F.col("batch_id"), *[F.col(c) for c in METRICS_MEASURES])
    keep = F.struct(F.col("window_end"), *[F.col(c) for c in METRICS_MEASURES])
    picked = rows.groupBy(*METRICS_KEY).agg(F.max_by(keep, order).alias("r"))
    return picked.select(
        "window_start",
        F.col("r.window_end").alias("window_end"),
        "event_name",
        "platform",
        "country",
        *[F.col(f"r.{c}").alias(c) for c in METRICS_MEASURES],
    )


def raw_load(valid: DataFrame, keep_profile: bool = False, carry: list[str] | None = None) -> DataFrame:
    """Stored raw event rows: time to the second, level wrapped, NULL text as ''.

    Username and device model are not sent by the raw-events job, so they are
    stored empty unless ``keep_profile`` carries them through.  ``carry``
    names input columns to keep in front (such as the record position).
    """
    carry = carry or []
    def text(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    ts = F.date_trunc("second", "event_timestamp")
    return valid.select(
        *carry,
        ts.alias("event_timestamp"),
        F.to_date(ts).alias("event_date"),
        text("event_name").alias("event_name"),
        text("user_id").alias("user_id"),
        (text("username") if keep_profile else F.lit("")).alias("username"),
        text("session_id").alias("session_id"),
        text("platform").alias("platform"),
        text("country").alias("country"),
        text("game_version").alias("game_version"),
        wrap_uint16("level").alias("level"),
        (text("device_model") if keep_profile else F.lit("")).alias("device_model"),
        text("event_params").alias("event_params"),
    ).select(*carry, *RAW_EVENTS_COLUMNS)


def table(spark: SparkSession, root: str, name: str, owner: str | None = None) -> BatchTable:
    return BatchTable(spark, f"{root}/{name}", SPECS[name], owner)


def register_views(spark: SparkSession, root: str) -> None:
    """Expose the four tables by name for ad hoc SQL; missing tables read as empty."""
    for name in STORED_TABLES:
        table(spark, root, name).read().createOrReplaceTempView(name)
