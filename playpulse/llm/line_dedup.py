"""Removal of passages of three or more lines, and of long lines, that repeat across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 3

#: Words of a line that is a passage by itself.
LONG = 50


def line_windows(docs: DataFrame) -> DataFrame:
    """Every run of three consecutive lines and every long line: its place, its line numbers and a 128-bit hash.

    Lines are compared without leading and trailing white space.  Blank lines
    are skipped, so they neither form nor break a passage.
    """
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x, F.lit(" \t\r")).alias("line")))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.filter(numbered, lambda x: x["line"] != "").alias("lines"))
    lines = lines.withColumn("lines", F.transform("lines", lambda x, i: F.struct(x["at"].alias("at"), x["line"].alias("line"), i.alias("start"))))
    n = F.greatest(F.size("lines") - (WIDTH - 1), F.lit(0))
    runs = F.arrays_zip(*(F.slice("lines", i + 1, n).alias(f"l{i}") for i in range(WIDTH)))
    long = F.filter("lines", lambda x: (F.length(x["line"]) >= 2 * LONG - 1) & (F.size(F.split(x["line"], r"\s+")) >= LONG))
    alone = F.transform(long, lambda x: F.struct(x.alias("l0"), *(F.when(F.lit(False), x).alias(f"l{i}") for i in range(1, WIDTH))))
    windows = lines.select("doc_id", "text_hash", F.explode(F.concat(runs, alone)).alias("run"))
    text = [F.col(f"run.l{i}.line") for i in range(WIDTH)]
    return windows.select(
        "doc_id",
        "text_hash",
        F.col("run.l0.start").alias("start"),
        F.array_compact(F.array(*(F.col(f"run.l{i}.at") for i in range(WIDTH)))).alias("covers"),
        F.xxhash64(*text).alias("hash_a"),
        F.xxhash64(F.lit(1), *text).alias("hash_b"),
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Line numbers (from 0) that later occurrences of repeated passages cover, per document.

    The first occurrence, by ``doc_id`` and position, stays whole: windows that
    overlap it are no later occurrence.
    """
    windows = line_windows(docs)
    place = F.struct("doc_id", "text_hash", "start")
    repeated = windows.groupBy("hash_a", "hash_b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    elsewhere = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")))
    later = windows.join(repeated, ["hash_a", "hash_b"]).where(elsewhere | (F.col("start") >= F.col("first.start") + F.size("covers")))
    covered = F.array_distinct(F.flatten(F.collect_list("covers")))
    return later.groupBy("doc_id", "text_hash").agg(covered.alias("removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines of passages that an earlier document or place already holds.

    Three-line windows and lines of 50 or more words that occur more than once
    anywhere are found by hash;
    the covered line numbers of all later occurrences are merged and removed,
    so a repeated passage of any length from three lines goes as a whole.

    Returns all columns of ``docs``, with the shortened ``text``, and
    ``n_removed``, the number of lines taken out (in place of a column of that
    name).  A null text stays null; texts of fewer than three lines lose
    long lines only.  Rows that repeat both id and text are treated alike.
    """
    names = [name for name in docs.columns if name != "n_removed"]
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    found = repeated_lines(docs).select(F.struct("doc_id", "text_hash").alias("key"), "removed")
    others = F.struct(*(name for name in names if name != "text")).alias("others")
    joined = docs.select(key, others, F.split("text", "\n").alias("lines")).join(found, "key", "left")
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    kept = F.when(F.col("removed").isNull(), F.col("lines")).otherwise(F.transform(numbers, lambda i: F.get("lines", i)))
    text = F.array_join(kept, "\n").alias("text")
    return joined.select(
        *(text if name == "text" else F.col("others")[name].alias(name) for name in names),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
