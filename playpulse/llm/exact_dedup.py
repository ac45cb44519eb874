"""Exact duplicates of texts, with frequent texts kept out of the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.storage import stored


def shrink(counts: Counter, counters: int) -> Counter:
    """The Misra-Gries step: subtract the count just below the ``counters`` largest."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({key: n - cut for key, n in counts.items() if n > cut})


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them each one held by over 1/(counters + 1) of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            held.update(batch.column(0).to_pylist())
            held = shrink(held, counters)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())}
        )

    summaries = digests.select("digest").mapInArrow(summarise, "digest string, n long")
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = 1024) -> DataFrame:
    """Groups of equal texts, and the row of each that stays: the one with the largest ``doc_id``.

    A Misra-Gries summary finds digests that may be frequent; their exact sizes
    and winners (at most ``counters`` rows) are broadcast, so their rows are
    decided where they are read.  All other digests, none held by more than
    1/(counters + 1) of the rows, meet in an ordinary shuffle.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` for every row.  A null text counts as empty.  A null
    ``doc_id`` only stays where its group has no other.  Rows that repeat the id
    of the winner are kept with it.  Other columns are ignored.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    digests = stored(docs.select("doc_id", digest), "digests")
    size, winner = F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")

    suspects = digests.join(F.broadcast(frequent_digests(digests, counters)), "digest")
    winners = stored(suspects.groupBy("digest").agg(winner, size), "winners")
    frequent = digests.join(F.broadcast(winners), "digest").select("doc_id", "digest", "keep_id", "group_size")

    same = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "doc_id",
        "digest",
        F.max("doc_id").over(same).alias("keep_id"),
        F.count("*").over(same).alias("group_size"),
    )
    return frequent.unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
