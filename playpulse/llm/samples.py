"""Bounded parts of a table, cut by a threshold so that no task sorts more than the part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, count: str, most: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``count`` (1 or more), at most ``most`` of them.

    Counts are taken in steps of about 9%, and a step goes in whole or not at all.
    """
    step = F.floor(F.log2(count) * 8)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).collect()
    total, lowest = 0, None
    for row in sizes:
        total += row.rows
        if total > most:
            break
        lowest = row.step
    return counts.where(step >= lowest if lowest is not None else F.lit(False))


def drawn_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` of ``rows``, those with the lowest hash of ``key``; the same ones in every run.

    Only rows below a hash that leaves little more than ``most`` are sorted.
    """
    share = (1.2 * most + 1000) / max(1, rows.count())
    draw = F.xxhash64(key)
    few = rows if share >= 1 else rows.where(draw < int(2**64 * share) - 2**63)
    return few.orderBy(draw, key).limit(most)
