"""Groups of linked rows: connected components, and comparisons inside large groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of the undirected graph ``links`` (columns ``a``, ``b``).

    Returns ``node`` and ``component``, the smallest node that links reach.
    Nodes that only link to themselves are left out.  Rounds of the large-star
    and small-star steps (Kiveris et al., 2014) turn each component into a star
    around its smallest node; neighbour lists are never gathered in one row, so
    a node with very many links stays spread over tasks.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(edges.where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = large.distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def paired_blocks(members: DataFrame, group: list[str], node: str, size: int) -> DataFrame:
    """``members`` dealt so that every two rows of a ``group`` (its key columns) meet in exactly one task group.

    A group of at most ``size`` rows stays whole.  A larger one is split into
    blocks of about ``size`` rows, and each pair of blocks forms a task group of
    its own, so no task holds more than about two blocks.  Adds the columns
    ``block`` (of the row), ``left`` and ``right`` (the pair of blocks).
    """
    counts = members.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    dealt = members.join(counts, group).withColumn("block", F.pmod(F.xxhash64(node), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(
        *members.columns,
        "block",
        F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"),
    )


#: Bits of the filter that thins out rows before a join (8 MB), and of one stored part of it.
FILTER_BITS, PART_BITS = 2**26, 2**15


def may_be_among(members: DataFrame, column: str) -> Column:
    """Condition that holds for all rows whose ``column`` is in ``members``, and for few others.

    Rows with long texts that a join would drop need not be shuffled for it.
    The filter has one bit for each hash of ``column``, so its size is fixed;
    with very many members it lets more rows through, never fewer.
    """

    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    part = F.floor(slot / PART_BITS).alias("part")
    parts = members.groupBy(part).agg(F.bitmap_construct_agg(slot % PART_BITS).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = members.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def is_set(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return is_set(slot)
