"""Alignment of the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, a text falls into groups; tokens of
one group cover the same bytes.  All steps between encoding and Spark's own
joins are Arrow kernels and Acero joins over the tokens of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.pieces import SPACE, piece_model
from playpulse.llm.storage import stored
from playpulse.llm.token_ids import byte_encoder

#: Characters of the texts that are aligned at a time; a longer text is taken alone.
SLICE = 200_000

#: Rows that a join within groups may give at a time.
JOINED = 2_000_000

#: Pairs of ids whose partial counts a task holds before it passes them on.
HELD = 1_000_000

ALIGNED = "row long, doc_id long, n_first long, n_second long, n_groups long, n_links long, groups string"
ALIGNED += ", linked_first array<int>, linked_second array<int>, linked_times array<long>"
LINKED = ["linked_first", "linked_second", "linked_times"]


@lru_cache(maxsize=2)
def token_bytes(bytes_path: str, pieces_path: str) -> tuple[pa.Array, pa.Array]:
    """The bytes of every token of both vocabularies, by id."""
    encoding, model = byte_encoder(bytes_path).encoding, piece_model(pieces_path)
    first = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    is_byte = model.processor.is_byte
    second = [bytes([int(p[3:5], 16)]) if is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(model.pieces)]
    return pa.array(first, pa.binary()), pa.array(second, pa.binary())


def as_lists(ids: list) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    flat = np.concatenate([np.zeros(0, np.int32), *(np.asarray(row, np.int32) for row in ids)])
    return pa.ListArray.from_arrays(ends, flat)


def token_ends(tokens: pa.ListArray, spelled: pa.Array) -> pa.Table:
    """One row for every token: its text ``of``, the byte ``end`` within it and its place ``at`` among all tokens."""
    of = pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(pc.take(pc.binary_length(spelled), tokens.flatten()).cast(pa.int64()))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), total]), tokens.offsets)
    return pa.table({"of": of, "end": pc.subtract(total, pc.take(before, of)), "at": pa.array(np.arange(len(of)))})


def linked_ids(first: pa.ListArray, second: pa.ListArray, of: pa.Array) -> pa.Table:
    """How many ``times`` each id ``a`` of the first tokens shares a group with ``b`` of the second, by text ``of``.

    Most groups hold one token of each.  In the others equal ids are counted
    before the join, which takes the groups in slices, so that one very long
    group needs no more memory than others.
    """
    single = pc.and_(pc.equal(pc.list_value_length(first), 1), pc.equal(pc.list_value_length(second), 1))
    ids = [pc.filter(side, single).flatten() for side in (first, second)]
    done = [pa.table([pc.filter(of, single), *ids, pa.array(np.ones(len(ids[0]), np.int64))], ["of", "a", "b", "times"])]
    first, second, of = (pc.filter(x, pc.invert(single)) for x in (first, second, of))
    left, right = (
        pa.table({"group": pc.list_parent_indices(ids), name: ids.flatten()})
        .group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])
        for ids, name in ((first, "a"), (second, "b"))
    )
    partners = np.bincount(right["group"].to_numpy(), minlength=len(first))
    part = np.cumsum(partners[left["group"].to_numpy()]) // JOINED
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        pairs = left.slice(start, end - start).join(right, "group", join_type="inner", use_threads=False)
        times = pc.multiply(pairs["n_a"], pairs["n_b"])
        done.append(summed_links(pa.table([pc.take(of, pairs["group"]), pairs["a"], pairs["b"], times], ["of", "a", "b", "times"])))
    return summed_links(pa.concat_tables(done)).sort_by("of")


def summed_links(links: pa.Table) -> pa.Table:
    return links.group_by(["of", "a", "b"], use_threads=False).aggregate([("times", "sum")]).rename_columns(["of", "a", "b", "times"])


def as_text(ids: pa.ListArray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.flatten().cast(pa.string())), ",")


def align(texts: list[str | None], bytes_path: str, pieces_path: str) -> list[pa.Array]:
    """The columns of ``ALIGNED`` from ``n_first`` on for some texts."""
    encoder, model = byte_encoder(bytes_path), piece_model(pieces_path)
    spelled = token_bytes(bytes_path, pieces_path)
    tokens = [
        as_lists([encoder.plain_ids(" " + text) if text else () for text in texts]),
        as_lists(model.processor.encode([text or "" for text in texts], num_threads=1)),
    ]
    source = pa.array([b" " + text.encode() if text else None for text in texts], pa.binary())
    same = [pc.equal(pc.binary_join(pa.ListArray.from_arrays(t.offsets, pc.take(s, t.flatten())), b""), source) for t, s in zip(tokens, spelled)]
    usable = pc.fill_null(pc.and_(*same), False)
    if not pc.all(usable, min_count=0).as_py():
        tokens = [pc.if_else(usable, t, pa.scalar([], t.type)) for t in tokens]
    first, second = (token_ends(t, s) for t, s in zip(tokens, spelled))
    cuts = first.join(second, ["of", "end"], join_type="inner", right_suffix="_second", use_threads=False).sort_by("at")
    groups = [
        pa.ListArray.from_arrays(np.r_[0, cuts[at].to_numpy() + 1].astype(np.int32), t.flatten())
        for at, t in zip(("at", "at_second"), tokens)
    ]
    of = cuts["of"].combine_chunks()
    links = linked_ids(*groups, of)

    def per_text(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.bincount(np.asarray(column), minlength=len(texts))

    listed = pc.binary_join_element_wise(*map(as_text, groups), "|")
    text = pc.binary_join(pa.ListArray.from_arrays(np.cumsum([0, *per_text(of)], dtype=np.int32), listed), ";")
    ends = np.cumsum([0, *per_text(links["of"])], dtype=np.int32)
    total = np.r_[0, np.cumsum(links["times"].to_numpy())]
    counts = [per_text(first["of"]), per_text(second["of"]), per_text(of), total[ends[1:]] - total[ends[:-1]]]
    return [*map(pa.array, counts), text, *(pa.ListArray.from_arrays(ends, links[c].combine_chunks()) for c in ("a", "b", "times"))]


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Tokens of every text by a byte-level BPE vocabulary (first) and a SentencePiece one (second), in groups.

    The first encodes the text after a space, as the second puts one before each
    text; strings of special tokens are plain text.  A group ends at every byte
    where a token of both ends.  Returns for every row ``row`` (a number of its
    own), ``doc_id``, ``n_first``, ``n_second``, ``n_groups``, ``n_links`` (pairs
    of tokens that share a group), ``groups`` (the ids of each in order, as in
    ``12,7|9;4|5``) and the distinct linked id pairs as the arrays
    ``linked_first``, ``linked_second`` and ``linked_times``.

    Null and empty texts have no tokens, nor have texts that a vocabulary
    alters: their counts are 0 and their lists empty.  Repeated ``doc_id`` are
    kept apart by ``row``.  Other columns are ignored.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in ALIGNED.split(", ")]
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(2)), 0).to_numpy()
            part = np.cumsum(sizes, dtype=np.int64) // SLICE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.slice(start, end - start)
                if len(rows):
                    columns = align(rows.column(2).to_pylist(), bytes_path, pieces_path)
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *columns], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked id pair ``a``, ``b`` its number of ``documents``, and whether that is the ``best`` of ``a``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            a, b = (column.flatten() for column in batch.columns)
            new = pa.table({"a": a, "b": b, "documents": pa.array(np.ones(len(a), np.int64))})
            held = new if held is None else pa.concat_tables([held, new])
            held = held.group_by(["a", "b"], use_threads=False).aggregate([("documents", "sum")]).rename_columns(["a", "b", "documents"])
            if len(held) > HELD:
                yield from held.to_batches()
                held = None
        if held is not None:
            yield from held.to_batches()

    counts = aligned.select(LINKED[:2]).mapInArrow(partial, "a int, b int, documents long")
    counts = counts.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    # An id has at most as many partners as the other vocabulary has ids.
    highest = F.max("documents").over(Window.partitionBy("a"))
    return stored(counts.withColumn("best", F.col("documents") == highest), "pairs")


def link_scores(aligned: DataFrame, common: int = 500_000) -> DataFrame:
    """For each ``row`` of a stored result of ``align_tokens`` how common its links are in all texts.

    ``n_best`` counts the links to a partner that no other partner of the first
    id exceeds in documents, and ``count_sum`` adds up the documents over all
    links.  Counts of at most ``common`` pairs, the most frequent ones, go to
    every task (about 10 MB); links of rarer pairs are joined with theirs in a
    shuffle.
    """
    pairs = pair_counts(aligned)
    level = F.floor(F.log2("documents")).cast("int")
    sizes = dict(pairs.groupBy(level.alias("level")).count().collect())  # at most 63 rows
    least = 63
    while least and sum(n for of, n in sizes.items() if of >= least - 1) <= common:
        least -= 1
    known = pairs.where(F.col("documents") >= 2**least).toArrow() if least < 63 else pairs.limit(0).toArrow()
    keys = known["a"].to_numpy().astype(np.int64) << 32 | known["b"].to_numpy()
    order = np.argsort(keys)
    known = aligned.sparkSession.sparkContext.broadcast((keys[order], known["documents"].to_numpy()[order], known["best"].to_numpy()[order]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the known sums of each text, and one for each other pair in it."""
        keys, documents, best = known.value
        for batch in batches:
            of = pc.list_parent_indices(batch.column(1)).to_numpy()
            a, b, times = (column.flatten().to_numpy() for column in batch.columns[1:])
            key = a.astype(np.int64) << 32 | b
            at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            found = keys[at] == key if len(keys) else np.zeros(len(key), bool)
            sums = np.zeros((2, len(batch)), np.int64)
            for total, weight in zip(sums, (best, documents)):
                np.add.at(total, of[found], times[found] * weight[at[found]])
            rare = ~found
            rows, none, zeros = batch.column(0).to_numpy(), np.zeros(len(batch), bool), np.zeros(rare.sum(), np.int64)
            columns = [np.r_[rows, rows[of[rare]]], *(np.r_[total, zeros] for total in sums)]
            others = [np.r_[np.zeros(len(batch), x.dtype), x[rare]] for x in (a, b, times)]
            masks = ~np.r_[none, np.ones(rare.sum(), bool)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *(pa.array(x, mask=masks) for x in others)], SUMMED)

    parts = stored(aligned.select("row", *LINKED).mapInArrow(summed, "row long, n_best long, count_sum long, a int, b int, times long"), "sums")
    rare = parts.where("a is not null").select("row", "a", "b", "times").join(pairs, ["a", "b"])
    rare = rare.select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum"))
    sums = parts.where("a is null").select("row", "n_best", "count_sum").unionByName(rare)
    return sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


SUMMED = ["row", "n_best", "count_sum", "a", "b", "times"]
