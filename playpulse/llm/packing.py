"""Packing of tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playpulse.llm.storage import stored
from playpulse.llm.token_ids import byte_encoder

Layout = list[tuple[tuple[int, ...], int]]

#: Texts whose ids are held together.
TOGETHER = 256

#: Rows of one length that are numbered in one task.
NUMBERED = 200_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every text followed by ``end_id``, cut into pieces of ``capacity`` at most.

    Only longer documents are cut; their first piece takes the odd length, so
    all others are full.  Returns ``doc_id``, ``piece``, ``start`` (ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  A null
    text counts as empty and gives one piece that holds ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer_path).encode
        for batch in (b.slice(i, TOGETHER) for b in batches for i in range(0, b.num_rows, TOGETHER)):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                stops = range(n % capacity or capacity, n + 1, capacity) if n > capacity else [n]
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc, piece, start, stop - start, ids[4 * start : 4 * stop]))
                    start = stop
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE.types)], schema=PIECE)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def few_document_patterns(counts: np.ndarray, most: int = 6, tries: int = 8000) -> np.ndarray:
    """Patterns of up to ``most`` lengths that fill a sequence exactly, one a row, padded with 0.

    For each number of documents, all but one length are drawn as often as they
    occur in the histogram ``counts``; the last is the one that fills the rest.
    """
    capacity, random = len(counts) - 1, np.random.default_rng(11)
    lengths = np.flatnonzero(counts)
    found = [np.zeros((0, most), int)]
    if len(lengths):
        share = counts[lengths] / counts.sum()
        for size in range(1, most):
            drawn = random.choice(lengths, (tries, size), p=share) if size > 1 else lengths[:, None]
            rest = capacity - drawn.sum(axis=1)
            fits = (rest > 0) & (counts[np.maximum(rest, 0)] > 0)
            row = np.zeros((fits.sum(), most), int)
            row[:, :size], row[:, size] = drawn[fits], rest[fits]
            found.append(row)
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeats of ``patterns`` whose lengths come closest to ``counts`` in least squares.

    Multiplicative updates keep every repeat at 0 or more.
    """
    held = (patterns > 0).astype(float)
    wanted = (held * counts[patterns]).sum(axis=1)
    repeats = np.full(len(patterns), counts.sum() / max(held.sum(), 1))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), (held * repeats[:, None]).ravel(), len(counts))
        repeats *= wanted / np.maximum((held * used[patterns]).sum(axis=1), 1e-12)
    return repeats


def best_fit(counts: np.ndarray) -> Layout:
    """Best-fit decreasing over a histogram: equal sequences are filled together."""
    capacity = len(counts) - 1
    room: list[Layout] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, free = int(counts[length]), length
        while left:
            while free < capacity and not room[free]:
                free += 1
            pattern, bins = room[free].pop() if room[free] else ((), left)
            each = min(free // length, left)
            filled = min(bins, left // each)
            if pattern and bins > filled:
                room[free].append((pattern, bins - filled))
            room[free - each * length].append((pattern + (length,) * each, filled))
            left -= filled * each
    return [group for groups in room for group in groups]


def plan_sequences(counts: np.ndarray) -> Layout:
    """Patterns of lengths and how often each is filled, holding every document of the histogram once.

    ``counts[n]`` documents have the length ``n``; the last index is the
    capacity.  The work depends on the capacity, not on the number of documents.
    """
    left, out = counts.astype(np.int64), []
    patterns = few_document_patterns(left)
    repeats = fit_repeats(patterns, left)
    for i in np.argsort(-repeats, kind="stable"):
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        n = min(int(repeats[i] + 0.5), int((left[lengths] // times).min()))
        if n > 0:
            left[lengths] -= n * times
            out.append((tuple(np.repeat(lengths, times).tolist()), n))
    return out + best_fit(left)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence that holds each and its ``offset`` there.

    The histogram of lengths (``capacity`` numbers, however many pieces) is
    fitted with repeated patterns of few lengths by non-negative least squares;
    what rounding leaves over is packed best-fit.  Pieces are then numbered
    within their length, in shards so that a very common length spreads over
    many tasks, and each number is looked up in the plan.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    its other columns pass through.  Adds ``sequence_id`` and ``offset``.
    """
    pieces = stored(pieces, "pieces")
    names = pieces.columns
    lengths = pieces.groupBy("length").count().collect()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths:
        counts[length] = n
    plan = plan_sequences(counts)
    taken, sequence, spans = [0] * (capacity + 1), 0, []
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            spans.append((length << 44 | taken[length], sequence - taken[length], offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    first, shift, offset = np.array(sorted(spans), np.int64).reshape(-1, 3).T

    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(counts.max()) // NUMBERED + 1))
    slim = pieces.select("doc_id", "piece", "length", shard.alias("shard"))
    before = slim.groupBy("length", "shard").agg(F.count("*").alias("n"))
    in_length = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("length", "shard", F.coalesce(F.sum("n").over(in_length), F.lit(0)).alias("before"))
    in_shard = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("shard", shard).withColumn("nth", F.row_number().over(in_shard) - 1)
    numbered = numbered.join(before, ["length", "shard"]).withColumn("nth", F.col("nth") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth, length = batch.column("nth").to_numpy(), batch.column("length").to_numpy()
            at = np.searchsorted(first, length << 44 | nth, "right") - 1
            columns = [*(batch.column(c) for c in names), pa.array(shift[at] + nth), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    added = StructType().add("sequence_id", "long").add("offset", "long")
    return numbered.select(*names, "nth").mapInArrow(place, StructType(pieces.schema.fields + added.fields))
