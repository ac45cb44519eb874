"""Hard negatives of anchor vectors through R-trees packed by sort-tile-recursive (STR).

Rows are packed into blocks, each with a tree of minimum bounding boxes.  For a
query the sign of each coordinate tells which side of a box gives the largest
and the smallest product, so a box bounds the inner products of all rows in it.
A best-first queue opens the most promising boxes and passes over those outside
the wanted scores or strictly below the k-th best score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.storage import stored

#: Rows of a block, of a leaf box, and boxes below one box.
BLOCK, LEAF, FAN = 4096, 64, 8

#: Parts of the rows that queries are sent to, and queries that meet a part in one task.
PARTS, ASKED = 100, 65_536

PACKED = "length int, part int, ids binary, labels binary, values binary, more binary, all_labels array<int>"


def usable_vectors(items: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``anchor`` and the integer ``vector`` of the rows that take part."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = items.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    row = F.struct(F.col("label").cast("int").alias("label"), vector.alias("vector"), F.coalesce("anchor", F.lit(False)).alias("anchor"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def str_order(values: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows in which each run of ``size`` is a tile: slabs by one coordinate, cut again by the next."""
    spread = np.argsort(-values.var(axis=0)) if len(values) else []

    def tile(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // size)
        if leaves < 2 or depth == len(spread):
            return [rows]
        slabs = max(2, round(leaves ** (1 / (len(spread) - depth))))
        width = -(-leaves // slabs) * size
        rows = rows[np.argsort(values[rows, spread[depth]], kind="stable")]
        return [part for start in range(0, len(rows), width) for part in tile(rows[start : start + width], depth + 1)]

    return np.concatenate(tile(np.arange(len(values)), 0))


def packed(rows: DataFrame, number: Column, more: list[str]) -> DataFrame:
    """Rows in blocks of at most ``BLOCK`` of one length, each in STR order; ``more`` are further long columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, part = batch.column("vector"), batch.column("part").to_numpy()
            lengths, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            others = np.stack([batch.column(c).to_numpy() for c in more], axis=1) if more else np.zeros((len(ids), 0), np.int64)
            keys = np.stack([lengths, part])
            for length, of in np.unique(keys, axis=1).T:
                same = np.flatnonzero((keys[0] == length) & (keys[1] == of))
                for at in range(0, len(same), BLOCK):
                    rows = same[at : at + BLOCK]
                    values = flat[starts[rows][:, None] + np.arange(length)]
                    order = str_order(values, LEAF)
                    rows, values = rows[order], values[order]
                    columns = [ids[rows].tobytes(), labels[rows].tobytes(), values.tobytes(), others[rows].tobytes(), np.unique(labels[rows]).tolist()]
                    yield pa.RecordBatch.from_pylist([dict(zip(PACKED_NAMES, [int(length), int(of), *columns]))], PACKED_SCHEMA)

    return rows.withColumn("part", number.cast("int")).mapInArrow(pack, PACKED)


PACKED_SCHEMA = pa.schema(
    [("length", pa.int32()), ("part", pa.int32()), *((c, pa.binary()) for c in ("ids", "labels", "values", "more")), ("all_labels", pa.list_(pa.int32()))]
)
PACKED_NAMES = PACKED_SCHEMA.names


class Tree:
    """Boxes over the rows of a block: leaves of ``LEAF`` rows, and above them boxes of ``FAN`` boxes up to one."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        starts = np.arange(0, len(ids), LEAF)
        self.levels = [(np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, least: np.ndarray, most: np.ndarray, k: int, same: bool):
        """For each query the ``k`` best rows with a score from ``least`` to ``most``, as query, row id and score.

        Only rows with the query's label count if ``same``, else only those with
        another; the query's own row never does.  Ties go to smaller ids.
        Queries that share an id share its vector.
        """
        _, heads, owner = np.unique(ids, return_index=True, return_inverse=True)
        vectors = values[heads]
        above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
        best, found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)

        def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (high[owner] >= np.maximum(best[:, -1], least)) & (low[owner] <= most)

        def put(level: int, start: int, end: int) -> None:
            low, high = (side[start:end].T for side in self.levels[level])
            smallest, largest = above @ low + below @ high, above @ high + below @ low
            for i in range(largest.shape[1]):
                heappush(queue, (-largest[:, i].max(), level, start + i, smallest[:, i], largest[:, i]))

        queue: list[tuple] = []
        put(len(self.levels) - 1, 0, 1)
        while queue:
            _, level, box, low, high = heappop(queue)
            active = np.flatnonzero(wanted(low, high))
            if not len(active):
                continue
            if level:
                put(level - 1, box * FAN, (box + 1) * FAN)
                continue
            rows = slice(box * LEAF, (box + 1) * LEAF)
            asked, of = np.unique(owner[active], return_inverse=True)
            score = exact_products(vectors[asked], self.values[rows])[of]
            fits = (labels[active][:, None] == self.labels[rows]) == same
            fits &= (ids[active][:, None] != self.ids[rows]) & (score >= np.maximum(best[active, -1], least[active])[:, None]) & (score <= most[active][:, None])
            query, row = np.nonzero(fits)
            if len(query):
                changed, at = np.unique(query, return_inverse=True)
                asked = active[changed]
                which = np.r_[np.repeat(np.arange(len(asked)), k), at]
                scores = np.r_[best[asked].ravel(), score[query, row]]
                others = np.r_[found[asked].ravel(), self.ids[rows][row]]
                order = np.lexsort((others, -scores, which))
                starts = np.searchsorted(which[order], np.arange(len(asked)))
                order = order[starts[:, None] + np.arange(k)]
                best[asked], found[asked] = scores[order], others[order]
        query, place = np.nonzero(best > -np.inf)
        return query, found[query, place], best[query, place].astype(np.int64)


def exact_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; beyond 2**53, where doubles skip integers, in 64-bit integers."""
    if one.size and other.size and np.abs(one).max() * np.abs(other).max() * one.shape[1] >= 2**53:
        return one.astype(np.int64) @ other.astype(np.int64).T
    return one @ other.T


def best_rows(blocks: DataFrame, queries: DataFrame, sizes: tuple[int, int], k: int, same: bool, window: tuple[int, int] | None) -> DataFrame:
    """The ``k`` best rows for every query: ``anchor_id``, ``more`` (the query's own columns), ``vec_id`` and ``score``.

    Rows lie in parts and queries in sets.  Each set meets each part in a task
    of its own, so neither side is held whole anywhere.  ``window`` limits scores
    to two percentages of the query's second further column.
    """
    parts, sets = sizes
    named = {c: f"q_{c}" for c in PACKED_NAMES if c not in ("length", "part")}
    asked = queries.withColumnRenamed("part", "set").withColumnsRenamed(named).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = blocks.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(sets - 1)))).join(asked, ["length", "part", "set"])
    if same:
        met = met.where(F.arrays_overlap("all_labels", "q_all_labels"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cell = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                (ids, labels, values), (asked, of, vectors) = (
                    (np.frombuffer(cell[p + "ids"], np.int64), np.frombuffer(cell[p + "labels"], np.int32), np.frombuffer(cell[p + "values"]))
                    for p in ("", "q_")
                )
                more = np.frombuffer(cell["q_more"], np.int64).reshape(len(asked), -1)
                least, most = np.full(len(asked), -np.inf), np.full(len(asked), np.inf)
                if window:
                    least, most = -(-window[0] * more[:, 1] // 100), window[1] * more[:, 1] // 100
                tree = Tree(ids, labels, values.reshape(len(ids), -1))
                query, found, score = tree.search(asked, of, vectors.reshape(len(asked), -1), least, most, k, same)
                columns = [asked[query], *(more[query].T if window else np.zeros((2, len(query)), np.int64)), found, score]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], FOUND)

    columns = ["ids", "labels", "values", *named.values()]
    found = met.select([c for c in columns if c != "q_all_labels"]).mapInArrow(search, ", ".join(f"{c} long" for c in FOUND))
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


FOUND = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def hard_negatives(
    items: DataFrame, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """Rows of other labels that score almost as high for an anchor as its positives do.

    ``items`` has ``vec_id``, ``label``, ``embedding`` and the boolean
    ``anchor``.  Each component counts as the integer below ``scale`` times its
    value, and a score is the inner product with the anchor.  The positives of
    an anchor are its best other rows of the same label; its negatives for a
    positive are the best rows of other labels whose score lies between the two
    percentages (``window``) of the positive's.  Ties go to smaller ids.  The
    search is exact.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; anchors without positives or
    negatives give no rows.  Rows with a null id, label or vector, or a null or
    non-finite component, take no part.  Rows of one ``vec_id`` count once, the
    smallest by label and vector.  Vectors of different lengths have no score.
    Scores must fit 64 bits.  Other columns are ignored.
    """
    rows = stored(usable_vectors(items, scale), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    sizes = max(1, min(PARTS, n // BLOCK + 1)), max(1, -(-asked // ASKED))
    near = rows.repartitionByRange(max(1, n // BLOCK), "label", F.get("vector", F.lit(0)), "vec_id")
    blocks = stored(packed(near, F.pmod(F.spark_partition_id(), F.lit(sizes[0])), []), "blocks")
    a_set = F.pmod(F.xxhash64("vec_id"), F.lit(sizes[1]))
    anchors = rows.where("anchor")
    first = best_rows(blocks, packed(anchors, a_set, []), sizes, positives, True, None)
    first = first.select(F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = anchors.join(stored(first, "positives"), "vec_id")
    found = best_rows(blocks, packed(pairs, a_set, ["positive_id", "positive_score"]), sizes, negatives, False, window)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
