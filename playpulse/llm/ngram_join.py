"""Similarity join of texts on their word n-grams: MinHash banding, then exact Jaccard."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.graphs import connected_components, may_be_among, paired_blocks
from playpulse.llm.storage import stored

WORDS = re.compile(r"\w+").findall
MIX = np.uint64(0xFF51AFD7ED558CCD)
#: Documents in a block of a large group, and n-grams compared at once inside it.
BLOCK, COLUMNS = 256, 16_384


def choose_bands(similarity: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band, with as many rows as ``hashes`` allow.

    Two texts of just ``similarity`` agree in some band with probability
    ``recall`` at least; more rows a band leave fewer dissimilar candidates.
    """

    def bands(rows: int) -> int:
        return math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))

    rows = 1
    while (rows + 1) * bands(rows + 1) <= hashes:
        rows += 1
    return bands(rows), rows


class WordHashes(dict):
    """Remembers the hash of each word, up to a million words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_hashes(text: str, n: int, seen: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams, ignoring case and punctuation.

    A text of fewer than ``n`` words has one n-gram, all of it; one without
    words has none.
    """
    words = WORDS(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        grams = (grams ^ hashes[i : i + len(grams)]) * MIX
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def with_bands(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, a 128-bit hash of the n-gram set (null without words) and the MinHash of every band."""
    random = np.random.default_rng(7)
    factors = random.integers(1, 2**63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, mixers = WordHashes(), factors[:rows] * MIX
        for batch in batches:
            out = []
            for text in batch.column(1):
                grams = ngram_hashes(text.as_py() or "", n, seen)
                if not len(grams):
                    out.append((None, None, None))
                    continue
                lowest = np.full(len(factors), 2**64 - 1, np.uint64)
                for start in range(0, len(grams), 1024):
                    np.minimum(lowest, (factors * grams[start : start + 1024]).min(axis=1), out=lowest)
                keys = (lowest.reshape(bands, rows) * mixers.T).sum(axis=1, dtype=np.uint64)
                whole = xxhash.xxh3_128_digest(grams.tobytes())
                out.append((*np.frombuffer(whole, np.int64).tolist(), keys.view(np.int64)))
            a, b, keys = zip(*out)
            columns = [batch.column(0), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_a", "set_b", "bands"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(sign, "doc_id long, set_a long, set_b long, bands array<long>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` share, as a square matrix."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = np.cumsum(times > 1) - 1
    shared = times[column] > 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)))
    for start in range(0, int(place[-1]) + 1, COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        held = np.zeros((len(sets), min(COLUMNS, int(place[-1]) + 1 - start)), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        out += held @ held.T
    return out


def lowest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the square matrix ``linked``."""
    label = ids.copy()
    while True:
        near = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        lower = np.minimum(label, near)
        if (lower == label).all():
            return label
        label = lower


def count_links(linked: np.ndarray, table: pa.Table, node: str, copies: str) -> pa.Table:
    """Links of each row of a pair of blocks, and the smallest row that they reach.

    ``linked`` compares all rows of ``table``.  Links inside one block count
    only where that block is paired with itself, so that each counts once.
    """
    block = table["block"].to_numpy()
    if table["left"][0] != table["right"][0]:
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    ids = table[node].to_numpy()
    links = (linked * table[copies].to_numpy()).sum(axis=1)
    return pa.table({"node": ids, "links": pa.array(links, pa.int64()), "reaches": lowest_reachable(linked, ids)})


def meeting_places(heads: DataFrame, groups: DataFrame) -> DataFrame:
    """Where documents meet to be compared: ``head``, ``component``, ``band`` and the ``earlier`` keys.

    ``heads`` has the ``bands`` of each ``head``, and ``groups`` the component of
    every one that shares a band with another.  A component meets as a whole
    (``band`` -1), which sends each text once where its members are much alike.
    A large one that weak matches only chain together meets in its single bands
    instead, with the lowest member of a bucket as ``component``, when that
    sends fewer texts.  Documents that share several bands then meet in each, so
    they carry the keys of the earlier bands, and only their first meeting counts.
    """
    whole = groups.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    keys = heads.join(groups.join(whole, "component"), "head").select("*", F.posexplode("bands").alias("band", "key"))
    buckets = keys.groupBy("component", "size", "band", "key").agg(F.min("head").alias("low"), F.count("*").alias("n")).where("n > 1")
    sent = F.sum(F.col("n") * F.ceil(F.col("n") / BLOCK))
    chains = buckets.groupBy("component", "size").agg(sent.alias("sent")).where(F.col("sent") < F.col("size") * F.ceil(F.col("size") / BLOCK))
    chains = stored(chains.select("component"), "chains")
    none = F.array().cast("array<long>")
    together = groups.join(chains, "component", "left_anti").select("head", "component", F.lit(-1).alias("band"), none.alias("earlier"))
    chained = keys.join(chains, "component", "left_semi").join(buckets.drop("size"), ["component", "band", "key"])
    return together.unionByName(chained.select("head", F.col("low").alias("component"), "band", F.slice("bands", F.lit(1), F.col("band")).alias("earlier")))


def similar_documents(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Documents whose sets of word n-grams have a Jaccard similarity of ``similarity`` or more.

    Texts with equal n-gram sets form one class and are compared once.  MinHash
    bands, chosen for ``recall``, bring candidate classes together in a shuffle;
    every two classes that meet are then compared on their full n-gram sets.
    Large groups are split into blocks and compared block by block: only counts
    and one link a row leave a task, never all pairs.

    Returns ``doc_id``, ``n_links`` (other rows linked directly, copies
    included), ``class_id`` (smallest id reachable by links) and ``kept``
    (``doc_id = class_id``) for every row.  Texts that are null, empty or
    without words link with nothing.  Rows that repeat a ``doc_id`` count as
    copies, and a null ``doc_id`` is never kept where a class has another.
    Other columns are ignored.
    """
    signed = stored(with_bands(docs, n, *choose_bands(similarity, recall)), "bands")
    same = ["set_a", "set_b"]
    classes = signed.where("set_a is not null and doc_id is not null").groupBy(same)
    classes = stored(classes.agg(F.min("doc_id").alias("head"), F.count("*").alias("copies")), "classes")

    heads = signed.join(classes, same).where("doc_id = head").dropDuplicates(["head"]).select("head", "bands")
    keys = heads.select("head", F.posexplode("bands"))
    buckets = keys.groupBy("pos", "col").agg(F.min("head").alias("low"), F.count("*").alias("n")).where("n > 1")
    candidates = keys.join(buckets, ["pos", "col"]).select(F.col("head").alias("a"), F.col("low").alias("b"))
    groups = stored(connected_components(candidates).withColumnRenamed("node", "head"), "candidates")
    texts = docs.select(F.col("doc_id").alias("head"), "text").where(may_be_among(groups, "head"))
    texts = texts.join(groups, "head", "left_semi").dropDuplicates(["head"])
    members = meeting_places(heads, groups).join(classes.select("head", "copies"), "head")

    def compare(table: pa.Table) -> pa.Table:
        seen = WordHashes()
        sets = [ngram_hashes(text.as_py(), n, seen) for text in table["text"]]
        sizes, shared = np.array([len(s) for s in sets]), shared_counts(sets)
        linked = shared / (sizes[:, None] + sizes - shared) >= similarity
        for keys in np.array(table["earlier"].to_pylist(), np.int64).T:
            linked &= keys[:, None] != keys
        return count_links(linked, table, "head", "copies")

    dealt = paired_blocks(members, ["component", "band"], "head", BLOCK).join(texts, "head")
    dealt = dealt.groupBy("component", "band", "left", "right")
    found = stored(dealt.applyInArrow(compare, "node long, links long, reaches long"), "compared")
    linked = connected_components(found.select(F.col("node").alias("a"), F.col("reaches").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    heads = classes.join(links, F.col("head") == links.node, "left").drop("node")
    heads = heads.join(linked, F.col("head") == linked.node, "left").select(
        *same,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "head").alias("class_id"),
    )
    out = signed.select("doc_id", *same).join(heads, same, "left")
    class_id = F.coalesce("class_id", "doc_id")
    return out.select(
        "doc_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        class_id.alias("class_id"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"),
    )
