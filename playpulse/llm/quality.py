"""A text-quality classifier: histogram gradient-boosted trees over statistics of documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.samples import drawn_rows
from playpulse.llm.storage import stored

#: Groups of bytes whose share of a text is a feature.
BYTE_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line end": b"\n",
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'`()-",
    "symbol": b"#$%&*+/<=>@[\\]^_{|}~",
    "beyond ASCII": bytes(range(128, 256)),
}
GROUP_OF = np.zeros((256, len(BYTE_GROUPS)))
for column, members in enumerate(BYTE_GROUPS.values()):
    GROUP_OF[list(members), column] = 1

#: Features after the byte groups.
WORD_FEATURES = 12


def text_statistics(text: str) -> np.ndarray:
    """Character, word and line statistics of a text; all 0 for an empty one."""
    out = np.zeros(len(BYTE_GROUPS) + WORD_FEATURES)
    words = text.split()
    if not words:
        return out
    raw = text.encode()
    out[: len(BYTE_GROUPS)] = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ GROUP_OF / len(raw)
    n, counts = len(words), Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n)
    out[len(BYTE_GROUPS) :] = (
        np.log1p(n),
        lengths.mean(),
        lengths.std(),
        lengths.max(),
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isalpha, words)) / n,
        sum(map(str.isupper, words)) / n,
        len(lines) / n,
        len(set(lines)) / len(lines),
        max(map(len, lines)) / len(text),
    )
    return out


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of ``x``, all rows one level at a time."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15) -> Trees:
    """Boost ``trees`` trees on the logistic loss, splitting at histogram bins of each feature.

    Without rows of both labels the result is a constant score.
    """
    inner, weight = 2**depth - 1, 1.0
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    width = x.shape[1] * bins
    cells = binned + np.arange(x.shape[1]) * bins
    total, out = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node, feature, threshold = np.zeros(len(y), int), np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, x.shape[1]), n * width).reshape(n, -1, bins).cumsum(2) for v in (slope, bend)]
            (g, h), (whole_g, whole_h) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + weight) + (whole_g - g) ** 2 / (whole_h - h + weight) - whole_g**2 / (whole_h + weight)
            gain = gain[:, :, :-1].reshape(n, -1)
            best = gain.argmax(1)
            useful = gain[np.arange(n), best] > 1e-6
            feature[first : first + n] = best // (bins - 1)
            threshold[first : first + n] = np.where(useful, edges[best % (bins - 1), best // (bins - 1)], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        sums = [np.bincount(node - inner, v, inner + 1) for v in (slope, bend)]
        leaf = rate * sums[0] / (sums[1] + weight)
        total += leaf[node - inner]
        out.append((feature, threshold, leaf))
    return Trees(base, *(np.stack(part) for part in zip(*out)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Probability that each text is of good quality, learned from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The trees are fitted on at most ``max_rows`` labelled documents, taken by a
    hash of their id; they see statistics of the text alone.  Returns ``doc_id``
    and ``score`` (0 to 1) for every row; null texts count as empty.  Rows of
    ``labels`` with a null are ignored; with none left every score is 0.5.
    Other columns are ignored.
    """
    measured = stored(with_statistics(docs), "statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    drawn = drawn_rows(known.join(measured.select("doc_id"), "doc_id"), "doc_id", max_rows).distinct()
    sample = measured.join(drawn, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = sample.select("statistics", "quality").toArrow().combine_chunks()
    x = np.array(rows["statistics"].to_pylist(), float).reshape(len(rows), len(BYTE_GROUPS) + WORD_FEATURES)
    trees = fit_trees(x, rows["quality"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.scores(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
