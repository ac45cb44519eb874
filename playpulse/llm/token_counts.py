"""Token counts of texts from the counts of their distinct pre-tokens."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.pieces import piece_model
from playpulse.llm.samples import most_frequent
from playpulse.llm.storage import stored

#: Distinct pre-tokens that a task holds before it passes them on.
HELD = 500_000


def count_tokens(docs: DataFrame, model_path: str, common: int = 500_000) -> DataFrame:
    """Number of SentencePiece tokens of every text, without building its ids.

    Pieces are counted once for each distinct pre-token of all texts.  The
    counts of at most ``common`` most frequent pre-tokens (a fixed bound, about
    10 MB) go to every task and are summed where the texts are read; the frequencies of
    all rarer ones are joined with their counts in a shuffle.

    Returns ``doc_id``, ``n_bytes`` (of the UTF-8 text) and ``n_tokens`` for
    every row; null and empty texts have 0 of both.  Rows that repeat a
    ``doc_id`` are counted one by one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held = piece_model(model_path), Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(model.pretokens(text.as_py()))
                if len(held) > HELD:
                    yield pa.RecordBatch.from_pydict({"pretoken": list(held), "n": list(held.values())})
                    held = Counter()
        if held:
            yield pa.RecordBatch.from_pydict({"pretoken": list(held), "n": list(held.values())})

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = piece_model(model_path).count(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], ["pretoken", "n", "pieces"])

    vocabulary = texts.select("text").mapInArrow(totals, "pretoken string, n long").groupBy("pretoken").agg(F.sum("n").alias("n"))
    vocabulary = stored(vocabulary.mapInArrow(pieces, "pretoken string, n long, pieces long"), "vocabulary")
    top = most_frequent(vocabulary.where("n > 1 and length(pretoken) <= 32"), "n", common)
    known = top.select("pretoken", "pieces").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(*(column.to_pylist() for column in known.columns))))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the known sum for each text, and one for each other pre-token in it."""
        model, pieces_of = piece_model(model_path), known.value
        for batch in batches:
            rows, sizes, sums, rare, times = [], [], [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                text = text.as_py()
                words = model.pretokens(text)
                counts = [pieces_of.get(word, 0) for word in words]
                rows.append(row)
                sizes.append(len(text.encode()))
                sums.append(sum(counts))
                rare.append(None)
                times.append(None)
                if 0 in counts:
                    others = Counter(word for word, n in zip(words, counts) if not n)
                    rows += [row] * len(others)
                    sizes += [0] * len(others)
                    sums += [0] * len(others)
                    rare += others
                    times += others.values()
            ids = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            columns = {"row": rows, "doc_id": [ids[r] for r in rows], "n_bytes": sizes, "known": sums, "pretoken": rare, "times": times}
            yield pa.RecordBatch.from_pydict(columns, schema=FREQUENCIES)

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = numbered.mapInArrow(frequencies, "row long, doc_id long, n_bytes long, known long, pretoken string, times long")
    parts = stored(parts, "frequencies")
    others = parts.where("pretoken is not null").join(vocabulary, "pretoken")
    rest = others.groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    return parts.where("pretoken is null").join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens")
    )


FREQUENCIES = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("known", pa.int64()), ("pretoken", pa.string()), ("times", pa.int64())]
)
