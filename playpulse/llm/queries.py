"""The operators of this package applied to the landed tables, each with its usual settings.

Every function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``labels.parquet``, and reads its tables whole.
Vocabulary files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.byte_pieces import decode_bytes, encode_bytes
from playpulse.llm.embedding_dedup import similar_embeddings
from playpulse.llm.exact_dedup import exact_duplicates
from playpulse.llm.licenses import known_licenses, scan_licenses
from playpulse.llm.line_dedup import drop_repeated_lines
from playpulse.llm.merge_dropout import encode_with_dropout
from playpulse.llm.ngram_join import similar_documents
from playpulse.llm.packing import pack, token_pieces
from playpulse.llm.personal_data import find_personal_data
from playpulse.llm.quality import score_quality
from playpulse.llm.skip_chain import KINDS
from playpulse.llm.storage import stored
from playpulse.llm.token_alignment import LINKED, align_tokens, link_scores
from playpulse.llm.token_counts import count_tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of the same label (cosine of 0.98 or more)."""
    return similar_embeddings(table(spark, folder, "embeddings"))


def dropout_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as subword ids with a tenth of the merges skipped."""
    return encode_with_dropout(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and licence notices among the documents."""
    return scan_licenses(table(spark, folder, "documents"), known_licenses(spark))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over 4096."""
    counts = count_tokens(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles."""
    return similar_documents(table(spark, folder, "documents"))


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = token_pieces(docs, vocabulary("byte_bpe_50k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind of the plain finds, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one holds."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_removed")


def byte_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level BPE ids and decoded again, both as digests."""
    encoded = encode_bytes(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    listed = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    decoded = decode_bytes(encoded.withColumn("ids_sha256", listed), vocabulary("byte_bpe_50k.tiktoken"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how common their links are in all documents."""
    docs = table(spark, folder, "documents")
    aligned = align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counts = [F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links"]
    rows = stored(aligned.select("row", "doc_id", *counts, digest, *LINKED), "aligned")
    return rows.join(link_scores(rows), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
