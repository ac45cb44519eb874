"""Byte-level BPE on a SentencePiece model that is written straight from a rank file."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tiktoken import Encoding

#: How rank files of this kind cut a text before merging; no token spans two parts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of pre-tokens that a worker remembers with their ids.
HELD = 8_000_000

#: Pre-tokens, in whole texts, that are looked up together.
TOGETHER = 50_000

#: A private character, which is neither letter, digit nor space.
NO_CLASS = "\ue000"


def as_text(piece: bytes) -> str:
    """One printable character for each byte."""
    return piece.decode("latin-1").translate(AS_TEXT)


AS_TEXT = {byte: 0x100 + byte for byte in range(256)}


def bpe_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model that merges as the ranks say.

    A piece's id is its rank and its score the negative rank, so the pair with
    the lowest rank is merged first.  Texts are taken as they are.  The unknown
    piece, which no byte sequence needs, follows the last rank.
    """
    model = ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    rules = model.normalizer_spec
    rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces = "identity", False, False, False
    for rank, piece in enumerate(sorted(ranks, key=ranks.__getitem__)):
        if ranks[piece] != rank:
            raise ValueError(f"no token has rank {rank}")
        model.pieces.add(piece=as_text(piece), score=-rank, type=model.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    return model.SerializeToString()


def newer_characters() -> dict[int, str]:
    """Letters and digits of ``regex`` that tiktoken's older Unicode tables don't know, each with a stand-in."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000)))))
    ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 10]): 256 + b for b in range(256)}
    judge = Encoding("classes", pat_str=r"[\p{L}\p{N}]\n|[^\n]|\n", mergeable_ranks=ranks, special_tokens={})
    ends = [token for token in judge.encode_ordinary("\n".join(known) + "\n") if token == 10 or token >= 256]
    return {ord(c): NO_CLASS for c, token in zip(known, ends, strict=True) if token == 10}


class BytePieces:
    """Encodes texts to the ids of a rank file and decodes ids to bytes."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.processor = SentencePieceProcessor(model_proto=bpe_model(ranks))
        self.bytes = sorted(ranks, key=ranks.__getitem__)
        self.parts, self.newer = regex.compile(split), newer_characters()
        self.all_known = frozenset(map(chr, self.newer)).isdisjoint
        self.known: dict[str, bytes] = {}
        self.held = 0

    def pretokens(self, text: str) -> list[str]:
        if text.isascii() or self.all_known(text):
            return self.parts.findall(text)
        return [text[slice(*part.span())] for part in self.parts.finditer(text.translate(self.newer))]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers."""
        return b"".join(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit numbers.

        Calling the model costs far more than a word does, so the new
        pre-tokens of many texts go to it together.
        """
        group, size = [], 0
        for words in map(self.pretokens, texts):
            group.append(words)
            size += len(words)
            if size >= TOGETHER:
                yield from self.look_up(group)
                group, size = [], 0
        yield from self.look_up(group)

    def look_up(self, group: list[list[str]]) -> list[bytes]:
        """The ids of each list of pre-tokens; those not seen yet are encoded first."""
        new = list(set().union(*group).difference(self.known))
        if new:
            for word, ids in zip(new, self.processor.encode([as_text(word.encode()) for word in new], num_threads=1)):
                self.known[word] = array("i", ids).tobytes()
            self.held += sum(map(len, new))
        found = [b"".join(map(self.known.__getitem__, words)) for words in group]
        if self.held > HELD:
            self.known, self.held = {}, 0
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(maxsize=4)
def byte_pieces(path: str, split: str) -> BytePieces:
    """The encoder for the rank file at ``path``, kept by each Python worker."""
    return BytePieces(path, split)


def encode_bytes(docs: DataFrame, path: str, split: str = SPLIT) -> DataFrame:
    """Ids of every whole text under the byte-level BPE ranks of the file at ``path``.

    Returns ``doc_id``, ``ids`` and ``n_tokens`` for every row, repeated ones
    included; null and empty texts have no ids.  Strings of special tokens are
    plain text.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pieces(path, split)
        for batch in batches:
            ids = list(model.encode_all(text.as_py() or "" for text in batch.column(1)))
            ends = np.cumsum([0, *(len(row) // 4 for row in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")
    return rows.withColumn("n_tokens", F.size("ids").cast("long"))


def decode_bytes(encoded: DataFrame, path: str, split: str = SPLIT) -> DataFrame:
    """``encoded`` with ``decoded`` in place of ``ids``: the bytes they stand for; null where ``ids`` is null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pieces(path, split)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            column = batch.column(at)
            numbers, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
            present = column.is_valid().to_pylist()
            rows = zip(present, ends, ends[1:])
            decoded = [model.decode(numbers[start:end].tolist()) if there else None for there, start, end in rows]
            yield batch.set_column(at, "decoded", pa.array(decoded, pa.binary()))

    fields = [("decoded", "binary") if f.name == "ids" else (f.name, f.dataType.simpleString()) for f in encoded.schema]
    return encoded.mapInArrow(decode, ", ".join(f"`{name}` {kind}" for name, kind in fields))
