"""Byte-level BPE ids of texts."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies cut a text before merging; no token spans two parts.
PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Bytes that such vocabularies write as the character of that number; the others follow from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteEncoder:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    Gives the ids that ``tokenizers`` gives without special tokens around the
    text; the strings of special tokens inside a text count as those tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        merged = [vocabulary["".join(m).replace(" ", "")] for m in merges]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        others = sorted(set(range(256)).difference(PRINTABLE))
        byte = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.encoding = Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        try:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # very long runs of white space exceed the stack of its pattern search
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()

    def plain_ids(self, text: str) -> np.ndarray:
        """The ids of a text in which strings of special tokens are ordinary text."""
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            self.tokenizer.encode_special_tokens = True
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.tokenizer.encode_special_tokens = False
            return np.asarray(ids, np.uint32)


@lru_cache(maxsize=4)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder for the vocabulary at ``path``, kept by each Python worker."""
    return ByteEncoder(path)
