"""Byte-level BPE through a SentencePiece model, compared with tiktoken on texts made up here."""

import base64
import hashlib
import os
import random

import pytest
from tiktoken import Encoding

from playpulse.llm.byte_pieces import SPLIT, BytePieces, decode_bytes, encode_bytes
from playpulse.llm.queries import byte_encodings

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

#: Made-up texts: white space, contractions, scripts, control characters and letters of recent Unicode versions.
ODD = [None, "", " ", "it's  we'LL\n\n\tend\r\n ", "<|endoftext|> x", "日本 12½ é ﬁ\xa0　x", "a՘b ₏1", "\x00\x1c\x85", "ab" * 20000, "word " * 9000]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id int, text string, ids string")
    encoded = encode_bytes(docs, RANKS)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert {i: r.ids for i, r in rows.items()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    assert all(r.n_tokens == len(r.ids) for r in rows.values())
    decoded = {r.doc_id: bytes(r.decoded) for r in decode_bytes(encoded, RANKS).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(ODD)}


def test_random_strings_equal_the_library(library):
    rng, model = random.Random(5), BytePieces(RANKS)
    for _ in range(3000):
        text = "".join(chr(rng.choice([rng.randrange(1, 128), rng.randrange(1, 0x3100), rng.randrange(0x10000, 0x32000)])) for _ in range(rng.randrange(30)))
        ids = library.encode_ordinary(text)
        assert [*memoryview(model.encode(text)).cast("i")] == ids
        assert model.decode(ids) == text.encode()


def test_new_words_of_many_texts_reach_the_model_in_one_call(library):
    class Counted:
        def __init__(self, processor):
            self.processor, self.calls = processor, 0

        def encode(self, *args, **options):
            self.calls += 1
            return self.processor.encode(*args, **options)

    model = BytePieces(RANKS)
    model.processor = counted = Counted(model.processor)
    texts = [f"text number{i} has its own word{i * i}" for i in range(300)]
    assert [[*memoryview(ids).cast("i")] for ids in model.encode_all(texts)] == library.encode_ordinary_batch(texts)
    assert counted.calls == 1


def test_digests_of_ids_and_bytes(spark, library, tmp_path):
    spark.createDataFrame([(7, "two words"), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in byte_encodings(spark, str(tmp_path)).collect()}
    listed = " ".join(map(str, library.encode_ordinary("two words")))
    assert rows[7][1:] == (2, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b"two words").hexdigest())
    assert rows[8][1:] == (0, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_rows_without_ids_decode_to_null(spark):
    rows = [(1, [72, 105]), (2, None), (3, []), (4, [33])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    model = BytePieces(RANKS)
    decoded = {r.doc_id: r.decoded for r in decode_bytes(encoded, RANKS).collect()}
    assert decoded == {i: None if ids is None else model.decode(ids) for i, ids in rows}


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_bytes(encode_bytes(empty, RANKS), RANKS).collect() == []
