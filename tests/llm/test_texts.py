"""Tokens, packing, licences, personal data and quality, on small rows made up here."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from playpulse.llm.licenses import known_licenses, scan_licenses
from playpulse.llm.merge_dropout import STEP, DropoutEncoder, encode_with_dropout, mixed
from playpulse.llm.packing import pack, plan_sequences, token_pieces
from playpulse.llm.personal_data import find_personal_data, mask_personal_data, plain_spans
from playpulse.llm.pieces import piece_model
from playpulse.llm.quality import score_quality
from playpulse.llm.samples import drawn_rows, most_frequent
from playpulse.llm.skip_chain import candidate_tokens
from playpulse.llm.token_counts import count_tokens
from playpulse.llm.token_ids import byte_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, BYTES = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "byte_bpe_50k.json")

#: Made-up texts with white space, special strings and characters outside the vocabularies.
ODD = [None, "", " ", "  two  spaces ", "line\n\n\tend\r\n", "<s>x</s><|endoftext|> y", "日本 12 345 ▁ a▁b", "it's é ﬁ\xa0　x", "word " * 9000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.mark.parametrize("common", [1, 1000])
def test_token_counts_equal_the_library(spark, common):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(frame(spark, ODD), PIECES, common).collect()}
    encode = piece_model(PIECES).processor.encode
    assert got == {i: (len((t or "").encode()), len(encode(t or ""))) for i, t in enumerate(ODD)}


def test_samples_keep_their_bound(spark):
    counts = spark.createDataFrame([(i, 1000 // (i + 1) + 1) for i in range(900)], "word long, n long")
    for most in (0, 1, 50, 900):
        kept = sorted(r.word for r in most_frequent(counts, "n", most).collect())
        assert kept == list(range(len(kept))) and most / 2 <= len(kept) <= most
    assert most_frequent(counts.limit(0), "n", 5).count() == 0
    ids = spark.range(20_000)
    drawn = [r.id for r in drawn_rows(ids, "id", 500).collect()]
    assert drawn == [r.id for r in ids.orderBy(F.xxhash64("id")).limit(500).collect()]
    assert drawn_rows(ids.limit(3), "id", 500).count() == 3 and drawn_rows(ids.limit(0), "id", 500).count() == 0


def test_merge_dropout_decodes_and_varies(spark):
    rows = {seed: encode_with_dropout(frame(spark, ODD), PIECES, 0.3, seed).orderBy("doc_id").collect() for seed in (1, 2)}
    assert all(r.lossless for seed in rows for r in rows[seed])
    assert rows[1][8].ids != rows[2][8].ids
    assert rows[1] == encode_with_dropout(frame(spark, ODD), PIECES, 0.3, 1).orderBy("doc_id").collect()


def test_without_dropout_the_model_encoding_comes_out():
    encoder = DropoutEncoder(piece_model(PIECES), 0.0, 0)
    for text in (t for t in ODD if t and "▁" not in t):
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == encoder.model.processor.encode(text)


def test_merges_of_many_words_equal_one_word_at_a_time():
    encoder = DropoutEncoder(piece_model(PIECES), 0.3, 4)
    texts = [t or "" for t in ODD[:-1]] + ["unbelievable tokenisation of " + "averyverylongwordwithoutanyspaces" * 3 + " x" * 50]
    for key, (text, ids) in enumerate(zip(texts, encoder.encode_all(texts, list(range(len(texts)))))):
        alone, first = b"", mixed(key ^ mixed(4))
        for place, word in enumerate(encoder.words_of(text)):
            base = mixed((first + place * STEP) % 2**64)
            alone += encoder.whole(word, {i for i in range(3 * len(word)) if mixed((base + i * STEP) % 2**64) < 0.3 * 2**64})[0]
        assert ids == alone, text


def test_every_occurrence_of_a_word_is_cut_on_its_own():
    encoder = DropoutEncoder(piece_model(PIECES), 0.1, 0)
    text = "word " * 20000
    word = encoder.model.pretokens(text)[1]
    ids, whole = encoder.encode(text, 7), encoder.whole(word)
    share = np.frombuffer(ids, np.int32).tolist().count(np.frombuffer(whole[0], np.int32)[0]) / 20000
    rng = random.Random(2)
    drawn = [encoder.whole(word, {step for step in range(3 * len(word)) if rng.random() < 0.1}) for _ in range(20000)]
    assert len(whole[0]) == 4 and abs(share - sum(ids == whole[0] for ids, _ in drawn) / 20000) < 0.015
    assert encoder.decode(ids) == text and encoder.encode(text, 8) != ids == encoder.encode(text, 7)


def test_pieces_hold_the_library_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    pieces = token_pieces(frame(spark, ODD), BYTES)
    rows = sorted(pack(pieces).collect())
    for i, text in enumerate(ODD):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 2048 for r in own[1:])
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert len(filled) == -(-sum(r.length for r in rows) // 2048)
    assert pack(token_pieces(frame(spark, ODD).limit(0), BYTES)).count() == 0


def test_byte_ids_equal_the_library():
    from tokenizers import Tokenizer

    tokenizer, encoder, draw = Tokenizer.from_file(BYTES), byte_encoder(BYTES), random.Random(3)
    parts = ["a", "S", "'", "'s", "ll", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\u3000", "\x85", "\x1c", "<|endoftext|>", "é", "½", "中", "🙂", "\0", "12", "_"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(3000)]
    for text in [*texts, " " * 1_500_000 + "a", "\n" * 100_000, "ab" * 100_000]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plans_hold_every_length_once():
    for seed in range(5):
        rng = np.random.default_rng(seed)
        counts = np.bincount(np.minimum(rng.lognormal(6, 1, 3000).astype(int) + 1, 2048), minlength=2049)
        plan, held = plan_sequences(counts), np.zeros(2049, int)
        for pattern, repeats in plan:
            assert sum(pattern) <= 2048
            np.add.at(held, list(pattern), repeats)
        assert (held == counts).all()
        assert sum(n for _, n in plan) <= 1.01 * (counts @ np.arange(2049)) / 2048 + 1


def test_licenses_in_other_spellings(spark):
    known = known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license == "MIT" and "Permission" in r.text)
    changed = re.sub(r"\s+", " ", mit.split("<copyright holders>")[1]).upper().replace("SUBLICENSE", "sub-licence")
    texts = [f"MIT Licence\n(c) 2001 Made Up Ltd.\n{changed}", mit + " and more", None, "...", "story\n* RELEASED under the MIT licence!\nend"]
    got = {r.doc_id: (r.license, r.notices) for r in scan_licenses(frame(spark, texts), known).collect()}
    assert got == {0: ("MIT", []), 1: (None, []), 2: (None, []), 3: (None, []), 4: (None, ["MIT"])}


def test_entire_licenses_are_known(spark):
    known = known_licenses(spark)
    entire = {r.license for r in known.collect() if len(r.text) > 5000}
    assert entire >= {"Apache-2.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"}
    bsd = next(r.text for r in known.collect() if r.license == "BSD-3-Clause" and "COPYRIGHT HOLDER" in r.text)
    assert scan_licenses(frame(spark, [bsd.replace("<year> <owner>", "(c) 2001, Made Up Ltd.")]), known).first().license == "BSD-3-Clause"


def test_licenses_wrapped_at_any_width(spark):
    known = known_licenses(spark)
    texts, names = [], []
    for license, text in known.collect():
        for width in (45, 60, 72, 79, 100, 10**6):
            parts = text.split("\n\n")
            texts.append("\n\n".join(p if re.search(r"(?i)copyright *(\(c\)|[<\[0-9])", p) else textwrap.fill(p, width, break_long_words=False) for p in parts))
            names.append(license)
        if license in ("MIT", "ISC") and "Permission" in text:
            texts.append(" ".join(re.sub("<copyright holders>|<owner>", "Made Up Ltd.", text).replace("<year>", "2001").split()))
            names.append(license)
    got = {r.doc_id: r.license for r in scan_licenses(frame(spark, texts), known).collect()}
    assert [got[i] for i in range(len(names))] == names


BASE = {
    1: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    2: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    4: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_plain_spans_equal_the_patterns():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@+- (x25") for _ in range(rng.randrange(60)))
        got = plain_spans(text)
        for label, pattern in BASE.items():
            want = [m.span() for m in re.finditer(pattern, text)]
            if label == 2:
                want = [s for s in want if all(int(p) <= 255 for p in text[slice(*s)].split("."))]
            if label == 4:
                want = [s for s in want if 8 <= len(re.sub("[^0-9]", "", text[slice(*s)])) <= 15]
            assert [(a, b) for k, a, b in got if k == label] == want, text


def test_looks_cover_the_whole_token():
    """Made-up tokens: what tells their kind comes after 300 other characters, or never."""
    late, never = (candidate_tokens(["1" + "x" * 300 + end], [[]]).looks[0] for end in ("@mail.example", ""))
    assert late[1] == late[2] == 1 and never[1] == never[2] == 0
    assert candidate_tokens(["7" * 300_000], [[]]).looks[0][6] == 0


def test_personal_data_without_its_usual_form(spark):
    """Made-up people: a number that is a phone number in one place is also found without its plus sign."""
    rng, texts = random.Random(4), []
    for i in range(300):
        phone = f"({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        texts.append(f"call +1 {phone} or mail p{i}@mail.example.com today, chapter {i % 9} of {i}.")
    texts += ["call +1 (555) 555-0123 now. Again: (555) 555-0123 please", "nothing in 2024 or v1.2", None, "", "card 4111 1111 1111 1111"]
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.plain) for s in r.spans] for r in find_personal_data(frame(spark, texts)).collect()}
    assert ("phone", 5, 22, True) in spans[300] and spans[301] == spans[302] == spans[303] == []
    assert spans[304] == [("card", 5, 24, True)]
    again = texts[300].rindex("(555)")
    assert [s for s in spans[300] if not s[3]] == [("phone", again, again + 14, False)]
    masked = {r.doc_id: r.text for r in mask_personal_data(frame(spark, texts)).collect()}
    assert masked[304] == "card <card>" and masked[302] is None and masked[300] == "call <phone> now. Again: <phone> please"


def test_quality_on_held_out_documents(spark):
    rng, texts, labels = random.Random(6), [], []
    for i in range(600):
        words = ["".join(rng.choice("etaoinsh") for _ in range(rng.randrange(2, 9))) for _ in range(60)]
        good = i % 3 > 0
        texts.append(" ".join(words) + "." if good else " | ".join(w + "##" for w in words))
        labels.append((i, int(good)))
    texts += [None, ""]
    known = spark.createDataFrame(labels[:400] + [(5000, 1), (1, None)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in score_quality(frame(spark, texts), known).collect()}
    assert sum((score[i] >= 0.5) == bool(good) for i, good in labels[400:]) >= 195
    assert score[600] == score[601] and 0 <= score[600] <= 1
    assert {r.score for r in score_quality(frame(spark, texts), known.limit(0)).collect()} == {0.5}
