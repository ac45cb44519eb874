"""Alignment of two tokenizers against a plain loop over tokens, on texts made up here."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playpulse.llm import token_alignment
from playpulse.llm.queries import token_alignment as aligned_documents
from playpulse.llm.storage import stored
from playpulse.llm.token_alignment import align_tokens, link_scores

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

#: Made-up texts: repeats, scripts, special strings, white space, a mark that one vocabulary alters and a long run.
TEXTS = [
    None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "unbelievable tokenisation, isn't it?", "日本 12 é ﬁ",
    "<|endoftext|> <s>x</s>", "a▁b", "two  spaces\n\n\tend ", "abcabcabx" * 700, "naïve café " * 300, "the the the",
]


def brute_force(texts):
    """The fixed columns of every text, token by token."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    links, groups, counts = [], [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or {b"".join(spelled_a), b"".join(spelled_b)} != {b" " + text.encode()}:
            a, b, spelled_a, spelled_b = [], [], [], []
        parts, end_a, end_b, j, left, right = [], 0, 0, 0, [], []
        for i, token in enumerate(a):
            end_a += len(spelled_a[i])
            left.append(token)
            while end_b < end_a:
                end_b += len(spelled_b[j])
                right.append(b[j])
                j += 1
                if end_b > end_a:
                    break
            if end_a == end_b:
                parts.append((left, right))
                left, right = [], []
        groups.append(parts)
        links.append(Counter((x, y) for left, right in parts for x in left for y in right))
        counts.update(set(links[-1]))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for parts, linked in zip(groups, links):
        listed = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in parts)
        yield (
            sum(len(left) for left, _ in parts), sum(len(right) for _, right in parts), len(parts), sum(linked.values()),
            sum(n for pair, n in linked.items() if counts[pair] == best[pair[0]]), sum(n * counts[pair] for pair, n in linked.items()),
            hashlib.sha256(listed.encode()).hexdigest() if parts else "",
        )


def test_documents_equal_a_plain_loop(spark, tmp_path):
    rows = [(i, text, 1) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r[1:] for r in aligned_documents(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(brute_force(TEXTS)))


@pytest.mark.parametrize("common", [0, 5])
def test_rare_pairs_are_counted_like_common_ones(spark, common):
    docs = spark.createDataFrame([(1, text) for text in TEXTS], "doc_id long, text string")
    aligned = stored(align_tokens(docs, *PATHS), "aligned")
    scores = {r.row: r[1:] for r in link_scores(aligned, common).collect()}
    got = Counter((r.n_links, *scores[r.row]) for r in aligned.select("row", "n_links").collect())
    assert got == Counter(row[3:6] for row in brute_force(TEXTS))


def test_long_groups_are_joined_in_slices(monkeypatch):
    whole = token_alignment.align(TEXTS, *PATHS)
    monkeypatch.setattr(token_alignment, "JOINED", 7)
    sliced = token_alignment.align(TEXTS, *PATHS)
    pairs = [[sorted(zip(*row)) for row in zip(*(column.to_pylist() for column in result[-3:]))] for result in (whole, sliced)]
    assert pairs[0] == pairs[1]


def test_an_empty_table_gives_no_rows(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS)
    assert aligned.join(link_scores(aligned), "row").collect() == []
