"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.samples import drawn_rows
from playpulse.llm.skip_chain import KINDS, SkipChainField, candidate_tokens, fit_field
from playpulse.llm.storage import stored

Span = tuple[int, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: The look-behind only saves retries inside a run of digits, which fail like its start.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Punctuation around a token that is no part of what it holds.
AROUND = ".,;:!?\"'|#$%&*<>[]{}"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each at sign is tried once."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def is_address(text: str) -> bool:
    parts = (part.lstrip("0") or "0" for part in text.split("."))
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def is_card(text: str) -> bool:
    """16 to 19 digits that pass the Luhn check."""
    digits = [ord(c) - 48 for c in text if c not in " -"]
    doubled = (d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    return 8 <= sum(map(str.isdigit, text)) <= 15


def plain_spans(text: str) -> list[Span]:
    """(label, start, end) of what the fixed patterns find, by kind and then by start."""
    found = [(1, *span) for span in emails(text)]
    for label, pattern, holds in ((2, ADDRESS, is_address), (3, CARD, is_card), (4, PHONE, is_phone)):
        if label != 4 or "+" in text:
            found += [(label, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return found


def by_place(spans: list[Span]) -> list[tuple[int, int, int]]:
    return sorted((start, end, label) for label, start, end in spans)


def learned_spans(texts: list[str], plain: list[list[Span]], field: SkipChainField, certain: float) -> list[list[Span]]:
    """Further spans: tokens outside ``plain`` that the field labels with probability ``certain``."""
    tokens = candidate_tokens(texts, [by_place(spans) for spans in plain])
    out: list[list[Span]] = [[] for _ in texts]
    if not len(tokens.label):
        return out
    chance = field.marginals(tokens)
    for i in np.flatnonzero((tokens.label == 0) & (chance[:, 1:].max(axis=1) >= certain)).tolist():
        text, label = texts[tokens.text[i]], int(chance[i, 1:].argmax()) + 1
        token = text[tokens.start[i] : tokens.end[i]]
        start = int(tokens.start[i]) + len(token) - len(token.lstrip(AROUND))
        end = start + len(token.strip(AROUND))
        found = out[tokens.text[i]]
        if found and found[-1][0] == label and text[found[-1][2] : start].isspace():
            start = found.pop()[1]
        if start < end:
            found.append((label, start, end))
    return out


def with_echoes(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """A text to learn from and its known spans, with each phone number once more but without its country code.

    The repeats show how far one mention speaks for another that lacks the usual form.
    """
    spans = by_place(plain_spans(text))
    for start, end, label in list(spans):
        if label == 4:
            bare = re.sub(r"^\+[0-9]+[ .-]*", "", text[start:end])
            spans.append((len(text) + 1, len(text) + 1 + len(bare), label))
            text += "\n" + bare
    return text, spans


def learn_field(docs: DataFrame, max_docs: int = 5000, max_characters: int = 20_000_000) -> SkipChainField:
    """The field fitted on what the fixed patterns find in at most ``max_docs`` texts, taken by a hash of their id.

    Only lines with a digit or an at sign are read, ``max_characters`` at most;
    texts with over a hundredth of that many in such lines teach nothing.
    """
    ids = drawn_rows(docs.select("doc_id").distinct(), "doc_id", max_docs)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id", "left_semi")
    lines = sample.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where("line rlike '[0-9@]'")
    texts = lines.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "line"))).alias("lines"))
    texts = stored(texts.select("doc_id", F.array_join("lines.line", "\n").alias("text")), "lines")
    sizes = texts.select("doc_id", F.length("text").alias("size")).where(F.col("size") <= max_characters // 100)
    until = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = sizes.withColumn("until", until).where(F.col("until") <= max_characters)
    texts = texts.join(chosen, "doc_id").orderBy("until").select("text").toArrow().column(0).to_pylist()
    texts, spans = zip(*map(with_echoes, texts)) if texts else ((), ())
    return fit_field(candidate_tokens(texts, spans))


def find_personal_data(docs: DataFrame, certain: float = 0.95) -> DataFrame:
    """Spans of personal data in every text.

    Fixed patterns find what has the usual form.  A skip-chain conditional
    random field, fitted on those finds, adds tokens that the patterns miss:
    repeated or similar tokens of a text share a potential, so that what is
    personal data in one place is also found where it stands without its usual
    form.  Added tokens have a probability of at least ``certain``.

    Returns ``doc_id`` and ``spans`` for every row: an array of ``kind``,
    ``start``, ``end`` (code points, end exclusive) and ``plain`` (found by a
    fixed pattern), ordered by kind and start.  Null and empty texts have no
    spans.  Other columns are ignored.
    """
    field = learn_field(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            plain = [plain_spans(text) for text in texts]
            rows = []
            for old, new in zip(plain, learned_spans(texts, plain, field, certain)):
                spans = sorted([(*span, True) for span in old] + [(*span, False) for span in new])
                rows.append([{"kind": KINDS[k - 1], "start": a, "end": b, "plain": p} for k, a, b, p in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, SPANS)], ["doc_id", "spans"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(find, "doc_id long, spans array<struct<kind string, start long, end long, plain boolean>>")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def mask_personal_data(docs: DataFrame, certain: float = 0.95) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, as in ``<email>``.

    Finds what ``find_personal_data`` finds.  Where spans overlap, the first one
    covers them all.  Null texts stay null; all columns stay as they are.
    """
    field, names = learn_field(docs), docs.columns
    at = names.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            plain = [plain_spans(text or "") for text in texts]
            added = learned_spans([text or "" for text in texts], plain, field, certain)
            for i, (old, new) in enumerate(zip(plain, added)):
                if old or new:
                    parts, done = [], 0
                    for start, end, label in by_place(old + new):
                        if start >= done:
                            parts += [texts[i][done:start], f"<{KINDS[label - 1]}>"]
                        done = max(done, end)
                    texts[i] = "".join(parts) + texts[i][done:]
            columns = [pa.array(texts, pa.string()) if i == at else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(mask, docs.schema)
