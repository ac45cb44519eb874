"""Subword segmentation with merge-dropout that a seed fully determines."""

from __future__ import annotations

from array import array
from collections.abc import Collection, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.pieces import SPACE, PieceModel, piece_model


#: Characters of a word up to which many words are merged at once.
SHORT = 32

#: Characters of the words that a worker remembers, and of texts that are encoded together.
HELD, TOGETHER = 8_000_000, 200_000

#: Stands for "no merge" among ranks, and for "no symbol" in a row of symbols.
NONE = 2**31 - 1

MASK, STEP = 2**64 - 1, 0x9E3779B97F4A7C15


def mixed(x):
    """A well spread 64-bit hash of a number below 2**64 or an array of them."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & MASK
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & MASK
    return x ^ (x >> 31)


class DropoutEncoder:
    """Byte-pair merges in the model's order, each skipped with probability ``rate``.

    Whether a merge is skipped follows from a hash of the seed, the text's key,
    the word's place in the text and the merge's number within the word.  So every
    occurrence of a word has draws of its own, and an encoding can be repeated at
    any time and on any machine.
    """

    def __init__(self, model: PieceModel, rate: float, seed: int):
        self.model, self.rate, self.seed = model, rate, seed
        score = model.processor.get_score
        self.rank = {p: (-score(i), i) for i, p in enumerate(model.pieces) if model.is_text(i)}
        self.bytes = [model.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = np.array([
            bytes([int(p[3:5], 16)]) if model.processor.is_byte(i) else p.replace(SPACE, " ").encode() if model.is_text(i) else b""
            for i, p in enumerate(model.pieces)
        ], object)
        self.limit, self.spelled = int(rate * 2**64), set(self.bytes)
        self.known: dict[str, tuple[bytes, int]] = {}
        self.held = 0
        self.tabulate()

    def tabulate(self) -> None:
        """Symbols as numbers: pieces by id, other characters after them; and all pairs of symbols that merge."""
        names = self.model.pieces
        self.symbol = np.arange(0x110000, dtype=np.int64) + len(names)
        inner = {c for p in self.rank for c in p}
        number = {c: len(names) + ord(c) for c in inner} | {p: i for p, (_, i) in self.rank.items()}
        for c in inner:
            self.symbol[ord(c)] = number[c]
        ordered = sorted(self.rank, key=self.rank.__getitem__)
        places = {p: n for n, p in enumerate(ordered)}
        pairs = sorted(
            (number[p[:cut]] * 2**32 + number[p[cut:]], places[p])
            for p in self.rank for cut in range(1, len(p)) if p[:cut] in number and p[cut:] in number
        )
        self.pairs, self.places = (np.array(column, kind) for column, kind in zip(zip(*pairs), (np.int64, np.int32)))
        self.merged = np.array([number[p] for p in ordered], np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in the model's order of the merge of two symbols, ``NONE`` where they don't merge."""
        key = left * 2**32 + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.places[at], np.int32(NONE))

    def segment(self, word: str, skips: Collection[int]) -> tuple[list[int], int]:
        """Ids of one pre-token, whose spaces are already space marks, and the number of merges that came up.

        Merges are numbered in the order they come up; those in ``skips`` are left out.
        """
        rank, symbols, step = self.rank, list(word), -1
        after, before = [*range(1, len(word)), -1], [*range(-1, len(word) - 1)]
        agenda = []
        for i in range(len(word) - 1):
            found = rank.get(pair := word[i : i + 2])
            if found:
                agenda.append((found[0], i, pair, i + 1))
        heapify(agenda)
        while agenda:
            _, i, pair, j = heappop(agenda)
            if not symbols[i] or after[i] != j or symbols[i] + symbols[j] != pair:
                continue
            step += 1
            if step in skips:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if found := rank.get(wider := pair + symbols[k]):
                    heappush(agenda, (found[0], i, wider, k))
            if (h := before[i]) >= 0 and (found := rank.get(wider := symbols[h] + pair)):
                heappush(agenda, (found[0], h, wider, i))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            found = rank.get(symbol)
            ids += [found[1]] if found else [self.bytes[b] for b in symbol.encode()]
        return ids, step + 1

    def encode(self, text: str, key: int = 0) -> bytes:
        return self.encode_all([text], [key])[0]

    def words_of(self, text: str) -> list[str]:
        """The text's pre-tokens; a space mark that the text itself holds is one of its own."""
        if SPACE not in text:
            return self.model.pretokens(text)
        first, *others = (" " + text).split(SPACE)
        return self.model.split(first) + [w for part in others for w in (SPACE, *self.model.split(part))]

    def encode_all(self, texts: list[str], keys: list[int]) -> list[bytes]:
        """Ids of each text as 32-bit numbers; a space mark that the text itself holds is spelled in bytes."""
        lists = list(map(self.words_of, texts))
        words = [word for words in lists for word in words]
        self.learn(set(words).difference(self.known))
        found = list(map(self.known.__getitem__, words))
        parts, ends = [ids for ids, _ in found], np.cumsum([0, *map(len, lists)])
        if self.rate and words:
            first = mixed(np.array([key & MASK for key in keys], np.uint64) ^ mixed(self.seed & MASK))
            place = np.arange(len(words)) - np.repeat(ends[:-1], np.diff(ends))
            bases = mixed(np.repeat(first, np.diff(ends)) + place.astype(np.uint64) * STEP)
            self.vary(words, parts, np.array([steps for _, steps in found]), bases)
        if self.held > HELD:
            self.known, self.held = {}, 0
        return [b"".join(parts[start:end]) for start, end in zip(ends, ends[1:])]

    def learn(self, words: Collection[str]) -> None:
        """Remember the ids of whole words and the number of merges that make them.

        The library gives the ids.  Each merge makes one symbol of two, so their
        number follows from the pieces, unless some characters are spelled in bytes.
        """
        words = list(words)
        self.held += sum(map(len, words))
        lists = self.model.encode(words)
        sizes = list(map(len, lists))
        flat, ends = array("i", chain.from_iterable(lists)).tobytes(), list(accumulate(sizes, initial=0))
        self.known.update(
            (word, (flat[4 * start : 4 * end], len(word) - size)) for word, size, start, end in zip(words, sizes, ends, ends[1:])
        )
        for word, ids in zip(words, lists):
            if word == SPACE or not self.spelled.isdisjoint(ids):
                self.known[word] = self.whole(word)

    def skips(self, bases: np.ndarray | int, steps: np.ndarray) -> np.ndarray:
        return mixed(bases + steps.astype(np.uint64) * STEP) < self.limit

    def vary(self, words: list[str], parts: list[bytes], steps: np.ndarray, bases: np.ndarray) -> None:
        """Replace the ids in ``parts`` of the words that skip one of their ``steps`` merges."""
        of = np.repeat(np.arange(len(steps)), steps)
        step = np.arange(len(of)) - np.repeat(np.cumsum(steps) - steps, steps)
        varied = np.unique(of[self.skips(bases[of], step)])
        sizes = np.array([len(words[i]) for i in varied], np.int64)
        for i in varied[sizes > SHORT].tolist():
            skipped = np.flatnonzero(self.skips(bases[i], np.arange(3 * len(words[i]))))
            parts[i] = self.whole(words[i], set(skipped.tolist()))[0]
        for low, high in ((0, 8), (8, 12), (12, SHORT)):
            some = varied[(sizes > low) & (sizes <= high)]
            if len(some):
                for i, ids in zip(some.tolist(), self.merge_all([words[i] for i in some], bases[some])):
                    parts[i] = ids

    def merge_all(self, words: list[str], bases: np.ndarray) -> list[bytes]:
        """Ids of short words: the next merge of every word is made or skipped in the same step."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.full((len(words), sizes.max() + 1), NONE, np.int64)
        inside = np.arange(symbols.shape[1]) < sizes[:, None]
        symbols[inside] = self.symbol[np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)]
        merges = self.merge_of(symbols[:, :-1], symbols[:, 1:])
        done, rows, step = symbols.copy(), np.arange(len(words)), 0
        column = np.arange(symbols.shape[1])
        while len(rows):
            at = merges.argmin(axis=1)
            least = merges[np.arange(len(rows)), at]
            ended = least == NONE
            if ended.any():
                done[rows[ended]] = symbols[ended]
                rows, symbols, merges, at, least = (x[~ended] for x in (rows, symbols, merges, at, least))
            skipped = self.skips(bases[rows], np.full(len(rows), step))
            merges[skipped, at[skipped]] = NONE
            made = np.flatnonzero(~skipped)
            if len(made):
                i = at[made]
                new = self.merged[least[made]]
                moved = np.minimum(column + (column > i[:, None]), len(column) - 1)
                row = np.take_along_axis(symbols[made], moved, 1)
                row[:, -1], row[np.arange(len(made)), i] = NONE, new
                order = np.take_along_axis(merges[made], np.minimum(moved[:, :-1], len(column) - 2), 1)
                order[:, -1] = NONE
                order[np.arange(len(made)), i] = self.merge_of(new, row[np.arange(len(made)), i + 1])
                inner = np.flatnonzero(i)
                order[inner, i[inner] - 1] = self.merge_of(row[inner, i[inner] - 1], new[inner])
                symbols[made], merges[made] = row, order
            step += 1
        filled = done != NONE
        ends = (4 * np.cumsum(filled.sum(axis=1))).tolist()
        whole, odd = done[filled].astype(np.int32).tobytes(), ((done >= len(self.surface)) & filled).any(axis=1)
        found = [whole[start:end] for start, end in zip([0, *ends], ends)]
        for i in np.flatnonzero(odd).tolist():
            found[i] = self.spell(np.frombuffer(found[i], np.int32).tolist())
        return found

    def spell(self, symbols: list[int]) -> bytes:
        """Ids of symbols, of which some are characters without a piece and are spelled in bytes."""
        n = len(self.surface)
        return array("i", [i for s in symbols for i in ([s] if s < n else [self.bytes[b] for b in chr(s - n).encode()])]).tobytes()

    def whole(self, word: str, skips: Collection[int] = ()) -> tuple[bytes, int]:
        """Ids of one word without the merges in ``skips``, and the number of merges that came up."""
        if word == SPACE:
            return array("i", [self.bytes[b] for b in SPACE.encode()]).tobytes(), 0
        ids, steps = self.segment(word.replace(" ", SPACE), skips)
        return array("i", ids).tobytes(), steps

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` were made from, whichever merges were skipped."""
        return b"".join(self.surface[np.frombuffer(ids, np.int32)].tolist())[1:].decode()


@lru_cache(maxsize=4)
def dropout_encoder(path: str, rate: float, seed: int) -> DropoutEncoder:
    return DropoutEncoder(piece_model(path), rate, seed)


def encode_with_dropout(docs: DataFrame, model_path: str, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Subword ids of every text with some merges skipped, and whether they decode to the text again.

    Another ``seed`` gives another segmentation, for instance one for each
    epoch.  Under one seed each occurrence of a word is cut independently, by its
    document's id and its place.  ``rate`` 0
    gives the model's own encoding.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` for every row; a
    null text counts as empty and has no ids.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model_path, rate, seed)
        for batch in batches:
            keys, texts = ([value or blank for value in column.to_pylist()] for column, blank in zip(batch.columns, (0, "")))
            part = np.cumsum([0, *map(len, texts)])[:-1] // TOGETHER
            cuts, ids = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)], []
            for start, end in zip(cuts, cuts[1:]):
                ids += encoder.encode_all(texts[start:end], keys[start:end])
            lossless = [encoder.decode(row) == text for row, text in zip(ids, texts)]
            ends = np.cumsum([0, *(len(row) // 4 for row in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
            columns = [batch.column(0), lists, pa.array(lossless, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "lossless"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = rows.mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")
    return out.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "lossless")
