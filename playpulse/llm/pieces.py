"""A SentencePiece BPE model seen through its independent parts.

No piece of such a vocabulary holds a space mark after another character, and
some characters (line ends, digits) occur in no longer piece at all.  No merge
can therefore cross the borders of the pre-tokens cut here, and the pieces of a
text are those of its pre-tokens in order.
"""

from __future__ import annotations

import re
from functools import lru_cache

from sentencepiece import SentencePieceProcessor

SPACE = "▁"


class PieceModel:
    """The vocabulary of a ``.model`` file and the rule that cuts texts into pre-tokens."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        self.pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        longer = [p for i, p in enumerate(self.pieces) if len(p) > 1 and self.is_text(i)]
        if any(SPACE in p.lstrip(SPACE) for p in longer) or self.processor.encode("a  b ", out_type=str)[-1] != SPACE:
            raise ValueError("the model joins words or alters white space, so texts can't be cut at spaces")
        merged = set("".join(longer))
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in merged and chr(c) != " ")
        self.split = re.compile(f" *[^ {alone}]+| +|[{alone}]" if alone else " *[^ ]+| +").findall

    def is_text(self, piece: int) -> bool:
        p = self.processor
        return not (p.is_control(piece) or p.is_unknown(piece) or p.is_byte(piece) or p.is_unused(piece))

    def pretokens(self, text: str) -> list[str]:
        """The text's pre-tokens, the first with the space that the model puts before a text."""
        return self.split(" " + text.replace(SPACE, " ")) if text else []

    def encode(self, pretokens: list[str]) -> list[list[int]]:
        """The ids of each pre-token by itself."""
        return [ids[2:] for ids in self.processor.encode(["\n" + x for x in pretokens], num_threads=1)]

    def count(self, pretokens: list[str]) -> list[int]:
        """How many pieces each pre-token has.

        The line end put before it takes the model's leading space away from
        it, and the two always give two pieces.
        """
        ids = self.processor.encode(["\n" + x for x in pretokens], num_threads=1)
        return [len(x) - 2 for x in ids]


@lru_cache(maxsize=4)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once in each Python worker."""
    return PieceModel(path)
