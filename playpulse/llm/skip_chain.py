"""A skip-chain conditional random field over the tokens of a text that may be personal data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Label 0 is a token that is no personal data.
KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1

TOKEN = re.compile(r"\S+")
LOOKS = [
    re.compile(p)
    for p in (
        r"",
        r"@",
        r"@[^@]*\.",
        r"^\W*\+[0-9]",
        r"\([0-9]+\)",
        r"[0-9]-[0-9]",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"[^\W0-9_]",
        r"[0-9][^\W0-9_]|[^\W0-9_][0-9]",
        r"^\W*[0-9]{1,2}\W*$",
        r"^\W*[0-9]{3,5}\W*$",
        r"^\W*[0-9]{6,15}\W*$",
        r"^\W*[0-9]{16,19}\W*$",
        r"[0-9]{20}",
        r"[=/\\_]",
    )
]


@dataclass
class Tokens:
    """Candidate tokens of several texts, as one graph.

    ``edges`` joins neighbours in a text (``skips`` false) and each repeated or
    similar token with its next occurrence (``skips`` true).
    """

    text: np.ndarray  # number of the text
    start: np.ndarray
    end: np.ndarray
    looks: np.ndarray  # tokens x features
    label: np.ndarray  # of the span that holds the token; 0 for none
    edges: np.ndarray  # edges x 2
    skips: np.ndarray


def candidate_tokens(texts: Sequence[str], spans: Sequence[list[tuple[int, int, int]]]) -> Tokens:
    """Tokens with a digit or an at sign; all others are never personal data of these kinds.

    ``spans`` holds sorted (start, end, label) of what is already known.
    """
    rows, looks, edges, skips = [], [], [], []
    for number, (text, known) in enumerate(zip(texts, spans)):
        last: dict[str, int] = {}
        at, place, line_start = 0, -2, 0
        for line in text.split("\n"):
            if re.search("[0-9@]", line):
                for word, m in enumerate(TOKEN.finditer(line)):
                    token = m[0]
                    if not re.search("[0-9@]", token):
                        continue
                    start, end = line_start + m.start(), line_start + m.end()
                    while at < len(known) and known[at][1] <= start:
                        at += 1
                    label = known[at][2] if at < len(known) and known[at][0] < end else 0
                    i = len(rows)
                    rows.append((number, start, end, label))
                    looks.append([bool(look.search(token)) for look in LOOKS])
                    if word and place == word - 1:
                        edges.append((i - 1, i))
                        skips.append(False)
                    place = word
                    digits = re.sub("[^0-9]", "", token)
                    for key in {token.strip(".,;:!?\"'()|#$%&*").lower(), digits[-7:] if len(digits) >= 7 else ""} - {""}:
                        if key in last:
                            edges.append((last[key], i))
                            skips.append(True)
                        last[key] = i
            place, line_start = -2, line_start + len(line) + 1
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    looks = np.array(looks, float).reshape(-1, len(LOOKS))
    return Tokens(*columns[:3], looks, columns[3], np.array(edges, np.int64).reshape(-1, 2), np.array(skips, bool))


@dataclass(frozen=True)
class SkipChainField:
    """Weights of the token features, and of label pairs along the chain and the skip edges."""

    looks: np.ndarray  # features x labels
    chain: np.ndarray  # labels x labels, symmetric
    skip: np.ndarray

    def marginals(self, tokens: Tokens, rounds: int = 10) -> np.ndarray:
        """Label probabilities by loopy message passing, with known labels held fixed."""
        own = tokens.looks @ self.looks
        own[tokens.label > 0] = -30
        own[tokens.label > 0, tokens.label[tokens.label > 0]] = 0
        source, target = np.r_[tokens.edges, tokens.edges[:, ::-1]].T
        pair = np.where(np.r_[tokens.skips, tokens.skips][:, None, None], self.skip, self.chain)
        back = np.roll(np.arange(len(source)), len(source) // 2)
        messages = np.zeros((len(source), LABELS))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + pair, axis=1)
            messages = (messages + sent - np.logaddexp.reduce(sent, axis=1, keepdims=True)) / 2
        np.add.at(own, target, messages)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def fit_field(tokens: Tokens, steps: int = 3000, rate: float = 0.5, penalty: float = 1e-4) -> SkipChainField:
    """Maximise the pseudo-likelihood of the known labels by gradient steps.

    A third of the tokens is learned from its neighbours alone, so that the
    edges carry weight of their own.  A token without a known label that
    resembles a known one may be either, so nothing is learned from it.
    """
    n = len(tokens.label)
    known = np.eye(LABELS)[tokens.label]
    near = np.zeros((2, n, LABELS))
    for kind in (0, 1):
        a, b = tokens.edges[tokens.skips == kind].T
        np.add.at(near[kind], a, known[b])
        np.add.at(near[kind], b, known[a])
    seen = tokens.looks * (np.random.default_rng(5).random((n, 1)) > 1 / 3)
    seen[:, 0] = 1
    x = np.c_[seen, near[0], near[1]]
    weights = np.zeros((x.shape[1], LABELS))
    sure = (tokens.label > 0) | (near[1][:, 1:].sum(axis=1) == 0)
    for _ in range(steps if n else 0):
        score = x @ weights
        p = np.exp(score - np.logaddexp.reduce(score, axis=1, keepdims=True))
        step = x.T @ ((known - p) * sure[:, None]) / n - penalty * weights
        for block in (step[-2 * LABELS : -LABELS], step[-LABELS:]):
            block[:] = (block + block.T) / 2
        weights += rate * step
    return SkipChainField(weights[: -2 * LABELS], weights[-2 * LABELS : -LABELS], weights[-LABELS:])
