"""Hard negatives against a comparison of all vectors, on random and odd vectors made up here."""

import random

import pytest

from playpulse.llm import hard_negatives as module
from playpulse.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor boolean, score string"


def brute_force(rows, k=5):
    from math import floor, isfinite

    whole = [(i, of, [floor(256 * x) for x in v], a) for i, of, v, a, _ in rows if None not in (i, of, v) and all(x is not None and isfinite(x) for x in v)]
    out = set()
    for i, of, v, anchor in whole:
        if not anchor:
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), j, label) for j, label, w, _ in whole if j != i and len(w) == len(v)]
        for score, positive, _ in sorted(s for s in scored if s[2] == of)[:k]:
            fits = sorted(s for s in scored if s[2] != of and 80 * -score <= 100 * -s[0] <= 100 * -score)[:k]
            out |= {(i, positive, rank + 1, j, -score, -s) for rank, (s, j, _) in enumerate(fits)}
    return out


def vectors(n, seed=3):
    """Clustered vectors with coarse components, so that scores tie, and groups of equal ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(n):
        centre = centres[min(rng.randrange(20), 11)]
        rows.append((i, rng.randrange(4), [round(x + rng.gauss(0, 0.1), 1) / 2 for x in centre], i % 9 == 0, "x"))
    return rows


@pytest.mark.parametrize("block", [4096, 100])
def test_results_equal_a_comparison_of_all_rows(spark, monkeypatch, block):
    for name, value in {"BLOCK": block, "LEAF": 8, "ASKED": block}.items():
        monkeypatch.setattr(module, name, value)
    rows = vectors(900)
    got = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) > 500 and len(set(got)) == len(got)
    assert set(got) == brute_force(rows)


def test_odd_rows_take_no_part(spark):
    odd = [
        (0, 1, [0.5, 0.5], True, ""), (1, 1, [0.5, 0.5], False, ""), (2, 2, [0.5, 0.5], False, ""), (3, 2, [0.5, 0.5, 0.5], False, ""),
        (4, None, [0.5, 0.5], True, ""), (5, 2, None, True, ""), (6, 2, [0.5, None], False, ""), (7, 2, [0.5, float("nan")], False, ""),
        (8, 2, [], True, ""), (9, 2, [float("inf"), 0.5], False, ""), (2, 2, [0.5, 0.5], False, ""), (10, 1, [-0.5, -0.5], None, ""),
    ]
    got = [tuple(r) for r in hard_negatives(spark.createDataFrame(odd, SCHEMA)).collect()]
    assert got == [(0, 1, 1, 2, 32768, 32768)]


def test_an_empty_table_gives_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
