"""Duplicate removal against brute force, on small rows made up here."""

import hashlib
import random

import numpy as np
import pytest

from playpulse.llm.embedding_dedup import first_neighbours, similar_embeddings, usable_vectors, with_groups
from playpulse.llm.exact_dedup import exact_duplicates
from playpulse.llm.graphs import connected_components
from playpulse.llm.line_dedup import drop_repeated_lines
from playpulse.llm.ngram_join import WordHashes, choose_bands, meeting_places, ngram_hashes, similar_documents

DOCS = "doc_id long, text string, lang string, kept string"


def frame(spark, texts):
    """Documents numbered from 0, with a column whose name clashes with a result."""
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7), (7, 8), (8, 7)]
    root = list(range(300))
    for _ in range(300):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {n: root[n] for a, b in links if a != b for n in (a, b)}


def test_exact_duplicates(spark):
    texts = ["a", "b", None, "a ", "", "a", "ä" * 5000, "c"] + ["common"] * 50
    rows = exact_duplicates(frame(spark, texts), counters=2).collect()
    plain = [t or "" for t in texts]
    assert sorted(map(tuple, rows)) == [
        (i, max(j for j, u in enumerate(plain) if u == t), plain.count(t), t not in plain[i + 1 :], hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(plain)
    ]
    assert exact_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = "one\ntwo\n\nthree\nfour"
    texts = [f"start\n{passage}\nend", f"other\n{passage}", passage, "one\ntwo", None, "", "a\na\na\na\na\na", f"{passage}\n{passage}"]
    rows = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(frame(spark, texts)).collect()}
    assert rows == {
        0: (texts[0], 0),
        1: ("other\n", 4),
        2: ("", 4),
        3: ("one\ntwo", 0),
        4: (None, 0),
        5: ("", 0),
        6: ("a\na\na", 3),
        7: ("\n", 8),
    }
    assert drop_repeated_lines(frame(spark, texts)).columns == ["doc_id", "text", "lang", "kept", "n_removed"]
    assert drop_repeated_lines(frame(spark, texts).limit(0)).count() == 0


def test_repeated_long_lines_go_alone(spark, words):
    long, short = words(50), words(49)
    texts = [f"a\n{long}\nb", f"c\n {long}\nd\n{short}", long, short, f"{short}\n{long}\n{long}"]
    rows = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(frame(spark, texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: (f"c\nd\n{short}", 1), 2: ("", 1), 3: (short, 0), 4: (short, 2)}


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (0.95, 0.99)):
        bands, rows = choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall


def documents_by_brute_force(texts):
    """Links, class and whether it is kept of each text."""
    sets = [set(ngram_hashes(t or "", 5, WordHashes()).tolist()) for t in texts]
    linked = [[i != j and bool(a | b) and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j, on in enumerate(row) if on)]) for i, row in enumerate(linked)]
    return {i: (sum(row), group[i], group[i] == i) for i, row in enumerate(linked)}


def test_similar_documents_equal_brute_force(spark, words, monkeypatch):
    monkeypatch.setattr("playpulse.llm.ngram_join.BLOCK", 8)  # large groups take several blocks
    base = words(150).split()
    texts = [words(60) for _ in range(20)] + ["", None, "...", "one two", "One, two!", words(8000)]
    for i in range(40):
        changed = list(base)
        changed[(i * 7) % 150] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [texts[-1], texts[-1].upper(), " ".join(base[:100] + words(50).split())]
    got = {r.doc_id: (r.n_links, r.class_id, r.kept) for r in similar_documents(frame(spark, texts)).collect()}
    assert got == documents_by_brute_force(texts)


def test_documents_chained_by_weak_matches_meet_in_their_bands(spark, words, monkeypatch):
    """Each text shares most of its words with the next ones, so that candidates form one long chain."""
    monkeypatch.setattr("playpulse.llm.ngram_join.BLOCK", 4)
    places = []
    monkeypatch.setattr("playpulse.llm.ngram_join.meeting_places", lambda *of: places.append(meeting_places(*of)) or places[-1])
    stream = words(3000).split()
    texts = [" ".join(stream[i * 15 : i * 15 + 150]) for i in range(180)]
    texts += [" ".join(stream[i * 15 + 5 : i * 15 + 155]) for i in range(0, 180, 9)]
    got = {r.doc_id: (r.n_links, r.class_id, r.kept) for r in similar_documents(frame(spark, texts)).collect()}
    assert got == documents_by_brute_force(texts)
    assert places[0].where("band >= 0").count() > 100


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(frame(spark, ["a"]).limit(0)).count() == 0


def groups_by_brute_force(rows):
    """Links, component and whether it is kept of each (id, vector, label); ids count from 0."""
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group, before = np.arange(len(rows)), None
    while before is None or (group != before).any():
        before, group = group, np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    return {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(len(rows))}


def groups_found(spark, rows):
    got = similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()}


def test_similar_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("playpulse.llm.embedding_dedup.BLOCK", 16)
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((200, 32)))
    vectors += [vectors[0] + 0.02 * rng.standard_normal(32) for _ in range(60)] + [vectors[1]] * 5 + [vectors[2] * 3]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2 if i < 200 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, rows[0][1], None), (904, [None] * 32, 0), (905, [], 0)]
    odd += [(906, rows[0][1] + [0.0], 0), (907, rows[0][1][:8], 7)]
    assert groups_found(spark, rows + odd) == groups_by_brute_force(rows) | {i: (0, i, True) for i, _, _ in odd}


def test_links_between_tight_clumps_are_found(spark):
    """Pairs of clumps: cosine of about 0.999 inside each, 0.985 across."""
    rng, vectors = np.random.default_rng(8), []
    for _ in range(12):
        centre, aside = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        for middle in (centre, 0.986 * centre + (1 - 0.986**2) ** 0.5 * aside):
            vectors += [middle + 0.03 / 8 * rng.standard_normal(64) for _ in range(40)]
    rows = [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(vectors)]
    want = groups_by_brute_force(rows)
    assert sum(kept for _, _, kept in want.values()) == 12
    assert groups_found(spark, rows) == want


def test_first_neighbours_do_not_depend_on_other_labels(spark):
    vectors = np.random.default_rng(4).standard_normal((4100, 8))
    rows = [(i, v.tolist(), int(i >= 100)) for i, v in enumerate(vectors)]

    def pairs(rows):
        table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
        return {tuple(r) for r in first_neighbours(with_groups(table, None), range(2), near=4).where("a < 100").collect()}

    assert pairs(rows) == pairs(rows[:100])


def test_rare_links_are_audited_and_a_missed_recall_is_an_error(spark, monkeypatch):
    rng = np.random.default_rng(9)
    vectors = list(rng.standard_normal((3000, 16)))
    vectors += [v + 0.01 * rng.standard_normal(16) for v in vectors[:12]]
    rows = [(i, [float(np.float32(x)) for x in v], 0) for i, v in enumerate(vectors)]
    assert groups_found(spark, rows) == groups_by_brute_force(rows)
    monkeypatch.setattr("playpulse.llm.embedding_dedup.first_neighbours", lambda *_, **__: spark.createDataFrame([(0, 1)], "a long, b long"))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    with pytest.raises(RuntimeError, match="sampled links"):
        similar_embeddings(table, rounds=1)


def test_similar_embeddings_of_an_empty_table(spark):
    assert similar_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
