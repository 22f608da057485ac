"""Near duplicates and repeated passages against brute-force versions."""

import random

import numpy as np
import pytest

from returnscope.llm.components import connected_components
from returnscope.llm.jaccard_join import SHARED, _n_looked_at, similar_documents
from returnscope.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages

SCHEMA = "doc_id long, text string, packed string"


def _texts() -> list[str | None]:
    """Made-up texts: near copies of a few, shared passages and odd rows."""
    draw = random.Random(3)
    words = [f"W{i}" for i in range(400)]
    bases = [[draw.choice(words) for _ in range(n)] for n in (40, 120, 300, 7)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "a b c d", "a b c d e", "é ü"]
    for _ in range(120):
        text = list(draw.choice(bases))
        for _ in range(draw.randint(0, 6)):
            text[draw.randrange(len(text))] = draw.choice(words)
        if draw.random() < 0.3:
            start = draw.randrange(200)
            text = [draw.choice(words) for _ in range(30)] + bases[2][start:start + 70] + text[:20]
        texts.append(draw.choice([" ", "\n"]).join(text))
    return texts + ["x " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(_texts())], SCHEMA)


def _set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words \
        else frozenset()


@pytest.mark.parametrize("group_docs", [256, 4])
def test_components_of_near_duplicates(docs, group_docs):
    sets = [_set(t) for t in _texts()]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in similar_documents(docs, group_docs=group_docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_a_fixed_part_of_large_sets_is_enough():
    draw = np.random.default_rng(1)
    for size in (60, 200, 300, 400, 3000):
        for _ in range(50):
            apart = int(size * 0.2)
            hashes = draw.integers(0, 1 << 62, size)
            own = draw.integers(0, apart + 1)
            one, two = np.sort(hashes[own:]), np.sort(np.append(hashes[:own], hashes[apart:]))
            parts = [s[:_n_looked_at(len(s), len(s), 80)] for s in (one, two)]
            assert len(np.intersect1d(*parts)) >= min(SHARED, size * 8 // 100)
    assert _n_looked_at(3000, 3000, 80) == _n_looked_at(400, 400, 80) < 70
    # Sets of which much is common are looked at in proportion.
    assert _n_looked_at(3000, 1000, 80) == 901


def test_texts_under_one_id_share_their_links(spark):
    one, two, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one), (2, two), (5, one), (5, two), (6, two + " end"), (7, other), (None, one),
            (8, None), (8, other)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 56, 1), (1, 56, 1), (2, 56, 1), (5, 56, 1), (5, 56, 1), (6, 57, 1),
                   (7, 56, 7), (8, 0, 8), (8, 56, 7)]


def test_repeated_windows_are_removed(docs):
    seen: dict[tuple, int] = {}
    want = {}
    for doc_id, text in enumerate(_texts()):
        words = (text or "").split()
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if seen.get(w, doc_id) < doc_id
                for k in range(50)}
        for window in windows:
            seen.setdefault(window, doc_id)
        want[doc_id] = (len(words), len(gone),
                        " ".join(w for i, w in enumerate(words) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept)
           for r in remove_repeated_passages(docs).collect()}
    assert got == want


def test_passages_of_texts_under_one_id_are_told_apart(spark):
    passage, clean = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = spark.createDataFrame([(1, passage), (2, passage + " end"), (2, clean)],
                                 "doc_id long, text string")
    kept = sorted(r.kept for r in remove_repeated_passages(docs).collect())
    assert kept == sorted([passage, "end", clean])


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_empty_tables(spark, docs):
    assert similar_documents(docs.limit(0)).count() == 0
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (5, 5)],
                                  "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {98: 98, 99: 98}
