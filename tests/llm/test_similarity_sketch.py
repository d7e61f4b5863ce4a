"""Sketches and the near duplicates found by them against comparisons of full sets."""

import random

import numpy as np

from marketlens.llm.similarity_sketch import sketched_duplicates, sketches
from tests.llm.conftest import documents, numbered


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def plain_duplicates(texts):
    sets, owner = [shingles(x) for x in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and owner[a] != owner[b]:
                low, high = sorted((owner[a], owner[b]))
                owner = [low if x == high else x for x in owner]
    return [(k, len(s), o, k == o) for k, (s, o) in enumerate(zip(sets, owner, strict=True))]


def test_equal_places_show_the_similarity():
    """Also for sets far smaller than the sketch; every place is filled."""
    random.seed(1)
    for size, shared in ((1, 1), (5, 4), (60, 45), (2000, 1500)):
        errors = []
        for _ in range(60):
            both = np.array([random.getrandbits(64) for _ in range(2 * size - shared)], np.uint64)
            one, two = both[:size], both[size - shared :]
            a, b = sketches([one, two])
            assert (a < 2**64 - 1).all()
            errors.append((a == b).mean() - shared / (2 * size - shared))
        assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.06


def test_duplicates_equal_a_comparison_of_all_pairs(spark):
    """Copies with up to nine changed words, a shared passage, exact copies and short texts."""
    random.seed(5)
    base, passage, texts = numbered(90).split(), numbered(40, "p"), []
    for k in range(70):
        words = list(base)
        for at in random.sample(range(90), k % 10):
            words[at] = f"new{random.randint(0, 30)}"
        texts.append(" ".join(words))
    texts += [f"{passage} {numbered(k, 'own', 100 * k)}" for k in range(5, 30)] + ["Same three words", "same THREE\twords"]
    texts += [texts[3]] * 5 + ["", None, "w"]
    assert sorted(map(tuple, sketched_duplicates(documents(spark, texts)).collect())) == plain_duplicates(texts)


def test_duplicates_of_odd_rows(odd, empty):
    got = sorted(map(tuple, sketched_duplicates(odd).collect()), key=str)
    rows = [(1, 29_997, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 3, 5), (5, 3, 5), (None, 4, None)]
    assert got == sorted([(*x, True) for x in rows], key=str)
    assert sketched_duplicates(empty).count() == 0
