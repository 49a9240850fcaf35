"""Near copies found by minimum hashes against a comparison of all pairs, on texts made up here."""

import random
import re

import numpy as np
import pytest

from sparsefeat.llm import minhash, shingles
from sparsefeat.llm.minhash import near_duplicates

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCUMENT = "doc_id long, text string, row string, keys int, component_id string"
ODD = [None, "", " \n ", "one", "One", "two words", "é ß 漢字 \U0001f600", "x" * 50_000, "same text here", "same text here"]


def copies(rng, base, n, edits):
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
        yield " ".join(words)


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = list(ODD)
    for words in (7, 40, 150, 150, 600):
        texts += copies(rng, [f"w{rng.randrange(400)}" for _ in range(words)], 40, 2 + words // 15)
    return texts


def plain_groups(texts, width, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, min(len(w), 1)))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("width, percent, block", [(3, 85, 400), (5, 80, 400), (3, 85, 7)])
def test_groups_of_near_copies(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(shingles, "BLOCK", block)
    monkeypatch.setattr(shingles, "STAR", block)
    texts = made_up_texts(width)
    found = near_duplicates(spark.createDataFrame([(i, t, "r", 1, "c") for i, t in enumerate(texts)], DOCUMENT),
                            width, percent).collect()
    assert sorted(tuple(r) for r in found) == plain_groups(texts, width, percent)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "g h i j"), (None, None), (9, "k")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 2, 7, None), (7, 2, 7, True), (7, 2, 7, True), (None, 1, None, None), (None, 0, None, None), (9, 1, 9, True)]))


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bins_of_like_sets_agree_as_often_as_the_sets_do():
    rng = np.random.default_rng(3)
    for size in (6, 30, 500):
        agree = []
        for _ in range(200):
            ngrams = rng.integers(0, 2**63, size + size // 6, dtype=np.uint64) * np.uint64(2)
            both = [np.sort(ngrams[:size]), np.sort(ngrams[size // 6:])]
            hashes = minhash.minimum_hashes(shingles.Sets(np.concatenate(both), np.array([0, size, 2 * size])))
            agree.append((hashes[0] == hashes[1]).mean())
        assert abs(np.mean(agree) - (size - size // 6) / (size + size // 6)) < 0.03
