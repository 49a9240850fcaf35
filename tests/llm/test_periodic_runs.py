"""Runs against a plain search of every lag, on texts made up here."""

import random
import re

import numpy as np

from sparsefeat.llm.periodic_runs import collapse_runs, find_runs
from sparsefeat.llm.words import mix


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def circling(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 1000])) for _ in range(rng.randrange(500))]
    for _ in range(rng.randrange(3) if len(words) > 8 else 0):
        start, period = rng.randrange(len(words) - 1), rng.randrange(1, len(words) // 4 + 1)
        for i in range(start + period, rng.randrange(start, len(words))):
            words[i] = words[i - period]
    return words


def test_all_runs_of_every_period():
    rng = random.Random(5)
    for _ in range(300):
        words = circling(rng)
        found = find_runs(mix(np.array(words, dtype=np.uint64) + np.uint64(1)))
        assert sorted(zip(*(x.tolist() for x in found))) == sorted(plain_runs(words))


def test_collapsed_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "A a A a A a A a", " é  ß\né ß é ß é ß ",
             "x" * 50_000, "spam " * 30_000, "a a a a a a b b b b b b", *(" ".join(f"w{x}" for x in circling(rng)) for _ in range(60))]
    rows = [(i, text, "runs", 1) for i, text in enumerate(texts)] + [(None, "a b " * 5, "x", 1), (3, "one", "runs", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs int")
    found = collapse_runs(documents).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    texts_of = {r[0]: r[1] for r in rows}
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts_of[row.doc_id] or "")
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
