"""The audit of filters against SQL and by hand, and the matrix that it counts words with; texts are made up here."""

import re
from collections import Counter

import pytest

from sparsefeat.config import run_dir
from sparsefeat.llm import term_matrix
from sparsefeat.llm.filter_audit import FILTER_AUDIT_SQL, Filters, audit
from sparsefeat.llm.queries import filter_interactions
from tests.compare import assert_same, duckdb_over

LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("frequent", [term_matrix.FREQUENT, 3])
def test_matrix_holds_every_word_count(spark, monkeypatch, frequent):
    monkeypatch.setattr(term_matrix, "FREQUENT", frequent)
    monkeypatch.setattr(term_matrix, "SHARD", 20)
    texts = [None, "", " \n", "one", "a a b", "A a é é 漢字", "x" * 50_000, *(" ".join(f"w{i % j}" for i in range(90)) for j in range(1, 30))]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    folder = run_dir(spark, "matrix-test")
    words = term_matrix.dictionary(rows, folder)
    matrix = term_matrix.term_matrix(rows, words, folder).collect()
    spelled = {r.column: r.word for r in words.join(spark.read.parquet(f"{folder}/words"), "hash").collect()}
    expected = [Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert sorted(spelled) == list(range(len(set().union(*expected))))
    found = [Counter() for _ in texts]
    for shard in matrix:
        for row, start, end in zip(shard.rows, shard.bounds, shard.bounds[1:]):
            for i in range(start, end):
                found[row][spelled[shard.columns[i]]] += shard.counts[i]
    assert found == expected


def test_audit_matches_sql(spark, sf001):
    assert assert_same(filter_interactions(spark, sf001), duckdb_over(sf001), FILTER_AUDIT_SQL) > 0


def test_odd_documents(spark):
    rows = [(1, "a b c", "en"), (2, "a b c", None), (2, "a b c", None), (None, "a b c", "en"), (3, None, "en"),
            (4, "", "en"), (5, "LOUD # a b", "en"), (6, "x x x x x x x", "en")]
    documents = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id long, text string, lang string, row int, n string")
    labels = spark.createDataFrame([(2, 1, 0), (2, 0, None), (5, 0, 1), (None, 1, 1)], LABELS)
    found = {(r.part, r.step): r for r in audit(documents, labels, Filters(words=3)).filter("filter_order = 'EABCD'").collect()}
    assert tuple(found["en", 1])[3:] == (5, 1, 0, 0, 0, 0, 60)  # 4 is as empty as 3, and fails A too
    assert tuple(found["", 1])[3:] == (0, 2, 0, 2, 2, 0, 240)
    assert tuple(found["en", 2])[3:7] == (4, 1, 1, 1)
    assert tuple(found["en", 3])[3:7] == (3, 1, 0, 1)
    assert tuple(found["en", 4])[3:9] == (2, 1, 0, 0, 0, 1)
    assert found["en", 5].redundant == 1


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit(documents, spark.createDataFrame([], LABELS)).count() == 0
