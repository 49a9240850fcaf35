"""Shaping of the shared tables into observations, on made-up rows."""

import datetime as dt

from sparsefeat.sources.documents import documents_as_observations
from sparsefeat.sources.events import events_as_observations


def test_documents_pairs(spark):
    # Made-up documents for the test.
    docs = spark.createDataFrame(
        [(1, "The cat, the CAT and the hat-trick!", "en", "web", 5),
         (2, None, None, "forum", 0),
         (3, "Ünïcode café", "de", None, None),
         (4, "unlabelled", "en", "web", 10)],
        "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, 1, 0)],
                                   "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: (r.label, [(p.feature_id, p.value) for p in r.feats])
           for r in documents_as_observations(docs, labels).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1][0] == 1.0
    assert got[1][1][:3] == [(0, "en"), (1, "web"), (2, "3")]
    assert sorted(v for f, v in got[1][1] if f == 3) == ["and", "cat", "hat", "the", "trick"]
    assert got[2][1] == [(0, ""), (1, "forum"), (2, "1")]
    assert got[3][1][:3] == [(0, "de"), (1, ""), (2, "")]
    assert sorted(v for f, v in got[3][1] if f == 3) == ["caf", "code", "n"]


def test_events_pairs(spark):
    events = spark.createDataFrame(
        [(7, dt.datetime(2026, 9, 3, 14, 5), 11, "purchase", 12.7, "a=42;b=7"),
         (7, dt.datetime(2026, 9, 3, 14, 5), 11, "purchase", 12.7, "a=42;b=7"),
         (8, dt.datetime(2026, 9, 30, 0, 0), None, None, 4.99, None),
         (9, dt.datetime(2026, 9, 1, 23, 59), 5, "view", None, "none")],
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string")
    rows = events_as_observations(events).collect()
    assert len(rows) == 4
    got = {r.event_id: (r.label, [p.value for p in r.feats]) for r in rows}
    assert got[7] == (1.0, ["11", "14", "3", "42", "12"])
    assert got[8] == (0.0, ["", "0", "30", "", ""])
    assert got[9] == (0.0, ["5", "23", "1", "", ""])
