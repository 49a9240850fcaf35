"""Near copies by minimum hashes: one permutation, optimal densification, banded buckets.

One hash function deals a set's n-grams to bins, and each bin keeps its smallest hash.  A
bin without an n-gram takes over the value of another, picked by a hash of the bin and the
number of the attempt, which is the same for all sets.  Two bins of like sets agree with
the probability of the sets' similarity.  Bins are read in bands; sets that agree in a
whole band share a bucket.  In a bucket every set is a candidate for its centre only, and
:mod:`sparsefeat.llm.shingles` confirms candidates by their full sets.

With 40 bands of 8 bins, two sets at the similarity of 0.85 share no bucket with a
probability of 3 in a million, and fewer if they are more alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import run_dir
from sparsefeat.operators.joins import with_row_key
from sparsefeat.llm.shingles import Sets, group_alike
from sparsefeat.llm.words import mix

BANDS = 40
BINS_PER_BAND = 8
#: How often an empty bin looks for a filled one at random places.
ATTEMPTS = 1000
_BINS = np.arange(BANDS * BINS_PER_BAND, dtype=np.uint64)
_DONORS = (mix(mix(_BINS + np.uint64(1)) + np.arange(ATTEMPTS, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15))
           % np.uint64(len(_BINS))).astype(np.int64)


def minimum_hashes(sets: Sets) -> np.ndarray:
    """The smallest hash in each bin of every set that isn't empty, as one row for each; no bin stays empty."""
    n = np.uint64(len(_BINS))
    rows = np.cumsum(sets.sizes() > 0)[sets.owners()] - 1
    # Bins are ranges of hashes, so the first of a set's sorted hashes in a range is its smallest.
    at = rows * len(_BINS) + (((sets.ngrams >> np.uint64(32)) * n) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(at), dtype=bool)
    np.not_equal(at[1:], at[:-1], out=first[1:])
    found = np.zeros((sets.sizes() > 0).sum() * len(_BINS), dtype=np.uint64)
    filled = np.zeros(len(found), dtype=bool)
    found[at[first]], filled[at[first]] = sets.ngrams[first], True
    empty = np.flatnonzero(~filled)
    for attempt in range(ATTEMPTS):
        if not len(empty):
            break
        place = empty % len(_BINS)
        donors = empty - place + _DONORS[attempt, place]
        hit = filled[donors]
        found[empty[hit]] = found[donors[hit]]
        empty = empty[~hit]
    if len(empty):  # in sets of very few n-grams; the next filled bin of the set will do
        known = np.flatnonzero(filled)
        after = np.searchsorted(known, empty)
        beyond = (after == len(known)) | (known[after % len(known)] // len(_BINS) != empty // len(_BINS))
        after[beyond] = np.searchsorted(known, empty[beyond] // len(_BINS) * len(_BINS))
        found[empty] = found[known[after]]
    return found.reshape(-1, len(_BINS))


def band_keys(sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """One number for each band of every set's minimum hashes."""
    keys = mix(mix(minimum_hashes(sets) + _BINS).reshape(-1, BANDS, BINS_PER_BAND).sum(axis=2))
    return keys.ravel(), (sets.sizes() > 0) * BANDS


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each row of ``documents`` with its group of near copies, and whether it is the one to keep.

    Documents whose sets of ``width``-word n-grams have ``percent`` of all their n-grams in
    common are linked.  Returns ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id``, the smallest ``doc_id`` that links lead to, its own included, and
    ``kept``: whether the row has that id.

    Words are what stands between white space, with A-Z in lower case; a text of fewer words
    than an n-gram takes is one n-gram.  A null text or one without words has an empty set
    and is linked with nothing.  Repeated rows are in the same group and all marked alike.  A
    row without an id is grouped like any other; if no row of its group has an id,
    ``component_id`` and ``kept`` are null.  Other columns are ignored.
    """
    rows = with_row_key(documents.select("doc_id", "text"), "row")
    folder = run_dir(documents.sparkSession, "minimum-hashes")
    return group_alike(rows, width, percent, band_keys, folder).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
