"""Find stretches of a text that repeat themselves over and over, and collapse them.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
the same) that is at least ``max(MIN_WORDS, MIN_REPEATS * q)`` words long and can't be
extended to either side.

Short periods are found by comparing the text with itself at every lag.  Longer ones go by
scale.  At the scale of ``k`` words, which serves the periods above ``k / 2`` and up to
``k``, each stretch of ``k`` words has one hash, and the smallest hash of every window of
``k / 2`` neighbours is a minimizer.  Inside a run these windows repeat at the period's
distance, and so do their minimizers; as ``k`` is no less than the period, equal hashes in
between are impossible.  So each run has two consecutive equal minimizers exactly one
period apart.  Such pairs are the seeds that are extended to whole runs.

All texts of a block are searched at once, with a number of its own between any two of
them, so that no run leaves its text.  Work grows with ``n log n`` of a text's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparsefeat.llm.words import WHITE_SPACE, Alphabet, Block, blocks, mix

#: Words, told apart by case.
CASED = Alphabet.of(WHITE_SPACE, fold_case=False)
MIN_WORDS = 6
MIN_REPEATS = 4
#: Periods up to this one are found by comparing at each lag.
LONGEST_LAG = 16
#: Texts of a batch that are answered together.
ROWS = 2000

RUN = "struct<start: long, length: long, period: long>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every stretch of at least ``least`` true values that nothing extends."""
    # Such a stretch holds a multiple of ``least``; where none of them is true there is no stretch.
    if not same[least - 1::least].any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    turns = np.flatnonzero(np.diff(same.view(np.int8), prepend=0, append=0))
    starts, lengths = turns[::2], turns[1::2] - turns[::2]
    long = lengths >= least
    return starts[long], lengths[long]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of a window of ``width`` neighbours."""
    least = _smallest(hashes, width)
    # A place is a minimizer if the largest of its windows' smallest hashes is its own.
    border = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(~_smallest(~np.r_[border, least, border], width) == hashes)


def _seeds(hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of consecutive equal minimizers that lie above ``k / 2`` and up to ``k`` apart."""
    at = _minimizers(hashes, k // 2)
    at = at[np.argsort(hashes[at], kind="stable")]
    apart = np.diff(at)
    near = (hashes[at[1:]] == hashes[at[:-1]]) & (apart > k // 2) & (apart <= k)
    at, apart = at[:-1][near], apart[near]
    # Seeds of one distance that reach each other lie in the same run; the first of them will do.
    order = np.lexsort((at, apart))
    at, apart = at[order], apart[order]
    first = np.ones(len(at), dtype=bool)
    first[1:] = (np.diff(apart) != 0) | (np.diff(at) > k)
    return at[first], apart[first]


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """From ``at`` on, how many words in the direction of ``step`` equal the one ``lag`` later."""
    last = len(words) - lag if step > 0 else -1
    reached, size = 0, 64
    while at != last:
        to = min(at + size, last) if step > 0 else max(at - size, last)
        here = words[at:to] if step > 0 else words[to + 1:at + 1][::-1]
        there = words[at + lag:to + lag] if step > 0 else words[to + 1 + lag:at + 1 + lag][::-1]
        differ = np.flatnonzero(here != there)
        if len(differ):
            return reached + int(differ[0])
        reached, at, size = reached + len(here), to, size * 2
    return reached


def find_runs(words: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``words``, by start and then period.

    ``words`` are 64-bit hashes; ``longest`` is the length of the longest text among them.
    """
    longest = len(words) if longest is None else longest
    starts, lengths, periods = [], [], []
    for lag in range(1, min(LONGEST_LAG, longest // MIN_REPEATS) + 1):
        at, n = _stretches(words[lag:] == words[:-lag], max(MIN_WORDS, MIN_REPEATS * lag) - lag)
        starts.append(at)
        lengths.append(n + lag)
        periods.append(np.full(len(at), lag))
    hashes, k = words, 1
    while MIN_REPEATS * (k // 2 + 1) <= longest and len(hashes) >= k:
        if k > LONGEST_LAG:
            found = []
            for at, lag in zip(*(x.tolist() for x in _seeds(hashes, k))):
                before = _reach(words, at - 1, lag, -1) if at else 0
                found.append((at - before, before + _reach(words, at, lag, 1) + lag, lag))
            found = np.array([f for f in found if f[1] >= MIN_REPEATS * f[2]], dtype=np.int64).reshape(-1, 3)
            starts.append(found[:, 0])
            lengths.append(found[:, 1])
            periods.append(found[:, 2])
        if len(hashes) <= k:
            break
        hashes = mix(hashes[:-k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:])  # of twice as many words
        k *= 2
    if not starts:
        return (np.empty(0, np.int64),) * 3
    start, length, period = (np.concatenate(x).astype(np.int64) for x in (starts, lengths, periods))
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A multiple of a run's period gives the same stretch again.
    once = np.ones(len(start), dtype=bool)
    once[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[once], length[once], period[once]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _separated(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's words with a number of its own behind each text, and where each text begins."""
    n = len(block)
    words = np.insert(block.hashes, block.bounds[1:], mix(np.arange(n, dtype=np.uint64) + np.uint64(0xC0FFEE << 32)))
    return words, block.bounds[:-1] + np.arange(n)


def _kept_text(block: Block, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and lengths of the texts whose kept words are joined by one space each."""
    kept = np.flatnonzero(~dropped)
    counts = np.diff(np.searchsorted(kept, block.bounds))
    last = np.zeros(len(kept), dtype=bool)
    last[np.cumsum(counts)[counts > 0] - 1] = True
    # The byte behind a word is white space, and there is one unless the text ends with the word.
    ends = block.ends[kept] + ~last
    marks = np.zeros(len(block.data) + 1, dtype=np.int8)
    marks[block.starts[kept]] += 1
    marks[ends] -= 1
    inside = np.cumsum(marks[:-1], dtype=np.int8).view(bool)
    data = block.data.copy()
    data[block.ends[kept[~last]]] = 0x20
    sizes = np.bincount(np.repeat(np.arange(len(block)), counts), weights=ends - block.starts[kept],
                        minlength=len(block)).astype(np.int64)
    return data[inside], sizes


def _answers(texts: pa.Array) -> Iterator[pa.StructArray]:
    for block in blocks(texts, CASED):
        words, begins = _separated(block)
        start, length, period = find_runs(words, int(np.diff(block.bounds).max(initial=0)))
        owner = np.searchsorted(begins, start, side="right") - 1
        # Words behind the first period of a run are dropped.
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, start + period, 1)
        np.subtract.at(change, start + length, 1)
        covered = np.cumsum(change[:-1]) > 0
        data, sizes = _kept_text(block, np.delete(covered, begins + np.diff(block.bounds)))
        text = pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(np.r_[0, np.cumsum(sizes)]), pa.py_buffer(data))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - begins[owner], length, period)], fields=list(_RUN))
        offsets = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
        yield pa.StructArray.from_arrays(
            [pa.array(np.diff(block.bounds), pa.int64()), pa.ListArray.from_arrays(offsets, runs), text.cast(pa.string())],
            ["n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` (``doc_id``, ``text``) with its runs and its text without their repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start``, counted in words from 0, ``length``
    and ``period``, by start and then period) and ``collapsed``: the words that no run holds
    behind its first period, joined by one space.  Words are what stands between white space,
    told apart by case and by 64-bit hashes.  A null, empty or blank text has no words, no
    runs and an empty ``collapsed``.  Repeated rows are answered alike, ids may be null, and
    other columns are ignored.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                row = 0
                for answer in _answers(part.column("text")):
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(row, len(answer)), *answer.flatten()],
                                                     ["doc_id", "n_words", "runs", "collapsed"])
                    row += len(answer)

    return documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        collapsed, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")
