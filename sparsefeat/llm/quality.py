"""Supervised subword embeddings that score how fit a text is for training.

Every word and every character n-gram of a text is hashed to a learned vector; the
text is the average of its vectors, and a softmax over two classes gives the score.
The model is fitted by stochastic gradient descent in NumPy on a bounded sample of
labelled rows.  Scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.llm.common import labelled_sample
from sparsefeat.llm.words import Alphabet, Block, WHITE_SPACE, blocks

#: Case carries information about quality, so words keep it.
WORDS = Alphabet.of(WHITE_SPACE, fold_case=False)
GRAMS = (3, 4)
#: The bucket that stands for "the same word again".
REPETITION = 0


@dataclass(frozen=True)
class Settings:
    buckets: int = 1 << 17
    dimensions: int = 8
    epochs: int = 4
    rate: float = 0.5
    max_rows: int = 5000
    seed: int = 7


def _features(block: Block, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of the words, then of each n-gram length, with the texts' bounds in them.

    A word that stands right after the same word of its text counts as the marker of a
    repetition instead.  An n-gram may begin or end with white space, which marks
    the edge of a word, but has none inside; it never reaches into the next text.
    """
    last = np.uint64(buckets - 1)
    words = (block.hashes & last).astype(np.int32)
    again = np.r_[False, block.hashes[1:] == block.hashes[:-1]][:len(words)]
    starts = block.bounds[:-1]
    again[starts[starts < len(words)]] = False
    words[again] = REPETITION
    yield words, block.bounds
    data = np.where(WORDS.is_word[block.data], block.data, np.uint8(32)).astype(np.uint32)
    space = data == 32
    code = data.copy()
    inner = np.zeros(len(data), dtype=bool)
    for n in range(2, max(GRAMS) + 1):
        if n > len(data):
            break
        code = code[:-1] * np.uint32(0x01000193) ^ data[n - 1:]
        if n > 2:
            inner = inner[:-1] | space[n - 2:-1]
        else:
            inner = inner[:-1]
        if n not in GRAMS:
            continue
        whole = ~inner
        for edge in block.offsets[1:-1]:
            whole[max(0, edge - n + 1):edge] = False
        at = np.flatnonzero(whole)
        grams = code[at] * np.uint32(0x9E3779B1)
        yield ((grams ^ (grams >> np.uint32(15))) & np.uint32(last)).astype(np.int32), \
            np.searchsorted(at, block.offsets)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0.0, np.cumsum(values, dtype=np.float64)]
    return total[bounds[1:]] - total[bounds[:-1]]


def _bags(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for block in blocks(batch.column("text"), WORDS):
            kinds = list(_features(block, buckets))
            for i in range(len(block)):
                found.append(np.unique(np.concatenate([f[b[i]:b[i + 1]] for f, b in kinds]),
                                       return_counts=True))
        ends = np.r_[0, np.cumsum([len(f) for f, _ in found], dtype=np.int64)].astype(np.int32)
        joined = [np.concatenate(x) if found else np.empty(0)
                  for x in (*zip(*found),)] or [np.empty(0), np.empty(0)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"),
             pa.ListArray.from_arrays(ends, joined[0].astype(np.int32)),
             pa.ListArray.from_arrays(ends, joined[1].astype(np.int32))],
            ["doc_id", "label", "features", "counts"])


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
          settings: Settings) -> tuple[np.ndarray, float]:
    """Fit the vectors and the softmax; return each bucket's pull towards class 1 and the bias.

    The score depends on a vector only through its product with the difference of
    the two class weights, so that product is all that scoring has to know.
    """
    rng = np.random.default_rng(settings.seed)
    vectors = rng.uniform(-1, 1, (settings.buckets, settings.dimensions)).astype(np.float32)
    vectors /= settings.dimensions
    classes = rng.normal(0, 0.5, (settings.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    steps, at = max(1, settings.epochs * len(bags)), 0
    for _ in range(settings.epochs):
        for i in rng.permutation(len(bags)):
            features, weights = bags[i]
            rate, at = settings.rate * (1 - at / steps), at + 1
            if not len(features):
                continue
            mean = weights @ vectors[features]
            logits = mean @ classes + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[int(labels[i])] -= 1
            pull = classes @ error
            classes -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # Features that make up little of a text still have to move: scale by the largest share.
            vectors[features] -= rate * np.outer(weights / weights.max(), pull)
    return (vectors @ (classes[:, 1] - classes[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def fit(documents: DataFrame, labels: DataFrame, usable: Column,
        settings: Settings = Settings()) -> tuple[np.ndarray, float]:
    """Train on at most ``settings.max_rows`` rows of ``labels`` that ``usable`` allows.

    Without any labelled row the model gives every text the score 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", usable, settings.max_rows)
    buckets = settings.buckets
    rows = (sample.mapInArrow(lambda batches: _bags(batches, buckets),
                              "doc_id long, label double, features array<int>, counts array<int>")
            .toArrow().sort_by("doc_id"))
    bags = []
    for features, counts in zip(rows["features"], rows["counts"]):
        counts = counts.values.to_numpy().astype(np.float32)
        bags.append((features.values.to_numpy(), counts / max(counts.sum(), 1)))
    if not bags:
        return np.zeros(buckets, dtype=np.float32), 0.0
    return train(bags, rows["label"].to_numpy(), settings)


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Give every row of ``documents`` the probability of class 1 as ``(doc_id, score)``.

    A null or empty text has no features and gets the score that the bias alone
    gives.  Repeated rows are scored alike, columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    pulls, bias = documents.sparkSession.sparkContext.broadcast(model[0]), model[1]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pulls.value
        for batch in batches:
            out = np.empty(batch.num_rows)
            for block in blocks(batch.column("text"), WORDS):
                total, n = np.zeros(len(block)), np.zeros(len(block))
                for features, bounds in _features(block, len(table)):
                    total += _sums(table[features], bounds)
                    n += np.diff(bounds)
                logit = total / np.maximum(n, 1) + bias
                out[block.first:block.first + len(block)] = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out)],
                                             ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double")
