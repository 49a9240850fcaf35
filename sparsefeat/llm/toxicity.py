"""Toxicity scores from weak supervision: many rough voters teach one linear classifier.

Lexicon and pattern voters look at a text and say whether it seems toxic to them.
A generative model estimates how often each voter fires on toxic and on clean
texts and how far voters repeat each other, and turns their votes into a
probability for each text of a bounded sample.  A sparse linear classifier over the
texts' words then learns from these probabilities, and scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.llm.common import labelled_sample
from sparsefeat.llm.words import ALPHANUMERIC, Block, blocks, mix

#: Abusive words by the kind of insult, in English, French, German and Spanish.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb imbecile fool crétin débile imbécile "
                 "dummkopf trottel blöd idiota imbécil estúpido tonto",
    "contempt": "loser losers pathetic worthless clown useless minable clochard versager "
                "wertlos erbärmlich patético inútil perdedor payaso",
    "disgust": "disgusting trash scum garbage filth vermin dégoûtant ordure abschaum dreck "
               "widerlich asqueroso basura escoria",
    "profanity": "bastard bitch crap damn fuck fucking shit asshole connard merde putain salope "
                 "arschloch scheiße hurensohn cabrón mierda puta",
    "hatred": "hate despise loathe subhuman inferior hais méprise hasse verachte odio desprecio",
}
#: Two words in a row that make a threat or aim an insult at the reader.
PHRASES = {
    "threat": "kill you|hurt you|kill yourself|te tuer|dich umbringen|te mataré",
    "address": "you idiot|you moron|you loser|you clown|you scum|du idiot|espèce de|eres un",
}
#: Words with endings of every kind are told by so many of their first bytes.
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class Settings:
    max_rows: int = 5000
    mined_voters: int = 100   # at most so many words and stems from labelled texts vote as well
    least_texts: int = 5      # a feature is learned if it stands in so many sample texts
    penalty: float = 3e-4     # of the sum of absolute weights
    steps: int = 300


@dataclass(frozen=True)
class Classifier:
    """Weights of the words and stems that matter, by their sorted hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _hashes(words: list[str]) -> np.ndarray:
    return next(blocks(pa.array([" ".join(words)]), ALPHANUMERIC)).hashes


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags)]
    return total[bounds[1:]] - total[bounds[:-1]]


def _features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words, then of the stems of each length, with the places of their words."""
    yield block.hashes, np.arange(len(block.hashes))
    stem, at = np.zeros(len(block.hashes), dtype=np.uint64), np.arange(len(block.hashes))
    length = block.ends - block.starts
    for n in range(max(STEMS)):
        stem, at = stem[length[at] > n], at[length[at] > n]
        byte = ALPHANUMERIC.folded[block.data[block.starts[at] + n]]
        stem = stem << np.uint64(8) | byte.astype(np.uint64)
        if n + 1 in STEMS:
            yield mix(stem + np.uint64((n + 1) << 56)), at


def votes(block: Block) -> np.ndarray:
    """One row for each text, one column for each built-in voter: 1 where it fires."""
    out = np.zeros((len(block), len(LEXICONS) + len(PHRASES) + 1), dtype=np.int8)
    text_of = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    for j, words in enumerate(LEXICONS.values()):
        out[:, j] = _per_text(np.isin(block.hashes, _hashes(words.split())), block.bounds) > 0
    for j, phrases in enumerate(PHRASES.values(), len(LEXICONS)):
        for phrase in phrases.split("|"):
            first, second = _hashes(phrase.split())
            at = np.flatnonzero((block.hashes[:-1] == first) & (block.hashes[1:] == second))
            out[text_of[at[text_of[at] == text_of[at + 1]]], j] = 1
    marks = _per_text(block.data == ord("!"), block.offsets)
    out[:, -1] = marks > 0.1 * np.maximum(np.diff(block.bounds), 1)  # shouting
    return out


def mined_votes(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, n_features: int,
                settings: Settings) -> np.ndarray:
    """Votes of the words and stems that labelled texts show to be toxic more often than not."""
    toxic = np.bincount(columns, labels[rows], n_features)
    precision = toxic / (np.bincount(columns, minlength=n_features) + 1)
    strong = np.flatnonzero((precision > 0.9) & (toxic >= settings.least_texts))
    strong = strong[np.argsort(-toxic[strong], kind="stable")][:settings.mined_voters]
    out = np.zeros((len(labels), len(strong)), dtype=np.int8)
    for j, feature in enumerate(strong):
        out[rows[columns == feature], j] = 1
    return out


def label_model(fired: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability that each text is toxic, given the votes and the share of toxic texts.

    A voter that doesn't fire abstains; the silence of all is itself a vote for a
    clean text.  Expectation maximisation fits how often each vote falls on either
    class.  What voters still have in common within a class is their correlation; votes
    on a text that repeat each other count for correspondingly less.
    """
    fired = np.c_[fired, ~fired.any(axis=1)].astype(np.float64)
    toxic = np.where(fired[:, -1] > 0, 0.02, 0.9)
    for _ in range(rounds):
        rates = [(fired.T @ p + 0.05) / (p.sum() + 1) for p in (1 - toxic, toxic)]
        rest = fired - np.outer(1 - toxic, rates[0]) - np.outer(toxic, rates[1])
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        alike = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        repeats = np.maximum(fired @ alike, 1)  # how many of a text's votes say the same
        gain = (fired / repeats) @ np.log(rates[1] / rates[0])
        toxic = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + gain, -30, 30)))
    return toxic


def incidence(bags: list[np.ndarray], least_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of enough texts, and the (text, feature number) pairs that occur."""
    features = np.concatenate([*bags, np.empty(0, np.uint64)])
    known, at, seen = np.unique(features, return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    number = np.cumsum(seen >= least_texts) - 1
    kept = seen[at] >= least_texts
    return known[seen >= least_texts], rows[kept], number[at[kept]]


def train(known: np.ndarray, rows: np.ndarray, columns: np.ndarray, targets: np.ndarray,
          settings: Settings) -> Classifier:
    """Logistic regression on feature presence with an L1 penalty, by accelerated proximal steps.

    Features are scaled by their spread, so that common ones take no larger steps
    than rare ones.  Those whose first slope is below the penalty would keep a
    weight of zero and are left out from the start.
    """
    n = len(targets)
    mean = float(np.clip(targets.mean(), 1e-3, 1 - 1e-3))
    bias = float(np.log(mean / (1 - mean)))
    share = np.bincount(columns, minlength=len(known)) / n
    scale = 1 / np.sqrt(np.maximum(share * (1 - share), 1e-4))
    slope = scale * (np.bincount(columns, (mean - targets)[rows], len(known)) / n)
    strong = np.abs(slope) > 0.02
    number = np.cumsum(strong) - 1
    known, scale, rows, columns = known[strong], scale[strong], rows[strong[columns]], \
        number[columns[strong[columns]]]
    longest = np.ones(len(known))
    for _ in range(20):  # power iteration: the steepest curvature bounds the step size
        longest = scale * np.bincount(columns, np.bincount(rows, (longest * scale)[columns], n)[rows],
                                      len(known)) / n
        curve = np.linalg.norm(longest)
        longest /= max(curve, 1e-12)
    weights = ahead = np.zeros(len(known))
    rate, momentum = 4 / max(curve, 1.0), 1.0
    for _ in range(settings.steps if len(known) else 0):
        margin = np.bincount(rows, (ahead * scale)[columns], n) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - targets
        step = ahead - rate * scale * np.bincount(columns, error[rows], len(known)) / n
        new = np.sign(step) * np.maximum(np.abs(step) - rate * settings.penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
        bias -= error.mean()
    return Classifier(known[weights != 0], (weights * scale)[weights != 0], float(bias))


def fit(documents: DataFrame, labels: DataFrame, usable: Column,
        settings: Settings = Settings()) -> Classifier:
    """Train on at most ``settings.max_rows`` rows of ``labels`` that ``usable`` allows.

    The given labels set the share of toxic texts and name words that vote; what the
    classifier learns for each text is the label model's probability.
    Without any labelled row every text gets the score 0.5.
    """
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags, fired = [], []
            for block in blocks(batch.column("text"), ALPHANUMERIC):
                fired += votes(block).tolist()
                kinds = [(f, np.searchsorted(at, block.bounds)) for f, at in _features(block)]
                bags += [np.unique(np.concatenate([f[b[i]:b[i + 1]] for f, b in kinds]))
                         .view(np.int64) for i in range(len(block))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(bags, pa.list_(pa.int64())),
                 pa.array(fired, pa.list_(pa.int32()))], ["doc_id", "label", "features", "votes"])

    rows = (labelled_sample(documents, labels, "toxic", usable, settings.max_rows)
            .mapInArrow(seen, "doc_id long, label double, features array<long>, votes array<int>")
            .toArrow().sort_by("doc_id"))
    if not rows.num_rows:
        return Classifier(np.empty(0, np.uint64), np.empty(0), 0.0)
    given = rows["label"].to_numpy()
    known, texts, columns = incidence(
        [f.values.to_numpy().view(np.uint64) for f in rows["features"]], settings.least_texts)
    fired = np.c_[np.array(rows["votes"].to_pylist()),
                  mined_votes(texts, columns, given, len(known), settings)]
    targets = label_model(fired, float(np.clip(given.mean(), 0.001, 0.999)))
    return train(known, texts, columns, targets, settings)


def score(documents: DataFrame, model: Classifier) -> DataFrame:
    """Give every row of ``documents`` its probability of being toxic as ``(doc_id, score)``.

    A null or empty text has no words and gets the score of the bias alone.
    Repeated rows are scored alike, other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text_scores(batch.column("text"), model))],
                ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double")


def keep_below(documents: DataFrame, model: Classifier, cut: float) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores less than ``cut``."""
    names = documents.columns

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mild = text_scores(batch.column(names.index("text")), model) < cut
            yield batch.filter(pa.array(mild))

    return documents.mapInArrow(kept, documents.schema)


def text_scores(texts: pa.Array, model: Classifier) -> np.ndarray:
    """The score of each text of an Arrow column; a feature counts once for each text."""
    margin = np.full(len(texts), model.bias)
    size = max(len(model.features), 1)
    for block in blocks(texts, ALPHANUMERIC):
        once = []
        for features, places in _features(block) if len(model.features) else ():
            at = np.minimum(np.searchsorted(model.features, features), size - 1)
            hit = np.flatnonzero(model.features[at] == features)
            text = np.searchsorted(block.bounds, places[hit], side="right") - 1
            once.append(text * size + at[hit])
        text, feature = np.divmod(np.unique(np.concatenate([*once, np.empty(0, np.int64)])), size)
        margin[block.first:block.first + len(block)] += np.bincount(
            text, model.weights[feature], len(block))
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
