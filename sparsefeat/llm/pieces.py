"""Encode texts into subword pieces of a SentencePiece model, and decode them again.

An Aho-Corasick automaton over all pieces reads a text once.  At each position it
reports every piece that ends there, and the Viterbi step keeps the best-scored way
to get there.  Characters that no piece covers are spelled in byte pieces, so
decoding gives back exactly the encoded text.

The scores are those stored in the model file; the result is what a unigram encoder
gives for them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The mark that stands for a space in pieces.
SPACE = "▁"
#: A character without a piece costs so much more than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Encoded words that a worker keeps; words repeat far more often than they change.
KEPT_WORDS = 600_000
#: Longer words are encoded anew each time, so that what a worker keeps is bounded.
LONGEST_KEPT = 40
#: Marks a step over one character that is spelled in bytes.
_SPELLED = (-1, 1, 0.0)


@dataclass(frozen=True)
class Vocabulary:
    """The pieces that may occur in texts, with spaces as spaces, and the ids of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    bytes_: list[int]

    @staticmethod
    def load(spark: SparkSession, path: str) -> Vocabulary:
        """Read a model file from wherever Spark can read; it needs to have byte pieces."""
        content = spark.read.format("binaryFile").load(path).select("content").first()[0]
        model = sentencepiece.SentencePieceProcessor(model_proto=bytes(content))
        ids = range(model.get_piece_size())
        spelled = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        if len(spelled) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        return Vocabulary({model.id_to_piece(i).replace(SPACE, " "): (i, model.get_score(i))
                           for i in ids if not (model.is_byte(i) or model.is_control(i)
                                                or model.is_unknown(i) or model.is_unused(i))},
                          [spelled[b] for b in range(256)])


class Encoder:
    """Encodes one text at a time; build one for each worker process."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._bytes = vocabulary.bytes_
        self._single = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, (number, score) in vocabulary.pieces.items():
            self._automaton.add_word(piece, (number, len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(s for _, s in vocabulary.pieces.values()) - UNKNOWN_PENALTY
        # No piece reaches over the end of a word, so that each word has its own best path.
        apart = not any(re.search("[^ ] ", piece) for piece in vocabulary.pieces)
        self._words = re.compile(" *[^ ]+| +" if apart else "(?s).+")
        self._kept: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Piece ids as 32-bit integers; a space is put before the text, as models expect it."""
        words = self._words.findall(" " + text)
        if len(self._kept) > KEPT_WORDS:
            self._kept.clear()
        new = set(words).difference(self._kept)
        for word in new:
            self._kept[word] = array("i", self.best_path(word)).tobytes()
        encoded = b"".join(map(self._kept.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self._kept[word]
        return encoded

    def best_path(self, word: str) -> list[int]:
        """Ids of the best-scored way to cut ``word`` into pieces, in one pass over it."""
        n = len(word)
        best, back = [0.0] + [-np.inf] * n, [(0, 1)] * (n + 1)
        # Characters without a piece, from the last to the first.
        lone = [] if self._single.issuperset(word) else [
            i for i in range(n - 1, -1, -1) if word[i] not in self._single]
        for end, found in self._automaton.iter(word):
            if lone and lone[-1] < end:
                self._spell(lone, end, best, back)
            end += 1
            score = found[2] + best[end - found[1]]
            if score > best[end]:
                best[end], back[end] = score, found
        if lone:
            self._spell(lone, n, best, back)
        ids: list[int] = []
        while n:
            found = back[n]
            if found is _SPELLED:
                ids += [self._bytes[b] for b in reversed(word[n - 1].encode("utf-8", "surrogatepass"))]
            else:
                ids.append(found[0])
            n -= found[1]
        return ids[::-1]

    def _spell(self, lone: list[int], before: int, best: list, back: list) -> None:
        """Step over the characters before ``before`` that have no piece and take them off ``lone``."""
        while lone and lone[-1] < before:
            at = lone.pop()
            if best[at] + self._unknown > best[at + 1]:
                best[at + 1], back[at + 1] = best[at] + self._unknown, _SPELLED


class Decoder:
    """Turns piece ids back into the text that they were made from."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        spelled = {number: piece.encode() for piece, (number, _) in vocabulary.pieces.items()}
        spelled |= {number: bytes([b]) for b, number in enumerate(vocabulary.bytes_)}
        self._spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self._spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document's pieces as ``(doc_id, pieces, same_text, n_pieces)``; other columns are ignored.

    ``same_text`` tells whether the pieces, decoded, give the document's text again.  A
    null text has null pieces, which stand for it.  An empty text has the one piece of
    the space that is put before every text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column("text").to_pylist()
                ids = [None if t is None else encoder.encode(t) for t in texts]
                same = [t is None or decoder.decode(array("i", x)) == t for t, x in zip(texts, ids)]
                ends = np.cumsum([0, *(len(x or b"") // 4 for x in ids)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(x or b"" for x in ids), np.int32)),
                    mask=pa.array([x is None for x in ids]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pieces, pa.array(same, pa.bool_())],
                                                 ["doc_id", "pieces", "same_text"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encoded, "doc_id long, pieces array<int>, same_text boolean")
            .withColumn("n_pieces", F.when(F.col("pieces").isNotNull(), F.size("pieces"))))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The texts of encoded documents as ``(doc_id, text)``; null pieces give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            texts = [None if ids.as_py() is None else decoder.decode(ids.as_py())
                     for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decoded, "doc_id long, text string")
