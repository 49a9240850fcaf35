"""Find licence notices and identifier tags in texts, and weigh licence expressions.

One Aho-Corasick automaton finds all phrases in a single pass over the words of a
text.  Expressions behind an identifier tag, such as ``MIT OR (Apache-2.0 AND X)``,
are put in order by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsefeat.llm.words import ALPHANUMERIC, text_bytes

#: Phrases whose every place counts, and the label they give.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Phrases that only add a label.
MORE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "public domain": "public-domain",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "cc0": "cc0",
    "mit licence": "mit",
    "apache licence": "apache",
    "bsd licence": "bsd",
    "general public licence": "gpl",
}
TAG = "spdx license identifier"
_TAG = re.compile("(?ai)spdx-license-identifier:")
#: A name may hold dots and colons but doesn't end with one.
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")

#: How far a licence restricts what may be done with a text: 0 not at all, 1 entirely.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "bsl": 0.1,
    "apache": 0.1, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "reserved": 1.0,
}
#: What is said of a licence that isn't listed.
UNLISTED = 0.5
_BINDING = {"or": 1, "and": 2, "with": 3}


def restriction(licence: str) -> float:
    """That of the longest listed name which the licence's own starts with."""
    names = [n for n in RESTRICTION if licence == n or licence.startswith(n + "-")]
    return RESTRICTION[max(names, key=len)] if names else UNLISTED


def evaluate(text: str, at: int = 0) -> tuple[list[str], float, int] | None:
    """The licences that the expression at ``at`` names, how far it restricts and where it ends.

    None if it is malformed.  Other text may follow it.

    Of licences joined by ``or`` the freest may be chosen, those joined by ``and`` all
    hold, and an exception added by ``with`` halves the restriction.
    """
    values: list[float] = []
    pending: list[str] = []
    licences: list[str] = []

    def apply(operator: str) -> bool:
        if len(values) < 2:
            return False
        right, left = values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": left / 2}[operator])
        return True

    operand_due = True
    while found := _TOKEN.match(text, at):
        token = found[1].lower()
        if token == "(" and operand_due:
            pending.append(token)
        elif token == ")" and not operand_due:
            while pending and pending[-1] != "(":
                if not apply(pending.pop()):
                    return None
            if not pending:
                return None
            pending.pop()
        elif token in _BINDING and not operand_due:
            while pending and _BINDING.get(pending[-1], 0) >= _BINDING[token]:
                if not apply(pending.pop()):
                    return None
            pending.append(token)
            operand_due = True
        elif token not in _BINDING and token not in "()" and operand_due:
            if not pending or pending[-1] != "with":
                licences.append(token)
            values.append(restriction(token))
            operand_due = False
        elif not operand_due and token not in _BINDING:
            break  # other text behind the expression
        else:
            return None
        at = found.end()
    while pending:
        if pending[-1] == "(" or not apply(pending.pop()):
            return None
    return (licences, values[0], at) if len(values) == 1 and not operand_due else None


class Scanner:
    """Scans one text at a time; build one for each worker process."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase in (*NOTICES, *MORE_NOTICES, TAG):
            self._automaton.add_word(f" {phrase} ", phrase)
        self._automaton.make_automaton()
        self._plain = bytes(int(ALPHANUMERIC.folded[b]) if ALPHANUMERIC.is_word[b] else 32
                            for b in range(256))

    def _line(self, text: bytes) -> tuple[int, str]:
        words = text.translate(self._plain).split()
        return len(words), b" ".join([b"", *words, b""]).decode("utf-8", "replace")

    @staticmethod
    def _expressions(text: str) -> tuple[list[tuple[list[str], float, int]], str]:
        """What the identifier tags say, and the text without it."""
        expressions, rest, at = [], [], 0
        while tag := _TAG.search(text, at):
            rest.append(text[at:tag.end()])
            at = tag.end()
            if found := evaluate(text, at):
                expressions.append(found)
                at = found[2]
        return expressions, " - ".join([*rest, text[at:]])

    def scan(self, text: bytes) -> dict:
        n_words, line = self._line(text)
        places: list[int] = []
        base: set[str] = set()
        more: set[str] = set()
        score, at, word, tagged = 0.0, 0, 0, False
        for end, phrase in self._automaton.iter(line):
            if phrase == TAG:
                tagged = True
            elif phrase in NOTICES:
                start = end - len(phrase) - 1
                word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
                at = start
                places.append(word)
                base.add(NOTICES[phrase])
            else:
                more.add(MORE_NOTICES[phrase])
        said = base | more
        if tagged:
            expressions, rest = self._expressions(text.decode("utf-8", "replace"))
            more.update(name for names, _, _ in expressions for name in names)
            said = {(NOTICES | MORE_NOTICES)[phrase] for _, phrase in self._automaton.iter(self._line(rest.encode())[1])
                    if phrase != TAG}
            score = max((value for _, value, _ in expressions), default=0.0)
        score = max([score, *map(restriction, said)])
        return {"n_words": n_words, "n_base": len(places), "first_word": min(places, default=None),
                "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | more)), "score": score}


def scan(documents: DataFrame) -> DataFrame:
    """What every document says about its licence, one row for each row of ``documents``.

    ``n_base`` counts the places of ``NOTICES``; ``first_word`` and ``last_word`` are the
    smallest and largest first word of them, or null.  ``labels`` also holds licences
    told by other notices and by identifier tags.  ``score`` is the strongest restriction
    of any notice or whole expression, 0 if there is none.  A null text is an empty one; other columns are ignored.
    """
    fields = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(),
              "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
    schema = pa.schema(list(fields.items()))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_pylist()
            rows = [{"doc_id": ids[i], **scanner.scan(data[offsets[i]:offsets[i + 1]].tobytes())}
                    for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                 "base_labels string, labels string, score double")
