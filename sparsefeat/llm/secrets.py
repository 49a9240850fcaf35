"""Scan every version of every file for secrets, each distinct content only once.

A content is known by its SHA-256.  The ledger records which contents were scanned
under which version of the rules and what was found, so a later run scans only pairs
that are new and joins all findings back to every path that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsefeat.config import run_dir, write_table
from sparsefeat.llm.common import salted_join


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long a group of the match has to be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its first line through the matching last one.  If that is missing, the key ends with its
#: base64 lines, which may be indented, quoted or, as in JSON, parted by an escaped line end.
_KEY = (r"""-----BEGIN ([A-Z ]{0,30}PRIVATE KEY)-----(?:(?:[^-]|-(?!----))*+-----END \1-----"""
        r"""|(?:(?:\\[nrt]|[\s>|#*"',;])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/]{20,}+={0,2}"""
        r"""|[A-Za-z0-9+/]++={0,2}(?=[\x20\t"',;+]*+(?:\\[nr]|[\r\n]|\z))))*+)""")

#: Change the version whenever a rule changes: contents are then scanned anew.
RULES_VERSION = "2"
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("pem", _KEY),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"(?:gh[pousr]_|glpat-|xox[abprs]-)[A-Za-z0-9_-]{16,}"),
)
RULES = BASE_RULES + MORE_RULES

_SPAN = "struct<start:int,rank:int,end:int>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where the rule's matches stand in ``text``, counted in characters.

    The texts between the matches and the matches themselves alternate, so adding up
    their lengths gives every position.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("n"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("size"))
    empty = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["n"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["size"] >= rule.least,
                                                F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), add,
                        lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def spans_of(content: Column) -> Column:
    """All secrets in ``content``, by start and then by the order of ``RULES``."""
    return F.array_sort(F.concat(*(_spans(content, rule, i) for i, rule in enumerate(RULES))))


def blob_id(content: Column) -> Column:
    """The address of a content; a null content is an empty one."""
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows ``(blob, rules, spans)`` for the contents that the ledger lacks.

    ``versions`` has ``path``, ``version`` and ``content``.  One version stands for all
    copies of its content, so a content is scanned once however often it occurs.
    """
    known = versions.select("path", "version", blob_id(F.col("content")).alias("blob"))
    first = known.groupBy("blob").agg(F.min(F.struct("path", "version")).alias("first"))
    if ledger is not None:
        first = first.join(ledger.filter(F.col("rules") == RULES_VERSION).select("blob"), "blob", "left_anti")
    first = first.select("blob", F.col("first.path").alias("path"), F.col("first.version").alias("version"))
    contents = versions.select("path", "version", F.coalesce("content", F.lit("")).alias("content"),
                               blob_id(F.col("content")).alias("blob"))
    same = [contents[c].eqNullSafe(first[c]) for c in ("path", "version")]
    unseen = contents.join(first.hint("shuffle_hash"), [contents["blob"] == first["blob"], *same], "left_semi")
    return (unseen.select("blob", spans_of(F.col("content")).alias("spans"))
            .dropDuplicates(["blob"]).select("blob", F.lit(RULES_VERSION).alias("rules"), "spans"))


def find_secrets(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """All secrets of all versions as ``(path, version, spans)``, one row for each input row.

    ``spans`` is sorted by start, then by the order of ``RULES``; each span has
    ``start``, ``end`` (exclusive, in characters) and ``rank``, the rule's number.  Null
    and empty contents have no spans.  What was scanned now is written to a new
    ledger table in the session's output folder.
    """
    scanned = write_table(scan_unseen(versions, ledger), f"{run_dir(versions.sparkSession, 'secrets')}/ledger")
    if ledger is not None:
        scanned = scanned.unionByName(ledger.filter(F.col("rules") == RULES_VERSION))
    findings = scanned.filter(F.size("spans") > 0).select("blob", "spans")
    known = versions.select("path", "version", blob_id(F.col("content")).alias("blob"))
    return salted_join(known, findings, ["blob"], "path").select(
        "path", "version", F.coalesce("spans", F.array().cast(f"array<{_SPAN}>")).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap become one mask."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["out"])
            .otherwise(F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]),
                                F.lit(mask))).alias("out")),
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
