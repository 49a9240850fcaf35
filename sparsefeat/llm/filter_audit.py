"""How quality filters interact: what each removes in every order of applying them.

Each document is judged by all filters once.  Documents are then only counted by the set of
filters that they fail, which settles every order without another look at the texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparsefeat.config import materialize, run_dir
from sparsefeat.operators.joins import with_row_key
from sparsefeat.llm.term_matrix import dictionary, row_totals, term_matrix
from sparsefeat.operators.joins import lookup_join


@dataclass(frozen=True)
class Filters:
    """When a document fails each filter.

    A: it has fewer than ``words`` words.  B: less than ``distinct`` percent of its words are
    distinct.  C: more than ``capitals`` percent of its characters are among A to Z.  D: it
    holds one of ``symbols``.  E: a document with a smaller id has the same text.
    """

    words: int = 200
    distinct: int = 50
    capitals: int = 3
    symbols: str = "#$%&*|"


def failures(documents: DataFrame, labels: DataFrame, filters: Filters, part: str) -> DataFrame:
    """Number of documents ``n`` by ``part``, labels (``good``, ``toxic``) and the letters of the filters they fail."""
    folder = run_dir(documents.sparkSession, "filter-audit")
    rows = with_row_key(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                         F.coalesce(part, F.lit("")).alias("part")), "row")
    totals = row_totals(term_matrix(rows, dictionary(rows, folder), folder))
    judged = rows.select(
        "row", "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("same"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > filters.capitals * F.length("text")).alias("c"),
        F.col("text").rlike(f"[{re.escape(filters.symbols)}]").alias("d"))
    words, distinct = (F.coalesce(n, F.lit(0)) for n in ("n_words", "n_distinct"))
    failed = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in (
        ("A", words < filters.words), ("B", 100 * distinct < filters.distinct * words), ("C", F.col("c")), ("D", F.col("d")))])
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    marked = lookup_join(judged.join(totals, "row", "left").select("doc_id", "part", "same", failed.alias("fails")),
                         known, ["doc_id"], labels.count(), "left")
    kinds = ["same", "part", "fails", "good", "toxic"]
    # Of the rows with one text only those with the smallest id pass filter E.  They are
    # counted by kind, so that a text on very many rows is never gathered in one task.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    by_kind = (marked.na.fill(False, ["good", "toxic"]).groupBy(*kinds, "doc_id").agg(F.count("*").alias("n"))
               .groupBy(*kinds).agg(F.sum("n").alias("n"), first.alias("first"),
                                    F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless")))
    least = F.min("first.doc_id").over(Window.partitionBy("same"))
    passing = F.col("nameless") + F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    either = F.array(F.struct("fails", passing.alias("n")),
                     F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - passing).alias("n")))
    return (by_kind.select("part", "good", "toxic", either.alias("either"))
            .select("part", "good", "toxic", F.inline("either")).groupBy("part", "good", "toxic", "fails")
            .agg(F.sum("n").alias("n")))


def audit(documents: DataFrame, labels: DataFrame, filters: Filters = Filters(), part: str = "lang") -> DataFrame:
    """What every filter does at every step of all 120 orders, for each ``part`` of ``documents``.

    ``documents`` has ``doc_id``, ``text`` and the column named by ``part``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``.  Returns one row per ``part``, ``filter_order`` and
    ``step`` (from 1), with numbers of documents:

    * ``kept`` after this step, and ``removed`` by it;
    * ``redundant``: failing its filter but removed earlier; ``unique_fails``: failing no other;
    * ``good_lost``, ``toxic_lost``: removed here, and labelled as good quality or as toxic;
    * ``shapley``: removed by this filter, added up over all orders.

    A null text is an empty one, and a null ``part`` an empty string.  Repeated rows count
    each, with equal results.  A row without an id passes filter E and has no labels; of
    repeated labels the largest counts.  An empty table has no parts and gives no rows.
    """
    counts = materialize(failures(documents, labels, filters, part))
    orders = F.lit(["".join(order) for order in permutations("ABCDE")])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .select("*", F.posexplode(F.split("filter_order", "", 5)).alias("step", "letter"))
             .withColumn("before", F.expr("left(filter_order, step)")))
    fails = F.contains("fails", "letter")
    earlier = F.expr("translate(before, fails, '') <> before")

    def number(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    report = steps.groupBy("part", "filter_order", (F.col("step") + 1).alias("step"), "letter").agg(
        number(~fails & ~earlier).alias("kept"), number(fails & ~earlier).alias("removed"),
        number(fails & earlier).alias("redundant"), number(F.col("fails") == F.col("letter")).alias("unique_fails"),
        number(fails & ~earlier & F.col("good")).alias("good_lost"),
        number(fails & ~earlier & F.col("toxic")).alias("toxic_lost"))
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


#: The audit of ``documents`` and ``labels`` with the usual filters, by language.
FILTER_AUDIT_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS part FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
                 min(doc_id) OVER (PARTITION BY text) AS least FROM docs),
judged AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad,
         concat(CASE WHEN len(words) < 200 THEN 'A' ELSE '' END,
                CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END,
                CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END,
                CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END,
                CASE WHEN least < doc_id THEN 'E' ELSE '' END) AS fails
  FROM split LEFT JOIN labels USING (doc_id)),
counts AS (SELECT part, good, bad, fails, count(*) AS n FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order
           FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS before
          FROM orders, range(1, 6) s(step)),
marked AS (SELECT *, contains(fails, letter) AS failing,
                  step > 1 AND translate(before, fails, '') <> before AS earlier FROM counts, steps),
report AS (
  SELECT part, filter_order, step, letter,
         sum(CASE WHEN NOT failing AND NOT earlier THEN n ELSE 0 END) AS kept,
         sum(CASE WHEN failing AND NOT earlier THEN n ELSE 0 END) AS removed,
         sum(CASE WHEN failing AND earlier THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN fails = letter THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN failing AND NOT earlier AND good THEN n ELSE 0 END) AS good_lost,
         sum(CASE WHEN failing AND NOT earlier AND bad THEN n ELSE 0 END) AS toxic_lost
  FROM marked GROUP BY ALL)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed,
       redundant::BIGINT AS redundant, unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost,
       toxic_lost::BIGINT AS toxic_lost, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM report
"""
