"""Documents with quality labels as sparse categorical and word observations.

Pairs: 0 ``lang``; 1 ``source``; 2 the number of binary digits of ``n_chars``;
3 once per distinct run of the letters a-z in the lower-cased text.  A NULL
gives ``''``; a NULL text gives no word pairs.  The whole text is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def documents_as_observations(documents: DataFrame, labels: DataFrame) -> DataFrame:
    words = F.coalesce(
        F.array_distinct(F.regexp_extract_all(F.lower(F.col("text")), F.lit("[a-z]+"), 0)),
        F.array())
    word_pairs = F.transform(words, lambda w: F.struct(F.lit(3).alias("feature_id"),
                                                       w.alias("value")))
    head = F.array(
        F.struct(F.lit(0).alias("feature_id"), F.coalesce(F.col("lang"), F.lit("")).alias("value")),
        F.struct(F.lit(1).alias("feature_id"), F.coalesce(F.col("source"), F.lit("")).alias("value")),
        F.struct(F.lit(2).alias("feature_id"),
                 F.coalesce(F.length(F.bin(F.col("n_chars"))).cast("string"), F.lit("")).alias("value")))
    docs = documents.select("doc_id", "lang", "source", "n_chars", "text")
    return (docs.join(labels.select("doc_id", F.col("quality").cast("double").alias("label")),
                      "doc_id")
            .select("doc_id", "label", F.concat(head, word_pairs).alias("feats")))
