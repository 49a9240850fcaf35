"""Shared stages of the click-log jobs: valid lines, splits, dictionary, encodings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefeat.config import run_dir, write_table
from sparsefeat.operators.block_lookup import Blocks
from sparsefeat.operators.dictionary import Dictionary, distinct_features, fit_dictionary
from sparsefeat.operators.hashing import hash_features
from sparsefeat.operators.onehot import one_hot
from sparsefeat.operators.splits import DEFAULT_SEED, DEFAULT_WEIGHTS, line_key, random_split
from sparsefeat.sources.log_lines import LINE_KEY, parse_records
from sparsefeat.sources.tables import read_table

HASH_BUCKETS = 2**15


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


@dataclass
class SplitLines:
    """Parsed distinct lines of one log with the split of each valid line.

    ``lines`` holds the valid lines, ``invalid`` the others.  ``of`` reads the log
    whenever it is used and builds only the columns in use; ``stored`` parses it once,
    into a table, for jobs that go over it several times.
    """
    parsed: DataFrame

    @classmethod
    def of(cls, log_lines: DataFrame, weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED) -> SplitLines:
        parsed = random_split(parse_records(log_lines), line_key(), weights, seed)
        return cls(parsed.withColumn("split", F.when(F.col("valid"), F.col("split"))))

    @classmethod
    def stored(cls, log_lines: DataFrame) -> SplitLines:
        return cls(write_table(cls.of(log_lines).parsed, run_dir(log_lines.sparkSession, "split-lines")))

    @property
    def lines(self) -> DataFrame:
        return self.parsed.filter(F.col("valid")).drop("valid")

    @property
    def invalid(self) -> DataFrame:
        return self.parsed.filter(~F.col("valid")).drop("valid", "split")

    def split(self, name: str) -> DataFrame:
        return self.lines.filter(F.col("split") == name)

    def train_features(self) -> DataFrame:
        return distinct_features(self.split("train"), LINE_KEY)


def train_dictionary(lines: SplitLines, path: str | None = None) -> Dictionary:
    """Fit the dictionary on the train lines; write it to ``path`` when given."""
    table = fit_dictionary(lines.train_features())
    if path is not None:
        table = write_table(table, path)
    size = table.count()
    return Dictionary(table, size)


def one_hot_lines(lines: DataFrame, dictionary: Dictionary,
                  carry: tuple[str, ...] = ("split", "label"), blocks: Blocks | None = None) -> DataFrame:
    return one_hot(lines, dictionary, LINE_KEY, carry, blocks)


def hashed_lines(lines: DataFrame, num_buckets: int = HASH_BUCKETS,
                 carry: tuple[str, ...] = ("split", "label")) -> DataFrame:
    return hash_features(lines, num_buckets, LINE_KEY, carry)
