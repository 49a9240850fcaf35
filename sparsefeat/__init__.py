"""Sparse categorical features and click prediction on Spark.

The package turns click logs (raw delimited lines or structured tables) into
labelled sparse vectors, by one-hot encoding against a dictionary or by MD5
feature hashing, trains a binary logistic regression by full-batch gradient
descent, and scores and evaluates models with log loss.  Every step is a
DataFrame job: the heavy work runs in Spark executors and only model weights
and scalars ever reach the Python process.

Layout:
    functions   column expressions (hash buckets, log loss, vectors, parsing)
    sources     readers that shape input tables into observations
    operators   DataFrame operators (splits, dictionaries, encoders, trainer)
    plans       end-to-end jobs over a folder of input tables
    streaming   Structured Streaming versions of the ingestion and scoring jobs
"""

__version__ = "0.1.0"
