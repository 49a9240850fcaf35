"""Session-level settings the jobs read: shared folders and size limits.

All folders come from the session so that a cluster can point them at shared
storage.  ``spark.checkpoint.dir`` is where lineage is cut; job outputs go to
``sparsefeat.output.dir`` when it is set, else to a folder beside the
checkpoints.  Without either setting, both fall back to folders under the
session's ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "sparsefeat.output.dir"
BROADCAST_ROWS_KEY = "sparsefeat.broadcast.maxRows"

# A dimension table is broadcast only when its row count is at most this.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registered with the context.

    ``spark.checkpoint.dir`` names it; when that is unset, a folder under the
    session's table warehouse (``spark.sql.warehouse.dir``) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/sparsefeat-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/") + "/sparsefeat-tables"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    An existing path is never replaced: jobs write into fresh run folders.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned input over the cluster before heavy per-row work.

    A scan of a few large files can yield fewer partitions than there are
    cores; then the rows are redistributed round-robin.  A scan that already
    has at least one partition per core is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
