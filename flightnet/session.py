"""Session-level helpers: where iterative jobs may cut their lineage.

Iterative graph jobs (trip search, connected components) and the loaders
materialise intermediate results so that a lost executor only costs one
round, never the whole chain. They write into the reliable folder the
cluster names in ``spark.checkpoint.dir``; the library never invents a
machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Up to this many short rows are sent to every task, so that a large table joined with them stays in place.
FEW_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises if none is configured: a machine-local fallback would break as
    soon as an executor is lost on a real cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "folder to cut lineage (set it on the session or the cluster)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to a fresh scratch folder and reading it again.

    Unlike a checkpoint, this gives Spark the true size again. Where a table is joined with
    itself round after round, checkpoints carry estimates along that are squared each time,
    until planning takes longer than the work.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(df: DataFrame, n_rows: int) -> DataFrame:
    """``df`` of at most ``n_rows`` short rows, to be sent to every task if those are few.

    For the codes that a search goes on from: what a checkpoint tells Spark of their size is
    far too much, and the whole graph would be shuffled for a handful of them.
    """
    return F.broadcast(df) if n_rows <= FEW_ROWS else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all shuffle partitions of the session.

    For rows that the next step holds in memory, as distinct values are. Adaptive execution
    would merge partitions by their compressed size, a small part of what they take there.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
