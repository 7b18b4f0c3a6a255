"""Helpers that read settings from the caller's SparkSession.

Intermediate tables and job outputs that must survive a lost executor are
written under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from relgraph.sources.folders import remove_own_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When a local-mode session names none (tests, a laptop), a fresh folder is
    made and set, so later ``DataFrame.checkpoint`` calls work too.  A cluster
    session must name a folder every executor shares; a machine-local folder
    would be lost with its machine, so that case is an error.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_SETTING} is not set; name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="relgraph-checkpoint-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/relgraph-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the written rows, so a lost executor repeats only its own reads.
    """
    return _written(df, scratch_path(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and returned with a short plan, for results that several later steps read.

    Written as compressed columns and not held in memory; Spark knows the size of what it reads back and joins accordingly.
    """
    return stored(df, "step")


#: About how many rows a task holds at most where rows are dealt out by their number.
ROWS_A_TASK = 500_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` of about ``rows`` rows, shuffled by ``keys`` into as many tasks as it takes for none to hold very many.

    For aggregations whose groups are about as many as their rows: these gain nothing from aggregating before the shuffle, and
    the memory of a task would grow with the table.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, -(-rows // ROWS_A_TASK)), *keys)


class Workspace:
    """Intermediate tables of one operation, removed together at the end of a ``with`` block.

    What the block returns must be stored outside it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.count = spark, scratch_path(spark, name), 0
        self.latest: dict[str, str] = {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stored``, in this workspace."""
        self.count += 1
        return _written(df, f"{self.root}/{self.count}-{name}")

    def renewed(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stored``, for a table that takes the place of the last one renewed under this name, which is removed."""
        new = self.stored(df, name)
        if name in self.latest:
            remove_own_folder(self.spark, self.latest[name])
        self.latest[name] = f"{self.root}/{self.count}-{name}"
        return new

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *failure) -> None:
        remove_own_folder(self.spark, self.root)
