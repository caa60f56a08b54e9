"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that cut lineage or keep tables between steps write under the folder
named by ``spark.checkpoint.dir`` (or the one set with ``setCheckpointDir``).
That folder must be shared storage on a cluster.  Only a local-mode session
without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: A table kept between steps has at most so many files for each core of the cluster, or one for so many bytes if that is more.
FILES_PER_CORE = 3
FILE_BYTES = 64 << 20


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cadenza-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at shared storage that every executor can reach"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable; a no-op when a folder is set."""
    checkpoint_root(spark)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint root and read back.

    Later steps read the files: a lost executor costs no recomputation of what
    came before, every reader sees the same rows, and adaptive execution knows
    the true size.  Small tables don't end up as very many tiny files; of large
    ones, each task computes and writes a part whose size stays the same however
    much data there is, going by what the optimizer expects.
    """
    path = fresh_dir(df.sparkSession, label)
    expected = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    files = max(FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, min(expected // FILE_BYTES, 1 << 30))
    df.coalesce(files).write.parquet(path)
    kept = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[kept] = path
    return kept


#: Where the tables lie that ``stored`` wrote in this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def forget(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned; nothing may read them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
