"""Spreading CPU-heavy work over the cluster's cores.

Parsing JSON costs far more per byte than reading it.  When raw input arrives
in fewer splits than the session has cores (a few large files), the rows are
redistributed round-robin before the parse; input that already has enough
splits, as many files on a cluster do, is left as it is, so no shuffle is
added at scale.

Stored tables are packed tightly, so a file can hold far more rows than a task
can keep in memory while it groups them.  ``gathered`` spreads them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: Bytes of the stored input, as far as its columns are used, that one task groups.
PART_BYTES = 2 << 20


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, in parts that stay the same size however much data there is."""
    expected = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    known = expected if expected < 1 << 50 else 0  # rows that don't come from files have no known size
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, known // PART_BYTES), *keys)
