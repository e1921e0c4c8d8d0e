"""Distribution helpers: intermediate tables on shared storage and partitioning."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marquee.catalog import checkpoint_root

#: Rows that one task groups by mostly distinct keys: more rows make more tasks, not larger ones.
TASK_ROWS = 500_000

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Folders of the working tables to delete, for each block of working_tables that this thread has open.
_open_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("open_blocks", default=())


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes within this block when it ends.

    Only tables written with ``keep=True`` may be read afterwards; they belong to the block around this one, if any.
    """
    own: list[str] = []
    around = _open_blocks.set((*_open_blocks.get(), own))
    try:
        yield
    finally:
        _open_blocks.reset(around)
        context = spark.sparkContext
        for folder in own:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, keep: bool = False, folders: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    With ``folders``, each value of that column gets a folder of its own.

    Later uses read the written rows instead of recomputing them, a lost executor
    cannot take them away, and Spark knows their size in bytes when it picks a join.
    The shuffle files of the computation are removed once the rows are written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    blocks = _open_blocks.get()
    for block in blocks[: len(blocks) - keep][-1:]:
        block.append(path)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path, partitionBy=folders)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def tasks_for(rows: float) -> int:
    """How many tasks group ``rows`` rows whose keys are mostly distinct."""
    return max(1, math.ceil(rows / TASK_ROWS))


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df``, found in tasks that each hold a bounded number of rows.

    Spark's own ``distinct`` first groups the rows of each file split, which takes memory
    in proportion to the split and saves nothing where few rows are equal.
    """
    return df.repartition(tasks_for(df.count()), *df.columns).distinct()


def hash_partitioned(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into ``partitions`` parts; unchanged when not asked for."""
    if not partitions:
        return df
    return df.repartition(int(partitions), *keys)
