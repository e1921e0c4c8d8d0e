"""Row numbers that tie derived tables to the rows of a stored table.

A document id may be missing or repeated, so operators that mark single rows for
removal number them first. The numbers of a table read from files depend only on
its files and on the session's split size: every scan gives the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = "_row_number"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` (read from files) with a unique number for each row."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not use, in whatever letter case."""
    name, taken = ROW, {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose numbers are in ``dropped``, with the columns of ``docs``.

    The numbers grow with the documents, so they are merged with them, never broadcast.
    """
    row = free_name(docs)
    gone = dropped.select(F.col(ROW).alias(row)).hint("merge")
    return docs.withColumn(row, F.monotonically_increasing_id()).join(gone, row, "left_anti").drop(row)
