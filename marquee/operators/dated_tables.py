"""Tables partitioned by load date: IngestYear, IngestMonth and IngestDay text columns.

* ``overwrite_table`` replaces the whole table, every day included;
* ``append_day`` adds rows to a day without removing anything;
* ``drop_day`` removes one day if present;
* ``replace_day`` replaces exactly one day and keeps the others, so a rerun of
  the same day never duplicates it, a failed input leaves the old day in place
  and an empty input leaves the day without rows.

Tables are catalog tables in ORC by default. The writers return nothing; read
results back with ``read_table`` or ``read_day``.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import ingest_parts, stamp_columns
from marquee.operators.distribution import materialize
from marquee.schemas import INGEST_COLUMNS

DEFAULT_FORMAT = "orc"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _quoted(table: str) -> str:
    return ".".join(f"`{part.strip('`')}`" for part in table.split("."))


def quoted_table(table: str) -> str:
    """A table name with each part quoted as an identifier."""
    return _quoted(table)


def sql_text(value: str) -> str:
    """A SQL string literal of ``value`` (backslashes and quotes escaped)."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(run_instant) -> str:
    values = ingest_parts(run_instant)
    return ", ".join(f"{name} = '{value}'" for name, value in zip(INGEST_COLUMNS, values))


def stamp_load_date(df: DataFrame, run_instant) -> DataFrame:
    """Add the run instant's zero-padded IngestYear, IngestMonth and IngestDay to every row."""
    return df.withColumns(stamp_columns(run_instant))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_table(spark: SparkSession, df: DataFrame, table: str, run_instant, fmt: str = DEFAULT_FORMAT) -> None:
    """Stamp ``df`` with the run date and replace everything ``table`` held, all days included.

    The new day is written before the other days are dropped, so a run that stops at any
    point loses no stored day that its rows have not replaced. A table with other columns
    is replaced as a whole, once the new rows are computed and stored in the work folder.
    """
    stamped = stamp_load_date(df, run_instant)
    if table_exists(spark, table) and sorted(spark.table(table).dtypes) != sorted(stamped.dtypes):
        writer = materialize(stamped).write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
        writer.partitionBy(*INGEST_COLUMNS).saveAsTable(table)
        return
    replace_day(spark, df, table, run_instant, fmt)
    kept = dict(zip(INGEST_COLUMNS, ingest_parts(run_instant)))
    drop_partitions(spark, table, lambda partition: partition != kept)


def drop_partitions(spark: SparkSession, table: str, unwanted: Callable[[dict[str, str]], bool]) -> None:
    """Drop the partitions of ``table`` whose column values (as text) are ``unwanted``."""
    found = [dict(part.split("=", 1) for part in r.partition.split("/")) for r in spark.sql(f"SHOW PARTITIONS {_quoted(table)}").collect()]
    specs = [", ".join(f"{name} = {sql_text(value)}" for name, value in p.items()) for p in found if unwanted(p)]
    if specs:
        spark.sql(f"ALTER TABLE {_quoted(table)} DROP IF EXISTS " + ", ".join(f"PARTITION ({spec})" for spec in specs))


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace the unpartitioned managed ``table`` with the rows of ``df``, which may read it.

    The rows are written to a new table that then takes the old one's name, so a
    failure while they are computed or written leaves the old table as it was.
    """
    staged = f"{table}_{uuid.uuid4().hex}"
    try:
        df.write.saveAsTable(staged)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(staged)}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(table)}")
    spark.sql(f"ALTER TABLE {_quoted(staged)} RENAME TO {_quoted(table)}")


def append_day(spark: SparkSession, df: DataFrame, table: str, run_instant, fmt: str = DEFAULT_FORMAT) -> None:
    """Stamp ``df`` and add it to its day, creating the table if needed; nothing is removed or merged."""
    (
        stamp_load_date(df, run_instant)
        .write.mode("append")
        .format(fmt)
        .partitionBy(*INGEST_COLUMNS)
        .saveAsTable(table)
    )


def drop_day(spark: SparkSession, table: str, run_instant) -> None:
    """Remove one load day from a managed dated table; an absent day or table is not an error.

    Dropping a managed table's partition deletes its files, so a later append to
    the same day shows only the new rows.
    """
    if not table_exists(spark, table):
        return
    spark.sql(f"ALTER TABLE {_quoted(table)} DROP IF EXISTS PARTITION ({_partition_spec(run_instant)})")


def replace_day(spark: SparkSession, df: DataFrame, table: str, run_instant, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace exactly the run date's day of ``table`` with ``df`` and keep every other day.

    The first load creates the table. Later loads use dynamic partition
    overwrite, which writes the new rows aside and swaps in only the day they
    fill: a failed job leaves the old day in place. Empty input clears the day.
    """
    stamped = stamp_load_date(df, run_instant)
    if not table_exists(spark, table):
        append_day(spark, df, table, run_instant, fmt)
        return
    if stamped.isEmpty():
        drop_day(spark, table, run_instant)
        return
    ordered = stamped.select(*spark.table(table).columns)
    with session_setting(spark, _OVERWRITE_MODE, "dynamic"):
        ordered.write.insertInto(table, overwrite=True)


def delete_rows(spark: SparkSession, table: str, keys: DataFrame, column: str) -> None:
    """Delete the rows of ``table`` whose ``column`` is among ``keys`` (unique values), whatever their day.

    Only days that hold such rows are written anew, each aside before it takes the old
    one's place; days that hold nothing else are dropped. Running it again changes nothing.
    """
    stored, day = spark.table(table), F.concat_ws("-", *INGEST_COLUMNS)
    marked = stored.join(keys.select(column, F.lit(True).alias("_gone")), column, "left").groupBy(day.alias("day"))
    held = marked.agg(F.count(F.lit(1)).alias("rows"), F.count("_gone").alias("gone")).filter("gone > 0").collect()  # a row per day
    emptied = {r.day for r in held if r.gone == r.rows}
    rewritten = [r.day for r in held if r.gone < r.rows]
    if rewritten:
        kept = stored.filter(day.isin(rewritten)).join(keys, column, "left_anti").select(*stored.columns)
        with session_setting(spark, _OVERWRITE_MODE, "dynamic"):
            kept.write.insertInto(table, overwrite=True)
    if emptied:
        drop_partitions(spark, table, lambda partition: "-".join(partition[c] for c in INGEST_COLUMNS) in emptied)


def day_filter(run_instant):
    """Rows of one load day: year, month and day must all match."""
    year, month, day = ingest_parts(run_instant)
    return (F.col("IngestYear") == year) & (F.col("IngestMonth") == month) & (F.col("IngestDay") == day)


def read_day(spark: SparkSession, table: str, run_instant) -> DataFrame:
    """The rows of one load day; the filter prunes every other partition."""
    return spark.table(table).filter(day_filter(run_instant))


def count_days(spark: SparkSession, table: str, days: Iterable) -> DataFrame:
    """Stored rows for each asked load day; a day without rows gets 0."""
    days = list(days)
    asked = spark.createDataFrame([ingest_parts(d) for d in days], list(INGEST_COLUMNS)).distinct()
    wanted = None
    for d in days:
        wanted = day_filter(d) if wanted is None else wanted | day_filter(d)
    stored = spark.table(table)
    if wanted is not None:
        stored = stored.filter(wanted)
    counts = stored.groupBy(*INGEST_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    return asked.join(counts, list(INGEST_COLUMNS), "left").select(
        *INGEST_COLUMNS, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def day_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows per stored load day."""
    return spark.table(table).groupBy(*INGEST_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


# Expected-result SQL (DuckDB dialect) for stamping the ratings with 2024-03-05.
STAMP_LOAD_DATE_SQL = """
SELECT tconst, averageRating, numVotes, '2024' AS IngestYear, '03' AS IngestMonth, '05' AS IngestDay
FROM title_ratings
"""
