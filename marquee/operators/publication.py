"""Publishing several tables at once: all of them change, or none does.

Every run writes the rows of each table ``t`` under a new version into ``t_versions``. The
name ``t`` is a view of the versions that the newest row of a log table lists. Appending
that row, one small file, is the last step of a run and makes all its tables current
together. A run that stops before leaves rows that nothing reads; the next one to succeed
removes them. One run at a time may publish to a log.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import ingest_parts
from marquee.operators.dated_tables import DEFAULT_FORMAT, drop_partitions, quoted_table, stamp_load_date, table_exists
from marquee.schemas import INGEST_COLUMNS

VERSION = "version"
_LOG = "number long, versions array<struct<version: string, run_date: string>>"


def _view(spark: SparkSession, table: str, log: str) -> None:
    """Name the current versions of ``table``; its columns are those of its first version."""
    columns = ", ".join(f"`{c}`" for c in spark.table(f"{table}_versions").columns if c != VERSION)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {quoted_table(table)} AS SELECT {columns} FROM {quoted_table(f'{table}_versions')} "
        f"WHERE {VERSION} IN (SELECT current.version FROM (SELECT explode(versions) AS current FROM "
        f"(SELECT max_by(versions, number) AS versions FROM {quoted_table(log)})))"
    )


def publish(spark: SparkSession, outputs: Mapping[str, DataFrame], log: str, run_instant, keep_days: bool = False) -> None:
    """Make ``outputs`` (table name to rows) current in one step, stamped with the run date.

    By default they replace all that the tables showed. With ``keep_days`` they replace
    only what an earlier run of the same date had published, so the tables keep one state
    for each run date. Outputs may read the tables that they replace. ``log`` names the
    log table that the tables of one group share.
    """
    for table in outputs:
        if table_exists(spark, table) and not table_exists(spark, f"{table}_versions"):
            raise ValueError(f"{table} exists already and is not published by versions; rename or drop it first")
    if not table_exists(spark, log):
        spark.createDataFrame([], _LOG).write.saveAsTable(log)
    entries = spark.table(log).orderBy(F.desc("number")).limit(1).collect()
    version, run_date = uuid.uuid4().hex, "-".join(ingest_parts(run_instant))
    for table, rows in outputs.items():
        stamped = stamp_load_date(rows, run_instant).withColumn(VERSION, F.lit(version))
        stamped.write.mode("append").format(DEFAULT_FORMAT).partitionBy(VERSION, *INGEST_COLUMNS).saveAsTable(f"{table}_versions")
        _view(spark, table, log)
    current = [tuple(v) for v in entries[0].versions if v.run_date != run_date] if entries and keep_days else []
    current.append((version, run_date))
    number = entries[0].number + 1 if entries else 1
    spark.createDataFrame([(number, current)], _LOG).coalesce(1).write.insertInto(log)
    # Readers that started before this run may still need the versions before it.
    kept = {v for v, _ in current} | {v.version for e in entries[:1] for v in e.versions}
    for table in outputs:
        drop_partitions(spark, f"{table}_versions", lambda partition: partition[VERSION] not in kept)


def run_dates(spark: SparkSession, log: str) -> DataFrame:
    """The run dates whose rows are current, one per row."""
    newest = spark.table(log).agg(F.max_by("versions", "number").alias("versions"))
    return newest.select(F.explode("versions.run_date").alias("run_date")).select(F.to_date("run_date").alias("run_date"))
