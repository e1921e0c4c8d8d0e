"""Locating catalogue tables and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Table names of a catalogue snapshot folder: one parquet dataset per table.
CATALOG_TABLES = (
    "title_basics",
    "title_ratings",
    "title_principals",
    "name_basics",
    "title_akas",
    "job_settings",
    "delivery_lines",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a catalogue snapshot folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their working tables and cut long lineages there, so that a lost
    executor never takes intermediate results with it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/marquee/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, purpose: str) -> str:
    """Create an empty database whose managed tables live in a new work folder."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    location = work_folder(spark, purpose)
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name
