"""Prepare a training corpus: filter, deduplicate, decontaminate and mix documents.

Each stage takes (spark, docs, folder), where the folder holds the tables that a stage
looks things up in, and returns a DataFrame. A stage's result is written as Parquet
and read again as the next one's documents, so a lost executor costs one stage at
most. A run with a name can be continued: started again, it skips finished stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import checkpoint_root
from marquee.llm import decontamination, exact_copies, mixing, near_copies, quality
from marquee.llm.rows import free_name


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted to all labels, rejects."""
    weights = quality.fit(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    name = free_name(docs)
    return quality.score(docs, weights, name=name).filter(F.col(name) >= 0.5).drop(name)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies of each."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def _finished(spark: SparkSession, folders: str) -> str | None:
    """A folder matching ``folders`` that was written to its end, if there is one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folders}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """All stages over the documents table of ``sf_dir``; returns the mixed documents.

    Give each run over new documents its own ``name`` (letters, digits, - and _). The same
    name continues a stopped run; without one, all stages run.
    """
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{checkpoint_root(spark)}/corpus-{name or uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        done = _finished(spark, f"{out}/{number}-*")
        if done is None:
            done = f"{out}/{number}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(done)
        docs = spark.read.parquet(done)
    return docs
